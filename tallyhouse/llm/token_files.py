"""Token ids of a corpus in compact files: patched frame-of-reference blocks.

Documents are laid out in ascending id order.  A page holds the ids of some
consecutive documents in blocks of 1,024.  A block stores its smallest id, and
each id's distance from it in as many bits as most distances need.  The few
larger distances are patched from a list of exceptions.  An index of block
starts lets a reader open any block alone.

Pages are the rows of a Parquet dataset, so that Spark commits them, a lost
task is simply run again, and any store that Spark reaches will do.

A null text counts as empty: only the end id.  Rows without an id come first;
rows of one id are ordered by text.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import small_batches

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Ids in a block, and how they lie in 32 columns that are packed alike.
BLOCK, LANES = 1024, 32
#: Share of a block's distances that its width must hold.
PERCENTILE = 0.95
REMEMBERED = 300_000

PAGE_SCHEMA = (
    "part int, page int, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "minima binary, widths binary, starts binary, packed binary, places binary, patches binary"
)


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """The fields of a page for these ids (unsigned, below 2**32)."""
    n_blocks = -(-len(ids) // BLOCK)
    table = np.full((n_blocks, BLOCK), ids[-1] if len(ids) else 0, np.uint32)
    table.reshape(-1)[: len(ids)] = ids
    minima = table.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    table -= minima[:, None]
    usual = np.partition(table, int(BLOCK * PERCENTILE) - 1, axis=1)[:, int(BLOCK * PERCENTILE) - 1]
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    over = np.flatnonzero((table >> np.minimum(widths, 31)[:, None] > 0) & (widths < 32)[:, None])
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * LANES)])
    packed = np.zeros(starts[-1], np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        values = table[rows].reshape(len(rows), BLOCK // LANES, LANES) & np.uint32((1 << width) - 1)
        out = np.zeros((len(rows), width, LANES), np.uint32)
        for i in range(BLOCK // LANES):
            word, shift = divmod(i * width, 32)
            out[:, word] |= values[:, i] << np.uint32(shift)
            if shift + width > 32:
                out[:, word + 1] |= values[:, i] >> np.uint32(32 - shift)
        packed[(starts[rows, None] + np.arange(width * LANES))] = out.reshape(len(rows), -1)
    return {
        "minima": minima.tobytes(), "widths": widths.tobytes(), "starts": starts.tobytes(), "packed": packed.tobytes(),
        "places": over.astype(np.uint32).tobytes(), "patches": table.reshape(-1)[over].tobytes(),
    }


def unpack(page: dict[str, bytes], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to ``last``, padded to whole blocks; only their bytes are read."""
    minima, widths = np.frombuffer(page["minima"], np.uint32), np.frombuffer(page["widths"], np.uint8)
    last = len(minima) if last is None else min(last, len(minima))
    minima, widths = minima[first:last], widths[first:last]
    starts = np.frombuffer(page["starts"], np.int64)[first : last + 1]
    packed = np.frombuffer(page["packed"], np.uint32)
    table = np.zeros((len(minima), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        words = packed[starts[rows, None] + np.arange(width * LANES)].reshape(len(rows), width, LANES)
        values = np.zeros((len(rows), BLOCK // LANES, LANES), np.uint32)
        for i in range(BLOCK // LANES):
            word, shift = divmod(i * width, 32)
            values[:, i] = words[:, word] >> np.uint32(shift)
            if shift + width > 32:
                values[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
        table[rows] = (values & np.uint32((1 << width) - 1)).reshape(len(rows), BLOCK)
    places = np.frombuffer(page["places"], np.uint32).astype(np.int64)
    a, b = np.searchsorted(places, (first * BLOCK, last * BLOCK))
    table.reshape(-1)[places[a:b] - first * BLOCK] = np.frombuffer(page["patches"], np.uint32)[a:b]
    return (table + minima[:, None]).reshape(-1)


class WordTokenizer:
    """Ids of texts by a tokenizers file, each distinct word encoded once.

    The tokenizer drops white space and never joins words across it.  Words of
    plain letters, digits and signs are cut as its own pattern would, and each
    part goes to its BPE model; any other word goes through the whole library.
    """

    _PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    _PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_str(definition)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in (*range(33, 127), *range(0xC0, 0x100))]
        self.as_bytes = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            tokens = self.library.model.tokenize(part if part.isascii() else part.translate(self.as_bytes))
            self.parts[part] = np.array([t.id for t in tokens], np.uint32).tobytes()
        return self.parts[part]

    def _learn(self, words: set[str]) -> None:
        if len(self.words) + len(words) > REMEMBERED:
            self.words = {"": b""}
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        new = [w for w in words if w not in self.words]
        odd = []
        for w in new:
            if self._PLAIN.fullmatch(w) and "<|" not in w:
                self.words[w] = b"".join(map(self._part, self._PARTS.findall(w.lower())))
            else:
                odd.append(w)
        for w, e in zip(odd, self.library.encode_batch(odd, add_special_tokens=False)):
            self.words[w] = np.array(e.ids, np.uint32).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, with the end id."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*split))
        end = np.array([END_ID], np.uint32).tobytes()
        return [b"".join(map(self.words.__getitem__, w)) + end for w in split]


_tokenizers: dict[bytes, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this definition, kept for the next task in this process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hashlib.sha256(definition.encode()).digest()
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def tokenizer_definition(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Encodes ``docs`` and writes their pages to ``path``, in ascending order of doc_id."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(sent.value), TaskContext.get().partitionId()
        for page, batch in enumerate(small_batches(batches)):
            texts = tokenizer.encode(batch["text"].to_pylist())
            ids = np.frombuffer(b"".join(texts), np.uint32)
            row = {
                "part": part, "page": page, "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": [len(t) // 4 for t in texts], "n_tokens": len(ids), **pack(ids),
            }
            yield pa.RecordBatch.from_pylist([row], _PAGE)

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(pages, PAGE_SCHEMA).write.mode("errorifexists").parquet(path)


_PAGE = pa.schema(
    [("part", pa.int32()), ("page", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
    + [("n_tokens", pa.int64())]
    + [(c, pa.binary()) for c in ("minima", "widths", "starts", "packed", "places", "patches")]
)


def read_token_files(pages: DataFrame) -> DataFrame:
    """Per document of token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    # One row per written partition: few enough to add up in one place.
    parts = pages.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pages.select("part", "page", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("page_start"))
        .join(parts, "part")
        .select("part", "page", (F.col("part_start") + F.col("page_start")).alias("start"))
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                page = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(page)
                ends = np.cumsum(page["lengths"])
                begins = ends - page["lengths"]
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(page["doc_ids"], pa.int64()), pa.array([page["part"]] * len(crc), pa.int32()),
                        pa.array([page["page"]] * len(crc), pa.int32()), pa.array(begins),
                        pa.array(page["lengths"], pa.int64()), pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "part", "page", "offset", "n_tokens", "ids_crc32"],
                )

    found = pages.mapInArrow(
        documents, "doc_id long, part int, page int, offset long, n_tokens long, ids_crc32 long"
    )
    return found.join(starts, ["part", "page"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
