"""Benchmark passages in documents: SimHash of item-sized windows, then exact shingle similarity.

A window of a document is as long as an item and lies where it shares a
five-word shingle with one, since a window without any can't be similar.  Its
fingerprint adds up the weighted bits of its shingles.  Eight-bit blocks of the
fingerprints are indexed: two fingerprints within ``RADIUS`` bits differ by at
most ``RADIUS // 16`` in some block, so looking up all block values that near
finds every item within the radius.  For those, the similarity of shingle counts (sum of
minima by sum of maxima) decides.

Items are sent to the tasks in blocks of bounded size, one pass over the
documents for each.  Items shorter than a shingle must occur word for word;
items and texts that are null or have no words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import SHINGLE_WORDS, mix, shingles, small_batches, words_of

SIMILARITY = 0.8
BITS, BLOCK_BITS, RADIUS = 128, 8, 40
#: Characters of benchmark items that are searched for at a time.
ITEM_BLOCK = 16 << 20


def fingerprints(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """16 bytes for each run of shingles: the sign of the sum of their bits, each shingle as often as it occurs."""
    if not len(starts):
        return np.zeros((0, BITS // 8), np.uint8)
    lengths = stops - starts
    at = np.cumsum(lengths) - lengths
    every = hashes[np.arange(lengths.sum()) + np.repeat(starts - at, lengths)]
    both = np.stack([mix(every), mix(every ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    bits = np.unpackbits(both.view(np.uint8), axis=1)
    ones = np.add.reduceat(bits.astype(np.int32), at, axis=0)
    return np.packbits(2 * ones > lengths[:, None], axis=1)


class Items:
    """Benchmark items of one shingle width, ready to be looked up."""

    def __init__(self, ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, width: int):
        self.ids, self.hashes, self.offsets, self.width = ids, hashes, offsets, width
        owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
        order = np.argsort(hashes, kind="stable")
        self.sorted, self.owner = hashes[order], owner[order]
        self.place = (np.arange(len(hashes)) - offsets[owner])[order]
        self.coarse = np.zeros(1 << 20, bool)
        self.coarse[hashes >> np.uint64(44)] = True
        self.prints = fingerprints(hashes, offsets[:-1], offsets[1:])
        ones = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)
        apart = ones[np.arange(256)[:, None] ^ np.arange(256)]
        near = [np.flatnonzero(row <= RADIUS // (BITS // BLOCK_BITS)) for row in apart]
        self.blocks = []
        for b in range(BITS // BLOCK_BITS):
            holders = [np.flatnonzero(self.prints[:, b] == v) for v in range(256)]
            self.blocks.append([np.concatenate([holders[v] for v in values]) for values in near])

    def windows(self, found: np.ndarray, at: np.ndarray) -> np.ndarray:
        """(text, first shingle, one past the last) of windows that share enough shingles with an item of their size.

        A window as similar as ``SIMILARITY`` shares at least that part of the
        item's shingles, wherever they stand in it.
        """
        hits = np.flatnonzero(self.coarse[found >> np.uint64(44)])
        a = np.searchsorted(self.sorted, found[hits], side="left")
        n = np.searchsorted(self.sorted, found[hits], side="right") - a
        pair = np.arange(n.sum()) + np.repeat(a - (np.cumsum(n) - n), n)
        hit, item = np.repeat(hits, n), self.owner[pair]
        text = np.searchsorted(at, hit, side="right") - 1
        size = np.diff(self.offsets)[item]
        start = np.maximum(hit - self.place[pair], at[text])
        # Shared places of each text and item, in order, as one number each.
        _, both = np.unique(text * len(self.ids) + item, return_inverse=True)
        span = len(found) + 1
        shared = np.unique(both * span + hit)
        stop = np.minimum(start + size, at[text + 1])
        inside = np.searchsorted(shared, both * span + stop) - np.searchsorted(shared, both * span + start)
        enough = inside >= SIMILARITY * size
        return np.unique(np.stack([text, start, stop], axis=1)[enough], axis=0)

    def within_radius(self, prints: np.ndarray) -> Iterator[np.ndarray]:
        """For each fingerprint, the items at most ``RADIUS`` bits away."""
        for p in prints:
            maybe = np.unique(np.concatenate([block[v] for block, v in zip(self.blocks, p.tolist())]))
            far = np.unpackbits(self.prints[maybe] ^ p, axis=1).sum(axis=1)
            yield maybe[far <= RADIUS]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted similarity of an item's shingles and a window's, by how often each occurs."""
        mine = self.hashes[self.offsets[item] : self.offsets[item + 1]]
        values, place = np.unique(np.concatenate([mine, window]), return_inverse=True)
        a = np.bincount(place[: len(mine)], minlength=len(values))
        b = np.bincount(place[len(mine) :], minlength=len(values))
        return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def index_items(ids: pa.Array, texts: pa.Array) -> list[Items]:
    """Items by shingle width: five words, or all words of shorter ones."""
    words = words_of(texts)
    lengths, hashes, out = np.diff(words.offsets), words.hashes(), []
    for width in range(1, SHINGLE_WORDS + 1):
        rows = np.flatnonzero(lengths >= width if width == SHINGLE_WORDS else lengths == width)
        if len(rows):
            own = np.concatenate([hashes[words.offsets[r] : words.offsets[r + 1]] for r in rows])
            out.append(Items(ids.take(pa.array(rows)), *shingles(own, np.append(0, np.cumsum(lengths[rows])), width), width))
    return out


def matches(texts: pa.Array, items: list[Items]) -> list[tuple[int, object, int, int, float]]:
    """(text number, item id, first word, words, similarity): the best window for each text and item."""
    words = words_of(texts)
    hashes, best = words.hashes(), {}
    for group in items:
        found, at = shingles(hashes, words.offsets, group.width)
        windows = group.windows(found, at)
        prints = fingerprints(found, windows[:, 1], windows[:, 2])
        for (text, start, stop), near in zip(windows.tolist(), group.within_radius(prints)):
            for item in near.tolist():
                alike = group.similarity(item, found[start:stop])
                key = text, group.ids[item].as_py()
                if alike >= SIMILARITY and alike > best.get(key, (0, 0, 0))[2]:
                    best[key] = (start - int(at[text]), stop - start + group.width - 1, alike)
    return [(*key, *value) for key, value in sorted(best.items(), key=lambda x: x[0][0])]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Items]]:
    """The benchmark's items, indexed in blocks of about ``ITEM_BLOCK`` characters."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = size // ITEM_BLOCK + 1
    for i in range(n):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).toArrow().combine_chunks()
        if len(table):
            yield index_items(*(table[c].combine_chunks() for c in ("item_id", "text")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, first_word, n_words, similarity."""
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = matches(batch["text"], sent.value)
                text, item, first, n, alike = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(text, pa.int64())), pa.array(item, pa.int64()),
                        pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(alike, pa.float64()),
                    ],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

        out = out.union(docs.select("doc_id", "text").mapInArrow(find, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a passage of the benchmark."""
    for items in _item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[m[0] for m in matches(batch["text"], sent.value)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
