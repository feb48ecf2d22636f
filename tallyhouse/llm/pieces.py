"""SentencePiece byte-pair encoding and decoding, as rounds of merges over flat arrays.

A model's pieces never hold a space mark after another character, so a text
falls into words that can be encoded apart, each distinct one once.  The
symbols of all new words lie in one array.  In each round every word merges its
best pair (highest score, leftmost on a tie), all words at once, and the array
is compacted, until no word has a pair that forms a piece.  This gives exactly
the ids of the sentencepiece library for models without text normalisation.

A null text counts as empty: only the end id.  Decoding turns byte pieces into
their characters, space marks into spaces, and drops the mark put in front.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.words import small_batches

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words whose ids a process remembers, and symbols from which a word is merged by queue.
REMEMBERED = 400_000
LONG_WORD = 400

_NONE = np.int64(1) << 62


class PieceModel:
    """Merge table and pieces of a SentencePiece BPE model, from the bytes of its file."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", names[i]) for i in plain):
            raise ValueError("the model has pieces across words")
        probe = "ﬁ Ａ  x"
        if library.decode(library.encode(probe)) != probe:
            raise ValueError("the model normalises text")
        self.end = library.eos_id()
        bytes_at = {int(names[i][3:5], 16): i for i in range(n) if library.is_byte(i)}
        self.byte_ids = [bytes_at[b] for b in range(256)]
        # A symbol is a piece, by its id, or a character that is no piece: n + code point.
        self.first_character = n
        ids = {names[i]: i for i in plain}
        self.symbol_of = np.arange(0x110000, dtype=np.int64) + n
        for name, i in ids.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        symbol = lambda s: ids.get(s, ord(s) + n if len(s) == 1 else None)
        order = {s: r for r, s in enumerate(sorted({-library.get_score(i) for i in plain}))}
        merges = {}
        for name, i in ids.items():
            for cut in range(1, len(name)):
                a, b = symbol(name[:cut]), symbol(name[cut:])
                if a is not None and b is not None:
                    merges[(a << 32) | b] = (order[-library.get_score(i)], i)
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks = np.array([merges[k][0] for k in self.pairs.tolist()] + [0], np.int64)
        self.made = np.array([merges[k][1] for k in self.pairs.tolist()] + [0], np.int64)
        self.text_of = [b""] * n
        for i in plain:
            self.text_of[i] = names[i].replace(SPACE, " ").encode()
        for b, i in bytes_at.items():
            self.text_of[i] = bytes([b])
        self.digits = [str(i).encode() for i in range(n)]
        self.known: dict[str, bytes] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; a rank of ``_NONE`` where they form none."""
        key = (left << 32) | right
        at = np.searchsorted(self.pairs, key)
        hit = np.zeros(len(key), bool)
        inside = at < len(self.pairs)
        hit[inside] = self.pairs[at[inside]] == key[inside]
        return np.where(hit, self.ranks[at], _NONE), self.made[at]

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of all words and where each word's begin; word ``i`` begins at ``starts[i]``."""
        finished, owners = [symbols[:0]], [starts[:0]]
        word, n_words = np.arange(len(starts)), len(starts)
        rank, made = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        rank[:-1], made[:-1] = self._look_up(symbols[:-1], symbols[1:])
        rank[starts[1:] - 1] = _NONE
        while len(word):
            best = np.minimum.reduceat(np.where(rank == _NONE, _NONE, (rank << 32) + np.arange(len(rank))), starts)
            ends = np.append(starts[1:], len(symbols))
            done = best == _NONE
            keep = np.repeat(~done, ends - starts)
            finished.append(symbols[~keep])
            owners.append(np.repeat(word[done], (ends - starts)[done]))
            at = best[~done] & 0xFFFFFFFF
            symbols[at] = made[at]
            keep[at + 1] = False
            # The pair after the merged one begins at the merged symbol now; it and the pair before are looked up anew.
            rank[at] = rank[at + 1]
            lengths = (ends - starts)[~done] - 1
            place = np.cumsum(keep) - 1
            last = np.append(np.cumsum(lengths), 0)[:-1] - 1
            symbols, rank, made = symbols[keep], rank[keep], made[keep]
            at, word = place[at], word[~done]
            starts = last + 1 - lengths
            for here, fits in ((at, at < last), (at - 1, at > starts)):
                here = here[fits]
                rank[here], made[here] = self._look_up(symbols[here], symbols[here + 1])
            rank[last] = _NONE
        owner = np.concatenate(owners)
        cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_words))])
        return np.concatenate(finished)[np.argsort(owner, kind="stable")], cuts

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one very long word, by a queue of pairs instead of rounds."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: np.ndarray, j: np.ndarray) -> None:
            left, right = np.array([symbols[k] for k in i]), np.array([symbols[k] for k in j])
            rank, made = self._look_up(left, right)
            for r, a, x, y, m in zip(rank.tolist(), i, left.tolist(), right.tolist(), made.tolist()):
                if r != _NONE:
                    heapq.heappush(queue, (r, a, x, y, m))

        offer(range(len(symbols) - 1), range(1, len(symbols)))
        while queue:
            _, i, x, y, made = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != x or j >= len(symbols) or symbols[j] != y:
                continue
            symbols[i], symbols[j], after[i] = made, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            near = [(a, b) for a, b in ((before[i], i), (i, after[i])) if a >= 0 and b < len(symbols)]
            if near:
                offer(*zip(*near))
        return [s for s in symbols if s >= 0]

    def _ids(self, symbols: np.ndarray) -> bytes:
        if len(symbols) and symbols.max() >= self.first_character:
            spread = []
            for s in symbols.tolist():
                raw = chr(s - self.first_character).encode() if s >= self.first_character else b""
                spread += [self.byte_ids[b] for b in raw] if raw else [s]
            symbols = np.array(spread)
        return symbols.astype(np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encodes words and remembers them."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(words)
        short = [w for w in new if len(w) <= LONG_WORD]
        for w in new:
            if len(w) > LONG_WORD:
                code = np.frombuffer(w.encode("utf-32-le"), np.uint32)
                self.known[w] = self._ids(np.array(self.merge_long(self.symbol_of[code].tolist())))
        for a in range(0, len(short), 50_000):
            part = short[a : a + 50_000]
            lengths = np.array([len(w) for w in part])
            code = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32)
            symbols, cuts = self.merge(self.symbol_of[code], np.cumsum(lengths) - lengths)
            raw = symbols.astype(np.int32).tobytes()
            at = (cuts * 4).tolist()
            self.known.update((w, raw[x:y]) for w, x, y in zip(part, at, at[1:]))
            strange = np.unique(np.searchsorted(cuts, np.flatnonzero(symbols >= self.first_character), side="right") - 1)
            self.known.update((part[i], self._ids(symbols[cuts[i] : cuts[i + 1]])) for i in strange.tolist())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, with the end id."""
        split = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(set().union(*split))
        end = np.array([self.end], np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)) + end, np.int32) for w in split]

    def decode(self, ids: list[int]) -> bytes:
        """The text of ids, in UTF-8."""
        text = b"".join(map(self.text_of.__getitem__, ids))
        return text[1:] if text.startswith(b" ") else text


_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_models: dict[bytes, PieceModel] = {}


def _model(data: bytes) -> PieceModel:
    """The model of these bytes, kept for the next task in this process."""
    key = hashlib.sha256(data).digest()
    if key not in _models:
        _models[key] = PieceModel(data)
    return _models[key]


def model_bytes(tokenizer_dir: str | None = None) -> bytes:
    """The model file in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row: doc_id, n_tokens, ids, and whether decoding the ids gives the text again.

    Only a text that holds the space mark itself comes back changed.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(sent.value)
        for batch in small_batches(batches):
            texts = batch["text"].to_pylist()
            ids = pieces.encode(texts)
            n = np.array([len(i) for i in ids])
            same = [pieces.decode(i.tolist()) == (t or "").encode() for i, t in zip(ids, texts)]
            at = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), pa.ListArray.from_arrays(at, np.concatenate(ids)), pa.array(same)],
                ["doc_id", "n_tokens", "ids", "round_trip"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, ids array<int>, round_trip boolean"
    )


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 of the ids as decimal text and of the decoded text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(sent.value)
        for batch in small_batches(batches):
            ids = [i.tolist() for i in pieces.encode(batch["text"].to_pylist())]
            written = [hashlib.sha256(b" ".join(map(pieces.digits.__getitem__, i))).hexdigest() for i in ids]
            decoded = [hashlib.sha256(pieces.decode(i)).hexdigest() for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(i) for i in ids], pa.int64()), pa.array(written), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
