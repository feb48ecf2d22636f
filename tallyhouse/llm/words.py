"""Words of whole texts as flat numpy arrays, shared by the text operators.

A word is a run of ASCII letters and digits and of any non-ASCII characters,
in lower case, or for some operators whatever stands between white space.  Words are handled by 64-bit hash: one pass over a batch's
bytes gives the hash of every word, or of any part of it, without a Python
object per word.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_IN_WORD = np.zeros(256, bool)
_IN_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
_IN_WORD[128:] = True
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[list(b" \t\n\v\f\r")] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """All words of a batch of texts, in order."""

    start: np.ndarray  # first byte of each word in the batch's text
    stop: np.ndarray  # one past its last byte
    offsets: np.ndarray  # words of text i: offsets[i] up to offsets[i + 1]
    text_start: np.ndarray  # first byte of each text
    data: np.ndarray  # the bytes
    _sums: np.ndarray
    _inverse: np.ndarray

    def hashes(self, start: np.ndarray | None = None, stop: np.ndarray | None = None) -> np.ndarray:
        """Hash of the bytes from ``start`` up to ``stop``; by default of each whole word."""
        start = self.start if start is None else start
        stop = self.stop if stop is None else stop
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def words_of(texts: pa.Array) -> Words:
    """The words of each text; positions count the bytes of the lower-case texts joined."""
    return _split(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), _IN_WORD)


def spaced_words_of(texts: pa.Array) -> Words:
    """Runs of any characters but ASCII white space, in their own case."""
    return _split(pc.fill_null(texts.cast(pa.large_string()), ""), _NOT_SPACE)


def _split(texts: pa.Array, in_word: np.ndarray) -> Words:
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    powers, inverse = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    inside = in_word[data]
    opens, closes = np.zeros((2, len(data) + 1), bool)
    opens[1:-1] = inside[:-1]
    opens[bounds] = False
    opens[:-1] = inside & ~opens[:-1]
    closes[:-2] = inside[1:]
    closes[bounds[1:][bounds[1:] > 0] - 1] = False
    closes[:-1] = inside & ~closes[:-1]
    start, stop = np.flatnonzero(opens[:-1]), np.flatnonzero(closes[:-1]) + 1
    return Words(start, stop, np.searchsorted(start, bounds), bounds[:-1], data, sums, inverse)


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and the offsets of each text's shingles.

    A text of fewer words, but at least one, has one shingle: all its words.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    at = np.zeros(len(offsets), np.int64)
    np.cumsum(counts, out=at[1:])
    first = np.arange(at[-1]) + np.repeat(offsets[:-1] - at[:-1], counts)
    last = np.repeat(offsets[1:], counts)
    out = np.zeros(len(first), np.uint64)
    for j in range(width):
        here = first + j
        inside = here < last
        step = hashes[np.minimum(here, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, step, np.uint64(j + 1))
    return mix(out), at
