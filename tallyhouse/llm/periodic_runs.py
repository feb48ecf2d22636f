"""Finds stretches of a text that repeat with a fixed period, and keeps one round of each.

A run is a stretch of consecutive words in which words one period apart are
equal, at least two periods and ``LEAST_WORDS`` long, that can't grow on
either side.  Its period is the smallest that holds.

Short periods are found by comparing the text with itself at each lag.  Longer
ones are found scale by scale.  At a scale, every window of word groups marks
the group of least hash.  A run repeats its windows one period later, so it
repeats the marks as well: two marks of equal groups, one period apart, are a
seed, and the seed grows word by word to the whole run.

Groups that themselves lie in a run of a much shorter period are no marks;
they would pair with each other over and over.  The runs this could hide join
two touching runs of one short period, and are taken from those.

Each text is handled by itself, whole, in memory in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import Words, mix, small_batches, spaced_words_of

LEAST_WORDS = 12
#: Words in a group at the first scale; periods below twice as many are compared lag by lag.
FIRST_GROUP = 16

_UNMARKED = np.uint64(2**64 - 1)
_PLACE = np.uint64(2**32 - 1)


def _grow(words: np.ndarray, lo: int, hi: int, lag: int) -> tuple[int, int]:
    """The largest stretch around ``lo`` up to ``hi`` whose words equal those ``lag`` further on."""
    step = 64
    while hi + lag < len(words):
        stop = min(hi + step, len(words) - lag)
        unlike = words[hi:stop] != words[hi + lag : stop + lag]
        if unlike.any():
            hi += int(unlike.argmax())
            break
        hi, step = stop, step * 2
    step = 64
    while lo > 0:
        start = max(lo - step, 0)
        unlike = words[start:lo] != words[start + lag : lo + lag]
        if unlike.any():
            lo -= int(unlike[::-1].argmax())
            break
        lo, step = start, step * 2
    return lo, hi


def _short_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    found = []
    for lag in range(1, min(2 * FIRST_GROUP, len(words))):
        same = np.flatnonzero(words[:-lag] == words[lag:])
        if not len(same):
            continue
        cuts = np.flatnonzero(np.diff(same) > 1)
        start, stop = same[np.append(0, cuts + 1)], same[np.append(cuts, len(same) - 1)] + 1
        long = stop - start >= max(lag, LEAST_WORDS - lag)
        found += [(a, b + lag, lag) for a, b in zip(start[long].tolist(), stop[long].tolist())]
    return found


def _marks(groups: np.ndarray, size: int) -> np.ndarray:
    """Places that hold the least value of some window of ``size + 1`` groups, leftmost on a tie."""
    least = np.where(groups == _UNMARKED, _UNMARKED, (groups & ~_PLACE) | np.arange(len(groups), dtype=np.uint64))
    reach = 1
    while reach < size:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:-1], least[1:])
    places = (least[least != _UNMARKED] & _PLACE).astype(np.int64)
    return places[np.append(True, np.diff(places) > 0)] if len(places) else places


def _seeds(groups: np.ndarray, size: int) -> list[tuple[int, int]]:
    """(lag, place) of equal marked groups whose lag belongs to this scale."""
    marks = _marks(groups, size)
    marks = marks[np.lexsort((marks, groups[marks]))]
    values, out = groups[marks], []
    for ahead in range(1, len(marks)):
        near = (values[ahead:] == values[:-ahead]) & (marks[ahead:] - marks[:-ahead] < 4 * size)
        if not near.any():
            break
        place = marks[:-ahead][near]
        lag = marks[ahead:][near] - place
        out += zip(lag[lag >= 2 * size].tolist(), place[lag >= 2 * size].tolist())
    return sorted(out)


def _over_touching_runs(
    words: np.ndarray, runs: list[tuple[int, int, int]], size: int
) -> Iterator[tuple[int, int, int]]:
    """(lag, start, stop) of stretches that repeat from one run of a short period into the next one."""
    short = sorted((period, start, stop) for start, stop, period in runs if period <= size // 2)
    for (period, a, b), (other, c, d) in zip(short, short[1:]):
        if period != other or c > b or d - a < 4 * size:
            continue
        last = words[b - period : b]
        shift = next((s for s in range(period) if np.array_equal(last, words[c + s : c + s + period])), None)
        if shift is None:
            continue
        first_lag = 2 * size + (c + shift - (b - period) - 2 * size) % period
        for lag in range(first_lag, min(4 * size, (d - a) // 2 + 1), period):
            yield lag, max(a, c - lag), min(b, d - lag)


def runs_of(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows (start, stop, period) of all runs, by start and period.

    ``words`` holds a value for each word of some texts; text i has the words
    ``offsets[i]`` up to ``offsets[i + 1]``.  Equal words of different texts
    must have different values.
    """
    runs = _short_periods(words)
    lengths, place = np.diff(offsets), np.arange(len(words))
    groups, reach, size = words, 1, FIRST_GROUP
    while len(lengths) and lengths.max() >= 4 * size:
        keep = np.repeat(lengths >= 4 * size, lengths)
        words, groups, place, lengths = words[keep], groups[keep], place[keep], lengths[lengths >= 4 * size]
        while reach < size:
            after = np.append(groups[reach:], mix(np.arange(min(reach, len(groups)), dtype=np.uint64)))
            groups, reach = mix(groups * np.uint64(3) + mix(after)), reach * 2

        here = np.array([r for r in runs if r[1] - r[0] >= size], np.int64).reshape(-1, 3)
        at = np.searchsorted(place, here[:, 0])
        held = at < len(place)
        held[held] = place[at[held]] == here[held, 0]
        here = np.column_stack([at, at + here[:, 1] - here[:, 0], here[:, 2]])[held]
        inner = here[here[:, 2] <= size // 2]
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, inner[:, 0], 1)
        np.add.at(depth, inner[:, 1] - size + 1, -1)

        found, done = [], (0, 0)
        for lag, seed in _seeds(np.where(np.cumsum(depth[:-1]) > 0, _UNMARKED, groups), size):
            if (lag, seed) < done:
                continue
            lo, hi = _grow(words, seed, seed + 1, lag)
            done = (lag, hi)
            found.append((lo, hi, lag))
        for lag, start, stop in _over_touching_runs(words, [tuple(r) for r in here.tolist()], size):
            found.append((*_grow(words, start, stop, lag), lag))
        runs += [(int(place[lo]), int(place[lo]) + hi - lo + lag, lag) for lo, hi, lag in found if hi - lo >= lag]
        size *= 2
    if not runs:
        return np.zeros((0, 3), np.int64)
    table = np.unique(np.array(runs, np.int64), axis=0)
    first = np.append(True, (np.diff(table[:, :2], axis=0) != 0).any(axis=1))  # multiples of a period are no periods
    table = table[first]
    return table[np.lexsort((table[:, 2], table[:, 0]))]


def _without_repeats(words: Words, runs: np.ndarray) -> list[str]:
    """Each text's words, joined by one space, without those that a run repeats."""
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    data, bounds, out = words.data.tobytes(), np.append(words.text_start, len(words.data)), []
    for i, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
        told = data[bounds[i] : bounds[i + 1]].split()
        out.append(b" ".join(told if keep[a:b].all() else compress(told, keep[a:b])).decode())
    return out


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period) by start, then period, in words
    counted from 0.  ``collapsed`` is the text with one space between words
    and only the first round of each run.  A null text has no words; repeated
    rows each get their own result, an empty table gives none, and other
    columns are ignored.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(source):
            words = spaced_words_of(batch.column("text"))
            text = words.text_of_word()
            runs = runs_of(words.hashes() + mix(text.astype(np.uint64) + np.uint64(1)), words.offsets)
            lists = np.searchsorted(runs[:, 0], words.offsets)
            spans = [runs[:, 0] - words.offsets[text[runs[:, 0]]], runs[:, 1] - runs[:, 0], runs[:, 2]]
            spans = pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in spans], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(words.offsets), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(lists, pa.int32()), spans), pa.array(_without_repeats(words, runs)),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches,
        f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each document, with digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one of the smallest
    period.  Documents without a run have nulls there.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    length = -F.col("longest.less")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(length * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
