"""Language identification of mixed texts: scripts, word scores and the best path over them.

Learning counts, per language, hashed features of words (the word, its first
and its last three bytes) in a bounded sample of documents with a known
language, and which scripts the language is written in.  A word's script leaves
only languages written in it.  Viterbi's algorithm then finds the labels that
fit the words best, at a price for each switch, so that single loanwords don't
break a span.

A text that is null or has no letter is ``und``.  The most frequent label of a
text's words is its language, ties to the first in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import Words, small_batches, words_of

UNKNOWN = "und"
#: Documents to learn from, about; all of them if there are fewer.
MAX_EXAMPLES = 20_000
BUCKETS = 1 << 16
#: Price of a switch of language, in units of log probability.
SWITCH = 12.0
#: Least share of a language's words in a script for the script to allow it.
SCRIPT_SHARE = 0.002

_LETTER = regex.compile(r"\p{L}")
#: First bytes, in UTF-8, of scripts: Latin with marks, Greek, Cyrillic, Armenian and Hebrew, Arabic, Indic, East Asian, others.
_SCRIPTS = [(0xC3, 0xCB), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE0), (0xE3, 0xED), (0xF0, 0xF4)]
_SCRIPT_OF = np.zeros(256, np.int64)
for _i, (_a, _b) in enumerate(_SCRIPTS):
    _SCRIPT_OF[_a : _b + 1] = _i + 1
N_SCRIPTS = len(_SCRIPTS) + 1


def is_held_out(doc_id: Column) -> Column:
    """Whether a document must not be learnt from: crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per word: three feature buckets, and its script (that of its last non-ASCII character of another script)."""
    kinds = (
        words.hashes(),
        words.hashes(words.start, np.minimum(words.start + 3, words.stop)) ^ np.uint64(0xA5A5 << 48),
        words.hashes(np.maximum(words.stop - 3, words.start), words.stop) ^ np.uint64(0x5A5A << 48),
    )
    buckets = np.stack([(k >> np.uint64(48)).astype(np.int64) for k in kinds])
    if not len(words.start):
        return buckets, np.zeros(0, np.int64)
    script = np.maximum.reduceat(_SCRIPT_OF[words.data], words.start)
    return buckets, script


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and feature; features past the buckets are scripts."""
    for batch in small_batches(batches):
        words = words_of(batch["text"])
        buckets, script = _features(words)
        langs = batch["lang"].dictionary_encode()
        code = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.text_of_word()]
        width = BUCKETS + N_SCRIPTS
        keys = np.concatenate([*(code * width + b for b in buckets), code * width + BUCKETS + script])
        keys, n = np.unique(keys, return_counts=True)
        names = langs.dictionary.take(pa.array(keys // width))
        yield pa.RecordBatch.from_arrays([names, pa.array(keys % width), pa.array(n)], ["lang", "feature", "n"])


@dataclass
class Languages:
    names: list[str]
    scores: np.ndarray  # log probability by feature bucket and language
    allowed: np.ndarray  # by script and language

    def label(self, texts: pa.Array) -> tuple[np.ndarray, Words]:
        """A language number for every word of every text."""
        words = words_of(texts)
        buckets, script = _features(words)
        fit = sum(self.scores[b] for b in buckets)
        fit = np.where(self.allowed[script], fit, np.float32(-1e4))
        return best_path(fit, words.offsets, SWITCH), words


def best_path(fit: np.ndarray, offsets: np.ndarray, price: float) -> np.ndarray:
    """The labels of highest total fit for each text's rows of ``fit``, less ``price`` for each switch.

    All texts advance together, word by word; the longest come first, so that
    those still running are always the first ones.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    number = np.min_scalar_type(fit.shape[1])
    came_from = np.zeros(fit.shape, number)
    state, labels = np.zeros((len(lengths), fit.shape[1]), fit.dtype), np.zeros(len(fit), np.int64)
    same = np.arange(fit.shape[1], dtype=number)
    for t, n in enumerate(running):
        before = state[:n]
        top = before.argmax(axis=1)
        switched = before[np.arange(n), top] - fit.dtype.type(price)
        stays = before >= switched[:, None]
        came_from[first[:n] + t] = np.where(stays, same, top[:, None])
        state[:n] = np.where(stays, before, switched[:, None]) + fit[first[:n] + t]
    here = state.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = first[:n] + t
        labels[at] = here[:n]
        here[:n] = came_from[at, here[:n]]
    return labels


def learn_languages(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> Languages:
    """Word and script statistics of each language, from documents that aren't held out."""
    known = F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))
    n = docs.where(known).count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(max_examples / max(n, 1), 1) * (1 << 30))
    table = (
        docs.where(known & drawn)
        .select("lang", "text")
        .mapInArrow(_feature_counts, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((BUCKETS + N_SCRIPTS, len(names)))
    code = np.searchsorted(names, table["lang"].to_numpy()) if names else np.zeros(0, int)
    counts[table["feature"].to_numpy(), code] = table["n"].to_numpy()
    seen, scripts = counts[:BUCKETS], counts[BUCKETS:]
    scores = np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * BUCKETS))
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    allowed |= ~allowed.any(axis=1, keepdims=True)
    return Languages(names, scores.astype(np.float32), allowed)


def label_spans(docs: DataFrame, model: Languages) -> DataFrame:
    """Per row: doc_id, held_out, lang_pred, score and spans.

    ``spans`` lists runs of words with one label: lang, first_word, n_words.
    ``score`` is the share of the text's words with the predicted language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sent.value.names
        for batch in small_batches(batches, max_bytes=8 << 20):
            lettered = np.array([bool(t and _LETTER.search(t)) for t in batch["text"].to_pylist()], bool)
            langs, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            spans = pa.array([[]] * batch.num_rows, spans_type)
            if names:
                labels, words = sent.value.label(batch["text"])
                owner, n = words.text_of_word(), np.diff(words.offsets)
                votes = np.bincount(owner * len(names) + labels, minlength=batch.num_rows * len(names))
                votes = votes.reshape(-1, len(names))
                top = votes.argmax(axis=1)
                langs = [names[i] if ok else UNKNOWN for i, ok in zip(top.tolist(), lettered.tolist())]
                scores = np.where(lettered, votes.max(axis=1) / np.maximum(n, 1), 0.0)
                new = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
                at = np.searchsorted(new, words.offsets).astype(np.int32)
                spans = pa.ListArray.from_arrays(
                    at,
                    pa.StructArray.from_arrays(
                        [
                            pa.array(names, pa.string()).take(pa.array(labels[new])),
                            pa.array(new - words.offsets[owner[new]]),
                            pa.array(np.diff(new, append=len(labels))),
                        ],
                        ["lang", "first_word", "n_words"],
                    ),
                )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(langs, pa.string()), pa.array(scores), spans],
                ["doc_id", "held_out", "lang_pred", "score", "spans"],
            )

    rows = docs.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    return rows.mapInArrow(
        labelled,
        "doc_id long, held_out boolean, lang_pred string, score double, "
        "spans array<struct<lang:string,first_word:long,n_words:long>>",
    )
