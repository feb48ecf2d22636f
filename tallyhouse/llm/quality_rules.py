"""Learns a short list of readable rules that tell poor texts from good ones.

A rule is a conjunction of thresholds on a text's measures, like
``symbols_per_word > 0.5 AND capital_share <= 0.1``.  Rules are learned one
after the other from labelled texts.  Each grows by the threshold that gains
most information on two thirds of the examples, until it covers no good text
there, and is then pruned on the other third.  Examples that it covers are
set aside before the next one grows.  A rule joins the list only if nearly all
that it covers on the pruning third is poor, so a good text is rarely lost.

The list is an ordered Spark conditional expression, and judges all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import Words, mix, small_batches, spaced_words_of

#: Labelled texts that rules are learned from, at most; those of least id hash.
EXAMPLES = 20_000
#: Share of poor texts that a rule must reach among the texts it covers, and the fewest of them.
LEAST_PRECISION, LEAST_COVERED = 0.9, 5
#: Thresholds tried for each measure: this many quantiles of its values.
THRESHOLDS = 64
MOST_CONDITIONS = 4

#: Texts with fewer words, or with more of their words repeated, are never kept.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_small_letters", "n_digits", "n_marks", "n_plain_words", "n_distinct_words",
)
_SYMBOLS, _MARKS, _PLAIN = np.zeros((3, 256), bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_PLAIN[[b for b in range(256) if chr(b).isalnum() and b < 128 or b >= 128]] = True


def _per_part(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Set flags from each bound up to the next."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def _repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, its words in windows of three that it holds more than once."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= 3:
        windows = mix(mix(hashes[:-2] * np.uint64(3) + hashes[1:-1]) * np.uint64(5) + hashes[2:])
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        again = order[np.append(same, False) | np.append(False, same)]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + 3, -1)
    return _per_part(np.cumsum(covered[:-1]) > 0, offsets)


def _counts(words: Words) -> list[np.ndarray]:
    """The columns ``COUNTS`` for each text."""
    data, offsets = words.data, words.offsets
    bounds = np.append(words.text_start, len(data))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.stop] -= 1
    characters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)

    text = words.text_of_word().astype(np.uint64)
    salted = words.hashes() + mix(text + np.uint64(1))
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, bounds[:-1])
    starts = starts[starts < len(data)]
    line_text = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], bounds[line_text + 1])
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends, line_text = starts[filled], ends[filled], line_text[filled]
    lines = words.hashes(starts, ends) + mix(line_text.astype(np.uint64) + np.uint64(1))
    n_texts = len(offsets) - 1
    n_lines = np.bincount(line_text, minlength=n_texts)
    first_lines = np.bincount(line_text[np.unique(lines, return_index=True)[1]], minlength=n_texts)
    first_words = np.bincount(text[np.unique(salted, return_index=True)[1]].astype(np.int64), minlength=n_texts)
    plain = np.append(0, np.cumsum(_PLAIN[data], dtype=np.int64))
    return [
        np.diff(offsets), _per_part(characters, bounds), _per_part(_SYMBOLS[data], bounds), n_lines - first_lines,
        _repeated_words(salted, offsets), n_lines, _per_part((data >= 65) & (data <= 90), bounds),
        _per_part((data >= 97) & (data <= 122), bounds), _per_part((data >= 48) & (data <= 57), bounds),
        _per_part(_MARKS[data], bounds), _per_part(plain[words.stop] > plain[words.start], offsets), first_words,
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts ``COUNTS`` of every row of ``docs`` (doc_id, text).

    Words stand between ASCII white space; a plain word holds a letter or a
    digit.  A null text counts as empty.  Other columns are ignored.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(source):
            counts = _counts(spaced_words_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", *COUNTS]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}")


#: What rules may test, as expressions over the counts.
MEASURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
    "capital_share": "n_capitals / (n_capitals + n_small_letters)",
    "digit_share": "n_digits / word_chars",
    "mark_share": "n_marks / word_chars",
    "plain_word_share": "n_plain_words / n_words",
}


def measure(name: str) -> Column:
    """A measure as a column; a share of nothing is 0."""
    parts = MEASURES[name].split(" / ")
    return F.expr(f"coalesce(try_divide({', '.join(parts)}), 0D)" if len(parts) == 2 else parts[0])


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = measure(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.covers(table)
    return rows


def _grow(table: dict[str, np.ndarray], poor: np.ndarray, rows: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS and (rows & ~poor).any():
        n_poor, n_rows = int((rows & poor).sum()), int(rows.sum())
        best, gain = None, 1e-9
        for name, values in table.items():
            for threshold in np.unique(np.quantile(values[rows], np.linspace(0, 1, THRESHOLDS))).tolist():
                for above in (True, False):
                    condition = Condition(name, above, threshold)
                    held = rows & condition.covers(table)
                    hits = int((held & poor).sum())
                    if hits:
                        gained = hits * (np.log2(hits / held.sum()) - np.log2(n_poor / n_rows))
                        if gained > gain:
                            best, gain = condition, gained
        if best is None:
            break
        rule += (best,)
        rows = rows & best.covers(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], poor: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Precision of a rule, one good text added, and the poor texts it covers."""
    held = _covered(rule, table, rows)
    hits = int((held & poor).sum())
    return hits / (int(held.sum()) + 1), hits


def learn_rules(table: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """Rules for poor texts, in the order in which they were found.

    ``table`` holds the measures of the examples, in an order that has nothing
    to do with them: every third one is kept for pruning.
    """
    pruning = np.arange(len(poor)) % 3 == 2
    left, rules = np.ones(len(poor), bool), []
    while (left & poor & ~pruning).any():
        rule = _grow(table, poor, left & ~pruning)
        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _worth(r, table, poor, left & pruning))
        held = _covered(rule, table, left & pruning)
        hits = int((held & poor).sum())
        if hits < LEAST_COVERED or hits < LEAST_PRECISION * held.sum():
            break
        rules.append(rule)
        left = left & ~_covered(rule, table, left)
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> list[Rule]:
    """Learns rules from ``labels`` (doc_id, quality: 0 is poor) and the texts of ``docs``.

    At most ``examples`` labels are used.  Null ids and qualities are left
    out; without labels there are no rules.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(examples)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = (
        text_counts(known).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", *(measure(m).alias(m) for m in MEASURES))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", *MEASURES).toPandas()
    )
    return learn_rules({m: rows[m].to_numpy(float) for m in MEASURES}, (rows["quality"] == 0).to_numpy(bool))


def first_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that covers a row of ``text_counts``, else null."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = F.when(holds, " AND ".join(map(str, rule))).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts of every document, and whether it is kept.

    A document fails the base test if it is very short or mostly repeats
    itself.  Of the others, those that a rule covers are not kept; ``rule``
    names it.  Repeated rows are judged alike, and an empty table gives none.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return text_counts(docs).select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), first_rule(rules).alias("rule")
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
