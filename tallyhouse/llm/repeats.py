"""Repeated passages: text that already stands in an earlier document, or earlier in the same one.

Words are what stands between white space, in lower case.  Every window of
``PASSAGE_WORDS`` words that has the same words as an earlier one is repeated,
wherever it begins; windows that touch are joined to passages, which are
reported or cut out.  The earliest occurrence, by document id and place,
stays, and so does one that overlaps it.  Positions count characters of the
original text.

Windows aren't compared one by one.  Each has a key, the smallest hash of its
runs of ``KEY_WORDS`` words, which neighbouring windows mostly share; those
that do form a stretch.  A stretch met again as a whole is repeated.  Only
where several other stretches have one key, at the ends of passages and around
edits, are their single windows compared.  This finds what comparing all
windows would find, with about one row for every 15 words.

Null texts have no words.  Rows without an id rank last.  Rows alike in id and
text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.near_copies import text_node
from tallyhouse.llm.words import mix, small_batches
from tallyhouse.sources.tables import ensure_checkpoint_dir

PASSAGE_WORDS = 40
KEY_WORDS = 12

_ODD = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.array([chr(i).isspace() for i in range(0x3001)] + [False])
_LOWER = np.arange(0x110000, dtype=np.uint64)
# No character from here on has a lower case.
_LOWER[:0x1F000] = [ord(x) if len(x := chr(i).lower()) == 1 else i for i in range(0x1F000)]

_PLACE = "first long, last long, start long, stop long"
_STRETCHES = f"doc_id long, node long, key long, digest long, {_PLACE}"
_WINDOWS = f"doc_id long, node long, digest long, window long, {_PLACE}"


def spaced_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first character and the one after the last of each word."""
    code = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = ~_SPACE[np.minimum(code, len(_SPACE) - 1)]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, stop = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), start, start, stop
    begins = np.cumsum(stop - start) - (stop - start)
    place = np.arange(begins[-1] + stop[-1] - start[-1]) - np.repeat(begins, stop - start)
    letters = mix(_LOWER[code[inside]] + (place.astype(np.uint64) << np.uint64(21)))
    text_start = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(text_start, start, side="right") - 1
    return mix(np.add.reduceat(letters, begins)), text, start - text_start[text], stop - text_start[text]


def _over_runs(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over each run of ``width`` values, from runs of half the length."""
    n = 1
    while n < width:
        step = min(n, width - n)
        values, n = join(values[:-step], values[step:]), n + step
    return values


def windows(texts: list[str], width: int) -> dict[str, np.ndarray]:
    """Each window of ``width`` words: its text, hash, place, key and the number and digest of its stretch."""
    words, text, start, stop = spaced_words(texts)
    key_words = min(KEY_WORDS, width)
    together = lambda a, b: mix(a * _ODD + b)
    whole = np.flatnonzero(text[: max(len(text) - width + 1, 0)] == text[width - 1 :])
    key = _over_runs(_over_runs(words, key_words, together), width - key_words + 1, np.minimum)[whole]
    window, text_of = _over_runs(words, width, together)[whole], text[whole]
    # A stretch ends where the key changes, or with as many windows as can hold one run.
    new = np.ones(len(whole), bool)
    new[1:] = (key[1:] != key[:-1]) | (text_of[1:] != text_of[:-1])
    number = np.arange(len(whole))
    place = number - np.maximum.accumulate(np.where(new, number, 0))
    place %= width - key_words + 1
    opens = np.flatnonzero(place == 0)
    digest = mix(np.add.reduceat(mix(window + place.astype(np.uint64) * _ODD), opens)) if len(opens) else window
    first = whole - np.searchsorted(text, text_of)
    return {
        "text": text_of, "window": window, "key": key, "first": first, "last": first + width,
        "start": start[whole], "stop": stop[whole + width - 1], "opens": opens,
        "stretch": np.cumsum(place == 0) - 1, "digest": digest,
    }


def _batch(schema: str, columns: list[pa.Array | np.ndarray]) -> pa.RecordBatch:
    signed = (c.view(np.int64) if isinstance(c, np.ndarray) else c for c in columns)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in signed], [x.split()[0] for x in schema.split(", ")])


def _stretches(texts: DataFrame, width: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            w = windows([t or "" for t in batch["text"].to_pylist()], width)
            a = w["opens"]
            b = np.append(a[1:], len(w["key"]))[: len(a)] - 1
            names = (batch[c].take(pa.array(w["text"][a])) for c in ("doc_id", "node"))
            yield _batch(
                _STRETCHES,
                [*names, w["key"][a], w["digest"], w["first"][a], w["last"][b], w["start"][a], w["stop"][b]],
            )

    return texts.mapInArrow(found, _STRETCHES)


def _windows_of(texts: DataFrame, width: int) -> DataFrame:
    """The single windows of those stretches of each text whose first words are listed in ``chosen``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            w = windows([t or "" for t in batch["text"].to_pylist()], width)
            lists = batch["chosen"]
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            wanted = (text << 32) + lists.flatten().to_numpy(zero_copy_only=False)
            a = w["opens"]
            here = np.isin((w["text"][a] << 32) + w["first"][a], wanted)[w["stretch"]]
            names = (batch[c].take(pa.array(w["text"][here])) for c in ("doc_id", "node"))
            places = (w[c][here] for c in ("first", "last", "start", "stop"))
            yield _batch(_WINDOWS, [*names, w["digest"][w["stretch"][here]], w["window"][here], *places])

    return texts.mapInArrow(found, _WINDOWS)


def _with_earliest(rows: DataFrame, name: str, width: int) -> DataFrame:
    """``rows`` with ``source``, the document of the earliest row of that name, and whether it makes the row a repeat."""
    rank = F.struct(F.isnull("doc_id").alias("last_of_all"), "doc_id", "node", F.col("first").alias("place"))
    firsts = rows.groupBy(name).agg(F.min(rank).alias("earliest"))
    same_text = F.equal_null("doc_id", "earliest.doc_id") & (F.col("node") == F.col("earliest.node"))
    again = ~same_text | (F.col("first") - F.col("earliest.place") >= width)
    return rows.join(firsts, name).select(*rows.columns, F.col("earliest.doc_id").alias("source"), again.alias("again"))


def _of_several(rows: DataFrame, name: str) -> DataFrame:
    """The rows whose ``name`` another row has too."""
    return rows.join(rows.groupBy(name).count().where("count > 1").select(name), name)


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages met earlier: doc_id, node (the text's 64-bit name), start, stop, n_words, first_doc_id.

    ``first_doc_id`` is the earliest document that holds some of the passage.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", text_node(F.col("text")).alias("node"), "text")
    # What is read several times is set apart, so that texts are cut into words no more often than needed.
    shared = _of_several(_stretches(texts, least_words), "key").checkpoint()
    stretches = _with_earliest(shared, "digest", least_words).checkpoint()
    chosen = (
        _of_several(stretches.where("not again"), "key")
        .groupBy(F.col("doc_id").alias("id"), F.col("node").alias("text_node"))
        .agg(F.collect_set("first").alias("chosen"))
    )
    parts = texts.join(chosen, (F.col("node") == F.col("text_node")) & F.equal_null("doc_id", "id"))
    single = _windows_of(parts.select("doc_id", "node", "text", "chosen"), least_words)
    single = _with_earliest(single, "window", least_words).where("again").checkpoint()
    # What a stretch repeats may itself stand in a still earlier document.
    older = single.groupBy("digest").agg(F.min("source").alias("older"))
    whole = stretches.where("again").join(older, "digest", "left").withColumn("source", F.least("source", "older"))
    columns = ["doc_id", "node", "first", "last", "start", "stop", "source"]
    by_place = Window.partitionBy("doc_id", "node").orderBy("first")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    passage = F.sum(F.when(F.col("first") <= reached, 0).otherwise(1)).over(by_place)
    return (
        whole.select(columns)
        .union(single.select(columns))
        .withColumn("passage", passage)
        .groupBy("doc_id", "node", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            (F.max("last") - F.min("first")).alias("n_words"),
            F.min("source").alias("first_doc_id"),
        )
        .drop("passage")
    )


def without_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; rows of which nothing is left are dropped.

    ``n_chars`` follows the text where the table has it.
    """
    cuts = (
        repeated_passages(docs, least_words)
        .groupBy("doc_id", "node")
        .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("_cuts"))
        .withColumnsRenamed({"doc_id": "_id", "node": "_node"})
    )
    whole = docs.select(F.struct("*").alias("_row"), "doc_id", "text")
    joined = whole.join(cuts, F.equal_null("doc_id", "_id") & (text_node(F.col("text")) == F.col("_node")), "left")
    rest = F.aggregate(
        "_cuts",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda acc, c: F.struct(
            F.concat(acc["text"], F.substr("text", (acc["at"] + 1).cast("int"), (c["start"] - acc["at"]).cast("int"))).alias("text"),
            c["stop"].alias("at"),
        ),
        lambda acc: F.concat(acc["text"], F.substr("text", (acc["at"] + 1).cast("int"))),
    )
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(rest)
    new = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    gone = F.col("_cuts").isNotNull() & (F.trim(F.regexp_replace(text, r"\s+", " ")) == "")
    return joined.where(~gone).select(
        *(new[c].alias(c) if c in new else F.col("_row").getField(c).alias(c) for c in docs.columns)
    )
