"""Near-copies by ProbMinHash: classes of documents whose five-word shingles agree to 0.8 or more.

Each distinct text gets one signature.  A shingle that stands ``n`` times in a
text has weight ``1 + ln n`` and arrives at random registers as a Poisson
process of that rate.  Each register keeps its first arrival, so two texts
agree in a register with their probability Jaccard similarity.  Arrivals after
the time by which all registers are filled are never made.

Registers are joined to bands, and texts that share a band form a bucket.
Instead of all pairs, every text of a bucket is first compared with one other,
the bucket's hub; the exact similarity decides.  Where a bucket's texts are
still in several classes, they are grouped anew by their rarest shingles, as
counted among these texts: two texts of similarity 0.8 share at least one among
the rarest fifth of each.  Texts that only have common phrases in common, or the
same template, don't meet there.  In these small groups, hubs are compared and set aside until no group holds two classes, so
every similar pair that shares a bucket ends in one class.  A text's outline,
the parity of its shingles in 256 cells, bounds how many shingles two texts can
share, so that most pairs of unlike texts are told apart without reading them.

Rows of the same text are copies, whatever their other columns say; a null
text counts as empty.  Texts without words are only compared for equality.
Rows without an id take part, but never name a class that has a row with one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.words import mix, shingles, small_batches, words_of
from tallyhouse.sources.tables import ensure_checkpoint_dir, new_version_id

SIMILARITY = 0.8
#: 20 bands of 4 registers: texts of similarity 0.8 share none with a chance of 1 in 40,000.
BANDS, BAND_REGISTERS = 20, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Text whose arrivals are drawn at a time; a task holds some hundred times as much.
BATCH_BYTES = 1 << 19
#: Hubs that a group of texts with a rare shingle gets at first; each further round has eight times as many.
HUBS = 16

_ID_BITS = np.uint64(52)


def _arrivals(keys: np.ndarray, weights: np.ndarray, text: np.ndarray, until: np.ndarray, out: np.ndarray) -> None:
    """Lets elements arrive at their text's registers up to time ``until``; ``out`` keeps each register's first.

    An entry of ``out`` holds the time in its upper half and the element in its
    lower, so that the smaller entry is the earlier arrival.
    """
    time, made = np.zeros(len(keys)), 0
    while len(keys):
        n = max(1, min(512, (1 << 16) // len(keys)))
        draw = mix(keys[:, None] + np.arange(made + 1, made + n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        wait = -np.log(((draw >> np.uint64(24)).astype(np.float64) + 0.5) * 2.0**-40) / weights[:, None]
        at = time[:, None] + np.cumsum(wait, axis=1)
        live = at <= until[text][:, None]
        register = text[:, None] * REGISTERS + ((draw & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS) >> np.uint64(24)).astype(np.int64)
        entry = at.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        entry |= (keys & np.uint64(0xFFFFFFFF))[:, None]
        np.minimum.at(out, register[live], entry[live])
        more = live[:, -1]
        keys, weights, text, time, made = keys[more], weights[more], text[more], at[more, -1], made + n


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers for each text with shingles, from the shingle hashes of all texts."""
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    out = np.full((len(counts), REGISTERS), np.iinfo(np.uint64).max, np.uint64)
    if not len(hashes):
        return out
    # Texts are taken 4,096 at a time, so that text and shingle sort as one number.
    for a in range(0, len(counts), 4096):
        b = min(a + 4096, len(counts))
        part = slice(offsets[a], offsets[b])
        both = np.sort(((text[part] - a).astype(np.uint64) << _ID_BITS) | (hashes[part] >> np.uint64(12)))
        first = np.flatnonzero(np.diff(both, prepend=~both[:1]))
        times = np.diff(first, append=len(both))
        keys, owner = both[first] & ((np.uint64(1) << _ID_BITS) - np.uint64(1)), (both[first] >> _ID_BITS).astype(np.int64)
        weights = 1 + np.log(times)
        total = np.bincount(owner, weights, b - a)
        until = REGISTERS * (np.log(REGISTERS) + 4) / np.maximum(total, 1)
        block, todo = out[a:b].reshape(-1), total > 0
        while todo.any():
            mine = todo[owner]
            _arrivals(mix(keys[mine]), weights[mine], owner[mine], until, block)
            todo &= (out[a:b] == np.iinfo(np.uint64).max).any(axis=1)
            until = until * 2
    return out & np.uint64(0xFFFFFFFF)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, max_bytes=BATCH_BYTES):
        words = words_of(batch["text"])
        hashes, offsets = shingles(words.hashes(), words.offsets)
        registers = signatures(hashes, offsets).reshape(batch.num_rows, BANDS, BAND_REGISTERS)
        band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), registers.shape[:2])
        for i in range(BAND_REGISTERS):
            band = mix(band * np.uint64(0xD6E8FEB86659FD93) + registers[:, :, i])
        some = np.diff(offsets) > 0
        n = np.where(some, BANDS, 0)
        yield pa.RecordBatch.from_arrays(
            [batch["node"], pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n)]).astype(np.int32), band[some].reshape(-1).view(np.int64))],
            ["node", "bands"],
        )


def outlines(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles of each text, and the parity of their number in each of 256 cells.

    Each cell in which two texts differ holds at least one shingle that only one of them has.
    """
    sizes = np.zeros(len(offsets) - 1, np.int64)
    cells = np.zeros((len(sizes), 256), np.uint8)
    for i in range(len(sizes)):
        own = np.unique(hashes[offsets[i] : offsets[i + 1]])
        sizes[i] = len(own)
        cells[i] = np.bincount((own & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return sizes, np.packbits(cells, axis=1).view(np.int64)


_OUTLINE = ["size", "p0", "p1", "p2", "p3"]


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = words_of(batch["text"])
        sizes, parity = outlines(*shingles(words.hashes(), words.offsets))
        columns = [pa.array(c) for c in (sizes, *np.ascontiguousarray(parity.T))]
        outline = pa.StructArray.from_arrays(columns, _OUTLINE)
        yield pa.RecordBatch.from_arrays([batch["node"], batch["text"], outline], ["node", "text", "outline"])


def _may_be_similar(x: Column, y: Column) -> Column:
    """False only for outlines of texts whose similarity is below the limit."""
    differing = sum((F.bit_count(x[p].bitwiseXOR(y[p])) for p in _OUTLINE[1:]), F.lit(0))
    differing = F.greatest(differing, F.abs(x["size"] - y["size"]))
    return differing * (1 + SIMILARITY) <= (x["size"] + y["size"]) * (1 - SIMILARITY) + 1e-6


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose texts share enough distinct shingles."""
    for batch in small_batches(batches):
        sets = []
        for column in ("text", "other"):
            words = words_of(batch[column])
            hashes, offsets = shingles(words.hashes(), words.offsets)
            sets.append((hashes, offsets))
        (x, at), (y, to) = sets
        keep = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            a, b = np.unique(x[at[i] : at[i + 1]]), np.unique(y[to[i] : to[i + 1]])
            shared = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
            keep[i] = shared >= SIMILARITY * (len(a) + len(b) - shared)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def text_node(text: Column) -> Column:
    """64-bit name of a text; two different texts among a billion share one with a chance of 3 in 100."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar."""
    return (
        pairs.join(texts.select(F.col("node").alias("a"), "text"), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
        .select("a", "b", "text", "other")
        .mapInArrow(_similar, "a long, b long")
    )


def _first_hub_pairs(members: DataFrame) -> DataFrame:
    """Each member (node, bucket) with its bucket's smallest node, so that a group meets few hubs."""
    hubs = members.groupBy("bucket").agg(F.min("node").alias("a"))
    return members.join(hubs, "bucket").where("a < node").select("a", F.col("node").alias("b")).distinct()


def _distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words = words_of(batch["text"])
        hashes, offsets = shingles(words.hashes(), words.offsets)
        lists = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        at = np.cumsum([0, *map(len, lists)]).astype(np.int32)
        held = pa.ListArray.from_arrays(at, np.concatenate(lists).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["node"], batch["component"], held], ["node", "component", "shingles"])


def _rare_buckets(left: DataFrame, compared: DataFrame) -> DataFrame:
    """The texts of ``left`` (node, component) by each of their rare shingles that several components have.

    Only shingles of several components count, from the rarest to the most
    common; ``rest`` is how many of them a text has from this one on.  The first
    shingle that two texts share has all others that they share after it, so
    it is rare: the rest makes up at least 0.8 of either text.
    """
    held = (
        compared.join(left, "node")
        .select("node", "component", "text")
        .mapInArrow(_distinct_shingles, "node long, component long, shingles array<long>")
        .select("node", "component", F.explode("shingles").alias("bucket"))
    )
    common = (
        held.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("bucket", "n")
    )
    most_common_first = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("bucket"))
    ranked = held.select("node", "bucket").join(common, "bucket").withColumn("rest", F.row_number().over(most_common_first))
    rare = (
        ranked.join(compared.select("node", "outline"), "node")
        .where(F.col("rest") >= SIMILARITY * F.col("outline.size") - 1e-6)
        .join(left, "node")
        .select("node", "component", "bucket", "rest", "outline")
        .checkpoint()
    )
    return _without_repeated_buckets(_with_partners(rare))


def _least_shared(x_size: Column, y_size: Column) -> Column:
    """How many shingles two similar texts of these sizes share at least."""
    return (x_size + y_size) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6


def _with_partners(members: DataFrame) -> DataFrame:
    """Leaves out members with too short a rest to be similar to even the smallest text of their bucket."""
    size = F.col("outline.size")
    smallest = members.groupBy("bucket").agg(F.min(size).alias("smallest"))
    partner = F.greatest("smallest", SIMILARITY * size)
    return members.join(smallest, "bucket").where(F.col("rest") >= _least_shared(size, partner)).drop("smallest")


def _without_repeated_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets with several components; of buckets that hold the same texts, only the rarest shingle's."""
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.count("*").alias("n"),
        F.bit_xor("node").alias("nodes"),
        F.max("rest").alias("rest"),
    )
    first = buckets.where("low < high").groupBy("n", "nodes").agg(F.max_by("bucket", "rest").alias("bucket"))
    return members.join(first.select("bucket"), "bucket")


def _split_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component."""
    ends = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(ends.where("low < high").select("bucket"), "bucket")


def _hubs(members: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` members of each bucket."""
    order = F.xxhash64("node", "bucket")
    return (
        members.groupBy("bucket", F.pmod(order, F.lit(n)).alias("slot"))
        .agg(F.min(F.struct("node", "component", "rest", "outline")).alias("hub"))
        .select("bucket", "hub")
    )


def _hub_pairs(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each member with those hubs of its bucket that are in another component and may be similar."""
    unlike = F.col("hub.component") != F.col("component")
    # All shingles that two texts share are in the rest of the first one.
    enough = F.least("hub.rest", "rest") >= _least_shared(F.col("hub.outline.size"), F.col("outline.size"))
    return (
        members.join(hubs, "bucket")
        .where(unlike & enough & _may_be_similar(F.col("hub.outline"), F.col("outline")))
        .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))
        .distinct()
    )


def _renamed(table: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``table`` with the names in ``column`` replaced by those of ``merged`` (was, name), where it has one."""
    joined = table.join(merged.withColumnRenamed("was", column), column, "left")
    return joined.withColumn(column, F.coalesce("name", column)).drop("name")


def similar_text_classes(docs: DataFrame) -> DataFrame:
    """(node, component) of every distinct text that has near-copies among the others, and of some that have none."""
    folder = f"{ensure_checkpoint_dir(docs.sparkSession).rstrip('/')}/compared_texts/{new_version_id()}"
    texts = docs.select(text_node(F.col("text")).alias("node"), "text")
    buckets = (
        texts.mapInArrow(_bands, "node long, bands array<long>")
        .select("node", F.explode("bands").alias("bucket"))
        .distinct()
    )
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = buckets.join(shared, "bucket").checkpoint()
    # Only texts that share a bucket are compared; they are set apart once.
    texts.join(members.select("node").distinct(), "node").dropDuplicates(["node"]).select("node", "text").mapInArrow(
        _outlined, f"node long, text string, outline struct<{', '.join(f'{p}: long' for p in _OUTLINE)}>"
    ).write.parquet(folder)
    compared = docs.sparkSession.read.parquet(folder)
    classes = connected_components(_verified(_first_hub_pairs(members), compared))
    now = members.join(classes, "node", "left").select(
        "node", "bucket", F.coalesce("component", "node").alias("component")
    )
    left = _split_buckets(now).select("node", "component").distinct().checkpoint()
    if left.isEmpty():
        return classes
    # Texts without a link so far are classes of their own.
    classes = classes.union(left.join(classes, "node", "left_anti"))
    left, n = _rare_buckets(left, compared).checkpoint(), HUBS
    while not left.isEmpty():
        hubs = _hubs(left, n)
        links = _verified(_hub_pairs(left, hubs), compared).checkpoint()
        left = left.join(hubs.select("bucket", "hub.node"), ["bucket", "node"], "left_anti")
        if not links.isEmpty():
            # Whole classes are linked: a small graph.
            name = classes.withColumnsRenamed({"node": "a", "component": "x"})
            other = classes.withColumnsRenamed({"node": "b", "component": "y"})
            between = links.join(name, "a").join(other, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
            merged = connected_components(between).withColumnsRenamed({"node": "was", "component": "name"})
            classes = _renamed(classes, "component", merged).select("node", "component").checkpoint()
            left = _renamed(left, "component", merged)
        left, n = _split_buckets(left).checkpoint(), 8 * n
    return classes


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, class_id (the smallest id among its near-copies), class_rows, and whether it is kept.

    The row kept is the one that names its class.
    """
    rows = docs.select("doc_id", text_node(F.col("text")).alias("node"))
    classes = similar_text_classes(docs)
    placed = rows.join(classes, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    heads = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_rows"))
    return placed.join(heads, "component").select(
        "doc_id", "class_id", "class_rows", F.equal_null("doc_id", "class_id").alias("kept")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class: that of the smallest id, then the smallest text.

    Rows alike in every column but repeated are left once as well.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(
        F.struct("*").alias("_all"), "doc_id", text_node(F.col("text")).alias("_node"), F.xxhash64(*columns).alias("_row")
    )
    order = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "_node", "_row")
    small = keyed.select("_node", "_row", order.alias("_order"))
    classes = similar_text_classes(docs).select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    placed = small.join(classes, "_node", "left").withColumn("_component", F.coalesce("_component", "_node"))
    heads = placed.groupBy("_component").agg(F.min("_order").alias("head"), F.count("*").alias("n"))
    kept = keyed.join(heads.select("head._node", "head._row").distinct(), ["_node", "_row"], "left_semi")
    repeated = placed.groupBy("_node", "_row").count().where("count > 1").select("_node", "_row")
    once = kept.join(repeated, ["_node", "_row"], "left_anti")
    several = kept.join(repeated, ["_node", "_row"], "left_semi").dropDuplicates(["_node", "_row"])
    return once.union(several).select("_all.*")
