"""The tree of common beginnings of conversations, with what sharing them saves.

Each distinct sequence of first turns is a node.  A trainer that computes a
shared beginning once saves its tokens for every further conversation.

Conversations are sorted by their turns across the cluster, so all that share
a beginning are neighbours, however many they are.  The order is cut into
shards of bounded size.  A shard holds its part of the tree as balanced
parentheses, a pair for each node: the matching one closes the subtree, found
through least depths of blocks; counts of pairs without content are leaves,
and running sums give members and savings.

Only the outline of a shard, the path of its first and of its last
conversation, can go on in a neighbour.  These few nodes are merged in order
with a stack.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import ensure_checkpoint_dir

#: A shard is closed when it holds as many turns.
SHARD_TURNS = 1_000_000

_NODE = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE_SCHEMA = f"{_NODE}, parent_conv_id long, parent_key binary, key binary"
SHARD_SCHEMA = f"{NODE_SCHEMA}, part int, shard int, place int, turn binary, chars long, ends binary"
_EMPTY = hashlib.sha256().hexdigest()


def closing(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Balanced parentheses of a tree, given its nodes' depths in preorder.

    Returns the bits (1 opens a node) and each node's opening and closing place.
    """
    nodes = np.arange(len(depths))
    opens = 2 * nodes - depths
    bits = np.zeros(2 * len(depths), np.int8)
    bits[opens] = 1
    least = [np.cumsum(2 * bits.astype(np.int64) - 1)]
    while len(least[-1]) > 1:
        level = least[-1]
        if len(level) % 2:
            level = least[-1] = np.append(level, level[-1])
        least.append(np.minimum(level[::2], level[1::2]))

    block, found = opens + 1, np.full(len(depths), len(least) - 1)
    looking = np.ones(len(depths), bool)
    for height, level in enumerate(least[:-1]):  # up, until a block further on comes down to the node's own depth
        odd = np.flatnonzero(looking & (block % 2 == 1))
        hit = level[block[odd]] <= depths[odd]
        found[odd[hit]], looking[odd[hit]] = height, False
        block[odd[~hit]] += 1
        block[looking] //= 2
    for height in range(len(least) - 1, 0, -1):  # and down to the first place that does
        inside = np.flatnonzero(found >= height)
        left = 2 * block[inside]
        block[inside] = left + (least[height - 1][left] > depths[inside])
    return bits, opens, block


def _outline_key(key: bytes, turn: bytes) -> bytes:
    return hashlib.md5(key + turn).digest()


def _smallest(ids: np.ndarray, first: np.ndarray, stop: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Least id from ``first`` up to ``stop`` for each node; nodes of one depth don't overlap."""
    out = np.zeros(len(depths), np.int64)
    ids = np.append(ids, ids[-1])
    order = np.argsort(depths, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        out[nodes] = np.minimum.reduceat(ids, np.column_stack([first[nodes], stop[nodes]]).reshape(-1))[::2]
    return out


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, chars: np.ndarray) -> dict[str, list]:
    """Nodes of a shard: whole ones, and those of its outline with what they own in this shard.

    ``ids`` and ``lengths`` describe conversations sorted by their turns, then
    id; ``turns`` (16 bytes each) and ``chars`` hold all their turns in a row.
    """
    start = np.cumsum(lengths) - lengths
    conv = np.repeat(np.arange(len(ids)), lengths)
    at = np.arange(len(turns)) - start[conv]
    before = start[conv] - np.append(0, lengths)[conv] + at
    known = (conv > 0) & (at < np.append(0, lengths)[conv])
    known[known] = turns[np.flatnonzero(known)] == turns[before[known]]
    strange = np.append(0, np.cumsum(~known))
    new = strange[1:] - strange[start[conv]] > 0  # from the first turn on that differs from the conversation before

    depths = np.append(0, at[new] + 1)
    turn = np.append(np.zeros(1, turns.dtype), turns[new])
    chars = np.append(0, chars[new])
    n = len(depths)
    bits, opens, closes = closing(depths)
    size = (closes - opens + 1) // 2
    last = np.arange(n) + size
    leaf_rank = np.append(0, np.cumsum(np.append((bits[:-1] == 1) & (bits[1:] == 0), False)))
    leaves = leaf_rank[closes] - leaf_rank[opens]

    end = np.cumsum(np.bincount(conv[new], minlength=len(ids)))  # the node at which each conversation ends
    own = np.bincount(end, minlength=n)
    members = np.append(0, np.cumsum(own))
    n_convs = members[last] - members[:-1]
    conv_id = _smallest(ids, members[:-1], members[last], depths)
    savings = np.append(0, np.cumsum((n_convs - 1) * chars))
    saved = savings[last] - savings[:-1]

    by_depth = np.sort(depths * n + np.arange(n))
    parent = by_depth[np.searchsorted(by_depth, (depths - 1) * n + np.arange(n)) - 1] % n
    parent[0] = -1
    children = np.bincount(parent[1:], minlength=n)

    outline = np.zeros(n, bool)
    outline[: lengths[0] + 1] = True
    outline[by_depth[np.searchsorted(by_depth, (np.arange(lengths[-1] + 1) + 1) * n) - 1] % n] = True
    inner = np.flatnonzero(~outline & np.append(False, outline[parent[1:]]))
    held = np.zeros((4, n), np.int64)  # what the outline's own conversations and whole subtrees add to it
    held[0] = own
    for row, values in zip(held, (n_convs, np.ones(n, np.int64), leaves, saved)):
        np.add.at(row, parent[inner], values[inner])
    for values, row in zip((n_convs, children, leaves, saved), held):
        values[outline] = row[outline]

    keys: dict[int, bytes] = {}
    for i in np.flatnonzero(outline).tolist():
        keys[i] = _outline_key(keys[int(parent[i])], turn[i].tobytes()) if i else _outline_key(b"", b"")
    digests, pieces = [_EMPTY] * n, [None] * n
    for i in np.flatnonzero(own).tolist():
        told = ",".join(map(str, ids[members[i] : members[i] + own[i]].tolist())).encode()
        if outline[i]:
            pieces[i] = told
        else:
            digests[i] = hashlib.sha256(told).hexdigest()
    known_parent = ~outline & np.append(False, ~outline[parent[1:]])
    return {
        "conv_id": conv_id, "depth": depths, "n_convs": n_convs, "n_children": children, "n_leaves": leaves,
        "saved_tokens": saved, "ends_sha256": digests,
        "parent_conv_id": pa.array(conv_id[parent], pa.int64(), mask=~known_parent),
        "parent_key": [keys.get(p) for p in parent.tolist()], "key": [keys.get(i) for i in range(n)],
        "place": np.arange(n), "turn": [t.tobytes() if o else None for t, o in zip(turn, outline.tolist())],
        "chars": chars, "ends": pieces,
    }


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _shards(source: Iterator[pa.RecordBatch], turns_in_shard: int) -> Iterator[pa.RecordBatch]:
    schema, part, shard = _arrow_schema(SHARD_SCHEMA), TaskContext.get().partitionId(), 0
    waiting: list[pa.RecordBatch] = []

    def close() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        lengths = table["path"].combine_chunks().value_lengths().to_numpy()
        turns = b"".join(table["path"].combine_chunks().flatten().to_pylist())
        nodes = shard_nodes(
            table["conv_id"].to_numpy(), lengths.astype(np.int64), np.frombuffer(turns, "V16"),
            table["chars"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64),
        )
        n = len(nodes["depth"])
        nodes |= {"part": np.full(n, part), "shard": np.full(n, shard)}
        whole = pa.Table.from_pydict({f.name: pa.array(nodes[f.name], f.type) for f in schema}, schema)
        yield from whole.to_batches(max_chunksize=50_000)

    held = 0
    for batch in source:
        if batch.num_rows:
            waiting.append(batch)
            held += len(batch.column("path").flatten())
        if held >= turns_in_shard:
            yield from close()
            waiting, held, shard = [], 0, shard + 1
    if waiting:
        yield from close()


class _Open:
    """A node of the outline whose subtree may still go on."""

    def __init__(self, row: dict) -> None:
        self.row = row | {"n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, row: dict) -> None:
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            self.row[name] += row[name]
        self.row["conv_id"] = min(self.row["conv_id"], row["conv_id"])
        if row["ends"] is not None:
            self.digest.update(b"," * self.begun + row["ends"])
            self.begun = True

    def close(self) -> dict:
        self.row["n_leaves"] = self.row["n_leaves"] or 1
        self.row["saved_tokens"] += (self.row["n_convs"] - 1) * self.row["chars"]
        return self.row | {"ends_sha256": self.digest.hexdigest()}


def _merged(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outlines in order, each shard's in preorder, as whole nodes."""
    schema = _arrow_schema(NODE_SCHEMA)
    path: list[_Open] = []
    done: list[dict] = []

    def close_to(depth: int) -> None:
        while len(path) > depth:
            node = path.pop().close()
            done.append(node)
            if path:
                path[-1].add(node | {"n_children": 1, "ends": None})

    for batch in source:
        for i in range(batch.num_rows):  # row by row: the ends of a frequent conversation are long
            row = batch.slice(i, 1).to_pylist()[0]
            depth = row["depth"]
            if depth >= len(path) or path[depth].row["turn"] != row["turn"]:
                close_to(depth)
                path.append(_Open(row))
            path[depth].add(row)
        yield pa.RecordBatch.from_pylist(done, schema)
        done.clear()
    close_to(0)
    yield pa.RecordBatch.from_pylist(done, schema)


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, turns_in_shard: int = SHARD_TURNS
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    * ``conv_id``: smallest conversation that begins so; ``depth``: its turns;
      ``parent_conv_id``: the same of the beginning one turn shorter.
    * ``n_convs``: conversations that begin so; ``n_children``: beginnings one
      turn longer; ``n_leaves``: longest ones among all that go on from here.
    * ``saved_tokens``: characters that need not be read again, in all
      beginnings from here on.
    * ``ends_sha256``: digest of the ids, in order and joined by commas, of the
      conversations that end here.  A list could outgrow a row.

    Turns follow ``turn``, null first, and of equal ones the digest of role
    and text.  A null role or text is empty.  ``conversations`` (conv_id) may
    name some without turns.  Rows without a conv_id belong to none and are
    left out; other columns are ignored.  An empty table has no nodes.

    A conversation takes 24 bytes of one task's memory for each turn.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            "turn",
            F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))).alias("digest"),
            F.length(text).alias("chars"),
        ).alias("told"),
    )
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        told = told.unionByName(silent.distinct(), allowMissingColumns=True)
    shards = (
        told.groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
        .select("conv_id", F.col("told.digest").alias("path"), F.col("told.chars").alias("chars"))
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .mapInArrow(lambda batches: _shards(batches, turns_in_shard), SHARD_SCHEMA)
        .checkpoint()
    )
    outline = shards.where("key IS NOT NULL").repartition(1).sortWithinPartitions("part", "shard", "place")
    outline = outline.mapInArrow(_merged, NODE_SCHEMA).checkpoint()
    names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
    nodes = shards.where("key IS NULL").select(names).unionByName(outline)
    parents = outline.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("outline_conv_id"))
    below = nodes.where("parent_key IS NOT NULL").join(parents, "parent_key")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.where("parent_key IS NULL").select(result).unionByName(
        below.withColumn("parent_conv_id", F.col("outline_conv_id")).select(result)
    )
