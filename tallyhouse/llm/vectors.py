"""Exact top-k search by inner product: columnar branch and bound over whole tables of vectors.

Queries are taken in blocks of bounded size.  Each block goes to all tasks,
which hold their candidates column-wise.  Products are summed over one block of
dimensions after another.  After each, the length of what remains of both
vectors bounds what a candidate can still gain; those that can't reach the
query's k-th best score so far are dropped, and the rest are compacted.

Vectors that are null, or hold null or non-finite components, take no part.
Products of very long vectors, which doubles can't hold exactly, are summed as
whole numbers of any size; a score beyond a 64-bit number is cut to it.  Every row is a candidate,
repeated ones too; of several query rows with one id the smallest vector is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the tasks at a time, and dimensions summed at a time.
QUERY_BLOCK = 8192
DIMENSIONS = 16
#: Candidates held column-wise at a time.
CANDIDATES = 16384
#: Products of vectors shorter than this are exact as doubles.
LONG = 2.0**26
LARGEST = 2**63 - 1


def _remaining(x: np.ndarray) -> np.ndarray:
    """For each vector, the length of what lies from each dimension block on."""
    squares = np.add.reduceat(np.square(x), np.arange(0, x.shape[1], DIMENSIONS), axis=1)
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to smaller ids."""
    if len(ids) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search(
    query_ids: np.ndarray, queries: np.ndarray, blocks: Iterable[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each query, ids and scores of its k best over all blocks of (ids, vectors), itself left out."""
    best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in query_ids]
    floor = np.full(len(query_ids), -np.inf)
    rest_q = _remaining(queries)
    for ids, vectors in blocks:
        columns, rest_v = np.ascontiguousarray(vectors.T), _remaining(vectors)
        for a in range(0, len(query_ids), 256):
            first = queries[a : a + 256, :DIMENSIONS] @ columns[:DIMENSIONS]
            for q in range(a, min(a + 256, len(query_ids))):
                scores, alive = first[q - a], None
                for b in range(1, rest_q.shape[1]):
                    mass = rest_v[:, b] if alive is None else rest_v[alive, b]
                    able = np.flatnonzero(scores + mass * (rest_q[q, b] * (1 + 1e-12)) >= floor[q])
                    if alive is not None or len(able) < len(ids) // 2:
                        scores, alive = scores[able], able if alive is None else alive[able]
                    d = slice(b * DIMENSIONS, (b + 1) * DIMENSIONS)
                    part = columns[d] if alive is None else columns[d][:, alive]
                    scores = scores + queries[q, d] @ part
                found = ids if alive is None else ids[alive]
                keep = (scores >= floor[q]) & (found != query_ids[q])
                best[q] = _best(
                    np.concatenate([best[q][0], found[keep]]), np.concatenate([best[q][1], scores[keep]]), k
                )
                if len(best[q][0]) == k:
                    floor[q] = best[q][1][-1]
    return [x[0] for x in best], [x[1] for x in best]


def _scaled(vectors: DataFrame, scale: float) -> DataFrame:
    x = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select("vec_id", x.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _is_long(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(np.square(vectors).sum(axis=1)) >= LONG


def _whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in v] for v in vectors.tolist()], object).reshape(vectors.shape)


def search_exactly(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The same as ``search`` over one block, for components of any size."""
    best_ids, best_scores, candidates = [], [], _whole_numbers(vectors)
    for query_id, query in zip(query_ids.tolist(), _whole_numbers(queries)):
        others = np.flatnonzero(ids != query_id)
        scores = candidates[others].dot(query)
        order = sorted(range(len(others)), key=lambda i: (-scores[i], ids[others[i]]))[:k]
        best_ids.append(ids[others[order]])
        best_scores.append(np.array([max(-LARGEST, min(scores[i], LARGEST)) for i in order], np.int64))
    return best_ids, best_scores


def top_by_inner_product(vectors: DataFrame, every: int = 20, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The k best other vectors of each whose id is divisible by ``every``.

    Components are floor(scale * x); the score is their integer inner product.
    Returns query_id, rank (from 1), vec_id, score.  Vectors of different
    lengths are never compared with each other.
    """
    spark = vectors.sparkSession
    rows = _scaled(vectors.select("vec_id", "embedding"), scale)
    queries = rows.where(F.col("vec_id") % every == 0)
    sizes = queries.groupBy(F.size("x").alias("width")).count().where("width > 0").collect()
    schema = "query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for width, n in sizes:
        blocks = -(-n // QUERY_BLOCK)
        alike = rows.where(F.size("x") == width)
        for block in range(blocks):
            mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block
            table = alike.where((F.col("vec_id") % every == 0) & mine).groupBy("vec_id").agg(F.min("x").alias("x")).toArrow()
            sent = spark.sparkContext.broadcast(
                (table["vec_id"].to_numpy(), _matrix(table["x"].combine_chunks()).astype(np.float64))
            )

            def nearest(batches: Iterator[pa.RecordBatch], sent=sent, width=width) -> Iterator[pa.RecordBatch]:
                query_ids, q = sent.value

                long_q, found_here = _is_long(q), []

                def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                    for b in batches:
                        for a in range(0, b.num_rows, CANDIDATES):
                            piece = b.slice(a, CANDIDATES)
                            ids, vectors = piece["vec_id"].to_numpy(), _matrix(piece["x"])
                            long_v = _is_long(vectors)
                            for some_q, some_v in ((~long_q, long_v), (long_q, np.ones(len(ids), bool))):
                                if some_q.any() and some_v.any():
                                    more = search_exactly(query_ids[some_q], q[some_q], ids[some_v], vectors[some_v], k)
                                    found_here.append((query_ids[some_q], *more))
                            yield (ids[~long_v], vectors[~long_v]) if long_v.any() else (ids, vectors)

                usual = search(query_ids[~long_q], q[~long_q], parts(), k)
                for asked, ids, scores in [(query_ids[~long_q], *usual), *found_here]:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(asked, [len(x) for x in ids])),
                            pa.array(np.concatenate([*ids, np.zeros(0, np.int64)])),
                            pa.array(np.concatenate([*(x.astype(np.int64) for x in scores), np.zeros(0, np.int64)])),
                        ],
                        ["query_id", "vec_id", "score"],
                    )

            found = found.union(alike.mapInArrow(nearest, schema))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
