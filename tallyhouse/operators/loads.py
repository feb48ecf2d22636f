"""Keyed loading: which loads count, upsert by key, and what each load did.

The raw layer is an upsert of every completed load, applied in ascending
load id.  Applying loads one after another and keeping, per key, the row of
the latest load that held it give the same table, so the batch form here is a
single window over the key: one shuffle however many loads there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_ID = "load_id"
COMPLETED = "completed"
NEXT_LOAD_ID = "next_load_id"

#: Rows of a large table that one task orders or groups.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks should share the rows; counting them costs a scan that reads no wide column."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows clustered by ``keys``, over more tasks the more rows there are.

    A task's memory then stays the same at any size of the table.
    """
    return rows.repartition(tasks_for(rows), *keys)


def completed_loads(load_runs: DataFrame, up_to: str | None = None) -> DataFrame:
    """Load ids of the loads that count: status ``completed``, optionally at most ``up_to``."""
    loads = load_runs.where(F.col("status") == COMPLETED)
    if up_to is not None:
        loads = loads.where(F.col(LOAD_ID) <= F.lit(up_to))
    return loads.select(LOAD_ID)


def counting_rows(rows: DataFrame, load_runs: DataFrame, up_to: str | None = None) -> DataFrame:
    """Rows delivered by counting loads.

    The load log holds one row per weekly load, so Spark broadcasts it by its
    measured size and the semi join runs without shuffling ``rows``.  The
    ``up_to`` bound is also applied to ``rows`` directly so that it reaches the
    Parquet scan as a pushed filter.
    """
    if up_to is not None:
        rows = rows.where(F.col(LOAD_ID) <= F.lit(up_to))
    return rows.join(completed_loads(load_runs, up_to), LOAD_ID, "left_semi")


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_col: str = LOAD_ID) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows sharing key and load are copies, so which copy wins does not matter.
    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so only one row per key and input partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def null_key_guard(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the query on a NULL key instead of loading it.

    ``raise_error`` runs inside the same projection, so checking costs no
    extra pass over the data.
    """
    cond: Column | None = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return rows.withColumn(
        keys[0],
        F.when(cond, F.raise_error(F.lit(f"null key in {', '.join(keys)}"))).otherwise(F.col(keys[0])),
    )


def load_report(rows: DataFrame, key: str, table_name: str) -> DataFrame:
    """Per load: rows received, keys new to the table, keys already held.

    ``rows`` are the counting rows of one table.  The rows are clustered by
    key once; the per-(key, load) count and the first-load window both reuse
    that clustering, so the report costs a single shuffle of two columns.
    """
    pairs = (
        spread(rows.select(key, LOAD_ID), key)
        .groupBy(key, LOAD_ID)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_first", F.min(LOAD_ID).over(Window.partitionBy(key)))
    )
    return pairs.groupBy(LOAD_ID).agg(
        F.lit(table_name).alias("table_name"),
        F.sum("n").alias("rows_received"),
        F.count_if(F.col(LOAD_ID) == F.col("_first")).alias("keys_inserted"),
        F.count_if(F.col(LOAD_ID) != F.col("_first")).alias("keys_updated"),
    ).select("table_name", LOAD_ID, "rows_received", "keys_inserted", "keys_updated")


def next_counting_load(loads: DataFrame, load_runs: DataFrame) -> DataFrame:
    """For each load id in ``loads``, the smallest greater counting load id.

    Both inputs are load logs (one row per load), so the range lookup is a
    small join on the load ids themselves.
    """
    done = completed_loads(load_runs).withColumnRenamed(LOAD_ID, "next_load_id")
    return (
        loads.select(LOAD_ID)
        .distinct()
        .join(done, F.col("next_load_id") > F.col(LOAD_ID), "left")
        .groupBy(LOAD_ID)
        .agg(F.min("next_load_id").alias("next_load_id"))
    )


def key_versions(rows: DataFrame, key: str) -> DataFrame:
    """One row per (key, load) with the load id of the key's next version (or NULL).

    Rows are clustered by key once; de-duplication of copies and the
    ordering window both reuse that clustering.
    """
    one = spread(rows, key).dropDuplicates([key, LOAD_ID])
    w = Window.partitionBy(key).orderBy(LOAD_ID)
    return one.withColumn(NEXT_LOAD_ID, F.lead(LOAD_ID).over(w)).withColumn("prev_load_id", F.lag(LOAD_ID).over(w))
