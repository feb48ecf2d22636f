"""Taking back a load as if it had never been delivered.

The withdrawn loads are kept in a table of their own in the raw database, so
that every later publishing of the same layers leaves them out too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.loads import LOAD_ID, completed_loads
from tallyhouse.plans.models import ShopModels
from tallyhouse.plans.refresh import publish_warehouse
from tallyhouse.sources.tables import publish_table

WITHDRAWN = "withdrawn_loads"
#: Layers without the withdrawn loads, unless others are named; they stand beside the complete ones.
CORRECTED_LAYERS = ("raw_corrected", "prep_corrected", "prod_corrected")
MART_KEYS = {"dim_customers": "customer_id", "fct_orders": "order_id"}
EFFECTS_SCHEMA = "mart string, row_key bigint, effect string, columns_changed array<string>"


def withdrawn_loads(spark: SparkSession, source_dir: str, raw_db: str) -> frozenset[str]:
    """Loads of a source folder that were withdrawn from the layers of ``raw_db``; a part of the short load log."""
    if not spark.catalog.tableExists(f"{raw_db}.{WITHDRAWN}"):
        return frozenset()
    rows = spark.table(f"`{raw_db}`.`{WITHDRAWN}`").where(F.col("source") == source_dir)
    return frozenset(r[LOAD_ID] for r in rows.collect())


def largest_load(m: ShopModels) -> str | None:
    """The completed load with most order rows; of several, the latest."""
    rows = m.counting("orders").groupBy(LOAD_ID).count()
    found = completed_loads(m.load_runs).join(rows, LOAD_ID, "left")
    first = found.orderBy(F.coalesce("count", F.lit(0)).desc(), F.desc(LOAD_ID)).first()
    return first[LOAD_ID] if first else None


def _effects(mart: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of a mart that vanish or change."""
    key = MART_KEYS[mart]
    old = before.select(F.col(key).alias("row_key"), F.struct("*").alias("old"))
    new = after.select(F.col(key).alias("row_key"), F.struct("*").alias("new"))
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in before.columns]
    gone = F.col("new").isNull()
    return (
        old.join(new, "row_key", "left")
        .select(
            F.lit(mart).alias("mart"),
            F.col("row_key").cast("bigint"),
            F.when(gone, "removed").otherwise("changed").alias("effect"),
            F.when(gone, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing))).alias("columns_changed"),
        )
        .where((F.col("effect") == "removed") | (F.size("columns_changed") > 0))
    )


def withdraw_load(
    spark: SparkSession, source_dir: str, load_id: str | None = None, databases: tuple[str, str, str] = CORRECTED_LAYERS
) -> DataFrame:
    """Publish all layers without ``load_id`` and return the mart rows that this changes or removes.

    Keys fall back to their version from the latest other load.  A load that
    is unknown or never completed changes nothing.  Withdrawing a load again
    gives the same answer.
    """
    everything = ShopModels(spark, source_dir)
    load_id = load_id if load_id is not None else largest_load(everything)
    if load_id is None or completed_loads(everything.load_runs).where(F.col(LOAD_ID) == load_id).isEmpty():
        return spark.createDataFrame([], EFFECTS_SCHEMA)
    raw_db, _, prod_db = databases
    others = withdrawn_loads(spark, source_dir, raw_db) - {load_id}
    entry = spark.createDataFrame([(source_dir, load_id)], f"source string, {LOAD_ID} string")
    if spark.catalog.tableExists(f"{raw_db}.{WITHDRAWN}"):
        entry = spark.table(f"`{raw_db}`.`{WITHDRAWN}`").union(entry).distinct()
    publish_table(entry, WITHDRAWN, raw_db)
    publish_warehouse(ShopModels(spark, source_dir, without=others | {load_id}), databases)
    before = ShopModels(spark, source_dir, without=others)
    marts = {"dim_customers": before.dim_customers, "fct_orders": before.fct_orders}
    return reduce(DataFrame.unionByName, (_effects(k, v, spark.table(f"`{prod_db}`.`{k}`")) for k, v in marts.items()))
