"""Streaming jobs over landed extract files.

The customer dimension and the order totals are kept up to date by every
micro-batch (see ``following``).  The other jobs run the append stream of
the orders (see ``changelog``) and state their result over the current table.
``landing`` maps an entity (``customers``, ``orders``, ``order_items``) to the
folder its files land in; ``work`` is a folder for logs and checkpoints.  Re-running a job with the same ``work``
folder resumes each stream from its checkpoint: only files that arrived
since are read, and no load is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.operators import quality
from tallyhouse.plans import staging
from tallyhouse.plans.incremental import CustomerCounts, OrderTotals
from tallyhouse.plans.raw import RAW_COLUMNS
from tallyhouse.streaming.changelog import append_stream, current_table
from tallyhouse.streaming.following import Follower

# Load files read per micro-batch.  The current table doesn't depend on order, so
# grouping arrived loads into one batch gives the same tables as one load per
# batch while paying the per-batch cost less often.
LOADS_PER_BATCH = 10
# The same for the marts that every micro-batch keeps up to date.
FILES_PER_STEP = 26

KEYS = {"customers": "customer_id", "orders": "order_id", "order_items": "order_item_id"}
STAGERS = {
    "customers": staging.stage_customers,
    "orders": staging.stage_orders,
    "order_items": staging.stage_order_items,
}


def landed_schema(spark: SparkSession, path: str) -> StructType:
    """Schema of landed files; ``load_id`` stays text even when it names the folders."""
    fields = [
        StructField(f.name, StringType(), True) if f.name == "load_id" else f
        for f in spark.read.parquet(path).schema.fields
    ]
    return StructType(fields)


def current(
    spark: SparkSession, entity: str, landing: dict[str, str], load_runs: DataFrame, work: str,
    loads_per_batch: int = LOADS_PER_BATCH,
) -> DataFrame:
    """Run the entity's stream to the end of what has landed; return its current table."""
    schema = landed_schema(spark, landing[entity])
    log, checkpoint = f"{work}/{entity}/log", f"{work}/{entity}/checkpoint"
    append_stream(spark, landing[entity], schema, log, checkpoint, loads_per_batch)
    return current_table(spark, log, KEYS[entity], load_runs, list(RAW_COLUMNS[entity]))


def orders_upsert(spark, landing, load_runs, work) -> DataFrame:
    """The raw orders table kept current from the orders stream."""
    return current(spark, "orders", landing, load_runs, work)


def daily_status_counts(spark, landing, load_runs, work) -> DataFrame:
    """Current orders per order day and normalised status; a newer version moves its order."""
    orders = STAGERS["orders"](current(spark, "orders", landing, load_runs, work))
    return orders.groupBy(F.col("ordered_at").cast("date").alias("ordered_date"), "status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def _follow(spark, landing, load_runs, work, entities, mart_of, step_of, files_per_batch):
    schemas = {e: landed_schema(spark, landing[e]) for e in entities}
    nothing = {e: spark.createDataFrame([], s) for e, s in schemas.items()}
    follower = Follower(spark, work, load_runs, schemas, lambda step, e, rows: step_of(mart, step, nothing | {e: rows}))
    mart = mart_of(follower)
    for entity in entities:
        follower.run(entity, landing[entity], files_per_batch)
    return mart, follower.last_step()


def customer_dimension(spark, landing, load_runs, work, files_per_batch: int = FILES_PER_STEP) -> DataFrame:
    """The customer dimension, kept by every micro-batch of customers and orders."""
    mart, step = _follow(
        spark, landing, load_runs, f"{work}/customer_dimension", ("customers", "orders"),
        lambda f: CustomerCounts(spark, f.work, f.raw["orders"]),
        lambda mart, step, rows: mart.step(step, rows["customers"], rows["orders"]), files_per_batch,
    )
    return mart.dimension(step)


def order_line_totals(spark, landing, load_runs, work, files_per_batch: int = FILES_PER_STEP) -> DataFrame:
    """Order totals, kept by every micro-batch of lines and orders; lines wait for their order."""
    mart, step = _follow(
        spark, landing, load_runs, f"{work}/order_line_totals", ("order_items", "orders"),
        lambda f: OrderTotals(spark, f.work, f.raw["order_items"]),
        lambda mart, step, rows: mart.step(step, rows["orders"], rows["order_items"]), files_per_batch,
    )
    return mart.fact(step).select("order_id", "status", "item_count", "total_quantity", "order_total")


def order_checks(spark, landing, load_runs, quality_rules, work) -> DataFrame:
    """Not-null and accepted-value failures of the order staging table over the current orders."""
    rules = [
        r for r in quality.read_rules(quality_rules)
        if r.table_name == "stg_orders" and r.check_name in ("not_null", "accepted_values")
    ]
    orders = STAGERS["orders"](current(spark, "orders", landing, load_runs, work))
    failures = quality.check_failures({"stg_orders": orders}, rules)
    listed = quality_rules.where(
        (F.col("table_name") == "stg_orders") & F.col("check_name").isin("not_null", "accepted_values")
    ).select("rule_id", "column_name", "check_name")
    return listed.join(failures, "rule_id", "left").select(
        F.col("rule_id").cast("bigint"), "column_name", "check_name",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
    )
