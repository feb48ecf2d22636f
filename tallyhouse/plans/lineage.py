"""Where mart rows come from: the loads behind each row, and customers as they were at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.loads import LOAD_ID, completed_loads
from tallyhouse.plans.marts import DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL
from tallyhouse.plans.raw import COUNTING_LOADS_SQL
from tallyhouse.plans.staging import STG_CUSTOMERS_SQL, STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL, stage_customers, trim_sql


def mart_row_lineage(stg_customers: DataFrame, stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Per mart row, staging table and load: how many of the row's inputs that load delivered.

    Child rows are counted per (parent, load) before they meet their parents,
    so a customer with a large share of all orders becomes a row per load.
    """

    def lineage(mart: str, main: tuple[str, DataFrame], other: tuple[str, DataFrame], key: str) -> DataFrame:
        own = main[1].select(F.col(key).alias("row_key"), F.lit(main[0]).alias("source_table"), LOAD_ID, F.lit(1).cast("bigint").alias("input_rows"))
        counted = other[1].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("row_key"), LOAD_ID).agg(F.count("*").alias("input_rows"))
        known = counted.join(own.select("row_key"), "row_key", "left_semi")
        return own.unionByName(known.withColumn("source_table", F.lit(other[0]))).select(F.lit(mart).alias("mart"), "*")

    customers, orders, items = (
        ("stg_customers", stg_customers), ("stg_orders", stg_orders), ("stg_order_items", stg_order_items)
    )
    return lineage("dim_customers", customers, orders, "customer_id").unionByName(
        lineage("fct_orders", orders, items, "order_id")
    )


def orders_with_customer_then(fct_orders: DataFrame, customer_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The order fact with each customer's details as known when the order was placed.

    ``customer_rows`` are the customers' rows of all counting loads.  An order
    takes the version of the latest load started by then, or the first
    version where the customer was delivered only later.

    Which version that is depends only on the customer and on how many loads
    had started, so it is looked up once for each such pair.  The orders of a
    customer who places many are thereby spread over the loads.
    """
    loads = load_runs.join(completed_loads(load_runs), LOAD_ID, "left_semi").select(
        LOAD_ID, F.col("started_at").cast("timestamp_ntz").alias("started_at")
    )
    # The load log has one row per load, so its times fit in the plan.
    times = [r[0] for r in loads.select(F.col("started_at").cast("string")).distinct().collect()]
    starts = F.array(*(F.lit(t) for t in times)).cast("array<timestamp_ntz>")

    def started_by(time: str):
        return F.when(F.col(time).isNotNull(), F.size(F.filter(starts, lambda s: s <= F.col(time))))

    versions = (
        stage_customers(customer_rows)
        .join(loads, LOAD_ID)
        .groupBy("customer_id")
        .agg(F.collect_set(F.struct(LOAD_ID, started_by("started_at").alias("since"), "email", "last_name", "country_code")).alias("versions"))
    )
    orders = fct_orders.select("order_id", "customer_id", "ordered_at", "status", "order_total", started_by("ordered_at").alias("_started"))
    asked = orders.select("customer_id", "_started").where("customer_id IS NOT NULL AND _started IS NOT NULL").distinct()
    known = F.array_max(F.filter("versions", lambda v: v["since"] <= F.col("_started")))
    then = asked.join(versions, "customer_id").select(
        "customer_id", "_started", F.coalesce(known, F.array_min("versions")).alias("_then")
    )
    return orders.join(then, ["customer_id", "_started"], "left").select(
        "order_id", "customer_id", "ordered_at", "status", "order_total",
        "_then.email", "_then.last_name", "_then.country_code", F.col(f"_then.{LOAD_ID}").alias("customer_load_id"),
    )


# ---- reference SQL (DuckDB dialect) -------------------------------------------

MART_ROW_LINEAGE_SQL = f"""
WITH c AS ({STG_CUSTOMERS_SQL}), o AS ({STG_ORDERS_SQL}), i AS ({STG_ORDER_ITEMS_SQL}),
inputs AS (
  SELECT 'dim_customers' AS mart, customer_id AS row_key, 'stg_customers' AS source_table, load_id FROM c
  UNION ALL SELECT 'dim_customers', d.customer_id, 'stg_orders', o.load_id
    FROM ({DIM_CUSTOMERS_SQL}) d JOIN o ON o.customer_id = d.customer_id
  UNION ALL SELECT 'fct_orders', order_id, 'stg_orders', load_id FROM o
  UNION ALL SELECT 'fct_orders', f.order_id, 'stg_order_items', i.load_id
    FROM ({FCT_ORDERS_SQL}) f JOIN i ON i.order_id = f.order_id)
SELECT mart, row_key, source_table, load_id, count(*) AS input_rows FROM inputs GROUP BY ALL
"""

ORDERS_WITH_CUSTOMER_THEN_SQL = f"""
WITH versions AS (
  SELECT DISTINCT c.customer_id, lower({trim_sql('c.email')}) AS email, {trim_sql('c.last_name')} AS last_name,
         upper({trim_sql('c.country')}) AS country_code, c.load_id, r.started_at
  FROM shop_customers c JOIN load_runs r ON r.load_id = c.load_id
  WHERE c.load_id IN ({COUNTING_LOADS_SQL}))
SELECT f.order_id, f.customer_id, f.ordered_at, f.status, f.order_total,
       v.email, v.last_name, v.country_code, v.load_id AS customer_load_id
FROM ({FCT_ORDERS_SQL}) f LEFT JOIN versions v ON v.customer_id = f.customer_id AND f.ordered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.order_id
  ORDER BY v.started_at <= f.ordered_at DESC,
           CASE WHEN v.started_at <= f.ordered_at THEN v.load_id END DESC, v.load_id) = 1
"""
