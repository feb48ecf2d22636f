"""Marts: the customer dimension, the order fact and the status report.

Both marts aggregate the child table *before* joining, so the join sees at
most one rollup row per parent and cannot fan out.  The rollups group by the
natural id rather than by the 32-character surrogate key: the surrogate key
is a pure function of the id and parent ids are never NULL, so matching ids
is the same as matching keys, and a long key hashes, shuffles and compares
far more cheaply than a hex string.  Group key and join key are the same, so
Spark plans one shuffle per side and no re-shuffle for the join.

Skew: one customer can hold a large share of all orders.  The rollup's
partial aggregation collapses that customer's orders on the map side, so
only one partial row per map task reaches the hot reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import customer_status, money_sum, month_start, year_start, zero_if_null
from tallyhouse.plans.staging import STG_CUSTOMERS_SQL, STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL

DIM_CUSTOMERS_COLUMNS = [
    "customer_sk", "customer_id", "email", "first_name", "last_name", "country_code",
    "signed_up_at", "total_orders", "completed_orders", "cancelled_orders",
    "first_ordered_at", "last_ordered_at", "customer_status", "load_id",
]
FCT_ORDERS_COLUMNS = [
    "order_sk", "customer_sk", "order_id", "customer_id", "ordered_at", "status",
    "item_count", "total_quantity", "order_total", "ordered_date", "ordered_month",
    "ordered_year", "load_id",
]


def orders_per_customer(stg_orders: DataFrame) -> DataFrame:
    """Order counts and first/last order time per customer id, every status included."""
    return (
        stg_orders.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("_cid"))
        .agg(
            F.count(F.lit(1)).alias("_total"),
            F.count_if(F.col("status") == "completed").alias("_completed"),
            F.count_if(F.col("status") == "cancelled").alias("_cancelled"),
            F.min("ordered_at").alias("_first"),
            F.max("ordered_at").alias("_last"),
        )
    )


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Every staged customer with order counts, first and last order time and status."""
    rollup = orders_per_customer(stg_orders)
    joined = stg_customers.join(rollup, F.col("customer_id") == F.col("_cid"), "left")
    return joined.select(
        "customer_sk", "customer_id", "email", "first_name", "last_name", "country_code",
        "signed_up_at",
        zero_if_null("_total").cast("bigint").alias("total_orders"),
        zero_if_null("_completed").cast("bigint").alias("completed_orders"),
        zero_if_null("_cancelled").cast("bigint").alias("cancelled_orders"),
        F.col("_first").alias("first_ordered_at"),
        F.col("_last").alias("last_ordered_at"),
        # status is decided on the count before zero-filling
        customer_status("_total", "_completed").alias("customer_status"),
        "load_id",
    )


def lines_per_order(stg_order_items: DataFrame) -> DataFrame:
    """Line count, units and exact money per order id."""
    return (
        stg_order_items.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").alias("_oid"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("quantity").alias("_units"),
            money_sum("line_total").alias("_money"),
        )
    )


def fct_orders(stg_orders: DataFrame, stg_order_items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every staged order with line count, units, money total and its day, month and year.

    Orders of unknown customers stay; lines of unknown orders fall out of the
    left join.  Cancelled and pending orders keep their full totals.
    ``keep`` names extra order columns to carry through.
    """
    rollup = lines_per_order(stg_order_items)
    joined = stg_orders.join(rollup, F.col("order_id") == F.col("_oid"), "left")
    return joined.select(
        "order_sk", "customer_sk", "order_id", "customer_id", "ordered_at", "status",
        zero_if_null("_lines").cast("bigint").alias("item_count"),
        zero_if_null("_units").cast("bigint").alias("total_quantity"),
        F.coalesce("_money", F.lit(0)).cast("decimal(38,2)").alias("order_total"),
        F.col("ordered_at").cast("date").alias("ordered_date"),
        month_start("ordered_at").alias("ordered_month"),
        year_start("ordered_at").alias("ordered_year"),
        "load_id",
        *keep,
    )


COMBINED_ORDER_COLUMNS = [
    "order_id", "customer_id", "ordered_at", "status", "item_count", "total_quantity", "order_total", "ordered_date", "load_id",
]


def combined_order_fact(facts: dict[str, DataFrame]) -> DataFrame:
    """The order facts of several storefronts in one; the storefronts share no ids."""
    parts = [fct.select(F.lit(name).alias("storefront"), *COMBINED_ORDER_COLUMNS) for name, fct in facts.items()]
    return reduce(DataFrame.unionByName, parts)


def customer_status_report(dim: DataFrame) -> DataFrame:
    """Customers per status, largest group first (ties by status name)."""
    return (
        dim.groupBy("customer_status")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("customer_status"))
    )


# ---- reference SQL (DuckDB dialect) -------------------------------------------

DIM_CUSTOMERS_SQL = f"""
WITH stg_customers AS ({STG_CUSTOMERS_SQL}),
     stg_orders AS ({STG_ORDERS_SQL}),
     per_customer AS (
       SELECT customer_sk, count(*) AS n,
              count(*) FILTER (WHERE status = 'completed') AS n_completed,
              count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled,
              min(ordered_at) AS first_at, max(ordered_at) AS last_at
       FROM stg_orders GROUP BY customer_sk)
SELECT c.customer_sk, c.customer_id, c.email, c.first_name, c.last_name, c.country_code,
       c.signed_up_at,
       CAST(coalesce(p.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(p.n_completed, 0) AS BIGINT) AS completed_orders,
       CAST(coalesce(p.n_cancelled, 0) AS BIGINT) AS cancelled_orders,
       p.first_at AS first_ordered_at, p.last_at AS last_ordered_at,
       CASE WHEN p.n IS NULL THEN 'never_ordered'
            WHEN p.n_completed > 0 THEN 'active' ELSE 'inactive' END AS customer_status,
       c.load_id
FROM stg_customers c LEFT JOIN per_customer p ON c.customer_sk = p.customer_sk
"""

FCT_ORDERS_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}),
     stg_order_items AS ({STG_ORDER_ITEMS_SQL}),
     per_order AS (
       SELECT order_sk, count(*) AS n, sum(quantity) AS units, sum(line_total) AS money
       FROM stg_order_items GROUP BY order_sk)
SELECT o.order_sk, o.customer_sk, o.order_id, o.customer_id, o.ordered_at, o.status,
       CAST(coalesce(p.n, 0) AS BIGINT) AS item_count,
       CAST(coalesce(p.units, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(p.money, 0) AS DECIMAL(38,2)) AS order_total,
       CAST(o.ordered_at AS DATE) AS ordered_date,
       CAST(date_trunc('month', o.ordered_at) AS TIMESTAMP) AS ordered_month,
       CAST(date_trunc('year', o.ordered_at) AS TIMESTAMP) AS ordered_year,
       o.load_id
FROM stg_orders o LEFT JOIN per_order p ON o.order_sk = p.order_sk
"""

CUSTOMER_STATUS_REPORT_SQL = f"""
SELECT customer_status, count(*) AS customers
FROM ({DIM_CUSTOMERS_SQL}) dim_customers
GROUP BY customer_status
ORDER BY customers DESC, customer_status ASC
"""
