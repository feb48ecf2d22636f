"""Reports over the staging tables and marts.

Every report is a DataFrame function.  Where a report joins orders to
customers, orders are first rolled up per customer: one customer can hold a
large share of all orders, and aggregating before the join (partial
aggregation on the map side) keeps that customer from landing in one join
task with all of its orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money_sum, money_zero, month_start
from tallyhouse.operators import quality
from tallyhouse.plans.marts import DIM_CUSTOMERS_SQL, FCT_ORDERS_SQL
from tallyhouse.plans.raw import RAW_ORDER_ITEMS_STATE_SQL, RAW_ORDERS_STATE_SQL
from tallyhouse.plans.staging import (
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    stage_order_items,
    stage_orders,
    trim_sql,
)

ACCEPTED_STATUSES = ("completed", "pending", "cancelled")


def _is_completed():
    return F.col("status") == "completed"


def _completed_money(total_col: str = "order_total"):
    return F.coalesce(money_sum(F.when(_is_completed(), F.col(total_col))), money_zero())


# ---- order fact reports -------------------------------------------------------


def monthly_revenue_by_status(fct: DataFrame) -> DataFrame:
    return fct.groupBy("ordered_month", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_quantity").cast("bigint").alias("units"),
        money_sum("order_total").alias("revenue"),
    )


def daily_order_summary(fct: DataFrame) -> DataFrame:
    return fct.groupBy("ordered_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_is_completed()).alias("completed_orders"),
        _completed_money().alias("completed_revenue"),
    )


def order_size_distribution(fct: DataFrame) -> DataFrame:
    return fct.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_quantity").cast("bigint").alias("units"),
    )


def hot_customer_orders(fct: DataFrame) -> DataFrame:
    """Orders and completed money per customer id, with the share of all orders.

    The total is a scalar subquery over the same fact, not a window over
    every group, so no single task has to see all customers.
    """
    total = fct.agg(F.count(F.lit(1)).cast("double")).scalar()
    return fct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _completed_money().alias("completed_revenue"),
    ).select("customer_id", "orders", "completed_revenue", (F.col("orders") / total).alias("share"))


def _orders_by_customer(fct: DataFrame) -> DataFrame:
    """Per customer id: orders, completed orders and completed money (pre-join rollup)."""
    return fct.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_is_completed()).alias("completed_orders"),
        _completed_money().alias("completed_revenue"),
    )


def revenue_by_country(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Customers, orders and completed money per customer country.

    Orders without a matching customer are left out (inner join).
    """
    per_customer = _orders_by_customer(fct)
    joined = per_customer.join(dim.select("customer_id", "country_code"), "customer_id")
    return joined.groupBy("country_code").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        money_sum("completed_revenue").alias("completed_revenue"),
    )


def top_customers_by_spend(fct: DataFrame, dim: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest completed spend, ranked from 1.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one
    small merge; only ``k`` rows per partition ever move.
    """
    spend = (
        fct.where(_is_completed() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("order_total").alias("spend"), F.count(F.lit(1)).alias("orders"))
        .join(dim.select("customer_id", "email"), "customer_id")
    )
    top = spend.orderBy(F.desc("spend"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("spend"), F.asc("customer_id")))
    return top.select(
        rank.cast("int").alias("rank"), "customer_id", "email", "spend", F.col("orders").cast("bigint")
    )


def channel_summary(fct_with_channel: DataFrame) -> DataFrame:
    """Orders and completed money per normalised sales channel (null is its own group)."""
    return fct_with_channel.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_is_completed()).alias("completed_orders"),
        _completed_money().alias("completed_revenue"),
    )


# ---- customer dimension reports -----------------------------------------------


def signup_cohorts(dim: DataFrame) -> DataFrame:
    return (
        dim.groupBy(month_start("signed_up_at").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("total_orders") > 0).alias("ordered"),
            F.count_if(F.col("customer_status") == "active").alias("active"),
        )
        .withColumn("active_share", F.col("active").cast("double") / F.col("customers").cast("double"))
    )


def time_to_first_order(dim: DataFrame) -> DataFrame:
    """Days from sign-up to first order per sign-up month, with the lower median.

    ``percentile_disc(0.5)`` is the lower median; it keeps a count per
    distinct day value, which is bounded by the length of the time span.
    """
    lag = F.expr("timestampdiff(DAY, signed_up_at, first_ordered_at)")
    base = dim.where(F.col("signed_up_at").isNotNull() & F.col("first_ordered_at").isNotNull()).select(
        month_start("signed_up_at").alias("signup_month"), lag.cast("bigint").alias("lag_days")
    )
    return base.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("lag_days") < 0).alias("before_signup"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").cast("bigint").alias("median_lag_days"),
    )


# ---- staging reports ----------------------------------------------------------


def sku_sales_summary(stg_items: DataFrame) -> DataFrame:
    """Per product code: lines, units, distinct orders, money and the product name.

    The distinct-order count is planned as a two-level aggregate grouped
    first by (sku, order_id), so a product on a large share of all lines is
    still spread over many tasks.
    """
    return stg_items.groupBy("sku").agg(
        F.max("product_name").alias("product_name"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(money_sum("line_total"), money_zero()).alias("revenue"),
    )


def duplicate_emails(stg_customers: DataFrame) -> DataFrame:
    return quality.unique_violations(stg_customers, "email").withColumnRenamed("value", "email")


def customer_merge_candidates(stg_customers: DataFrame) -> DataFrame:
    """Customers who share their cleaned email with another, for review of duplicate accounts.

    Emails are counted first, so a group of any size is joined to one row and never gathered.
    """
    shared = stg_customers.groupBy("email").agg(F.count("email").alias("group_size")).where("group_size > 1")
    return stg_customers.join(shared, "email").select(
        "email", "group_size", "customer_id", "first_name", "last_name", "country_code", "signed_up_at"
    )


def repeat_order_retention(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per month of first order, how many customers ordered in each later month.

    Orders are reduced to a row per customer and month before anything is
    joined or ordered, so a customer with very many orders weighs no more than others.
    """
    months = (
        stg_orders.where("ordered_at IS NOT NULL")
        .groupBy("customer_id", month_start("ordered_at").alias("month"))
        .agg(F.lit(1).alias("_"))
        .join(stg_customers.select("customer_id"), "customer_id", "left_semi")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    counted = (
        months.withColumn("cohort_month", cohort)
        .withColumn("months_later", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_later")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))


def products_bought_together(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance (lift)."""
    held = (
        stg_items.where("sku IS NOT NULL AND order_id IS NOT NULL")
        .select("order_id", "sku")
        .distinct()
        .join(stg_orders.select("order_id"), "order_id", "left_semi")
    )
    single = held.groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    total = held.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        held.withColumnRenamed("sku", "sku_a")
        .join(held.withColumnRenamed("sku", "sku_b"), "order_id")
        .where("sku_a < sku_b")
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )
    lift = F.col("orders_both").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(single.withColumnsRenamed({"sku": "sku_a", "orders": "orders_a"}), "sku_a")
        .join(single.withColumnsRenamed({"sku": "sku_b", "orders": "orders_b"}), "sku_b")
        .join(total)  # one row
        .select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
    )


def unaccepted_statuses(stg_orders: DataFrame) -> DataFrame:
    return quality.accepted_values_violations(stg_orders, "status", ACCEPTED_STATUSES).withColumnRenamed(
        "value", "status"
    )


def orphan_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Orders whose customer is missing, orders without a customer id included.

    Matching natural ids is matching surrogate keys (the key is a function of
    the id); a NULL id matches nothing, exactly like the hash of the NULL text.
    """
    ids = stg_customers.select(F.col("customer_id").alias("_cid"))
    return stg_orders.join(ids, F.col("customer_id") == F.col("_cid"), "left_anti").select(
        "order_id", "customer_id", "ordered_at", "status"
    )


def orphan_order_items(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    ids = stg_orders.select(F.col("order_id").alias("_oid"))
    return stg_items.join(ids, F.col("order_id") == F.col("_oid"), "left_anti").select(
        "order_item_id", "order_id", "sku", "line_total"
    )


def orders_without_items(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    ids = stg_items.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_oid"))
    return stg_orders.join(ids, F.col("order_id") == F.col("_oid"), "left_anti").select(
        "order_id", "customer_id", "ordered_at", "status"
    )


def reconcile_layers(raw_orders: DataFrame, raw_items: DataFrame, fct: DataFrame) -> DataFrame:
    """Row counts, units and money from raw through staging to the order fact.

    Raw and staged figures come from the same pass.  Lines are summed per
    order before they meet the orders, so no order id is too frequent.
    """
    orders = stage_orders(raw_orders)
    lines = stage_order_items(raw_items.withColumn("raw_quantity", F.col("quantity")), keep=("raw_quantity",))
    per_order = lines.groupBy("order_id").agg(
        F.count("*").alias("rows"), F.sum("raw_quantity").alias("raw_units"), F.sum("quantity").alias("units"),
        money_sum("line_total").alias("money"),
    )
    known = orders.select("order_id", F.lit(True).alias("known"))
    matched = per_order.join(known, "order_id", "left")

    def figures(name: str, rows: str, units: str | None = None, money: str | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("table_name"), F.coalesce(F.col(rows), F.lit(0)).cast("bigint").alias("rows"),
            (F.col(units) if units else F.lit(None)).cast("bigint").alias("quantity_sum"),
            (F.col(money) if money else F.lit(None)).cast("decimal(38,2)").alias("money_sum"),
        )

    parts = [
        orders.agg(F.count("*").alias("rows")).select(F.inline(F.array(figures("raw_orders", "rows"), figures("stg_orders", "rows")))),
        fct.agg(
            F.count("*").alias("rows"), F.sum("total_quantity").alias("units"), money_sum("order_total").alias("money")
        ).select(F.inline(F.array(figures("fct_orders", "rows", "units", "money")))),
        matched.agg(
            *(F.sum(c).alias(c) for c in ("rows", "raw_units", "units", "money")),
            *(F.sum(F.when(F.col("known"), F.col(c))).alias(f"known_{c}") for c in ("rows", "units", "money")),
        ).select(F.inline(F.array(
            figures("raw_order_items", "rows", "raw_units"),
            figures("stg_order_items", "rows", "units", "money"),
            figures("matched_order_items", "known_rows", "known_units", "known_money"),
        ))),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---- estimates ------------------------------------------------------------------

# Base-2 logarithm of the sketch's buckets: a standard error of 0.8%, and far
# less in groups much smaller than the number of buckets.
SKETCH_SIZE = 14
# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 1000


def _about_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_SIZE)).cast("bigint")


def approx_monthly_buyers(fct: DataFrame) -> DataFrame:
    return fct.groupBy("ordered_month").agg(
        _about_distinct("customer_id").alias("buyers")
    )


def approx_daily_buyers(fct: DataFrame) -> DataFrame:
    return fct.groupBy("ordered_date").agg(
        F.count(F.lit(1)).alias("orders"),
        _about_distinct("customer_id").alias("buyers"),
    )


def approx_emails_per_country(stg_customers: DataFrame) -> DataFrame:
    # The sketch leaves out empty text, which is one more address where it occurs.
    empty = F.coalesce(F.max((F.col("email") == "").cast("bigint")), F.lit(0).cast("bigint"))
    return stg_customers.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("customers"),
        (_about_distinct("email") + empty).alias("emails"),
    )


def approx_order_total_quantiles(fct: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order value per status and overall.

    One pass with grouping sets: the per-status groups and the overall group
    share a single scan; ``grouping()`` tells the overall row from a NULL status.
    """
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (
        fct.where(F.col("item_count") > 0)
        .rollup("status")
        .agg(F.grouping("status").alias("_all"), F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("status")).alias("status"),
        "n",
        F.col("_q")[0].cast("decimal(38,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(38,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(38,2)").alias("p99"),
    )


def approx_top_skus(stg_items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent product codes with their line counts.

    Counting per code is one aggregation pass with map-side combining, so a
    code on a large share of lines costs one partial row per task; the
    counts are exact, which is inside any estimate's error bound.
    """
    counts = stg_items.groupBy("sku").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.desc("est_lines"), F.asc("sku")).limit(k)


# ---- reference SQL (DuckDB dialect) -------------------------------------------
# Exact statements of the reports above over the source tables.  The estimate
# reports have none: their result is any value inside the stated error.

_FCT = f"({FCT_ORDERS_SQL})"
_DIM = f"({DIM_CUSTOMERS_SQL})"
_COMPLETED_MONEY = "CAST(coalesce(sum(order_total) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2))"

MONTHLY_REVENUE_BY_STATUS_SQL = f"""
SELECT ordered_month, status, count(*) AS orders, CAST(sum(total_quantity) AS BIGINT) AS units,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS revenue
FROM {_FCT} GROUP BY ordered_month, status
"""

DAILY_ORDER_SUMMARY_SQL = f"""
SELECT ordered_date, count(*) AS orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       {_COMPLETED_MONEY} AS completed_revenue
FROM {_FCT} GROUP BY ordered_date
"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""
SELECT item_count, count(*) AS orders, CAST(sum(total_quantity) AS BIGINT) AS units
FROM {_FCT} GROUP BY item_count
"""

HOT_CUSTOMER_ORDERS_SQL = f"""
WITH fct AS (SELECT * FROM {_FCT})
SELECT customer_id, count(*) AS orders, {_COMPLETED_MONEY} AS completed_revenue,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM fct) AS share
FROM fct GROUP BY customer_id
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT d.country_code, count(DISTINCT d.customer_id) AS customers, count(*) AS orders,
       CAST(coalesce(sum(f.order_total) FILTER (WHERE f.status = 'completed'), 0) AS DECIMAL(38,2))
         AS completed_revenue
FROM {_FCT} f JOIN {_DIM} d ON f.customer_sk = d.customer_sk
GROUP BY d.country_code
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH spend AS (
  SELECT d.customer_id, d.email, CAST(sum(f.order_total) AS DECIMAL(38,2)) AS spend, count(*) AS orders
  FROM {_FCT} f JOIN {_DIM} d ON f.customer_sk = d.customer_sk
  WHERE f.status = 'completed'
  GROUP BY d.customer_id, d.email)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, email, spend, orders
FROM spend ORDER BY rank LIMIT 100
"""

CHANNEL_SUMMARY_SQL = f"""
SELECT lower({trim_sql('r.channel')}) AS channel, count(*) AS orders,
       count(*) FILTER (WHERE f.status = 'completed') AS completed_orders,
       CAST(coalesce(sum(f.order_total) FILTER (WHERE f.status = 'completed'), 0) AS DECIMAL(38,2))
         AS completed_revenue
FROM {_FCT} f JOIN ({RAW_ORDERS_STATE_SQL}) r ON f.order_id = r.order_id
GROUP BY 1
"""

SIGNUP_COHORTS_SQL = f"""
SELECT CAST(date_trunc('month', signed_up_at) AS TIMESTAMP) AS signup_month, count(*) AS customers,
       count(*) FILTER (WHERE total_orders > 0) AS ordered,
       count(*) FILTER (WHERE customer_status = 'active') AS active,
       CAST(count(*) FILTER (WHERE customer_status = 'active') AS DOUBLE) / count(*) AS active_share
FROM {_DIM} GROUP BY 1
"""

TIME_TO_FIRST_ORDER_SQL = f"""
WITH lags AS (
  SELECT CAST(date_trunc('month', signed_up_at) AS TIMESTAMP) AS signup_month,
         CAST(trunc((epoch_us(first_ordered_at) - epoch_us(signed_up_at)) / 86400000000.0) AS BIGINT)
           AS lag_days
  FROM {_DIM} WHERE signed_up_at IS NOT NULL AND first_ordered_at IS NOT NULL)
SELECT signup_month, count(*) AS customers, count(*) FILTER (WHERE lag_days < 0) AS before_signup,
       CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days) AS BIGINT) AS median_lag_days
FROM lags GROUP BY signup_month
"""

SKU_SALES_SUMMARY_SQL = f"""
SELECT sku, max(product_name) AS product_name, count(*) AS lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS revenue
FROM ({STG_ORDER_ITEMS_SQL}) stg_order_items GROUP BY sku
"""

DUPLICATE_EMAILS_SQL = f"""
SELECT email, count(*) AS n_records
FROM ({STG_CUSTOMERS_SQL}) stg_customers
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

UNACCEPTED_STATUSES_SQL = f"""
SELECT status, count(*) AS n_records
FROM ({STG_ORDERS_SQL}) stg_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'pending', 'cancelled')
GROUP BY status
"""

ORPHAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, ordered_at, status
FROM ({STG_ORDERS_SQL}) o
WHERE customer_sk NOT IN (SELECT customer_sk FROM ({STG_CUSTOMERS_SQL}) c)
"""

ORPHAN_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, sku, line_total
FROM ({STG_ORDER_ITEMS_SQL}) i
WHERE order_sk NOT IN (SELECT order_sk FROM ({STG_ORDERS_SQL}) o)
"""

ORDERS_WITHOUT_ITEMS_SQL = f"""
SELECT order_id, customer_id, ordered_at, status
FROM ({STG_ORDERS_SQL}) o
WHERE order_sk NOT IN (SELECT order_sk FROM ({STG_ORDER_ITEMS_SQL}) i)
"""

RECONCILE_LAYERS_SQL = f"""
WITH raw_orders AS ({RAW_ORDERS_STATE_SQL}), stg_orders AS ({STG_ORDERS_SQL}),
     fct AS (SELECT * FROM {_FCT}), raw_items AS ({RAW_ORDER_ITEMS_STATE_SQL}),
     stg_items AS ({STG_ORDER_ITEMS_SQL})
SELECT 'raw_orders' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS quantity_sum,
       CAST(NULL AS DECIMAL(38,2)) AS money_sum FROM raw_orders
UNION ALL SELECT 'stg_orders', count(*), NULL, NULL FROM stg_orders
UNION ALL SELECT 'fct_orders', count(*), sum(total_quantity), sum(order_total) FROM fct
UNION ALL SELECT 'raw_order_items', count(*), sum(quantity), NULL FROM raw_items
UNION ALL SELECT 'stg_order_items', count(*), sum(quantity), sum(line_total) FROM stg_items
UNION ALL SELECT 'matched_order_items', count(*), sum(quantity), sum(line_total)
          FROM stg_items WHERE order_sk IN (SELECT order_sk FROM stg_orders)
"""

CUSTOMER_MERGE_CANDIDATES_SQL = f"""
SELECT * FROM (
  SELECT email, count(*) OVER (PARTITION BY email) AS group_size, customer_id, first_name, last_name,
         country_code, signed_up_at
  FROM ({STG_CUSTOMERS_SQL}) WHERE email IS NOT NULL)
WHERE group_size > 1
"""

REPEAT_ORDER_RETENTION_SQL = f"""
WITH cohorts AS (
  SELECT customer_id, date_trunc('month', first_ordered_at) AS cohort_month
  FROM {_DIM} WHERE first_ordered_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
counted AS (
  SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', ordered_at)) AS months_later,
         count(DISTINCT customer_id) AS customers
  FROM ({STG_ORDERS_SQL}) JOIN cohorts USING (customer_id) WHERE ordered_at IS NOT NULL GROUP BY 1, 2)
SELECT CAST(cohort_month AS TIMESTAMP) AS cohort_month, CAST(months_later AS INTEGER) AS months_later, customers,
       cohort_size, customers / cohort_size AS share
FROM counted JOIN sizes USING (cohort_month)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT order_id, sku FROM ({STG_ORDER_ITEMS_SQL})
  WHERE sku IS NOT NULL AND order_id IN (SELECT order_id FROM ({STG_ORDERS_SQL}))),
single AS (SELECT sku, count(*) AS orders FROM held GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both, any_value(x.orders) AS orders_a,
       any_value(y.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held)
         / (CAST(any_value(x.orders) AS DOUBLE) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN single x ON x.sku = a.sku JOIN single y ON y.sku = b.sku
GROUP BY a.sku, b.sku
"""
