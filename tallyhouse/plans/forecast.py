"""Forecast of the units of each product that will be ordered, for restocking.

A product's level is its mean weekly units over half a year, which evens out
the few orders that most products get in a week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_WEEKS = 26
#: Past weeks forecast as a test, and weeks forecast from the latest order's week on.
TEST_WEEKS, FUTURE_WEEKS = 4, 4


def _monday(time: str) -> Column:
    """The date of the Monday of a time's week."""
    return F.trunc(F.col(time).cast("date"), "week")


def sku_demand_forecast(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per product code and week: sku, week_start, units ordered (null in future weeks) and the forecast.

    Test weeks are forecast from the weeks before the first of them, future
    weeks from those before the latest order's week, which may be incomplete.
    Orders of any status count; lines without a code, or whose order is
    missing or has no time, don't.  A null quantity is 0.
    """
    latest = stg_orders.agg(F.trunc(F.max("ordered_at").cast("date"), "week").alias("latest"))  # one row
    orders = stg_orders.where("ordered_at IS NOT NULL").select("order_id", _monday("ordered_at").alias("week"))
    lines = (
        stg_items.where("sku IS NOT NULL")
        .select("sku", "order_id", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))
        .join(orders, "order_id")
        .join(F.broadcast(latest))
        .withColumn("back", (F.datediff("latest", "week") / 7).cast("int"))
    )

    def units(first: int, last: int) -> Column:
        """Units from ``last`` up to ``first`` weeks before the latest week."""
        return F.sum(F.when(F.col("back").between(last, first), F.col("quantity")).otherwise(0))

    def level(before: int) -> Column:
        return units(before + LEVEL_WEEKS, before + 1) / LEVEL_WEEKS

    per_sku = lines.groupBy("sku", "latest").agg(
        level(TEST_WEEKS).alias("test_level"),
        level(0).alias("level"),
        *(units(b, b).alias(f"units_{b}") for b in range(1, TEST_WEEKS + 1)),
    )
    weeks = [
        F.struct(
            F.date_add("latest", -7 * b).cast("timestamp_ntz").alias("week_start"),
            (F.col(f"units_{b}") if b > 0 else F.lit(None).cast("bigint")).alias("units"),
            F.col("test_level" if b > 0 else "level").cast("double").alias("forecast"),
        )
        for b in range(TEST_WEEKS, -FUTURE_WEEKS, -1)
    ]
    return per_sku.select("sku", F.inline(F.array(*weeks)))


# Reference SQL (DuckDB dialect) over staging tables ``stg_order_items`` and ``stg_orders``.
SKU_DEMAND_FORECAST_SQL = f"""
WITH latest AS (SELECT date_trunc('week', max(ordered_at)) AS w FROM stg_orders),
lines AS (
  SELECT i.sku, date_trunc('week', o.ordered_at) AS week, coalesce(i.quantity, 0) AS q
  FROM stg_order_items i JOIN stg_orders o USING (order_id)
  WHERE i.sku IS NOT NULL AND o.ordered_at IS NOT NULL),
weeks AS (
  SELECT DISTINCT l.sku, w, b, w - to_weeks(CAST(b AS INTEGER)) AS week_start
  FROM lines l, latest, range({1 - FUTURE_WEEKS}, {TEST_WEEKS + 1}) r(b))
SELECT k.sku, CAST(k.week_start AS TIMESTAMP) AS week_start,
       CASE WHEN b > 0 THEN CAST(coalesce(sum(q) FILTER (l.week = k.week_start), 0) AS BIGINT) END AS units,
       coalesce(sum(q) FILTER (
         l.week < w - to_weeks(CASE WHEN b > 0 THEN {TEST_WEEKS} ELSE 0 END)
         AND l.week >= w - to_weeks(CASE WHEN b > 0 THEN {TEST_WEEKS} ELSE 0 END + {LEVEL_WEEKS})), 0)
         / CAST({LEVEL_WEEKS} AS DOUBLE) AS forecast
FROM weeks k JOIN lines l USING (sku)
GROUP BY k.sku, k.week_start, b
"""
