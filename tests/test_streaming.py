"""Streaming jobs: final tables equal the batch jobs, also across a restart.

The test lands each shop table as one Parquet file per load, the way
extract files arrive, first the loads up to the middle one and later the
rest, and runs the streams twice over the same work folder.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans.models import ShopModels
from tallyhouse.plans.checks import check_suite
from tallyhouse.streaming import jobs as stream_jobs
from tests.conftest import data_dir

SHOP = {"customers": "shop_customers", "orders": "shop_orders", "order_items": "shop_order_items"}


def _land(spark, folder, landing, entities, first_half: bool, middle: str):
    for entity in entities:
        df = spark.read.parquet(f"{folder}/{SHOP[entity]}.parquet")
        part = df.where(F.col("load_id") <= middle) if first_half else df.where(F.col("load_id") > middle)
        part.repartition("load_id").write.mode("append").partitionBy("load_id").parquet(landing[entity])


@pytest.fixture(scope="module")
def streamed(spark, scratch):
    """Streams over the odd sample, run once halfway and resumed after the rest arrived."""
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="streams-", dir=scratch)
    landing = {e: f"{root}/landing/{e}" for e in SHOP}
    work = f"{root}/work"
    m = ShopModels(spark, folder)
    middle = m.middle_counting_load()
    _land(spark, folder, landing, SHOP, True, middle)
    halfway = sorted(stream_jobs.orders_upsert(spark, landing, m.load_runs, work).collect(), key=repr)
    _land(spark, folder, landing, SHOP, False, middle)
    return folder, landing, work, m, middle, halfway


def test_halfway_table_is_state_as_of_middle_load(spark, streamed):
    folder, _, _, _, middle, halfway = streamed
    assert halfway == sorted(jobs.raw_orders_as_of(spark, folder, middle).collect(), key=repr)


def test_resumed_orders_equal_raw_state(spark, streamed):
    folder, landing, work, m, _, _ = streamed
    got = stream_jobs.orders_upsert(spark, landing, m.load_runs, work)
    assert sorted(got.collect(), key=repr) == sorted(jobs.raw_orders_state(spark, folder).collect(), key=repr)


def test_daily_status_counts(spark, streamed):
    folder, landing, work, m, _, _ = streamed
    got = stream_jobs.daily_status_counts(spark, landing, m.load_runs, work)
    want = m.stg_orders.groupBy(F.col("ordered_at").cast("date").alias("ordered_date"), "status").count()
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_customer_dimension(spark, streamed):
    folder, landing, work, m, _, _ = streamed
    got = stream_jobs.customer_dimension(spark, landing, m.load_runs, work)
    assert sorted(got.collect(), key=repr) == sorted(m.dim_customers.select(*got.columns).collect(), key=repr)


def test_order_line_totals(spark, streamed):
    folder, landing, work, m, _, _ = streamed
    got = stream_jobs.order_line_totals(spark, landing, m.load_runs, work)
    assert sorted(got.collect(), key=repr) == sorted(m.fct_orders.select(*got.columns).collect(), key=repr)


def test_order_checks(spark, streamed):
    folder, landing, work, m, _, _ = streamed
    got = {r["rule_id"]: r["failures"] for r in
           stream_jobs.order_checks(spark, landing, m.load_runs, m.quality_rules, work).collect()}
    suite = check_suite(m).where(
        (F.col("table_name") == "stg_orders") & F.col("check_name").isin("not_null", "accepted_values")
    )
    assert got == {r["rule_id"]: r["failures"] for r in suite.collect()}


def test_load_marked_completed_later_is_not_lost(spark, scratch):
    """The order rows are made up for the test."""
    root = tempfile.mkdtemp(prefix="late-", dir=scratch)
    columns = "order_id long, customer_id long, ordered_at timestamp_ntz, status string, channel string, load_id string"
    for i in (1, 2):
        spark.createDataFrame([(i, 7, None, "pending", None, f"L{i}")], columns).write.parquet(f"{root}/landing/{i}.parquet")
    log = [spark.createDataFrame([("L1", "completed"), ("L2", status)], "load_id string, status string")
           for status in ("running", "completed")]
    landing = {"orders": f"{root}/landing/*.parquet"}
    got = [[r[0] for r in stream_jobs.orders_upsert(spark, landing, runs, f"{root}/work").orderBy("order_id").collect()]
           for runs in log]
    assert got == [[1], [1, 2]]


def test_lines_and_orders_meet_in_any_order(spark, scratch):
    """The rows are made up for the test: lines before and after their order, an old version late, a stop between."""
    root = tempfile.mkdtemp(prefix="meet-", dir=scratch)
    landing = {e: f"{root}/{e}" for e in ("orders", "order_items")}
    runs = spark.createDataFrame([(f"L{i}", "completed") for i in range(1, 9)], "load_id string, status string")
    orders = "order_id long, customer_id long, ordered_at timestamp_ntz, status string, channel string, load_id string"
    items = "order_item_id long, order_id long, sku string, product_name string, unit_price double, quantity long, load_id string"

    def land(entity, *rows):
        spark.createDataFrame(rows, orders if entity == "orders" else items).write.mode("append").parquet(landing[entity])

    def totals():
        got = stream_jobs.order_line_totals(spark, landing, runs, f"{root}/work").collect()
        return {r.order_id: (r.status, r.item_count, r.total_quantity, float(r.order_total)) for r in got}

    land("order_items", (1, 10, "a", "A", 2.0, 3, "L1"), (2, 11, "a", "A", 1.0, 1, "L1"))
    land("orders", (11, 7, None, "pending", None, "L1"))
    assert totals() == {11: ("pending", 1, 1, 1.0)}
    land("orders", (10, 7, None, "pending", None, "L3"), (11, 7, None, "completed", None, "L3"))
    assert totals() == {11: ("completed", 1, 1, 1.0), 10: ("pending", 1, 3, 6.0)}
    land("order_items", (3, 10, "b", "B", 5.0, 1, "L4"), (2, 10, "a", "A", 1.0, 2, "L4"))  # line 2 moves to order 10
    land("orders", (11, 7, None, "pending", None, "L2"))  # older than the version held
    want = {11: ("completed", 0, 0, 0.0), 10: ("pending", 3, 6, 13.0)}
    assert totals() == want
    assert totals() == want
