"""The refresh job and the atomic table switch.

The shop rows written here are made up for the test: a clean load in which
every declared check passes, plus the same tables with one orphan order.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans.models import ShopModels
from tallyhouse.sources.tables import PROD_DB, RAW_DB, current_location, publish_table
from tests.conftest import data_dir

T = dt.datetime(2024, 5, 1, 12, 0, 0)
L1, L2 = "1714564800.000000", "1715169600.000000"

CUSTOMERS = [
    (1, "a@x.test", "Ann", "Lee", "US", T, L1),
    (2, "b@x.test", "Bo", "Kim", "DE", T, L1),
    (3, "c@x.test", "Cy", "Ng", "FR", T, L2),
]
ORDERS = [
    (10, 1, T, "completed", None, L1),
    (11, 1, T, "pending", None, L1),
    (12, 2, T, "cancelled", "web", L2),
]
ITEMS = [
    (100, 10, "AB-1", "Mug", 3.5, 2, L1),
    (101, 10, "CD-2", "Pen", 0.334, 3, L1),
    (102, 12, "AB-1", "Mug", 3.5, 1, L2),
]


def _write_shop(spark, folder: str, orders) -> None:
    spark.createDataFrame(
        CUSTOMERS, "customer_id bigint, email string, first_name string, last_name string, country string, "
                   "signed_up_at timestamp_ntz, load_id string",
    ).write.parquet(f"{folder}/shop_customers.parquet")
    spark.createDataFrame(
        orders, "order_id bigint, customer_id bigint, ordered_at timestamp_ntz, status string, channel string, "
                "load_id string",
    ).write.parquet(f"{folder}/shop_orders.parquet")
    spark.createDataFrame(
        ITEMS, "order_item_id bigint, order_id bigint, sku string, product_name string, unit_price double, "
               "quantity bigint, load_id string",
    ).write.parquet(f"{folder}/shop_order_items.parquet")
    spark.createDataFrame(
        [(L1, "shop", T, T, "completed"), (L2, "shop", T, T, "completed")],
        "load_id string, source_name string, started_at timestamp_ntz, finished_at timestamp_ntz, status string",
    ).write.parquet(f"{folder}/load_runs.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/quality_rules.parquet").write.parquet(
        f"{folder}/quality_rules.parquet"
    )


@pytest.fixture()
def warehouse(spark, scratch):
    """A fresh warehouse root for one test."""
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    old = spark.conf.get("tallyhouse.warehouse.dir", None)
    spark.conf.set("tallyhouse.warehouse.dir", root)
    yield root
    if old is None:
        spark.conf.unset("tallyhouse.warehouse.dir")
    else:
        spark.conf.set("tallyhouse.warehouse.dir", old)


def test_clean_refresh_builds_both_marts(spark, scratch, warehouse):
    folder = tempfile.mkdtemp(prefix="clean-", dir=scratch)
    _write_shop(spark, folder, ORDERS)
    report = {r["mart"]: (r["built"], r["rows"]) for r in jobs.refresh_warehouse(spark, folder).collect()}
    assert report == {"dim_customers": (True, 3), "fct_orders": (True, 3)}
    m = ShopModels(spark, folder)
    published = spark.table(f"{PROD_DB}.fct_orders")
    assert sorted(published.collect()) == sorted(m.fct_orders.collect())
    totals = {r["order_id"]: r["order_total"] for r in published.collect()}
    assert str(totals[10]) == "8.00"  # 3.5 x 2 + 0.334 x 3 rounded once per line: 7.00 + 1.00


def test_failed_check_skips_mart_and_keeps_old_version(spark, scratch, warehouse):
    clean = tempfile.mkdtemp(prefix="clean-", dir=scratch)
    _write_shop(spark, clean, ORDERS)
    jobs.refresh_warehouse(spark, clean)
    before = current_location(spark, "dim_customers")
    dirty = tempfile.mkdtemp(prefix="dirty-", dir=scratch)
    _write_shop(spark, dirty, ORDERS + [(13, 99, T, "completed", None, L2)])  # 99 is no customer
    report = {r["mart"]: (r["built"], r["rows"]) for r in jobs.refresh_warehouse(spark, dirty).collect()}
    # the orphan fails stg_orders.customer_sk relationships: it blocks dim_customers only
    assert report["dim_customers"] == (False, None)
    assert report["fct_orders"] == (True, 4)
    assert current_location(spark, "dim_customers") == before
    assert spark.table(f"{PROD_DB}.dim_customers").count() == 3


def test_failed_write_keeps_previous_version_readable(spark, warehouse):
    good = spark.range(5).withColumn("v", F.col("id") * 2)
    publish_table(good, "swap_target")
    before = current_location(spark, "swap_target")
    bad = spark.range(5).withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        publish_table(bad, "swap_target")
    assert current_location(spark, "swap_target") == before
    assert sorted(r["v"] for r in spark.table(f"{PROD_DB}.swap_target").collect()) == [0, 2, 4, 6, 8]


def test_null_key_fails_the_load_and_leaves_all_tables(spark, scratch):
    good, bad = (tempfile.mkdtemp(prefix="keys-", dir=scratch) for _ in range(2))
    _write_shop(spark, good, ORDERS)
    _write_shop(spark, bad, [*ORDERS, (None, 1, T, "pending", None, L2)])
    jobs.load_raw_layer(spark, good)
    names = ("raw_customers", "raw_orders", "raw_order_items")
    before = [current_location(spark, n, RAW_DB) for n in names]
    for job in (jobs.load_raw_layer, jobs.refresh_warehouse):
        with pytest.raises(Exception, match="null key"):
            job(spark, bad)
    assert [current_location(spark, n, RAW_DB) for n in names] == before


def test_new_columns_join_a_published_table(spark):
    publish_table(spark.sql("SELECT 1 AS id, 'a' AS old"), "grown", PROD_DB)
    both = spark.sql("SELECT 1 AS id, 'a' AS old, CAST(NULL AS DOUBLE) AS `new col`").union(spark.sql("SELECT 2, NULL, 0.5D"))
    assert sorted(map(tuple, publish_table(both, "grown", PROD_DB).collect())) == [(1, "a", None), (2, None, 0.5)]
    assert list(map(tuple, publish_table(spark.sql("SELECT 3 AS id"), "grown", PROD_DB).collect())) == [(3, None, None)]
    assert publish_table(spark.sql("SELECT 'x' AS id"), "grown", PROD_DB).first()["id"] == "x"


def test_source_columns_reach_the_raw_table(spark, scratch):
    folder = tempfile.mkdtemp(prefix="columns-", dir=scratch)
    _write_shop(spark, folder, ORDERS)
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet").checkpoint()
    orders.withColumn("gift note", F.lit("hi")).write.mode("overwrite").parquet(f"{folder}/shop_orders.parquet")
    jobs.load_raw_layer(spark, folder)
    assert {r["gift note"] for r in spark.table(f"{RAW_DB}.raw_orders").collect()} == {"hi"}
