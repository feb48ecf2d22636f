"""Restartable loading and incremental marts: stops, half-applied loads and resumption."""

from __future__ import annotations

import re
import tempfile

from tallyhouse import jobs
from tests.conftest import data_dir


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_empty_tables_give_empty_marts(spark, scratch):
    folder = tempfile.mkdtemp(prefix="none-", dir=scratch)
    for name in ("load_runs", "shop_customers", "shop_orders", "shop_order_items"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.incremental_fct_orders(spark, folder).count() == jobs.incremental_dim_customers(spark, folder).count() == 0
    assert jobs.order_fact_changes(spark, folder).count() == 0


def test_marts_store_no_text_that_they_do_not_read(spark, scratch):
    work = tempfile.mkdtemp(prefix="text-", dir=scratch)
    jobs.order_fact_changes(spark, data_dir("sf0.001"), work, max_loads=3)
    stored = spark.read.parquet(f"{work}/raw/order_items")
    assert stored.count() > 0 and stored.where("sku IS NOT NULL OR product_name IS NOT NULL").isEmpty()
