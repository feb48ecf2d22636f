"""Large tables are worked on by more tasks, and checked values are carried in few bytes."""

import re

from pyspark.sql import functions as F
from tallyhouse.operators import loads
from tallyhouse.plans import history, refresh
from tallyhouse.plans.models import SHOP_TABLES, ShopModels


def test_more_rows_are_ordered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(loads, "ROWS_PER_TASK", 100)
    rows = spark.range(3_000).select((F.col("id") % 1_500).alias("k"), F.when(F.col("id") < 1_500, "a").otherwise("b").alias("load_id"))
    versions = loads.key_versions(rows, "k")
    assert versions.rdd.getNumPartitions() == 30
    assert versions.where("next_load_id = 'b' AND load_id = 'a'").count() == 1_500


def test_checks_read_large_staging_tables_with_more_tasks(spark, monkeypatch, sample):
    monkeypatch.setattr(loads, "ROWS_PER_TASK", 20)
    m = ShopModels(spark, sample[0])
    for entity, (_, key) in SHOP_TABLES.items():
        table = m.staging_tables()[f"stg_{entity}"]
        assert table.rdd.getNumPartitions() == max(8, -(-m.counting(entity).count() // 20))
        assert table.count() == m.counting(entity).select(key).distinct().count()


def test_duplicates_and_status_moves_are_found_by_more_tasks(spark, monkeypatch, sample):
    monkeypatch.setattr(loads, "ROWS_PER_TASK", 20)
    m = ShopModels(spark, sample[0])
    orders = m.shop("orders")
    found = history.in_load_duplicates({"orders": (orders, "order_id")})
    assert found.rdd.getNumPartitions() == max(8, -(-orders.count() // 20))
    moves = history.customer_status_moves(m.shop("customers"), orders, m.load_runs)
    tasks = max(8, -(-m.counting("orders").count() // 20))
    plan = moves._jdf.queryExecution().toString()
    assert re.search(rf"hashpartitioning\(customer_id#\d+L?, {tasks}\)", plan)


def test_raw_tables_are_written_by_more_tasks_and_kept_small(spark, monkeypatch, sample):
    monkeypatch.setattr(loads, "ROWS_PER_TASK", 20)
    tables, _ = refresh.load_raw(ShopModels(spark, sample[0]))
    files = tables["orders"].inputFiles()
    assert len(files) > 8 or tables["orders"].count() < 160
    assert all("zstd" in f for f in files)
