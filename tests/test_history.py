"""Load-history jobs: compared with SQL, and the check trend with per-load check runs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import history
from tallyhouse.plans.checks import check_suite
from tallyhouse.plans.models import ShopModels
from tallyhouse.plans.raw import COUNTING_LOADS_SQL
from tests.compare import assert_same_rows

CASES = {
    "order_status_history": (jobs.order_status_history, history.ORDER_STATUS_HISTORY_SQL),
    "status_transition_counts": (jobs.status_transition_counts, history.STATUS_TRANSITION_COUNTS_SQL),
    "customer_change_log": (jobs.customer_change_log, history.CUSTOMER_CHANGE_LOG_SQL),
    "late_arriving_orders": (jobs.late_arriving_orders, history.LATE_ARRIVING_ORDERS_SQL),
    "ignored_load_rows": (jobs.ignored_load_rows, history.IGNORED_LOAD_ROWS_SQL),
    "in_load_duplicates": (jobs.in_load_duplicates, history.IN_LOAD_DUPLICATES_SQL),
    "raw_orders_as_of": (jobs.raw_orders_as_of, history.RAW_ORDERS_AS_OF_SQL),
    "dim_customers_as_of": (jobs.dim_customers_as_of, history.DIM_CUSTOMERS_AS_OF_SQL),
    "customer_status_moves": (jobs.customer_status_moves, history.CUSTOMER_STATUS_MOVES_SQL),
    "sku_price_history": (jobs.sku_price_history, history.SKU_PRICE_HISTORY_SQL),
    "load_volume_anomalies": (jobs.load_volume_anomalies, history.LOAD_VOLUME_ANOMALIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_history_job_matches_sql(spark, sample, name):
    folder, con = sample
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), con, sql)


def test_as_of_latest_load_is_current_state(spark, sample):
    folder, _ = sample
    latest = ShopModels(spark, folder).load_runs.agg(F.max("load_id")).first()[0]
    as_of = jobs.raw_orders_as_of(spark, folder, latest)
    current = jobs.raw_orders_state(spark, folder)
    assert sorted(as_of.collect()) == sorted(current.collect())


def test_as_of_before_every_load_is_empty(spark, sample):
    folder, _ = sample
    assert jobs.raw_orders_as_of(spark, folder, "0").count() == 0


def test_check_trend_equals_check_runs_per_load(spark, sample):
    """The trend after a load equals the checks run on the warehouse rebuilt as of that load."""
    folder, _ = sample
    trend = {(r["load_id"], r["rule_id"]): r["failures"] for r in jobs.check_trend_by_load(spark, folder).collect()}
    loads = sorted({k[0] for k in trend})
    picks = {loads[0], loads[len(loads) // 3], loads[(2 * len(loads)) // 3], loads[-1]}
    for load in picks:
        suite = check_suite(ShopModels(spark, folder, as_of=load)).collect()
        for r in suite:
            assert trend[(load, r["rule_id"])] == r["failures"], (load, r["rule_id"])
    # the last load's trend is the check suite of the current warehouse
    current = {r["rule_id"]: r["failures"] for r in check_suite(ShopModels(spark, folder)).collect()}
    assert {rid: trend[(loads[-1], rid)] for rid in current} == current


def test_load_volume_anomalies_on_built_loads(spark):
    """A dip, a spike, a missing extract and a failed load, on small made-up loads."""
    loads = [(f"0{i}", "completed") for i in range(1, 8)] + [("08", "failed")]
    load_runs = spark.createDataFrame(loads, "load_id string, status string")
    a_counts = {"01": 10, "02": 10, "03": 10, "04": 10, "05": 10, "06": 2, "07": 30, "08": 500}
    a = spark.createDataFrame(
        [(i, load) for load, n in a_counts.items() for i in range(n)], "id bigint, load_id string"
    )
    b = spark.createDataFrame(
        [(i, f"0{load}") for load in range(1, 6) for i in range(5)], "id bigint, load_id string"
    )
    got = history.load_volume_anomalies({"a": a, "b": b}, load_runs).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", "06", 2, 10.0, 5, "low"),
        ("a", "07", 30, 10.0, 6, "high"),
        ("b", "06", 0, 5.0, 5, "low"),
        ("b", "07", 0, 5.0, 6, "low"),
    ]


def _cents(x: float) -> Decimal:
    return Decimal(x * 100.0).quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100


def test_storefront_load_comparison_matches_both_sides(spark, sample):
    folder, con = sample
    got = {(r["entity"], r["load_id"]): r for r in jobs.storefront_load_comparison(spark, folder).collect()}
    counting = [r[0] for r in con.execute(COUNTING_LOADS_SQL).fetchall()]
    entities = ("customers", "orders", "order_items")
    assert set(got) == {(e, load) for e in entities for load in counting}
    for entity in entities:
        shop = dict(
            con.execute(f"SELECT load_id, count(*) FROM shop_{entity} GROUP BY load_id").fetchall()
        )
        scan = getattr(jobs, f"json_{entity}_scan")(spark, folder).collect()
        for load in counting:
            row = got[(entity, load)]
            assert row["shop_rows"] == shop.get(load, 0)
            lines = [r for r in scan if r["load_id"] == load]
            assert row["extract_rows"] == len(lines)
            if entity != "order_items":
                assert row["shop_line_money"] is None and row["extract_line_money"] is None
                continue
            money = sum(
                (_cents(r["unit_price"] * r["quantity"]) for r in lines
                 if r["unit_price"] is not None and r["quantity"] is not None),
                Decimal(0),
            )
            assert row["extract_line_money"] == money
            shop_money = con.execute(
                "SELECT coalesce(sum(CAST(round(unit_price * quantity * 100.0) / 100.0 AS DECIMAL(10,2))), 0) "
                "FROM shop_order_items WHERE load_id = ?",
                [load],
            ).fetchone()[0]
            assert row["shop_line_money"] == shop_money
