"""The log of check violations against per-load check runs, and the demand forecast against plain SQL."""

from __future__ import annotations

from collections import Counter

from tallyhouse import jobs
from tallyhouse.plans import forecast, staging
from tests.compare import assert_same_rows


def test_open_issues_number_the_failures_after_each_load(spark, sample):
    folder, _ = sample
    log = jobs.check_issue_log(spark, folder).collect()
    assert len({(r.rule_id, r.item, r.opened_load_id) for r in log}) == len(log)
    trend = jobs.check_trend_by_load(spark, folder).where("failures > 0").collect()
    loads = sorted({r.load_id for r in jobs.check_trend_by_load(spark, folder).select("load_id").collect()})
    found = Counter()
    for r in log:
        for load in loads:
            found[load, r.rule_id] += r.opened_load_id <= load and (r.closed_load_id is None or r.closed_load_id > load)
    assert +found == {(r.load_id, r.rule_id): r.failures for r in trend}


def test_forecast_matches_sql(spark, sample):
    folder, con = sample
    con = con.cursor()
    con.execute(f"CREATE OR REPLACE TEMP VIEW stg_orders AS {staging.STG_ORDERS_SQL}")
    con.execute(f"CREATE OR REPLACE TEMP VIEW stg_order_items AS {staging.STG_ORDER_ITEMS_SQL}")
    assert_same_rows(jobs.sku_demand_forecast(spark, folder), con, forecast.SKU_DEMAND_FORECAST_SQL)
