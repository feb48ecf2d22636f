"""Every job whose result SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.plans import checks, lineage, marts, raw, reports, staging
from tests.compare import assert_same_rows

CASES = {
    "raw_customers_state": (jobs.raw_customers_state, raw.RAW_CUSTOMERS_STATE_SQL, False),
    "raw_orders_state": (jobs.raw_orders_state, raw.RAW_ORDERS_STATE_SQL, False),
    "raw_order_items_state": (jobs.raw_order_items_state, raw.RAW_ORDER_ITEMS_STATE_SQL, False),
    "load_raw_layer": (jobs.load_raw_layer, raw.LOAD_RAW_LAYER_SQL, False),
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL, False),
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL, False),
    "stg_order_items": (jobs.stg_order_items, staging.STG_ORDER_ITEMS_SQL, False),
    "dim_customers": (jobs.dim_customers, marts.DIM_CUSTOMERS_SQL, False),
    "fct_orders": (jobs.fct_orders, marts.FCT_ORDERS_SQL, False),
    "customer_status_report": (jobs.customer_status_report, marts.CUSTOMER_STATUS_REPORT_SQL, True),
    "check_suite": (jobs.check_suite, checks.CHECK_SUITE_SQL, False),
    "not_null_violations": (jobs.not_null_violations, checks.NOT_NULL_VIOLATIONS_SQL, False),
    "mart_gate": (jobs.mart_gate, checks.MART_GATE_SQL, False),
    "monthly_revenue_by_status": (jobs.monthly_revenue_by_status, reports.MONTHLY_REVENUE_BY_STATUS_SQL, False),
    "daily_order_summary": (jobs.daily_order_summary, reports.DAILY_ORDER_SUMMARY_SQL, False),
    "revenue_by_country": (jobs.revenue_by_country, reports.REVENUE_BY_COUNTRY_SQL, False),
    "top_customers_by_spend": (jobs.top_customers_by_spend, reports.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    "customer_merge_candidates": (jobs.customer_merge_candidates, reports.CUSTOMER_MERGE_CANDIDATES_SQL, False),
    "repeat_order_retention": (jobs.repeat_order_retention, reports.REPEAT_ORDER_RETENTION_SQL, False),
    "products_bought_together": (jobs.products_bought_together, reports.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    "sku_sales_summary": (jobs.sku_sales_summary, reports.SKU_SALES_SUMMARY_SQL, False),
    "channel_summary": (jobs.channel_summary, reports.CHANNEL_SUMMARY_SQL, False),
    "signup_cohorts": (jobs.signup_cohorts, reports.SIGNUP_COHORTS_SQL, False),
    "order_size_distribution": (jobs.order_size_distribution, reports.ORDER_SIZE_DISTRIBUTION_SQL, False),
    "hot_customer_orders": (jobs.hot_customer_orders, reports.HOT_CUSTOMER_ORDERS_SQL, False),
    "time_to_first_order": (jobs.time_to_first_order, reports.TIME_TO_FIRST_ORDER_SQL, False),
    "duplicate_emails": (jobs.duplicate_emails, reports.DUPLICATE_EMAILS_SQL, False),
    "orphan_orders": (jobs.orphan_orders, reports.ORPHAN_ORDERS_SQL, False),
    "orphan_order_items": (jobs.orphan_order_items, reports.ORPHAN_ORDER_ITEMS_SQL, False),
    "unaccepted_statuses": (jobs.unaccepted_statuses, reports.UNACCEPTED_STATUSES_SQL, False),
    "orders_without_items": (jobs.orders_without_items, reports.ORDERS_WITHOUT_ITEMS_SQL, False),
    "mart_row_lineage": (jobs.mart_row_lineage, lineage.MART_ROW_LINEAGE_SQL, False),
    "orders_with_customer_then": (jobs.orders_with_customer_then, lineage.ORDERS_WITH_CUSTOMER_THEN_SQL, False),
    "refresh_with_quarantine": (jobs.refresh_with_quarantine, checks.REFRESH_WITH_QUARANTINE_SQL, False),
    "reconcile_layers": (jobs.reconcile_layers, reports.RECONCILE_LAYERS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sample, name):
    folder, con = sample
    job, sql, ordered = CASES[name]
    assert_same_rows(job(spark, folder), con, sql, ordered=ordered)
