"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the shop's Parquet tables (``load_runs``,
``quality_rules``, ``shop_customers``, ``shop_orders``, ``shop_order_items``
and ``source_files``).  Jobs that publish write under the warehouse root
(``tallyhouse.warehouse.dir`` or ``spark.sql.warehouse.dir``) and return the
published table; the others return a DataFrame for the caller to consume.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import lower_trim
from tallyhouse.operators import loads as load_ops
from tallyhouse.operators import extract_loads, quality, typed_loads
from tallyhouse.operators.incremental import UNREAD_BY_MARTS, LoadLog, emptied
from tallyhouse.plans import checks, forecast, history, incremental, issues, lineage, marts, refresh, reports, staging, withdrawals
from tallyhouse.plans.kept_checks import KeptChecks
from tallyhouse.plans.models import SHOP_TABLES, STAGING_TABLES, ShopModels
from tallyhouse.sources import extracts, json_arrays
from tallyhouse.sources.tables import (
    AUDIT_DB,
    PROD_DB,
    RAW_DB,
    ensure_checkpoint_dir,
    new_version_id,
    publish_table,
    publish_view,
    read_source,
    warehouse_root,
)


def _models(spark: SparkSession, source_dir: str, as_of: str | None = None) -> ShopModels:
    return ShopModels(spark, source_dir, as_of)


# ---- raw layer -------------------------------------------------------------------


def raw_customers_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current raw customers: every completed load upserted on customer_id."""
    return _models(spark, source_dir).raw_customers


def raw_orders_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current raw orders: every completed load upserted on order_id, channel included."""
    return _models(spark, source_dir).raw_orders


def raw_order_items_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current raw order lines: every completed load upserted on order_item_id."""
    return _models(spark, source_dir).raw_order_items


def load_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three raw tables and report, per load and table, what the load did."""
    _, report = refresh.load_raw(_models(spark, source_dir))
    return report


# ---- staging -----------------------------------------------------------------------


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned and keyed current customers, published as the view ``stg_customers``."""
    return publish_view(_models(spark, source_dir).stg_customers, "stg_customers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed current orders with normalised status, published as the view ``stg_orders``."""
    return publish_view(_models(spark, source_dir).stg_orders, "stg_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed current order lines with cent prices and line totals, view ``stg_order_items``."""
    return publish_view(_models(spark, source_dir).stg_order_items, "stg_order_items")


# ---- marts ---------------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the customer dimension, replacing the previous version."""
    return publish_table(_models(spark, source_dir).dim_customers, "dim_customers", PROD_DB)


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the order fact, replacing the previous version."""
    return publish_table(_models(spark, source_dir).fct_orders, "fct_orders", PROD_DB)


def mart_row_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """All loads that delivered the inputs of each mart row."""
    m = _models(spark, source_dir)
    return lineage.mart_row_lineage(m.stg_customers, m.stg_orders, m.stg_order_items)


def orders_with_customer_then(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the customer details known when it was placed."""
    m = _models(spark, source_dir)
    return lineage.orders_with_customer_then(m.fct_orders, m.counting("customers"), m.load_runs)


def combined_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish one order fact over the weekly shop tables and the JSON extracts."""
    m = _models(spark, source_dir)
    ensure_checkpoint_dir(spark)
    judged = _judged(spark, source_dir).checkpoint()
    orders, items = (extract_loads.upsert_records(judged, m.load_runs, e) for e in ("orders", "order_items"))
    extracted = marts.fct_orders(staging.stage_orders(orders), staging.stage_order_items(items))
    both = marts.combined_order_fact({"shop": m.fct_orders, "extracts": extracted})
    return publish_table(both, "combined_order_fact", PROD_DB)


def customer_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per status from the customer dimension, largest first."""
    return marts.customer_status_report(_models(spark, source_dir).dim_customers)


# ---- checks ------------------------------------------------------------------------------


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the declared checks on the staging tables and write the check report."""
    return publish_table(checks.check_suite(_models(spark, source_dir)), "check_report", AUDIT_DB)


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staging row breaking a declared not-null check, keyed by its natural key."""
    return checks.not_null_violations(_models(spark, source_dir))


def mart_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which marts may be rebuilt given the current check results."""
    return checks.mart_gate(_models(spark, source_dir))


# ---- reports ---------------------------------------------------------------------------------


def monthly_revenue_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_status(_models(spark, source_dir).fct_orders)


def daily_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_order_summary(_models(spark, source_dir).fct_orders)


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return reports.revenue_by_country(m.fct_orders, m.dim_customers)


def top_customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return reports.top_customers_by_spend(m.fct_orders, m.dim_customers)


def sku_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sku_sales_summary(_models(spark, source_dir).stg_order_items)


def channel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and completed money per sales channel (trimmed, lower-cased)."""
    m = _models(spark, source_dir)
    orders = m.stg_orders.join(
        m.raw_orders.select("order_id", lower_trim("channel").alias("channel")), "order_id"
    )
    fct = marts.fct_orders(orders, m.stg_order_items, keep=("channel",))
    return reports.channel_summary(fct)


def signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.signup_cohorts(_models(spark, source_dir).dim_customers)


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_size_distribution(_models(spark, source_dir).fct_orders)


def hot_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hot_customer_orders(_models(spark, source_dir).fct_orders)


def time_to_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.time_to_first_order(_models(spark, source_dir).dim_customers)


def duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_emails(_models(spark, source_dir).stg_customers)


def customer_merge_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_merge_candidates(_models(spark, source_dir).stg_customers)


def repeat_order_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return reports.repeat_order_retention(m.stg_orders, m.stg_customers)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return reports.products_bought_together(m.stg_order_items, m.stg_orders)


def sku_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each product expected in the coming weeks, with a test on past weeks."""
    m = _models(spark, source_dir)
    return forecast.sku_demand_forecast(m.stg_order_items, m.stg_orders)


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return reports.orphan_orders(m.stg_orders, m.stg_customers)


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return reports.orphan_order_items(m.stg_order_items, m.stg_orders)


def unaccepted_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unaccepted_statuses(_models(spark, source_dir).stg_orders)


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return reports.orders_without_items(m.stg_orders, m.stg_order_items)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return reports.reconcile_layers(m.raw_orders, m.raw_order_items, m.fct_orders)


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_monthly_buyers(_models(spark, source_dir).fct_orders)


def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_daily_buyers(_models(spark, source_dir).fct_orders)


def approx_emails_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_emails_per_country(_models(spark, source_dir).stg_customers)


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_order_total_quantiles(_models(spark, source_dir).fct_orders)


def approx_top_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_top_skus(_models(spark, source_dir).stg_order_items)


# ---- load history --------------------------------------------------------------------


def _shop_rows(m: ShopModels) -> dict[str, tuple[DataFrame, str]]:
    return {entity: (m.shop(entity), key) for entity, (_, key) in SHOP_TABLES.items()}


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's status changes from one counting load to the next."""
    m = _models(spark, source_dir)
    return history.order_status_history(m.shop("orders"), m.load_runs)


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often orders move from one status to another between loads."""
    return history.status_transition_counts(order_status_history(spark, source_dir))


def sku_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product code's list-price changes from load to load, to spot repricing and price errors."""
    m = _models(spark, source_dir)
    return history.sku_price_history(m.shop("order_items"), m.load_runs)

def load_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counting loads whose row count for a shop table is far outside the recent weekly range."""
    m = _models(spark, source_dir)
    tables = {table: m.shop(entity) for entity, (table, _) in SHOP_TABLES.items()}
    return history.load_volume_anomalies(tables, m.load_runs)

def storefront_load_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load and entity, rows and line money of the shop beside the JSON-extract storefront."""
    m = _models(spark, source_dir)
    judged = _judged(spark, source_dir)
    shop = {entity: m.shop(entity) for entity in SHOP_TABLES}
    scans = {entity: extracts.scan(judged, entity) for entity in SHOP_TABLES}
    return history.storefront_load_comparison(shop, scans, m.load_runs)

def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and load, the attributes changed since the previous version."""
    m = _models(spark, source_dir)
    return history.customer_change_log(m.shop("customers"), m.load_runs)


def late_arriving_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose first counting load started more than two weeks after they were placed."""
    m = _models(spark, source_dir)
    return history.late_arriving_orders(m.shop("orders"), m.load_runs)


def ignored_load_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows held back because their load never completed, and how many the next load re-sent."""
    m = _models(spark, source_dir)
    return history.ignored_load_rows(_shop_rows(m), m.load_runs)


def in_load_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys sent more than once inside one load, whatever the load's status."""
    return history.in_load_duplicates(_shop_rows(_models(spark, source_dir)))


def raw_orders_as_of(spark: SparkSession, source_dir: str, load_id: str | None = None) -> DataFrame:
    """Raw orders as they stood right after ``load_id`` (default: the middle counting load)."""
    m = _models(spark, source_dir)
    as_of = load_id if load_id is not None else m.middle_counting_load()
    return _models(spark, source_dir, as_of).raw_orders


def dim_customers_as_of(spark: SparkSession, source_dir: str, load_id: str | None = None) -> DataFrame:
    """The customer dimension as it stood right after ``load_id`` (default: the middle counting load)."""
    m = _models(spark, source_dir)
    as_of = load_id if load_id is not None else m.middle_counting_load()
    return _models(spark, source_dir, as_of).dim_customers.select(
        "customer_id", "total_orders", "completed_orders", "cancelled_orders",
        "first_ordered_at", "last_ordered_at", "customer_status", "load_id",
    )


def customer_status_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between never_ordered, inactive and active from each load to the next."""
    m = _models(spark, source_dir)
    return history.customer_status_moves(m.shop("customers"), m.shop("orders"), m.load_runs)


def check_trend_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each declared check's failures after every counting load that delivered rows."""
    m = _models(spark, source_dir)
    delivered = None
    for entity in SHOP_TABLES:
        ids = m.shop(entity).select("load_id")
        delivered = ids if delivered is None else delivered.unionByName(ids)
    loads = load_ops.completed_loads(m.load_runs).join(delivered.distinct(), "load_id", "left_semi")
    rules = quality.read_rules(m.quality_rules)
    return history.check_failures_by_load(m.staged_versions(), rules, loads)


def check_issue_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the log of when each violation of a declared check arose and was mended; return it read back."""
    m = _models(spark, source_dir)
    rules = quality.read_rules(m.quality_rules)
    return publish_table(issues.check_issue_log(m.staged_versions(), rules, STAGING_TABLES), "check_issues", AUDIT_DB)


# ---- JSON extract files --------------------------------------------------------------


def _judged(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.judge_files(read_source(spark, source_dir, "source_files"))


def json_file_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract files that cannot be loaded, with the first failing reason."""
    return extracts.quarantine(_judged(spark, source_dir))


def json_customers_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted customers files as typed rows, one per array element."""
    return extracts.scan(_judged(spark, source_dir), "customers")


def json_orders_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted orders files as typed rows, one per array element."""
    return extracts.scan(_judged(spark, source_dir), "orders")


def json_order_items_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted order-lines files as typed rows, one per array element."""
    return extracts.scan(_judged(spark, source_dir), "order_items")


def schema_evolution_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field seen in accepted files per entity, its JSON type and first load."""
    return extracts.field_report(_judged(spark, source_dir))


def load_json_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the extract files, quarantine bad ones, upsert good records into raw tables.

    Bodies are parsed once: the judged files are checkpointed to the
    cluster's checkpoint folder and every output reads them from there.
    Returns the per-load file report.
    """
    ensure_checkpoint_dir(spark)
    judged = _judged(spark, source_dir).checkpoint(eager=True)
    load_runs = read_source(spark, source_dir, "load_runs")
    return extract_loads.load_judged(judged, load_runs)


def all_or_nothing_extract_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extract files load by load, each wholly or not at all; report how the raw tables grow."""
    ensure_checkpoint_dir(spark)
    return extract_loads.load_whole_loads(_judged(spark, source_dir).checkpoint(), read_source(spark, source_dir, "load_runs"))


def typed_extract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extract files with every field typed by its values; report each new or widened column."""
    ensure_checkpoint_dir(spark)
    return typed_loads.load_typed(_judged(spark, source_dir).checkpoint(), read_source(spark, source_dir, "load_runs"))


def recover_rejected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sound records of rejected extract files too; list all their records, with what is wrong."""
    ensure_checkpoint_dir(spark)
    judged = _judged(spark, source_dir).checkpoint()
    return extract_loads.load_with_recovered(judged, read_source(spark, source_dir, "load_runs"))


# ---- refresh and publishing ------------------------------------------------------------

REFRESH_SCHEMA = "mart string, built boolean, rows bigint"


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, stage, check and rebuild each mart whose inputs passed; report per mart."""
    return spark.createDataFrame(refresh.refresh(_models(spark, source_dir)), REFRESH_SCHEMA)


def refresh_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild both marts without the rows that break a declared check; return the rows set aside."""
    return refresh.refresh_with_quarantine(_models(spark, source_dir))


def publish_warehouse(spark: SparkSession, source_dir: str, databases: tuple[str, str, str] = refresh.LAYERS) -> DataFrame:
    """Publish raw tables, staging views and marts by name in one step; report what a reader finds.

    Loads withdrawn from these databases stay out.
    """
    without = withdrawals.withdrawn_loads(spark, source_dir, databases[0].strip())
    return refresh.publish_warehouse(ShopModels(spark, source_dir, without=without), databases)


def withdraw_load(spark: SparkSession, source_dir: str, load_id: str | None = None) -> DataFrame:
    """Publish corrected layers without a load (default: that with most orders); list the mart rows it changes."""
    return withdrawals.withdraw_load(spark, source_dir, load_id)


def publish_table_swap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the order fact as a new version in one atomic catalog switch; return it read back."""
    return publish_table(_models(spark, source_dir).fct_orders, "fct_orders", PROD_DB)


# ---- JSON export -------------------------------------------------------------------------

# Rows per exported file when the shard count is not given.
EXPORT_ROWS_PER_FILE = 100_000
FCT_EXPORT_FIELDS = (
    ("order_id", "bigint"), ("customer_id", "bigint"), ("ordered_at", "timestamp_ntz"), ("status", "string"),
    ("item_count", "bigint"), ("total_quantity", "bigint"), ("order_total", "decimal(38,2)"),
    ("ordered_date", "date"),
)


def fct_orders_json_export(
    spark: SparkSession, source_dir: str, shards: int | None = None, path: str | None = None
) -> DataFrame:
    """Write the order fact as sharded, gzipped JSON array files and return the rows read back from them.

    Without ``shards``, one file per ``EXPORT_ROWS_PER_FILE`` orders (the
    order count comes from the Parquet footers of the source).  Without
    ``path``, a new folder under the warehouse root is used.
    """
    m = _models(spark, source_dir)
    if shards is None:
        shards = max(1, -(-m.shop("orders").count() // EXPORT_ROWS_PER_FILE))
    if path is None:
        path = f"{warehouse_root(spark)}/exports/fct_orders/v={new_version_id()}"
    json_arrays.write_json_arrays(m.fct_orders, path, shards, ["order_id"], compression="gzip")
    judged = extracts.judge_files(json_arrays.read_json_array_files(spark, path, "fct_orders"))
    return extracts.read_typed(judged, FCT_EXPORT_FIELDS)


# ---- restartable and incremental loading ---------------------------------------------------

# Loads applied per step when not given.  The state after each load is kept either way.
LOADS_PER_STEP = 26


def _load_log(
    spark: SparkSession, source_dir: str, work: str | None, name: str, entities=tuple(SHOP_TABLES), unread: tuple[str, ...] = ()
) -> LoadLog:
    ensure_checkpoint_dir(spark)
    m = _models(spark, source_dir)
    if work is None:
        source = hashlib.md5(source_dir.rstrip("/").encode()).hexdigest()
        work = f"{warehouse_root(spark)}/incremental/{name}/{source}"
    return LoadLog(spark, work, {entity: emptied(m.shop(entity), unread) for entity in entities}, m.load_runs)


def resume_after_stop(
    spark: SparkSession, source_dir: str, work: str | None = None,
    loads_per_step: int = LOADS_PER_STEP, max_loads: int | None = None,
) -> DataFrame:
    """Apply the counting loads after the last logged one; return the applied-load log.

    Run again after a stop to resume.  Without ``work``, each source folder
    has its own place under the warehouse root.
    """
    log = _load_log(spark, source_dir, work, "raw")
    log.apply(loads_per_step, max_loads)
    return log.applied()


def _follow_orders(spark: SparkSession, source_dir: str, work: str | None, name: str, per_step: int, max_loads: int | None):
    log = _load_log(spark, source_dir, work, name, ("orders", "order_items"), UNREAD_BY_MARTS)
    totals = incremental.OrderTotals(spark, log.work, log.raw["order_items"])
    log.apply(
        per_step, max_loads,
        lambda step, _: totals.step(step, log.raw["orders"].brought(step), log.raw["order_items"].brought(step)),
    )
    return totals, log.last_step()


def incremental_fct_orders(
    spark: SparkSession, source_dir: str, work: str | None = None,
    loads_per_step: int = LOADS_PER_STEP, max_loads: int | None = None,
) -> DataFrame:
    """Apply loads step by step, changing only touched orders of the fact; publish and return it."""
    totals, step = _follow_orders(spark, source_dir, work, "fct_orders", loads_per_step, max_loads)
    return publish_table(totals.fact(step), "fct_orders_by_load", PROD_DB)


def order_fact_changes(
    spark: SparkSession, source_dir: str, work: str | None = None,
    loads_per_step: int = LOADS_PER_STEP, max_loads: int | None = None,
) -> DataFrame:
    """Every change of the order fact, load by load; a restart neither repeats nor skips any."""
    totals, step = _follow_orders(spark, source_dir, work, "order_changes", loads_per_step, max_loads)
    return totals.changes(step)


def incremental_dim_customers(
    spark: SparkSession, source_dir: str, work: str | None = None,
    loads_per_step: int = LOADS_PER_STEP, max_loads: int | None = None,
) -> DataFrame:
    """Apply loads step by step, changing only touched customers of the dimension; publish and return it."""
    log = _load_log(spark, source_dir, work, "dim_customers", ("customers", "orders"), UNREAD_BY_MARTS)
    counts = incremental.CustomerCounts(spark, log.work, log.raw["orders"])
    log.apply(
        loads_per_step, max_loads,
        lambda step, _: counts.step(step, log.raw["customers"].brought(step), log.raw["orders"].brought(step)),
    )
    return publish_table(counts.dimension(log.last_step()), "dim_customers_by_load", PROD_DB)


def incremental_check_suite(
    spark: SparkSession, source_dir: str, work: str | None = None,
    loads_per_step: int = LOADS_PER_STEP, max_loads: int | None = None,
) -> DataFrame:
    """Apply loads step by step, checking only values that changed; return the report of all declared checks."""
    log = _load_log(spark, source_dir, work, "check_suite")
    kept = KeptChecks(spark, log.work, log.raw, read_source(spark, source_dir, "quality_rules"))
    log.apply(loads_per_step, max_loads, lambda step, _: kept.step(step, {e: raw.brought(step) for e, raw in log.raw.items()}))
    return kept.suite(log.last_step())
