"""The whole warehouse refresh as one Spark application.

Steps, in order: load the raw layer, publish the three staging tables,
run the declared checks and write the check report, decide per mart from
the gate, and rebuild each mart whose inputs passed.  Later steps read the
tables the earlier steps published, so the raw-state shuffle runs once per
entity and checks and marts read the staged tables straight from storage.

A mart that is skipped keeps its previous version.  A mart whose build fails
keeps its previous version readable (see ``publish_table``) and is reported
as not built.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import loads as load_ops
from tallyhouse.operators import quality
from tallyhouse.plans import marts, staging
from tallyhouse.plans.models import MART_INPUTS, SHOP_TABLES, STAGERS, STAGING_TABLES, ShopModels
from tallyhouse.plans.raw import raw_state
from tallyhouse.sources.tables import (
    AUDIT_DB,
    PROD_DB,
    RAW_DB,
    STAGING_DB,
    publish_table,
    publish_together,
    read_back,
    version_table,
    write_version,
)

log = logging.getLogger(__name__)


def load_raw(m: ShopModels) -> tuple[dict[str, DataFrame], DataFrame]:
    """Publish the three raw tables; return them (read back) and the per-load report.

    Readers are switched to all three in one step once all are written.  A
    null key, which fails its table's write, leaves every table as it was.
    """
    written, reports = {}, []
    for entity, (_, key) in SHOP_TABLES.items():
        rows = load_ops.null_key_guard(m.counting(entity), [key])
        written[entity] = write_version(raw_state(load_ops.spread(rows, key), entity, key), f"raw_{entity}", RAW_DB)
        reports.append(load_ops.load_report(rows, key, entity))
    tables = publish_together(m.spark, "raw", {(RAW_DB, f"raw_{e}"): at for e, at in written.items()})
    published = {e: tables[RAW_DB, f"raw_{e}"] for e in written}
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return published, out


def load_staging(m: ShopModels) -> dict[str, DataFrame]:
    """Publish the raw and the staging tables; return the latter, read back."""
    raw, _ = load_raw(m)
    return {
        f"stg_{entity}": publish_table(STAGERS[entity](raw[entity]), f"stg_{entity}", STAGING_DB)
        for entity in SHOP_TABLES
    }


def refresh_with_quarantine(m: ShopModels) -> DataFrame:
    """Rebuild both marts without the staging rows that break a check; return the rows set aside.

    Parents are judged before their children, so the orders of a customer
    set aside go too, and their lines with them.
    """
    tables, rules, aside = load_staging(m), quality.read_rules(m.quality_rules), []
    for table, key in STAGING_TABLES.items():
        broken = quality.broken_rows(table, tables, rules, STAGING_TABLES)
        broken = read_back(broken, "broken_rows")
        tables[table] = tables[table].join(broken.select(F.col("row_key").alias(key)), key, "left_anti")
        aside.append(broken)
    quarantine = publish_table(reduce(DataFrame.unionByName, aside), "rows_set_aside", AUDIT_DB)
    publish_table(marts.dim_customers(tables["stg_customers"], tables["stg_orders"]), "dim_customers", PROD_DB)
    publish_table(marts.fct_orders(tables["stg_orders"], tables["stg_order_items"]), "fct_orders", PROD_DB)
    return quarantine


def refresh(m: ShopModels) -> list[tuple[str, bool, int | None]]:
    """Run every step; return (mart, built, rows) per mart."""
    staged = load_staging(m)
    suite = publish_table(quality.check_suite(staged, m.quality_rules, stored=True), "check_report", AUDIT_DB)
    with_refs = suite.join(m.quality_rules.select("rule_id", "ref_table"), "rule_id")
    gate = {r["mart"]: r["built"] for r in quality.mart_gate(with_refs, MART_INPUTS).collect()}
    builders = {
        "dim_customers": lambda: marts.dim_customers(staged["stg_customers"], staged["stg_orders"]),
        "fct_orders": lambda: marts.fct_orders(staged["stg_orders"], staged["stg_order_items"]),
    }
    out = []
    for mart, build in builders.items():
        if not gate.get(mart, False):
            out.append((mart, False, None))
            continue
        try:
            table = publish_table(build(), mart, PROD_DB)
            out.append((mart, True, table.count()))
        except Exception:
            log.exception("building %s failed; its previous version stays published", mart)
            out.append((mart, False, None))
    return out


LAYERS = ("raw_ecommerce", "prep_ecommerce", "prod_ecommerce")
PUBLISHED_SCHEMA = "database_name string, relation_name string, kind string, rows bigint, columns array<string>"


def publish_warehouse(m: ShopModels, databases: tuple[str, str, str] = LAYERS) -> DataFrame:
    """Publish raw tables, staging views and marts under their names, all in one step.

    ``databases`` are those of the three layers.  Returns what another session
    finds there, a row per relation.  A table's rows are stored; a view's are
    made from the raw table whenever it is read.
    """
    raw_db, prep_db, prod_db = (d.strip() for d in databases)
    relations, staged = {}, {}
    for entity, (_, key) in SHOP_TABLES.items():
        rows = load_ops.null_key_guard(m.counting(entity), [key])
        at = relations[raw_db, entity] = write_version(raw_state(rows, entity, key), entity, raw_db)
        source = version_table(m.spark, at)
        staged[entity] = STAGERS[entity](m.spark.table(source))
        relations[prep_db, f"stg_{entity}"] = staging.VIEW_SQL[entity].format(source=source)
    built = {
        "dim_customers": marts.dim_customers(staged["customers"], staged["orders"]),
        "fct_orders": marts.fct_orders(staged["orders"], staged["order_items"]),
    }
    for mart, rows in built.items():
        relations[prod_db, mart] = write_version(rows, mart, prod_db)
    publish_together(m.spark, "_".join((raw_db, prep_db, prod_db)), relations)

    reader, report = m.spark.newSession(), []
    for database, name in relations:
        found = reader.table(f"`{database}`.`{name}`")
        report.append((database, name, "view" if database == prep_db else "table", found.count(), found.columns))
    return m.spark.createDataFrame(report, PUBLISHED_SCHEMA)
