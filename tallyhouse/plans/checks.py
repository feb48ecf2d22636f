"""The declared checks run over the shop's staging tables, and the mart gate.

The rules come from the ``quality_rules`` table; ``MART_INPUTS`` says which
staging tables feed each mart.  A failed check blocks a mart when every
table it reads is an input of that mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators import quality
from tallyhouse.plans.models import MART_INPUTS, STAGING_TABLES, ShopModels
from tallyhouse.plans.staging import (
    STG_CUSTOMERS_COLUMNS,
    STG_CUSTOMERS_SQL,
    STG_ORDER_ITEMS_COLUMNS,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_COLUMNS,
    STG_ORDERS_SQL,
)


def check_suite(m: ShopModels) -> DataFrame:
    """One row per declared rule: failures and whether it passed."""
    return quality.check_suite(m.staging_tables(), m.quality_rules)


def not_null_violations(m: ShopModels) -> DataFrame:
    return quality.not_null_violation_rows(m.staging_tables(), m.quality_rules, STAGING_TABLES)


def mart_gate(m: ShopModels, suite: DataFrame | None = None) -> DataFrame:
    """Which marts may be rebuilt, given ``suite`` (by default, the checks run now)."""
    if suite is None:
        suite = check_suite(m)
    with_refs = suite.join(m.quality_rules.select("rule_id", "ref_table"), "rule_id")
    return quality.mart_gate(with_refs, MART_INPUTS)


# ---- reference SQL (DuckDB dialect) -------------------------------------------
# Every staging cell as text, one row per (table, column, row); a rule then
# reads the cells of its column.  Casting to text keeps equal values equal.

_STAGING = {
    "stg_customers": (STG_CUSTOMERS_SQL, STG_CUSTOMERS_COLUMNS),
    "stg_orders": (STG_ORDERS_SQL, STG_ORDERS_COLUMNS),
    "stg_order_items": (STG_ORDER_ITEMS_SQL, STG_ORDER_ITEMS_COLUMNS),
}

_STAGING_CTES = ",\n".join(f"{name} AS ({sql})" for name, (sql, _) in _STAGING.items())

_CELLS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS v, "
    f"CAST({STAGING_TABLES[name]} AS BIGINT) AS row_key FROM {name}"
    for name, (_, cols) in _STAGING.items()
    for col in cols
)

CHECK_SUITE_SQL = f"""
WITH {_STAGING_CTES},
cells AS ({_CELLS})
SELECT r.rule_id, r.table_name, r.column_name, r.check_name, f.failures, f.failures = 0 AS passed
FROM quality_rules r
JOIN (
  SELECT r.rule_id,
    CASE r.check_name
      WHEN 'not_null' THEN (SELECT count(*) FROM cells x
        WHERE x.table_name = r.table_name AND x.column_name = r.column_name AND x.v IS NULL)
      WHEN 'unique' THEN (SELECT count(*) FROM (SELECT x.v FROM cells x
        WHERE x.table_name = r.table_name AND x.column_name = r.column_name AND x.v IS NOT NULL
        GROUP BY x.v HAVING count(*) > 1))
      WHEN 'accepted_values' THEN (SELECT count(DISTINCT x.v) FROM cells x
        WHERE x.table_name = r.table_name AND x.column_name = r.column_name AND x.v IS NOT NULL
          AND NOT list_contains(r.accepted_values, x.v))
      WHEN 'relationships' THEN (SELECT count(*) FROM cells x
        WHERE x.table_name = r.table_name AND x.column_name = r.column_name AND x.v IS NOT NULL
          AND x.v NOT IN (SELECT p.v FROM cells p WHERE p.table_name = r.ref_table
                          AND p.column_name = r.ref_column AND p.v IS NOT NULL))
    END AS failures
  FROM quality_rules r) f ON f.rule_id = r.rule_id
"""

NOT_NULL_VIOLATIONS_SQL = f"""
WITH {_STAGING_CTES},
cells AS ({_CELLS})
SELECT r.rule_id, r.table_name, r.column_name, x.row_key
FROM quality_rules r JOIN cells x ON x.table_name = r.table_name AND x.column_name = r.column_name
WHERE r.check_name = 'not_null' AND x.v IS NULL
"""

_MART_INPUTS_VALUES = ", ".join(
    f"('{mart}', [{', '.join(repr(t) for t in inputs)}])" for mart, inputs in MART_INPUTS.items()
)

MART_GATE_SQL = f"""
WITH suite AS ({CHECK_SUITE_SQL}),
checks AS (
  SELECT s.table_name || '.' || s.column_name || '.' || s.check_name AS label, s.passed,
         s.table_name, r.ref_table
  FROM suite s JOIN quality_rules r ON r.rule_id = s.rule_id),
marts(mart, inputs) AS (VALUES {_MART_INPUTS_VALUES}),
blocking AS (
  SELECT m.mart, list_sort(list(c.label)) AS labels
  FROM marts m JOIN checks c
    ON NOT c.passed AND list_contains(m.inputs, c.table_name)
       AND (c.ref_table IS NULL OR list_contains(m.inputs, c.ref_table))
  GROUP BY m.mart)
SELECT m.mart, coalesce(len(b.labels), 0) = 0 AS built, coalesce(b.labels, []) AS blocking_checks
FROM marts m LEFT JOIN blocking b ON b.mart = m.mart
"""

# Staging cells with how often their value is held, judged table by table.
_JUDGED_TABLES = list(_STAGING)


def _broken_sql(table: str) -> str:
    """(rule_id, table_name, row_key) broken in ``table``, given the rows set aside in the tables before it."""
    before = _JUDGED_TABLES[: _JUDGED_TABLES.index(table)]
    gone = " UNION ALL ".join(f"SELECT table_name, row_key FROM broken_{t}" for t in before) or "SELECT NULL, NULL"
    return f"""broken_{table} AS (
  SELECT r.rule_id, x.table_name, x.row_key
  FROM quality_rules r JOIN held x ON x.table_name = r.table_name AND x.column_name = r.column_name
  LEFT JOIN (SELECT DISTINCT p.table_name, p.column_name, p.v FROM held p
             LEFT JOIN ({gone}) g(t, k) ON g.t = p.table_name AND g.k = p.row_key WHERE g.t IS NULL) p
    ON p.table_name = r.ref_table AND p.column_name = r.ref_column AND p.v = x.v
  WHERE r.table_name = '{table}' AND CASE r.check_name
    WHEN 'not_null' THEN x.v IS NULL
    WHEN 'unique' THEN x.v IS NOT NULL AND x.n > 1
    WHEN 'accepted_values' THEN x.v IS NOT NULL AND NOT list_contains(r.accepted_values, x.v)
    ELSE x.v IS NOT NULL AND p.v IS NULL END)"""


REFRESH_WITH_QUARANTINE_SQL = f"""
WITH {_STAGING_CTES},
cells AS ({_CELLS}),
held AS (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, v) AS n FROM cells),
{", ".join(_broken_sql(t) for t in _JUDGED_TABLES)}
SELECT b.table_name, b.row_key, list_sort(list(b.rule_id)) AS rule_ids, any_value(l.v) AS load_id
FROM ({" UNION ALL ".join(f"SELECT * FROM broken_{t}" for t in _JUDGED_TABLES)}) b
JOIN cells l ON l.table_name = b.table_name AND l.row_key = b.row_key AND l.column_name = 'load_id'
GROUP BY b.table_name, b.row_key
"""
