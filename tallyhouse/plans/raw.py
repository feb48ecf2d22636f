"""The raw layer: every counting load applied by upsert on the natural key.

``raw_state`` is the batch form of applying the loads one by one (see
``tallyhouse.operators.loads``); the SQL constants state the same tables
in plain SQL over the source tables, as an independent check in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.loads import latest_per_key

# Known columns of each raw table, in order; columns that a source adds follow them;
# ``load_id`` is the row's load.
RAW_COLUMNS = {
    "customers": ("customer_id", "email", "first_name", "last_name", "country", "signed_up_at", "load_id"),
    "orders": ("order_id", "customer_id", "ordered_at", "status", "channel", "load_id"),
    "order_items": ("order_item_id", "order_id", "sku", "product_name", "unit_price", "quantity", "load_id"),
}


def raw_state(counting: DataFrame, entity: str, key: str) -> DataFrame:
    """Current raw rows of one entity: the latest counting row per key, with every column the source has."""
    known = RAW_COLUMNS[entity]
    added = [f"`{c}`" for c in counting.columns if c not in known]
    return latest_per_key(counting, [key]).select(*known, *added)


# ---- reference SQL (DuckDB dialect) -------------------------------------------

COUNTING_LOADS_SQL = "SELECT load_id FROM load_runs WHERE status = 'completed'"


def _raw_state_sql(table: str, key: str, columns: str) -> str:
    return f"""
SELECT {columns}
FROM {table}
WHERE load_id IN ({COUNTING_LOADS_SQL})
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_id DESC) = 1
"""


RAW_CUSTOMERS_STATE_SQL = _raw_state_sql(
    "shop_customers", "customer_id",
    "customer_id, email, first_name, last_name, country, signed_up_at, load_id",
)
RAW_ORDERS_STATE_SQL = _raw_state_sql(
    "shop_orders", "order_id", "order_id, customer_id, ordered_at, status, channel, load_id"
)
RAW_ORDER_ITEMS_STATE_SQL = _raw_state_sql(
    "shop_order_items", "order_item_id",
    "order_item_id, order_id, sku, product_name, unit_price, quantity, load_id",
)

LOAD_RAW_LAYER_SQL = f"""
WITH received AS (
  SELECT 'customers' AS table_name, load_id, customer_id AS k FROM shop_customers
  UNION ALL SELECT 'orders', load_id, order_id FROM shop_orders
  UNION ALL SELECT 'order_items', load_id, order_item_id FROM shop_order_items),
pairs AS (
  SELECT table_name, load_id, k, count(*) AS n FROM received
  WHERE load_id IN ({COUNTING_LOADS_SQL}) GROUP BY table_name, load_id, k),
firsts AS (SELECT table_name, k, min(load_id) AS first_load FROM pairs GROUP BY table_name, k)
SELECT p.table_name, p.load_id, CAST(sum(p.n) AS BIGINT) AS rows_received,
       count(*) FILTER (WHERE p.load_id = f.first_load) AS keys_inserted,
       count(*) FILTER (WHERE p.load_id <> f.first_load) AS keys_updated
FROM pairs p JOIN firsts f ON f.table_name = p.table_name AND f.k = p.k
GROUP BY p.table_name, p.load_id
"""
