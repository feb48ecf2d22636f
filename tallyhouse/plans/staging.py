"""Staging: key, clean and type the current raw tables, one row per raw row.

``keep`` names extra raw columns to carry through unchanged (used when
staging versioned history).  Each staging table is a single projection over its raw table: no filter, no
join and no shuffle.  Foreign keys are re-hashed from the natural key rather
than looked up, which is what keeps staging shuffle-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import (
    LOWER_FIXUPS,
    NULL_KEY_TEXT,
    OUTER_SPACES,
    UPPER_FIXUPS,
    lower_trim,
    surrogate_key,
    to_cents,
    to_int,
    trim_text,
    upper_trim,
)
from tallyhouse.plans.raw import RAW_CUSTOMERS_STATE_SQL, RAW_ORDER_ITEMS_STATE_SQL, RAW_ORDERS_STATE_SQL

STG_CUSTOMERS_COLUMNS = [
    "customer_sk", "customer_id", "email", "first_name", "last_name",
    "country_code", "signed_up_at", "load_id",
]
STG_ORDERS_COLUMNS = [
    "order_sk", "customer_sk", "order_id", "customer_id", "ordered_at", "status", "load_id",
]
STG_ORDER_ITEMS_COLUMNS = [
    "order_item_sk", "order_sk", "order_item_id", "order_id", "sku", "product_name",
    "unit_price", "quantity", "line_total", "load_id",
]


def stage_customers(raw_customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw_customers.select(
        surrogate_key("customer_id").alias("customer_sk"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        lower_trim("email").alias("email"),
        trim_text("first_name").alias("first_name"),
        trim_text("last_name").alias("last_name"),
        upper_trim("country").alias("country_code"),
        F.col("signed_up_at").cast("timestamp_ntz").alias("signed_up_at"),
        F.col("load_id"),
        *keep,
    )


def stage_orders(raw_orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw_orders.select(
        surrogate_key("order_id").alias("order_sk"),
        surrogate_key("customer_id").alias("customer_sk"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("ordered_at").cast("timestamp_ntz").alias("ordered_at"),
        lower_trim("status").alias("status"),
        F.col("load_id"),
        *keep,
    )


def stage_order_items(raw_items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines.

    ``line_total`` is computed from the *raw* double price and quantity in
    the same projection as the casts, and rounded once: 0.334 x 3 gives
    1.00, where multiplying the rounded price would give 0.99.
    """
    price = F.col("unit_price").cast("double")
    qty = F.col("quantity")
    return raw_items.select(
        surrogate_key("order_item_id").alias("order_item_sk"),
        surrogate_key("order_id").alias("order_sk"),
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        trim_text("sku").alias("sku"),
        trim_text("product_name").alias("product_name"),
        to_cents(price).alias("unit_price"),
        to_int(qty).alias("quantity"),
        to_cents(price * qty.cast("double")).alias("line_total"),
        F.col("load_id"),
        *keep,
    )


# ---- the same projections as stored views, in Spark's SQL; {source} is the raw table -------------


def _key(column: str) -> str:
    return f"md5(coalesce(CAST({column} AS STRING), '{NULL_KEY_TEXT}'))"


def _trimmed(column: str) -> str:
    return f"btrim({column}, '{OUTER_SPACES}')"


def _lower(column: str) -> str:
    return f"lower(translate({_trimmed(column)}, '{LOWER_FIXUPS[0]}', '{LOWER_FIXUPS[1]}'))"


def _upper(column: str) -> str:
    growing, aside, capitals = UPPER_FIXUPS
    return f"translate(upper(translate({_trimmed(column)}, '{growing}', '{aside}')), '{aside}', '{capitals}')"


def _cents(amount: str) -> str:
    return f"CAST(round({amount} * 100D, 0) / 100D AS DECIMAL(10,2))"


VIEW_SQL = {
    "customers": f"""
SELECT {_key('customer_id')} AS customer_sk, customer_id, {_lower('email')} AS email,
       {_trimmed('first_name')} AS first_name, {_trimmed('last_name')} AS last_name,
       {_upper('country')} AS country_code, signed_up_at, load_id
FROM {{source}}""",
    "orders": f"""
SELECT {_key('order_id')} AS order_sk, {_key('customer_id')} AS customer_sk, order_id, customer_id,
       ordered_at, {_lower('status')} AS status, load_id
FROM {{source}}""",
    "order_items": f"""
SELECT {_key('order_item_id')} AS order_item_sk, {_key('order_id')} AS order_sk, order_item_id, order_id,
       {_trimmed('sku')} AS sku, {_trimmed('product_name')} AS product_name,
       {_cents('CAST(unit_price AS DOUBLE)')} AS unit_price, CAST(quantity AS INT) AS quantity,
       {_cents('(CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE))')} AS line_total, load_id
FROM {{source}}""",
}


# ---- reference SQL ------------------------------------------------------------

_SPACES_SQL = " || ".join(f"chr({ord(ch)})" for ch in OUTER_SPACES)


def _sk_sql(col: str) -> str:
    return f"md5(coalesce(CAST({col} AS VARCHAR), '{NULL_KEY_TEXT}'))"


def trim_sql(col: str) -> str:
    """SQL that strips the outer spaces of ``OUTER_SPACES`` from ``col``."""
    return f"trim({col}, {_SPACES_SQL})"


def _cents_sql(expr: str) -> str:
    return f"CAST(round(({expr}) * 100.0) / 100.0 AS DECIMAL(10,2))"


STG_CUSTOMERS_SQL = f"""
SELECT {_sk_sql('customer_id')} AS customer_sk, customer_id,
       lower({trim_sql('email')}) AS email,
       {trim_sql('first_name')} AS first_name,
       {trim_sql('last_name')} AS last_name,
       upper({trim_sql('country')}) AS country_code,
       signed_up_at, load_id
FROM ({RAW_CUSTOMERS_STATE_SQL}) raw_customers
"""

STG_ORDERS_SQL = f"""
SELECT {_sk_sql('order_id')} AS order_sk, {_sk_sql('customer_id')} AS customer_sk,
       order_id, customer_id, ordered_at,
       lower({trim_sql('status')}) AS status, load_id
FROM ({RAW_ORDERS_STATE_SQL}) raw_orders
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT {_sk_sql('order_item_id')} AS order_item_sk, {_sk_sql('order_id')} AS order_sk,
       order_item_id, order_id,
       {trim_sql('sku')} AS sku, {trim_sql('product_name')} AS product_name,
       {_cents_sql('unit_price')} AS unit_price,
       CAST(quantity AS INTEGER) AS quantity,
       {_cents_sql('unit_price * quantity')} AS line_total,
       load_id
FROM ({RAW_ORDER_ITEMS_STATE_SQL}) raw_order_items
"""
