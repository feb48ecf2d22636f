"""Load history: how keys, statuses and checks evolved from load to load.

The shop tables are append logs: every load's rows stay, stamped with their
load id.  Every question about "the warehouse as it stood after load L" can
therefore be answered from *versions*: one row per (key, load) that
delivered it, valid from its load until the next counting load that holds
the same key.  Each version costs one shuffle on the key to build.

Questions asked for every load at once (status moves, check trends) are
answered with change events rather than by rebuilding the warehouse per
load: a version adds to a count at its load and removes from it at the next
version's load, events are summed per (value, load) before any window, and a
running sum over the loads gives the state after each load.  The work is
proportional to the number of versions, not to loads times table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import customer_status, lower_trim, money_sum, money_zero, to_cents, trim_text
from tallyhouse.operators import quality
from tallyhouse.operators.loads import (
    LOAD_ID,
    NEXT_LOAD_ID,
    completed_loads,
    counting_rows,
    key_versions,
    next_counting_load,
    spread,
    tasks_for,
)
from tallyhouse.operators.quality import Rule
from tallyhouse.plans.marts import DIM_CUSTOMERS_SQL
from tallyhouse.plans.raw import COUNTING_LOADS_SQL, RAW_ORDERS_STATE_SQL
from tallyhouse.plans.staging import trim_sql



def _changed(col: str, prev: Column) -> Column:
    return ~F.col(col).eqNullSafe(prev)


def order_status_history(orders: DataFrame, load_runs: DataFrame) -> DataFrame:
    """One row per order and load whose normalised status differs from its previous version."""
    rows = counting_rows(orders, load_runs).select("order_id", LOAD_ID, lower_trim("status").alias("status"))
    v = key_versions(rows, "order_id")
    w = Window.partitionBy("order_id").orderBy(LOAD_ID)
    prev = F.lag("status").over(w)
    return (
        v.withColumn("old_status", prev)
        .where(F.col("prev_load_id").isNotNull() & _changed("status", F.col("old_status")))
        .select("order_id", LOAD_ID, "old_status", F.col("status").alias("new_status"))
    )


def status_transition_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("old_status", "new_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def sku_price_history(items: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per product code, each counting load whose list price differs from the code's previous one.

    The list price of a code in a load is the cent price most of its lines
    carry, the higher price on a tie, since discounts only lower it.  Rows
    with a null price do not vote.  A code's first priced load is listed with
    a null ``previous_list_price``.

    Copies of a line inside one load are equal rows, dropped by a keys-only
    hash aggregation whose shuffle includes the line key, so it spreads
    evenly however hot a code is.  Lines are then counted
    per (code, load, price) with a map-side partial aggregation, so even a
    code on a third of all lines sends only a few rows per task to the
    shuffle; the window per code runs over one row per load.
    """
    lines = (
        counting_rows(items, load_runs)
        .where(F.col("unit_price").isNotNull())
        .select("order_item_id", LOAD_ID, trim_text("sku").alias("sku"), to_cents("unit_price").alias("price"))
        .distinct()
    )
    per_price = lines.groupBy("sku", LOAD_ID, "price").agg(F.count(F.lit(1)).alias("n"))
    per_load = per_price.groupBy("sku", LOAD_ID).agg(
        F.max_by("price", F.struct("n", "price")).alias("list_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("n").alias("lines"),
    )
    prev = F.lag("list_price").over(Window.partitionBy("sku").orderBy(LOAD_ID))
    return (
        per_load.withColumn("previous_list_price", prev)
        .where(_changed("list_price", F.col("previous_list_price")))
        .select("sku", LOAD_ID, "previous_list_price", "list_price", "min_price", "max_price", "lines")
    )


# Load volume baseline: the previous counting loads a load is compared with,
# how many of them must exist, and the ratios to their median that flag it.
VOLUME_BASELINE_LOADS = 8
VOLUME_MIN_HISTORY = 4
VOLUME_LOW_RATIO = 0.5
VOLUME_HIGH_RATIO = 2.0


def load_volume_anomalies(tables: dict[str, DataFrame], load_runs: DataFrame) -> DataFrame:
    """Counting loads whose row count for a table is far outside its recent range.

    Per table, a load's ``rows_received`` is compared with the median of the
    previous ``VOLUME_BASELINE_LOADS`` counting loads; it is flagged ``low``
    below ``VOLUME_LOW_RATIO`` times that median and ``high`` above
    ``VOLUME_HIGH_RATIO`` times it, once ``VOLUME_MIN_HISTORY`` earlier loads
    exist.  A counting load that delivered no rows of a table counts as zero,
    so a missing extract shows up as ``low``.

    Each table is reduced to one count per load by a partial aggregation
    before any shuffle; the window then runs over one row per (table, load).
    """
    loads = completed_loads(load_runs)
    counts = [
        counting_rows(rows, load_runs)
        .groupBy(LOAD_ID)
        .agg(F.count(F.lit(1)).alias("rows_received"))
        .withColumn("table_name", F.lit(name))
        for name, rows in tables.items()
    ]
    received = counts[0]
    for c in counts[1:]:
        received = received.unionByName(c)
    names = F.array(*[F.lit(n) for n in tables])
    grid = loads.select(F.explode(names).alias("table_name"), LOAD_ID)
    per_load = grid.join(received, ["table_name", LOAD_ID], "left").select(
        "table_name", LOAD_ID, F.coalesce("rows_received", F.lit(0)).cast("bigint").alias("rows_received")
    )
    w = Window.partitionBy("table_name").orderBy(LOAD_ID).rowsBetween(-VOLUME_BASELINE_LOADS, -1)
    # the frame holds at most VOLUME_BASELINE_LOADS counts, so its sorted list is small
    prev = per_load.select("*", F.sort_array(F.collect_list("rows_received").over(w)).alias("prev"))
    k = F.size("prev")
    mid_hi = F.element_at("prev", (F.floor(k / 2) + 1).cast("int"))
    mid_lo = F.element_at("prev", F.floor((k + 1) / 2).cast("int"))
    scored = prev.select(
        "table_name",
        LOAD_ID,
        "rows_received",
        F.when(k > 0, (mid_lo + mid_hi) / F.lit(2.0)).alias("baseline_rows"),
        k.cast("bigint").alias("previous_loads"),
    )
    low = F.col("rows_received") < F.lit(VOLUME_LOW_RATIO) * F.col("baseline_rows")
    high = F.col("rows_received") > F.lit(VOLUME_HIGH_RATIO) * F.col("baseline_rows")
    return scored.where((F.col("previous_loads") >= VOLUME_MIN_HISTORY) & (low | high)).select(
        "table_name",
        LOAD_ID,
        "rows_received",
        F.col("baseline_rows").cast("double").alias("baseline_rows"),
        "previous_loads",
        F.when(low, F.lit("low")).otherwise(F.lit("high")).alias("direction"),
    )


def _per_load_volume(rows: DataFrame, load_runs: DataFrame, entity: str, side: str) -> DataFrame:
    """Rows per counting load and, for order lines, their exact line money."""
    money = (
        money_sum(to_cents(F.col("unit_price").cast("double") * F.col("quantity").cast("double")))
        if entity == "order_items"
        else F.lit(None).cast("decimal(38,2)")
    )
    return (
        counting_rows(rows, load_runs)
        .groupBy(LOAD_ID)
        .agg(F.count(F.lit(1)).alias(f"{side}_rows"), money.alias(f"{side}_line_money"))
        .withColumn("entity", F.lit(entity))
    )


def storefront_load_comparison(
    shop: dict[str, DataFrame], extracts: dict[str, DataFrame], load_runs: DataFrame
) -> DataFrame:
    """Per counting load and entity, the shop's rows beside the extract storefront's.

    The two storefronts share no ids, so they are compared by volume: rows
    received and, for order lines, line money in exact cents.  Every counting
    load is listed for every entity, with zeros where a side sent nothing,
    so a feed that dried up stands out.  Each side is reduced to one row per
    load by a partial aggregation before any shuffle.
    """
    def sides(tables: dict[str, DataFrame], side: str) -> DataFrame:
        parts = [_per_load_volume(rows, load_runs, entity, side) for entity, rows in tables.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    entities = F.array(*[F.lit(e) for e in shop])
    grid = completed_loads(load_runs).select(LOAD_ID, F.explode(entities).alias("entity"))
    items = F.col("entity") == F.lit("order_items")
    out = grid.join(sides(shop, "shop"), ["entity", LOAD_ID], "left").join(
        sides(extracts, "extract"), ["entity", LOAD_ID], "left"
    )
    return out.select(
        "entity",
        LOAD_ID,
        F.coalesce("shop_rows", F.lit(0)).cast("bigint").alias("shop_rows"),
        F.coalesce("extract_rows", F.lit(0)).cast("bigint").alias("extract_rows"),
        F.when(items, F.coalesce("shop_line_money", money_zero())).alias("shop_line_money"),
        F.when(items, F.coalesce("extract_line_money", money_zero())).alias("extract_line_money"),
    )


CUSTOMER_ATTRIBUTES = ("email", "first_name", "last_name", "country", "signed_up_at")


def customer_change_log(customers: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per customer and load, the raw attributes that differ from the previous version."""
    rows = counting_rows(customers, load_runs).select("customer_id", LOAD_ID, *CUSTOMER_ATTRIBUTES)
    v = key_versions(rows, "customer_id")
    w = Window.partitionBy("customer_id").orderBy(LOAD_ID)
    flags = [F.when(_changed(c, F.lag(c).over(w)), F.lit(c)) for c in CUSTOMER_ATTRIBUTES]
    return (
        v.withColumn("changed", F.array_compact(F.array(*flags)))
        .where(F.col("prev_load_id").isNotNull() & (F.size("changed") > 0))
        .select("customer_id", LOAD_ID, "changed")
    )


LATE_AFTER_MICROS = 14 * 86_400 * 1_000_000


def late_arriving_orders(orders: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Orders whose first counting load started more than 14 days after they were placed."""
    rows = counting_rows(orders, load_runs).select("order_id", LOAD_ID, "ordered_at")
    first = key_versions(rows, "order_id").where(F.col("prev_load_id").isNull())
    started = load_runs.select(LOAD_ID, "started_at")
    j = first.join(started, LOAD_ID)
    lag_us = F.expr("timestampdiff(MICROSECOND, ordered_at, started_at)")
    return j.where(lag_us > F.lit(LATE_AFTER_MICROS)).select(
        "order_id",
        "ordered_at",
        F.col(LOAD_ID).alias("first_load_id"),
        F.expr("timestampdiff(DAY, ordered_at, started_at)").cast("bigint").alias("days_late"),
    )


def ignored_load_rows(tables: dict[str, tuple[DataFrame, str]], load_runs: DataFrame) -> DataFrame:
    """Rows held back because their load never completed, per load and table.

    ``resent`` counts the distinct held-back keys that the next counting load
    delivers again.  The next-load lookup runs on the load log only; the key
    match is one semi join on (key, load).
    """
    done = completed_loads(load_runs)
    status = load_runs.select(LOAD_ID, "status")
    parts = []
    for table_name, (rows, key) in tables.items():
        held = rows.join(done, LOAD_ID, "left_anti")
        counts = held.groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("rows"))
        held_keys = held.select(LOAD_ID, key).distinct()
        nxt = next_counting_load(held_keys.select(LOAD_ID), load_runs)
        later = rows.select(F.col(key), F.col(LOAD_ID).alias(NEXT_LOAD_ID))
        resent = (
            held_keys.join(nxt, LOAD_ID)
            .join(later, [key, NEXT_LOAD_ID], "left_semi")
            .groupBy(LOAD_ID)
            .agg(F.count(F.lit(1)).alias("resent"))
        )
        parts.append(
            counts.join(resent, LOAD_ID, "left")
            .join(status, LOAD_ID, "left")
            .select(
                LOAD_ID,
                F.lit(table_name).alias("table_name"),
                "status",
                "rows",
                F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_load_duplicates(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys delivered more than once inside one load, whatever the load's status."""
    parts = []
    for table_name, (rows, key) in tables.items():
        parts.append(
            spread(rows.select(LOAD_ID, F.col(key).alias("key_value")), "key_value")
            .groupBy(LOAD_ID, "key_value")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), LOAD_ID, "key_value", "copies")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- change events ------------------------------------------------------------------


def _open_close(v: DataFrame, value_cols: list[Column], weight_cols: dict[str, Column]) -> DataFrame:
    """Change events of versions: weights added at the version's load, removed at the next one."""
    opened = v.select(*value_cols, F.col(LOAD_ID), *[c.alias(n) for n, c in weight_cols.items()])
    closed = v.where(F.col(NEXT_LOAD_ID).isNotNull()).select(
        *value_cols, F.col(NEXT_LOAD_ID).alias(LOAD_ID), *[(-c).alias(n) for n, c in weight_cols.items()]
    )
    return opened.unionByName(closed)


def customer_status_moves(customers: DataFrame, orders: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Customers moving between statuses from one counting load to the next.

    Order versions add to or remove from their customer's order counts at
    the loads where they start and stop being current.  A running sum per
    customer over its event loads gives the status after each of them; the
    status can change only at those loads.
    """
    o = counting_rows(orders, load_runs).select(
        "order_id", "customer_id", LOAD_ID, lower_trim("status").alias("status")
    )
    ov = key_versions(o, "order_id").where(F.col("customer_id").isNotNull())
    events = _open_close(
        ov,
        [F.col("customer_id")],
        {"d_total": F.lit(1), "d_completed": (F.col("status") == "completed").cast("int")},
    )
    first_seen = (
        counting_rows(customers, load_runs)
        .groupBy("customer_id")
        .agg(F.min(LOAD_ID).alias("first_load"))
    )
    markers = first_seen.select(
        "customer_id", F.col("first_load").alias(LOAD_ID), F.lit(0).alias("d_total"), F.lit(0).alias("d_completed"), F.lit(1).alias("known")
    )
    per_load = (
        events.withColumn("known", F.lit(0))
        .unionByName(markers)
        .groupBy("customer_id", LOAD_ID)
        .agg(*(F.sum(c).alias(c) for c in ("d_total", "d_completed", "known")))
        .repartition(tasks_for(o), "customer_id")
    )
    w = Window.partitionBy("customer_id").orderBy(LOAD_ID).rowsBetween(Window.unboundedPreceding, 0)
    state = per_load.withColumn("total", F.sum("d_total").over(w)).withColumn(
        "completed", F.sum("d_completed").over(w)
    ).withColumn("known", F.max("known").over(w)).where("known > 0")
    state = state.withColumn("to_status", customer_status("total", "completed"))
    w2 = Window.partitionBy("customer_id").orderBy(LOAD_ID)
    moves = state.withColumn("from_status", F.lag("to_status").over(w2)).where(
        F.col("from_status").isNull() | (F.col("from_status") != F.col("to_status"))
    )
    first_counting = completed_loads(load_runs).agg(F.min(LOAD_ID)).scalar()
    return (
        moves.where(F.col(LOAD_ID) > first_counting)
        .groupBy(LOAD_ID, "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def check_failures_by_load(
    versions: dict[str, DataFrame], rules: list[Rule], loads: DataFrame
) -> DataFrame:
    """(load_id, rule_id, failures) of every rule after each load in ``loads``.

    ``versions`` maps a staging table name to its staged versions (staging
    columns plus ``load_id`` and ``next_load_id``).  Every version emits its
    tagged cells once for all rules; a cell counts from its load until its
    next version's load.  Per (rule, value) a running sum over the loads
    gives the per-role counts after each load and so the value's failures;
    the change of those failures, summed per (rule, load) and run over the
    loads, gives each rule's failures after every load.  Work grows with the
    number of versions, never with loads times table size.
    """
    cells = quality.rule_cells(versions, rules, carry=(LOAD_ID, NEXT_LOAD_ID))
    events = F.array(
        F.struct(F.col(LOAD_ID), F.lit(1).alias("d")), F.struct(F.col(NEXT_LOAD_ID).alias(LOAD_ID), F.lit(-1).alias("d"))
    )
    changes = cells.select("rule_id", "value", "role", F.inline(events)).where(F.col(LOAD_ID).isNotNull())
    per_load = changes.groupBy("rule_id", "value", LOAD_ID).agg(
        *quality.role_counts(F.col("d"))
    )
    w = Window.partitionBy("rule_id", "value").orderBy(LOAD_ID)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    state = {r: F.sum(f"n_{r}").over(run) for r in quality.ROLES}
    fails = per_load.select("rule_id", "value", LOAD_ID, quality.value_failures(state).alias("f"))
    delta = F.col("f") - F.coalesce(F.lag("f").over(w), F.lit(0))
    deltas = fails.select("rule_id", LOAD_ID, delta.alias("delta"))
    ids = F.array(*[F.lit(r.rule_id).cast("bigint") for r in rules])
    zeros = loads.select(LOAD_ID, F.explode(ids).alias("rule_id"), F.lit(0).cast("bigint").alias("delta"))
    per_rule = deltas.unionByName(zeros).groupBy("rule_id", LOAD_ID).agg(F.sum("delta").alias("delta"))
    wr = Window.partitionBy("rule_id").orderBy(LOAD_ID).rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_rule.withColumn("failures", F.sum("delta").over(wr))
        .join(loads, LOAD_ID, "left_semi")
        .select(LOAD_ID, F.col("rule_id").cast("bigint"), F.col("failures").cast("bigint"))
    )


# ---- reference SQL (DuckDB dialect) -------------------------------------------

_COUNTING = COUNTING_LOADS_SQL
_STATUS = f"lower({trim_sql('status')})"

ORDER_STATUS_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT order_id, load_id, {_STATUS} AS status FROM shop_orders
           WHERE load_id IN ({_COUNTING})),
v AS (SELECT *, lag(status) OVER w AS old_status, row_number() OVER w AS n FROM r
      WINDOW w AS (PARTITION BY order_id ORDER BY load_id))
SELECT order_id, load_id, old_status, status AS new_status FROM v
WHERE n > 1 AND old_status IS DISTINCT FROM status
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
SELECT old_status, new_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM ({ORDER_STATUS_HISTORY_SQL}) GROUP BY old_status, new_status
"""

_SKU = trim_sql("sku")
_PRICE = "CAST(round(unit_price * 100.0) / 100.0 AS DECIMAL(10,2))"

SKU_PRICE_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT order_item_id, load_id, {_SKU} AS sku, {_PRICE} AS price
           FROM shop_order_items
           WHERE load_id IN ({_COUNTING}) AND unit_price IS NOT NULL),
p AS (SELECT sku, load_id, price, count(*) AS n FROM r GROUP BY sku, load_id, price),
l AS (SELECT sku, load_id, price AS list_price,
             min(price) OVER s AS min_price, max(price) OVER s AS max_price, sum(n) OVER s AS lines
      FROM p WINDOW s AS (PARTITION BY sku, load_id)
      QUALIFY row_number() OVER (PARTITION BY sku, load_id ORDER BY n DESC, price DESC) = 1),
h AS (SELECT *, lag(list_price) OVER (PARTITION BY sku ORDER BY load_id) AS previous_list_price FROM l)
SELECT sku, load_id, previous_list_price, list_price, min_price, max_price, CAST(lines AS BIGINT) AS lines
FROM h WHERE previous_list_price IS DISTINCT FROM list_price
"""

_VOLUME_COUNTS_SQL = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, load_id, count(*) AS n FROM {t} WHERE load_id IN ({_COUNTING}) GROUP BY load_id"
    for t in ("shop_customers", "shop_orders", "shop_order_items")
)

LOAD_VOLUME_ANOMALIES_SQL = f"""
WITH c AS ({_VOLUME_COUNTS_SQL}),
g AS (SELECT t.table_name, l.load_id, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_received
      FROM ({_COUNTING}) l
      JOIN (VALUES ('shop_customers'), ('shop_orders'), ('shop_order_items')) t(table_name) ON true
      LEFT JOIN c ON c.table_name = t.table_name AND c.load_id = l.load_id),
s AS (SELECT *, median(rows_received) OVER f AS baseline_rows, count(*) OVER f AS previous_loads FROM g
      WINDOW f AS (PARTITION BY table_name ORDER BY load_id
                   ROWS BETWEEN {VOLUME_BASELINE_LOADS} PRECEDING AND 1 PRECEDING))
SELECT table_name, load_id, rows_received, CAST(baseline_rows AS DOUBLE) AS baseline_rows, previous_loads,
       CASE WHEN rows_received < {VOLUME_LOW_RATIO} * baseline_rows THEN 'low' ELSE 'high' END AS direction
FROM s
WHERE previous_loads >= {VOLUME_MIN_HISTORY}
  AND (rows_received < {VOLUME_LOW_RATIO} * baseline_rows OR rows_received > {VOLUME_HIGH_RATIO} * baseline_rows)
"""

_ATTRS = ", ".join(CUSTOMER_ATTRIBUTES)
_PREV = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in CUSTOMER_ATTRIBUTES)
_DIFFS = ", ".join(f"CASE WHEN p.{c} IS DISTINCT FROM p.p_{c} THEN '{c}' END" for c in CUSTOMER_ATTRIBUTES)

CUSTOMER_CHANGE_LOG_SQL = f"""
WITH r AS (SELECT DISTINCT customer_id, load_id, {_ATTRS} FROM shop_customers
           WHERE load_id IN ({_COUNTING})),
v AS (SELECT customer_id, load_id, row_number() OVER w AS n,
             list_filter([{_DIFFS}], lambda x: x IS NOT NULL) AS changed
      FROM (SELECT *, {_PREV} FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY load_id)) p
      WINDOW w AS (PARTITION BY customer_id ORDER BY load_id))
SELECT customer_id, load_id, changed FROM v WHERE n > 1 AND len(changed) > 0
"""

LATE_ARRIVING_ORDERS_SQL = f"""
WITH f AS (SELECT order_id, load_id, ordered_at FROM shop_orders WHERE load_id IN ({_COUNTING})
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_id) = 1)
SELECT f.order_id, f.ordered_at, f.load_id AS first_load_id,
       CAST(floor((epoch_us(l.started_at) - epoch_us(f.ordered_at)) / 86400000000.0) AS BIGINT) AS days_late
FROM f JOIN load_runs l ON l.load_id = f.load_id
WHERE epoch_us(l.started_at) - epoch_us(f.ordered_at) > {LATE_AFTER_MICROS}
"""

_SHOP_KEYS_SQL = """
  SELECT 'customers' AS table_name, load_id, customer_id AS k FROM shop_customers
  UNION ALL SELECT 'orders', load_id, order_id FROM shop_orders
  UNION ALL SELECT 'order_items', load_id, order_item_id FROM shop_order_items"""

IGNORED_LOAD_ROWS_SQL = f"""
WITH received AS ({_SHOP_KEYS_SQL}),
held AS (SELECT * FROM received WHERE load_id NOT IN ({_COUNTING})),
nxt AS (SELECT h.load_id, min(c.load_id) AS next_id
        FROM (SELECT DISTINCT load_id FROM held) h
        LEFT JOIN ({_COUNTING}) c ON c.load_id > h.load_id GROUP BY h.load_id),
resent AS (SELECT h.table_name, h.load_id, count(DISTINCT h.k) AS n
           FROM held h JOIN nxt ON nxt.load_id = h.load_id
           JOIN received r ON r.table_name = h.table_name AND r.k = h.k AND r.load_id = nxt.next_id
           GROUP BY h.table_name, h.load_id),
counts AS (SELECT table_name, load_id, count(*) AS n FROM held GROUP BY table_name, load_id)
SELECT c.load_id, c.table_name, l.status, c.n AS rows, CAST(coalesce(r.n, 0) AS BIGINT) AS resent
FROM counts c LEFT JOIN resent r ON r.table_name = c.table_name AND r.load_id = c.load_id
LEFT JOIN load_runs l ON l.load_id = c.load_id
"""

IN_LOAD_DUPLICATES_SQL = f"""
SELECT table_name, load_id, k AS key_value, count(*) AS copies
FROM ({_SHOP_KEYS_SQL}) GROUP BY table_name, load_id, k HAVING count(*) > 1
"""

# The middle counting load, the default audit point of the as-of jobs.
MIDDLE_COUNTING_LOAD_SQL = f"""
SELECT load_id FROM (
  SELECT load_id, row_number() OVER (ORDER BY load_id) AS rn, count(*) OVER () AS n
  FROM ({_COUNTING})) WHERE rn = (n - 1) // 2 + 1
"""

# The as-of layers: every raw state reads only counting loads up to the audit point.
_COUNTING_AS_OF = f"{_COUNTING} AND load_id <= ({MIDDLE_COUNTING_LOAD_SQL})"

RAW_ORDERS_AS_OF_SQL = RAW_ORDERS_STATE_SQL.replace(_COUNTING, _COUNTING_AS_OF)

DIM_CUSTOMERS_AS_OF_SQL = f"""
SELECT customer_id, total_orders, completed_orders, cancelled_orders, first_ordered_at,
       last_ordered_at, customer_status, load_id
FROM ({DIM_CUSTOMERS_SQL.replace(_COUNTING, _COUNTING_AS_OF)})
"""

CUSTOMER_STATUS_MOVES_SQL = f"""
WITH loads AS (SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS prev FROM ({_COUNTING})),
cust AS (SELECT DISTINCT l.load_id AS as_of, c.customer_id FROM loads l
         JOIN shop_customers c ON c.load_id <= l.load_id AND c.load_id IN ({_COUNTING})),
ord AS (SELECT l.load_id AS as_of, o.customer_id, {_STATUS.replace('status', 'o.status')} AS st
        FROM loads l JOIN shop_orders o ON o.load_id <= l.load_id AND o.load_id IN ({_COUNTING})
        QUALIFY row_number() OVER (PARTITION BY l.load_id, o.order_id ORDER BY o.load_id DESC) = 1),
per AS (SELECT as_of, customer_id, count(*) AS n, count(*) FILTER (WHERE st = 'completed') AS nc
        FROM ord WHERE customer_id IS NOT NULL GROUP BY as_of, customer_id),
state AS (SELECT c.as_of, c.customer_id,
                 CASE WHEN p.n IS NULL THEN 'never_ordered' WHEN p.nc > 0 THEN 'active'
                      ELSE 'inactive' END AS s
          FROM cust c LEFT JOIN per p ON p.as_of = c.as_of AND p.customer_id = c.customer_id)
SELECT l.load_id, b.s AS from_status, a.s AS to_status, count(*) AS customers
FROM loads l JOIN state a ON a.as_of = l.load_id
LEFT JOIN state b ON b.as_of = l.prev AND b.customer_id = a.customer_id
WHERE l.prev IS NOT NULL AND b.s IS DISTINCT FROM a.s
GROUP BY l.load_id, b.s, a.s
"""
