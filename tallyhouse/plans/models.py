"""The shop warehouse as lazily built DataFrames over one source folder.

``ShopModels(spark, source_dir)`` exposes each layer — counting raw rows,
raw state, staging and marts — as a DataFrame definition.  Nothing runs
until a query asks for a result, and Catalyst prunes whatever a query does
not use.  ``as_of`` rebuilds every layer as it stood right after that load,
and ``without`` names loads to treat as if they had never completed.
"""

from __future__ import annotations

from collections.abc import Set
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.loads import NEXT_LOAD_ID, completed_loads, counting_rows, key_versions, spread
from tallyhouse.plans import marts, staging
from tallyhouse.plans.raw import raw_state
from tallyhouse.sources.tables import read_source

# Source tables of the shop and the natural key of each.
SHOP_TABLES = {
    "customers": ("shop_customers", "customer_id"),
    "orders": ("shop_orders", "order_id"),
    "order_items": ("shop_order_items", "order_item_id"),
}
STAGING_TABLES = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
}
STAGERS = {
    "customers": staging.stage_customers,
    "orders": staging.stage_orders,
    "order_items": staging.stage_order_items,
}
# Which staging tables each mart reads.
MART_INPUTS = {
    "dim_customers": ("stg_customers", "stg_orders"),
    "fct_orders": ("stg_orders", "stg_order_items"),
}


class ShopModels:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: str | None = None, without: Set[str] = frozenset()):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.without = without

    # ---- sources -----------------------------------------------------------

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def load_runs(self) -> DataFrame:
        runs = self.source("load_runs")
        return runs.where(~F.col("load_id").isin(list(self.without))) if self.without else runs

    @cached_property
    def quality_rules(self) -> DataFrame:
        return self.source("quality_rules")

    def shop(self, entity: str) -> DataFrame:
        """All rows of a shop table, whatever their load's status."""
        return self.source(SHOP_TABLES[entity][0])

    def middle_counting_load(self) -> str | None:
        """The counting load halfway through the load log (the default audit point).

        The load log holds one row per weekly load, so reading its ids to
        the driver is cheap at any data size.
        """
        ids = [r[0] for r in completed_loads(self.load_runs).orderBy("load_id").collect()]
        return ids[(len(ids) - 1) // 2] if ids else None

    def counting(self, entity: str) -> DataFrame:
        """Rows of a shop table from counting loads (up to ``as_of``)."""
        return counting_rows(self.shop(entity), self.load_runs, self.as_of)

    # ---- raw state ---------------------------------------------------------

    def raw(self, entity: str) -> DataFrame:
        return raw_state(self.counting(entity), entity, SHOP_TABLES[entity][1])

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.raw("customers")

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.raw("orders")

    @cached_property
    def raw_order_items(self) -> DataFrame:
        return self.raw("order_items")

    # ---- staging -----------------------------------------------------------

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw_customers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw_order_items)

    def staging_tables(self) -> dict[str, DataFrame]:
        """All staging tables, spread so that many values of a row can be compared in one pass."""
        return {
            f"stg_{entity}": STAGERS[entity](raw_state(spread(self.counting(entity), key), entity, key))
            for entity, (_, key) in SHOP_TABLES.items()
        }

    # ---- versions ----------------------------------------------------------

    def staged_versions(self) -> dict[str, DataFrame]:
        """Every staging table as versions: staged rows with ``load_id`` and ``next_load_id``.

        A version is the row a counting load delivered for a key; it is
        current from its load until the key's next counting load.
        """
        out = {}
        for entity, (_, key) in SHOP_TABLES.items():
            v = key_versions(self.counting(entity), key)
            out[f"stg_{entity}"] = STAGERS[entity](v, keep=(NEXT_LOAD_ID,))
        return out

    # ---- marts -------------------------------------------------------------

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.stg_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.stg_order_items)

