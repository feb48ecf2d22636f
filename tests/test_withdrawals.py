"""A withdrawn load leaves the warehouse as if it had been aborted."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import withdrawals
from tallyhouse.plans.models import ShopModels


class WithAborted(ShopModels):
    """The models over a load log in which one load is marked as aborted."""

    load = ""

    @property
    def load_runs(self):
        aborted = F.col("load_id") == self.load
        return self.source("load_runs").withColumn("status", F.when(aborted, "aborted").otherwise(F.col("status")))


def rows_of(mart, key):
    return {r[key]: r.asDict() for r in mart.collect()}


def test_marts_and_effects_match_an_aborted_load(spark, sample):
    folder, con = sample
    most = con.execute("""SELECT load_id FROM load_runs LEFT JOIN (SELECT load_id, count(*) AS n FROM shop_orders GROUP BY load_id)
        USING (load_id) WHERE status = 'completed' ORDER BY coalesce(n, 0) DESC, load_id DESC LIMIT 1""").fetchone()[0]
    got = sorted(map(tuple, jobs.withdraw_load(spark, folder).collect()))
    plain, aborted, want = ShopModels(spark, folder), WithAborted(spark, folder), []
    aborted.load = most
    for mart, key in withdrawals.MART_KEYS.items():
        before, after = rows_of(getattr(plain, mart), key), rows_of(getattr(aborted, mart), key)
        assert rows_of(spark.table(f"prod_corrected.{mart}"), key) == after and set(after) <= set(before)
        for k, row in before.items():
            changed = [c for c in row if k in after and row[c] != after[k][c]]
            if k not in after or changed:
                want.append((mart, k, "changed" if k in after else "removed", changed))
    assert got == sorted(want) and got
    jobs.publish_warehouse(spark, folder, withdrawals.CORRECTED_LAYERS)
    assert spark.table("raw_corrected.orders").where(F.col("load_id") == most).isEmpty()


def test_loads_that_never_counted_change_nothing(spark, sample):
    folder, _ = sample
    stopped = ShopModels(spark, folder).load_runs.where("status = 'aborted'").first()
    for load in ("no such load", stopped.load_id if stopped else "0"):
        assert jobs.withdraw_load(spark, folder, load).isEmpty()
