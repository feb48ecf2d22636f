"""Publishing several relations as one: readers find all old or all new ones, whatever stops the job."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.plans import staging
from tallyhouse.plans.models import ShopModels
from tallyhouse.sources import tables
from tests.conftest import data_dir


class Stopped(Exception):
    pass


def publish(spark, version: int) -> None:
    """Two tables and a view over one of them; types change from version to version."""
    kind = "BIGINT" if version % 2 else "STRING"
    left = tables.write_version(spark.sql(f"SELECT CAST({version} AS {kind}) AS v, 'l' AS side"), "left", "together")
    right = tables.write_version(spark.sql(f"SELECT CAST({version} AS {kind}) AS v"), "right", "together")
    query = f"SELECT v, 'seen' AS note FROM parquet.`{left}`"
    tables.publish_together(spark, "both", {("together", "left"): left, ("together", "right"): right, ("together_views", "seen"): query})


NAMES = ("together.left", "together.right", "together_views.seen")


def found(spark) -> list[str | None]:
    """The version that another session reads under each name."""
    reader, out = spark.newSession(), []
    for name in NAMES:
        try:
            out.append(str(reader.table(name).first()["v"]))
        except Exception:
            out.append(None)
    return out


def test_a_stop_at_any_step_leaves_one_version(spark, monkeypatch):
    steps = []
    real = tables.replace_view

    def stop_before(n: int):
        def replace(*args, **kwargs):
            if len(steps) == n:
                raise Stopped
            steps.append(args[1])
            real(*args, **kwargs)
        return replace

    for version in (1, 2, 3):
        last = str(version - 1) if version > 1 else None
        for n in range(9):
            steps.clear()
            monkeypatch.setattr(tables, "replace_view", stop_before(n))
            try:
                publish(spark, version)
            except Stopped:
                assert found(spark) == [last] * 3
                continue
            break
        assert found(spark) == [str(version)] * 3
    assert spark.table("together.left").schema["v"].dataType.simpleString() == "bigint"


def test_columns_and_filters_reach_the_files(spark):
    publish(spark, 7)
    plan = spark.table("together.left").where("v = 7").select("side")._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan and "EqualTo(v,7)" in plan


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_warehouse_by_name(spark, name):
    folder = data_dir(name)
    rows = {(r.database_name, r.relation_name): r for r in jobs.publish_warehouse(spark, folder, (" r1 ", "p1", "m1\n")).collect()}
    m = ShopModels(spark, folder)
    want = {("r1", e): m.raw(e) for e in ("customers", "orders", "order_items")}
    want |= {("p1", t): df for t, df in m.staging_tables().items()} | {("m1", "dim_customers"): m.dim_customers, ("m1", "fct_orders"): m.fct_orders}
    assert set(rows) == set(want)
    for key, df in want.items():
        got = spark.newSession().table(".".join(key))
        assert rows[key].columns == df.columns == got.columns and rows[key].rows == df.count()
        assert got.schema.simpleString() == df.schema.simpleString()
        assert rows[key].kind == ("view" if key[0] == "p1" else "table")
    for entity, stage in (("customers", staging.stage_customers), ("order_items", staging.stage_order_items)):
        view = spark.table(f"p1.stg_{entity}")
        assert view.exceptAll(stage(spark.table(f"r1.{entity}"))).isEmpty()


def test_stored_views_clean_odd_text_like_staging(spark, tmp_path):
    text = ["　İΣAΣ ", "ﬁ ß ǰ", None, "", "it's \\ 'x'", "\tb\t", "ŉᾀᾳ"]
    rows = [(i if i else None, t, t, t, t, "L") for i, t in enumerate(text)]
    raw = spark.createDataFrame(rows, "customer_id long, email string, first_name string, last_name string, country string, load_id string")
    raw.selectExpr("*", "TIMESTAMP_NTZ'2024-01-01' AS signed_up_at").write.parquet(f"{tmp_path}/c")
    view = spark.sql(staging.VIEW_SQL["customers"].format(source=f"parquet.`{tmp_path}/c`"))
    assert sorted(view.collect(), key=str) == sorted(staging.stage_customers(spark.read.parquet(f"{tmp_path}/c")).collect(), key=str)
