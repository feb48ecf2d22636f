"""JSON extract files: judging, typed scans, field report and loading.

The file rows below are made up for the test: small bodies covering every
quarantine reason and the odd but valid cases (empty arrays, extra fields,
repeated elements, nulls, fractional seconds).  Spark's results are compared
with a plain-Python reading of the same bodies.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tallyhouse import jobs
from tallyhouse.operators import typed_loads

T0 = dt.datetime(2024, 1, 1)

# (file_id, load_id, entity, body)
FILES = [
    (1, "1000000001.000000", "customers", json.dumps([
        {"customer_id": 1, "email": " A@x.test ", "first_name": "Ann", "last_name": "Lee", "country": "us",
         "signed_up_at": "2024-01-02T03:04:05.123456"},
        {"customer_id": 2, "email": None, "first_name": "Bo", "last_name": None, "country": "DE",
         "signed_up_at": "2024-02-03T04:05:06", "coupon_code": "SAVE10"},
    ], indent=2)),
    (2, "1000000001.000000", "orders", json.dumps([
        {"order_id": 10, "customer_id": 1, "ordered_at": "2024-03-01T10:00:00", "status": " Completed "},
        {"order_id": 10, "customer_id": 1, "ordered_at": "2024-03-01T10:00:00", "status": " Completed "},
        {"order_id": 11, "customer_id": None, "ordered_at": "2024-03-02T11:00:00.5", "status": "pending"},
    ])),
    (3, "1000000001.000000", "order_items", "[]"),
    (4, "1000000002.000000", "order_items", json.dumps([
        {"order_item_id": 100, "order_id": 10, "sku": " AB-1 ", "product_name": "Mug", "unit_price": 3.5,
         "quantity": 2},
        {"order_item_id": 101, "order_id": 11, "sku": "CD-2", "product_name": "Pen", "unit_price": 2,
         "quantity": None, "coupon_code": "X"},
    ])),
    # JSON Lines with two records: not exactly one value
    (5, "1000000002.000000", "orders", '{"order_id": 12}\n{"order_id": 13}\n'),
    # one JSON Lines record: one value, but not an array
    (6, "1000000002.000000", "orders", '{"order_id": 14}\n'),
    # cut off
    (7, "1000000002.000000", "customers", '[\n  {"customer_id": 3, "email": "c@'),
    # an element that is not an object
    (8, "1000000002.000000", "orders", '[{"order_id": 15}, 7]'),
    # id written as text
    (9, "1000000003.000000", "orders", '[{"order_id": "16", "status": "pending"}]'),
    # quantity with a fraction
    (10, "1000000003.000000", "order_items", '[{"order_item_id": 102, "quantity": 1.0}]'),
    # null key, and a later element with a bad type: bad_type comes first
    (11, "1000000003.000000", "orders", '[{"order_id": null}, {"order_id": 17, "status": 5}]'),
    # missing key only
    (12, "1000000003.000000", "customers", '[{"email": "d@x.test"}]'),
    # a newer version of customer 1 and of order 11 (with the channel field)
    (13, "1000000003.000000", "customers",
     '[{"customer_id": 1, "email": "new@x.test", "first_name": "Ann", "last_name": "Lee", '
     '"country": "US", "signed_up_at": "2024-01-02T03:04:05.123456"}]'),
    (14, "1000000003.000000", "orders",
     '[{"order_id": 11, "customer_id": 2, "ordered_at": "2024-03-02T11:00:00.5", "status": "completed", '
     '"channel": "Web"}]'),
    # a file of a load that never completed
    (15, "1000000004.000000", "orders", '[{"order_id": 18, "customer_id": 1, "status": "pending"}]'),
]

LOAD_RUNS = [
    ("1000000001.000000", "completed"),
    ("1000000002.000000", "completed"),
    ("1000000003.000000", "completed"),
    ("1000000004.000000", "aborted"),
]


def _python_value(v, typ):
    if v is None:
        return None
    if typ == "timestamp_ntz":
        return dt.datetime.fromisoformat(v)
    if typ == "double":
        return float(v)
    return v


@pytest.fixture(scope="module")
def load_runs(spark):
    return spark.createDataFrame(LOAD_RUNS, "load_id string, status string")


def test_any_field_name_loads_and_later_fields_join(spark, tmp_path):
    """The bodies are made up for the test."""
    columns = "file_id long, load_id string, entity string, received_at timestamp_ntz, body string"
    first = (1, "L1", "orders", T0, '[{"order_id": 1, "it\'s": "a", "a.b": "b", "Status": "c", "load_id": "d"}]')
    second = (2, "L2", "orders", T0, '[{"order_id": 2, "New `one`": 5, "new `ONE`": null}]')
    for name, files in (("one", [first]), ("two", [first, second])):
        spark.createDataFrame(files, columns).write.parquet(f"{tmp_path}/{name}/source_files.parquet")
        spark.createDataFrame([("L1", "completed"), ("L2", "completed")], "load_id string, status string").write.parquet(
            f"{tmp_path}/{name}/load_runs.parquet"
        )
        jobs.load_json_extracts(spark, f"{tmp_path}/{name}")
    rows = {r["order_id"]: r.asDict() for r in spark.table("shop_raw.json_orders").collect()}
    assert [rows[1][c] for c in ("it's", "a.b", "status", "status_text", "load_id", "load_id_text")] == [
        "a", "b", None, "c", "L1", "d"
    ]
    assert rows[1]["new `one`"] is None and rows[2]["new `one`"] == "5"


def test_loads_apply_wholly_or_not_at_all(spark, tmp_path):
    """The bodies are made up for the test."""
    files = [
        (1, "L1", "orders", T0, '[{"order_id": 1}, {"order_id": 2, "gift": null}]'),
        (2, "L2", "orders", T0, '[{"order_id": 3, "late": 1}]'),
        (3, "L2", "customers", T0, '[{"customer_id": null}]'),
        (4, "L3", "orders", T0, '[{"order_id": 2, "Zone": "a"}, {"order_id": 4}]'),
        (5, "L4", "orders", T0, '[{"order_id": 5}]'),
    ]
    columns = "file_id long, load_id string, entity string, received_at timestamp_ntz, body string"
    spark.createDataFrame(files, columns).write.parquet(f"{tmp_path}/source_files.parquet")
    runs = [("L1", "completed"), ("L2", "completed"), ("L3", "completed"), ("L4", "aborted"), ("L5", "completed")]
    spark.createDataFrame(runs, "load_id string, status string").write.parquet(f"{tmp_path}/load_runs.parquet")
    report = jobs.all_or_nothing_extract_loads(spark, str(tmp_path))
    rows = {(r["load_id"], r["entity"]): tuple(r)[2:] for r in report.collect()}
    assert len(rows) == 9
    assert rows["L1", "orders"] == (True, 0, 2, ["gift", "order_id"])
    assert rows["L2", "orders"] == (False, 0, 2, ["gift", "order_id"])
    assert rows["L2", "customers"] == (False, 1, 0, [])
    assert rows["L3", "orders"] == (True, 0, 3, ["Zone", "gift", "order_id"])
    held = {r["order_id"]: (r["load_id"], r["zone"]) for r in spark.table("shop_raw.whole_orders").collect()}
    assert held == {1: ("L1", None), 2: ("L3", "a"), 4: ("L3", None)}


TYPED = "file_id long, load_id string, entity string, received_at timestamp_ntz, body string"


def test_columns_get_types_and_widen(spark, tmp_path):
    """The bodies are made up for the test."""
    files = [
        (1, "L1", "orders", T0, '[{"order_id": 1, "n": 5, "at": "2024-01-02T03:04:05", "ok": true, "none": null}]'),
        (2, "L2", "orders", T0, '[{"order_id": 2, "n": 2.5, "ok": null}, {"order_id": 3, "at": "2024-01-02T03:04"}]'),
        (3, "L3", "orders", T0, '[{"order_id": 2, "n": "many", "at": 7, "big": 12345678901234567890}]'),
        (4, "L4", "orders", T0, '[{"order_id": 2, "n": 1, "none": 1}]'),
        (5, "L5", "orders", T0, '[{"order_id": 9, "ok": "x"}]'),
        (6, "L4", "orders", T0, '[{"order_id": null, "ok": "x"}]'),
    ]
    spark.createDataFrame(files, TYPED).write.parquet(f"{tmp_path}/source_files.parquet")
    runs = [(f"L{i}", "completed" if i < 5 else "aborted") for i in range(1, 6)]
    spark.createDataFrame(runs, "load_id string, status string").write.parquet(f"{tmp_path}/load_runs.parquet")
    report = {tuple(r) for r in jobs.typed_extract_load(spark, str(tmp_path)).collect()}
    assert report == {
        ("L1", "orders", "order_id", None, "bigint"), ("L1", "orders", "n", None, "bigint"),
        ("L1", "orders", "at", None, "timestamp"), ("L1", "orders", "ok", None, "boolean"),
        ("L2", "orders", "n", "bigint", "double"), ("L3", "orders", "n", "double", "string"),
        ("L3", "orders", "at", "timestamp", "string"), ("L3", "orders", "big", None, "double"),
        ("L4", "orders", "none", None, "bigint"),
    }
    table = spark.table("shop_raw.typed_orders")
    assert {f.name: f.dataType.simpleString() for f in table.schema} == {
        "order_id": "bigint", "n": "string", "at": "string", "ok": "boolean", "big": "double", "none": "bigint", "load_id": "string",
    }
    rows = {r.order_id: r for r in table.collect()}
    assert (rows[1].n, rows[1].ok, rows[1].at, rows[1].big) == ("5", True, "2024-01-02T03:04:05", None)
    assert (rows[2].n, rows[2].none, rows[2].load_id) == ("1", 1, "L4") and set(rows) == {1, 2, 3}


def test_a_published_table_widens_and_keeps_its_values(spark):
    held = spark.sql("SELECT 1L AS id, 5L AS n, true AS ok, 'L1' AS load_id UNION ALL SELECT 2L, 6L, false, 'L1'")
    fresh = spark.sql("SELECT 2L AS id, 2.5D AS N, 'new' AS extra, 'L2' AS load_id")
    once = typed_loads.merge_widened(held, fresh, "id")
    assert sorted(map(tuple, once.collect())) == [(1, 5.0, True, "L1", None), (2, 2.5, None, "L2", "new")]
    twice = typed_loads.merge_widened(once, spark.sql("SELECT 3L AS id, 'many' AS n, 'L3' AS load_id"), "id")
    assert sorted((r.id, r.n) for r in twice.collect()) == [(1, "5.0"), (2, "2.5"), (3, "many")]


def test_recovered_records_load_in_order(spark, tmp_path):
    """The bodies are made up for the test."""
    files = [
        (1, "L1", "orders", T0, '[{"order_id": "7", "status": "a"}, {"order_id": 8, "status": 5}, {"status": "b"}, 3, {"order_id": 9}]'),
        (2, "L2", "orders", T0, '[{"order_id": 9, "status": "later"}]'),
        (3, "L3", "orders", T0, '{"order_id": 7, "status": "last"}\n{"order_id": "x1"}\n{"order_'),
        (4, "L4", "orders", T0, '{"order_id": 70}\n{"order_id": 71}'),
    ]
    spark.createDataFrame(files, TYPED).write.parquet(f"{tmp_path}/source_files.parquet")
    runs = [("L1", "completed"), ("L2", "completed"), ("L3", "completed"), ("L4", "aborted")]
    spark.createDataFrame(runs, "load_id string, status string").write.parquet(f"{tmp_path}/load_runs.parquet")
    got = sorted(map(tuple, jobs.recover_rejected_files(spark, str(tmp_path)).collect()))
    assert got == [
        (1, 1, "orders", 7, None), (1, 2, "orders", 8, "bad_type"), (1, 3, "orders", None, "null_key"), (1, 4, "orders", 9, None),
        (3, 1, "orders", 7, None), (3, 2, "orders", None, "bad_type"), (4, 1, "orders", 70, None), (4, 2, "orders", 71, None),
    ]
    held = {r.order_id: (r.status, r.load_id) for r in spark.table("shop_raw.json_orders").collect()}
    assert held == {7: ("last", "L3"), 9: ("later", "L2")}
    assert spark.table("shop_audit.json_records_set_aside").count() == 3
