"""Case mapping and distinct estimates against literal values and exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.functions import lower_trim, upper_trim
from tallyhouse.plans import reports
from tallyhouse.plans.models import ShopModels
from tests.conftest import data_dir


def test_case_mapping_keeps_the_number_of_characters(spark):
    words = ["\u00a0de ", "stra\u00dfe", "\ufb01n", "\u0149", "\u1fb3", "\u03a3\u0391\u03a3", None]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string").orderBy("i")
    upper = [r[0] for r in df.select(upper_trim("w")).collect()]
    assert upper == ["DE", "STRA\u1e9eE", "\ufb01N", "\u0149", "\u1fbc", "\u03a3\u0391\u03a3", None]
    assert df.select(lower_trim("w")).collect()[5][0] == "\u03c3\u03b1\u03c3"


@pytest.mark.parametrize("name, table, group, value", [
    ("approx_monthly_buyers", "fct_orders", "ordered_month", "customer_id"),
    ("approx_daily_buyers", "fct_orders", "ordered_date", "customer_id"),
    ("approx_emails_per_country", "stg_customers", "country_code", "email"),
])
def test_distinct_estimates_are_within_five_percent(spark, name, table, group, value):
    folder = data_dir("sf0.01")
    exact = getattr(ShopModels(spark, folder), table).groupBy(group).agg(F.count_distinct(value).alias("n"))
    want = {r[group]: r["n"] for r in exact.collect()}
    got = {r[group]: r[-1] for r in getattr(jobs, name)(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert not {k: (got[k], n) for k, n in want.items() if abs(got[k] - n) > 0.05 * n}


def test_an_empty_email_is_one_address(spark):
    rows = [("NL", ""), ("NL", ""), ("NL", "a@b.test"), ("BE", None), ("FR", "")]
    got = reports.approx_emails_per_country(spark.createDataFrame(rows, "country_code string, email string")).collect()
    assert {r.country_code: (r.customers, r.emails) for r in got} == {"NL": (3, 2), "BE": (1, 0), "FR": (1, 1)}
