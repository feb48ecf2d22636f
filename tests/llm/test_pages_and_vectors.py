"""The URL filter and the vector search against plain versions; all addresses are made up for the tests."""

from __future__ import annotations

import math
import re

import pytest

from tallyhouse.llm import jobs, urls, vectors
from tests.conftest import data_dir


def plain_rule(url: str | None) -> tuple[str, str, str | None]:
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = []
    for rule in urls.RULES:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_rules_decide_as_written(spark, sample):
    pages = spark.read.parquet(f"{data_dir(sample)}/pages.parquet").select("page_id", "url")
    odd = [None, "", "x", "://", "http://A.NET", "http://a.NET/", "http://xnet/en/", "a://b://c/d?e#f", "http://example.NET/en/?x", "http://h#a/b", "http://a.org/fr/x\ny"]
    pages = pages.union(spark.createDataFrame([(-i, u) for i, u in enumerate(odd)], "page_id long, url string"))
    got = urls.judge_urls(pages).collect()
    want = [(r.page_id, *plain_rule(r.url)) for r in pages.collect()]
    assert sorted(((r.page_id, r.host, r.path, r.rule) for r in got), key=str) == sorted(want, key=str)
    assert all(r.verdict == urls.RULES[r.rule] for r in got if r.rule) and {r.verdict for r in got} <= {"allow", "block"}
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_templates_take_over_where_rules_end(spark):
    rows = [f"http://shop.test/bad/{i}/view" for i in range(40)] + [f"http://shop.test/good/{i}/view" for i in range(40)]
    rows += ["http://other.test/bad/1/view"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    # Half of the addresses of each branch are judged by a rule of their own; ids from 20 on are not.
    rules = {f"shop.test/bad/{i}/": "block" for i in range(20)} | {f"shop.test/good/{i}/": "allow" for i in range(20)}
    got = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert got[30].template == "/bad/*/view" and got[30].rule is None
    assert [got[i].verdict for i in (30, 70, 80)] == ["block", "allow", "allow"]


def plain_top(rows, every, k):
    sound = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in sound:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sound if i != q and len(a) == len(b))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_search_matches_comparing_all(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = jobs.nearest_vectors(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, got)) == plain_top([tuple(r) for r in rows], 20, 20)


def test_search_with_ties_and_unsound_vectors(spark):
    rows = [(i, [0.5, -0.25, 1.0]) for i in range(60)] + [(100, None), (120, [1.0, None, 2.0]), (140, [float("nan"), 1.0, 1.0])]
    rows += [(160, [float("inf"), 0.0, 0.0]), (180, []), (None, [1.0, 1.0, 1.0]), (200, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vectors.top_by_inner_product(table).collect())) == plain_top(rows, 20, 20)
    assert vectors.top_by_inner_product(table.limit(0)).count() == 0


def test_very_large_components_keep_their_order(spark):
    rows = [(i, [1.0, -1.0]) for i in range(3)] + [(10 + i, [x, 1.0]) for i, x in enumerate((3e7, 5e8, 1e9, 1e9 + 64, -1e9))]
    rows += [(20, [1.0, 0.015625]), (40, [2e4, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vectors.top_by_inner_product(table).collect())) == plain_top(rows, 20, 20)
