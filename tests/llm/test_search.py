from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import url_filter, vector_search

RULES = (url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"))


def test_neighbours_match_a_full_comparison(spark):
    points = np.random.default_rng(1).normal(size=(600, 8)).round(3)
    points[100:140] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4), (1004, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = vector_search.search(table, F.col("vec_id") % 100 == 0, share=1.0).collect()
    assert len(found) == 60
    for q in range(0, 600, 100):
        gaps = np.sqrt(((points - points[q]) ** 2).sum(1))
        gaps[q] = np.inf
        best = np.lexsort((np.arange(600), gaps))[:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert got == [(i + 1, int(b), float(gaps[b])) for i, b in enumerate(best)]
    assert vector_search.search(table.limit(0), F.lit(True)).count() == 0


def test_rules_come_first_and_templates_decide_the_rest(spark):
    urls = ["http://A.Example.com/en/1?q=1", "https://example.com", None, "no url", "x://b.com/en/", *(f"http://c.org/s/{i}" for i in range(20))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages, RULES).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("example.com", "", None, "allow") and got[2] == got[3] == ("", "", None, "allow")
    assert got[4] == ("b.com", "/en/", "com/", "allow") and len(got) == len(urls)
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_impure_templates_are_rejected(spark):
    rows = [("h", f"/spam/{i}", 1) for i in range(30)] + [("h", f"/news/{i}", 0) for i in range(30)]
    urls = spark.createDataFrame(rows, "host string, path string, bad int")
    shares = {r["template"]: r["share"] for r in url_filter.purity(url_filter.templates(urls)).collect()}
    assert shares["/spam/*"] > 0.5 > shares["/news/*"]
