"""Approximate top areas against the exact totals, including a summary that must prune."""

import pytest
from pyspark.sql import functions as F

from tidyseries.operators.heavy_hitters import _prune, approx_top_areas
from tidyseries.operators.reports import top_areas


def test_matches_exact_within_one_percent(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/death_facts.parquet")
    exact = {r["area"]: r["total"] for r in top_areas(facts, k=100).collect()}
    est = approx_top_areas(facts).collect()
    assert len(est) == min(15, len(exact))
    for r in est:
        assert r["estimate"] == pytest.approx(exact[r["area"]], rel=0.01)
    t15 = sorted(exact.values(), reverse=True)[14]
    chosen = {r["area"] for r in est}
    assert all(a in chosen for a, t in exact.items() if t > 1.01 * t15)
    assert not any(exact[a] < 0.99 * t15 for a in chosen)


def test_small_capacity_keeps_heavy_areas(spark):
    rows = [("big", 2020, "Enero", "Hombre", "x", 1000)] * 3 + [(f"a{i}", 2020, "Enero", "Hombre", "x", 1)
                                                               for i in range(200)]
    facts = spark.createDataFrame(rows, "area string, year int, month string, sex string, age_group string, deaths int")
    est = approx_top_areas(facts.repartition(4), k=1, capacity=8).first()
    assert est["area"] == "big" and 2970 <= est["estimate"] <= 3000


def test_exact_totals_where_the_summaries_lose_too_much(spark):
    rows = [(f"a{i:03}", 2020, "Enero", "Hombre", "x", 100 + i) for i in range(200)]
    facts = spark.createDataFrame(rows, "area string, year int, month string, sex string, age_group string, deaths int")
    est = approx_top_areas(facts.repartition(4), k=3, capacity=8).orderBy("position").collect()
    assert [tuple(r) for r in est] == [("a199", 299.0, 1), ("a198", 298.0, 2), ("a197", 297.0, 3)]
    assert approx_top_areas(facts.limit(0)).count() == 0


def test_prune_bounds_the_summary():
    import pandas as pd
    s = pd.Series({"a": 10.0, "b": 5.0, "c": 1.0, "d": 1.0})
    out, cut = _prune(s, 2)
    assert cut == 1.0 and list(out.index) == ["a", "b"] and list(out) == [9.0, 4.0]
