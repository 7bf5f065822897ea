"""Budgets and draws of the source mix, on documents made up for the test."""

from collections import Counter, defaultdict

import pytest

from tidyseries.llm.source_mixing import leaf_budgets, mix_sources


def test_siblings_take_up_shortages_before_others(spark):
    leaves = spark.createDataFrame([("web", "en", "a", 100), ("web", "en", "b", 900), ("web", "de", "a", 1000),
                                    ("books", "en", "c", 5000), (None, "en", "d", 10)],
                                   "domain string, lang string, source string, tokens long")
    weights = {("web",): 0.5, ("books",): 0.5, (None,): 0.0, ("web", "en"): 3.0}
    got = {tuple(r)[:3]: r.budget for r in
           leaf_budgets(leaves, ["domain", "lang", "source"], weights, 2000, 1).collect()}
    # web gets 1000: en 750, of which a has only 100 to give; b takes the rest.
    assert got == {("web", "en", "a"): pytest.approx(100), ("web", "en", "b"): pytest.approx(650),
                   ("web", "de", "a"): pytest.approx(250), ("books", "en", "c"): pytest.approx(1000),
                   (None, "en", "d"): pytest.approx(0)}
    got = {tuple(r)[:3]: r.budget for r in
           leaf_budgets(leaves, ["domain", "lang", "source"], weights, 6000, 1).collect()}
    assert got["web", "de", "a"] == pytest.approx(1000) and got["books", "en", "c"] == pytest.approx(4000)


def test_passes_repeat_whole_leaves_and_hit_the_budget(spark):
    rows = [(i, "x" * 4 * (1 + i % 9), "en", "ab"[i % 4 == 0], "web", 7, 8) for i in range(400)] + [
        (900, None, None, "a", "web", 7, 8), (901, "", "en", None, "web", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string, epoch int, size int")
    weights = {("web", "en", "a"): 1.0, ("web", "en", "b"): 3.0, ("web", None): 0.0}
    out = mix_sources(docs.repartition(4), weights, budget=2000, max_epochs=5).collect()
    tokens, times = defaultdict(int), Counter()
    for r in out:
        tokens[r.source] += max(1, len(r.text or "") // 4)
        times[r.doc_id] += 1
    assert tokens[None] == 5  # one token, at most five times
    assert abs(tokens["a"] / 1995 - 0.25) < 0.01 and abs(tokens["b"] / 1995 - 0.75) < 0.01
    for source in (0, 1):
        own = {times[i] for i in range(400) if (i % 4 == 0) == source}
        assert max(own) - min(own) <= 1
    again = mix_sources(docs.repartition(7), weights, budget=2000, max_epochs=5).collect()
    assert sorted((r.doc_id, r.epoch) for r in again) == sorted((r.doc_id, r.epoch) for r in out)
    assert mix_sources(docs.limit(0), weights).count() == 0
