"""Counts that agree with published subtotals, on small exports made up for the tests."""

import numpy as np
import pytest

from tidyseries import catalog
from tidyseries.operators.crosstab import tidy_counts
from tidyseries.operators.reconcile import fit_to_subtotals, subtotal_reconciliation


def fitted(rows):
    """``{(sex, age, area): fitted}`` of rows ``(sex, age, area, deaths)``."""
    *labels, deaths = map(np.array, zip(*rows))
    return dict(zip([r[:3] for r in rows], fit_to_subtotals(labels, deaths).tolist()))


def test_counts_that_add_up_stay_as_they_are():
    rows = [("H", "1", "A", 2), ("H", "1", "B", 3), ("M", "1", "A", 4), ("H", "1", "Total", 5), ("Total", "Total", "A", 6),
            ("Total", "Total", "Total", 9)]
    assert fitted(rows) == {r[:3]: r[3] for r in rows}
    assert fitted(rows[:3]) == {r[:3]: r[3] for r in rows[:3]}


def test_all_consistent_subtotals_hold_and_ratios_stay():
    rng = np.random.default_rng(4)
    truth = {(s, a, p): int(rng.integers(1, 50)) for s in "HM" for a in "123" for p in "ABCD"}
    delivered = [(*key, max(1, int(n * rng.uniform(0.5, 2)))) for key, n in truth.items()]
    subtotals = {}
    for (s, a, p), n in truth.items():
        for key in ((s, a, "Total"), ("Total", "Total", p), ("Total", a, p), ("Total", "Total", "Total")):
            subtotals[key] = subtotals.get(key, 0) + n
    got = fitted(delivered + [(*key, n) for key, n in subtotals.items()])
    for key, n in subtotals.items():
        below = sum(got[cell] for cell in truth if all(k in (c, "Total") for k, c in zip(key, cell)))
        assert below == pytest.approx(n, rel=1e-6) and got[key] == pytest.approx(below)
    # Scaling keeps what links sexes within an age and two areas: the ratio of their ratios.
    ratio = lambda x, age: x["H", age, "A"] * x["M", age, "B"] / (x["H", age, "B"] * x["M", age, "A"])
    own = {r[:3]: r[3] for r in delivered}
    assert ratio(got, "1") / ratio(got, "2") == pytest.approx(ratio(own, "1") / ratio(own, "2"), rel=1e-5)


def test_a_coarser_subtotal_holds_and_the_conflict_shows():
    got = fitted([("H", "1", "A", 2), ("H", "1", "B", 2), ("H", "1", "Total", 10), ("Total", "Total", "Total", 8), ("M", "1", "Total", 3)])
    assert got == {("H", "1", "A"): 4, ("H", "1", "B"): 4, ("H", "1", "Total"): 8, ("Total", "Total", "Total"): 8, ("M", "1", "Total"): 0}


def test_exports_are_fitted_by_file_and_month(spark):
    body = ["H,1,2,2,6,1", "H,1,2,2,6,1", "M,1,1,0,,5", "Total,Total,3,2,,9"]
    text = [",,A,B,Total,A", ",,t,t,t,t", ",,2020,2020,2020,x", ",,Mayo,Mayo,Mayo,Mayo", *body]
    lines = spark.createDataFrame([(f, n, line) for f in (1, 2) for n, line in enumerate(text)], "file_id long, line_no int, line string")
    got = subtotal_reconciliation(lines).where("file_id = 2").collect()
    assert {r.year for r in got} == {2020} and len(got) == 6
    counts = {(r.sex, r.area): (r.deaths, r.fitted) for r in got}
    # The repeated record counts once; the column without a year is left out.
    assert counts["H", "A"][0] == 2 and counts["H", "Total"][0] == 6
    assert counts["Total", "A"][1] == pytest.approx(3) and counts["Total", "B"][1] == pytest.approx(2)
    assert subtotal_reconciliation(lines.limit(0)).count() == 0


def test_every_positive_count_is_kept(spark, data_dir):
    rows = catalog.subtotal_reconciliation(spark, data_dir)
    labels = ["sex", "age_group", "area", "year", "month"]
    tidy = tidy_counts(spark.read.parquet(f"{data_dir}/crosstab_lines.parquet")).where("year is not null").select(*labels).distinct()
    assert tidy.exceptAll(rows.select(*labels).distinct()).count() == 0
    assert rows.where("fitted is null or isnan(fitted) or fitted < 0").count() == 0
    grand = rows.where("sex = 'Total' and age_group = 'Total' and area = 'Total'").selectExpr("abs(fitted / deaths - 1) < 1e-6 AS met").collect()
    assert sum(r.met for r in grand) >= 0.9 * len(grand) > 0


def test_months_fitted_together_equal_months_fitted_alone():
    # Made-up counts: the first month settles at once, the second takes many rounds.
    one = [("H", "1", "A", 2), ("H", "1", "B", 3), ("H", "1", "Total", 5)]
    two = [("H", "1", "A", 1), ("H", "1", "B", 3), ("M", "1", "A", 9), ("M", "1", "B", 2), ("H", "1", "Total", 9), ("M", "1", "Total", 8),
           ("Total", "1", "A", 7), ("Total", "1", "B", 10)]
    *labels, deaths = map(np.array, zip(*one, *two))
    together = fit_to_subtotals(labels, deaths, np.array([0] * len(one) + [1] * len(two)))
    assert together.tolist() == [*fitted(one).values(), *fitted(two).values()]
