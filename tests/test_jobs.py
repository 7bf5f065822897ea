"""What the chained jobs write: every table, CSV file, report and metric, against sums made in plain Python."""

import csv
import math
import os
from collections import Counter
from itertools import product

import pytest

from tidyseries.functions.calendar import MONTH_NAMES
from tidyseries.operators.backtest import ForestSettings
from tidyseries.plans.rollups import monthly_rollups

SMALL_FOREST = ForestSettings(num_trees=5, max_depth=3, seed=42, partitions=2)
UNKNOWN = "No especificado"
SEXES, AREAS, YEARS = ("Hombre", "Mujer"), ("North", 'South, "old"'), (2019, 2020, 2021)
MONTHS = (*MONTH_NAMES[:3], UNKNOWN)
#: Deaths made up for the tests, all different sums.
CELLS = {key: 1 + n * n for n, key in enumerate(product(SEXES, AREAS, YEARS, MONTHS))}


def number(month):
    return MONTH_NAMES.index(month) + 1 if month in MONTH_NAMES else None


def sums(*parts, known=False):
    """Deaths summed by some parts of the key: 0 sex, 1 area, 2 year, 3 month."""
    total = Counter()
    for key, deaths in CELLS.items():
        if not known or key[3] != UNKNOWN:
            total[tuple(key[p] for p in parts)] += deaths
    return total


BY_AREA = {(a, y, m, number(m), n) for (a, y, m), n in sums(1, 2, 3).items()}
BY_SEX = {(a, y, m, number(m), s, n) for (a, y, m, s), n in sums(1, 2, 3, 0).items()}
TESTED = {(a, y, m, number(m), float(n)) for (a, y, m), n in sums(1, 2, 3, known=True).items() if y == 2021}


@pytest.fixture()
def facts(spark):
    return spark.createDataFrame([(s, "Total", a, y, m, n) for (s, a, y, m), n in CELLS.items()],
                                 "sex string, age_group string, area string, year int, month string, deaths int")


def table(spark, path, *columns):
    return {tuple(r) for r in spark.read.parquet(path).select(*columns).collect()}


def csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def text(row):
    return ["" if v is None else str(v) for v in row]


def check_rollups(spark, out):
    columns = ["area", "year", "month", "month_num"]
    assert table(spark, f"{out}/monthly_by_area", *columns, "total") == BY_AREA
    assert table(spark, f"{out}/monthly_by_area_segment", *columns, "sex", "total") == BY_SEX
    assert sorted(os.listdir(f"{out}/csv")) == ["monthly_by_area.csv", "monthly_by_area_segment.csv"]
    head, *rows = csv_rows(f"{out}/csv/monthly_by_area.csv")
    assert head == [*columns, "total"]
    assert rows == [text(r) for r in sorted(BY_AREA, key=lambda r: (r[0], r[1], r[3] or 0))]
    head, *rows = csv_rows(f"{out}/csv/monthly_by_area_segment.csv")
    at = [head.index(name) for name in (*columns, "sex", "total")]
    assert [[row[i] for i in at] for row in rows] == [
        text(r) for r in sorted(BY_SEX, key=lambda r: (r[0], r[1], r[3] or 0, r[4]))]


def check_backtest(spark, result, out):
    rows = spark.read.parquet(f"{out}/predictions").collect()
    assert {(r["area"], r["year"], r["month"], r["month_num"], r["total"]) for r in rows} == TESTED
    assert len(rows) == len(TESTED) == result.predictions.count()
    trained = [n for (_, year, _), n in sums(1, 2, 3, known=True).items() if year < 2021]
    assert all(min(trained) <= r["prediction"] <= max(trained) for r in rows)
    errors = [r["total"] - r["prediction"] for r in rows]
    mean = sum(r["total"] for r in rows) / len(rows)
    squares = sum(e * e for e in errors)
    assert result.metrics["rmse"] == pytest.approx(math.sqrt(squares / len(rows)))
    assert result.metrics["mae"] == pytest.approx(sum(map(abs, errors)) / len(rows))
    assert result.metrics["r2"] == pytest.approx(1 - squares / sum((r["total"] - mean) ** 2 for r in rows))
    assert os.listdir(f"{out}/csv") == ["predictions.csv"]
    head, *lines = csv_rows(f"{out}/csv/predictions.csv")
    at = [head.index(name) for name in ("area", "year", "month_num")]
    assert [[line[i] for i in at] for line in lines] == [
        text(key) for key in sorted((r["area"], r["year"], r["month_num"]) for r in rows)]


def ranked(report, totals, order):
    return {(report, str(label), place, float(total))
            for place, ((label,), total) in enumerate(sorted(totals.items(), key=order), 1)}


def expected_reports():
    months = Counter({(number(m),): n for (m,), n in sums(3, known=True).items()})
    largest = lambda item: (-item[1], item[0])
    return (ranked("top_areas", sums(1, known=True), largest) | ranked("yearly", sums(2, known=True), None)
            | ranked("seasonality", months, None))


def test_monthly_rollups_write_tables_and_sorted_csv_files(spark, facts, scratch):
    returned = monthly_rollups(facts, scratch)
    assert {tuple(r) for r in returned.select("area", "year", "month", "month_num", "total").collect()} == BY_AREA
    check_rollups(spark, scratch)
