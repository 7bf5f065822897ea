"""Levels of a series against all ways to divide it."""

import math
import random

import numpy as np

from tidyseries.operators.levels import level_shifts, level_starts

SCHEMA = "area string, year int, month string, month_num int, total double"


def divisions(months, shortest, start=0):
    """All lists of starts whose levels last long enough."""
    yield [start]
    for cut in range(start + shortest, months - shortest + 1):
        for rest in divisions(months, shortest, cut):
            yield [start, *rest]


def cost(totals, starts):
    ends = [*starts[1:], len(totals)]
    spread = sum(float(np.var(totals[a:b])) * (b - a) for a, b in zip(starts, ends))
    return spread + (len(starts) - 1) * float(np.mean(np.diff(totals) ** 2)) * math.log(len(totals))


def test_cheapest_of_all_divisions():
    drawn = random.Random(4)
    several = 0
    for n in range(60):
        months = drawn.randrange(6, 19)
        level = [drawn.choice([0, 10, 40]) for _ in range(4)]
        totals = np.array([level[4 * i // months] + drawn.randrange(8) for i in range(months)], float)
        found = level_starts(totals, 3)
        assert found in list(divisions(months, 3))
        assert math.isclose(cost(totals, found), min(cost(totals, s) for s in divisions(months, 3)), abs_tol=1e-6)
        several += len(found) > 1
    assert 10 < several < 60


def test_series_that_are_short_or_never_change():
    assert level_starts(np.array([1.0])) == [0]
    assert level_starts(np.array([1.0] * 35 + [900.0] * 36)) == [0]
    assert level_starts(np.array([1.0] * 36 + [900.0] * 36)) == [0, 36]
    assert level_starts(np.full(500, 123457.0)) == [0]


def test_areas_share_the_calendar_and_absent_months_count_as_zero(spark):
    months = [(2010 + i // 12, i % 12 + 1) for i in range(4, 84)]
    rows = [("steady", y, "", m, 5.0) for y, m in months] + [("late", y, "", m, 7.0) for y, m in months[40:]]
    found = {tuple(r) for r in level_shifts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("steady", 1, 2010, 5, 80, 5.0), ("late", 1, 2010, 5, 40, 0.0), ("late", 2, 2013, 9, 40, 7.0)}
    assert level_shifts(spark.createDataFrame([], SCHEMA)).count() == 0
