"""The nowcast against its definition in plain Python."""

import math
import random

from tidyseries.operators.nowcast import late_registration_nowcast

SCHEMA = "registration_year int, sex string, age_group string, area string, year int, month string, deaths long"


def expected(rows):
    rows = [r for r in rows if r[0] is not None and r[0] >= r[4] and "Total" not in (r[1], r[2], r[3], r[5])]
    last, first = max(r[0] for r in rows), min(r[4] for r in rows)
    years = {r[4] for r in rows}
    known = {(y, d): sum(r[6] for r in rows if r[4] == y and r[0] <= y + d) for y in years for d in range(last - first + 2)}

    def growth(d):
        old = [y for y in years if y + d + 1 <= last]
        below = sum(known[y, d] for y in old)
        return sum(known[y, d + 1] for y in old) / below if below else 1
    return {(a, y): (own := sum(r[6] for r in rows if (r[3], r[4]) == (a, y)), own * math.prod(growth(d) for d in range(last - y, last - first)))
            for a, y in {(r[3], r[4]) for r in rows}}


def check(spark, rows):
    found = late_registration_nowcast(spark.createDataFrame(rows, SCHEMA)).collect()
    want = expected(rows)
    assert {(r.area, r.year): r.registered for r in found} == {key: own for key, (own, _) in want.items()}
    assert all(math.isclose(r.expected, want[r.area, r.year][1]) and r.expected >= r.registered for r in found)


def test_growth_of_registrations(spark):
    drawn = random.Random(2)
    rows = [(y + drawn.choice([0, 0, 0, 1, 1, 2, 4, -1]), drawn.choice(["Mujer", "Total"]), "x", drawn.choice("ABC"), y, "Mayo", drawn.randrange(1, 90))
            for y in range(2001, 2012) for _ in range(30)]
    rows = [r for r in rows if r[0] <= 2011] + [(None, "Mujer", "x", "A", 2003, "Mayo", 5)]
    check(spark, rows)


def test_gaps_and_single_years(spark):
    check(spark, [(2005, "Mujer", "x", "A", 2001, "Mayo", 5), (2006, "Mujer", "x", "B", 2005, "Mayo", 2), (2009, "Mujer", "x", "B", 2009, "Mayo", 2)])
    check(spark, [(2001, "Mujer", "x", "A", 2001, "Mayo", 5)])
    assert late_registration_nowcast(spark.createDataFrame([], SCHEMA)).count() == 0
