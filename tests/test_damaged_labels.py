"""Repair of damaged labels against trying every sound label."""

import random

from tidyseries.operators.damaged_labels import label_repairs
from tidyseries.plans.repair import damaged_area_repair

LOST = "�"


def fits(damaged, sound):
    return len(damaged) == len(sound) and all(ord(s) > 127 if d == LOST else d == s for d, s in zip(damaged, sound))


def test_repairs_equal_those_of_all_pairs(spark):
    drawn = random.Random(3)
    labels = {"".join(drawn.choices("aéñ_%\\b𝒳", k=drawn.randrange(1, 5))) for _ in range(300)}
    damaged = {"".join(LOST if ord(c) > 127 and drawn.random() < 0.7 else c for c in label) for label in labels} - labels | {LOST * 4 + "q"}
    found = label_repairs(spark.createDataFrame([(x,) for x in [*labels, *damaged, *damaged]], "label string")).collect()
    assert {r.damaged for r in found} == {x for x in damaged if LOST in x}
    for r in found:
        own = [x for x in labels if fits(r.damaged, x)]
        assert (r.fits, r.repaired) == (len(own), own[0] if len(own) == 1 else None)


def test_job_keeps_all_rows_and_lists_what_stays(spark, scratch):
    areas = [" Río Claro", f"R{LOST}o Claro", f"R{LOST}o Claro\t", "Peñón", "Peñón", f"Pe{LOST}{LOST}n", "Peóñn", f"Ni{LOST}o"]
    facts = spark.createDataFrame([("Mujer", "x", a, 2001, "Enero", i) for i, a in enumerate(areas)],
                                  "sex string, age_group string, area string, year int, month string, deaths int")
    once = damaged_area_repair(facts, f"{scratch}/once")
    assert [r.area for r in once.orderBy("deaths").collect()] == ["Río Claro"] * 3 + areas[3:]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/once/unrepaired").collect()} == {(f"Ni{LOST}o", 0), (f"Pe{LOST}{LOST}n", 2)}
    twice = damaged_area_repair(once, f"{scratch}/twice")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
