"""Statistics over age groups, which are bands of years."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.functions.text import strip_unicode
from tidyseries.operators.crosstab import SUBTOTAL_LABEL

#: First age of each band by its label; a band ends where the next one begins, and the last one is open.
AGE_BANDS = {"Menores de 1 año": 0, "1 a 4 años": 1, **{f"{age} a {age + 4} años": age for age in range(5, 85, 5)}, "85 años y más": 85}


def _spellings(label: str) -> list[str]:
    """The label with and without damage to each of its letters outside ASCII."""
    return ["".join(letters) for letters in product(*[(c,) if c.isascii() else (c, "�") for c in label])]


def median_age_at_death(facts: DataFrame) -> DataFrame:
    """``(area, year, sex, deaths, median_age)`` for every combination of area, year and sex; NULL means all values.

    Deaths are spread evenly over their band.  The median is 85 where it falls
    into the open band.  Subtotals and unknown age groups are left out.  All that
    is moved are sums per area, year, sex and band.
    """
    ages = sorted(AGE_BANDS.values())
    begins = F.create_map(*[F.lit(part) for label, age in AGE_BANDS.items() for own in _spellings(label) for part in (own, age)])
    ends = F.create_map(*[F.lit(part) for low, high in zip(ages, [*ages[1:], ages[-1]]) for part in (low, high)])
    keys = ["area", "year", "sex"]
    finest = (facts.select(strip_unicode("area").alias("area"), F.col("year").cast("int").alias("year"), strip_unicode("sex").alias("sex"),
                           F.try_element_at(begins, strip_unicode("age_group")).alias("age"), "deaths")
              .where((F.col("area") != SUBTOTAL_LABEL) & (F.col("sex") != SUBTOTAL_LABEL) & F.col("age").isNotNull())
              .groupBy(*keys, "age").agg(F.sum("deaths").alias("deaths")))
    levels = [[F.col(key) for key, kept in zip(keys, own) if kept] + [F.col("age")] for own in product((True, False), repeat=3)]
    bands = finest.groupingSets(levels, *keys, "age").agg(F.sum("deaths").alias("own"))
    group = Window.partitionBy(*keys)
    bands = bands.withColumns({"deaths": F.sum("own").over(group), "until": F.sum("own").over(group.orderBy("age"))})
    half, before = F.col("deaths") / 2, F.col("until") - F.col("own")
    width = F.element_at(ends, F.col("age")) - F.col("age")
    return (bands.where((before < half) & (F.col("until") >= half))
            .select(*keys, "deaths", (F.col("age") + (half - before) / F.col("own") * width).alias("median_age")))
