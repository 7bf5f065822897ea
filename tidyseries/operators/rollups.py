"""Monthly rollups of tidy counts.

Tidy counts are ``(sex, age_group, area, year, month, deaths)``.  Month
labels are trimmed of U+0020 spaces only and mapped to numbers 1..12 by exact
Spanish name; labels that map to nothing (``No especificado``, lower-case or
NBSP-led names) keep a NULL number in the rollups and are dropped by the
reports.  Every aggregation is a hash aggregate with map-side partial sums,
so a hot area costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.functions.calendar import month_number
from tidyseries.functions.text import clean_key, strip_unicode, trim_spaces

SUBTOTAL_LABEL = "Total"
MONTHLY_KEYS = ["area", "year", "month", "month_num"]


def with_month_number(facts: DataFrame) -> DataFrame:
    """Trims month labels of spaces and adds ``month_num`` (NULL when not an exact month name)."""
    return (facts.withColumn("month", trim_spaces("month"))
                 .withColumn("month_num", month_number("month")))


def known_months(facts: DataFrame) -> DataFrame:
    """Tidy counts whose trimmed month is an exact month name, with ``month_num``."""
    return with_month_number(facts).where(F.col("month_num").isNotNull())


def _total(c: str = "deaths") -> Column:
    return F.sum(c).cast("bigint").alias("total")


def monthly_by_area(facts: DataFrame) -> DataFrame:
    """One row per (area, year, month): summed deaths; unknown months kept with NULL number."""
    return with_month_number(facts).groupBy(*MONTHLY_KEYS).agg(_total()).select(
        "area", F.col("year").cast("int").alias("year"), "month", "month_num", "total")


def monthly_by_area_segment(facts: DataFrame) -> DataFrame:
    """As :func:`monthly_by_area` with sex added to the grouping."""
    return with_month_number(facts).groupBy(*MONTHLY_KEYS, "sex").agg(_total()).select(
        "area", F.col("year").cast("int").alias("year"), "month", "month_num", "sex", "total")


def without_subtotals(facts: DataFrame, label: str = SUBTOTAL_LABEL) -> DataFrame:
    """Drops rows whose stripped sex, age group or area is the subtotal label."""
    is_sub = F.lit(False)
    for c in ("sex", "age_group", "area"):
        is_sub = is_sub | (strip_unicode(c) == label)
    return facts.where(~is_sub)


def monthly_rollups_without_subtotals(facts: DataFrame, label: str = SUBTOTAL_LABEL) -> DataFrame:
    """Monthly totals per area with published subtotal rows left out."""
    return monthly_by_area(without_subtotals(facts, label))


def drop_null_required(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drops rows with NULL (or NaN) in a required column; empty strings stay."""
    return df.dropna(subset=required or ["area", "year", "month_num", "total"])


def death_totals_cube(facts: DataFrame, label: str = SUBTOTAL_LABEL) -> DataFrame:
    """Deaths at every level of detail over area, year, sex and age group; NULL means all values.

    Delivered subtotals are left out and recomputed.  The facts collapse to
    the finest level first, so only its rows are multiplied by the levels.
    """
    keys = ["area", "year", "sex", "age_group"]
    finest = (facts.select(strip_unicode("area").alias("area"), F.col("year").cast("int").alias("year"),
                           clean_key("sex").alias("sex"), clean_key("age_group").alias("age_group"), "deaths")
              .where((F.col("area") != label) & (F.col("sex") != label) & (F.col("age_group") != label))
              .groupBy(*keys).agg(F.sum("deaths").alias("deaths")))
    return finest.cube(*keys).agg(F.sum("deaths").cast("bigint").alias("deaths"))


def excess_deaths(facts: DataFrame, years: int = 5) -> DataFrame:
    """Each area's monthly deaths against the mean of the same month in the preceding years.

    A month without deaths counts as zero.  Rows start once the series spans
    that many years; ``ratio`` is NULL where nothing was expected.
    """
    series = (known_months(facts).withColumn("area", trim_spaces("area"))
              .groupBy("area", F.col("year").cast("int").alias("year"), "month_num").agg(_total()))
    before = Window.partitionBy("area", "month_num").orderBy("year").rangeBetween(-years, -1)
    expected = F.coalesce(F.sum("total").over(before), F.lit(0)) / F.lit(float(years))
    first_year = known_months(facts).agg(F.min("year")).scalar()
    return (series.withColumn("expected", expected).where(F.col("year") >= first_year + years)
            .select("area", "year", "month_num", "total", "expected",
                    (F.col("total") - F.col("expected")).alias("excess"),
                    F.try_divide("total", "expected").alias("ratio")))
