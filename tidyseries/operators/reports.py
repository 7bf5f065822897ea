"""Descriptive reports over tidy counts: rankings, trends and seasonality.

All reports leave out rows whose month has no number, as the monthly
rollups they come from do.  Rankings break ties by ascending label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.functions.text import trim_spaces
from tidyseries.operators.ordering import rank_labels, sorted_positions, top_k, top_k_per_group
from tidyseries.operators.rollups import known_months, monthly_by_area, with_month_number

TOP_K = 15


def yearly_trend(facts: DataFrame) -> DataFrame:
    """National total per year over months with a known number."""
    return (known_months(facts).groupBy("year").agg(F.sum("deaths").cast("bigint").alias("total"))
            .select(F.col("year").cast("int").alias("year"), "total"))


def seasonality(facts: DataFrame) -> DataFrame:
    """National total per calendar month, summed over all years."""
    return known_months(facts).groupBy("month_num").agg(F.sum("deaths").cast("bigint").alias("total"))


def yearly_trend_by_area(facts: DataFrame) -> DataFrame:
    """Total per area and year over months with a known number."""
    return (known_months(facts).groupBy("area", "year").agg(F.sum("deaths").cast("bigint").alias("total"))
            .select("area", F.col("year").cast("int").alias("year"), "total"))


def seasonality_by_area(facts: DataFrame) -> DataFrame:
    """Total per area and calendar month, summed over all years."""
    return known_months(facts).groupBy("area", "month_num").agg(F.sum("deaths").cast("bigint").alias("total"))


def segment_totals(facts: DataFrame) -> DataFrame:
    """All-time total per sex label, ranked largest first (ties by sex)."""
    totals = known_months(facts).groupBy("sex").agg(F.sum("deaths").cast("bigint").alias("total"))
    ranked = rank_labels(totals, [F.desc("total"), F.asc("sex")])
    return ranked.select("sex", "total", F.col("position").cast("int").alias("position"))


def year_range(facts: DataFrame) -> DataFrame:
    """Earliest and latest year among rows with a known month (NULLs when there is none)."""
    return known_months(facts).agg(F.min("year").cast("int").alias("min_year"),
                                   F.max("year").cast("int").alias("max_year"))


def area_totals(facts: DataFrame) -> DataFrame:
    return known_months(facts).groupBy("area").agg(F.sum("deaths").cast("bigint").alias("total"))


def top_areas(facts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` areas with the largest all-time totals, position 1 the largest."""
    ranked = top_k(area_totals(facts), k, [F.desc("total"), F.asc("area")])
    return ranked.select("area", "total", F.col("position").cast("int").alias("position"))


def top_areas_by_sex(facts: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every sex label, its ``k`` areas with the largest all-time totals."""
    totals = known_months(facts).groupBy("sex", "area").agg(F.sum("deaths").cast("bigint").alias("total"))
    ranked = top_k_per_group(totals, ["sex"], k, [F.desc("total"), F.asc("area")])
    return ranked.select("sex", "area", "total", F.col("position").cast("int").alias("position"))


def chronological_sort(monthly: DataFrame) -> DataFrame:
    """Monthly rows numbered by area, year, month number (NULL first) and month."""
    order = [F.asc("area"), F.asc("year"), F.asc_nulls_first("month_num"), F.asc("month")]
    return sorted_positions(monthly, order).select(
        "position", "area", "year", "month", "month_num", "total")


def unknown_month_share(facts: DataFrame) -> DataFrame:
    """Per area: all deaths, deaths with an unknown month, and their share."""
    m = with_month_number(facts)
    agg = m.groupBy("area").agg(
        F.sum("deaths").cast("bigint").alias("total"),
        F.sum(F.when(F.col("month_num").isNull(), F.col("deaths")).otherwise(0)).cast("bigint").alias("unknown"))
    return agg.withColumn("share", F.try_divide(F.col("unknown").cast("double"), F.col("total").cast("double")))


def latest_year_coverage(facts: DataFrame) -> DataFrame:
    """Per area, the months of the latest year that are present and their deaths."""
    m = known_months(facts)
    latest = m.agg(F.max("year").alias("latest_year"))
    cur = m.join(latest, m["year"] == latest["latest_year"], "left_semi")
    return (cur.groupBy("area").agg(
        F.first("year").cast("int").alias("year"),
        F.count_distinct("month_num").cast("int").alias("months"),
        F.min("month_num").cast("int").alias("first_month"),
        F.max("month_num").cast("int").alias("last_month"),
        F.sum("deaths").cast("bigint").alias("deaths")))


def filter_period(monthly: DataFrame) -> DataFrame:
    """Monthly rows with a known month, tagged 'latest' (latest year) or 'before'."""
    known = monthly.where(F.col("month_num").isNotNull())
    latest = known.agg(F.max("year")).first()[0]
    return known.withColumn("period", F.when(F.col("year") == F.lit(latest), "latest").otherwise("before"))


def descriptive_reports(facts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The four reports in one table ``(report, label, position, total double)``."""
    monthly = monthly_by_area(facts).where(F.col("month_num").isNotNull())
    known = known_months(facts)
    by_area = monthly.groupBy("area").agg(F.sum("total").alias("total"))
    top = top_k(by_area, k, [F.desc("total"), F.asc("area")]).select(
        F.lit("top_areas").alias("report"), F.col("area").alias("label"), "position", "total")
    yearly = rank_labels(monthly.groupBy("year").agg(F.sum("total").alias("total")), [F.asc("year")])
    yearly = yearly.select(F.lit("yearly").alias("report"), F.col("year").cast("string").alias("label"),
                           "position", "total")
    season = rank_labels(monthly.groupBy("month_num").agg(F.sum("total").alias("total")), [F.asc("month_num")])
    season = season.select(F.lit("seasonality").alias("report"), F.col("month_num").cast("string").alias("label"),
                           "position", "total")
    by_sex = rank_labels(known.groupBy("sex").agg(F.sum("deaths").alias("total")), [F.desc("total"), F.asc("sex")])
    by_sex = by_sex.select(F.lit("by_sex").alias("report"), F.col("sex").alias("label"), "position", "total")
    out = top.unionByName(yearly).unionByName(season).unionByName(by_sex)
    return out.select("report", "label", F.col("position").cast("int").alias("position"),
                      F.col("total").cast("double").alias("total"))


def trim_labels(facts: DataFrame) -> DataFrame:
    """Each distinct area and month label with its space-trimmed form and row count."""
    pairs = facts.select(F.explode(F.array(
        F.struct(F.lit("area").alias("column_name"), F.col("area").alias("label")),
        F.struct(F.lit("month").alias("column_name"), F.col("month").alias("label")))).alias("p"))
    counts = pairs.groupBy("p.column_name", "p.label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column_name", "label", trim_spaces("label").alias("trimmed"), "rows")


def month_number_report(facts: DataFrame) -> DataFrame:
    """Each distinct trimmed month label with its number, rows and deaths."""
    m = with_month_number(facts)
    return m.groupBy("month", "month_num").agg(F.count(F.lit(1)).alias("rows"),
                                               F.sum("deaths").cast("bigint").alias("deaths"))


REPLACEMENT_CHAR = "�"


def encoding_damage_report(facts: DataFrame) -> DataFrame:
    """Labels holding U+FFFD per column (sex, age_group, area, month) with rows and deaths."""
    pairs = facts.select("deaths", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label"))
        for c in ("sex", "age_group", "area", "month")])).alias("p"))
    damaged = pairs.where(F.col("p.label").contains(REPLACEMENT_CHAR))
    return damaged.groupBy("p.column_name", "p.label").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("deaths").cast("bigint").alias("deaths"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and top-level columns of each table (row counts come from Parquet metadata)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "area_totals", "chronological_sort", "descriptive_reports", "encoding_damage_report",
    "filter_period", "latest_year_coverage", "month_number_report", "monthly_by_area",
    "seasonality", "seasonality_by_area", "segment_totals", "table_shape", "top_areas",
    "top_areas_by_sex", "trim_labels", "unknown_month_share", "year_range", "yearly_trend",
    "yearly_trend_by_area",
]
