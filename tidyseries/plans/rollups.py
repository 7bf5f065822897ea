"""Monthly rollups as a job: Parquet tables plus single sorted CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.operators.rollups import monthly_by_area, monthly_by_area_segment
from tidyseries.sources.sinks import export_single_csv, write_parquet


def monthly_order() -> list:
    """Area, year, month number (NULL first), then month label."""
    return [F.asc("area"), F.asc("year"), F.asc_nulls_first("month_num"), F.asc("month")]


def as_facts(monthly: DataFrame) -> DataFrame:
    """Monthly totals in the shape of tidy counts, for the reports and the model."""
    return monthly.withColumnRenamed("total", "deaths")


def monthly_rollups(facts: DataFrame, out_dir: str) -> DataFrame:
    """Writes both monthly rollups as Parquet and as CSV; returns the per-area table.

    ``out_dir/monthly_by_area`` and ``out_dir/monthly_by_area_segment`` hold
    the Parquet tables; ``out_dir/csv/monthly_by_area.csv`` and
    ``out_dir/csv/monthly_by_area_segment.csv`` the sorted exports.
    """
    spark = facts.sparkSession
    out = out_dir.rstrip("/")
    seg_path = write_parquet(monthly_by_area_segment(facts), f"{out}/monthly_by_area_segment")
    by_segment = spark.read.parquet(seg_path)
    # The totals per area add up the stored ones per sex, so the facts are read once.
    area_path = write_parquet(monthly_by_area(as_facts(by_segment)), f"{out}/monthly_by_area")
    by_area = spark.read.parquet(area_path)
    export_single_csv(by_area, f"{out}/csv", "monthly_by_area.csv", monthly_order())
    export_single_csv(by_segment, f"{out}/csv", "monthly_by_area_segment.csv",
                      monthly_order()[:3] + [F.asc("sex"), F.asc("month")])
    return by_area
