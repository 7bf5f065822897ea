"""Laying tidy counts out as crosstab exports, and checking the reshape against them.

``widen_to_crosstab`` writes one export per (area, year): one record per
(sex, age group) seen there and one column per month label seen there, so
the width of a file is bounded by the month labels however large the data
grows.  Cells hold the summed deaths as text; labels are quoted when they
need it.  Records are built from per-record lists of (position, count), so
no record is ever paired with columns it has no count for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.functions.csv import csv_field
from tidyseries.operators import crosstab as C
from tidyseries.functions.text import clean_key, strip_unicode
from tidyseries.session import materialize

KEYS = ["sex", "age_group", "area", "year", "month"]
TITLE = "Serie por sexo y grupo de edad"


def widen_to_crosstab(facts: DataFrame) -> DataFrame:
    """Crosstab lines ``(file_id, line_no, line)`` holding the summed tidy counts."""
    sums = facts.groupBy(*KEYS).agg(F.sum("deaths").alias("n")).withColumn(
        "file_id", F.xxhash64("area", "year"))
    cols = sums.select("file_id", "area", "year", "month").distinct().withColumn(
        "pos", F.row_number().over(Window.partitionBy("file_id").orderBy("month")) + 1)
    recs = sums.select("file_id", "sex", "age_group").distinct().withColumn(
        "rec", F.row_number().over(Window.partitionBy("file_id").orderBy("sex", "age_group")))
    cells = (sums.join(cols, ["file_id", "area", "year", "month"])
                 .join(recs, ["file_id", "sex", "age_group"]))
    widths = cols.groupBy("file_id", "area", "year").agg(
        (F.max("pos") + 1).alias("width"),
        F.array_sort(F.collect_list(F.struct("pos", "month"))).alias("months"))
    per_rec = cells.groupBy("file_id", "rec", "sex", "age_group").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", F.col("n").cast("string")))).alias("vals"))
    data = per_rec.join(widths.select("file_id", "width"), "file_id").select(
        "file_id", (F.col("rec") + 3).cast("int").alias("line_no"),
        F.concat_ws(",", csv_field("sex"), csv_field("age_group"), F.array_join(
            F.transform(F.sequence(F.lit(2), F.col("width") - 1),
                        lambda p: F.coalesce(F.col("vals")[p], F.lit(""))), ",")).alias("line"))
    area_cell = csv_field("area")
    year_cell = F.col("year").cast("string")
    header = widths.select("file_id", F.explode(F.array(
        F.struct(F.lit(0).alias("line_no"), F.concat(F.lit(",,"), F.array_join(
            F.array_repeat(area_cell, F.col("width") - 2), ",")).alias("line")),
        F.struct(F.lit(1).alias("line_no"), F.lit(csv_line_title()).alias("line")),
        F.struct(F.lit(2).alias("line_no"), F.concat(F.lit(",,"), F.array_join(
            F.array_repeat(year_cell, F.col("width") - 2), ",")).alias("line")),
        F.struct(F.lit(3).alias("line_no"), F.concat(F.lit(",,"), F.array_join(
            F.transform("months", lambda m: csv_field(m["month"])), ",")).alias("line")),
    )).alias("h")).select("file_id", F.col("h.line_no").cast("int").alias("line_no"), "h.line")
    return header.unionByName(data)


def csv_line_title() -> str:
    return f'"{TITLE}"'


def crosstab_roundtrip(facts: DataFrame) -> DataFrame:
    """Widens tidy counts to crosstab lines, reshapes them back and sums per cleaned key."""
    # The reshape reads its lines several times; stored, they are laid out only once.
    tidy = C.tidy_counts(materialize(widen_to_crosstab(facts), "roundtrip-lines"))
    return tidy.groupBy(*KEYS).agg(F.sum("deaths").cast("bigint").alias("deaths")).select(
        "sex", "age_group", "area", F.col("year").cast("int").alias("year"), "month", "deaths")


def expected_roundtrip(facts: DataFrame) -> DataFrame:
    """What widening then tidying must return: cleaned labels, positive sums, empty labels dropped."""
    cleaned = facts.select(
        clean_key("sex").alias("sex"), clean_key("age_group").alias("age_group"),
        strip_unicode("area").alias("area"), F.col("year").cast("int").alias("year"),
        strip_unicode("month").alias("month"), "deaths")
    keep = F.lit(True)
    for c in ("sex", "age_group", "area", "month"):
        keep = keep & (F.col(c) != "")
    return (cleaned.where(keep).groupBy(*KEYS).agg(F.sum("deaths").cast("bigint").alias("deaths"))
            .where(F.col("deaths") > 0))
