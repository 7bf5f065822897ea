"""Repairs damaged area labels of the tidy facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyseries.functions.text import strip_unicode
from tidyseries.operators.damaged_labels import label_repairs
from tidyseries.session import WorkTables
from tidyseries.sources.sinks import write_parquet


def damaged_area_repair(facts: DataFrame, out_dir: str) -> DataFrame:
    """Gives damaged areas the only sound label that fits, so that an area's deaths are not split over two labels.

    Writes ``out_dir/facts``, every row of ``facts`` with its area stripped and
    repaired, and ``out_dir/unrepaired (area, fits)``, the damaged labels that
    stay; returns the former.  Only the distinct labels are compared; the facts
    meet the short list of repairs.
    """
    out = out_dir.rstrip("/")
    stripped = facts.withColumn("area", strip_unicode("area"))
    with WorkTables(facts.sparkSession, "area-repair") as work:
        repairs = work.store(label_repairs(stripped.select(F.col("area").alias("label"))), "repairs")
        write_parquet(repairs.where("repaired IS NULL").select(F.col("damaged").alias("area"), "fits"), f"{out}/unrepaired")
        own = repairs.where("repaired IS NOT NULL").select(F.col("damaged").alias("area"), "repaired")
        write_parquet(stripped.join(own, "area", "left").withColumn("area", F.coalesce("repaired", "area"))
                      .select(*facts.columns), f"{out}/facts")
    return facts.sparkSession.read.parquet(f"{out}/facts")
