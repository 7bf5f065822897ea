"""Checks of delivered files against what their sender announced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_check(manifests: DataFrame, export_files: DataFrame, *line_tables: DataFrame) -> DataFrame:
    """Per announced or delivered file: lines announced, received and missing, and its status.

    ``status`` is ``absent`` (no line came), ``unannounced``, ``partial`` or
    ``complete``.  Only file and line numbers are read, and lines are counted
    per number, so that a large file is spread over many tasks.
    """
    lines = reduce(DataFrame.unionByName, [t.select("file_id", "line_no") for t in line_tables])
    numbers = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    announced = manifests.select("file_id", "line_count")
    counted = numbers.join(announced, "file_id", "left").groupBy("file_id").agg(
        F.sum("_copies").alias("received"),
        F.count_if((F.col("line_no") >= 0) & (F.col("line_no") < F.col("line_count"))).alias("_present"))
    files = export_files.select("file_id").union(manifests.select("file_id")).union(counted.select("file_id")).distinct()
    received = F.coalesce("received", F.lit(0))
    missing = F.col("line_count") - F.coalesce("_present", F.lit(0))
    status = (F.when(received == 0, "absent").when(F.col("line_count").isNull(), "unannounced")
              .when(missing > 0, "partial").otherwise("complete"))
    return (files.join(announced, "file_id", "left").join(counted, "file_id", "left")
            .select("file_id", "line_count", received.alias("received"), missing.cast("bigint").alias("missing"),
                    status.alias("status")))
