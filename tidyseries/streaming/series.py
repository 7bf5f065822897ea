"""Streaming load of monthly-series lines into typed rows.

Fields are positional, so every data line is typed as soon as it arrives;
the Parquet file sink records committed batches in its own log, which makes
the append exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyseries.operators.series import complete_series
from tidyseries.streaming.common import read_stream, run_available


def streaming_series_load(spark: SparkSession, source: str, checkpoint: str, out_path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends typed complete rows of arriving series lines; returns the loaded table."""
    rows = complete_series(read_stream(spark, source, max_files_per_trigger))
    run_available(rows.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint).option("path", out_path))
    return spark.read.parquet(out_path)
