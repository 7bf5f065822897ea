"""Streaming monthly totals and top areas over tidy counts.

Both jobs are Spark streaming aggregations without a watermark: no row is
ever late, state lives in the checkpoint's state store, and a restart
resumes from the last committed batch.  After every batch the complete
result (bounded by the label sets) is published as a new version of the table,
which :func:`tidyseries.sources.versions.read_latest` reads at any time; a
replayed batch publishes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyseries.operators.ordering import top_k
from tidyseries.operators.rollups import MONTHLY_KEYS, known_months, with_month_number
from tidyseries.sources.versions import VersionedWriter, read_latest
from tidyseries.streaming.common import read_stream, run_available

TOP_K = 15


def streaming_monthly_rollup(spark: SparkSession, source: str, checkpoint: str, out_path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps monthly totals per area up to date; returns the published table."""
    facts = read_stream(spark, source, max_files_per_trigger)
    totals = with_month_number(facts).groupBy(*MONTHLY_KEYS).agg(F.sum("deaths").cast("bigint").alias("total"))

    table = VersionedWriter(out_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch.select("area", F.col("year").cast("int").alias("year"), "month", "month_num", "total"))

    run_available(totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                  .foreachBatch(publish))
    return read_latest(spark, out_path)


def streaming_top_areas(spark: SparkSession, source: str, checkpoint: str, out_path: str,
                        k: int = TOP_K, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps per-area totals in streaming state and publishes the top ``k`` after each batch."""
    facts = read_stream(spark, source, max_files_per_trigger)
    totals = known_months(facts).groupBy("area").agg(F.sum("deaths").cast("bigint").alias("total"))

    table = VersionedWriter(out_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k(batch, k, [F.desc("total"), F.asc("area")])
        table.publish(ranked.select("area", "total", F.col("position").cast("int").alias("position")))

    run_available(totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                  .foreachBatch(publish))
    return read_latest(spark, out_path)
