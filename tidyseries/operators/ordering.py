"""Ordered outputs without funnelling rows through one task.

``with_row_index`` numbers the rows of a DataFrame in its current order.
Rows keep their partitions: each partition contributes a count, a running
sum over the (few) partitions gives every partition its offset, and that
table of one row per partition is the only thing broadcast.  The tagged rows
are checkpointed to the session's checkpoint folder first, so both uses of
them see the same data and lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.session import checkpointed


def with_row_index(df: DataFrame, name: str = "position", start: int = 1) -> DataFrame:
    """Adds a gap-free ``bigint`` index following the DataFrame's partition and row order."""
    tagged = checkpointed(df.withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    # One row per partition: the offset table is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    idx = (F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(start)).cast("bigint")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, idx)
            .drop("_pid", "_mid", "_m0", "_off"))


def sorted_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sorts globally (range partitioning) and numbers the rows 1..n in that order."""
    return with_row_index(df.orderBy(*order), name)


def top_k(df: DataFrame, k: int, order: list[Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` is planned as a distributed top-k (each task keeps
    its best ``k``), so only ``k`` rows per task reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    name: str = "position") -> DataFrame:
    """The first ``k`` rows of every group; Spark applies the limit per task before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def rank_labels(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Numbers the rows of a per-label aggregate (one row per year, month or sex) 1..n.

    Only for tables whose size is bounded by a label set, such as the yearly
    or monthly totals of a report; larger tables use :func:`sorted_positions`.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
