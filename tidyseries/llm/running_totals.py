"""Running totals over a whole table in a global order, from per-partition totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.session import WorkTables


def running_totals(df: DataFrame, order: list[str], totals: dict[str, str], tables: WorkTables,
                   name: str = "ranges") -> DataFrame:
    """Adds, for each ``{new column: value column}``, the sum of all rows before this one in ``order``.

    Range partitions follow each other in the order, so a row's total is that
    of the partitions before its own plus that of the rows before it there.
    Only the table of partition totals is ordered in one task.  ``order`` may
    hold nulls, which come first, and should end in a unique column, or else
    equal rows take their places in any order.
    """
    ranged = tables.store(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(*[F.sum(value).alias(f"_sum_{new}") for new, value in totals.items()])
    starts = sums.select("_range", *[F.coalesce(F.sum(f"_sum_{new}").over(ranges), F.lit(0)).alias(f"_start_{new}")
                                     for new in totals])
    rows = ranged.withColumns({new: F.coalesce(F.sum(value).over(within), F.lit(0)) for new, value in totals.items()})
    return (rows.join(starts, "_range")
            .withColumns({new: F.col(new) + F.col(f"_start_{new}") for new in totals})
            .drop("_range", *[f"_start_{new}" for new in totals]))
