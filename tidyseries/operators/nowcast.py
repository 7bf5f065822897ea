"""Estimates deaths that are still to be registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.operators.crosstab import SUBTOTAL_LABEL


def late_registration_nowcast(latest: DataFrame) -> DataFrame:
    """``(area, year, registered, expected)``: deaths known of each year, and how many to expect once all are registered.

    ``latest`` are the counts in which the latest publication holds, with
    their ``registration_year``; subtotals, and rows registered in no year or
    before the death, are left out.

    From one year after the death to the next, the deaths known of a year grow by a
    ratio that is measured over all areas and all years old enough to show it.  The
    years that an occurrence year still has ahead of it, compared with the first one
    of the table, give its factor.  Growth is taken from one small sum per year and delay.
    """
    delay = F.col("registration_year") - F.col("year")
    rows = latest.where(delay >= 0)
    for label in ("sex", "age_group", "area", "month"):
        rows = rows.where(F.col(label) != SUBTOTAL_LABEL)
    sums = rows.groupBy("area", "year", delay.alias("delay")).agg(F.sum("deaths").alias("deaths"))
    first, last = sums.agg(F.min("year"), F.max(F.col("year") + F.col("delay"))).first()
    registered = sums.groupBy("area", "year").agg(F.sum("deaths").alias("registered"))
    if first is None or first == last:
        return registered.withColumn("expected", F.col("registered").cast("double"))

    # Deaths of a year count in every step from one delay to the next that the year has behind it.
    begins, ends = F.greatest(F.col("delay") - 1, F.lit(0)), F.lit(last - 1) - F.col("year")
    steps = (sums.groupBy("year", "delay").agg(F.sum("deaths").alias("deaths")).where(begins <= ends)
             .select("delay", "deaths", F.explode(F.sequence(begins, ends)).alias("step")))
    before = F.sum(F.when(F.col("delay") <= F.col("step"), F.col("deaths")))
    growth = steps.groupBy("step").agg((F.sum("deaths") / before).alias("growth"))
    ahead = Window.orderBy(F.desc("step"))
    factors = (latest.sparkSession.range(last - first).select(F.col("id").cast("int").alias("step")).join(growth, "step", "left")
               .select((F.lit(last) - F.col("step")).alias("year"),
                       F.product(F.coalesce("growth", F.lit(1.0))).over(ahead).alias("factor")))
    return (registered.join(F.broadcast(factors), "year", "left")
            .select("area", "year", "registered", (F.col("registered") * F.coalesce("factor", F.lit(1.0))).alias("expected")))
