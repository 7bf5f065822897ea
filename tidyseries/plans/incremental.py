"""Monthly totals that follow the deliveries of crosstab exports.

``out_dir`` holds what is known, by delivery:

* ``cells``: what each delivery published, zeros included, and by how much it changed the totals;
* ``totals``: the monthly totals per area, by delivery and year;
* ``log``: the deliveries that were applied, and the years that each covers.

For each year the totals of the last delivery in the log hold.  A delivery
writes the totals of the years that it covers, and enters the log last, in a
single file.  So the files of other years stay as they are, and a delivery that
fails or is stopped leaves the totals unchanged.

Cells are written once and never again.  The totals follow from those before and
from the changes, so that a delivery does not read what it does not touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyseries.functions.calendar import month_number
from tidyseries.plans.tidy import CELL, covered_cells
from tidyseries.session import WorkTables, path_kind
from tidyseries.sources.sinks import write_parquet

CELLS = ("registration_year int, sex string, age_group string, area string, year int, month string, published_at timestamp, "
         "file_id bigint, deaths bigint, change bigint, run string, number int")
TOTALS = "area string, month string, month_num int, total bigint, number int, year int"
LOG = "delivery string, year int, number int"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_kind(spark, path) else spark.createDataFrame([], schema)


def _last_numbers(log: DataFrame) -> dict[int, int]:
    """For each year the last delivery that covers it."""
    return {r.year: r.number for r in log.where("year IS NOT NULL").groupBy("year").agg(F.max("number").alias("number")).collect()}


def _totals(spark: SparkSession, out: str, last: dict[int, int]) -> DataFrame:
    """The totals of the years in ``last``, each as the delivery with that number left it."""
    if not last:
        return spark.createDataFrame([], TOTALS)
    years: dict[int, list[int]] = {}
    for year, number in last.items():
        years.setdefault(number, []).append(year)
    holds = F.lit(False)
    for number, of_number in years.items():
        holds |= (F.col("number") == number) & F.col("year").isin(of_number)
    folders = [f"{out}/totals/number={number}" for number in sorted(years)]
    return spark.read.schema(TOTALS).option("basePath", f"{out}/totals").parquet(*folders).where(holds)


def monthly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored totals ``(area, year, month, month_num, total)`` after the last delivery."""
    out = out_dir.rstrip("/")
    return _totals(spark, out, _last_numbers(_stored(spark, f"{out}/log", LOG))).select("area", "year", "month", "month_num", "total")


def _one_of(column: str, values: list) -> Column:
    return F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() & F.lit(None in values))


def _store_cells(cells: DataFrame, out: str, applied: DataFrame, last: int, work: WorkTables) -> DataFrame:
    """Stores the numbered ``cells`` of new deliveries; returns the changes ``(number, area, year, month, change)`` of the totals.

    Deliveries may come in any order: one changes a cell if it holds a later
    publication than all deliveries before it.
    """
    spark = cells.sparkSession
    if last:
        cells = work.store(cells, "cells")
        registered = [r[0] for r in cells.select("registration_year").distinct().collect()]
        before = (_stored(spark, f"{out}/cells", CELLS).where(_one_of("registration_year", registered))
                  .join(F.broadcast(applied.where("year IS NOT NULL").select("number").distinct()), "number", "left_semi"))
        cells = cells.unionByName(before.select(*cells.columns))
    history = Window.partitionBy("registration_year", *CELL).orderBy("number", "published_at", "file_id")

    def known(until: int) -> Column:
        latest = F.max(F.struct("published_at", "file_id", "deaths")).over(history.rowsBetween(Window.unboundedPreceding, until))
        return F.coalesce(latest["deaths"], F.lit(0))

    # A run that was stopped may have left cells of deliveries that never entered the log.
    run = uuid.uuid4().hex
    # In this order Spark can skip the cells of other registration years when it reads them again.
    (cells.withColumns({"change": known(0) - known(-1), "run": F.lit(run)}).where(F.col("number") > last)
     .sortWithinPartitions("number", "registration_year")
     .write.partitionBy("number").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{out}/cells"))
    return work.store(_stored(spark, f"{out}/cells", CELLS).where((F.col("number") > last) & (F.col("run") == run))
                      .groupBy("number", "area", "year", "month").agg(F.sum("change").alias("change")), "changes")


def _apply(cells: DataFrame, out: str, deliveries: list[str]) -> None:
    """Applies new deliveries one after the other; ``cells`` name theirs in ``delivery``."""
    spark = cells.sparkSession
    applied = _stored(spark, f"{out}/log", LOG)
    last = applied.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    current = _last_numbers(applied)
    number = (F.array_position(F.array(*map(F.lit, deliveries)), F.col("delivery")) + last).cast("int")
    with WorkTables(spark, "deliveries") as work:
        changes = _store_cells(cells.select("registration_year", *CELL, "published_at", "file_id", "deaths", number.alias("number")),
                               out, applied, last, work)
        covered: dict[int, list[int]] = {}
        for r in changes.select("number", "year").distinct().collect():
            covered.setdefault(r.number, []).append(r.year)
        for n, delivery in enumerate(deliveries, last + 1):
            years = covered.get(n, [])
            before = _totals(spark, out, {year: current[year] for year in years if year in current})
            totals = (changes.where(F.col("number") == n).select("area", "year", "month", F.col("change").alias("total"))
                      .unionByName(before.select("area", "year", "month", "total"))
                      .groupBy("area", "year", "month").agg(F.sum("total").alias("total")).where("total > 0")
                      .withColumn("month_num", month_number("month")).select("area", "month", "month_num", "total", "year"))
            # Rebalancing writes few files per year.
            totals.hint("rebalance", "year").write.partitionBy("year").mode("overwrite").parquet(f"{out}/totals/number={n}")
            # A delivery without cells is logged too.
            entry = spark.createDataFrame([(delivery, year) for year in years or [None]], "delivery string, year int")
            write_parquet(entry.coalesce(1), f"{out}/log/number={n}")
            current.update(dict.fromkeys(years, n))


def apply_delivery(cells: DataFrame, out_dir: str, delivery: str) -> bool:
    """Brings the totals up to date with one delivery; False if it had been applied before.

    ``cells`` are those that its exports cover, see
    :func:`~tidyseries.plans.tidy.covered_cells`.  Deliveries may come in any
    order, as the latest publication of a cell holds; one runs at a time.
    """
    out = out_dir.rstrip("/")
    if not _stored(cells.sparkSession, f"{out}/log", LOG).where(F.col("delivery") == delivery).isEmpty():
        return False
    _apply(cells.withColumn("delivery", F.lit(delivery)), out, [delivery])
    return True


def incremental_rollups(lines: DataFrame, export_files: DataFrame, out_dir: str) -> DataFrame:
    """Applies exports as they were delivered: those that ``export_files`` lacks, then one delivery per year (UTC) of publication.

    Returns the stored totals.  Deliveries that ``out_dir`` has seen are left
    out, so a stopped run can be repeated.
    """
    spark, out = lines.sparkSession, out_dir.rstrip("/")
    delivery_of = F.coalesce(F.extract(F.lit("YEAR"), F.to_utc_timestamp("published_at", F.current_timezone())), F.lit(0))
    applied = {r.delivery for r in _stored(spark, f"{out}/log", LOG).select("delivery").distinct().collect()}
    with WorkTables(spark, "delivered") as work:
        files = work.store(lines.select("file_id").distinct().join(export_files.select("file_id", "published_at"), "file_id", "left")
                           .select("file_id", delivery_of.alias("delivery")), "files")
        new = [d for d in sorted(r.delivery for r in files.select("delivery").distinct().collect()) if str(d) not in applied]
        if new:
            if applied:
                lines = lines.join(files.where(F.col("delivery").isin(new)), "file_id", "left_semi")
            cells = covered_cells(lines, export_files, work, delivery_of)
            _apply(cells.withColumn("delivery", delivery_of.cast("string")), out, [str(d) for d in new])
    return monthly_totals(spark, out)
