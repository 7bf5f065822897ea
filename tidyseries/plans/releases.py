"""Jobs over the publication history of crosstab exports."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.operators import crosstab as C
from tidyseries.plans.tidy import OF_EXPORT, check_years, checked_layouts, current_layouts, current_records, current_tasks
from tidyseries.session import WorkTables, materialize


def _microseconds(day: date) -> int:
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp()) * 1_000_000


def new_years_since(lines: DataFrame, export_files: DataFrame) -> list[date]:
    """Every 1 January after the first publication of a file in ``lines``, up to the first one after the last."""
    year = F.extract(F.lit("YEAR"), F.to_utc_timestamp("published_at", F.current_timezone()))
    first, last = (export_files.join(lines.select("file_id").distinct(), "file_id", "left_semi")
                   .agg(F.min(year), F.max(year)).first())
    return [] if first is None else [date(y, 1, 1) for y in range(first + 1, last + 2)]


def counts_known_on(lines: DataFrame, export_files: DataFrame, dates: list[date]) -> DataFrame:
    """``(known_on, area, year, deaths)``: the deaths of each year that had been published before 00:00 UTC of each date.

    At any date the latest publication of a cell holds, as in
    :func:`~tidyseries.plans.tidy.latest_release_counts`; subtotals are left out.
    Files that ``export_files`` lacks were known from the start.  An area and
    year has no row while nothing is known of it.

    Each publication of a cell changes what was known by the difference to the
    one before it.  Records that exports have only together always change
    together, so they are added up before publications are compared.  The changes
    are summed per area, year and date, so only small sums are carried on to later dates.
    """
    dates = sorted(set(dates))
    cell = ("registration_year", "part", "area", "year", "month")
    history = Window.partitionBy(*cell).orderBy("publication")
    change = F.col("deaths") - F.lag("deaths", 1, 0).over(history)
    passed = F.filter(F.array(*[F.lit(_microseconds(day)) for day in dates]).cast("array<bigint>"),
                      lambda start: start <= F.unix_micros("published_at"))
    passed = F.coalesce(F.size(passed), F.lit(0))
    later = F.slice(F.array(*map(F.lit, dates)).cast("array<date>"), F.col("_passed") + 1, F.lit(max(1, len(dates))))
    with WorkTables(lines.sparkSession, "counts-known-on") as work:
        current = current_layouts(lines, export_files, work, passed)
        parts = work.store(C.record_parts(lines, current), "record-parts")
        tasks = current_tasks(current)
        kept = current_records(lines, current).where((F.col("sex") != C.SUBTOTAL_LABEL) & (F.col("age_group") != C.SUBTOTAL_LABEL))
        cells = (C.part_cells(kept, parts, current, tasks, *OF_EXPORT).where(F.col("year").isNotNull())
                 .where((F.col("area") != C.SUBTOTAL_LABEL) & (F.col("month") != C.SUBTOTAL_LABEL)))
        known_cells = (cells.repartition(tasks, *cell).groupBy(*cell, "publication", "published_at")
                       .agg(F.sum("deaths").alias("deaths")))
        changes = (known_cells.select("area", "year", change.alias("change"), passed.alias("_passed"))
                   .groupBy("area", "year", "_passed").agg(F.sum("change").alias("change")))
        known = (changes.select(F.explode(later).alias("known_on"), "area", "year", "change")
                 .groupBy("known_on", "area", "year").agg(F.sum("change").alias("deaths")))
        return materialize(known.where("deaths > 0"), "counts-known-on")


def repeated_exports(lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """``(file_id, first_file_id, copies, deaths)``: for every export the first one published with the same tidy counts.

    Two exports are copies if the reshape gives the same rows, each as often,
    in any order.  Sums of two 64-bit hashes of the rows tell; they can be added up
    in parts, so an export of any size is compared without being gathered.
    Exports without counts are left out.  Fails as the reshape does.
    """
    def sums(seed: int) -> list:
        own = F.xxhash64(F.lit(seed), *C.TIDY_COLUMNS)
        # The halves are added apart, as their sums fit into 64 bits.
        return [F.sum(F.shiftrightunsigned(own, 32)).alias(f"high{seed}"), F.sum(own.bitwiseAND(0xFFFFFFFF)).alias(f"low{seed}")]

    content = ["rows", *[f"{half}{seed}" for seed in (1, 2) for half in ("high", "low")]]
    with WorkTables(lines.sparkSession, "repeated-exports") as work:
        complete = checked_layouts(lines, work)
        check_years(lines, complete)
        files = work.store(C.tidy_rows(lines, complete).groupBy("file_id").agg(F.count("*").alias("rows"), F.sum("deaths").alias("deaths"), *sums(1), *sums(2)), "files")
        # NULL, for files that export_files lacks, comes before every time.
        first = (files.join(export_files.select("file_id", "published_at"), "file_id", "left").groupBy(*content)
                 .agg(F.min(F.struct("published_at", "file_id"))["file_id"].alias("first_file_id"), F.count("*").alias("copies")))
        return materialize(files.join(first, content).select("file_id", "first_file_id", "copies", "deaths"), "repeated-exports")
