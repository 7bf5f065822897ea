"""The crosstab reshape as a validated job, and its fault-tolerant variant.

The reshape plan itself never raises: bad year labels parse to NULL.  The
checks the reshape owes its callers run as explicit actions on the small
per-file layout table before anything is written:

1. every file must have its four header records;
2. no column whose year label is not an integer may emit a count.  The
   expensive second half of this check (reading data records) only runs
   for files that have such a column at all.

Layouts are stored once as a Parquet table under the checkpoint root and
reused by the checks and the reshape.  When suspicious year columns exist,
the rows are written once, next to the output; the check reads only their
years, and the files then move into place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyseries.operators import crosstab as C
from tidyseries.session import WorkTables, delete_folder
from tidyseries.sources.sinks import move_parquet, write_parquet
from tidyseries.sources.tables import dealt_out

MAX_LISTED = 20


class CrosstabError(ValueError):
    """A crosstab export that the reshape cannot turn into tidy counts."""


def _raise_for(found: DataFrame, problem: str, detail: str) -> None:
    """Raises if there are rows ``(file_id, ...)``; names the first files and counts them all."""
    first = found.select("file_id", F.format_string(detail, found.columns[1]).alias("detail")).limit(MAX_LISTED).collect()
    if first:
        files = found.select("file_id").distinct().count()
        more = ", ..." if files > MAX_LISTED else ""
        raise CrosstabError(f"{problem} in {files} crosstab files: "
                            + ", ".join(f"{r['file_id']} ({r['detail']})" for r in first) + more)


def _bad_years(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("year").isNull() & (F.col("deaths") > 0)).select("file_id", "year_label").distinct()


BAD_YEARS = ("non-integer year labels above emitted counts", "year label '%s'")


def crosstab_to_tidy(lines: DataFrame, out_path: str, *, on_bad_year: str = "fail",
                     exclude_labels: tuple[str, ...] = ()) -> DataFrame:
    """Validates, reshapes and writes the tidy counts as Parquet; returns the stored table.

    ``on_bad_year="drop"`` leaves out columns whose year label is not an
    integer instead of failing on their counts.  Records and columns whose
    sex, age group, area or month is one of ``exclude_labels`` are left out.
    """
    if on_bad_year not in ("fail", "drop"):
        raise ValueError(f"on_bad_year must be 'fail' or 'drop', not {on_bad_year!r}")
    with WorkTables(lines.sparkSession, "crosstab-to-tidy") as work:
        complete = checked_layouts(lines, work)
        rows = C.tidy_rows(lines, complete)
        if exclude_labels:
            for label in ("sex", "age_group", "area", "month"):
                rows = rows.where(~F.col(label).isin(*exclude_labels))
        if on_bad_year == "drop":
            rows = rows.where(F.col("year").isNotNull())
        elif _has_bad_year_columns(complete):
            _write_checked(rows, out_path.rstrip("/"))
            return lines.sparkSession.read.parquet(out_path)
        write_parquet(rows.select(*C.TIDY_COLUMNS), out_path)
    return lines.sparkSession.read.parquet(out_path)


def _write_checked(rows: DataFrame, out_path: str) -> None:
    """Writes the rows once; they take the place of earlier output only if every year is sound."""
    spark = rows.sparkSession
    unchecked = f"{out_path}-unchecked-{uuid.uuid4().hex[:12]}"
    try:
        write_parquet(rows.select(*C.TIDY_COLUMNS), unchecked)
        if not spark.read.parquet(unchecked).where(F.col("year").isNull()).isEmpty():
            _raise_for(_bad_years(rows), *BAD_YEARS)
        move_parquet(spark, unchecked, out_path)
    finally:
        delete_folder(spark, unchecked)


def _has_bad_year_columns(complete: DataFrame) -> bool:
    return not C.bad_year_columns(complete).isEmpty()


def checked_layouts(lines: DataFrame, work: WorkTables) -> DataFrame:
    """The stored layouts of all files; raises when a file lacks header records."""
    layouts = work.store(C.file_layouts(lines), "layouts")
    _raise_for(C.short_files(lines, layouts).select("file_id", "records"), "fewer than four records", "%s records")
    return layouts.where(F.col("header_records") == C.HEADER_RECORDS)


def check_years(lines: DataFrame, complete: DataFrame) -> None:
    """Raises when a column with a bad year label has a count; parses only such columns."""
    if _has_bad_year_columns(complete):
        _raise_for(_bad_years(C.counts_in_bad_years(lines, complete)), *BAD_YEARS)


CELL = ("sex", "age_group", "area", "year", "month")


OF_EXPORT = ("registration_year", "published_at", "publication")


def current_layouts(lines: DataFrame, export_files: DataFrame, work: WorkTables, period: Column | None = None) -> DataFrame:
    """The stored layouts of exports with their ``OF_EXPORT`` columns, without the columns that were soon published again.

    ``publication`` numbers the exports of a registration year by time and
    ``file_id``; those without an entry in ``export_files`` come first.  Fails as
    :func:`crosstab_to_tidy` does.

    The last publication of each cell is there for every ``period``, which is
    computed from ``published_at``; without one, only the very last is sure to be.
    A column that a later export of the period publishes again for the same sexes and
    age groups is left out before its cells are read, so that cells do not
    pile up where exports overlap.
    """
    complete = checked_layouts(lines, work)
    check_years(lines, complete)
    in_order = Window.partitionBy("registration_year").orderBy(F.col("published_at").asc_nulls_first(), "file_id")
    files = (complete.select("file_id").join(export_files.select("file_id", "registration_year", "published_at"), "file_id", "left")
             .withColumns({"publication": F.row_number().over(in_order), "_period": F.lit(0) if period is None else period})
             .join(C.record_sets(lines, complete), "file_id"))
    dated = work.store(complete.join(files, "file_id"), "dated-layouts")
    return work.store(C.only_current_columns(dated, "registration_year", "_period"), "current-layouts")


def current_records(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Kept records of exports with the parsed ``counts`` of their columns in :func:`current_layouts`."""
    # Only here are cells taken apart, which one task for a small table would slow down.
    return C.kept_records(C.current_values(C.data_records(dealt_out(lines, "file_id", "line_no"), current, "current", *OF_EXPORT)))


def current_tasks(current: DataFrame) -> int:
    """How many tasks the cells of :func:`current_layouts` are dealt out to."""
    return C.comparing_tasks(current.withColumn("width", F.size("complete")))


def covered_cells(lines: DataFrame, export_files: DataFrame, work: WorkTables, period: Column | None = None) -> DataFrame:
    """What exports say of the cells that they cover: ``(registration_year, cell..., publication, published_at, file_id, deaths)``.

    An export covers a cell (sex, age group, area, year, month) with a blank or
    zero count too.  Cells come from the columns of :func:`current_layouts`, which
    tells what ``publication`` and ``period`` are.

    Whole records are brought together by registration year, sex and age group.
    All exports of a cell then lie in one task, so that cells, which take many
    times the room of their records, are compared where they are taken apart.
    """
    current = current_layouts(lines, export_files, work, period)
    kept = current_records(lines, current).select("file_id", *OF_EXPORT, "sex", "age_group", "counts", *C.LAYOUT_ARRAYS)
    cells = C.record_cells(kept.repartition(current_tasks(current), "registration_year", "sex", "age_group"), *OF_EXPORT)
    return (cells.where(F.col("year").isNotNull()).groupBy("registration_year", *CELL, "publication", "published_at", "file_id")
            .agg(F.sum(F.greatest("deaths", F.lit(0))).alias("deaths")))


def _of_last(value: str) -> Column:
    """The ``bigint`` value of the row with the largest ``publication``, of which there is one.

    The halves of the value follow the number in two integers.  Spark finds the largest
    integers of all cells by hashing, while for structs it would sort them.
    """
    number = F.shiftleft(F.col("publication").cast("bigint"), 32)
    high = F.max(number.bitwiseOR(F.shiftrightunsigned(value, 32)))
    low = F.max(number.bitwiseOR(F.col(value).bitwiseAND(0xFFFFFFFF)))
    return F.shiftleft(high, 32).bitwiseOR(low.bitwiseAND(0xFFFFFFFF))


def latest_release_counts(lines: DataFrame, export_files: DataFrame, out_path: str) -> DataFrame:
    """Tidy counts of overlapping exports in which the latest publication of a cell holds.

    A later zero removes an earlier count.  Ties go to the larger file; files
    without an entry in ``export_files`` count as published first.  Fails as
    :func:`crosstab_to_tidy` does; writes and returns the Parquet table.
    """
    with WorkTables(lines.sparkSession, "latest-release-counts") as work:
        latest = covered_cells(lines, export_files, work).groupBy("registration_year", *CELL).agg(
            _of_last("deaths").alias("deaths"), _of_last("file_id").alias("file_id"))
        write_parquet(latest.where("deaths > 0").select(
            F.col("registration_year").cast("int").alias("registration_year"), *CELL, "deaths", "file_id"), out_path)
    return lines.sparkSession.read.parquet(out_path)


def crosstab_quarantine(lines: DataFrame, out_dir: str) -> DataFrame:
    """Reshapes the good files and sets the bad ones aside with their reason.

    Writes ``out_dir/tidy`` (tidy counts of good files) and
    ``out_dir/quarantine`` (``file_id, reason, detail``); returns the latter.
    """
    out = out_dir.rstrip("/")
    spark = lines.sparkSession
    with WorkTables(spark, "crosstab-quarantine") as work:
        layouts = work.store(C.file_layouts(lines), "layouts")
        short = C.short_files(lines, layouts).select(
            "file_id", F.lit("short_header").alias("reason"), F.col("records").alias("detail"))
        complete = layouts.where(F.col("header_records") == C.HEADER_RECORDS)
        bad_year = (C.counts_without_year(lines, complete).where(F.col("emitted_cells") > 0)
                    .groupBy("file_id").agg(F.count(F.lit(1)).alias("detail"))
                    .select("file_id", F.lit("bad_year").alias("reason"), F.col("detail").cast("bigint")))
        write_parquet(short.unionByName(bad_year), f"{out}/quarantine")
        quarantined = spark.read.parquet(f"{out}/quarantine")
        good = complete.join(quarantined.select("file_id").distinct(), "file_id", "left_anti")
        write_parquet(C.tidy_counts(lines, good), f"{out}/tidy")
    return quarantined
