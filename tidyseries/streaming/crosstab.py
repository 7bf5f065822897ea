"""Streaming ingest of crosstab exports whose lines arrive in any order.

A crosstab can only be reshaped as a whole file, and its lines may arrive
over several batches.  The manifests announce how many lines each file has.
Each batch therefore

1. reshapes the files that it completes, by the rules and checks of the batch
   reshape, and writes their rows under ``tidy/batch_id=<n>`` and their ids
   under ``complete/batch_id=<n>``;
2. stages the lines of files that still wait under ``staged/<n>``.

Staged folders are folded into each other like the digits of a binary
counter, without the lines of files that have been reshaped.  After n batches
at most log2(n) folders are left, and no line is written more often than that.

Files that were cut short or never announced stay open.  When all data has
been read, what has arrived of them is reshaped into ``unfinished``, which the
next run replaces.  While more lines can come, a file still missing a line at or
above its last header record waits, as its labels are not known yet.  The closing
run treats all files by the batch rules, with the lines that there are.

Every write overwrites the batch's own folder, so a batch replayed after a
failure gives the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyseries.operators import crosstab as C
from tidyseries.plans.tidy import check_years, checked_layouts
from tidyseries.session import WorkTables, delete_folder, folder_names, path_kind
from tidyseries.sources.sinks import write_parquet
from tidyseries.streaming.common import read_stream, run_available

LINES = "file_id bigint, line_no int, line string"
ROWS = "file_id bigint, sex string, age_group string, area string, year int, month string, deaths bigint"


def staged_batches(batches: int) -> set[int]:
    """The batches whose folders hold all waiting lines once that many batches are done."""
    left = set()
    while batches:
        left.add(batches - 1)
        batches &= batches - 1
    return left


def _stored(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    paths = [path for path in paths if path_kind(spark, path)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _staged(spark: SparkSession, out: str, batches: set[int]) -> DataFrame:
    return _stored(spark, [f"{out}/staged/{n}" for n in sorted(batches)], LINES)


def _completed(spark: SparkSession, out: str) -> DataFrame:
    return _stored(spark, [f"{out}/complete"], "file_id bigint, batch_id long")


def ingested_tidy(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current result: the rows of complete files and what has arrived of the others."""
    out = out_dir.rstrip("/")
    done = _completed(spark, out)
    # Rows count from the moment that their batch lists its files.
    tidy = _stored(spark, [f"{out}/tidy"], f"{ROWS}, batch_id long").join(done, ["file_id", "batch_id"], "left_semi")
    unfinished = _stored(spark, [f"{out}/unfinished"], ROWS).join(done, "file_id", "left_anti")
    return tidy.select(*C.TIDY_COLUMNS).unionByName(unfinished.select(*C.TIDY_COLUMNS))


def streaming_crosstab_ingest(spark: SparkSession, source: str, manifests: DataFrame, checkpoint: str, out_dir: str,
                              max_files_per_trigger: int | None = None, closing: bool = False) -> DataFrame:
    """Ingests arriving crosstab lines into tidy counts; returns the ingested table.

    ``manifests (file_id, line_count)`` announces the length of the files.  No
    line follows once a file is complete; if one does, it is a repetition and
    is left out.  ``closing`` says that no lines will come after this run: what
    has arrived then counts as the whole of every file, and files with fewer
    than four records raise an error that names them.
    """
    out = out_dir.rstrip("/")
    lines = read_stream(spark, source, max_files_per_trigger).select("file_id", "line_no", "line")
    announced = manifests.groupBy("file_id").agg(F.max("line_count").alias("line_count"))
    written: set[int] = set()

    def release(needed: set[int]) -> None:
        """Deletes the staged folders of this run that have been folded into later ones."""
        for n in written - needed:
            delete_folder(spark, f"{out}/staged/{n}")
        written.intersection_update(needed)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = staged_batches(batch_id)
        release(before)
        done = _completed(session, out).where(F.col("batch_id") < batch_id).select("file_id")
        arrived = batch.join(done, "file_id", "left_anti")
        present = arrived.unionByName(_staged(session, out, before).join(done, "file_id", "left_anti"))
        with WorkTables(session, "crosstab-ingest") as work:
            complete = work.store(
                present.join(batch.select("file_id").distinct(), "file_id", "left_semi")
                .groupBy("file_id").agg(F.count_distinct("line_no").alias("present"))
                .join(announced, "file_id").where("present >= line_count").select("file_id"), "complete")
            whole = present.join(complete, "file_id", "left_semi")
            layouts = checked_layouts(whole, work)
            check_years(whole, layouts)
            write_parquet(C.tidy_rows(whole, layouts).select("file_id", *C.TIDY_COLUMNS), f"{out}/tidy/batch_id={batch_id}")
            folded = _staged(session, out, before - staged_batches(batch_id + 1)).join(done, "file_id", "left_anti")
            write_parquet(arrived.unionByName(folded).join(complete, "file_id", "left_anti"), f"{out}/staged/{batch_id}")
            written.add(batch_id)
            write_parquet(complete, f"{out}/complete/batch_id={batch_id}")

    run_available(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))
    needed = staged_batches(max(map(int, folder_names(spark, f"{out}/staged")), default=-1) + 1)
    release(needed)
    _reshape_unfinished(_staged(spark, out, needed).join(_completed(spark, out), "file_id", "left_anti"), out, closing)
    return ingested_tidy(spark, out)


def _settled_layouts(waiting: DataFrame, work: WorkTables) -> DataFrame:
    """Layouts of the files that have every line up to their last header record."""
    layouts = work.store(C.complete_layouts(waiting), "layouts")
    known = (waiting.select("file_id", "line_no").join(layouts.select("file_id", "last_header_line"), "file_id")
             .where("line_no <= last_header_line").groupBy("file_id", "last_header_line")
             .agg(F.count_distinct("line_no").alias("present")).where("present = last_header_line + 1"))
    # Both sides of the later join start from stored tables.
    return work.store(layouts.join(known, "file_id", "left_semi"), "settled")


def _reshape_unfinished(waiting: DataFrame, out: str, closing: bool) -> None:
    with WorkTables(waiting.sparkSession, "crosstab-unfinished") as work:
        layouts = checked_layouts(waiting, work) if closing else _settled_layouts(waiting, work)
        check_years(waiting, layouts)
        write_parquet(C.tidy_rows(waiting, layouts).select("file_id", *C.TIDY_COLUMNS), f"{out}/unfinished")
