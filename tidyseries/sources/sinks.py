"""Writers: Parquet tables and single, fixed-name CSV exports.

A CSV export is one headed file with a fixed name, written by one task
after a global sort.  It is meant for small results such as monthly
rollups and scored test rows, whose size is bounded by the label sets
rather than by the raw data; large tables go to Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> str:
    """Writes ``df`` as a Parquet table at ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def move_parquet(spark: SparkSession, written: str, path: str) -> None:
    """Moves a table that this run wrote to ``path``, replacing earlier output there.

    A new table appears in one step.  Earlier output is emptied first, as Spark
    does when it overwrites a table.
    """
    fs, source = _fs(spark, written)
    _, target = _fs(spark, path)
    if not fs.exists(target):
        if not fs.rename(source, target):
            raise RuntimeError(f"could not move {written} to {path}")
        return
    spark.read.parquet(written).limit(0).write.mode("overwrite").parquet(path)
    for part in [entry.getPath() for entry in fs.listStatus(source)]:
        if part.getName().startswith("part-") and not fs.rename(part, target):
            raise RuntimeError(f"could not move {part.getName()} to {path}")


def export_single_csv(df: DataFrame, out_dir: str, file_name: str, order: list[Column],
                      replace: bool = False) -> str:
    """Exports ``df`` sorted by ``order`` as ``out_dir/file_name``: a header line, then one line per row.

    Fields holding a comma, a double quote or a line break are quoted with
    inner quotes doubled; NULL is an empty field; labels keep their spaces.
    With ``replace`` Spark overwrites the folder so only the new file
    remains; otherwise the file is staged in a folder of its own and moved
    in, and other files in ``out_dir`` stay.  Raises if no part file appears.
    """
    spark = df.sparkSession
    out_dir = out_dir.rstrip("/")
    target = out_dir if replace else f"{out_dir}/_export-{uuid.uuid4().hex[:12]}"
    (df.repartition(1).sortWithinPartitions(*order).write
       .mode("overwrite" if replace else "errorifexists")
       .option("header", "true").option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(target))
    fs, target_path = _fs(spark, target)
    parts = [s.getPath() for s in fs.listStatus(target_path) if s.getPath().getName().startswith("part-")]
    if not parts:
        raise RuntimeError(f"no CSV part file was written under {target}")
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{file_name}")
    # An earlier export of that name is replaced in one step, so that readers always find one.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(parts[0], final, how)
    if fs.getUri().getScheme() == "file":
        # The local file system keeps a hidden checksum next to each file that Spark writes.
        fs.getRawFileSystem().delete(fs.getChecksumFile(final), False)
    if replace:
        # What is left are the markers and checksums of this write.
        for s in fs.listStatus(target_path):
            if s.getPath().getName() != file_name:
                fs.delete(s.getPath(), True)
    else:
        fs.delete(target_path, True)
    return f"{out_dir}/{file_name}"


def read_exported_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Reads an exported CSV file back: ``line_no`` numbers its rows from 1 in file order.

    An empty unquoted field is NULL; a quoted empty field is an empty string.
    """
    from tidyseries.operators.ordering import with_row_index

    # Only fields without quotes take the null value, which no field holds.
    text = (spark.read.option("nullValue", "\u0000").schema(", ".join(f"`{name}` string" for name in types))
            .option("header", "true").option("multiLine", "true").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return with_row_index(text, "line_no").select(
        "line_no", *[F.col(name).try_cast(t).alias(name) for name, t in types.items()])
