"""CSV files on disk as line tables ``(file_id, file_name, line_no, line)``.

Exports arrive as files; the operators work on line tables, so a file of
any size can be numbered and reshaped in parallel.  Spark's text reader
splits large files into blocks and keeps the lines of a block in order.
Lines are numbered per file from the block they come from: each block
counts its lines, a running sum over the file's blocks (a table of one row
per block) gives every block its first line number, and a line's position
in its block completes it.  The tagged lines are checkpointed first, so the
counts and the numbering see the same rows.

By default bytes that are not valid UTF-8 (for example Latin-1 accents)
become U+FFFD, which the label cleaning repairs where it knows how; naming
the ``charset`` of the files decodes them correctly instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyseries.session import checkpointed


def read_line_table(spark: SparkSession, path: str, charset: str | None = None) -> DataFrame:
    """Every physical line of the text files at ``path``, numbered from 0 in file order."""
    value = F.col("value")
    text = (F.decode(value.cast("binary"), charset) if charset else F.make_valid_utf8(value))
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        text.alias("line"))
    tagged = checkpointed(raw)
    blocks = tagged.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_m0",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = tagged.join(offsets, ["file_name", "_block"])
    return numbered.select(
        F.xxhash64("file_name").alias("file_id"), "file_name",
        (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("int").alias("line_no"),
        "line")


def ingest_line_table(spark: SparkSession, path: str, out_path: str, charset: str | None = None) -> DataFrame:
    """Stores the line table of the files at ``path`` as Parquet and returns it."""
    read_line_table(spark, path, charset).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
