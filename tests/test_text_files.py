"""CSV files on disk: line numbering across splits, and the reshape from Latin-1 and UTF-8 files."""

import os

from pyspark.sql import functions as F

from tidyseries.operators import crosstab as C
from tidyseries.sources.text_files import read_line_table

from tests.test_crosstab import EXPECTED, GOLDEN


def write_file(folder, name, text, encoding):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def test_lines_are_numbered_in_file_order_across_splits(spark, scratch):
    body = "\n".join(f"line {i:05d}" for i in range(3000)) + "\n"
    write_file(scratch, "big.csv", body, "utf-8")
    write_file(scratch, "small.csv", "a\n\nb\n", "utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = read_line_table(spark, scratch)
        big = table.where(F.col("file_name").endswith("big.csv"))
        assert table.rdd.getNumPartitions() > 1
        bad = big.where(F.col("line") != F.format_string("line %05d", F.col("line_no"))).count()
        assert big.count() == 3000 and bad == 0
        small = sorted(tuple(r) for r in table.where(F.col("file_name").endswith("small.csv"))
                       .select("line_no", "line").collect())
        assert small == [(0, "a"), (1, ""), (2, "b")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reshape_from_latin1_and_utf8_files(spark, scratch):
    text = "\n".join(GOLDEN).replace("a�os", "años") + "\n"
    write_file(scratch, "latin1.csv", text, "latin-1")
    write_file(scratch, "utf8.csv", text, "utf-8")
    table = read_line_table(spark, scratch)
    damaged = table.where(F.col("file_name").endswith("latin1.csv") & F.col("line").contains("�")).count()
    assert damaged > 0
    for name in ("latin1.csv", "utf8.csv"):
        one = table.where(F.col("file_name").endswith(name)).select("file_id", "line_no", "line")
        assert {tuple(r) for r in C.tidy_counts(one).collect()} == EXPECTED


def test_declared_charset_decodes_latin1(spark, scratch):
    text = "\n".join(GOLDEN).replace("a�os", "años") + "\n"
    write_file(scratch, "latin1.csv", text, "latin-1")
    table = read_line_table(spark, scratch, charset="ISO-8859-1")
    assert table.where(F.col("line").contains("�")).count() == 0
    assert {tuple(r) for r in C.tidy_counts(table.select("file_id", "line_no", "line")).collect()} == EXPECTED
