"""CSV exports: fixed names, other files kept or replaced, exact read-back."""

import os

import pytest
from pyspark.sql import functions as F

from tidyseries.sources.sinks import export_single_csv, move_parquet, read_exported_csv
from tidyseries.sources.versions import VersionedWriter, read_latest

TYPES = {"area": "string", "year": "int", "month": "string", "month_num": "int", "total": "bigint"}


def monthly(spark):
    rows = [("B", 2020, "Enero", 1, 5), ("A, sur", 2020, 'Mes "x"', None, 7), (" A ", 2021, "Enero", 1, 3),
            ("", 2019, "Marzo", 3, 1), ("Two\nlines", 2020, "Enero", 1, 2)]
    return spark.createDataFrame(rows, "area string, year int, month string, month_num int, total bigint")


def order():
    return [F.asc("area"), F.asc("year"), F.asc_nulls_first("month_num"), F.asc("month")]


def test_export_keeps_other_files_and_reads_back(spark, scratch):
    other = os.path.join(scratch, "keep.txt")
    with open(other, "w") as fh:
        fh.write("x")
    path = export_single_csv(monthly(spark), scratch, "monthly.csv", order())
    assert sorted(f for f in os.listdir(scratch) if not f.startswith(".")) == ["keep.txt", "monthly.csv"]
    with open(path) as fh:
        assert fh.readline().strip() == "area,year,month,month_num,total"
    back = read_exported_csv(spark, path, TYPES).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == [1, 2, 3, 4, 5]
    assert [tuple(r)[1:] for r in back] == [tuple(r) for r in monthly(spark).orderBy(*order()).collect()]


def test_export_replace_leaves_only_the_file(spark, scratch):
    with open(os.path.join(scratch, "old.csv"), "w") as fh:
        fh.write("old")
    export_single_csv(monthly(spark), scratch, "predictions.csv", order(), replace=True)
    assert os.listdir(scratch) == ["predictions.csv"]


def test_readers_find_the_last_complete_version(spark, scratch):
    table, path = VersionedWriter(f"{scratch}/table"), f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        read_latest(spark, path)
    for n in range(4):
        opened = read_latest(spark, path) if n else None
        table.publish(spark.range(n, n + 1))
        assert [r.id for r in read_latest(spark, path).collect()] == [n]
        assert opened is None or [r.id for r in opened.collect()] == [n - 1]
    assert len(os.listdir(path)) == 2
    # A write that was cut short leaves a folder without a mark.
    os.makedirs(f"{path}/version-0000000009")
    assert [r.id for r in read_latest(spark, path).collect()] == [3]
    VersionedWriter(path).publish(spark.range(7, 8))
    assert [r.id for r in read_latest(spark, path).collect()] == [7] and len(os.listdir(path)) == 4


def test_moved_tables_replace_earlier_ones(spark, scratch):
    for n in range(2):
        spark.range(n, n + 3).write.parquet(f"{scratch}/written{n}")
        move_parquet(spark, f"{scratch}/written{n}", f"{scratch}/table")
        assert sorted(r.id for r in spark.read.parquet(f"{scratch}/table").collect()) == [n, n + 1, n + 2]
