"""Totals kept by delivery against a full computation."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidyseries.functions.calendar import month_number
from tidyseries.plans import incremental
from tidyseries.plans.incremental import apply_delivery, incremental_rollups, monthly_totals
from tidyseries.plans.tidy import latest_release_counts
from tidyseries.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_totals_equal_a_full_computation(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    lines, files = (read_table(spark, folder, name) for name in ("crosstab_lines", "export_files"))
    latest = latest_release_counts(lines, files, f"{scratch}/latest")
    want = latest.groupBy("area", "year", "month").agg(F.sum("deaths")).withColumn("month_num", month_number("month"))
    got = incremental_rollups(lines, files, f"{scratch}/out")
    assert got.columns == ["area", "year", "month", "month_num", "total"]
    assert rows(got) == rows(want.select("area", "year", "month", "month_num", "sum(deaths)"))


CELLS = "file_id long, registration_year int, published_at timestamp, sex string, age_group string, area string, year int, month string, deaths long"


def cells(spark, *found):
    """Cells made up for the tests: file, area, year, deaths; later files were published later."""
    return (spark.createDataFrame([(f, 2001, None, "Mujer", "x", a, y, "Mayo", n) for f, a, y, n in found], CELLS)
            .withColumn("published_at", F.timestamp_seconds("file_id")))


def test_deliveries_in_any_order_touch_only_their_years(spark, scratch):
    first = cells(spark, (1, "North", 2001, 5), (1, "North", 2002, 6), (1, "South", 2002, 1))
    second = cells(spark, (2, "North", 2002, 0), (2, "South", 2002, 0), (2, "North", 2003, 4))
    assert apply_delivery(first, f"{scratch}/a", "first")
    kept = spark.read.parquet(f"{scratch}/a/totals/number=1/year=2001").inputFiles()
    assert apply_delivery(second, f"{scratch}/a", "second") and not apply_delivery(first, f"{scratch}/a", "first")
    want = [("North", 2001, "Mayo", 5, 5), ("North", 2003, "Mayo", 5, 4)]
    assert rows(monthly_totals(spark, f"{scratch}/a")) == want
    assert set(kept) <= set(monthly_totals(spark, f"{scratch}/a").inputFiles())
    assert not os.path.exists(f"{scratch}/a/cells/number=2/year=2001")
    for name, delivery in (("second", second), ("first", first), ("first again", first), ("none", first.limit(0))):
        assert apply_delivery(delivery, f"{scratch}/b", name)
    assert rows(monthly_totals(spark, f"{scratch}/b")) == want


def test_a_failed_delivery_changes_nothing(spark, scratch, monkeypatch):
    apply_delivery(cells(spark, (1, "North", 2001, 5)), scratch, "first")
    before = rows(monthly_totals(spark, scratch))
    later = cells(spark, (2, "North", 2001, 9))

    def stop(*_):
        raise RuntimeError("stopped before the log was written")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(incremental, "write_parquet", stop)
        apply_delivery(later, scratch, "second")
    assert rows(monthly_totals(spark, scratch)) == before
    assert apply_delivery(later, scratch, "second")
    assert rows(monthly_totals(spark, scratch)) == [("North", 2001, "Mayo", 5, 9)]


def test_a_delivery_stores_only_what_it_published(spark, scratch):
    apply_delivery(cells(spark, (1, "North", 2001, 5), (1, "South", 2001, 3)), scratch, "first")
    apply_delivery(cells(spark, (2, "North", 2001, 9)), scratch, "second")
    assert [r.area for r in spark.read.parquet(f"{scratch}/cells/number=2").collect()] == ["North"]
    assert rows(monthly_totals(spark, scratch)) == [("North", 2001, "Mayo", 5, 9), ("South", 2001, "Mayo", 5, 3)]


def test_later_exports_carry_on_from_the_stored_totals(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    lines, files = (read_table(spark, folder, name) for name in ("crosstab_lines", "export_files"))
    known = files.join(lines.select("file_id").distinct(), "file_id", "left_semi")
    early = known.where(F.year("published_at") < known.agg(F.median(F.year("published_at"))).first()[0])
    incremental_rollups(lines.join(early, "file_id", "left_semi"), files, f"{scratch}/out")
    kept = spark.read.parquet(f"{scratch}/out/cells").inputFiles()
    got = rows(incremental_rollups(lines, files, f"{scratch}/out"))
    assert kept and set(kept) < set(spark.read.parquet(f"{scratch}/out/cells").inputFiles())
    latest = latest_release_counts(lines, files, f"{scratch}/latest")
    want = latest.groupBy("area", "year", "month").agg(F.sum("deaths").alias("total")).withColumn("month_num", month_number("month"))
    assert got == rows(want.select("area", "year", "month", "month_num", "total"))
