"""Publication history and repeated deliveries, against recomputing from scratch."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidyseries.operators import crosstab as C
from tidyseries.plans.releases import counts_known_on, new_years_since, repeated_exports
from tidyseries.plans.tidy import covered_cells, current_layouts, latest_release_counts
from tidyseries.session import WorkTables
from tidyseries.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, spark):
    folder = os.path.join(data_root(), request.param)
    return read_table(spark, folder, "crosstab_lines"), read_table(spark, folder, "export_files")


def test_known_counts_equal_those_of_the_files_published_by_then(tables, scratch):
    lines, files = tables
    dates = new_years_since(lines, files)
    found = defaultdict(set)
    for r in counts_known_on(lines, files, dates).collect():
        found[r.known_on].add((r.area, r.year, r.deaths))
    for day in (dates[0], dates[len(dates) // 2], dates[-1]):
        late = files.where(F.col("published_at") >= F.lit(f"{day} 00:00:00").cast("timestamp")).select("file_id")
        latest = latest_release_counts(lines.join(late, "file_id", "left_anti"), files, os.path.join(scratch, str(day)))
        for label in ("sex", "age_group", "area", "month"):
            latest = latest.where(F.col(label) != "Total")
        want = {tuple(r) for r in latest.groupBy("area", "year").agg(F.sum("deaths")).collect()}
        assert found[day] == want
    assert set(found) <= set(dates)


def test_copies_equal_a_comparison_of_all_rows(tables):
    lines, files = tables
    content = defaultdict(Counter)
    for r in C.tidy_rows(lines).collect():
        content[r.file_id][tuple(r[name] for name in C.TIDY_COLUMNS)] += 1
    published = {r.file_id: r.published_at for r in files.collect()}
    groups = defaultdict(list)
    for file_id, rows in content.items():
        groups[frozenset(rows.items())].append((file_id in published, published.get(file_id), file_id))
    want = {(own[2], min(group)[2], len(group), sum(row[5] * n for row, n in content[own[2]].items())) for group in groups.values() for own in group}
    assert {tuple(r) for r in repeated_exports(lines, files).collect()} == want


def test_order_padding_and_spelling_make_no_copy_differ(spark):
    # Two exports made up for the test: the second has other column and line order, titles and number spellings.
    one = [",,North,South", ",,Title", ",,2001,2001", ",,Enero,Enero", "Hombre,1 a 4 años,5,0", "Mujer,1 a 4 años,,7"]
    two = [",, South,North ,", ",,Other", ",,2001,2001", ",,Enero,Enero", "", "Mujer,1 a 4 años,7.0,", "Hombre,1 a 4 años,,+5"]
    three = [*one[:5], "Mujer,1 a 4 años,,8"]
    rows = [(i, n, line) for i, own in enumerate((one, two, three)) for n, line in enumerate(own)]
    files = spark.createDataFrame([(0, None, 2001), (2, None, 2001)], "file_id long, published_at timestamp, registration_year int")
    found = repeated_exports(spark.createDataFrame(rows, "file_id long, line_no int, line string"), files).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 2, 12), (1, 0, 2, 12), (2, 2, 1, 13)]


def test_columns_published_again_for_the_same_records_are_not_compared(spark):
    # Three exports made up for the test: the second repeats a column of the first, the third has fewer records.
    head = [",,Title", ",,2001,2001", ",,Enero,Enero"]
    one = [",,North,South", *head, "Hombre,1 a 4 años,5,6", "Mujer,1 a 4 años,7,8"]
    two = [",,North,East", *head, "Mujer,1 a 4 años,0,2", "Hombre,1 a 4 años,1,3"]
    three = [",,North,East", *head, "Mujer,1 a 4 años,9,9"]
    lines = spark.createDataFrame([(i, n, line) for i, own in enumerate((one, two, three)) for n, line in enumerate(own)],
                                  "file_id long, line_no int, line string")
    files = spark.createDataFrame([(i, 2001) for i in range(3)], "file_id long, registration_year int").withColumn(
        "published_at", F.timestamp_seconds(F.lit(1_000_000_000) + F.col("file_id")))
    with WorkTables(spark, "covered") as work:
        found = {(r.file_id, r.area, r.sex, r.deaths) for r in covered_cells(lines, files, work).collect()}
    with WorkTables(spark, "covered-apart") as work:
        apart = covered_cells(lines, files, work, F.col("file_id")).count()
    assert found == {(0, "South", "Hombre", 6), (0, "South", "Mujer", 8), (1, "North", "Hombre", 1), (1, "North", "Mujer", 0),
                     (1, "East", "Hombre", 3), (1, "East", "Mujer", 2), (2, "North", "Mujer", 9), (2, "East", "Mujer", 9)}
    assert apart == 10


def test_the_check_of_years_reads_only_columns_without_one(spark):
    # An export made up for the test: its second column has a usable year, its last one no month.
    export = [",,North,South,East,West", ",,Title", ",,Total,2001,n/a,Total", ",,Enero,Enero,Enero,", "Hombre,1 a 4 años,5,6,7,8", ",1 a 4 años,1,1,1,1"]
    lines = spark.createDataFrame([(1, n, line) for n, line in enumerate(export)], "file_id long, line_no int, line string")
    found = C.counts_in_bad_years(lines, C.stored_layouts(lines)).select("pos", "area", "year_label", "year", "deaths")
    assert sorted(map(tuple, found.collect())) == [(2, "North", "Total", None, 5), (4, "East", "n/a", None, 7)]


def test_known_counts_follow_records_that_only_some_exports_have(spark):
    # Three exports made up for the test: the second lacks the records of women, the third has those of one age group.
    # Men of 1 to 4 and of 10 to 14 years are always together.
    head = [",,North,Total", ",,Title", ",,2001,2001", ",,Enero,Enero"]
    one = [*head, "Hombre,1 a 4 años,1,1", "Hombre,5 a 9 años,2,2", "Mujer,1 a 4 años,4,4", "Mujer,5 a 9 años,8,8", "Total,1 a 4 años,5,5", "Hombre,10 a 14 años,16,1"]
    two = [*head, "Hombre,1 a 4 años,10,1", "Hombre,10 a 14 años,32,1", "Hombre,5 a 9 años,,2", "Hombre,5 a 9 años,20,2"]
    three = [*head, "Hombre,5 a 9 años,100,1", "Mujer,5 a 9 años,200,1"]
    lines = spark.createDataFrame([(i, n, line) for i, own in enumerate((one, two, three)) for n, line in enumerate(own)],
                                  "file_id long, line_no int, line string")
    files = spark.createDataFrame([(i, 2001, f"{2002 + i}-03-01 00:00:00") for i in range(3)], "file_id long, registration_year int, at string")
    files = files.select("file_id", "registration_year", F.to_timestamp("at").alias("published_at"))
    found = {(r.known_on.year, r.area, r.year, r.deaths) for r in counts_known_on(lines, files, new_years_since(lines, files)).collect()}
    assert found == {(2003, "North", 2001, 31), (2004, "North", 2001, 74), (2005, "North", 2001, 346)}
    with WorkTables(spark, "parts") as work:
        parts = C.record_parts(lines, current_layouts(lines, files, work, F.col("file_id")))
        together = {frozenset(map(tuple, r.records)) for r in parts.where("sex != 'Total'").groupBy("part").agg(
            F.collect_list(F.struct("sex", "age_group")).alias("records")).collect()}
    assert together == {frozenset([("Hombre", "1 a 4 años"), ("Hombre", "10 a 14 años")]), frozenset([("Hombre", "5 a 9 años")]),
                        frozenset([("Mujer", "1 a 4 años")]), frozenset([("Mujer", "5 a 9 años")])}
