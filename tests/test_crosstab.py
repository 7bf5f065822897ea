"""The reshape on a small dirty crosstab, its variants, and numbering independent of layout."""

import os

import pytest
from pyspark.sql import functions as F

from tidyseries.operators import crosstab as C
from tidyseries.operators import reports as R
from tidyseries.operators import rollups as M
from tidyseries.plans.tidy import CrosstabError, crosstab_to_tidy

DAMAGED = "a�os"  # how "años" reads after Latin-1 bytes were decoded as UTF-8

GOLDEN = [
    ",,Jalisco,Jalisco,Jalisco, Sonora ,Sonora,,Sonora,Total",
    ",,skip,skip,skip,skip,skip,skip,skip,skip",
    ",,2020,2020,2021,2020,2021,2021,2021,2021",
    ",,Enero,Febrero,Enero, Enero ,Enero,Marzo,No especificado,Enero",
    f"Hombre,20-24 {DAMAGED},3,2.9,4,1e1,5,99,1,9",
    "Mujer,20-24 años,1,,2, ,1,99,0,3",
    ",,,,,,,,,",
    'Hombre,25-29 años,2,-4,abc,"1,234",0.9,99,2,',
    ",30-34 años,7,7,7,7,7,7,7,7",
    "Mujer,,7,7,7,7,7,7,7,7",
    " Mujer ,Menores de 1 año,0,1",
]

EXPECTED = {
    ("Hombre", "20-24 años", "Jalisco", 2020, "Enero", 3),
    ("Hombre", "20-24 años", "Jalisco", 2020, "Febrero", 2),
    ("Hombre", "20-24 años", "Jalisco", 2021, "Enero", 4),
    ("Hombre", "20-24 años", "Sonora", 2020, "Enero", 10),
    ("Hombre", "20-24 años", "Sonora", 2021, "Enero", 5),
    ("Hombre", "20-24 años", "Sonora", 2021, "No especificado", 1),
    ("Hombre", "20-24 años", "Total", 2021, "Enero", 9),
    ("Mujer", "20-24 años", "Jalisco", 2020, "Enero", 1),
    ("Mujer", "20-24 años", "Jalisco", 2021, "Enero", 2),
    ("Mujer", "20-24 años", "Sonora", 2021, "Enero", 1),
    ("Mujer", "20-24 años", "Total", 2021, "Enero", 3),
    ("Hombre", "25-29 años", "Jalisco", 2020, "Enero", 2),
    ("Hombre", "25-29 años", "Sonora", 2021, "No especificado", 2),
    ("Mujer", "Menores de 1 año", "Jalisco", 2020, "Febrero", 1),
}


def lines_df(spark, texts, file_id=1, partitions=1):
    rows = [(file_id, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string").repartition(partitions)


def tidy_set(df):
    return {tuple(r) for r in df.collect()}


def test_golden_crosstab(spark):
    out = C.tidy_counts(lines_df(spark, GOLDEN))
    assert tidy_set(out) == EXPECTED
    assert sum(r[5] for r in EXPECTED) == 46


def test_golden_rollups_and_reports(spark):
    tidy = C.tidy_counts(lines_df(spark, GOLDEN))
    monthly = {tuple(r) for r in M.monthly_by_area(tidy).collect()}
    assert monthly == {
        ("Jalisco", 2020, "Enero", 1, 6), ("Jalisco", 2020, "Febrero", 2, 3),
        ("Jalisco", 2021, "Enero", 1, 6), ("Sonora", 2020, "Enero", 1, 10),
        ("Sonora", 2021, "No especificado", None, 3), ("Sonora", 2021, "Enero", 1, 6),
        ("Total", 2021, "Enero", 1, 12),
    }
    assert M.monthly_by_area_segment(tidy).count() == 12
    assert [tuple(r) for r in R.top_areas(tidy).orderBy("position").collect()] == [
        ("Sonora", 16, 1), ("Jalisco", 15, 2), ("Total", 12, 3)]
    assert {tuple(r) for r in R.yearly_trend(tidy).collect()} == {(2020, 19), (2021, 24)}
    assert {tuple(r) for r in R.seasonality(tidy).collect()} == {(1, 40), (2, 3)}
    assert [tuple(r) for r in R.segment_totals(tidy).orderBy("position").collect()] == [
        ("Hombre", 35, 1), ("Mujer", 8, 2)]


def test_golden_across_many_partitions_and_files(spark):
    two = lines_df(spark, GOLDEN, 1).unionByName(lines_df(spark, GOLDEN, 2)).repartition(7)
    out = C.tidy_counts(two)
    assert out.count() == 2 * len(EXPECTED)
    assert out.agg(F.sum("deaths")).first()[0] == 92


def test_blank_line_between_header_records_changes_nothing(spark):
    texts = GOLDEN[:2] + ["", "   "] + GOLDEN[2:]
    assert tidy_set(C.tidy_counts(lines_df(spark, texts))) == EXPECTED


def test_extra_cells_beyond_the_width_are_ignored(spark):
    texts = GOLDEN[:4] + [GOLDEN[4] + ",5,6"] + GOLDEN[5:]
    assert tidy_set(C.tidy_counts(lines_df(spark, texts))) == EXPECTED


def test_repeated_record_is_emitted_twice(spark):
    texts = GOLDEN[:5] + [GOLDEN[4]] + GOLDEN[5:]
    out = C.tidy_counts(lines_df(spark, texts))
    assert out.count() == len(EXPECTED) + 7
    assert out.agg(F.sum("deaths")).first()[0] == 46 + 34


def test_total_year_label_above_positive_count_fails(spark, scratch):
    texts = list(GOLDEN)
    texts[2] = ",,2020,2020,2021,2020,2021,2021,2021,Total"
    with pytest.raises(CrosstabError, match="year label"):
        crosstab_to_tidy(lines_df(spark, texts), f"{scratch}/tidy")


def test_total_year_label_above_zeros_is_harmless(spark, scratch):
    texts = [t + ",0" if i >= 4 else t for i, t in enumerate(GOLDEN)]
    texts[0] += ",Jalisco"
    texts[2] += ",Total"
    texts[3] += ",Enero"
    out = crosstab_to_tidy(lines_df(spark, texts), f"{scratch}/tidy")
    assert tidy_set(out) == EXPECTED
    bad = C.year_label_validation(lines_df(spark, texts)).collect()
    assert [(r["year_label"], r["emitted_cells"]) for r in bad] == [("Total", 0)]


def test_file_with_fewer_than_four_records_fails(spark, scratch):
    good = lines_df(spark, GOLDEN, 1)
    short = lines_df(spark, GOLDEN[:3], 2)
    with pytest.raises(CrosstabError, match="fewer than four"):
        crosstab_to_tidy(good.unionByName(short), f"{scratch}/tidy")


def test_quarantine_sets_bad_files_aside(spark, scratch):
    from tidyseries.plans.tidy import crosstab_quarantine
    bad_year = list(GOLDEN)
    bad_year[2] = ",,2020,2020,2021,2020,2021,2021,2021,Total"
    lines = (lines_df(spark, GOLDEN, 1).unionByName(lines_df(spark, GOLDEN[:2], 2))
             .unionByName(lines_df(spark, bad_year, 3)))
    q = {tuple(r) for r in crosstab_quarantine(lines, scratch).collect()}
    assert q == {(2, "short_header", 2), (3, "bad_year", 1)}
    assert tidy_set(spark.read.parquet(f"{scratch}/tidy")) == EXPECTED


def test_years_too_large_for_a_number_are_set_aside(spark, scratch):
    from tidyseries.plans.tidy import crosstab_quarantine
    too_large = list(GOLDEN)
    too_large[2] = too_large[2].replace("2021", "99999999999", 1)
    lines = lines_df(spark, GOLDEN, 1).unionByName(lines_df(spark, too_large, 2))
    assert {tuple(r) for r in crosstab_quarantine(lines, scratch).collect()} == {(2, "bad_year", 1)}
    assert tidy_set(spark.read.parquet(f"{scratch}/tidy")) == EXPECTED


def test_record_numbers_do_not_count_missing_lines(spark):
    lines = lines_df(spark, ["a", "", "b", "c", "d", "e", " ", "f"]).where("line_no NOT IN (3, 4)")
    for block_lines in (2, 3, 100):
        got = C.row_ordinal(lines, block_lines).orderBy("line_no").collect()
        assert [r["record_idx"] for r in got] == [0, None, 1, 2, None, 3]


def test_a_harmless_year_label_moves_the_rows_into_place(spark, scratch):
    harmless = [line + "," + ("Total" if n in (0, 2, 3) else "") for n, line in enumerate(GOLDEN)]
    harmful = [line + "," + ("Total" if n in (0, 2, 3) else "5") for n, line in enumerate(GOLDEN)]
    out = f"{scratch}/tidy"
    crosstab_to_tidy(lines_df(spark, GOLDEN[:5]), out)
    assert tidy_set(crosstab_to_tidy(lines_df(spark, harmless), out)) == EXPECTED
    many = spark.range(25).crossJoin(lines_df(spark, harmful).drop("file_id")).withColumnRenamed("id", "file_id")
    with pytest.raises(CrosstabError, match="in 25 crosstab files: .*year label 'Total'.*, [.]{3}$"):
        crosstab_to_tidy(many, out)
    # The failed run leaves the earlier table as it was, and nothing beside it.
    assert tidy_set(spark.read.parquet(out)) == EXPECTED
    assert os.listdir(scratch) == ["tidy"]


def test_record_numbering_does_not_depend_on_layout(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/crosstab_lines.parquet")
    a = C.row_ordinal(lines)
    b = C.row_ordinal(lines.repartition(13), block_lines=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_record_numbering_counts_records_only(spark):
    texts = ["a", "", "b", "  ", "c"]
    got = sorted(tuple(r) for r in C.row_ordinal(lines_df(spark, texts, partitions=3), block_lines=2).collect())
    assert got == [(1, 0, 0), (1, 1, None), (1, 2, 1), (1, 3, None), (1, 4, 2)]


def test_diagnostics_add_up_to_the_reshape(spark):
    lines = lines_df(spark, GOLDEN)
    q = C.crosstab_quality_report(lines).first()
    assert (q["kept_columns"], q["dropped_columns"]) == (7, 1)
    assert (q["data_records"], q["kept_records"]) == (7, 4)
    assert (q["emitted_rows"], q["emitted_deaths"]) == (14, 46)
    insp = C.crosstab_inspection(lines).first()
    assert (insp["records"], insp["width"], insp["min_cells"], insp["header_ok"]) == (11, 10, 4, True)


def test_subtotal_check_lists_mismatches(spark):
    assert C.crosstab_subtotal_check(lines_df(spark, GOLDEN)).count() == 0
    texts = list(GOLDEN)
    texts[4] = texts[4][:-1] + "10"  # publish 10 where the areas add up to 4 + 5
    mism = [tuple(r) for r in C.crosstab_subtotal_check(lines_df(spark, texts)).collect()]
    assert mism == [(1, 4, 9, "Hombre", "20-24 años", "2021", "Enero", 10, 9)]


def test_quality_report_of_odd_files(spark):
    """Lines made up for the test: late headers, repeated and unnumbered lines, files without data or headers."""
    head = [",,A,", ",,t,t", ",,2020,2020", ",,Enero,Mayo"]
    found = [(1, i, text) for i, text in enumerate(["", " "] * 5 + head + ["Mujer,x,5,1", "", "Hombre,x,n/a,2"])]
    found += [(2, i, text) for i, text in enumerate(head + ["Mujer,x,3,1", "Mujer,x,3,1", ",x,9,9"])] + [(2, 5, "Mujer,x,3,1")]
    found += [(3, i, text) for i, text in enumerate(head)] + [(4, i, text) for i, text in enumerate(head[:3])] + [(5, 0, "")]
    found += [(6, None, head[0])] + [(6, i, text) for i, text in enumerate(head[1:] + ["Mujer,x,7,1", None])] + [(None, 0, "x")]
    lines = spark.createDataFrame(found, "file_id bigint, line_no int, line string").repartition(5, "file_id", "line_no")
    got = {tuple(r) for r in C.crosstab_quality_report(lines).collect()}
    assert got == {(1, 1, 1, 2, 2, 1, 1, 5), (2, 1, 1, 4, 3, 0, 3, 9), (3, 1, 1, 0, 0, 0, 0, 0), (6, 1, 1, 1, 1, 0, 1, 7)}
    assert C.crosstab_quality_report(lines.limit(0)).isEmpty()
    whole, limited = C.file_layouts(lines), C.file_layouts(lines, C.last_header_line_no(lines))
    assert sorted(whole.collect(), key=str) == sorted(limited.collect(), key=str)
