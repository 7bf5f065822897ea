"""The physical plans keep the properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from tidyseries.operators import crosstab as C
from tidyseries.operators import reports as R
from tidyseries.operators import rollups as M
from tidyseries.plans.roundtrip import crosstab_roundtrip


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lines(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/crosstab_lines.parquet")


def facts(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/death_facts.parquet")


def test_reshape_runs_without_python(spark, data_dir):
    p = plan(C.tidy_counts(lines(spark, data_dir)))
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas", p)


def test_text_is_not_shuffled_for_small_layouts(spark, data_dir):
    text = lines(spark, data_dir)
    layouts = C.stored_layouts(text)
    for result in (C.tidy_counts(text, layouts), C.unpivot_cells(text), C.attach_headers(text), C.drop_blank_keys(text), C.crosstab_records(text)):
        assert not re.search(r"(?<!Broadcast)Exchange", plan(result))


def test_header_records_are_limited_before_the_shuffle(spark, data_dir):
    p = plan(C.file_layouts(lines(spark, data_dir)))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_a_large_file_meets_its_layout_in_many_tasks(spark):
    head = [",,A,A", ",,t,t", ",,2020,2020", ",,Enero,Mayo"]
    one_file = spark.createDataFrame([(7, i, text) for i, text in enumerate(head + ["Mujer,Total,1,0"] * 396)],
                                     "file_id bigint, line_no int, line string")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        records = C.data_records(one_file, block_lines=10)
        sizes = records.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in sizes) == 396
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 200


def test_repartitioned_text_is_shuffled_once_for_the_quality_report(spark):
    head = [",,A,A", ",,t,t", ",,2020,2020", ",,Enero,Mayo"]
    one_file = spark.createDataFrame([(7, i, text) for i, text in enumerate(head + ["Mujer,Total,1,0"] * 20)],
                                     "file_id bigint, line_no int, line string").repartition(4, "file_id", "line_no")
    below = r"REPARTITION_BY_NUM[^\n]*\n(?:[^\n]*Project[^\n]*\n)?[^\n]*Filter[^\n]*line_no#\d+ "
    assert re.search(below + "<= 3", plan(C.file_layouts(one_file, C.last_header_line_no(one_file))))
    assert re.search(below + "> 3", plan(C.crosstab_quality_report(one_file)))


def test_the_round_trip_lays_facts_out_once(spark, data_dir):
    given = facts(spark, data_dir).limit(500)
    assert not set(crosstab_roundtrip(given).inputFiles()) & set(given.inputFiles())


def test_the_round_trip_of_odd_facts(spark):
    """Facts made up for the test: repeated, without a label or count, below zero, with labels that need quotes."""
    found = [("Mujer", "x", "A", 2020, "Mayo", 3)] * 2 + [(" Mujer", "x", 'B "1", C', 2020, " Mayo", 4), ("Mujer", "x", 'B "1", C', 2020, "Mayo", 1)]
    found += [(None, "x", "A", 2020, "Mayo", 9), ("Mujer", None, "A", 2020, "Mayo", 9), ("Mujer", "x", None, 2020, "Mayo", 9),
              ("Mujer", "x", "A", 2020, None, 9), ("Mujer", "x", " ", 2020, "Mayo", 9), ("Hombre", "x", "A", 2020, "Mayo", -2),
              ("Hombre", "x", "A", 2021, "Mayo", None)]
    odd = spark.createDataFrame(found, "sex string, age_group string, area string, year int, month string, deaths long")
    assert sorted(map(tuple, crosstab_roundtrip(odd).collect())) == [
        ("Mujer", "x", "A", 2020, "Mayo", 6), ("Mujer", "x", 'B "1", C', 2020, "Mayo", 5)]
    assert crosstab_roundtrip(odd.limit(0)).isEmpty()


def test_top_areas_is_a_distributed_top_k_over_a_pruned_scan(spark, data_dir):
    p = plan(R.top_areas(facts(spark, data_dir)))
    assert "TakeOrderedAndProject" in p
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert {f.split(":")[0] for f in schema.split(",")} == {"area", "month", "deaths"}


def test_rollups_aggregate_partially_before_the_shuffle(spark, data_dir):
    p = plan(M.monthly_by_area(facts(spark, data_dir)))
    assert "partial_sum" in p


def test_the_code_that_takes_cells_apart_is_short_enough_to_be_compiled(spark, capsys):
    lines = spark.createDataFrame([(1, n, ",,a,b") for n in range(5)], "file_id long, line_no int, line string")
    layouts = C.stored_layouts(lines)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        C.tidy_rows(lines, layouts).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM never compiles a method of more than 8000 bytes.
    assert sizes and max(sizes) < 8000
