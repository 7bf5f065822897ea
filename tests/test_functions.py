"""Cleaning expressions on the edge cases of the exports."""

from pyspark.sql import functions as F

from tidyseries.functions import (
    is_blank_line,
    month_number,
    parse_count,
    parse_decimal_double,
    parse_truncated_int,
    repair_year_spelling,
    split_csv_record,
    strip_unicode,
    trim_spaces,
)


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def apply(spark, values, fn):
    return [r[0] for r in one_col(spark, values).select(fn("value")).collect()]


def test_strip_unicode(spark):
    assert apply(spark, [None, "\ta\t", " a ", " a b \x1c", "​a"], strip_unicode) == [
        "", "a", "a", "a b", "​a"]


def test_trim_spaces_only(spark):
    assert apply(spark, [" Enero ", "\tEnero", " Enero"], trim_spaces) == ["Enero", "\tEnero", " Enero"]


def test_line_ends_are_not_spaces(spark):
    assert apply(spark, ["a \r", "a \x85", "  "], trim_spaces) == ["a \r", "a \x85", ""]
    assert apply(spark, ["", "  ", "\r", "\x85", " \u2028"], is_blank_line) == [True, True, False, False, False]
    assert apply(spark, ["2011\r", "2011\n", "2011"], parse_truncated_int) == [None, None, 2011]
    assert apply(spark, ["57.0\r", "57.0"], parse_decimal_double) == [None, 57.0]


def test_counts_are_cut_exactly(spark):
    cases = {"9223372036854775808.0": 0, "9223372036854775807.9": 2 ** 63 - 1, "0.99999999999999999999": 0, "-2.9": -2,
             ".5": 0, "12.5e1": 125, "1e30": 0, "+3": 3, "0.9999999999999999999e0": 0, "125e-1": 12, ".00125E4": 12, "-12.5e1": -125,
             "0.0e999": 0, "000001e3": 1000, "1e99999999999": 0, "5e-99": 0, "922337203685477580.79e1": 2 ** 63 - 1, "1.e+2": 100}
    assert apply(spark, list(cases), parse_count) == list(cases.values())
    assert apply(spark, ["2011.99999999999999999", "-0.9", "2147483647.9", "2147483648.0"], parse_truncated_int) == [2011, 0, 2147483647, None]


def test_text_after_a_closing_quote_stays(spark):
    lines = ['"ab"junk,c', '"a,b",c', '"a""b"x"",d', '""', 'a,']
    assert apply(spark, lines, split_csv_record) == [['"ab"junk', "c"], ["a,b", "c"], ['"a""b"x""', "d"], [""], ["a", ""]]


def test_repair_year_spelling(spark):
    damaged = ["5 a�os", "A�o", "M�xico", "A�O"]
    assert apply(spark, damaged, repair_year_spelling) == ["5 años", "Año", "M�xico", "A�O"]


def test_parse_count(spark):
    cases = {
        None: 0, "": 0, " ": 0, " 7 ": 7, "+5": 5, "3.9": 3, "0.9": 0, "-2.7": -2, "1e2": 100,
        "abc": 0, "1,234": 0, "nan": 0, "inf": 0, "1d": 0, "2f": 0, "0x1p3": 0, "1_000": 0,
        "1e30": 0, "3000000000": 3000000000, "12.0": 12, "5e0": 5, "-": 0, "N/D": 0, "'8": 0,
        ".5": 0, "1.": 1, " 7 ": 7, "9223372036854775807": 9223372036854775807,
        "9223372036854775808": 0,
    }
    got = apply(spark, list(cases), parse_count)
    assert dict(zip(cases, got)) == cases


def test_month_number(spark):
    assert apply(spark, ["Enero", "Diciembre", "enero", "Total", None, "No especificado"], month_number) == [
        1, 12, None, None, None, None]


def test_series_number_parsing(spark):
    assert apply(spark, ["2011", "2011.0", "x", "NA", " 5", "-3.9"], parse_truncated_int) == [
        2011, 2011, None, None, None, -3]
    assert apply(spark, ["57.0", "1e1", "", "abc", "nan"], parse_decimal_double) == [57.0, 10.0, None, None, None]


def test_split_csv_record(spark):
    got = apply(spark, ['a,"b,c",,"x""y"', "", ",,", ' a ,"4,234"'], split_csv_record)
    assert got == [["a", "b,c", "", 'x"y'], [""], ["", "", ""], [" a ", "4,234"]]


def test_csv_cell_agrees_with_the_full_split(spark):
    from tidyseries.functions import csv_cell
    lines = ['"Nota: cifras, corte 2021"', 'a,"b,c",d', '"x""y",z', '"ab"junk,c', "solo", "", ",", '"open,b']
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    rows = df.select(split_csv_record("line").alias("all"), csv_cell("line", 0).alias("c0"),
                     csv_cell("line", 1).alias("c1")).collect()
    for r in rows:
        full = list(r["all"]) + ["", ""]
        assert (r["c0"], r["c1"]) == (full[0], full[1])


def test_counts_of_a_record_are_read_as_single_counts_are(spark):
    from tidyseries.functions import parse_count, parse_counts_in

    # Cell texts made up for the test.
    texts = ["", " ", "0", "5", "-4", "+5", "007", "5.0", "2.9", "1e1", " 7 ", " 8", "\x005", "1,234", "abc", "-0",
             "000000000000000012", "0000000000000000012", "9223372036854775807", "9223372036854775808", None]
    rows = spark.createDataFrame([(texts,)], "cells array<string>")
    together = rows.select(parse_counts_in("cells")).first()[0]
    assert together == [r[0] for r in rows.selectExpr("posexplode(cells) AS (i, c)").orderBy("i").select(parse_count("c")).collect()]
