"""Column expressions shared by every job.

All helpers return :class:`pyspark.sql.Column` objects built from Spark's
built-in functions, so they stay inside the JVM and whole-stage code
generation; none of them is a Python UDF.
"""

from tidyseries.functions.calendar import MONTH_NAMES, month_number
from tidyseries.functions.csv import csv_cell, csv_field, split_csv_record
from tidyseries.functions.numbers import (
    is_decimal_number,
    parse_count,
    parse_counts_in,
    parse_decimal_double,
    parse_truncated_int,
)
from tidyseries.functions.text import (
    is_blank_line,
    repair_year_spelling,
    strip_unicode,
    trim_spaces,
)

__all__ = [
    "MONTH_NAMES",
    "csv_cell",
    "csv_field",
    "is_blank_line",
    "is_decimal_number",
    "month_number",
    "parse_count",
    "parse_counts_in",
    "parse_decimal_double",
    "parse_truncated_int",
    "repair_year_spelling",
    "split_csv_record",
    "strip_unicode",
    "trim_spaces",
]
