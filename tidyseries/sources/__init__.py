"""Readers and writers: the Parquet tables, raw line tables and CSV exports."""

from tidyseries.sources.sinks import (
    export_single_csv,
    read_exported_csv,
    write_parquet,
)
from tidyseries.sources.tables import TABLE_NAMES, read_table

__all__ = [
    "TABLE_NAMES",
    "export_single_csv",
    "read_exported_csv",
    "read_table",
    "write_parquet",
]
