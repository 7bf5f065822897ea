"""Reading the delivered tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a delivery consists of.
TABLE_NAMES = ("export_files", "crosstab_lines", "series_lines", "death_facts")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


#: A table of up to so many bytes may lie in few row groups, each of which is read by one task.
SMALL_TABLE = 1 << 30


def dealt_out(table: DataFrame, *keys: str, small: int = SMALL_TABLE) -> DataFrame:
    """Deals the rows of a small table out to all cores by ``keys``; a larger one stays as it is read."""
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return table.repartition(table.sparkSession.sparkContext.defaultParallelism, *keys) if size <= small else table
