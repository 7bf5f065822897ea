"""Tables that are replaced again and again while others read them.

Each version is a Parquet folder of its own under the table's path.  It counts
once Spark has marked it complete, so a reader finds the version before or the
new one, never a part, on file systems and object stores alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyseries.session import delete_folder, folder_names

PREFIX = "version-"


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.removeprefix(PREFIX)) for name in folder_names(spark, path) if name.startswith(PREFIX))


def _folder(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{PREFIX}{number:010d}"


class VersionedWriter:
    """Publishes versions of one table in one run.

    Of its own versions it keeps the last two, for readers that have just opened
    the one before; what earlier runs wrote stays.
    """

    def __init__(self, path: str):
        self.path = path
        self.written: list[str] = []

    def publish(self, df: DataFrame) -> None:
        spark = df.sparkSession
        folder = _folder(self.path, max(_numbers(spark, self.path), default=-1) + 1)
        df.write.parquet(folder)
        self.written.append(folder)
        while len(self.written) > 2:
            delete_folder(spark, self.written.pop(0))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at ``path``."""
    for number in reversed(_numbers(spark, path)):
        if "_SUCCESS" in folder_names(spark, _folder(path, number)):
            return spark.read.parquet(_folder(path, number))
    raise FileNotFoundError(f"no complete version of a table at {path}")
