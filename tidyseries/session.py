"""Session and working-folder helpers.

Jobs that write outputs or cut lineage use the shared folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the running
session; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set for local sessions when missing)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidyseries-checkpoints-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidyseries/{name}-{uuid.uuid4().hex[:12]}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder`` or ``file``, as the file system says that Spark takes the path from; None if nothing has that name."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(target):
        return None
    return "folder" if store.getFileStatus(target).isDirectory() else "file"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if there is no such folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(target)] if store.exists(target) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller wrote in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table under the checkpoint root and returns it read back.

    Cuts lineage so later actions reuse the stored rows, and survives the
    loss of executors; row order is not kept.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class WorkTables:
    """Intermediate Parquet tables of one run, deleted when the ``with`` block ends.

    Cuts lineage like :func:`materialize`; a result that outlives the block is
    stored with :func:`materialize` before the block ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_dir(spark, name)
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` as the table ``name`` of this run and returns it read back."""
        self.paths[name] = f"{self.folder}/{name}"
        df.write.parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def drop(self, name: str) -> None:
        """Deletes one table of this run that nothing will read any more."""
        delete_folder(self.spark, self.paths.pop(name))

    def __enter__(self) -> "WorkTables":
        return self

    def __exit__(self, *_) -> None:
        delete_folder(self.spark, self.folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that keeps partitions and row order, computing ``df`` only once."""
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tidyseries") -> SparkSession:
    """A local session with the settings the jobs are tuned for (tests and timing runs)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.driver.memory", "16g")
            .getOrCreate())
