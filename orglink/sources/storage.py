"""Where jobs keep the tables they write.

Jobs write stage tables under the shared folder the session names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local session without one gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    # spark.checkpoint.dir is fixed once the session starts; a local session
    # without it gets a private folder as its context's checkpoint folder.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orglink-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, uniquely named folder for one run's tables."""
    return os.path.join(shared_dir(spark), "orglink", f"{label}-{uuid.uuid4().hex[:12]}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever file system its path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written at ``path`` (its _SUCCESS marker exists)."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """What is written in here gives back the disk of its shuffles as soon as it is done.

    Spark otherwise keeps the shuffle files of every earlier stage until the driver happens to
    collect its garbage, so a chain of stages holds the disk of all of them at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing it.

    Rows of one partition value are gathered before the write, into as many files as their
    size asks for, rather than into one small file from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_dropped(df.sparkSession):
        writer.parquet(path)


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, as a table in the session's shared folder, and read back.

    Unlike a checkpoint, the table is compressed.
    """
    path = new_run_dir(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StageStore:
    """Parquet tables of named stages under one folder, written once each.

    ``get`` returns the stored table when an earlier (possibly interrupted) run
    completed it, and otherwise builds, writes and rereads it.  Rereading the
    written table cuts the lineage, so a lost executor only recomputes from the
    last completed stage.  A stage never reads its own earlier output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.written: list[str] = []

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def claim(self, settings: dict[str, str]) -> None:
        """Record what this folder's stages are made from; refuse a folder made from something else."""
        path = self.path("run_settings")
        if is_complete(self.spark, path):
            earlier = {r.name: r.value for r in self.spark.read.parquet(path).collect()}
            changed = sorted(k for k in earlier.keys() | settings.keys() if earlier.get(k) != settings.get(k))
            if changed:
                raise ValueError(f"{self.root} holds a run with other settings: {', '.join(changed)}")
        else:
            write_table(self.spark.createDataFrame(list(settings.items()), "name string, value string").coalesce(1), path)

    def get(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        path = self.path(name)
        if not is_complete(self.spark, path):
            write_table(build(), path, partition_by)
            self.written.append(name)
        return self.spark.read.parquet(path)
