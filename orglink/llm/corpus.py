"""Reading corpus tables and small expressions that several operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.sources.storage import new_run_dir


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partitions: the number that its user sizes to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def whole_text(column: str = "text") -> Column:
    """A text column in which null is the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    This cuts the lineage: an executor lost later costs only the work since this table.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(column: str, purpose: str) -> Column:
    """A number from 0 to 1 that depends on a column's value alone, for samples that repeat."""
    return F.shiftrightunsigned(F.xxhash64(column, F.lit(purpose)), 11) / F.lit(float(1 << 53))


def fold(column: str, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a value's text falls into."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))
