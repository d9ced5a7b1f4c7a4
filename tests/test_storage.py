"""Stage tables give back the disk of the shuffles that made them."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from orglink.sources.storage import write_table, written_once

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if os.path.basename(name).startswith("shuffle_")}


def test_finished_stages_keep_no_shuffle_files(spark, scratch):
    before, setting = shuffle_files(spark), spark.conf.get(SETTING)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    write_table(counts, os.path.join(scratch, "counts"))
    kept = written_once(counts, "counts")
    for _ in range(50):
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.2)
    assert shuffle_files(spark) <= before
    assert spark.conf.get(SETTING) == setting
    # Both tables, and the DataFrame they were made from, can still be read.
    read = spark.read.parquet(os.path.join(scratch, "counts"))
    for df in (read, kept, counts):
        assert df.agg(F.count("k"), F.sum("count")).first()[:] == (100, 10_000)
