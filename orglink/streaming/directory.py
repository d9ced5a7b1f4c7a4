"""Directory lines arriving as a stream: panel, registry tags, per-person rollup.

Lines may arrive in any order and long after their year; none is dropped for
lateness.  A line repeated with the same (file_year, line_no), even in a later
micro-batch, is kept once: the de-duplication state lives in the query's
checkpoint, so a stopped and restarted query neither loses nor repeats lines.
Layouts and the registry are static tables joined to each micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orglink.plans import panel as P
from orglink.plans.registry import registry_names
from orglink.plans.tagging import flag_membership

TAG_COLUMNS = ["year", "line_no", "npi", "org_name", "hosp_name", "nonprofit_hosp", "nonprofit_pgp"]
ROLLUP_COLUMNS = ["npi", "nonprofit_hosp", "nonprofit_pgp", "lines", "last_loaded_at"]


def read_line_stream(spark: SparkSession, source: str, schema: StructType,
                     files_per_batch: int | None = None) -> DataFrame:
    """Directory line files landing in ``source`` (Parquet), oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def kept_stream_lines(lines: DataFrame, layouts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Arriving lines that fit their year's header, each (file_year, line_no) once."""
    extra = extra or []
    columns = ["file_year", "line_no", "n_fields", *sorted({c for cs in P.FIELD_PRIORITIES.values() for c in cs}),
               *extra]
    # One row per yearly file: a proven size bound.
    widths = F.broadcast(P.layout_widths(layouts))
    fitting = lines.select(*columns).join(widths, "file_year").where(F.col("n_fields") <= F.col("width"))
    return fitting.dropDuplicates(["file_year", "line_no"]).drop("width", "n_fields")


def panel_stream(lines: DataFrame, layouts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The harmonized panel of arriving lines (no affiliation backfill)."""
    kept = kept_stream_lines(lines, layouts, extra)
    available = layouts.where(
        F.col("file_name") == F.concat(F.lit("directory_"), F.col("file_year").cast("string"), F.lit(".csv"))
    ).select("file_year", "column_name")
    return P.harmonize(kept, available, keep=extra or [])


def tagged_stream(lines: DataFrame, layouts: DataFrame, registry: DataFrame,
                  extra: list[str] | None = None) -> DataFrame:
    """Arriving panel rows with the two exact registry-name flags."""
    panel = panel_stream(lines, layouts, extra)
    names = registry_names(registry)
    out = flag_membership(panel, F.upper("hosp_name"), names, "nonprofit_hosp")
    out = flag_membership(out, F.upper("org_name"), names, "nonprofit_pgp")
    return out.select(*TAG_COLUMNS, *(extra or []))


def person_rollup(tagged: DataFrame) -> DataFrame:
    """Running per-person maxima of the flags, line counts and latest load time."""
    return tagged.where(F.col("npi").isNotNull()).groupBy("npi").agg(
        F.max("nonprofit_hosp").alias("nonprofit_hosp"),
        F.max("nonprofit_pgp").alias("nonprofit_pgp"),
        F.count(F.lit(1)).alias("lines"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def start_panel_sink(panel: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append panel rows to a Parquet table partitioned by year.

    The file sink commits each micro-batch to its log exactly once, so readers
    of ``table`` never see a batch twice, even after a restart.
    """
    writer = (panel.writeStream.format("parquet").outputMode("append").partitionBy("year")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start(table)


def start_tag_sink(tagged: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append tagged rows to a Parquet table partitioned by year."""
    return start_panel_sink(tagged, table, checkpoint, once)


def start_rollup_sink(rollup: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Publish the people whom each micro-batch changes; ``read_rollup`` gives the running rollup.

    The aggregation state lives in the checkpoint.  Every micro-batch has its own folder in
    ``table``, so a batch replayed after a restart replaces itself instead of counting twice, and
    readers always find the earlier batches.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    writer = (rollup.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The latest state of every person in a published rollup.

    Flags, line counts and load times only ever grow, so the latest state is each column's maximum.
    """
    return spark.read.parquet(table).groupBy("npi").agg(*[F.max(c).alias(c) for c in ROLLUP_COLUMNS if c != "npi"])
