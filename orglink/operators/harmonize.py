"""Header harmonization: pick, per file, the first present header of each field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def priority_table(spark: SparkSession, priorities: dict[str, list[str]]) -> DataFrame:
    """(field, column_name, rank) rows for the header priority lists."""
    rows = [
        (field, column, rank)
        for field, columns in priorities.items()
        for rank, column in enumerate(columns)
    ]
    return spark.createDataFrame(rows, "field string, column_name string, rank int")


def choose_sources(available: DataFrame, file_key: str, priorities: dict[str, list[str]]) -> DataFrame:
    """One row per file: for each field, the name of the column it takes.

    ``available`` lists (file_key, column_name) for the columns present in each
    file.  A field takes the first column of its priority list that the file
    has, even where that column's values are null.
    """
    prio = priority_table(available.sparkSession, priorities)
    chosen = (
        available.join(F.broadcast(prio), "column_name")
        .groupBy(file_key, "field")
        .agg(F.min_by("column_name", "rank").alias("src"))
    )
    return chosen.groupBy(file_key).agg(*[
        F.max(F.when(F.col("field") == field, F.col("src"))).alias(f"{field}__src")
        for field in priorities
    ])


def pick(field: str, candidates: list[str]) -> Column:
    """The value of whichever candidate column the row's ``<field>__src`` names."""
    src = F.col(f"{field}__src")
    expr = None
    for column in candidates:
        expr = (F.when(src == column, F.col(column)) if expr is None
                else expr.when(src == column, F.col(column)))
    return expr
