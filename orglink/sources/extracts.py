"""The raw extracts of the linkage workload, one Parquet table each.

``Extracts`` reads them by name from one folder.  Reading is lazy, so Catalyst
prunes every scan to the columns a plan uses and pushes its filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables one folder of extracts holds.
TABLES: tuple[str, ...] = (
    "directory_extract",
    "extract_layouts",
    "roster_extract",
    "facility_affiliations",
    "exempt_orgs",
    "people",
)


class Extracts:
    """Lazy access to the extract tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def directory(self) -> DataFrame:
        return self.table("directory_extract")

    def layouts(self) -> DataFrame:
        return self.table("extract_layouts")

    def roster(self) -> DataFrame:
        return self.table("roster_extract")

    def affiliations(self) -> DataFrame:
        return self.table("facility_affiliations")

    def registry(self) -> DataFrame:
        return self.table("exempt_orgs")

    def people(self) -> DataFrame:
        return self.table("people")
