"""The registry of tax-exempt organizations, stacked from its shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orglink.functions.nulls import null_if_token
from orglink.functions.text import zip_block

REGISTRY_MATCH_COLUMNS = ["ein", "shard", "name", "street", "zip", "zip_prefix"]


def registry_match_rows(registry: DataFrame) -> DataFrame:
    """Registry rows usable for fuzzy matching, with their ZIP block.

    Rows need a name, a street and a ZIP after tokens become null.  The same
    organization listed in two shards is kept twice: both count in block
    statistics.  Registry order, used for ties, is (shard, ein).
    """
    rows = registry.select(
        "ein", "shard",
        null_if_token("name").alias("name"),
        null_if_token("street").alias("street"),
        null_if_token("zip").alias("zip"),
    ).where(F.col("name").isNotNull() & F.col("street").isNotNull() & F.col("zip").isNotNull())
    return rows.withColumn("zip_prefix", zip_block("zip")).select(*REGISTRY_MATCH_COLUMNS)


def registry_names(registry: DataFrame) -> DataFrame:
    """The distinct upper-cased registry names, from every row that has a name."""
    return (
        registry.select(F.upper(null_if_token("name")).alias("reg_name"))
        .where(F.col("reg_name").isNotNull())
        .distinct()
    )


def _differs(column: str):
    """True when a group holds two different non-null values of ``column``."""
    return F.coalesce(F.min(column) != F.max(column), F.lit(False))


def registry_duplicate_organizations(registry: DataFrame) -> DataFrame:
    """Organizations listed in more than one shard whose listings disagree.

    Per ``ein`` listed in two or more shards: whether its non-null names,
    streets or ZIP blocks differ between rows (tokens count as null).  Such an
    organization can be matched under two texts or in two blocks, so these are
    the listings to review before blocking.  Returns (ein, shard_count,
    names_differ, streets_differ, zip_blocks_differ).
    """
    rows = registry.select(
        "ein", "shard",
        null_if_token("name").alias("name"),
        null_if_token("street").alias("street"),
        zip_block(null_if_token("zip")).alias("zip_prefix"),
    )
    per_org = rows.groupBy("ein").agg(
        F.count_distinct("shard").alias("shard_count"),
        _differs("name").alias("names_differ"),
        _differs("street").alias("streets_differ"),
        _differs("zip_prefix").alias("zip_blocks_differ"),
    )
    return per_org.where(
        (F.col("shard_count") > 1)
        & (F.col("names_differ") | F.col("streets_differ") | F.col("zip_blocks_differ"))
    )
