"""Order-dependent operators: first row per key, winners, dense ids.

Row order is always an explicit column (or columns) of the input, never the
physical order of a partition, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orglink.sources.storage import written_once

_RANK = "__rank"


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first whole row of each group of ``keys`` (nulls group together).

    Spark plans the ``row_number() = 1`` filter as a window group limit, which
    keeps only one candidate per group in each task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dense_ids(df: DataFrame, order: Sequence[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by ``order`` (unique per row) without a one-task sort.

    Rows are range-partitioned and sorted on ``order``; each row's position in
    its partition comes from ``monotonically_increasing_id``.  The result is
    written so that partition assignment is fixed, then partition sizes
    (one row per partition) are turned into offsets and added.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = written_once(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright(F.col("__mid"), 33)
    ranged = ranged.withColumn("__part", part).withColumn(
        "__local", F.col("__mid") - F.shiftleft(F.col("__part"), 33)
    )
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__part", "__offset")
    # One row per partition: a proven bound, so broadcasting it is safe.
    return ranged.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.col("__offset") + F.col("__local") + 1).cast("bigint").alias(id_col)
    )


def first_appearance_ids(
    df: DataFrame, group: Sequence[str], name: str, order: Sequence[str], id_col: str
) -> DataFrame:
    """Number the distinct ``name`` values within each ``group`` by first appearance.

    The id of a name is one plus the number of names of its group whose first
    row, by ``order``, comes earlier.  Returns one row per (group, name).
    """
    firsts = df.groupBy(*group, name).agg(F.min(F.struct(*order)).alias("__first"))
    firsts = firsts.select(*group, name, *[F.col(f"__first.{c}").alias(f"__o{i}") for i, c in enumerate(order)])
    keys = [*group, *[f"__o{i}" for i in range(len(order))]]
    numbered = dense_ids(firsts, keys, "__global")
    # Turn global positions into per-group ids: subtract each group's offset.
    base = numbered.groupBy(*group).agg(F.min("__global").alias("__base"))
    return numbered.join(base, list(group)).select(
        *group, name, (F.col("__global") - F.col("__base") + 1).cast("bigint").alias(id_col)
    )
