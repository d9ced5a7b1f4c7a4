"""Shards for documents from a tree of regions, racks and shards with weights.

Each document descends the tree.  At every level each child draws ``-ln(u) / weight``,
where ``u`` comes from a hash of the document id and the child's path, and the least draw
wins; a child therefore gets its share by weight.  A change of weights below one node
leaves every draw elsewhere as it was, so only documents that enter or leave that subtree
move.  Growth by one shard opens a region of its own: rows move into the new shard only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orglink.llm.corpus import partitions, read_corpus, whole_text

# Regions hold racks, racks hold the weights of their shards.  Shards count from 0 in this order.
Tree = tuple[tuple[tuple[float, ...], ...], ...]
SIXTEEN_SHARDS: Tree = (((1.0,) * 4,) * 2,) * 2


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region."""
    return (*tree, ((weight,),))


def _weight(node) -> float:
    return float(sum(_weight(child) for child in node)) if isinstance(node, tuple) else float(node)


def _descend(key: Column, node, path: str, first: int) -> Column:
    """The shard that ``key`` reaches below ``node``, whose shards count from ``first``."""
    if not isinstance(node, tuple):
        return F.lit(first)
    draws = []
    for i, child in enumerate(node):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{i}")), 11) + F.lit(1)) / F.lit(float(1 << 53))
        draw = -F.log(uniform) / F.lit(_weight(child))
        draws.append(F.struct(draw.alias("draw"), _descend(key, child, f"{path}/{i}", first).alias("shard")))
        first += _count(child)
    return F.array_min(F.array(*draws))["shard"]


def _count(node) -> int:
    return sum(_count(child) for child in node) if isinstance(node, tuple) else 1


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key in ``tree``; children of weight 0 are not allowed."""
    return _descend(key, tree, "", 0)


def with_slots(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... in column ``slot``, without one task per shard.

    Each shard's rows are dealt into as many buckets as the session has shuffle partitions;
    a row's slot is its place in the bucket after the rows of the buckets before.
    """
    rows = rows.withColumn("__bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(partitions(rows.sparkSession))))
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(shard, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
        .select(shard, "__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    )
    place = F.row_number().over(Window.partitionBy(shard, "__bucket").orderBy(key)) - 1
    # One row per shard and shuffle partition: a size the session itself sets, so it is broadcast.
    return (
        rows.withColumn("__place", place)
        .join(F.broadcast(offsets), [shard, "__bucket"])
        .withColumn("slot", (F.col("__offset") + F.col("__place")).cast("long"))
        .drop("__bucket", "__place", "__offset")
    )


def shard_documents(docs: DataFrame, tree: Tree = SIXTEEN_SHARDS) -> DataFrame:
    """Put every document into a shard of ``tree``, by its ``doc_id`` alone.

    Returns doc_id, size (UTF-8 bytes and one more), text_crc32, law (``key``), shard, slot
    and grown_shard, the shard after ``with_new_shard``.  A null text counts as empty; rows
    with the same id, or with none, share a shard and get slots of their own.  Other columns
    of ``docs`` are ignored and an empty table gives an empty result.
    """
    key = F.col("doc_id")
    rows = docs.select(
        key,
        (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
        F.crc32(whole_text().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).cast("int").alias("shard"),
        shard_of(key, with_new_shard(tree)).cast("int").alias("grown_shard"),
    )
    return with_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def sharded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the ``documents`` table."""
    return shard_documents(read_corpus(spark, folder, "documents"))
