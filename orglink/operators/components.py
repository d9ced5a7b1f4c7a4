"""Connected components of an edge table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orglink.sources.storage import shared_dir

# Links that make one more partition worth its files.
PARTITION_LINKS = 10_000


def _renamed(moves: DataFrame, node: str, label: str) -> DataFrame:
    """``moves`` as the side of a join that is looked up; it grows with the graph, so it is merged and never broadcast."""
    return moves.select(F.col("node").alias(node), F.col("label").alias(label)).hint("merge")


def _followed(moves: DataFrame, partitions: int) -> DataFrame:
    """Lead every node on from its label to that one's label, until all are at an end.

    Many nodes may carry one label.  The labels are therefore looked up once each, and the result is
    handed back in a join whose large side adaptive execution can split.
    """
    while True:
        hops = moves.select("label").distinct().join(_renamed(moves, "label", "hop"), "label").where("hop != label").coalesce(partitions).checkpoint()
        if hops.isEmpty():
            return moves
        moves = moves.join(hops.hint("merge"), "label", "left").select("node", F.coalesce("hop", "label").alias("label")).coalesce(partitions).checkpoint()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of ``edges`` with the smallest node of its component.

    Each round moves every node to its smallest neighbour, if that is smaller, and on from there as
    far as that leads.  Nodes that end in one place are one node from then on, and only the links
    between different ones are left for the next round.  At least half of the linked nodes go each
    time, so all rounds together cost little more than the first.  Tables are checkpointed, so the
    lineage stays short.
    """
    shared_dir(edges.sparkSession)
    ends = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    links = pairs.select(*ends("a", "b")).distinct().checkpoint()
    rounds: list[tuple[DataFrame, int]] = []
    while not rounds or not links.isEmpty():
        partitions = 1 + links.count() // PARTITION_LINKS
        nearest = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("label")).groupBy("node").agg(F.min("label").alias("label"))
        moves = _followed(nearest.coalesce(partitions).checkpoint(), partitions)
        rounds.append((moves, partitions))
        links = (
            links.join(_renamed(moves, "a", "to_a"), "a").join(_renamed(moves, "b", "to_b"), "b")
            .where("to_a != to_b").select(*ends("to_a", "to_b")).distinct().coalesce(partitions).checkpoint()
        )
    found, _ = rounds.pop()
    while rounds:
        earlier, partitions = rounds.pop()
        found = earlier.join(_renamed(found, "label", "last"), "label", "left").select(
            "node", F.coalesce("last", "label").alias("label")).coalesce(partitions).checkpoint()
    return found.withColumnRenamed("label", "component")
