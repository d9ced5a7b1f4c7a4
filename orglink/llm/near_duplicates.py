"""Near duplicates of documents, found with a forest of sorted MinHash signatures.

1. Each document becomes the set of its runs of five words, and the set a MinHash signature.
   Documents with equal sets are one from here on.
2. Every tree of the forest reads some of the signature's values, in its own order, and sorts all
   sets by them.  The sets with the longest common prefix are neighbours then.
3. Each set meets its next neighbours, as far as they share a least prefix and most of the other
   values.  Where few sets share that prefix, all of them meet.  A region with more is read deeper,
   by the sort itself: the neighbours within reach are those that share the longest prefix.
4. Sets that meet, directly or through others, are a family, and the full sets of each family are
   compared.

A range of the sort is a task, so a large region is spread over many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.corpus import partitions, read_corpus, stored
from orglink.llm.similar_sets import by_document, joined_texts, keyed_texts, named_sets
from orglink.operators.components import connected_components

TREES = 16
TREE_VALUES = 8
VALUES = TREES * TREE_VALUES
# Neighbours share this many first values and, of all values of the tree, so many.  Two sets of
# similarity 0.8 do in two trees of five, hence in none of 16 once in some 3,000 times.
LEAST_PREFIX = 4
LEAST_COMMON = 6
# How many of the following sets each one meets.
REACH = 8

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, VALUES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, VALUES, dtype=np.uint32)[:, None]


def _signature(runs: np.ndarray) -> np.ndarray:
    """The least of each of the ``VALUES`` permutations of a set's runs, cut to 16 bits."""
    low = runs.astype(np.uint32)
    least = np.full(VALUES, np.uint32(0xFFFFFFFF))
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[None, at:at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each set stands in each tree; a task gives every set once."""
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        for _, sets, names in named_sets(batch):
            nodes, signatures = [], []
            for runs, name in zip(sets, names):
                if len(runs) and name not in seen:
                    seen.add(name)
                    nodes.append(name[0])
                    signatures.append(_signature(runs))
            branches = np.array(signatures, dtype=np.uint16).reshape(-1, TREE_VALUES)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.tile(np.arange(TREES, dtype=np.int32), len(nodes))),
                pa.array([b.tobytes() for b in branches], pa.binary()),
                pa.array(np.repeat(np.array(nodes, dtype=np.int64), TREES)),
            ], names=["tree", "branch", "node"])


def _meet_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a set and those after it in a tree's order that are near enough."""
    tree, branch, node = np.empty(0, np.int32), np.empty((0, TREE_VALUES), np.uint16), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last sets of the batch before still have neighbours to meet.
        tree = np.append(tree[-REACH:], batch["tree"].to_numpy())
        added = np.frombuffer(b"".join(batch["branch"].to_pylist()), dtype=np.uint16).reshape(-1, TREE_VALUES)
        branch, node = np.concatenate([branch[-REACH:], added]), np.append(node[-REACH:], batch["node"].to_numpy())
        # One link forward and one back tie a set to its group; further ones would only repeat that.
        ahead, behind = np.zeros(len(node), dtype=bool), np.zeros(len(node), dtype=bool)
        for step in range(1, min(REACH, len(node) - 1) + 1):
            same = branch[step:] == branch[:-step]
            near = same[:, :LEAST_PREFIX].all(axis=1) & (same.sum(axis=1) >= LEAST_COMMON)
            near &= (tree[step:] == tree[:-step]) & (node[step:] != node[:-step])
            near &= ~(ahead[:-step] & behind[step:])
            ahead[:-step] |= near
            behind[step:] |= near
            a, b = node[:-step][near], node[step:][near]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["src", "dst"])


def forest_families(texts: DataFrame) -> DataFrame:
    """Sets (``node``) by ``family``: those that meet in the forest, directly or through others."""
    branches = texts.mapInArrow(_branches, "tree int, branch binary, node long")
    order = ["tree", "branch", "node"]
    met = branches.repartitionByRange(partitions(texts.sparkSession), *order).sortWithinPartitions(*order).mapInArrow(_meet_neighbours, "src long, dst long")
    return connected_components(stored(met.distinct(), "neighbours")).withColumnRenamed("component", "family")


def duplicate_components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Link documents whose sets of five-word runs have ``percent`` of similarity or more.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id that links lead to, itself included) and kept (whether that is its own).
    Letters A to Z count as lower case.  A text of fewer than five words is one run; a text
    without words, or null, has an empty set and no links.  Every row gets the component of its
    own text, also where rows repeat a doc_id.  A missing doc_id counts as the smallest and stays
    null in the result.  Other columns are ignored and an empty table gives an empty result.
    """
    texts = keyed_texts(docs)
    found = by_document(joined_texts(texts, forest_families(texts), percent))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest doc_id, of several any one.

    Rows are told apart by their place, so neither a repeated nor a missing doc_id matters.  Rows
    without words all stay.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("row")).withColumn("key", F.monotonically_increasing_id()), "rows")
    texts = rows.select("key", "row.text")
    joined = joined_texts(texts, forest_families(texts), percent).join(rows.select("key", "row.doc_id"), "key")
    kept = joined.groupBy("lowest").agg(F.min(F.struct("doc_id", "key"))["key"].alias("key")).select("key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def duplicate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates in the ``documents`` table, from a similarity of 0.85."""
    return duplicate_components(read_corpus(spark, folder, "documents"), percent=85)
