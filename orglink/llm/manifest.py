"""A tamper-evident manifest of a corpus: hash trees with a witness for every row.

Rows are leaves, in order, of one tree for each value of a column, and the trees' roots are the
leaves of a last one.  Every ``ARITY`` neighbouring nodes are hashed to their parent.  A leaf's
witness holds the digests that lead from it to the root: with them anyone can check a single row
without the others.

Trees grow by appending.  A task appends one aligned block of leaves; each node that completes a
run of siblings extends the witnesses of the open subtrees beside it.  What comes out of a block is
its root, and the roots of all blocks are appended in the same way, in further rounds, until every
tree is one node.  A leaf's witness is then its own part, its block's part, and so on up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from orglink.llm.corpus import read_corpus, stored
from orglink.operators.ordering import dense_ids

ARITY = 8
# Levels that a block has, hence up to ARITY ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_digest(values: list[Column]) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and the value, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def runs_to_root(at: int, size: int) -> Iterator[tuple[int, int]]:
    """For each level above leaf ``at`` of ``size``: its place among its siblings, and their number."""
    while size > 1:
        yield at % ARITY, min(ARITY, size - at // ARITY * ARITY)
        at, size = at // ARITY, -(-size // ARITY)


class OpenTree:
    """A tree of ``levels`` levels that grows by one node at a time and keeps every node's witness."""

    def __init__(self, levels: int):
        self.open: list[list[tuple[str, range]]] = [[] for _ in range(levels)]
        self.witnesses: list[list[str]] = []
        self.root: str | None = None

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._place(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _place(self, level: int, digest: str, below: range) -> None:
        if level == len(self.open):
            self.root = digest
            return
        self.open[level].append((digest, below))
        if len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Turn the open run of a level into its parent; the nodes below each sibling learn the others."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            others = "".join(digests[:i] + digests[i + 1:])
            for node in below:
                self.witnesses[node].append(others)
        self._place(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self) -> None:
        """Complete the runs that no further node will join."""
        for level in range(len(self.open)):
            if self.open[level]:
                self._complete(level)


def _append_block(levels: int) -> Callable[[pa.Table], pa.Table]:
    """Append the nodes of one block; adds ``witness``, and ``root`` on its first node."""

    def append(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        tree = OpenTree(min(levels, len(list(runs_to_root(0, nodes["size"][0].as_py())))))
        for digest in nodes["digest"].to_pylist():
            tree.append(digest.hex())
        tree.close()
        witnesses = pa.array([bytes.fromhex("".join(w)) for w in tree.witnesses], pa.binary())
        roots = pa.array([bytes.fromhex(tree.root)] + [None] * (len(nodes) - 1), pa.binary())
        return nodes.append_column("witness", witnesses).append_column("root", roots)

    return append


def _grow(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Build whole trees from ``nodes`` (tree, at, size, digest and more), ``levels`` at a time.

    Returns the nodes with ``witness``, which leads to the root of their tree, and the roots (tree, digest).
    """
    rounds, block = [], ARITY**levels
    while True:
        dealt = nodes.withColumn("block", F.floor(F.col("at") / block))
        schema = StructType([*dealt.schema, StructField("witness", BinaryType()), StructField("root", BinaryType())])
        appended = stored(dealt.groupBy("tree", "block").applyInArrow(_append_block(levels), schema), "witnesses")
        rounds.append(appended.drop("root"))
        nodes = appended.where("root is not null").select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / block).alias("size"), F.col("root").alias("digest"))
        if nodes.where("size > 1").isEmpty():
            break
    above = None
    for part in reversed(rounds):
        if above is not None:
            upper = above.select("tree", F.col("at").alias("block"), F.col("witness").alias("upper"))
            part = part.join(upper, ["tree", "block"]).withColumn("witness", F.concat("witness", "upper")).drop("upper")
        above = part
    return above.drop("block"), nodes.select("tree", "digest")


def with_witnesses(leaves: DataFrame, tree: str, order: list[str], leaf: str = "leaf", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Put rows that carry a digest (``leaf``, hexadecimal) in trees and give each its witness.

    Rows with the same value of ``tree``, null included, form a tree, by ``order``; rows that are
    alike in it come by digest.  Values of ``tree`` are ordered by their bytes, null first.  Adds
    ``at`` and ``size`` (place in the tree and leaves of it), ``tree_at`` and ``trees`` (the same
    for the tree itself), ``witness`` (binary: the siblings' digests up to the root, level by
    level), ``subroot`` and ``root`` (hexadecimal).  A task builds ``levels`` levels at once.  An empty table gives an empty result.
    """
    # The row number parts repeated rows, so that no range of rows is too large to split.
    rows = stored(leaves.select(F.struct(*leaves.columns).alias("row"), F.unhex(leaf).alias("digest")).withColumn(
        "number", F.monotonically_increasing_id()), "leaves")
    keyed = rows.select(F.col(f"row.{tree}").alias("name"), *[F.col(f"row.{c}").alias(f"order{i}") for i, c in enumerate(order)], "digest", "number", "row")
    placed = dense_ids(keyed, ["name", *[f"order{i}" for i in range(len(order))], "digest", "number"], "place")
    trees = placed.groupBy("name").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    nodes = placed.join(trees.withColumnRenamed("name", "named"), F.col("name").eqNullSafe(F.col("named"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "size", "digest", "row")
    below, subroots = _grow(nodes, levels)

    numbered = dense_ids(subroots, ["tree"], "place")
    tops = numbered.select(
        F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("at"), F.lit(numbered.count()).cast("long").alias("size"),
        "digest", F.col("tree").alias("below"))
    tops, root = _grow(tops, levels)
    hexadecimal = lambda c: F.lower(F.hex(c))
    tops = tops.join(root.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("below").alias("tree"), F.col("at").alias("tree_at"), F.col("size").alias("trees"), F.col("witness").alias("upper"),
        hexadecimal("digest").alias("subroot"), hexadecimal("root").alias("root"))
    return below.join(tops, "tree").select(
        "row.*", "at", "size", "tree_at", "trees", F.concat("witness", "upper").alias("witness"), "subroot", "root")


def root_from(leaf: str, witness: str, path: list[tuple[int, int]]) -> str:
    """The root that a leaf and its witness lead to; ``path`` is that of ``runs_to_root``."""
    start = 0
    for place, siblings in path:
        end = start + 64 * (siblings - 1)
        middle = start + 64 * place
        leaf = sha256(f"{witness[start:middle]}{leaf}{witness[middle:end]}".encode()).hexdigest()
        start = end
    return leaf


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = zip(*(batch[c].to_pylist() for c in ("at", "size", "tree_at", "trees")))
        proofs, folded = [], []
        for leaf, witness, (at, size, tree_at, trees) in zip(batch["claimed"].to_pylist(), batch["witness"].to_pylist(), places):
            digests = witness.hex()
            proofs.append(sha256(digests.encode()).hexdigest())
            folded.append(root_from(leaf, digests, [*runs_to_root(at, size), *runs_to_root(tree_at, trees)]))
        kept = [batch[c] for c in ("doc_id", "leaf", "subroot", "root")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                                         names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def verified_documents(docs: DataFrame, seen: Column | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs``, a tree for each language by doc_id, and check texts against it.

    ``seen`` is the text found at the time of checking; without it, the text itself.  Returns one
    row per row of ``docs``: doc_id, leaf, subroot, root, proof_sha256 (digest of the witness in
    hexadecimal), folded_root (what the text seen and the witness lead to) and verified (whether
    that is the root).  Nulls count as values of their own and repeated rows each have a leaf.
    Columns other than ``LEAF_COLUMNS`` are ignored; an empty table gives an empty result.
    """
    values = [F.col(c) for c in LEAF_COLUMNS]
    leaf = leaf_digest(values)
    claimed = leaf if seen is None else F.when(seen.eqNullSafe(F.col("text")), leaf).otherwise(leaf_digest([*values[:-1], seen]))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), claimed.alias("claimed"))
    witnessed = with_witnesses(leaves, "lang", ["doc_id"], levels=levels)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return witnessed.mapInArrow(_fold, schema).withColumn("verified", F.col("folded_root") == F.col("root"))


def lowered_every_third(text: str = "text", key: str = "doc_id") -> Column:
    """The text with A to Z in lower case for about a third of the rows, chosen by their key."""
    chosen = F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 0
    return F.when(chosen, F.translate(text, _UPPER, _LOWER)).otherwise(F.col(text))


def manifest_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the ``documents`` table, checked against texts of which a third lost their capitals."""
    return verified_documents(read_corpus(spark, folder, "documents"), lowered_every_third())
