"""Chat formatting of logged conversations, each kept once at its full length.

A log often holds a conversation several times: after every turn, from its start.  A rolling
hash over the turns tells which logged conversations are the start of a longer one; these are
left out by an anti-join, and the rest are rendered.  Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orglink.llm.corpus import read_corpus
from orglink.operators.ordering import dense_ids

# Rows summed or rendered together; a longer conversation goes in parts, so no task holds all of it.
PART_TURNS = 1000
_LOW = (1 << 32) - 1
_LANES = 4


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and hash everything up to each of them.

    Takes conv_id, turn, role and text (no row twice); returns conv_id, at (from 1), size
    (turns in the conversation), role, text and ``prefix``, the hash of turns 1 to ``at``.
    The hash is a sum of the turns' hashes with their places, in four lanes modulo 2**32.
    """
    keys = turns.select("conv_id", "turn", "role", F.xxhash64("text").alias("t1"), F.xxhash64("text", F.lit(1)).alias("t2"), "text")
    numbered = dense_ids(keys, ["conv_id", "turn", "role", "text"], "row")
    ends = numbered.groupBy("conv_id").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    placed = numbered.join(ends, "conv_id").select(
        "conv_id", "role", "text", "t1", "t2",
        (F.col("row") - F.col("first") + 1).alias("at"), (F.col("last") - F.col("first") + 1).alias("size"),
    )
    a, b = F.xxhash64("at", "role", "t1"), F.xxhash64("t2", "role", "at")
    lanes = [a.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(a, 32), b.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(b, 32)]
    hashed = placed.select(
        "conv_id", "at", "size", "role", "text", F.floor((F.col("at") - 1) / PART_TURNS).alias("part"),
        *[lane.alias(f"h{i}") for i, lane in enumerate(lanes)],
    )
    # Sums within a part, after the sums of the conversation's earlier parts.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = hashed.groupBy("conv_id", "part").agg(*[F.sum(f"h{i}").alias(f"s{i}") for i in range(_LANES)])
    before = totals.select("conv_id", "part", *[F.coalesce(F.sum(f"s{i}").over(earlier), F.lit(0)).alias(f"b{i}") for i in range(_LANES)])
    so_far = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(f"h{i}").over(so_far).alias(f"c{i}") for i in range(_LANES)]
    prefix = [F.lpad(F.hex((F.col(f"b{i}") + F.col(f"c{i}")).bitwiseAND(F.lit(_LOW))), 8, "0") for i in range(_LANES)]
    return (
        hashed.select("conv_id", "part", "at", "size", "role", "text", *sums)
        .join(before, ["conv_id", "part"])
        .select("conv_id", "at", "size", "role", "text", F.concat(*prefix).alias("prefix"))
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Ids of the conversations that start no longer one; of equal ones the lowest id."""
    whole = prefixes.where("at = size").groupBy("size", "prefix").agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.where("at < size").select(F.col("at").alias("size"), "prefix").distinct()
    return whole.join(inner, ["size", "prefix"], "left_anti").select("conv_id")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between role markers; markers that the text itself holds are broken up."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), plain, F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every conversation that is not the start of a longer logged one.

    Returns conv_id, part, n_turns and text.  A conversation is one row, or one for every
    ``PART_TURNS`` turns if it is longer.  Turns are ordered by ``turn`` (null first), then role
    and text; a repeated row counts once.  A null text is an empty turn, a null role is written
    ``unknown``, and turns without a conv_id form one conversation with a null id.  Other columns
    are ignored and an empty table gives an empty result.
    """
    # The lowest possible id stands for none, so that joins keep such turns.
    none = F.lit(-(1 << 63))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), none).alias("conv_id"), "turn", "role", "text").distinct()
    prefixes = turn_prefixes(rows)
    kept = prefixes.join(maximal_conversations(prefixes), "conv_id", "left_semi")
    turn = F.struct("at", render_turn(F.col("role"), F.col("text")).alias("text"))
    parts = kept.groupBy("conv_id", F.floor((F.col("at") - 1) / PART_TURNS).cast("int").alias("part")).agg(
        F.count(F.lit(1)).alias("n_turns"), F.array_sort(F.collect_list(turn)).alias("turns")
    )
    return parts.select(
        F.when(F.col("conv_id") > none, F.col("conv_id")).alias("conv_id"), "part", "n_turns",
        F.array_join(F.col("turns.text"), "").alias("text"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``conversations`` table as chat texts."""
    return format_conversations(read_corpus(spark, folder, "conversations"))
