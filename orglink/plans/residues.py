"""Residues: the full roster rows behind keys that found no directory link."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orglink.operators.ordering import first_per_group
from orglink.plans.channels import CHANNELS, Channel

RESIDUE_COLUMNS: list[str] = ["channel", "line_no", "id", "npi", "year", "code7", "expl7", "code3",
                              "expl3", "company1", "address1", "zip", "expl5"]


def normalized_roster(roster: DataFrame) -> DataFrame:
    """The roster with its three keys in normalized form."""
    by_key = {ch.key: ch.normalizer for ch in CHANNELS}
    return roster.select(*[by_key[c](c).alias(c) if c in by_key else F.col(c) for c in roster.columns])


def channel_residue(roster: DataFrame, unmatched: DataFrame, ch: Channel) -> DataFrame:
    """Roster rows (null person ids included) whose normalized key is an unlinked key.

    Keys are normalized on both sides, and null equals null, so rows without a
    key join the residue whenever the unlinked list holds null.
    """
    keys = unmatched.select(ch.normalizer(ch.key).alias("__k")).distinct()
    rows = normalized_roster(roster)
    hit = rows.join(keys, rows[ch.key].eqNullSafe(keys["__k"]), "left_semi")
    return hit.select(F.lit(ch.name).alias("channel"), *RESIDUE_COLUMNS[1:])


def extract_channel_residues(roster: DataFrame, unmatched: dict[str, DataFrame]) -> DataFrame:
    """One row per (channel, roster line) in that channel's residue."""
    parts = [channel_residue(roster, unmatched[ch.name], ch) for ch in CHANNELS]
    return reduce(DataFrame.unionByName, parts)


def combine_residues(residues: DataFrame) -> DataFrame:
    """The first row per (id, npi, company1, address1), channels in preset order.

    Nulls count as equal, and the year is not part of the key.
    """
    rank = F.create_map(*[x for i, ch in enumerate(CHANNELS) for x in (F.lit(ch.name), F.lit(i))])
    ranked = residues.withColumn("__rank", rank[F.col("channel")])
    return first_per_group(ranked, ["id", "npi", "company1", "address1"], ["__rank", "line_no"]).drop("__rank")
