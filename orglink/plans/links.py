"""Linking roster keys to directory entities by the people they share.

Per year, roster rows and directory panel rows that list the same person form
pairs.  Each (year, roster key, directory entity) gets one vote per pair (not
per distinct person).  A key links to the entity with the most votes in a
single year, if that count exceeds one; ties go to the earliest year, then to
the entity that appears first in the directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orglink.functions.text import entity_key, is_blank
from orglink.operators.components import connected_components
from orglink.operators.ordering import first_appearance_ids, first_per_group
from orglink.operators.voting import first_non_null, pick_winners, shared_member_pairs, vote_counts
from orglink.plans.channels import CHANNELS, Channel
from orglink.plans.panel import PANEL_ORDER

_PANEL_ORDER_IN_YEAR = ["line_no", "aff_line_no", "hosp_name"]


def directory_entity_ids(panel: DataFrame) -> DataFrame:
    """(channel, entity_name, entity_id): normalized names numbered by first appearance.

    Uses panel rows with a person id, all years.  'hospital' numbers hospital
    names and 'group' organization names; a null name is numbered as ''.
    """
    rows = panel.where(F.col("npi").isNotNull())
    order = [F.col(c).alias(f"o_{c}") for c in PANEL_ORDER]
    names = rows.select(
        F.explode(F.array(
            F.struct(F.lit("hospital").alias("channel"), entity_key("hosp_name").alias("entity_name")),
            F.struct(F.lit("group").alias("channel"), entity_key("org_name").alias("entity_name")),
        )).alias("e"),
        *order,
    ).select("e.channel", "e.entity_name", *[f"o_{c}" for c in PANEL_ORDER])
    return first_appearance_ids(
        names, ["channel"], "entity_name", [f"o_{c}" for c in PANEL_ORDER], "entity_id"
    ).select("channel", "entity_name", "entity_id")


def _roster_side(roster: DataFrame, ch: Channel) -> DataFrame:
    rows = roster.where(F.col("npi").isNotNull() & F.col(ch.key).isNotNull())
    rows = first_per_group(rows, ["year", ch.key, "npi", "address1"], ["line_no"])
    return rows.select("year", "npi", F.col(ch.key).alias("key"), "address1",
                       F.col("line_no").alias("r_line"))


def listed_people(panel: DataFrame, ch: Channel) -> DataFrame:
    """The people whom each directory entity of the channel lists, per year and without repeats."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ch.panel_required])
    rows = panel.where(cond).withColumn("entity_name", entity_key(ch.entity_field))
    rows = first_per_group(rows, ["year", "entity_name", *ch.panel_dedupe], _PANEL_ORDER_IN_YEAR)
    carried = sorted({src for _, src in ch.carry if src != "address1"})
    return rows.select(
        "year", "npi", "entity_name", *carried,
        *[F.col(c).alias(f"p_{c}") for c in _PANEL_ORDER_IN_YEAR],
    )


def channel_pairs(roster: DataFrame, listed: DataFrame, ch: Channel) -> DataFrame:
    """Pairs of a roster row and a row of ``listed_people`` that name the same person in the same year."""
    return shared_member_pairs(_roster_side(roster, ch), listed, ["year", "npi"])


def channel_votes(pairs: DataFrame, ids: DataFrame, ch: Channel) -> DataFrame:
    """(year, key, entity_id, shared_npi_count) for every candidate link."""
    votes = vote_counts(pairs, ["year", "key", "entity_name"])
    space = ids.where(F.col("channel") == ch.entity_space).select("entity_name", "entity_id")
    return votes.join(space, "entity_name").select("year", "key", "entity_id", "entity_name",
                                                   "shared_npi_count")


def channel_winners(votes: DataFrame, min_votes: int = 2) -> DataFrame:
    """The best supported candidate per key, before any blank-name drop."""
    supported = votes.where(F.col("shared_npi_count") >= min_votes)
    return pick_winners(supported, "key", "shared_npi_count", [F.col("year"), F.col("entity_id")])


def channel_links(pairs: DataFrame, winners: DataFrame, ch: Channel) -> DataFrame:
    """The link rows of one channel with their first non-null attributes."""
    winning = pairs.join(winners.select("year", "key", "entity_name"), ["year", "key", "entity_name"],
                         "left_semi")
    attrs = first_non_null(
        winning, ["year", "key", "entity_name"], dict(ch.carry),
        ["r_line", *[f"p_{c}" for c in _PANEL_ORDER_IN_YEAR]],
    )
    links = winners.join(attrs, ["year", "key", "entity_name"])
    if ch.drop_blank_winner:
        name_out = [out for out, src in ch.carry if src == ch.entity_field][0]
        links = links.where(~is_blank(name_out))
    return links.select(
        F.col("key").alias(ch.key), "entity_id", *[out for out, _ in ch.carry],
        "shared_npi_count", "year",
    )


def channel_unmatched(roster: DataFrame, winners: DataFrame, ch: Channel) -> DataFrame:
    """Distinct (key, address1) of roster rows with a person id whose key did not link.

    A null key never equals a winner, so its rows are kept.
    """
    rows = roster.where(F.col("npi").isNotNull()).select(ch.key, "address1")
    won = winners.select(F.col("key").alias(ch.key))
    return rows.join(won, ch.key, "left_anti").distinct()


def link_candidates(votes_by_channel: dict[str, DataFrame]) -> DataFrame:
    """All channels' candidate links with their votes, before support filtering."""
    parts = [
        votes.select(F.lit(name).alias("channel"), "year", "key", "entity_id", "shared_npi_count")
        for name, votes in votes_by_channel.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def channel_labels(spark) -> DataFrame:
    """The channel names in preset order, as a one-column table."""
    return spark.createDataFrame([(ch.name,) for ch in CHANNELS], "channel string")


def link_coverage_summary(roster: DataFrame, links: dict[str, DataFrame], candidates: DataFrame,
                          residues: DataFrame) -> DataFrame:
    """Per channel: keys, linked keys, keys linked through a tie, residue rows."""
    keys = roster.where(F.col("npi").isNotNull()).select(
        F.explode(F.array(*[
            F.struct(F.lit(ch.name).alias("channel"), F.col(ch.key).alias("key")) for ch in CHANNELS
        ])).alias("k")
    ).select("k.channel", "k.key").where(F.col("key").isNotNull())
    keys_all = keys.groupBy("channel").agg(F.count_distinct("key").alias("keys_all"))
    linked = reduce(DataFrame.unionByName, [
        links[ch.name].select(F.lit(ch.name).alias("channel"), F.col(ch.key).alias("key"), "year",
                              "entity_id", "shared_npi_count")
        for ch in CHANNELS
    ])
    keys_linked = linked.groupBy("channel").agg(F.count(F.lit(1)).alias("keys_linked"))
    rivals = candidates.select(
        "channel", "key", F.col("year").alias("c_year"), F.col("entity_id").alias("c_entity"),
        F.col("shared_npi_count").alias("c_count"),
    )
    keys_tied = (
        linked.join(rivals, ["channel", "key"])
        .where((F.col("c_count") == F.col("shared_npi_count"))
               & ((F.col("c_year") != F.col("year")) | (F.col("c_entity") != F.col("entity_id"))))
        .groupBy("channel").agg(F.count_distinct("key").alias("keys_tied"))
    )
    residue_rows = residues.groupBy("channel").agg(F.count(F.lit(1)).alias("residue_rows"))
    out = channel_labels(roster.sparkSession)
    for part in (keys_all, keys_linked, keys_tied, residue_rows):
        out = out.join(part, "channel", "left")
    return out.select(
        "channel",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("keys_all", "keys_linked", "keys_tied", "residue_rows")],
    )


def link_vote_stability(candidates: DataFrame, min_votes: int = 2) -> DataFrame:
    """Per channel and roster key: does the link survive pooling the years' votes?

    The linking rule picks the entity with the most votes in a single year.
    Pooling sums each entity's votes over all years and picks the most voted
    entity (at least ``min_votes``; ties to the smaller entity id).  A key is
    stable when both choices name the same entity; unstable keys owe their link
    to one year.  Returns (channel, key, year_entity_id, year_votes,
    pooled_entity_id, pooled_votes, stable) for keys with either choice.
    """
    by_year = first_per_group(
        candidates.where(F.col("shared_npi_count") >= min_votes), ["channel", "key"],
        [F.col("shared_npi_count").desc(), F.col("year"), F.col("entity_id")],
    ).select("channel", "key", F.col("entity_id").alias("year_entity_id"),
             F.col("shared_npi_count").alias("year_votes"))
    pooled = candidates.groupBy("channel", "key", "entity_id").agg(
        F.sum("shared_npi_count").alias("pooled_votes"))
    pooled = first_per_group(
        pooled.where(F.col("pooled_votes") >= min_votes), ["channel", "key"],
        [F.col("pooled_votes").desc(), F.col("entity_id")],
    ).select("channel", "key", F.col("entity_id").alias("pooled_entity_id"), "pooled_votes")
    both = by_year.join(pooled, ["channel", "key"], "full")
    return both.select(
        "channel", "key", "year_entity_id", "year_votes", "pooled_entity_id", "pooled_votes",
        F.coalesce(F.col("year_entity_id") == F.col("pooled_entity_id"), F.lit(False)).alias("stable"),
    )


def organization_link_components(candidates: DataFrame, min_votes: int = 2) -> DataFrame:
    """(node, component) over supported links of all channels.

    Key nodes are labelled by channel ('H:', 'G:', 'C:') and entity nodes by id
    space ('E:hospital:', 'E:group:'); the component is its smallest label.
    """
    prefix = F.create_map(*[x for ch in CHANNELS for x in (F.lit(ch.name), F.lit(ch.node_prefix))])
    space = F.create_map(*[x for ch in CHANNELS for x in (F.lit(ch.name), F.lit(ch.entity_space))])
    edges = candidates.where((F.col("shared_npi_count") >= min_votes) & F.col("key").isNotNull()).select(
        F.concat(prefix[F.col("channel")], F.col("key")).alias("src"),
        F.concat(F.lit("E:"), space[F.col("channel")], F.lit(":"), F.col("entity_id").cast("string")).alias("dst"),
    ).distinct()
    return connected_components(edges, "src", "dst")
