"""Linking by shared people: vote counting, winners, ids, residues (hand-sized cases)."""

from __future__ import annotations

import os

from orglink.plans import links as L
from orglink.plans.channels import COMPANY, GROUP, HOSPITAL
from orglink.plans.panel import BACKFILLED_COLUMNS
from orglink.plans.pipeline import Linkage
from orglink.plans.residues import channel_residue
from orglink.plans.roster import ROSTER_COLUMNS
from orglink.sources.extracts import Extracts

PANEL_SCHEMA = ("year int, line_no bigint, aff_line_no bigint, npi string, org_name string, street string, "
                "hosp_ccn string, hosp_name string, zip string")
ROSTER_SCHEMA = ("line_no bigint, id string, npi string, year int, code7 string, expl7 string, code3 string, "
                 "expl3 string, company1 string, address1 string, zip string, expl5 string")


def panel_rows(spark, rows):
    """rows: (year, line_no, npi, org_name, street, hosp_ccn, hosp_name)"""
    full = [(y, ln, None, npi, org, st, ccn, hn, "10001") for y, ln, npi, org, st, ccn, hn in rows]
    return spark.createDataFrame(full, PANEL_SCHEMA).select(*BACKFILLED_COLUMNS)


def roster_rows(spark, rows):
    """rows: (line_no, npi, year, code7, address1)"""
    full = [(ln, "p" + (npi or "x"), npi, y, c7, "Name", "G1", "Grp", "Co", a1, "10001", None)
            for ln, npi, y, c7, a1 in rows]
    return spark.createDataFrame(full, ROSTER_SCHEMA).select(*ROSTER_COLUMNS)


def _link(spark, panel, roster, ch=HOSPITAL):
    ids = L.directory_entity_ids(panel)
    pairs = L.channel_pairs(roster, L.listed_people(panel, ch), ch)
    votes = L.channel_votes(pairs, ids, ch)
    winners = L.channel_winners(votes)
    return votes, winners, L.channel_links(pairs, winners, ch)


def test_entity_ids_follow_first_appearance(spark):
    panel = panel_rows(spark, [
        (2013, 1, "1", "o", "s", "c", "Zeta "), (2013, 2, "2", "o", "s", "c", None),
        (2013, 3, "3", "o", "s", "c", "alpha"), (2014, 1, "4", "o", "s", "c", "ZETA"),
        (2013, 4, None, "o", "s", "c", "nobody"),
    ])
    ids = {r.entity_name: r.entity_id for r in L.directory_entity_ids(panel).where("channel = 'hospital'").collect()}
    assert ids == {"zeta": 1, "": 2, "alpha": 3}


def test_votes_count_pairs_and_need_two(spark):
    panel = panel_rows(spark, [(2014, 1, "1", "o", "s", "C1", "HOSP A")])
    one_street = roster_rows(spark, [(1, "1", 2014, "H1", "1 ELM")])
    _, winners, _ = _link(spark, panel, one_street)
    assert winners.count() == 0
    two_streets = roster_rows(spark, [(1, "1", 2014, "H1", "1 ELM"), (2, "1", 2014, "H1", "2 OAK")])
    votes, winners, links = _link(spark, panel, two_streets)
    assert [r.shared_npi_count for r in votes.collect()] == [2]
    assert links.count() == 1


def test_first_non_null_attribute_in_roster_order(spark):
    panel = panel_rows(spark, [(2014, 1, "1", "o", "s", "C1", "HOSP A"), (2014, 2, "2", "o", "s", "C1", "HOSP A")])
    roster = roster_rows(spark, [(1, "1", 2014, "H1", None), (2, "2", 2014, "H1", "9 ELM")])
    _, _, links = _link(spark, panel, roster)
    assert [r.ska_address for r in links.collect()] == ["9 ELM"]


def test_best_single_year_wins_and_ties_go_to_earliest_year(spark):
    rows, rost, ln = [], [], 0
    for year in (2013, 2014, 2015):           # entity A: 2 votes in each of three years
        for p in ("a1", "a2"):
            ln += 1
            rows.append((year, ln, p + str(year), "o", "s", "CA", "HOSP A"))
            rost.append((ln, p + str(year), year, "H1", "x"))
    for p in ("b1", "b2", "b3"):              # entity B: 3 votes in one year
        ln += 1
        rows.append((2016, ln, p, "o", "s", "CB", "HOSP B"))
        rost.append((ln, p, 2016, "H1", "x"))
    _, _, links = _link(spark, panel_rows(spark, rows), roster_rows(spark, rost))
    assert [r.hosp_name for r in links.collect()] == ["HOSP B"]
    tie_panel = panel_rows(spark, [(2014, 1, "a", "o", "s", "CA", "HOSP A"), (2014, 2, "b", "o", "s", "CA", "HOSP A"),
                                   (2013, 3, "c", "o", "s", "CB", "HOSP B"), (2013, 4, "d", "o", "s", "CB", "HOSP B")])
    tie_roster = roster_rows(spark, [(1, "a", 2014, "H1", "x"), (2, "b", 2014, "H1", "x"),
                                     (3, "c", 2013, "H1", "x"), (4, "d", 2013, "H1", "x")])
    _, _, links = _link(spark, tie_panel, tie_roster)
    assert [(r.hosp_name, r.year) for r in links.collect()] == [("HOSP B", 2013)]


def test_blank_winner_is_neither_linked_nor_unmatched(spark):
    panel = panel_rows(spark, [(2014, 1, "1", "o", "s", "C1", " "), (2014, 2, "2", "o", "s", "C1", " ")])
    roster = roster_rows(spark, [(1, "1", 2014, "H1", "x"), (2, "2", 2014, "H1", "y"), (3, "3", 2014, None, "z")])
    _, winners, links = _link(spark, panel, roster)
    assert links.count() == 0
    unmatched = L.channel_unmatched(roster, winners, HOSPITAL).collect()
    assert [(r.code7, r.address1) for r in unmatched] == [(None, "z")]


def test_residue_matches_null_keys_and_normalized_company(spark):
    roster = spark.createDataFrame([
        (1, "p1", "1", 2014, None, "n", "G1", "g", "Acme", "1 A", "10001", None),
        (2, "p2", "2", 2014, "H1", "n", "G1", "g", "ACME ", "1 B", "10001", None),
        (3, "p3", None, 2014, "H2", "n", "G1", "g", "Other", "1 C", "10001", None),
    ], ROSTER_SCHEMA)
    unmatched_h = spark.createDataFrame([(None, "1 A")], "code7 string, address1 string")
    got = [r.line_no for r in channel_residue(roster, unmatched_h, HOSPITAL).collect()]
    assert got == [1]
    unmatched_c = spark.createDataFrame([("ACME ", "1 B")], "company1 string, address1 string")
    got = sorted((r.line_no, r.company1) for r in channel_residue(roster, unmatched_c, COMPANY).collect())
    assert got == [(1, "acme"), (2, "acme")]


def test_components_equal_union_find(spark):
    from orglink.operators.components import connected_components
    edges = [("d", "e"), ("b", "a"), ("c", "b"), ("x", "y"), ("y", "z"), ("f", "f2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "x": "x", "y": "x", "z": "x",
                   "f": "f", "f2": "f"}


def test_components_of_a_small_graph_take_few_partitions(spark):
    """A hub, a path and a loop: the right components, in tables no more parted than their size asks for."""
    from orglink.operators.components import connected_components
    hub, path = [(1000, 1001 + i) for i in range(100)], [((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)]
    df = spark.createDataFrame([*hub, *path, (5000, 5000), (None, 7)], "src long, dst long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = connected_components(df)
        assert {r.node: r.component for r in found.collect()} == {**{n: 1000 for n in range(1000, 1101)}, **{n: 0 for n in range(101)}, 5000: 5000}
        assert found.rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_dense_ids_do_not_depend_on_partitioning(spark):
    from orglink.operators.ordering import dense_ids
    rows = [(k % 7, k) for k in range(200)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(13)
    got = {(r.a, r.b): r.id for r in dense_ids(df, ["a", "b"], "id", partitions=5).collect()}
    want = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == want


def test_vote_stability_compares_single_year_and_pooled_winners(spark):
    rows = [
        ("hospital", 2013, "A", 1, 3), ("hospital", 2014, "A", 1, 2),          # same winner either way
        ("hospital", 2013, "B", 1, 3), ("hospital", 2014, "B", 2, 2),
        ("hospital", 2015, "B", 2, 2),                                           # pooled: entity 2 (4 > 3)
        ("group", 2013, "C", 5, 1), ("group", 2014, "C", 5, 1),                  # pooled only: 2 votes
        ("group", 2013, "D", 7, 1),                                              # never supported
        ("company", 2013, "E", 4, 2), ("company", 2014, "E", 3, 2),              # tie: earliest year; pooled tie: id 3
    ]
    cands = spark.createDataFrame(rows, "channel string, year int, key string, entity_id bigint, "
                                        "shared_npi_count bigint")
    got = {tuple(r) for r in L.link_vote_stability(cands).collect()}
    assert got == {
        ("hospital", "A", 1, 3, 1, 5, True),
        ("hospital", "B", 1, 3, 2, 4, False),
        ("group", "C", None, None, 5, 2, False),
        ("company", "E", 4, 2, 3, 2, False),
    }


def test_large_tables_between_stages_are_written_where_they_are_made(spark, data_dir):
    """Gathering rows by year or channel before the write would shuffle these whole tables once more."""
    gathered = {}

    class Store:
        def get(self, name, build, partition_by=None):
            gathered[name] = partition_by
            return build()

    Linkage(Extracts(spark, os.path.join(data_dir, "sf0.001")), Store()).residues()
    assert gathered["backfilled_panel"] is None and gathered["channel_residues"] is None
