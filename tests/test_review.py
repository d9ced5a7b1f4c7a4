"""Review of accepted fuzzy matches whose name and street point at different organizations."""

from __future__ import annotations

from orglink.plans.channels import CHANNELS
from orglink.plans.matching import residue_match_review

REGISTRY = "ein string, shard int, name string, street string, zip string, zip_prefix string"


def _accepted(spark, ch, rows):
    schema = (f"line_no bigint, {ch.roster_name} string, address1 string, zip_prefix string, "
              "best_match_name string, best_match_address string, similarity_name double, similarity_address double")
    return spark.createDataFrame(rows, schema)


def test_review_keeps_matches_without_a_common_organization(spark):
    # Made-up registry listings: one organization in two shards, two organizations sharing a street.
    registry = spark.createDataFrame([
        ("000000001", 1, "MERCY HOSPITAL", "1 MAIN ST", "19104", "19"),
        ("000000001", 2, "MERCY HOSPITAL", "9 SIDE ST", "19104", "19"),
        ("000000002", 1, "GRACE CLINIC", "2 OAK AVE", "19104", "19"),
        ("000000003", 1, "HOPE HOUSE", "2 OAK AVE", "20001", "20"),
    ], REGISTRY)
    rows = {
        "hospital": [
            (1, "Mercy", "1 Main", "19", "MERCY HOSPITAL", "1 MAIN ST", 0.9, 0.96),   # same listing
            (2, "Mercy", "9 Side", "19", "MERCY HOSPITAL", "9 SIDE ST", 0.9, 0.96),   # same ein, other shard
            (3, "Mercy", "2 Oak", "19", "MERCY HOSPITAL", "2 OAK AVE", 0.9, 0.96),    # different organizations
        ],
        "group": [
            (4, "Hope", "2 Oak", "19", "HOPE HOUSE", "2 OAK AVE", 0.95, 0.97),        # name only in another block
            (5, "Grace", None, "19", "GRACE CLINIC", None, 0.95, 0.0),                # street did not match
        ],
        "company": [],
    }
    accepted = {ch.name: _accepted(spark, ch, rows[ch.name]) for ch in CHANNELS}
    got = {(r.channel, r.line_no) for r in residue_match_review(accepted, registry).collect()}
    assert got == {("hospital", 3), ("group", 4)}
