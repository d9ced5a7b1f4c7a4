"""Registry listings: organizations listed in several shards with differing listings."""

from __future__ import annotations

from orglink.plans.registry import registry_duplicate_organizations

SCHEMA = "ein string, shard int, name string, street string, zip string"


def test_duplicate_listings_that_disagree(spark):
    # Made-up registry rows: repeated organizations across shards, tokens and nulls.
    rows = [
        ("000000001", 1, "MERCY HOSPITAL", "1 MAIN ST", "19104"),
        ("000000001", 2, "MERCY HOSPITAL", "1 MAIN ST", "19104"),      # same listing twice: not reported
        ("000000002", 1, "GRACE CLINIC", "2 OAK AVE", "19104"),
        ("000000002", 3, "GRACE CLINIC INC", "2 OAK AVE", "19104"),    # names differ
        ("000000003", 1, "HOPE HOUSE", "3 ELM ST", "19104"),
        ("000000003", 2, "HOPE HOUSE", "PO BOX 9", "20001"),           # street and block differ
        ("000000004", 1, "ONE SHARD", "4 PINE ST", "19104"),
        ("000000004", 1, "ONE SHARD", "4 PINE ST", "19104"),           # a copy within one shard
        ("000000005", 1, "NULL NAME", "5 ASH ST", "19104"),
        ("000000005", 2, "N/A", "5 ASH ST", "19104"),                  # a token is null, not a difference
        ("000000006", 2, "SPLIT ZIP", "6 FIR ST", "1910"),
        ("000000006", 3, "SPLIT ZIP", "6 FIR ST", None),               # a missing ZIP is not a difference
        ("000000007", 1, "ZIP MOVE", "7 BAY ST", "19104"),
        ("000000007", 2, "ZIP MOVE", "7 BAY ST", "29104"),             # only the block differs
    ]
    got = {tuple(r) for r in registry_duplicate_organizations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("000000002", 2, True, False, False),
        ("000000003", 2, False, True, True),
        ("000000007", 2, False, False, True),
    }
