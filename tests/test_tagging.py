"""Exact registry membership, roll-ups and the people spine."""

from __future__ import annotations

import os

import pytest

from orglink.plans import tagging
from orglink.plans.channels import CHANNELS
from orglink.plans.pipeline import Linkage
from orglink.plans.tagging import nonprofit_flag_coverage, tag_directory, tag_people


def test_membership_upper_cases_but_never_trims(spark):
    names = spark.createDataFrame([("MERCY",)], "reg_name string")
    panel = spark.createDataFrame([("mercy", "x"), ("mercy ", None), (None, "Mercy")], "hosp_name string, org_name string")
    got = [(r.nonprofit_hosp, r.nonprofit_pgp) for r in tag_directory(panel, names).collect()]
    assert sorted(got) == sorted([(1, 0), (0, 0), (0, 1)])


def test_people_keep_every_row_and_zero_means_no_evidence(spark):
    people = spark.createDataFrame([("1", "A"), ("2", "B"), ("3", "C")], "npi string, last_name string")
    directory = spark.createDataFrame(
        [("1", 2013, 0, 0), ("1", 2014, 1, 0), ("1", 2015, 0, 0), (None, 2013, 1, 1), ("2", 2013, 0, 0)],
        "npi string, year int, nonprofit_hosp int, nonprofit_pgp int")
    out = tag_people(people, {"_pc": (directory, ("nonprofit_hosp", "nonprofit_pgp"))})
    got = {r.npi: (r.nonprofit_hosp_pc, r.nonprofit_pgp_pc) for r in out.collect()}
    assert got == {"1": (1, 0), "2": (0, 0), "3": (0, 0)}
    cov = nonprofit_flag_coverage(out).first()
    assert (cov.people, cov.flagged, cov.all_zero) == (3, 1, False)


def test_no_flag_columns_is_an_error(spark):
    people = spark.createDataFrame([("1",)], "npi string")
    other = spark.createDataFrame([("1", 1)], "npi string, something int")
    with pytest.raises(ValueError):
        tag_people(people, {"_pc": (other, ("nonprofit_hosp",))})


def test_people_have_evidence_for_just_their_flags(spark, data_dir):
    run = Linkage.open(spark, os.path.join(data_dir, "sf0.001"))
    people = run.tagged_people()
    channels = {ch.name: (run.links(ch), run.accepted(ch)) for ch in CHANNELS}
    evidence = tagging.person_flag_evidence(
        run.tagged_directory(), run.roster(), {n: c[0] for n, c in channels.items()}, {n: c[1] for n, c in channels.items()},
        run.registry_names(), run.x.people()).collect()
    flagged = {(r.npi, flag) for r in people.collect() for flag in tagging.PERSON_FLAGS if r[flag]}
    assert flagged and {(r.npi, r.flag) for r in evidence} == flagged
    assert len({(r.npi, r.flag, r.evidence, r.value) for r in evidence}) == len(evidence)
    assert all(r.row_count > 0 and r.value == r.value.upper() for r in evidence)
    assert {r.evidence for r in evidence} <= {"registry_name", "link", "name", "street"}
