"""Hand-made cases for the rules that accept matches, spread evidence, fit years and resume runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orglink.plans.channels import COMPANY, GROUP, HOSPITAL
from orglink.plans.matching import accept_matches, approx_similarity_quantiles, decide
from orglink.plans.pipeline import Linkage
from orglink.plans.tagging import PERSON_FLAGS, nonprofit_gradyear_regression, tag_roster

SCORED = ("line_no long, {name} string, address1 string, zip string, zip_prefix string, "
          "__m_name string, __s_name double, __m_address string, __s_address double")


def _accepted(spark, ch, rows):
    """Lines accepted of (line_no, matched name, name score, matched street, street score)."""
    scored = spark.createDataFrame(
        [(r[0], "n", "s", "10001", "10", *r[1:]) for r in rows], SCORED.format(name=ch.roster_name))
    return {r.line_no for r in accept_matches(decide(scored, ch, ch.roster_name), ch).collect()}


def test_group_matches(spark):
    rows = [
        (1, "GRACE CHURCH", 0.5, "1 MAIN ST", 1.0),      # the church's name did not match, so it cannot veto
        (2, "GRACE CHURCH", 1.0, "1 MAIN ST", 1.0),
        (3, "MERCY GROUP", 1.0, "PO BOX 12", 1.0),
        (4, "MERCY GROUP", 1.0, "PO BOX 12", 0.2),       # the post-office box did not match
        (5, "MERCY GROUP", 0.90, "1 MAIN ST", 0.94),     # the group threshold itself is no match
        (6, "MERCY GROUP", 0.91, None, None),
        (7, None, None, None, None),
    ]
    assert _accepted(spark, GROUP, rows) == {1, 4, 6}


def test_hospital_and_company_matches(spark):
    rows = [
        (1, "MERCY", 0.85, None, None),
        (2, "MERCY", 0.84, "1 MAIN ST", 0.95),
        (3, "MERCY", 0.84, "1 MAIN ST", 0.949),
        (4, "MERCY", 1.0, "P.O. BOX 3", 0.99),
        (5, "GRACE CHURCH", 1.0, None, None),
    ]
    assert _accepted(spark, HOSPITAL, rows) == {1, 2, 5}
    assert _accepted(spark, COMPANY, rows) == {2}


def test_roster_evidence_spreads_by_value_across_years(spark):
    roster = spark.createDataFrame([
        (1, 2010, "H1", "Mercy", None, None, None, "1 Main St"),
        (2, 2015, "H1", None, None, None, None, None),            # same linked code, another year
        (3, 2011, "H2", "MERCY WEST", None, None, None, None),    # accepted name in another case
        (4, 2012, None, None, "G1", "Group", "Acme Health", "9 Side St"),
        (5, 2012, None, None, None, None, None, None),
        (6, 2012, "h1", "Mercy ", "H1", None, "H1", None),        # other case, trailing space, other field
    ], "line_no long, year int, code7 string, expl7 string, code3 string, expl3 string, company1 string, address1 string")
    names = spark.createDataFrame([("MERCY",)], "reg_name string")
    links = {
        "hospital": spark.createDataFrame([("H1", "Mercy"), ("H2", "Unknown")], "code7 string, hosp_name string"),
        "group": spark.createDataFrame([("G1", "mercy")], "code3 string, org_name string"),
        "company": spark.createDataFrame([], "company1 string, org_name string"),
    }
    accepted = {
        "hospital": spark.createDataFrame([("Mercy West", None)], "expl7 string, address1 string"),
        "group": spark.createDataFrame([], "expl3 string"),
        "company": spark.createDataFrame([("ACME HEALTH", "1 MAIN ST")], "best_match_name string, best_match_address string"),
    }
    tagged = tag_roster(roster, links, accepted, names)
    assert tagged.columns == [*roster.columns, "nonprofit_hosp", "nonprofit_pgp", "nonprofit_company1"]
    got = {r.line_no: (r.nonprofit_hosp, r.nonprofit_pgp, r.nonprofit_company1) for r in tagged.collect()}
    assert got == {1: (1, 0, 1), 2: (1, 0, 0), 3: (1, 0, 0), 4: (0, 1, 1), 5: (0, 0, 0), 6: (0, 0, 0)}


def test_regression_finds_known_coefficients(spark):
    people = [(year, *[flag] * len(PERSON_FLAGS)) for year, flag in
              [(2000, 0), (2000, 0), (2001, 0), (2001, 1), (2002, 1), (2002, 1), (None, 1)]]
    flags = spark.createDataFrame(people, "grad_year int, " + ", ".join(f"{f} int" for f in PERSON_FLAGS))
    fits = nonprofit_gradyear_regression(flags.withColumn(PERSON_FLAGS[0], F.lit(0))).collect()
    by = {r.outcome: r for r in fits}
    fit = by["any"]
    assert (fit.n, fit.mean_outcome) == (6, 0.5)
    # y = 0.5 (x - 2000): residual sum 0.5, sum of squares of x 4 and of y 1.5.
    assert [fit.slope, fit.intercept, fit.r_squared, fit.slope_se] == pytest.approx([0.5, -1000.0, 2 / 3, (0.5 / 4 / 4) ** 0.5])
    constant = by[PERSON_FLAGS[0]]
    assert (constant.slope, constant.r_squared, constant.slope_se) == (0.0, None, 0.0)


def test_quantiles_stay_within_their_rank_bound(spark):
    scored = spark.range(20001).select((F.col("id") / 20000).alias("similarity_name"), F.lit(0.0).alias("similarity_address"))
    got = approx_similarity_quantiles({"hospital": scored, "group": scored, "company": scored}).collect()
    assert len(got) == 18
    for r in got:
        assert r.value == pytest.approx(r.q if r.field == "name" else 0.0, abs=2e-4)


def test_a_stopped_run_resumes_and_other_settings_are_refused(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    first = Linkage.open(spark, folder, root=scratch)
    rows = first.roster().count()
    assert first.store.written == ["roster"]
    again = Linkage.open(spark, folder, root=scratch)
    assert again.roster().count() == rows and again.store.written == []
    again.registry_names()
    assert again.store.written == ["registry_names"]
    with pytest.raises(ValueError, match="stop words"):
        Linkage.open(spark, folder, root=scratch, stop_words=["the"])
    with pytest.raises(ValueError, match="extracts"):
        Linkage.open(spark, os.path.join(data_dir, "odd"), root=scratch)
