"""Runnable jobs: each takes a Spark session and a folder of extracts.

Every function reads the extract tables of ``folder`` and returns the result
as a DataFrame.  Jobs that chain several stages write each stage once under a
fresh run folder inside the session's shared checkpoint folder and reread it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.functions.nulls import normalize_null_tokens
from orglink.plans import links as L
from orglink.plans import matching as M
from orglink.plans import panel as P
from orglink.plans import tagging as T
from orglink.plans.channels import CHANNELS, COMPANY, GROUP, HOSPITAL
from orglink.plans.pipeline import Linkage
from orglink.sources.extracts import Extracts
from orglink.sources.storage import new_run_dir

PERSON_COLUMNS = ["npi", "last_name", "first_name", "grad_year", "specialty", "state"]


def _run(spark: SparkSession, folder: str, *targets: str) -> Linkage:
    """A fresh run that writes the shared stages and the named target stages."""
    return Linkage.open(spark, folder, write=targets)


# Ingestion -------------------------------------------------------------------

def normalize_affiliation_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Facility affiliation lines with missing-value tokens as nulls."""
    return normalize_null_tokens(Extracts(spark, folder).affiliations())


def kept_directory_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Directory lines kept by a lenient reader; the counts of dropped lines are written beside."""
    run = _run(spark, folder, "report_overlong_lines")
    run.overlong_lines()
    return P.drop_overlong_lines(run.x.directory(), run.x.layouts())


def directory_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The harmonized seven-field panel, written partitioned by year; missing years are reported."""
    run = _run(spark, folder, "directory_panel", "report_missing_years")
    run.missing_years()
    return run.directory_panel()


def hospital_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled hospital CCN and name rows for the 2022 to 2024 lines."""
    return _run(spark, folder, "backfill_hospital_affiliations").backfill().select("year", "line_no", "aff_line_no", "hosp_afl_1", "hosp_afl_lbn_1")


def backfilled_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel after the backfill, written partitioned by year."""
    return _run(spark, folder).panel()


def panel_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Wholly null panel columns per expected year."""
    return P.audit_panel_null_columns(_run(spark, folder).panel())


def roster_subset(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-column roster, written once."""
    return _run(spark, folder, "roster").roster()


def registry_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows usable for matching, with their ZIP block."""
    from orglink.plans.registry import registry_match_rows
    return registry_match_rows(Extracts(spark, folder).registry())


def panel_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The panel written as headed CSV and read back."""
    x = Extracts(spark, folder)
    panel = P.build_directory_panel(x.directory(), x.layouts())
    return P.csv_round_trip(panel, new_run_dir(spark, "panel-csv"))


def stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows retained at each stage of the fuzzy-matching half."""
    return _run(spark, folder).stage_row_counts()


# Links -------------------------------------------------------------------------

def entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Directory entity names numbered by first appearance."""
    return _run(spark, folder).entity_ids()


def hospital_links(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "links_hospital").links(HOSPITAL)


def group_links(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "links_group").links(GROUP)


def company_links(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "links_company").links(COMPANY)


def _unmatched(spark, folder, ch):
    run = _run(spark, folder, f"unmatched_{ch.name}", f"unmatched_keys_{ch.name}")
    run.unmatched_key_list(ch)
    return run.unmatched(ch)


def unmatched_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    return _unmatched(spark, folder, HOSPITAL)


def unmatched_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _unmatched(spark, folder, GROUP)


def unmatched_companies(spark: SparkSession, folder: str) -> DataFrame:
    return _unmatched(spark, folder, COMPANY)


def candidate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate link of all channels with its yearly votes."""
    return _run(spark, folder).candidates()


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return L.link_coverage_summary(run.roster(), {ch.name: run.links(ch) for ch in CHANNELS},
                                   run.candidates(), run.residues())


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    return L.organization_link_components(_run(spark, folder).candidates())


# Residues and matches ----------------------------------------------------------

def channel_residues(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).residues()


def combined_residue(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "combined_residue").combined_residue()


def tfidf_index(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).tfidf_index()


def hospital_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "matches_hospital").matches(HOSPITAL)


def group_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "matches_group").matches(GROUP)


def company_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "matches_company").matches(COMPANY)


def hospital_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "accepted_hospital").accepted(HOSPITAL)


def group_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "accepted_group").accepted(GROUP)


def company_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "accepted_company").accepted(COMPANY)


def match_review(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted fuzzy matches whose name and street point at different registry organizations."""
    run = _run(spark, folder)
    return M.residue_match_review({ch.name: run.accepted(ch) for ch in CHANNELS}, run.registry_rows())


def score_bands(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return M.match_score_bands({ch.name: run.matches(ch) for ch in CHANNELS})


def similarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return M.approx_similarity_quantiles({ch.name: run.matches(ch) for ch in CHANNELS})


def zip_block_sizes(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return M.block_sizes(run.registry_rows(), run.residues())


def registry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations listed in several registry shards with differing listings."""
    from orglink.plans.registry import registry_duplicate_organizations
    return registry_duplicate_organizations(Extracts(spark, folder).registry())


def vote_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster key, whether the single-year winner equals the pooled-vote winner."""
    return L.link_vote_stability(_run(spark, folder).candidates())


def similarity_join_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per field and ZIP block, candidate rows of the exact residue-to-registry join."""
    run = _run(spark, folder)
    return M.similarity_join_load(M.residue_texts(run.residues()), run.index(), run.stop_words)


def all_roster_name_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every distinct roster hospital name and street."""
    run = _run(spark, folder)
    texts = M.channel_texts(M.roster_name_texts(run.roster()), "expl7")
    scores = M.score_texts(texts, run.index(), run.stop_words)
    return M.match_all_roster_names(run.roster(), scores, HOSPITAL)


def hospital_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest registry name for each hospital residue row; the search is exact."""
    run = _run(spark, folder)
    rows = run.residues().where(F.col("channel") == HOSPITAL.name)
    texts = M.channel_texts(rows, HOSPITAL.roster_name).where(F.col("field") == "name")
    scores = M.score_texts(texts, run.index(), run.stop_words)
    return M.nearest_names(run.residues(), scores, HOSPITAL)


def approx_people_per_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct people per (year, hospital CCN) of the backfilled panel."""
    return P.approx_people_per_hospital(_run(spark, folder).panel())


# Tags ----------------------------------------------------------------------------

def tagged_directory(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "tagged_directory").tagged_directory()


def tagged_roster(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "tagged_roster").tagged_roster()


def tagged_people(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "tagged_people").tagged_people()


def end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain with every stage and report written; returns the person flags."""
    return Linkage.open(spark, folder).run_all()


def directory_only_people(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return T.people_ever_nonprofit_directory(run.x.people(), run.tagged_directory())


def flag_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The names, links and streets that earned each person each flag."""
    run = _run(spark, folder, "tagged_directory", *[f"{stage}_{ch.name}" for stage in ("links", "accepted") for ch in CHANNELS])
    return T.person_flag_evidence(
        run.tagged_directory(), run.roster(), {ch.name: run.links(ch) for ch in CHANNELS},
        {ch.name: run.accepted(ch) for ch in CHANNELS}, run.registry_names(), run.x.people())


def flag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "report_flag_coverage").flag_coverage()


def evidence_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return T.organization_crosswalk({ch.name: run.links(ch) for ch in CHANNELS},
                                    {ch.name: run.accepted(ch) for ch in CHANNELS},
                                    run.residues(), run.registry_names())


def share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return T.nonprofit_share_by_year(_run(spark, folder).tagged_directory())


def first_flagged_year(spark: SparkSession, folder: str) -> DataFrame:
    return T.first_nonprofit_year(_run(spark, folder).tagged_directory())


def share_by_graduation_year(spark: SparkSession, folder: str) -> DataFrame:
    return T.nonprofit_share_by_graduation_year(_run(spark, folder).tagged_people())


def graduation_year_regression(spark: SparkSession, folder: str) -> DataFrame:
    return T.nonprofit_gradyear_regression(_run(spark, folder).tagged_people())


# People over the years -------------------------------------------------------------
