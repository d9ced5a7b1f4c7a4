"""Panel building: over-long lines, header priority, backfill fan-out, CSV round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orglink.plans import panel as P
from orglink.sources.extracts import Extracts

HEADER_COLUMNS = sorted({c for cs in P.FIELD_PRIORITIES.values() for c in cs})


def _layouts(spark, files):
    rows = [(f"directory_{y}.csv", y, i + 1, c, c, "UTF-8") for y, cols in files.items() for i, c in enumerate(cols)]
    rows += [("facility_affiliation_2022.csv", 2022, 1, "NPI", "npi", "UTF-8"),
             ("facility_affiliation_2022.csv", 2022, 2, "facility_afl_ccn", "facility_afl_ccn", "UTF-8")]
    return spark.createDataFrame(rows, "file_name string, file_year int, position int, header string, "
                                       "column_name string, encoding string")


def _lines(spark, rows):
    """rows: dicts with file_year, line_no, n_fields and header columns."""
    schema = "file_year int, line_no bigint, n_fields int, " + ", ".join(f"{c} string" for c in HEADER_COLUMNS)
    full = [tuple(r.get(c) for c in ["file_year", "line_no", "n_fields", *HEADER_COLUMNS]) for r in rows]
    return spark.createDataFrame(full, schema)


def test_overlong_dropped_short_padded_and_priority_kept(spark):
    layouts = _layouts(spark, {2015: ["npi", "org_nm_lead", "facility_name", "zip"]})
    lines = _lines(spark, [
        dict(file_year=2015, line_no=1, n_fields=4, npi="1", org_nm_lead=None, facility_name="F"),
        dict(file_year=2015, line_no=2, n_fields=3, npi="2", org_nm_lead="O", facility_name="G"),
        dict(file_year=2015, line_no=3, n_fields=5, npi="3", org_nm_lead="O", facility_name="H"),
        dict(file_year=2015, line_no=3, n_fields=5, npi="3", org_nm_lead="O", facility_name="H"),
        dict(file_year=2015, line_no=4, n_fields=4, npi="NA", org_nm_lead=" x ", facility_name="I"),
    ])
    kept = {r.line_no: r.short for r in P.drop_overlong_lines(lines, layouts).collect()}
    assert kept == {1: 0, 2: 1, 4: 0}
    panel = {r.line_no: (r.npi, r.org_name) for r in P.build_directory_panel(lines, layouts).collect()}
    assert panel == {1: ("1", None), 2: ("2", "O"), 4: (None, " x ")}
    assert {r.file_year: r.dropped for r in P.overlong_line_counts(lines, layouts).collect()} == {2015: 1}


def test_backfill_fans_out_and_null_person_matches_nothing(spark):
    layouts = _layouts(spark, {2021: ["npi", "hosp_afl_1_lead", "hosp_afl_lbn_1_lead"],
                               2022: ["npi", "hosp_afl_1_lead", "zip"]})
    lines = _lines(spark, [
        dict(file_year=2021, line_no=1, n_fields=3, npi="9", hosp_afl_1_lead="C1", hosp_afl_lbn_1_lead="ONE"),
        dict(file_year=2021, line_no=2, n_fields=3, npi="9", hosp_afl_1_lead="C1", hosp_afl_lbn_1_lead="UNO"),
        dict(file_year=2021, line_no=3, n_fields=3, npi="9", hosp_afl_1_lead="C2", hosp_afl_lbn_1_lead="TWO"),
        dict(file_year=2022, line_no=1, n_fields=3, npi="1", hosp_afl_1_lead="STALE"),
        dict(file_year=2022, line_no=2, n_fields=3, npi="1"),
        dict(file_year=2022, line_no=3, n_fields=3, npi=None),
    ])
    aff = spark.createDataFrame(
        [(2022, 10, "1", "C1", None), (2022, 11, "1", "C2", None), (2022, 12, None, "C2", None)],
        "file_year int, line_no bigint, npi string, facility_afl_ccn string, "
        "facility_affiliations_certification_number string")
    bf = P.backfill_hospital_affiliations(lines, layouts, aff, years=[2022]).collect()
    assert len(bf) == 7
    assert sorted((r.line_no, r.aff_line_no, r.hosp_afl_lbn_1) for r in bf if r.line_no == 1) == [
        (1, 10, "ONE"), (1, 10, "UNO"), (1, 11, "TWO")]
    assert [(r.aff_line_no, r.hosp_afl_1) for r in bf if r.line_no == 3] == [(None, None)]
    panel = P.backfilled_directory_panel(lines, layouts, aff, years=[2022]).where("year = 2022").collect()
    assert {(r.line_no, r.hosp_ccn) for r in panel} == {(1, "STALE"), (2, None), (3, None)}
    assert sorted(r.hosp_name for r in panel if r.line_no == 2) == ["ONE", "TWO", "UNO"]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    rows = [(2013, 1, "00123", ' quoted "x", y ', "café, 1", None, "Ünïcode\nline", "  ")]
    df = spark.createDataFrame(rows, "year int, line_no bigint, npi string, org_name string, street string, "
                                     "hosp_ccn string, hosp_name string, zip string")
    back = P.csv_round_trip(df, os.path.join(scratch, "csv"))
    assert back.collect() == df.collect()
    assert back.dtypes == df.dtypes


def test_year_upsert_replaces_only_those_years(spark, scratch, data_dir):
    x = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    table = os.path.join(scratch, "panel")
    start = P.build_directory_panel(x.directory(), x.layouts()).selectExpr(
        "year", "line_no", "CAST(NULL AS BIGINT) AS aff_line_no", "npi", "org_name", "street", "hosp_ccn",
        "hosp_name", "zip")
    P.write_panel(start, table)
    before = set(os.listdir(os.path.join(table, "year=2013")))
    updates = P.backfilled_directory_panel(x.directory(), x.layouts(), x.affiliations())
    for _ in range(2):
        P.replace_years(table, updates, P.BACKFILL_YEARS)
    got = sorted(map(tuple, P.read_panel(spark, table, P.BACKFILLED_COLUMNS).collect()), key=repr)
    assert got == sorted(map(tuple, updates.collect()), key=repr)
    assert set(os.listdir(os.path.join(table, "year=2013"))) == before


def _files(table):
    return {(d, f, os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_year_upsert_empties_years_and_repeats_without_change(spark, scratch):
    schema = "year int, line_no bigint, npi string"
    table = os.path.join(scratch, "panel")
    P.write_panel(spark.createDataFrame([(2021, 1, "a"), (2022, 1, "b"), (2023, 1, "c"), (2024, 1, "d")], schema), table)
    before = _files(table)
    updates = spark.createDataFrame([(2021, 9, "not named"), (2022, 1, "b"), (2023, 2, None)], schema)
    P.replace_years(table, updates, [2022, 2023, 2024])
    want = [(2021, 1, "a"), (2022, 1, "b"), (2023, 2, None)]
    assert sorted(map(tuple, P.read_panel(spark, table, ["year", "line_no", "npi"]).collect()), key=repr) == want
    after = _files(table)
    assert {f for f in before if "2021" in f[0] or "2022" in f[0]} <= after
    P.replace_years(table, updates, [2022, 2023, 2024])
    assert _files(table) == after


def test_approximate_people_are_close_for_every_group(spark):
    """Groups of 2 to 6 people, each listed twice, and one of 5,000."""
    small = spark.range(30_000).selectExpr("2020 as year", "cast(id as string) as hosp_ccn", "explode(sequence(1, 2 + cast(id % 5 as int))) as k", "id")
    rows = small.selectExpr("year", "hosp_ccn", "concat(id, '-', k) as npi")
    large = spark.range(5000).selectExpr("2020 as year", "'large' as hosp_ccn", "cast(id as string) as npi")
    rows = rows.union(rows).union(large)
    exact = rows.groupBy("year", "hosp_ccn").agg(F.countDistinct("npi").alias("exact"))
    off = P.approx_people_per_hospital(rows).join(exact, ["year", "hosp_ccn"]).where("abs(people - exact) > 0.15 * exact")
    assert off.count() == 0


def test_missing_years_are_reported(spark):
    layouts = spark.createDataFrame([(f"directory_{y}.csv", y, "npi") for y in range(2013, 2024)], "file_name string, file_year int, column_name string")
    missing = P.missing_years(layouts)
    assert [r.year for r in missing.collect()] == [2024]
    with pytest.warns(RuntimeWarning, match="2024"):
        P.warn_of_missing_years(missing)
