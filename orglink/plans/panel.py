"""The yearly directory panel: kept lines, harmonized fields, affiliation backfill.

Yearly directory files drift in their headers.  Each line keeps its raw header
columns (one column per header variant); a per-year layout table says which
headers a year's file had.  The panel takes, per field, the first header of the
field's priority list that the year's file has, even where that column is null.
"""

from __future__ import annotations

import os
import warnings
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.functions.nulls import null_if_token
from orglink.operators.harmonize import choose_sources, pick
from orglink.sources.csv import cast_columns, read_csv_text, write_csv
from orglink.sources.delivered import directory_file, read_directory_lines
from orglink.sources.storage import exists, new_run_dir, write_table

# Header columns of each panel field, highest priority first.
FIELD_PRIORITIES: dict[str, list[str]] = {
    "npi": ["npi"],
    "org_name": ["organization_legal_name", "org_nm_lead", "org_nm", "facility_name"],
    "street": ["line_1_street_address", "adr_ln_1_lead", "adr_ln_1"],
    "hosp_ccn": ["claims_hosp_ccn_1", "hosp_afl_1_lead", "hospital_affiliation_ccn_1", "hosp_afl_1"],
    "hosp_name": ["claims_hosp_lbn_1", "hosp_afl_lbn_1_lead", "hosp_afl_lbn_1", "hospital_affiliation_lbn_1"],
    "zip": ["zip_code", "zip_code_caps", "zip_lead", "zip"],
}

PANEL_FIELDS: list[str] = ["npi", "org_name", "street", "hosp_ccn", "hosp_name", "zip"]
PANEL_COLUMNS: list[str] = ["year", "line_no", *PANEL_FIELDS]
BACKFILLED_COLUMNS: list[str] = ["year", "line_no", "aff_line_no", *PANEL_FIELDS]
# Panel order: later steps that keep "the first row" mean the first by these.
PANEL_ORDER: list[str] = ["year", "line_no", "aff_line_no", "hosp_name"]

EXPECTED_YEARS: tuple[int, ...] = tuple(range(2013, 2025))
BACKFILL_YEARS: tuple[int, ...] = (2022, 2023, 2024)
CROSSWALK_YEAR = 2021
# The 2021 header columns that pair a hospital CCN with its legal name.
CROSSWALK_COLUMNS: tuple[str, str] = ("hosp_afl_1_lead", "hosp_afl_lbn_1_lead")
# Backfilled values stand for these header columns of their year.
BACKFILL_TARGETS: tuple[str, str] = ("hosp_afl_1", "hosp_afl_lbn_1")
# Affiliation CCN headers, highest priority first.
AFFILIATION_CCN: list[str] = ["facility_afl_ccn", "facility_affiliations_certification_number"]

_HEADER_COLUMNS = sorted({c for cols in FIELD_PRIORITIES.values() for c in cols})


def _layout_columns(layouts: DataFrame, prefix: str) -> DataFrame:
    """(file_year, column_name) of the yearly files whose names start with ``prefix``."""
    return layouts.where(
        F.col("file_name") == F.concat(F.lit(prefix), F.col("file_year").cast("string"), F.lit(".csv"))
    ).select("file_year", "column_name")


def layout_widths(layouts: DataFrame, prefix: str = "directory_") -> DataFrame:
    """(file_year, width): the number of header cells of each yearly file."""
    return _layout_columns(layouts, prefix).groupBy("file_year").agg(
        F.count(F.lit(1)).cast("int").alias("width")
    )


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_year, line_no).

    Lines repeated under one (file_year, line_no) are identical copies, so a
    plain ``distinct`` keeps exactly one of them.  It runs as a hash aggregate
    with map-side pre-aggregation, where keeping "any row per key" would sort
    every wide row.
    """
    return lines.distinct()


def _with_widths(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    # One row per yearly file: a proven size bound, so broadcasting is safe.
    return unique_lines(lines).join(F.broadcast(layout_widths(layouts)), "file_year")


def drop_overlong_lines(directory: DataFrame, layouts: DataFrame) -> DataFrame:
    """Lines a lenient CSV reader keeps, with their year's header width.

    Lines with more fields than the header are dropped; shorter lines are kept
    (their missing trailing fields are already null) and marked ``short``.
    """
    lines = directory.select("file_year", "line_no", "n_fields")
    return _with_widths(lines, layouts).where(F.col("n_fields") <= F.col("width")).select(
        "file_year", "line_no", "n_fields", "width",
        (F.col("n_fields") < F.col("width")).cast("int").alias("short"),
    )


def overlong_line_counts(directory: DataFrame, layouts: DataFrame) -> DataFrame:
    """(file_year, dropped): how many over-long lines each year loses."""
    lines = directory.select("file_year", "line_no", "n_fields")
    return _with_widths(lines, layouts).groupBy("file_year").agg(
        F.count_if(F.col("n_fields") > F.col("width")).alias("dropped")
    )


def kept_lines(directory: DataFrame, layouts: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Kept directory lines with the header columns the panel reads."""
    columns = ["file_year", "line_no", "n_fields", *_HEADER_COLUMNS, *extra]
    return (
        _with_widths(directory.select(*columns), layouts)
        .where(F.col("n_fields") <= F.col("width"))
        .drop("width", "n_fields")
    )


def missing_years(layouts: DataFrame, expected: Iterable[int] = EXPECTED_YEARS) -> DataFrame:
    """Expected years for which no yearly directory file was delivered."""
    spark = layouts.sparkSession
    years = spark.createDataFrame([(int(y),) for y in expected], "file_year int")
    present = _layout_columns(layouts, "directory_").select("file_year").distinct()
    return years.join(present, "file_year", "left_anti").withColumnRenamed("file_year", "year")


def warn_of_missing_years(missing: DataFrame) -> None:
    """Warn with the list of missing years; there are no more than expected years."""
    years = sorted(r.year for r in missing.collect())
    if years:
        warnings.warn(f"no directory file for {', '.join(map(str, years))}", RuntimeWarning, stacklevel=2)


def harmonize(lines: DataFrame, available: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Map each line's header columns to the panel fields; tokens become null.

    ``available`` lists (file_year, column_name) present per yearly file.
    """
    sources = choose_sources(available, "file_year", FIELD_PRIORITIES)
    # One row per yearly file: a proven size bound.
    joined = lines.join(F.broadcast(sources), "file_year", "left")
    return joined.select(
        F.col("file_year").alias("year"),
        "line_no",
        *keep,
        *[null_if_token(pick(f, FIELD_PRIORITIES[f])).alias(f) for f in PANEL_FIELDS],
    )


def build_directory_panel(directory: DataFrame, layouts: DataFrame) -> DataFrame:
    """The seven-field panel, one row per kept line, fields by header priority."""
    lines = kept_lines(directory, layouts)
    return harmonize(lines, _layout_columns(layouts, "directory_"))


def panel_of_files(spark: SparkSession, folder: str, expected: Iterable[int] = EXPECTED_YEARS) -> DataFrame:
    """The seven fields of the panel from the ``directory_<year>.csv`` files in ``folder``.

    Reads every expected year that has a file and warns of the others.
    """
    expected = [int(y) for y in expected]
    years = [y for y in expected if exists(spark, directory_file(folder, y))]
    warn_of_missing_years(spark.createDataFrame([(y,) for y in expected if y not in years], "year int"))
    lines, available = read_directory_lines(spark, folder, years)
    return harmonize(lines.withColumn("line_no", F.lit(None).cast("bigint")), available).drop("line_no")


def crosswalk(directory: DataFrame, layouts: DataFrame, year: int = CROSSWALK_YEAR) -> DataFrame:
    """Distinct (ccn, name) pairs of one year's kept lines; a CCN may have several names."""
    ccn, name = CROSSWALK_COLUMNS
    lines = kept_lines(directory.where(F.col("file_year") == year), layouts)
    return (
        lines.select(null_if_token(ccn).alias("ccn"), null_if_token(name).alias("xw_name"))
        .where(F.col("ccn").isNotNull())
        .distinct()
    )


def affiliation_lines(affiliations: DataFrame, layouts: DataFrame) -> DataFrame:
    """(year, aff_line_no, npi, ccn) per unique affiliation line; tokens null.

    The CCN comes from whichever CCN header the year's affiliation file has.
    """
    aff = unique_lines(affiliations.select("file_year", "line_no", "npi", *AFFILIATION_CCN))
    available = _layout_columns(layouts, "facility_affiliation_")
    sources = choose_sources(available, "file_year", {"ccn": AFFILIATION_CCN})
    # One row per yearly file: a proven size bound.
    return aff.join(F.broadcast(sources), "file_year").select(
        F.col("file_year").alias("year"),
        F.col("line_no").alias("aff_line_no"),
        null_if_token("npi").alias("npi"),
        null_if_token(pick("ccn", AFFILIATION_CCN)).alias("ccn"),
    )


def _scattered(key: str, number: Column) -> Column:
    """A join key equal only to the same non-null ``key``; rows without one are spread out by ``number``."""
    return F.struct(F.col(key).alias("key"), F.when(F.col(key).isNull(), number).alias("number"))


def _backfilled_lines(directory: DataFrame, layouts: DataFrame, affiliations: DataFrame,
                      years: Iterable[int]) -> DataFrame:
    """Kept lines of the backfill years, fanned out by affiliations and crosswalk names."""
    years = list(years)
    lines = kept_lines(directory.where(F.col("file_year").isin(years)), layouts)
    no_number = F.lit(None).cast("bigint")
    lines = lines.withColumn("__npi", null_if_token("npi")).withColumn("__person", _scattered("__npi", F.col("line_no")))
    aff = affiliation_lines(affiliations.where(F.col("file_year").isin(years)), layouts)
    aff = aff.where(F.col("npi").isNotNull()).select(
        F.col("year").alias("file_year"), _scattered("npi", no_number).alias("__person"), "aff_line_no", "ccn")
    with_aff = lines.join(aff, ["file_year", "__person"], "left").withColumn("__ccn", _scattered("ccn", F.col("line_no")))
    names = crosswalk(directory, layouts).select(_scattered("ccn", no_number).alias("__ccn"), "xw_name")
    with_names = with_aff.join(names, "__ccn", "left")
    target_ccn, target_name = BACKFILL_TARGETS
    return with_names.drop(target_ccn, target_name, "__npi", "__person", "__ccn").select(
        "*", F.col("ccn").alias(target_ccn), F.col("xw_name").alias(target_name)
    ).drop("ccn", "xw_name")


def backfill_hospital_affiliations(directory: DataFrame, layouts: DataFrame, affiliations: DataFrame,
                                   years: Iterable[int] = BACKFILL_YEARS) -> DataFrame:
    """(year, line_no, aff_line_no, hosp_afl_1, hosp_afl_lbn_1) for the backfill years.

    Every kept line gets one row per affiliation line of its year and person,
    times each crosswalk name of that CCN; a line without affiliation keeps one
    row with nulls.  A null person matches nothing.  Inputs are never written.
    """
    rows = _backfilled_lines(directory, layouts, affiliations, years)
    return rows.select(
        F.col("file_year").alias("year"), "line_no", "aff_line_no", *BACKFILL_TARGETS
    )


def backfilled_directory_panel(directory: DataFrame, layouts: DataFrame, affiliations: DataFrame,
                               years: Iterable[int] = BACKFILL_YEARS) -> DataFrame:
    """The panel with backfill-year lines replaced by their backfilled rows."""
    years = list(years)
    older = kept_lines(directory.where(~F.col("file_year").isin(years)), layouts).withColumn(
        "aff_line_no", F.lit(None).cast("bigint")
    )
    recent = _backfilled_lines(directory, layouts, affiliations, years)
    stacked = older.unionByName(recent)
    spark = layouts.sparkSession
    added = spark.createDataFrame(
        [(int(y), c) for y in years for c in BACKFILL_TARGETS], "file_year int, column_name string"
    )
    available = _layout_columns(layouts, "directory_").unionByName(added).distinct()
    panel = harmonize(stacked, available, keep=["aff_line_no"])
    return panel.select(*BACKFILLED_COLUMNS)


def audit_panel_null_columns(panel: DataFrame, expected: Iterable[int] = EXPECTED_YEARS) -> DataFrame:
    """(year, column_name) for every expected year and wholly null panel column.

    A year with no rows lists all audited columns, year included.
    """
    audited = ["npi", "year", "org_name", "street", "hosp_ccn", "hosp_name", "zip"]
    spark = panel.sparkSession
    years = spark.createDataFrame([(int(y),) for y in expected], "year int")
    counts = panel.groupBy("year").agg(*[F.count(c).alias(c) for c in audited if c != "year"],
                                       F.count(F.lit(1)).alias("__rows"))
    per_year = years.join(counts, "year", "left").select(
        "year",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in audited if c != "year"],
        F.coalesce(F.col("__rows"), F.lit(0)).alias("year__n"),
    )
    stacked = per_year.select(
        "year",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("year__n" if c == "year" else c).alias("n"))
            for c in audited
        ])).alias("s"),
    )
    return stacked.where(F.col("s.n") == 0).select("year", F.col("s.column_name").alias("column_name"))


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel as Parquet partitioned by year, replacing the table."""
    write_table(panel, path, partition_by=["year"])


def _year_digests(panel: DataFrame) -> dict[int, tuple]:
    """For each year the number of rows and a sum of their hashes, whatever their order."""
    values = [v for c in sorted(set(panel.columns) - {"year"}) for v in (F.col(c), F.col(c).isNull())]
    sums = panel.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(38,0)")).alias(f"s{i}") for i in range(2)])
    return {r["year"]: tuple(r)[1:] for r in sums.collect()}


def replace_years(panel_path: str, updates: DataFrame, years: Iterable[int]) -> None:
    """Make each of ``years`` in a panel table hold exactly its rows of ``updates``.

    A year without new rows becomes empty.  A year that already holds the same rows, and every
    year not named, keeps its files, so a second run changes nothing.  The updates are computed
    once, into the session's shared folder.
    """
    spark = updates.sparkSession
    years = [int(y) for y in years]
    staged = os.path.join(new_run_dir(spark, "updates"), "panel")
    write_panel(updates.where(F.col("year").isin(years)), staged)
    new = spark.read.schema(updates.schema).parquet(staged)
    present = spark.read.schema(updates.schema).parquet(panel_path)
    before, after = _year_digests(present.where(F.col("year").isin(years))), _year_digests(new)
    for year in years:
        if before.get(year) != after.get(year):
            new.where(F.col("year") == year).drop("year").write.mode("overwrite").parquet(os.path.join(panel_path, f"year={year}"))


def approx_people_per_hospital(panel: DataFrame) -> DataFrame:
    """Approximate distinct people per (year, hospital CCN), exact for all but large hospitals."""
    rows = panel.where("npi is not null and hosp_ccn is not null")
    return rows.groupBy("year", "hosp_ccn").agg(F.hll_sketch_estimate(F.hll_sketch_agg("npi", F.lit(12))).alias("people"))


def read_panel(spark, path: str, columns: list[str]) -> DataFrame:
    """Read a panel table back with its columns in panel order."""
    return spark.read.parquet(path).select(*columns)


def csv_round_trip(panel: DataFrame, folder: str) -> DataFrame:
    """Write the panel as headed UTF-8 CSV into ``folder`` and read it back.

    Text survives exactly (spaces, quotes, commas, accents, leading zeros) and
    null stays null; ``year`` and ``line_no`` are cast back to their types.
    """
    write_csv(panel, folder)
    text = read_csv_text(panel.sparkSession, folder, panel.columns)
    types = {f.name: f.dataType.simpleString() for f in panel.schema.fields
             if f.dataType.simpleString() != "string"}
    return cast_columns(text, types)
