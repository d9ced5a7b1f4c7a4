"""Nonprofit tags: directory rows, roster rows, and per-person rollups.

Exact membership upper-cases both sides but never trims: with ``MERCY`` in the
registry, ``mercy`` matches and ``mercy `` does not.  Evidence spreads by value
across all years and ZIPs.  Zero always means "no evidence".
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orglink.functions.scores import any_flag
from orglink.plans.channels import COMPANY, GROUP, HOSPITAL, CHANNELS

DIRECTORY_FLAGS = ("nonprofit_hosp", "nonprofit_pgp")
ROSTER_FLAGS = ("nonprofit_hosp", "nonprofit_pgp", "nonprofit_company1")
PERSON_FLAGS = ("nonprofit_hosp_pc", "nonprofit_pgp_pc", "nonprofit_hosp_ska", "nonprofit_pgp_ska",
                "nonprofit_company1_ska")


def _values(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Distinct non-null values of an expression, as a one-column table."""
    return df.select(expr.alias(name)).where(F.col(name).isNotNull()).distinct()


def flag_membership(df: DataFrame, value: Column, values: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = 1 where ``value`` is in the one-column table ``values``, else 0.

    ``values`` must hold distinct values, so the left join never fans out;
    a null value never matches.
    """
    name = values.columns[0]
    tagged = values.select(F.col(name).alias(f"__v_{out}"), F.lit(1).alias(f"__f_{out}"))
    joined = df.join(tagged, value == F.col(f"__v_{out}"), "left")
    return joined.withColumn(out, F.coalesce(F.col(f"__f_{out}"), F.lit(0))).drop(
        f"__v_{out}", f"__f_{out}")


def tag_directory(panel: DataFrame, names: DataFrame) -> DataFrame:
    """Panel rows with nonprofit_hosp / nonprofit_pgp from exact registry names."""
    cols = panel.columns
    out = flag_membership(panel, F.upper("hosp_name"), names, "nonprofit_hosp")
    out = flag_membership(out, F.upper("org_name"), names, "nonprofit_pgp")
    return out.select(*cols, *DIRECTORY_FLAGS)


def linked_in_registry(links: DataFrame, key: str, name: str, names: DataFrame) -> DataFrame:
    """Distinct link keys whose linked directory name is a registry name."""
    hit = links.join(names, F.upper(F.col(name)) == names[names.columns[0]], "left_semi")
    return _values(hit, F.col(key), "__key")


def roster_evidence(links: dict[str, DataFrame], accepted: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """(field, value, one flag per channel): the roster values that prove a nonprofit, each once.

    ``field`` names the roster column; names and streets are in upper case, link keys are unchanged.
    """
    h, g, c = accepted[HOSPITAL.name], accepted[GROUP.name], accepted[COMPANY.name]
    found = [
        ("code7", "nonprofit_hosp", linked_in_registry(links[HOSPITAL.name], "code7", "hosp_name", names)),
        ("expl7", "nonprofit_hosp", _values(h, F.upper("expl7"), "v")),
        ("address1", "nonprofit_hosp", _values(h, F.upper("address1"), "v")),
        ("code3", "nonprofit_pgp", linked_in_registry(links[GROUP.name], "code3", "org_name", names)),
        ("expl3", "nonprofit_pgp", _values(g, F.upper("expl3"), "v")),
        ("company1", "nonprofit_company1", linked_in_registry(links[COMPANY.name], "company1", "org_name", names)),
        ("company1_upper", "nonprofit_company1", _values(c, F.upper("best_match_name"), "v")),
        ("address1", "nonprofit_company1", _values(c, F.upper("best_match_address"), "v")),
    ]
    rows = [values.select(F.lit(field).alias("field"), F.col(values.columns[0]).alias("value"),
                          *[F.lit(int(f == flag)).alias(f) for f in ROSTER_FLAGS])
            for field, flag, values in found]
    return reduce(DataFrame.unionByName, rows).groupBy("field", "value").agg(
        *[F.max(f).alias(f) for f in ROSTER_FLAGS])


def evidence_values(roster: DataFrame, *keep: str) -> DataFrame:
    """The values of each roster line that can prove a nonprofit: ``field`` and ``value``, beside the columns to ``keep``."""
    fields = {"code7": F.col("code7"), "expl7": F.upper("expl7"), "code3": F.col("code3"), "expl3": F.upper("expl3"),
              "company1": F.col("company1"), "company1_upper": F.upper("company1"), "address1": F.upper("address1")}
    return roster.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), value.alias("value")) for field, value in fields.items()
    ])).alias("v")).select(*keep, "v.*").where(F.col("value").isNotNull())


def tag_roster(roster: DataFrame, links: dict[str, DataFrame], accepted: dict[str, DataFrame],
               names: DataFrame) -> DataFrame:
    """Roster rows with one flag per channel: link evidence OR accepted fuzzy evidence.

    Each line's values become narrow rows that meet the evidence in one join; only lines with
    evidence come back to the roster, by their ``line_no``.
    """
    values = evidence_values(roster, "line_no")
    proven = values.join(roster_evidence(links, accepted, names), ["field", "value"]).groupBy("line_no").agg(
        *[F.max(f).alias(f) for f in ROSTER_FLAGS])
    return roster.join(proven, "line_no", "left").select(
        *roster.columns, *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in ROSTER_FLAGS])


def present_flags(df: DataFrame, expected: tuple[str, ...]) -> list[str]:
    """The expected flag columns that ``df`` has."""
    return [f for f in expected if f in df.columns]


def rollup_flags(df: DataFrame, flags: list[str], suffix: str) -> DataFrame:
    """Per non-null npi, each flag's maximum over all rows and years."""
    return df.where(F.col("npi").isNotNull()).groupBy("npi").agg(*[
        F.max(F.col(f).cast("int")).alias(f + suffix) for f in flags
    ])


def tag_people(people: DataFrame, sources: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Every people row with the ever-nonprofit flags of each source, suffixed by source.

    ``sources`` maps a suffix to (tagged table, expected flags).  A source
    contributes the expected flags it has; a person absent from a source gets 0.
    Raises ``ValueError`` when no source has any flag column.
    """
    found = {sfx: (df, present_flags(df, flags)) for sfx, (df, flags) in sources.items()}
    if not any(flags for _, flags in found.values()):
        raise ValueError("no source has any nonprofit flag column")
    out = people
    added: list[str] = []
    for sfx, (df, flags) in found.items():
        if not flags:
            continue
        out = out.join(rollup_flags(df, flags, sfx), "npi", "left")
        added += [f + sfx for f in flags]
    return out.select(*people.columns, *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in added])


def tag_people_nonprofit(people: DataFrame, directory: DataFrame, roster: DataFrame) -> DataFrame:
    """The five ever-nonprofit flags per person from the tagged directory and roster."""
    return tag_people(people, {"_pc": (directory, DIRECTORY_FLAGS), "_ska": (roster, ROSTER_FLAGS)})


def people_ever_nonprofit_directory(people: DataFrame, directory: DataFrame) -> DataFrame:
    """The two directory flags per person: the one-source slice of the people flags."""
    return tag_people(people, {"_pc": (directory, DIRECTORY_FLAGS)})


def nonprofit_flag_coverage(people_flags: DataFrame, prefix: str = "nonprofit_") -> DataFrame:
    """One row: people, people with any flag above zero, and whether nobody has one."""
    flags = [c for c in people_flags.columns if c.startswith(prefix)]
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(f), F.lit(0)) for f in flags]) if flags else F.lit(0)
    return people_flags.agg(
        F.count(F.lit(1)).alias("people"), F.count_if(total > 0).alias("flagged"),
    ).select("people", "flagged", (F.col("flagged") == 0).alias("all_zero"))


def report_flag_coverage(coverage: DataFrame) -> dict:
    """Collect the one-row coverage report and warn when no person is flagged."""
    row = coverage.first()
    report = row.asDict() if row else {"people": 0, "flagged": 0, "all_zero": True}
    if report["all_zero"]:
        warnings.warn("no person has any nonprofit flag", RuntimeWarning, stacklevel=2)
    return report


def organization_crosswalk(links: dict[str, DataFrame], accepted: dict[str, DataFrame],
                           residues: DataFrame, names: DataFrame) -> DataFrame:
    """Every roster key's evidence: its shared-people link or its accepted registry match."""
    parts = []
    reg = names.select(F.col(names.columns[0]).alias("__r"), F.lit(1).alias("__in"))
    for ch in CHANNELS:
        name_out = [out for out, src in ch.carry if src == ch.entity_field][0]
        link = links[ch.name].select(
            F.lit(ch.name).alias("channel"), F.lit("link").alias("source"),
            F.col(ch.key).alias("key"), F.col(name_out).alias("matched_name"),
            F.col("pc_address").alias("matched_street"),
        )
        link = link.join(reg, F.upper("matched_name") == F.col("__r"), "left").select(
            "channel", "source", "key", "matched_name", "matched_street",
            F.coalesce(F.col("__in"), F.lit(0)).alias("in_registry"))
        parts.append(link)
        keys = residues.where(F.col("channel") == ch.name).select("line_no", F.col(ch.key).alias("key"))
        fuzzy = accepted[ch.name].select("line_no", "best_match_name", "best_match_address").join(keys, "line_no")
        parts.append(fuzzy.select(
            F.lit(ch.name).alias("channel"), F.lit("fuzzy").alias("source"), "key",
            F.col("best_match_name").alias("matched_name"),
            F.col("best_match_address").alias("matched_street"), F.lit(1).alias("in_registry"),
        ).distinct())
    return reduce(DataFrame.unionByName, parts)


def _person_year_flags(tagged_directory: DataFrame) -> DataFrame:
    rows = tagged_directory.where(F.col("npi").isNotNull())
    return rows.groupBy("year", "npi").agg(
        F.max("nonprofit_hosp").alias("hosp"), F.max("nonprofit_pgp").alias("pgp"))


def nonprofit_share_by_year(tagged_directory: DataFrame) -> DataFrame:
    """Per year: distinct people, and those at a registry-named hospital or practice."""
    py = _person_year_flags(tagged_directory)
    return py.groupBy("year").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("hosp") == 1).alias("people_hosp"),
        F.count_if(F.col("pgp") == 1).alias("people_pgp"),
        F.count_if((F.col("hosp") == 1) | (F.col("pgp") == 1)).alias("people_any"),
    ).withColumn("share_any", F.col("people_any") / F.col("people"))


def first_nonprofit_year(tagged_directory: DataFrame) -> DataFrame:
    """Per person ever flagged: first flagged year, flagged years, listed years."""
    py = _person_year_flags(tagged_directory).withColumn(
        "flagged", (F.col("hosp") == 1) | (F.col("pgp") == 1))
    per = py.groupBy("npi").agg(
        F.min(F.when(F.col("flagged"), F.col("year"))).alias("first_year"),
        F.count_if(F.col("flagged")).alias("years_flagged"),
        F.count(F.lit(1)).alias("years_listed"),
    )
    return per.where(F.col("years_flagged") > 0)


def nonprofit_share_by_graduation_year(people_flags: DataFrame) -> DataFrame:
    """Per graduation year (null its own group): people, flagged people, share."""
    anyf = reduce(lambda a, b: a | b, [F.col(f) == 1 for f in PERSON_FLAGS])
    return people_flags.groupBy("grad_year").agg(
        F.count(F.lit(1)).alias("people"), F.count_if(anyf).alias("flagged"),
    ).withColumn("share", F.col("flagged") / F.col("people"))


def nonprofit_gradyear_regression(people_flags: DataFrame) -> DataFrame:
    """Least-squares fit of each nonprofit outcome on graduation year.

    Outcomes are 'any' (any of the five flags) and each flag; people without a
    graduation year are left out.  The fit is one distributed
    aggregation, so it scales with the people table.  Columns: outcome,
    n, mean_outcome, slope, intercept, r_squared, slope_se.
    """
    anyf = any_flag(*PERSON_FLAGS)
    outcomes = [("any", anyf), *[(f, F.col(f)) for f in PERSON_FLAGS]]
    rows = people_flags.where(F.col("grad_year").isNotNull()).select(
        F.col("grad_year").cast("double").alias("x"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("outcome"), e.cast("double").alias("y"))
                            for n, e in outcomes])).alias("o"),
    ).select("o.outcome", "x", "o.y")
    fits = rows.groupBy("outcome").agg(
        F.regr_count("y", "x").alias("n"), F.avg("y").alias("mean_outcome"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r2"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
    )
    # Residual variance of the slope; a constant outcome has no share of variance to explain.
    spread = F.col("syy") * (1 - F.col("r2")) / (F.col("n") - 2) / F.col("sxx")
    return fits.select(
        "outcome", "n", "mean_outcome", "slope", "intercept",
        F.when(F.col("syy") > 0, F.col("r2")).alias("r_squared"),
        F.when((F.col("n") > 2) & (F.col("sxx") > 0), F.sqrt(F.greatest(spread, F.lit(0.0)))).alias("slope_se"),
    )


def person_flag_evidence(tagged_directory: DataFrame, roster: DataFrame, links: dict[str, DataFrame], accepted: dict[str, DataFrame],
                         names: DataFrame, people: DataFrame) -> DataFrame:
    """What earned each person each flag: one row per npi, flag, kind of evidence and value in upper case.

    Kinds: ``registry_name`` (a directory name that the registry has), ``link`` (the registry name that
    a roster key links to), ``name`` and ``street`` (the roster's own, accepted by a registry match).
    Every way in which a line earns a flag counts.  ``row_count``, ``first_year`` and ``last_year``
    describe the lines that give the evidence.
    """
    directory = reduce(DataFrame.unionByName, [
        tagged_directory.where(F.col(flag) == 1).select(
            "npi", "year", F.lit(f"{flag}_pc").alias("flag"), F.lit("registry_name").alias("evidence"), F.upper(name).alias("shown"))
        for flag, name in zip(DIRECTORY_FLAGS, ("hosp_name", "org_name"))])

    registry = names.select(F.col(names.columns[0]).alias("shown"))
    linked = [
        links[ch.name].select(F.lit(ch.key).alias("field"), F.col(ch.key).alias("value"), F.upper(name).alias("shown"))
        .join(registry, "shown", "left_semi").select("field", "value", F.lit(flag).alias("flag"), F.lit("link").alias("evidence"), "shown").distinct()
        for ch, flag, name in zip((HOSPITAL, GROUP, COMPANY), ROSTER_FLAGS, ("hosp_name", "org_name", "org_name"))]
    matched = [
        _values(accepted[ch.name], F.upper(column), "value").select(
            F.lit(field).alias("field"), "value", F.lit(flag).alias("flag"), F.lit(kind).alias("evidence"), F.col("value").alias("shown"))
        for ch, flag, field, kind, column in (
            (HOSPITAL, "nonprofit_hosp", "expl7", "name", "expl7"), (HOSPITAL, "nonprofit_hosp", "address1", "street", "address1"),
            (GROUP, "nonprofit_pgp", "expl3", "name", "expl3"),
            (COMPANY, "nonprofit_company1", "company1_upper", "name", "best_match_name"),
            (COMPANY, "nonprofit_company1", "address1", "street", "best_match_address"))]
    listed = evidence_values(roster, "npi", "year").join(reduce(DataFrame.unionByName, [*linked, *matched]), ["field", "value"]).select(
        "npi", "year", F.concat("flag", F.lit("_ska")).alias("flag"), "evidence", "shown")

    return directory.unionByName(listed).join(people.select("npi").distinct(), "npi", "left_semi").groupBy(
        "npi", "flag", "evidence", F.col("shown").alias("value")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
