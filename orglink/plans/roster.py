"""The roster: the eleven columns the linkage uses, in roster (line) order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orglink.functions.nulls import null_if_token

ROSTER_TEXT: list[str] = ["id", "npi", "code7", "expl7", "code3", "expl3", "company1",
                          "address1", "zip", "expl5"]
ROSTER_COLUMNS: list[str] = ["line_no", "id", "npi", "year", "code7", "expl7", "code3", "expl3",
                             "company1", "address1", "zip", "expl5"]


def extract_roster(roster: DataFrame) -> DataFrame:
    """One row per roster line, tokens null, year as an integer.

    The roster is read by named columns, so over-long lines stay.  The year is
    an integer only when its text is exactly four ASCII digits.
    """
    year = null_if_token("year")
    return roster.select(
        "line_no",
        *[null_if_token(c).alias(c) for c in ("id", "npi")],
        F.when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int")).alias("year"),
        *[null_if_token(c).alias(c) for c in ROSTER_TEXT if c not in ("id", "npi")],
    ).select(*ROSTER_COLUMNS)
