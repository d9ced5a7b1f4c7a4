"""Score tests and 0/1 flag arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes(score: Column | str, threshold: float, inclusive: bool) -> Column:
    """Non-null boolean: the score is a number at (or above) the threshold.

    Null and NaN scores fail; Spark orders NaN above every number, so NaN is
    excluded explicitly.
    """
    s = F.col(score) if isinstance(score, str) else score
    above = s >= F.lit(threshold) if inclusive else s > F.lit(threshold)
    return F.coalesce(above & ~F.isnan(s), F.lit(False))


def lenient_double(column: Column | str) -> Column:
    """Parse a score leniently: junk and NaN become null."""
    c = F.col(column) if isinstance(column, str) else column
    parsed = c.cast("string").try_cast("double")
    return F.when(~F.isnan(parsed), parsed)


def any_flag(*flags: Column | str) -> Column:
    """OR of 0/1 indicators, counting missing as 0."""
    cols = [F.coalesce(F.col(f) if isinstance(f, str) else f, F.lit(0)) for f in flags]
    return F.greatest(*cols) if len(cols) > 1 else cols[0]
