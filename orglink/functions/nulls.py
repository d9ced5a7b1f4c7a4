"""Missing-value tokens of delivered CSV extracts.

Extracts are delivered as text, and a cell that a lenient CSV reader treats as
missing can appear as any of the tokens below.  They are compared exactly and
case-sensitively; nothing is trimmed first, so ``' NA'`` and ``'na'`` stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text that a lenient CSV reader reads as a missing value, even for text columns.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_if_token(column: Column | str) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalize_null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace missing-value tokens by null in every (or the named) string column.

    Non-string columns pass through unchanged; the row count never changes and
    applying the step twice equals applying it once.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(*[
        null_if_token(F.col(name)).alias(name) if name in targets else F.col(name)
        for name in df.columns
    ])
