"""Linking organizations of two sources by the people they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orglink.operators.ordering import first_per_group


def shared_member_pairs(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pair rows of two sources listing the same member in the same period."""
    return left.join(right, list(on), "inner")


def vote_counts(pairs: DataFrame, group: Sequence[str], out: str = "shared_npi_count") -> DataFrame:
    """Count row pairs per candidate link (pairs, not distinct people)."""
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias(out))


def pick_winners(votes: DataFrame, key: str, count: str, ties: Sequence[Column | str]) -> DataFrame:
    """One candidate per key: the highest count, then the tie-break order."""
    return first_per_group(votes, [key], [F.col(count).desc(), *ties])


def first_non_null(pairs: DataFrame, group: Sequence[str], columns: dict[str, str], order: Sequence[str]) -> DataFrame:
    """Per group, each output column's first non-null source value by ``order``.

    Rows where the value is null carry a null ordering key, which ``min_by``
    skips, so a column is null only if all its values are.
    """
    key = F.struct(*order)
    return pairs.groupBy(*group).agg(*[
        F.min_by(F.col(src), F.when(F.col(src).isNotNull(), key)).alias(out)
        for out, src in columns.items()
    ])
