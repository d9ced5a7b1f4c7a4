"""Text normalization, tokenization and veto tests, as native Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value.  Java's \s with (?U) covers the
# Unicode White_Space property; the file, group, record and unit separators
# (U+001C to U+001F) are added because Python's str.strip removes them too.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Post-office box addresses: "PO BOX", "P.O. BOX", "POBOX", "POST OFFICE BOX",
# "BOX <digit>" and "PO <digit>", matched anywhere in the upper-cased text with
# Unicode word boundaries and white space.
PO_BOX_PATTERN = r"(?U)\b(?:(?:P\.?\s*O\.?\s*|POST\s+OFFICE\s+)BOX\b|(?:BOX|P\.?\s*O\.?)\s+\d)"

# Substrings of an upper-cased organization name that mark a religious body.
RELIGIOUS_WORDS: tuple[str, ...] = ("CHURCH", "MINISTRIES")

# Stop words removed from tokens before TF-IDF weighting, unless a caller passes
# its own list.
DEFAULT_STOP_WORDS: tuple[str, ...] = ("the", "inc")


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def ustrip(column: Column | str) -> Column:
    """Strip Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(column), _EDGE_SPACE, "")


def entity_key(column: Column | str) -> Column:
    """Directory entity name: null as '', stripped, then lower-cased."""
    return F.lower(ustrip(F.coalesce(_col(column), F.lit(""))))


def code_key(column: Column | str) -> Column:
    """Roster code as compared across files: stripped of edge white space."""
    return ustrip(column)


def company_key(column: Column | str) -> Column:
    """Roster employer name as compared across files: stripped, lower-cased."""
    return F.lower(ustrip(column))


def is_blank(column: Column | str) -> Column:
    """True when the value is empty after stripping Unicode white space."""
    return ustrip(column) == F.lit("")


def zip_block(column: Column | str, width: int = 2) -> Column:
    """Blocking key: the first ``width`` characters of the raw ZIP text."""
    return F.substring(_col(column), 1, width)


def tokens(column: Column | str, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> Column:
    """Lower-cased word tokens of a text, repeats kept, stop words removed.

    A null text has no tokens.
    """
    found = F.regexp_extract_all(
        F.lower(F.coalesce(_col(column), F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    stops = sorted(set(stop_words))
    if not stops:
        return found
    return F.filter(found, lambda t: ~t.isin(*stops))


def is_po_box(column: Column | str) -> Column:
    """True when the upper-cased address is a post-office box; null gives false."""
    return F.coalesce(F.upper(_col(column)).rlike(PO_BOX_PATTERN), F.lit(False))


def has_religious_word(column: Column | str, words: Iterable[str] = RELIGIOUS_WORDS) -> Column:
    """True when the upper-cased name contains a religious keyword; null gives false."""
    upper = F.upper(_col(column))
    test = None
    for word in words:
        hit = upper.contains(word)
        test = hit if test is None else (test | hit)
    return F.coalesce(test, F.lit(False))
