"""Trimming, match keys, ID standardization and strict casts for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from grandstand.functions.columns import column

# Unicode White_Space plus the separators U+001C to U+001F. Spark's trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Matches the whole string, capturing the first run of ASCII letters and the next run of digits if
# both exist. The pattern never backtracks, so a long value without digits takes linear time.
_LETTERS_THEN_DIGITS = r"(?s)\A(?:[^A-Za-z]*+([A-Za-z]++)\P{Nd}*+(\p{Nd}++).*|.*)"


def trim(text: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(column(text), lit(WHITE_SPACE))


def is_blank(text: str | Column) -> Column:
    """Return whether the text is empty or all whitespace, or null for null input."""
    return column(text).rlike(rf"\A[{_SPACE}]*+\z")


def equals_trimmed(text: str | Column, value: str) -> Column:
    """Return whether the trimmed text equals ``value``. Never null, so negating it keeps nulls."""
    return coalesce(column(text).contains(value) & (trim(text) == value), lit(False))


def match_key(text: str | Column) -> Column:
    """Lowercase, trim and collapse whitespace to build a match key. Null gives an empty string."""
    collapsed = regexp_replace(coalesce(column(text), lit("")), f"[{_SPACE}]+", " ")
    return lower(F.trim(collapsed))


def normalize_id(text: str | Column) -> Column:
    """Lowercase an ID and remove whitespace, colons, underscores and hyphens."""
    return regexp_replace(lower(column(text)), f"[{_SPACE}:_-]+", "")


def standard_id(text: str | Column) -> Column:
    """Standardize an ID to its first run of letters, lowercased, plus the next run of digits.

    Falls back to ``normalize_id`` if there is no match.
    ``Coastal Dash 07`` gives ``coastal07`` and ``Night_Show`` gives ``nightshow``.
    """
    letters_and_digits = lower(
        regexp_replace(column(text), _LETTERS_THEN_DIGITS, "$1$2")
    )
    return coalesce(nullif(letters_and_digits, lit("")), normalize_id(text))


def to_integer(text: str | Column) -> Column:
    """Trim and parse an optional minus and ASCII digits as a long; null if invalid or too large."""
    return regexp_extract(trim(text), r"\A-?[0-9]+\z", 0).try_cast("long")


def to_number(text: str | Column) -> Column:
    """Trim and parse a plain decimal such as ``-0.25`` as a double; null if invalid."""
    return regexp_extract(trim(text), r"\A-?[0-9]+(?:\.[0-9]+)?\z", 0).try_cast(
        "double"
    )


def to_flag(text: str | Column) -> Column:
    """Trim and parse a case-insensitive ``true`` or ``false`` as a boolean; null if invalid."""
    return regexp_extract(trim(text), r"(?i)\A(?:true|false)\z", 0).try_cast("boolean")
