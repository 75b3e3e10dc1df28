"""Text normalization and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, lit, lower, when

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n"
_PADDING = r"[ \t\r\n]*+"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def non_empty(text: ColumnOrName) -> Column:
    """Check for a non-empty string. The result is never null, so it is safe to negate."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for use as a grouping key; null becomes an empty string."""
    return lower(trimmed(or_empty(text)))


def matches_trimmed(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text fully matches a regex, ignoring surrounding whitespace."""
    return as_column(text).rlike(rf"^{_PADDING}(?:{pattern}){_PADDING}\z")


def is_finite(value: ColumnOrName) -> Column:
    """Check for a finite value. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def number(text: ColumnOrName, kind: str = "double") -> Column:
    """Parse a finite decimal, or return null. A plain cast would accept `12d`, `0x1p3` or `nan`."""
    value = as_column(text).try_cast(kind)
    return when(matches_trimmed(text, _DECIMAL) & is_finite(value), value)


def parse_integer(text: ColumnOrName, kind: str = "int") -> Column:
    """Parse an optionally signed integer as type `kind`; null if invalid or out of range."""
    return when(matches_trimmed(text, _INTEGER), as_column(text).try_cast(kind))
