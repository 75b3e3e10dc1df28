"""Lenient parsing of the fraud and error fields for reporting.

Curation is stricter (see `operators.curation`): it drops rows labelled `no` and rows whose error
is a single space, although neither counts as fraud or an error here.
"""

from __future__ import annotations

from pyspark.sql import Column

from tillflow.functions.text import (
    ColumnOrName,
    as_column,
    matches_trimmed,
    non_empty,
    or_empty,
)

# Values that mean fraud and "no error", ignoring case and surrounding whitespace.
FRAUD_WORDS = ("yes", "true", "1")
NO_ERROR_WORDS = ("", "no", "none", "false")


def _is_one_of(text: ColumnOrName, words: tuple[str, ...]) -> Column:
    return matches_trimmed(or_empty(text), f"(?i:{'|'.join(words)})")


def is_fraud(label: ColumnOrName = "is_fraud") -> Column:
    """Check for a fraud label; never null. Testing for `No` first lets most rows skip the regex."""
    return ~as_column(label).eqNullSafe("No") & _is_one_of(label, FRAUD_WORDS)


def has_error(error_text: ColumnOrName = "error_text") -> Column:
    """Check whether the text indicates an error; never null."""
    return non_empty(error_text) & ~_is_one_of(error_text, NO_ERROR_WORDS)


def is_fraud_flag(label: ColumnOrName = "is_fraud") -> Column:
    """Return `is_fraud` as 1 or 0."""
    return is_fraud(label).cast("int")


def has_error_flag(error_text: ColumnOrName = "error_text") -> Column:
    """Return `has_error` as 1 or 0."""
    return has_error(error_text).cast("int")
