"""Parse USD amounts in the source format and convert them to VND."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, replace, rint, when

from tillflow.functions.text import ColumnOrName, as_column, is_finite, number

# Fallback exchange rate (VND per USD) when no source has a rate for the day.
DEFAULT_RATE = 25_000.0

_DOLLAR_LIMIT = 1e12


def _remove_characters(text: ColumnOrName, characters: str) -> Column:
    for character in characters:
        text = replace(text, lit(character))
    return as_column(text)


def signed_amount(amount: ColumnOrName) -> Column:
    """Parse `$-1,234.50` as -1234.5; null if not numeric after removing `$` and commas."""
    return number(_remove_characters(amount, "$,"))


def amount_cleaned(amount: ColumnOrName) -> Column:
    """Parse the display amount as a float. Only `$` is removed, so a comma yields null."""
    return number(_remove_characters(amount, "$"), "float")


def amount_usd_abs(amount: ColumnOrName) -> Column:
    """Return the absolute amount in USD, so refunds become positive."""
    return F.abs(signed_amount(amount))


def usd_to_vnd(dollars: Column, rate: Column | float) -> Column:
    """Convert USD to whole VND, rounding half to even; null becomes 0."""
    return coalesce(rint(dollars * rate), lit(0.0))


def amount_vnd(amount: ColumnOrName, rate: Column | float = DEFAULT_RATE) -> Column:
    """Return the absolute amount in whole VND, or 0 if it cannot be parsed."""
    return usd_to_vnd(amount_usd_abs(amount), rate)


def amount_bi(amount: ColumnOrName) -> Column:
    """Return the signed, unconverted amount for reporting, or 0 if it cannot be parsed."""
    return coalesce(signed_amount(amount), lit(0.0))


def cents(amount: ColumnOrName) -> Column:
    """Convert to signed integer cents; null if invalid or at least $1 trillion in magnitude.

    The amount is rounded half to even at two decimals before scaling, because `1.015 * 100` is
    slightly below 101.5 in floating point.
    """
    in_range = (
        F.abs(_remove_characters(amount, "$,").try_cast("double")) < _DOLLAR_LIMIT
    )
    return when(in_range, rint(bround(signed_amount(amount), 2) * 100).cast("bigint"))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinities with 0 so that stored amounts are safe to sum."""
    return when(is_finite(value), as_column(value)).otherwise(0.0)
