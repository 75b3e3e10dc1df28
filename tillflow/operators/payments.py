"""Payment filters and column expressions shared by reports and monitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillflow.functions.money import cents, finite_or_zero
from tillflow.functions.text import normalize_text, non_empty
from tillflow.functions.times import event_time_from_parts
from tillflow.operators.projection import filter_non_null_with_barrier
from tillflow.schemas import TIME_PARTS


def has_card() -> Column:
    """Check that both user ID and card number are set; card numbers are not unique across users."""
    return non_empty("user_id") & non_empty("card_no")


def payment_time() -> Column:
    """Return the event time of a raw transaction or decoded message, or null if it is invalid."""
    return event_time_from_parts(*TIME_PARTS)


def cents_or_zero() -> Column:
    """Return the raw amount in signed cents, or 0 if it cannot be parsed."""
    return coalesce(cents("amount"), lit(0))


def filter_valid_time(raw_df: DataFrame) -> DataFrame:
    """Keep raw rows with a valid timestamp and add it as `event_time`."""
    return filter_non_null_with_barrier(raw_df, event_time=payment_time())


def filter_valid_amount(raw_df: DataFrame) -> DataFrame:
    """Keep raw rows with a parseable amount and add it as signed `cents`."""
    return filter_non_null_with_barrier(raw_df, cents=cents("amount"))


def prepare_spending(landed_df: DataFrame) -> DataFrame:
    """Keep landed rows with an event time; add normalized `city` and finite `vnd` to aggregate."""
    return landed_df.where(col("event_time").isNotNull()).withColumns(
        {"city": normalize_text("merchant_city"), "vnd": finite_or_zero("amount_vnd")}
    )
