"""Filter raw transactions and project them to the curated schema, in batch or streaming."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillflow.functions.money import DEFAULT_RATE, amount_vnd, signed_amount
from tillflow.functions.text import non_empty
from tillflow.functions.times import hour_from_time, weekday_label_vi
from tillflow.operators.payments import payment_time
from tillflow.schemas import CURATED_COLUMNS, TIME_PARTS

# Only this exact label marks a transaction as non-fraudulent. Other spellings are not accepted.
NOT_FRAUD_LABEL = "No"


def is_not_fraud() -> Column:
    """Check that the fraud label is exactly `NOT_FRAUD_LABEL`."""
    return col("is_fraud").eqNullSafe(NOT_FRAUD_LABEL)


def is_error_free() -> Column:
    """Check that the error field is null or empty. Even a space or `No` counts as an error."""
    return col("error_text").isNull() | (col("error_text") == "")


def has_time_parts() -> Column:
    """Check that all four date and time fields are non-empty, without validating their values."""
    return reduce(operator.and_, map(non_empty, TIME_PARTS))


def filter_not_fraud(raw: DataFrame) -> DataFrame:
    return raw.where(is_not_fraud())


def filter_no_errors(raw: DataFrame) -> DataFrame:
    return raw.where(is_error_free())


def filter_date_parts(raw: DataFrame) -> DataFrame:
    return raw.where(has_time_parts())


def filter_clean(raw: DataFrame) -> DataFrame:
    """Keep non-fraudulent, error-free rows that have all date and time fields populated."""
    return (
        raw.transform(filter_not_fraud)
        .transform(filter_no_errors)
        .transform(filter_date_parts)
    )


def project_curated(
    clean: DataFrame,
    rate: Column | float = DEFAULT_RATE,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select `passthrough_cols` followed by the ten curated columns.

    An invalid date or time produces a null `event_time`.
    """
    enriched = clean.withColumn("event_time", payment_time()).withColumns(
        {
            "event_hour": hour_from_time("txn_time"),
            "day_label": weekday_label_vi("event_time"),
            "amount_vnd": amount_vnd("amount", rate),
        }
    )
    return enriched.select(*passthrough_cols, *CURATED_COLUMNS)


def defect_conditions() -> dict[str, Column]:
    """Return the named conditions under which curation would drop or silently corrupt a raw row."""
    return {
        "not_cleared": ~is_not_fraud(),
        "has_error": ~is_error_free(),
        "missing_time": ~has_time_parts(),
        "invalid_time": has_time_parts() & payment_time().isNull(),
        "bad_amount": signed_amount("amount").isNull(),
    }
