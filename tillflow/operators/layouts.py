"""Normalize every batch layout to the common schema used for publishing.

The input is a cell frame (see `batch_records`), so each record is read using its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    split,
    when,
)

from tillflow.functions.money import amount_bi, finite_or_zero
from tillflow.functions.text import column_named, non_empty, number, or_empty, trimmed
from tillflow.functions.times import join_time_parts, parse_iso_time, to_year_first
from tillflow.operators.batch_records import MANUAL_BATCH_PREFIX, SOURCE_FILE
from tillflow.operators.projection import (
    filter_non_null_with_barrier,
    with_pushdown_barrier,
)
from tillflow.schemas import EXPORT_FIELDS, SOURCE_FIELDS

DOLLARS, DONG = "USD", "VND"

# Header aliases for each field, in order of precedence.
USER_NAMES = ("User", "Card")
AMOUNT_NAMES = ("Amount", "Amount_VND")
TEXT_NAMES = {
    "merchant_name": ("Merchant Name", "Merchant_Name"),
    "merchant_city": ("Merchant City", "Merchant_City"),
    "error_text": ("Errors?", "Errors"),
    "is_fraud": ("Is Fraud?", "Is Fraud"),
}
TIME_PART_NAMES = ("Year", "Month", "Day", "Time")
OTHER_TIME_NAMES = ("event_time", "Transaction_Date", "Transaction_Time", "Date&Time")

KNOWN_HEADER_NAMES = tuple(
    dict.fromkeys(
        name
        for names in (
            EXPORT_FIELDS.values(),
            SOURCE_FIELDS.values(),
            OTHER_TIME_NAMES,
            AMOUNT_NAMES,
            *TEXT_NAMES.values(),
        )
        for name in names
    )
)


def _resolve_cell(cells: DataFrame, *aliases: str) -> Column:
    """Return the value of the first alias present in the record's file, or null if none is."""
    candidates = (column_named(name) for name in aliases if name in cells.columns)
    return coalesce(*candidates, lit(None).cast("string"))


def _zero_pad_date(time_text: Column) -> Column:
    return regexp_replace(time_text, r"-(?=\d[-T])", "-0")


def _timestamp_candidates(cells: DataFrame) -> list[Column]:
    """Return a candidate timestamp string for each of four rules, null where a rule does not apply.

    1: non-empty event_time. 2: Year, Month, Day and Time columns, regardless of their values.
    3: day/month/year Transaction_Date with Transaction_Time. 4: non-empty Date&Time.
    """
    event_time, date, time, date_time = (
        _resolve_cell(cells, name) for name in OTHER_TIME_NAMES
    )
    parts = (trimmed(_resolve_cell(cells, name)) for name in TIME_PART_NAMES)
    transaction_time = _zero_pad_date(concat(to_year_first(date), lit("T"), time))
    return [
        when(event_time != "", event_time),
        _zero_pad_date(join_time_parts(*parts)),
        when(array_size(split(date, "/")) == 3, transaction_time),
        when(date_time != "", date_time),
    ]


def time_rule(cells: DataFrame) -> Column:
    """Return the number of the first timestamp rule that applies to a record, or 0 if none does."""
    rules = (
        when(text.isNotNull(), rule)
        for rule, text in enumerate(_timestamp_candidates(cells), 1)
    )
    return coalesce(*rules, lit(0))


def record_time(cells: DataFrame) -> Column:
    """Parse the timestamp selected by `time_rule`. If ISO parsing fails, no later rule is tried."""
    return parse_iso_time(coalesce(*_timestamp_candidates(cells)))


def with_record_time(cells: DataFrame, output_col: str) -> DataFrame:
    """Add `record_time` as `output_col`, with a pushdown barrier so filters do not reparse it."""
    with_time_text = with_pushdown_barrier(
        cells, _time_text=coalesce(*_timestamp_candidates(cells))
    )
    return with_pushdown_barrier(
        with_time_text, **{output_col: parse_iso_time("_time_text")}
    ).drop("_time_text")


def parse_user_number(user_id: Column) -> Column:
    """Parse the user ID as a number for reporting: 0 if missing, null if non-numeric."""
    return when(non_empty(user_id), number(user_id)).otherwise(0.0)


def record_user(cells: DataFrame) -> Column:
    """Resolve a record's user field and parse it with `parse_user_number`."""
    return parse_user_number(_resolve_cell(cells, *USER_NAMES))


def resolve_text_columns(cells: DataFrame) -> list[Column]:
    """Return merchant, city, error and fraud label verbatim, or empty if a file lacks the column."""
    return [
        or_empty(_resolve_cell(cells, *aliases)).alias(column)
        for column, aliases in TEXT_NAMES.items()
    ]


def select_known_cells(cells: DataFrame) -> DataFrame:
    """Prune the cell frame to `SOURCE_FILE` and the known header columns."""
    known_cols = {SOURCE_FILE, *KNOWN_HEADER_NAMES}
    return cells.select(
        *(column_named(name) for name in cells.columns if name in known_cols)
    )


def normalize_records(cells: DataFrame, currency: str = DONG) -> DataFrame:
    """Map all records to file_name, event_time, user_num, amount, currency and four text columns.

    Amounts are not converted. They are tagged as USD for manual batches and `currency` otherwise.
    """
    is_manual = _resolve_cell(cells, SOURCE_FILE).startswith(MANUAL_BATCH_PREFIX)
    timestamped = with_record_time(select_known_cells(cells), "_time")
    return with_pushdown_barrier(timestamped, user_num=record_user(cells)).select(
        _resolve_cell(cells, SOURCE_FILE).alias("file_name"),
        col("_time").alias("event_time"),
        "user_num",
        amount_bi(_resolve_cell(cells, *AMOUNT_NAMES)).alias("amount"),
        when(is_manual, DOLLARS).otherwise(currency).alias("currency"),
        *resolve_text_columns(cells),
    )


def to_publishable_records(cells: DataFrame, currency: str = DONG) -> DataFrame:
    """Apply `normalize_records` and keep rows with a numeric user, as report endpoints require."""
    return normalize_records(cells, currency).where(col("user_num").isNotNull())


def landed_to_publishable(landed: DataFrame) -> DataFrame:
    """Map curated rows to the publishing schema. Filters on `event_time` push down to the scan."""
    return filter_non_null_with_barrier(
        landed, user_num=parse_user_number(col("user_id"))
    ).select(
        "event_time",
        "user_num",
        finite_or_zero("amount_vnd").alias("amount"),
        lit(DONG).alias("currency"),
        *(or_empty(column).alias(column) for column in TEXT_NAMES),
    )
