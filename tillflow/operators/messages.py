"""Serialize and deserialize raw transactions as keyed JSON messages, in batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, try_validate_utf8, xxhash64

from tillflow.functions.json_text import (
    parse_with_sentinel,
    quote_numbers,
    unwrap_if_valid,
)
from tillflow.functions.text import or_empty
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.schemas import SOURCE_FIELDS


def json_encode(raw: DataFrame) -> DataFrame:
    """Serialize each row as a flat JSON object of the 15 source fields, keyed by card number."""
    payload = struct(
        *(or_empty(column).alias(name) for column, name in SOURCE_FIELDS.items())
    )
    return raw.select(
        or_empty("card_no").alias("msg_key"), to_json(payload).alias("msg_value")
    )


def json_decode(messages: DataFrame) -> DataFrame:
    """Add `well_formed` and the 15 raw columns, parsing each `msg_value` once.

    A value that is not exactly one complete UTF-8 JSON object is malformed and yields null fields.
    """
    text = try_validate_utf8(col("msg_value").cast("string"))
    schema_ddl = ", ".join(f"`{name}` string" for name in SOURCE_FIELDS.values())
    sentinel = xxhash64("msg_value")
    wrapped_record = parse_with_sentinel(quote_numbers(text), schema_ddl, sentinel)
    parsed = messages.withColumn("_sealed", wrapped_record)
    record = col("_record")
    return with_pushdown_barrier(
        parsed, _record=unwrap_if_valid(col("_sealed"), sentinel)
    ).select(
        *messages.columns,
        record.isNotNull().alias("well_formed"),
        *(record[name].alias(column) for column, name in SOURCE_FIELDS.items()),
    )
