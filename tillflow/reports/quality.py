"""Data quality reports for the raw transactions and their message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    format_string,
    least,
    length,
    lit,
    min_by,
    octet_length,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tillflow.functions.money import amount_cleaned
from tillflow.functions.text import non_empty, or_empty, trimmed
from tillflow.functions.times import (
    format_date_dmy,
    format_time_hms,
    lenient_time_from_parts,
)
from tillflow.operators.messages import json_decode
from tillflow.operators.ordering import with_lag_values
from tillflow.operators.payments import payment_time
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.schemas import (
    CARD_KEY_COLUMNS,
    RAW_COLUMNS,
    TIME_PARTS,
    TOPIC_POSITION_COLUMNS,
)
from tillflow.sources.tables import read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into the 15 raw string fields, flagging any that are not JSON objects."""
    decoded = json_decode(read_table(spark, data_dir, "card_messages"))
    return decoded.select(*TOPIC_POSITION_COLUMNS, "well_formed", *RAW_COLUMNS)


def format_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw transaction's day-first date, time with seconds and signed USD amount."""
    return read_table(spark, data_dir, "card_transactions").select(
        *CARD_KEY_COLUMNS,
        format_date_dmy("txn_year", "txn_month", "txn_day").alias("date_dmy"),
        format_time_hms("txn_time").alias("time_hms"),
        amount_cleaned("amount").alias("amount_usd"),
    )


def event_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows whose event time is valid for publishing and report the time range."""
    raw_df = read_table(spark, data_dir, "card_transactions")
    return with_pushdown_barrier(raw_df, time=lenient_time_from_parts(*TIME_PARTS)).agg(
        F.count("*").alias("total_rows"),
        F.count("time").alias("valid_rows"),
        count_if(col("time").isNull()).alias("missing_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: missing, padded and distinct counts, maximum length and mode.

    Value counts for all fields are computed in one scan, and every metric is derived from them.
    """
    field_values = read_table(spark, data_dir, "card_transactions").unpivot(
        [], list(RAW_COLUMNS), "field_name", "value"
    )
    field_placeholders = spark.range(1).select(
        explode(lit(list(RAW_COLUMNS))), lit(None).cast("string"), lit(0)
    )
    value, count = col("value"), col("count")
    is_non_empty = non_empty(value)
    count_conditions = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": value != trimmed(value),
    }
    return (
        field_values.groupBy("field_name", "value")
        .count()
        .union(field_placeholders)
        .groupBy("field_name")
        .agg(
            *(
                F.sum(when(condition, count).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            count_if(is_non_empty).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(is_non_empty, struct(-count, value))).alias("top_value"),
            F.max(when(is_non_empty, count).otherwise(0)).alias("top_count"),
        )
    )


def reconcile_source_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's missing and surplus rows relative to the source, per payment date.

    Transactions have no unique ID, so the two sides are compared as multisets of whole records.
    """
    fields = [or_empty(name).alias(name) for name in RAW_COLUMNS]
    source_df = read_table(spark, data_dir, "card_transactions")
    topic_df = json_decode(read_table(spark, data_dir, "card_messages")).where(
        "well_formed"
    )
    record_counts = (
        source_df.select(*fields, lit(True).alias("in_source"))
        .union(topic_df.select(*fields, lit(False)))
        .groupBy(*RAW_COLUMNS)
        .agg(count_if("in_source").alias("s"), count_if(~col("in_source")).alias("t"))
    )
    txn_date = coalesce(to_date(payment_time()).cast("string"), lit("unknown"))
    matched_count = least("s", "t")
    return record_counts.groupBy(txn_date.alias("txn_date")).agg(
        F.sum("s").alias("source_rows"),
        F.sum("t").alias("topic_rows"),
        F.sum(matched_count).alias("matched_rows"),
        F.sum(col("s") - matched_count).alias("missing_rows"),
        F.sum(col("t") - matched_count).alias("surplus_rows"),
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic share, skipped offsets and out-of-order timestamps per partition and day."""
    messages = read_table(spark, data_dir, "card_messages").select(
        *TOPIC_POSITION_COLUMNS,
        "sent_at",
        "msg_key",
        octet_length("msg_value").alias("bytes"),
    )
    lagged = with_lag_values(
        messages, ["partition_no"], "msg_offset", struct("msg_offset", "sent_at")
    )
    previous = col("previous")[0]
    skipped_offsets = col("msg_offset") - previous["msg_offset"] - 1
    daily_stats = lagged.groupBy(
        "partition_no", to_date("sent_at").alias("sent_date")
    ).agg(
        F.count("*").alias("messages"),
        count_distinct("msg_key").alias("distinct_keys"),
        F.sum(zeroifnull("bytes")).alias("value_bytes"),
        F.sum(zeroifnull(skipped_offsets)).alias("skipped_offsets"),
        count_if(col("sent_at") < previous["sent_at"]).alias("time_reversals"),
    )
    day_share = col("messages") / F.sum("messages").over(
        Window.partitionBy("sent_date")
    )
    return daily_stats.select(
        *daily_stats.columns[:3], day_share.alias("day_share"), *daily_stats.columns[3:]
    )


def repair_merchant_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover merchant numbers that a spreadsheet rounded to scientific notation (`5.64508E+18`).

    `repaired_name` is null unless exactly one intact number in the table rounds to that value.
    Trailing zeros may be missing, as in `5.6451E+18`.
    """
    name = col("merchant_name")
    merchants = read_table(spark, data_dir, "card_transactions").groupBy(name).count()
    corrupted = merchants.where(name.rlike(r"^-?\d(\.\d{1,5})?E\+\d\d\z"))
    rounded_name = format_string("%.5E", name.try_cast("double"))
    candidates = (
        merchants.where(name.rlike(r"^-?[1-9]\d{11,18}\z"))
        .groupBy(rounded_name.alias("cut"))
        .agg(F.count("*").alias("candidates"), F.min(name).alias("original"))
    )
    return corrupted.join(candidates, rounded_name == col("cut"), "left").select(
        name,
        col("count").alias("txn_count"),
        zeroifnull("candidates").alias("candidates"),
        when(col("candidates") == 1, col("original")).alias("repaired_name"),
    )
