"""Fraud and error rate breakdowns from the labelled raw transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    avg,
    col,
    count_if,
    explode,
    hour,
    lit,
    split,
    sqrt,
    transform,
    try_divide,
)

from tillflow.functions.flags import NO_ERROR_WORDS, has_error, is_fraud
from tillflow.functions.text import normalize_text, non_empty
from tillflow.functions.times import bucket_2h, is_weekend
from tillflow.operators.payments import filter_valid_time
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.scratch import ScratchTable
from tillflow.sources.tables import read_table

_COUNT_COLUMNS = ("txn_count", "fraud_count", "error_count")


def _outcome_counts() -> list[Column]:
    counts = F.count("*"), count_if(is_fraud()), count_if(has_error())
    return [count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)]


def fraud_error_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of fraud and error rates by channel, category, hour band and weekend flag.

    Counts are pre-aggregated at the finest grain to avoid expanding raw rows into 16 grouping sets.
    """
    dimensions = {
        "channel": normalize_text("use_chip"),
        "mcc": normalize_text("mcc"),
        "hour_band": hour(bucket_2h("event_time")),
        "is_weekend": is_weekend("event_time"),
    }
    return (
        filter_valid_time(read_table(spark, data_dir, "card_transactions"))
        .groupBy(*(value.alias(name) for name, value in dimensions.items()))
        .agg(*_outcome_counts())
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .fillna({"channel": "ALL", "mcc": "ALL", "hour_band": -1, "is_weekend": -1})
        .withColumn("fraud_rate", col("fraud_count") / col("txn_count"))
        .withColumn("error_rate", col("error_count") / col("txn_count"))
    )


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion of successes."""
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def fraud_hotspots(
    spark: SparkSession, data_dir: str, min_rows: int = 20, z: float = 1.96
) -> DataFrame:
    """Find merchants and cities whose fraud rate is significantly above the overall rate."""
    transactions = read_table(spark, data_dir, "card_transactions").select(
        is_fraud().alias("fraud"),
        col("merchant_name").alias("merchant"),
        normalize_text("merchant_city").alias("city"),
    )
    overall_rate = transactions.agg(avg(col("fraud").cast("double"))).first()[0]
    return (
        transactions.unpivot("fraud", ["merchant", "city"], "kind", "place")
        .where(non_empty("place"))
        .groupBy("kind", "place")
        .agg(F.count("*").alias("txn_count"), count_if("fraud").alias("fraud_count"))
        .where((col("txn_count") >= min_rows) & (col("fraud_count") > 0))
        .withColumn(
            "rate_floor", wilson_lower_bound(col("fraud_count"), col("txn_count"), z)
        )
        .withColumn("overall_rate", lit(overall_rate).cast("double"))
        .where(col("rate_floor") > col("overall_rate"))
    )


def error_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each reason in the comma-separated error field, per channel."""
    raw_df = read_table(spark, data_dir, "card_transactions").withColumn(
        "channel", normalize_text("use_chip")
    )
    error_tokens = transform(split("error_text", ","), normalize_text)
    error_reasons = array_except(error_tokens, lit(list(NO_ERROR_WORDS)))
    failed_df = with_pushdown_barrier(
        raw_df.where(non_empty("error_text")), reasons=error_reasons
    )
    reason_counts = (
        failed_df.withColumn("reason", explode("reasons"))
        .groupBy("channel", "reason")
        .agg(
            F.count("*").alias("txn_count"),
            count_if(array_size("reasons") == 1).alias("sole_count"),
            count_if(is_fraud()).alias("fraud_count"),
        )
    )
    return reason_counts.join(raw_df.groupBy("channel").count(), "channel").select(
        *reason_counts.columns, (col("txn_count") / col("count")).alias("channel_rate")
    )


def users_above_average_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose fraud or error rate exceeds the overall rate.

    Rates are compared by exact cross-multiplication, so rounding never flags an average user.
    """
    raw_df = read_table(spark, data_dir, "card_transactions").where(
        non_empty("user_id")
    )
    user_counts = raw_df.groupBy("user_id").agg(*_outcome_counts())
    user_table = ScratchTable(
        user_counts, **{name: F.sum(name) for name in _COUNT_COLUMNS}
    )
    totals = {
        name: lit(total).cast("decimal(18, 0)")
        for name, total in user_table.measures.items()
    }
    lifts, is_above_average = {}, lit(False)
    for outcome in ("fraud", "error"):
        observed = col(f"{outcome}_count") * totals["txn_count"]
        expected = col("txn_count") * totals[f"{outcome}_count"]
        lifts[f"{outcome}_lift"] = try_divide(
            observed.cast("double"), expected.cast("double")
        )
        is_above_average |= observed > expected
    return user_table.rows.where(is_above_average).withColumns(lifts)
