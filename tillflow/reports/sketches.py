"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    trunc,
    unix_date,
)

from tillflow.functions.text import normalize_text, non_empty, or_empty
from tillflow.functions.times import month_start
from tillflow.operators.payments import (
    prepare_spending,
    filter_valid_amount,
    filter_valid_time,
)
from tillflow.scratch import create_scratch_folder
from tillflow.sources.tables import read_table
from tillflow.sources.versioned import VersionedTable

ALL_CITIES = "ALL"

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of the quantile sketches is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Counters per month in the frequent-items sketch. The count error is at most 0.035% of the rows.
_MERCHANT_COUNTERS = 10_000


def build_daily_user_sketches(landed: DataFrame) -> DataFrame:
    """Build a daily HLL sketch of paying users for each city and for all cities combined."""
    payments = prepare_spending(landed.where(non_empty("user_id"))).select(
        explode(array("city", lit(ALL_CITIES))).alias("city"),
        to_date("event_time").alias("txn_date"),
        "user_id",
    )
    user_sketch = hll_sketch_agg("user_id", _REGISTER_BITS)
    return payments.groupBy("city", "txn_date").agg(user_sketch.alias("users"))


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and month-to-date distinct users from daily sketches."""
    epoch_day = unix_date("txn_date")
    trailing_30d_window = (
        Window.partitionBy("city").orderBy(epoch_day).rangeBetween(-29, 0)
    )
    month_window = Window.partitionBy("city", trunc("txn_date", "month")).orderBy(
        epoch_day
    )
    merged_sketch = hll_union_agg("users")
    return daily_sketches.select(
        "city",
        "txn_date",
        hll_sketch_estimate("users").alias("users_day"),
        hll_sketch_estimate(merged_sketch.over(trailing_30d_window)).alias("users_30d"),
        hll_sketch_estimate(merged_sketch.over(month_window)).alias("users_month"),
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate paying users per city and overall."""
    table = VersionedTable(spark, create_scratch_folder(spark))
    table.replace(
        build_daily_user_sketches(read_table(spark, data_dir, "landed_transactions"))
    )
    return active_users(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts per category and channel."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "cents", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_amount(read_table(spark, data_dir, "card_transactions"))
        .where(col("cents") > 0)
        .groupBy(
            or_empty("mcc").alias("mcc"), normalize_text("use_chip").alias("channel")
        )
        .agg(
            count("*").alias("txn_count"),
            *(
                quantiles[i].cast("double").alias(f"p{p}_cents")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def approx_heavy_merchants(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find each month's heavy-hitter merchants without keeping a counter per merchant.

    The default `min_share` allows for the sketch's error: merchants with a share above 0.5% are
    always included, and those below 0.4% are always excluded.
    """
    top_k = math.ceil(1 / min_share)
    top_merchants = expr(f"approx_top_k(merchant_name, {top_k}, {_MERCHANT_COUNTERS})")
    raw = read_table(spark, data_dir, "card_transactions")
    return (
        filter_valid_time(raw.where(non_empty("merchant_name")))
        .groupBy(month_start("event_time").alias("month_start"))
        .agg(count("*").alias("month_rows"), top_merchants.alias("frequent"))
        .select("*", inline("frequent").alias("merchant_name", "est_count"))
        .where(col("est_count") >= min_share * col("month_rows"))
        .select("month_start", "merchant_name", "month_rows", "est_count")
    )
