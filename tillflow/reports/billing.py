"""Card billing reports: statements, double charges, refunds and subscriptions.

All reports use successful raw transactions, with amounts in exact signed cents.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    to_date,
    when,
)

from tillflow.functions.flags import has_error, is_fraud
from tillflow.functions.text import non_empty
from tillflow.functions.times import month_start
from tillflow.operators.payments import has_card, filter_valid_amount, filter_valid_time
from tillflow.operators.timelines import as_spans, merge_spans, with_nearest_time
from tillflow.schemas import CARD_KEY_COLUMNS
from tillflow.sources.tables import read_table

_CHARGE_KEY = (*CARD_KEY_COLUMNS, "merchant_name", "cents")


def _filter_posted_transactions(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a card, no error, and a parseable time and amount."""
    return filter_valid_amount(
        filter_valid_time(raw_df.where(has_card() & ~has_error()))
    )


def _filter_purchases(raw_df: DataFrame) -> DataFrame:
    return _filter_posted_transactions(raw_df.where(non_empty("merchant_name"))).where(
        col("cents") > 0
    )


def _sum_cents_where(condition: Column) -> Column:
    return F.sum(when(condition, col("cents")).otherwise(0))


def card_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's monthly purchases, refunds, disputed amounts and running balance."""
    running_window = Window.partitionBy(*CARD_KEY_COLUMNS).orderBy("month_start")
    balance = F.sum(col("purchase_cents") - col("refund_cents")).over(running_window)
    return (
        _filter_posted_transactions(read_table(spark, data_dir, "card_transactions"))
        .groupBy(*CARD_KEY_COLUMNS, month_start("event_time").alias("month_start"))
        .agg(
            count("*").alias("txn_count"),
            _sum_cents_where(col("cents") > 0).alias("purchase_cents"),
            (-_sum_cents_where(col("cents") < 0)).alias("refund_cents"),
            _sum_cents_where(is_fraud()).alias("disputed_cents"),
        )
        .withColumn("balance_cents", balance)
    )


def double_charges(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find runs of identical charges at most `max_gap` apart and compute the amount to refund."""
    purchases = _filter_purchases(read_table(spark, data_dir, "card_transactions"))
    spans = as_spans(purchases, "event_time").withColumn("charges", lit(1))
    merged_spans = merge_spans(spans, _CHARGE_KEY, max_gap, {"charges": F.sum})
    return merged_spans.where(col("charges") > 1).withColumn(
        "excess_cents", col("cents") * (col("charges") - 1)
    )


def match_refunds(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return each refund with the time of its latest matching prior purchase, or null if none."""
    raw_df = read_table(spark, data_dir, "card_transactions")
    refund_candidates = raw_df.where(
        non_empty("merchant_name") & col("amount").contains("-")
    )
    refunds = (
        _filter_posted_transactions(refund_candidates)
        .where(col("cents") < 0)
        .withColumn("cents", -col("cents"))
    )
    matched = with_nearest_time(
        refunds,
        _filter_purchases(raw_df),
        _CHARGE_KEY,
        "event_time",
        -within,
        "purchase_time",
    )
    return matched.select(
        *CARD_KEY_COLUMNS,
        "merchant_name",
        col("event_time").alias("refund_time"),
        col("cents").alias("refund_cents"),
        "purchase_time",
    )


def recurring_charges(
    spark: SparkSession,
    data_dir: str,
    gap_days: tuple[int, int] = (27, 33),
    min_charges: int = 3,
) -> DataFrame:
    """Detect subscriptions: runs of identical charges to a card at roughly monthly intervals.

    Each collected set holds at most one entry per calendar day, and filtering on its size
    eliminates most charges.
    """
    date_window = Window.partitionBy(*_CHARGE_KEY).orderBy("date")
    starts_new_series = ~datediff("date", lag("date").over(date_window)).between(
        *gap_days
    )
    return (
        _filter_purchases(read_table(spark, data_dir, "card_transactions"))
        .groupBy(*_CHARGE_KEY)
        .agg(collect_set(to_date("event_time")).alias("dates"))
        .where(array_size("dates") >= min_charges)
        .select(*_CHARGE_KEY, explode("dates").alias("date"))
        .withColumn("off_beat", starts_new_series)
        .withColumn("series", count_if("off_beat").over(date_window))
        .groupBy(*_CHARGE_KEY, "series")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("charges"),
        )
        .where(col("charges") >= min_charges)
        .drop("series")
    )
