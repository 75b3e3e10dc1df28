"""Behavioural fraud signals for individual cards and users."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    lag,
    lit,
    median,
    sequence,
    unix_seconds,
    upper,
    when,
    zeroifnull,
)

from tillflow.functions.flags import is_fraud
from tillflow.functions.text import non_empty, or_empty, trimmed
from tillflow.functions.times import DAY, HOUR, MINUTE
from tillflow.operators.payments import (
    cents_or_zero,
    has_card,
    payment_time,
    filter_valid_amount,
    filter_valid_time,
)
from tillflow.operators.quantiles import exact_median
from tillflow.operators.skew import salted_join, split_hot_keys
from tillflow.operators.timelines import with_nearest_time
from tillflow.schemas import CARD_KEY_COLUMNS
from tillflow.scratch import materialize
from tillflow.sources.tables import read_table


def _with_recent_activity(df: DataFrame, count: Column, cents: Column) -> DataFrame:
    """Add the card's prior activity to each row. A row represents `count` payments worth `cents`.

    Rolling sums are computed as the difference of two cumulative sums, because a sliding window
    would re-aggregate its entire frame for every row.
    """
    card_window = Window.partitionBy(*CARD_KEY_COLUMNS).orderBy("second")

    def aggregate_older_than(seconds: int, aggregate: Column) -> Column:
        return aggregate.over(
            card_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        )

    def rolling_sum(value: Column, seconds: int) -> Column:
        total = F.sum(value)
        return zeroifnull(aggregate_older_than(0, total)) - zeroifnull(
            aggregate_older_than(seconds, total)
        )

    idle_seconds = col("second") - aggregate_older_than(0, F.max("second"))
    return df.withColumn("second", unix_seconds("event_time")).select(
        *df.columns,
        rolling_sum(count, HOUR).alias("count_1h"),
        rolling_sum(count, DAY).alias("count_24h"),
        rolling_sum(cents, DAY).alias("cents_24h"),
        (idle_seconds / MINUTE).cast("bigint").alias("idle_minutes"),
    )


def _velocity_by_window(payments: DataFrame) -> DataFrame:
    first_visit = F.min("event_time").over(
        Window.partitionBy(*CARD_KEY_COLUMNS, "merchant_name")
    )
    activity = _with_recent_activity(payments, lit(1), col("cents"))
    return activity.withColumn("new_merchant", col("event_time") == first_visit)


def _velocity_by_minute(payments: DataFrame) -> DataFrame:
    """Compute velocity for hot card keys by windowing per-minute aggregates and joining back."""
    minute_key = [*CARD_KEY_COLUMNS, "event_time"]
    minute_totals = payments.groupBy(*minute_key).agg(
        F.count("*").alias("n"), F.sum("cents").alias("total")
    )
    activity = materialize(_with_recent_activity(minute_totals, col("n"), col("total")))
    card_merchant_key = [*CARD_KEY_COLUMNS, "merchant_name"]
    visit_stats = payments.groupBy(*card_merchant_key).agg(
        F.min("event_time").alias("first_visit"), F.count("*").alias("visits")
    )
    with_visit_stats = salted_join(
        payments, materialize(visit_stats), card_merchant_key, "visits"
    )
    return (
        salted_join(with_visit_stats, activity, minute_key, "n")
        .withColumn("new_merchant", col("event_time") == col("first_visit"))
        .drop("n", "total", "first_visit", "visits")
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity features for each transaction, using only strictly earlier minutes."""
    raw_df = read_table(spark, data_dir, "card_transactions").where(has_card())
    payments = filter_valid_time(raw_df).select(
        *CARD_KEY_COLUMNS,
        "event_time",
        or_empty("merchant_name").alias("merchant_name"),
        cents_or_zero().alias("cents"),
    )
    regular_df, hot_df = split_hot_keys(payments, CARD_KEY_COLUMNS, raw_df)
    velocity = _velocity_by_window(regular_df)
    return (
        velocity
        if hot_df is None
        else velocity.unionByName(_velocity_by_minute(materialize(hot_df)))
    )


def rapid_state_changes(
    spark: SparkSession, data_dir: str, within_minutes: int = 60
) -> DataFrame:
    """Find consecutive uses of a card in different states or countries within a short time.

    The window is partitioned by card and day. Events near a day's end are replicated to the next.
    """
    raw_df = read_table(spark, data_dir, "card_transactions").where(has_card())
    with_state = raw_df.withColumn("to_state", upper(trimmed("merchant_state")))
    epoch_seconds = unix_seconds("event_time")
    max_gap_seconds = within_minutes * MINUTE
    event_period, next_period = (
        floor((epoch_seconds + offset) / max(DAY, max_gap_seconds))
        for offset in (0, max_gap_seconds)
    )
    period_window = Window.partitionBy(*CARD_KEY_COLUMNS, "period").orderBy(
        "event_time", "to_state"
    )
    gap_minutes = (
        (epoch_seconds - lag(epoch_seconds).over(period_window)) / MINUTE
    ).cast("int")
    return (
        filter_valid_time(with_state.where(col("to_state") != ""))
        .select(*CARD_KEY_COLUMNS, "event_time", "to_state")
        .distinct()
        .withColumn("period", explode(sequence(event_period, next_period)))
        .withColumns(
            {
                "from_state": lag("to_state").over(period_window),
                "gap_minutes": gap_minutes,
            }
        )
        .where(col("period") == event_period)
        .where(col("from_state") != col("to_state"))
        .where(col("gap_minutes") <= within_minutes)
        .drop("period")
    )


def _absolute_deviation() -> Column:
    return F.abs(col("cents") - col("median_cents"))


def _median_mad_by_window(purchases: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id")
    return purchases.withColumns(
        {
            "purchases": F.count("*").over(user_window),
            "median_cents": median("cents").over(user_window),
        }
    ).withColumn("spread_cents", median(_absolute_deviation()).over(user_window))


def _median_mad_by_selection(purchases: DataFrame) -> DataFrame:
    """Add median and MAD for hot user keys: few enough to broadcast, each too big for one task."""
    user_key = ["user_id"]
    counts = purchases.groupBy(user_key).agg(F.count("*").alias("purchases"))
    medians = materialize(
        exact_median(purchases, user_key, "cents", "median_cents").join(
            counts, user_key
        )
    )
    with_medians = purchases.join(broadcast(medians), user_key)
    deviations = with_medians.withColumn("deviation", _absolute_deviation())
    median_deviations = exact_median(deviations, user_key, "deviation", "spread_cents")
    return with_medians.join(broadcast(median_deviations), user_key)


def user_amount_outliers(
    spark: SparkSession, data_dir: str, min_purchases: int = 20, spreads: float = 10
) -> DataFrame:
    """Find purchases more than `spreads` median absolute deviations above the user's median."""
    raw_df = read_table(spark, data_dir, "card_transactions").where(
        non_empty("user_id")
    )
    purchases = filter_valid_amount(filter_valid_time(raw_df)).where(col("cents") > 0)
    purchases = purchases.select(
        *CARD_KEY_COLUMNS, "event_time", "merchant_name", "cents"
    )
    regular_df, hot_df = split_hot_keys(purchases, ["user_id"], raw_df)
    with_user_stats = _median_mad_by_window(regular_df)
    if hot_df is not None:
        with_user_stats = with_user_stats.unionByName(
            _median_mad_by_selection(materialize(hot_df))
        )
    threshold = col("median_cents") + spreads * col("spread_cents")
    has_baseline = (col("purchases") >= min_purchases) & (col("spread_cents") > 0)
    return with_user_stats.where(has_baseline & (col("cents") > threshold)).drop(
        "purchases"
    )


def common_points_of_compromise(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(days=30),
    min_victims: int = 3,
) -> DataFrame:
    """Find likely compromised merchants, where many cards were used before their first fraud."""
    raw_df = read_table(spark, data_dir, "card_transactions").where(has_card())
    cards = raw_df.groupBy(*CARD_KEY_COLUMNS).agg(
        F.min(when(is_fraud(), payment_time())).alias("onset"),
        F.count("*").alias("card_rows"),
    )
    victim_cards = materialize(cards.where(col("onset").isNotNull()))
    non_fraud_df = filter_valid_time(
        raw_df.where(~is_fraud() & non_empty("merchant_name"))
    )
    event_time = col("event_time")
    first_fraud_time = col("onset")
    return (
        salted_join(
            non_fraud_df.select(*CARD_KEY_COLUMNS, "merchant_name", event_time),
            victim_cards,
            CARD_KEY_COLUMNS,
            "card_rows",
            "left",
        )
        .groupBy("merchant_name", *CARD_KEY_COLUMNS)
        .agg(
            bool_or(
                (event_time < first_fraud_time)
                & (event_time >= first_fraud_time - lookback)
            ).alias("exposed")
        )
        .groupBy("merchant_name")
        .agg(
            F.count("*").alias("card_count"), count_if("exposed").alias("victim_count")
        )
        .where(col("victim_count") >= min_victims)
        .withColumn("victim_share", col("victim_count") / col("card_count"))
    )


def card_testing(
    spark: SparkSession,
    data_dir: str,
    probe_cents: int = 200,
    large_cents: int = 10_000,
    within: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find large purchases shortly after a small one, a sign that a stolen card was tested."""
    raw_df = read_table(spark, data_dir, "card_transactions").where(has_card())
    payments = filter_valid_amount(raw_df)
    large_purchases = filter_valid_time(payments.where(col("cents") >= large_cents))
    probes = filter_valid_time(payments.where(col("cents").between(1, probe_cents)))
    with_probe_time = with_nearest_time(
        large_purchases, probes, CARD_KEY_COLUMNS, "event_time", -within, "probe_time"
    )
    return with_probe_time.where(col("probe_time").isNotNull()).select(
        *CARD_KEY_COLUMNS,
        "probe_time",
        "event_time",
        "merchant_name",
        "cents",
        is_fraud().alias("reported"),
    )
