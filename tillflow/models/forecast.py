"""Payment count forecasts per city and two-hour bucket."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    zeroifnull,
)

from tillflow.functions.times import DAY, HOUR
from tillflow.operators.payments import prepare_spending
from tillflow.scratch import materialize
from tillflow.sources.tables import read_table

FORECAST_START = datetime(2024, 9, 17, tzinfo=UTC)

_BUCKET = 2 * HOUR
_BUCKETS_PER_DAY = DAY // _BUCKET
_BUCKETS_PER_WEEK = 7 * _BUCKETS_PER_DAY
# Per-bucket exponential decay for a city's level, with a six-week half-life.
_DECAY = 0.5 ** (1 / (6 * _BUCKETS_PER_WEEK))
# Payment count at which a city's weekly seasonality has the same weight as the global seasonality.
_SEASONALITY_PRIOR = 5_000


def _forecast(history: DataFrame, horizon: int) -> DataFrame:
    """Forecast buckets 0 to `horizon` - 1 from (city, bucket, count) rows with negative buckets.

    The forecast is the city's exponentially weighted level times its weekly seasonality, which is
    shrunk towards the global seasonality for low-volume cities.
    """
    slot = pmod("bucket", lit(_BUCKETS_PER_WEEK)).cast("int")
    slot_stats = history.groupBy(slot).agg(F.sum("count"), F.min("bucket")).collect()
    counts = [1] * _BUCKETS_PER_WEEK
    for slot_index, count, _ in slot_stats:
        counts[slot_index] += count
    global_share = get(lit([count / sum(counts) for count in counts]), slot)
    observed_buckets = -min(
        (first_bucket for _, _, first_bucket in slot_stats), default=-1
    )
    weighted_weeks = (1 - _DECAY**observed_buckets) / (1 - _DECAY) / _BUCKETS_PER_WEEK

    decayed_count = col("count") * F.pow(_DECAY, -1 - col("bucket"))
    city_stats = (
        history.groupBy("city", slot.alias("slot"))
        .agg(F.sum("count").alias("count"), F.sum(decayed_count).alias("recent"))
        .groupBy("city")
        .agg(
            (F.sum("recent") / weighted_weeks).alias("per_week"),
            F.sum("count").alias("total"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("per_slot"),
        )
    )
    slot_count = zeroifnull(try_element_at("per_slot", slot))
    share = (slot_count + _SEASONALITY_PRIOR * global_share) / (
        col("total") + _SEASONALITY_PRIOR
    )
    future = city_stats.withColumn(
        "bucket", explode(sequence(lit(0), lit(horizon - 1)))
    )
    return future.select("city", "bucket", (col("per_week") * share).alias("forecast"))


def city_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START, days: int = 14
) -> DataFrame:
    """Return city forecasts and actuals for `days` days from `start`, fitted on earlier rows only."""
    origin = int(start.timestamp())
    bucket = floor((unix_seconds("event_time") - origin) / _BUCKET).alias("bucket")
    payments = prepare_spending(read_table(spark, data_dir, "landed_transactions"))
    counts = materialize(payments.groupBy("city", bucket).count())
    forecast = _forecast(counts.where(col("bucket") < 0), days * _BUCKETS_PER_DAY)
    bucket_start = timestamp_seconds(col("bucket").cast("bigint") * _BUCKET + origin)
    return forecast.join(
        counts.where(col("bucket") >= 0), ["city", "bucket"], "left"
    ).select(
        "city",
        bucket_start.alias("bucket_start"),
        zeroifnull("count").alias("actual_count"),
        "forecast",
    )
