"""Streaming aggregations per time bucket: spending by city and message lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_seconds

from tillflow.functions.money import amount_vnd
from tillflow.functions.text import normalize_text
from tillflow.functions.times import HOUR, bucket_2h, floor_time
from tillflow.operators.curation import filter_clean
from tillflow.operators.messages import json_decode
from tillflow.operators.payments import payment_time, filter_valid_time
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.sources.keyed import KeyedTable
from tillflow.streaming.increments import cached_increment
from tillflow.streaming.monitor import MergingMonitor

ALLOWED_LATENESS = timedelta(hours=24)


def sent_within(max_lag: timedelta) -> Column:
    """Return whether a message was sent at most `max_lag` after its event time.

    Unlike a watermark, this check is stateless, so it does not depend on micro-batch boundaries.
    """
    return col("sent_at") <= col("event_time") + max_lag


class CityBucketTotals(MergingMonitor):
    """Aggregates clean payments by city and two-hour bucket, dropping messages over a day late."""

    def _totals(self) -> KeyedTable:
        schema = (
            "city string, bucket_start timestamp, txn_count bigint, total_vnd double"
        )
        return self._table("totals", schema, ["bucket_start", "city"])

    def merge(self, messages: DataFrame, load: str) -> None:
        payments_df = filter_valid_time(filter_clean(json_decode(messages))).where(
            sent_within(ALLOWED_LATENESS)
        )
        batch_totals_df = payments_df.groupBy(
            normalize_text("merchant_city").alias("city"),
            bucket_2h("event_time").alias("bucket_start"),
        ).agg(
            count("*").alias("txn_count"),
            F.sum(amount_vnd("amount")).alias("total_vnd"),
        )
        measures = {"txn_count": F.sum, "total_vnd": F.sum}
        with cached_increment(batch_totals_df, "bucket_start") as increment:
            self._totals().accumulate(
                increment.rows, measures, load, increment.near("bucket_start")
            )

    def result(self) -> DataFrame:
        return self._totals().read()


class LagMonitor(MergingMonitor):
    """Tracks maximum lag and counts of early, late and undated messages per `sent_at` hour."""

    def _hours(self) -> KeyedTable:
        schema = (
            "hour_start timestamp, messages bigint, undated bigint, early bigint, over_1h bigint, "
            "over_24h bigint, max_lag_seconds bigint"
        )
        return self._table("hours", schema, ["hour_start"])

    def merge(self, messages: DataFrame, load: str) -> None:
        count_conditions = {
            "messages": lit(True),
            "undated": col("event_time").isNull(),
            "early": col("sent_at") < col("event_time"),
            "over_1h": ~sent_within(timedelta(hours=1)),
            "over_24h": ~sent_within(timedelta(hours=24)),
        }
        lag_seconds = unix_seconds("sent_at") - unix_seconds("event_time")
        batch_metrics_df = (
            with_pushdown_barrier(json_decode(messages), event_time=payment_time())
            .groupBy(floor_time("sent_at", HOUR).alias("hour_start"))
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                ),
                F.max(lag_seconds).alias("max_lag_seconds"),
            )
        )
        measures = dict.fromkeys(count_conditions, F.sum) | {"max_lag_seconds": F.max}
        with cached_increment(batch_metrics_df, "hour_start") as increment:
            self._hours().accumulate(
                increment.rows, measures, load, increment.near("hour_start")
            )

    def result(self) -> DataFrame:
        return self._hours().read()


def stream_city_bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages and return clean payment totals per city and two-hour bucket."""
    return CityBucketTotals(spark).replay(data_dir)


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages and return hourly lag metrics."""
    return LagMonitor(spark).replay(data_dir)
