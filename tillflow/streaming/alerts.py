"""Streaming alerts for payment bursts, consecutive failures, and failures with no successful retry.

Each job commits its result before its state. If it stops between the two commits, the replayed
micro-batch therefore sees the same state as the original attempt.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from tillflow.functions.flags import has_error
from tillflow.functions.text import non_empty
from tillflow.functions.times import MINUTE, floor_time
from tillflow.operators.messages import json_decode
from tillflow.operators.ordering import with_lag_values
from tillflow.operators.payments import (
    cents_or_zero,
    has_card,
    filter_valid_amount,
    filter_valid_time,
)
from tillflow.operators.timelines import with_nearest_time
from tillflow.schemas import CARD_KEY_COLUMNS, TOPIC_POSITION_COLUMNS
from tillflow.scratch import ScratchTable, cached
from tillflow.sources.keyed import KeyedTable
from tillflow.streaming.increments import cached_increment
from tillflow.streaming.monitor import MergingMonitor

BURST_SIZE = 3
BURST_MINUTES = 60
BURST_STEP_MINUTES = 15
STREAK_LENGTH = 3
RETRY_WINDOW = timedelta(minutes=10)


class CardBursts(MergingMonitor):
    """Detects one-hour sliding windows with three or more payments per card, including late data.

    The state holds per-card totals in 15-minute buckets, which are summed into the windows.
    """

    def _quarters(self) -> KeyedTable:
        schema = "quarter timestamp, user_id string, card_no string, txn_count bigint, net_cents bigint"
        return self._table("quarters", schema, ["quarter", *CARD_KEY_COLUMNS])

    def _alerts(self) -> KeyedTable:
        schema = (
            "user_id string, card_no string, window_start timestamp, txn_count bigint, "
            "net_cents bigint"
        )
        return self._table("alerts", schema, ["window_start", *CARD_KEY_COLUMNS])

    def merge(self, messages: DataFrame, load: str) -> None:
        buckets = self._quarters()
        batch_totals = (
            filter_valid_time(json_decode(messages).where(has_card()))
            .groupBy(
                floor_time("event_time", BURST_STEP_MINUTES * MINUTE).alias("quarter"),
                *CARD_KEY_COLUMNS,
            )
            .agg(
                count("*").alias("txn_count"), F.sum(cents_or_zero()).alias("net_cents")
            )
        )
        measures = {"txn_count": F.sum, "net_cents": F.sum}
        window = F.window(
            "quarter", f"{BURST_MINUTES} minutes", f"{BURST_STEP_MINUTES} minutes"
        )
        with cached_increment(batch_totals, "quarter") as batch:
            time_filter = batch.near("quarter", reach=timedelta(minutes=BURST_MINUTES))
            stored = buckets.matching(batch.rows, CARD_KEY_COLUMNS, time_filter)
            window_totals = (
                stored.withColumn("changed", lit(False))
                .unionByName(batch.rows.withColumn("changed", lit(True)))
                .groupBy(*CARD_KEY_COLUMNS, window["start"].alias("window_start"))
                .agg(
                    bool_or("changed").alias("changed"),
                    *(F.sum(c).alias(c) for c in measures),
                )
            )
            bursts = window_totals.where(
                col("changed") & (col("txn_count") >= BURST_SIZE)
            )
            self._alerts().upsert(bursts, load)
            buckets.accumulate(batch.rows, measures, load, batch.near("quarter"))

    def result(self) -> DataFrame:
        return self._alerts().read()


class ErrorStreaks(MergingMonitor):
    """Emits one alert per streak of three or more consecutive failures per card and partition.

    In-order messages need only the card's last three attempts (its tail). An out-of-order message
    causes that card's alerts to be recomputed from the history table, which is otherwise not read.
    """

    _SEQUENCE = ("partition_no", *CARD_KEY_COLUMNS)

    def _tails(self) -> KeyedTable:
        schema = (
            "partition_no bigint, user_id string, card_no string, "
            "tail array<struct<msg_offset bigint, failed boolean>>"
        )
        return self._table("tails", schema, self._SEQUENCE)

    def _alerts(self) -> KeyedTable:
        schema = (
            "partition_no bigint, alert_offset bigint, user_id string, card_no string, "
            "first_offset bigint, alert_at timestamp"
        )
        return self._table("alerts", schema, [*self._SEQUENCE, "alert_offset"])

    def _history(self) -> KeyedTable:
        schema = (
            "partition_no bigint, user_id string, card_no string, msg_offset bigint, "
            "sent_at timestamp, failed boolean"
        )
        return self._table(
            "history", schema, [*CARD_KEY_COLUMNS, *TOPIC_POSITION_COLUMNS]
        )

    def _new_alerts(self, attempts: DataFrame) -> DataFrame:
        """Return messages that complete a streak. Tail rows have no `sent_at` and never alert."""
        outcome = struct("msg_offset", "failed")
        previous = col("previous")
        previous_failed = transform(previous, lambda p: p["failed"].eqNullSafe(True))
        completes_streak = previous_failed == lit(
            [True] * (STREAK_LENGTH - 1) + [False]
        )
        return (
            with_lag_values(
                attempts, self._SEQUENCE, "msg_offset", outcome, STREAK_LENGTH
            )
            .where(col("sent_at").isNotNull() & col("failed") & completes_streak)
            .withColumn("first_offset", previous[STREAK_LENGTH - 2]["msg_offset"])
            .withColumnsRenamed({"msg_offset": "alert_offset", "sent_at": "alert_at"})
        )

    def _overtaken(self, attempts: DataFrame) -> DataFrame:
        """Return cards with a new message whose offset is lower than one in their stored tail."""
        is_new = col("sent_at").isNotNull()
        offset = col("msg_offset")
        is_late = F.min(when(is_new, offset)) < F.max(when(~is_new, offset))
        return (
            attempts.groupBy(*self._SEQUENCE).agg(is_late.alias("late")).where("late")
        )

    def _new_tails(self, attempts: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self._SEQUENCE).orderBy(desc("msg_offset"))
        return (
            attempts.withColumn("age", row_number().over(recency_window))
            .where(col("age") <= STREAK_LENGTH)
            .groupBy(*self._SEQUENCE)
            .agg(collect_list(struct("msg_offset", "failed")).alias("tail"))
        )

    def merge(self, messages: DataFrame, load: str) -> None:
        tails = self._tails()
        alerts = self._alerts()
        history = self._history()
        outcomes = (
            json_decode(messages).where(has_card()).withColumn("failed", has_error())
        )
        with cached(
            outcomes.select(*self._SEQUENCE, "msg_offset", "sent_at", "failed")
        ) as batch:
            stored = tails.matching(batch, self._SEQUENCE).select(
                *self._SEQUENCE, inline("tail")
            )
            attempts = batch.unionByName(stored, allowMissingColumns=True)
            late_cards = ScratchTable(self._overtaken(attempts), cards=count("*"))
            to_evaluate, stale_alerts = attempts, None
            if late_cards.measures["cards"]:
                in_order = stored.join(
                    late_cards.rows, list(self._SEQUENCE), "left_anti"
                )
                to_evaluate = batch.unionByName(in_order, allowMissingColumns=True)
                to_evaluate = to_evaluate.unionByName(
                    history.matching(late_cards.rows, self._SEQUENCE)
                )
                stale_alerts = alerts.matching(late_cards.rows, self._SEQUENCE)
            alerts.upsert(self._new_alerts(to_evaluate), load, retired=stale_alerts)
            tails.upsert(self._new_tails(attempts), load)
            history.upsert(batch, load)

    def result(self) -> DataFrame:
        return self._alerts().read()


class RetryMatcher(MergingMonitor):
    """Matches each failed payment to the time of a successful retry within ten minutes, if any.

    Either message may arrive first, so both failures and successes are stored. Each micro-batch
    rematches stored failures within the retry window, so it reads successes over twice that window.
    """

    _PURCHASE = (*CARD_KEY_COLUMNS, "merchant_name", "cents")
    _ATTEMPT_SCHEMA = "event_time timestamp, user_id string, card_no string, merchant_name string, cents bigint"

    def _successes(self) -> KeyedTable:
        return self._table(
            "successes", self._ATTEMPT_SCHEMA, ["event_time", *self._PURCHASE]
        )

    def _failures(self) -> KeyedTable:
        schema = f"{self._ATTEMPT_SCHEMA}, partition_no bigint, msg_offset bigint, retry_time timestamp"
        return self._table(
            "failures", schema, ["event_time", *self._PURCHASE, *TOPIC_POSITION_COLUMNS]
        )

    def merge(self, messages: DataFrame, load: str) -> None:
        failures = self._failures()
        successes = self._successes()
        payments = json_decode(messages).where(has_card() & non_empty("merchant_name"))
        attempts = filter_valid_amount(filter_valid_time(payments)).select(
            *failures.keys, has_error().alias("failed")
        )
        with cached_increment(attempts, "event_time") as batch:

            def union_stored(
                df: DataFrame, table: KeyedTable, margin: timedelta
            ) -> DataFrame:
                time_filter = batch.near("event_time", reach=margin)
                stored = table.matching(batch.rows, self._PURCHASE, time_filter)
                return df.select(*table.keys).union(stored.select(*table.keys))

            new_successes = batch.rows.where(~col("failed")).select(*successes.keys)
            matched = with_nearest_time(
                union_stored(batch.rows.where("failed"), failures, RETRY_WINDOW),
                union_stored(new_successes, successes, 2 * RETRY_WINDOW),
                self._PURCHASE,
                "event_time",
                RETRY_WINDOW,
                "retry_time",
            )
            failures.upsert(matched, load)
            successes.upsert(new_successes.distinct(), load)

    def result(self) -> DataFrame:
        failed_time = col("event_time").alias("failed_time")
        failures = self._failures().read()
        return failures.select(
            *TOPIC_POSITION_COLUMNS,
            *CARD_KEY_COLUMNS,
            "cents",
            failed_time,
            "retry_time",
        )


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored messages and return one-hour windows with three or more payments per card."""
    return CardBursts(spark).replay(data_dir)


def stream_error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored messages and return one alert per streak of three or more card failures."""
    return ErrorStreaks(spark).replay(data_dir)


def stream_match_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored messages and return each failed payment with its retry time, or null."""
    return RetryMatcher(spark).replay(data_dir)
