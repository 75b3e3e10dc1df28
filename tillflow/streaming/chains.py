"""Gap-based sessionization for shopping sessions and deduplication of producer resends.

A chain is a sequence of messages separated by no more than a maximum gap. A late message can extend
a stored chain or merge two. Superseded chains are removed in the commit that stores the new one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from tillflow.operators.messages import json_decode
from tillflow.operators.payments import cents_or_zero, has_card, filter_valid_time
from tillflow.operators.timelines import Aggregate, as_spans, merge_spans
from tillflow.schemas import CARD_KEY_COLUMNS, TOPIC_POSITION_COLUMNS
from tillflow.sources.keyed import KeyedTable
from tillflow.streaming.increments import cached_increment
from tillflow.streaming.monitor import MergingMonitor
from tillflow.streaming.totals import ALLOWED_LATENESS, sent_within

SESSION_GAP = timedelta(minutes=30)
RESEND_GAP = timedelta(seconds=60)

_SPAN_COLUMNS = ("first_time", "last_time")


def _merge_into_chains(
    table: KeyedTable,
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    measures: Mapping[str, Aggregate],
    load: str,
) -> None:
    if table.has_load(load):
        return
    with cached_increment(spans.select(*table.columns), "first_time") as batch:
        affected = table.matching(
            batch.rows, keys, batch.near(*_SPAN_COLUMNS, reach=max_gap)
        )
        merged = merge_spans(affected.unionByName(batch.rows), keys, max_gap, measures)
        table.upsert(merged, load, retired=affected)


class CardSessions(MergingMonitor):
    """Groups each card's payments into sessions, split on gaps of more than 30 minutes."""

    def _sessions(self) -> KeyedTable:
        schema = (
            "user_id string, card_no string, first_time timestamp, last_time timestamp, "
            "txn_count bigint, net_cents bigint"
        )
        return self._table("sessions", schema, [*_SPAN_COLUMNS, *CARD_KEY_COLUMNS])

    def merge(self, messages: DataFrame, load: str) -> None:
        payments = filter_valid_time(json_decode(messages).where(has_card()))
        spans = as_spans(
            payments.where(sent_within(ALLOWED_LATENESS)), "event_time"
        ).withColumns({"txn_count": lit(1), "net_cents": cents_or_zero()})
        measures = {"txn_count": F.sum, "net_cents": F.sum}
        _merge_into_chains(
            self._sessions(), spans, CARD_KEY_COLUMNS, SESSION_GAP, measures, load
        )

    def result(self) -> DataFrame:
        return self._sessions().read()


class ResendFilter(MergingMonitor):
    """Deduplicates chains of byte-identical messages sent at most a minute apart, keeping the first.

    Transactions have no ID, so identical messages sent further apart are all kept.
    """

    # The hash comes first so that sorts rarely have to compare whole messages.
    _CONTENT = ("content_hash", "msg_key", "msg_value")

    def _chains(self) -> KeyedTable:
        schema = (
            "content_hash bigint, msg_key binary, msg_value binary, first_time timestamp, "
            "last_time timestamp, copies bigint, "
            "original struct<sent_at timestamp, partition_no bigint, msg_offset bigint>"
        )
        return self._table("messages", schema, [*_SPAN_COLUMNS, *self._CONTENT])

    def merge(self, messages: DataFrame, load: str) -> None:
        spans = as_spans(messages, "sent_at").withColumns(
            {
                "content_hash": xxhash64("msg_key", "msg_value"),
                "copies": lit(1),
                "original": struct("sent_at", *TOPIC_POSITION_COLUMNS),
            }
        )
        measures = {"copies": F.sum, "original": F.min}
        _merge_into_chains(
            self._chains(), spans, self._CONTENT, RESEND_GAP, measures, load
        )

    def result(self) -> DataFrame:
        original_cols = (
            f"original.{name}" for name in (*TOPIC_POSITION_COLUMNS, "sent_at")
        )
        return (
            self._chains()
            .read()
            .select(*original_cols, "msg_key", "msg_value", "copies")
        )


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored messages and return each card's shopping sessions."""
    return CardSessions(spark).replay(data_dir)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and deduplicate stored messages, returning each original with its occurrence count."""
    return (
        ResendFilter(spark)
        .replay(data_dir)
        .select(*TOPIC_POSITION_COLUMNS, "sent_at", "copies")
    )
