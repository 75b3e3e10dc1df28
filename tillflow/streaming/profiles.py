"""Maintain an up-to-date profile for each card."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.flags import is_fraud
from tillflow.operators.messages import json_decode
from tillflow.operators.payments import cents_or_zero, has_card, filter_valid_time
from tillflow.schemas import CARD_KEY_COLUMNS, TOPIC_POSITION_COLUMNS
from tillflow.sources.keyed import KeyedTable
from tillflow.streaming.monitor import Monitor
from tillflow.streaming.runner import start_checkpointed_stream


def card_profiles(messages: DataFrame) -> DataFrame:
    """Aggregate payments per card. The last merchant is chosen by event time, not arrival time."""
    ordering_key = struct("event_time", *TOPIC_POSITION_COLUMNS)
    return (
        filter_valid_time(json_decode(messages).where(has_card()))
        .groupBy(*CARD_KEY_COLUMNS)
        .agg(
            count("*").alias("txn_count"),
            count_if(is_fraud()).alias("fraud_count"),
            F.sum(cents_or_zero()).alias("net_cents"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            max_by("merchant_name", ordering_key).alias("last_merchant"),
        )
    )


class CardProfiles(Monitor):
    """Upserts the card profiles updated by each micro-batch into a stored table.

    The state is one row per card and does not grow over time, so it lives in Spark's state store.
    """

    def _profiles(self) -> KeyedTable:
        schema = (
            "user_id string, card_no string, txn_count bigint, fraud_count bigint, "
            "net_cents bigint, first_time timestamp, last_time timestamp, last_merchant string"
        )
        return self._table("profiles", schema, CARD_KEY_COLUMNS)

    def _store(self, updates: DataFrame, _batch_id: int) -> None:
        # Use a new load ID: a replayed batch must rerun to commit state, and writes the same values.
        self._profiles().upsert(updates, load=uuid.uuid4().hex)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = (
            card_profiles(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )
        return start_checkpointed_stream(writer, self.progress, interval)

    def result(self) -> DataFrame:
        return self._profiles().read()


def stream_card_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored messages and return each card's profile."""
    return CardProfiles(spark).replay(data_dir)
