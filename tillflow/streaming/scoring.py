"""Streaming fraud scoring for payment messages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.models.fraud import (
    MAX_ITERATIONS,
    FraudModel,
    scorable_payments,
    train_fraud_model,
)
from tillflow.operators.messages import json_decode
from tillflow.schemas import TOPIC_POSITION_COLUMNS
from tillflow.scratch import create_scratch_folder
from tillflow.sources.tables import read_table
from tillflow.streaming.monitor import Monitor
from tillflow.streaming.runner import sink_parquet_stream

HISTORY_END = datetime(2024, 8, 1, tzinfo=UTC)


class FraudScorer(Monitor):
    """Writes a fraud probability for every message with a valid timestamp and a parsable amount."""

    def __init__(
        self, spark: SparkSession, model_path: str, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._model = FraudModel(spark, model_path)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        scored_df = self._model.score(
            scorable_payments(json_decode(messages), keep=TOPIC_POSITION_COLUMNS)
        )
        output_df = scored_df.select(*TOPIC_POSITION_COLUMNS, "fraud_flag", "score")
        return sink_parquet_stream(
            output_df, f"{self.folder}/scores", self.progress, interval
        )

    def result(self) -> DataFrame:
        schema = "partition_no bigint, msg_offset bigint, fraud_flag int, score double"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/scores")


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    until: datetime = HISTORY_END,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a model on transactions before `until`, then score the stored messages as a stream."""
    model_path = f"{create_scratch_folder(spark)}/model"
    transactions_df = read_table(spark, data_dir, "card_transactions")
    train_fraud_model(transactions_df, model_path, until, max_iterations)
    return FraudScorer(spark, model_path).replay(data_dir)
