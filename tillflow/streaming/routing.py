"""Store every message, partitioned by its curation outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.flags import is_fraud
from tillflow.operators.curation import has_time_parts, is_not_fraud, is_error_free
from tillflow.operators.messages import json_decode
from tillflow.schemas import MESSAGE_SCHEMA, TOPIC_POSITION_COLUMNS
from tillflow.streaming.monitor import Monitor
from tillflow.streaming.runner import sink_parquet_stream


def route() -> Column:
    """Classify a decoded message by the first matching rule. Curation keeps only clean messages."""
    return (
        when(~col("well_formed"), "malformed")
        .when(is_fraud(), "fraud")
        .when(~is_not_fraud(), "unlabelled")
        .when(~is_error_free(), "error")
        .when(~has_time_parts(), "incomplete")
        .otherwise("clean")
    )


class Router(Monitor):
    """Writes messages partitioned by route, preserving the raw key and value for replay."""

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        routed = json_decode(messages).select(*messages.columns, route().alias("route"))
        return sink_parquet_stream(
            routed,
            f"{self.folder}/routes",
            self.progress,
            interval,
            partition_by=["route"],
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(f"{MESSAGE_SCHEMA}, route string")
        return reader.parquet(f"{self.folder}/routes")


def stream_route_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored messages and return the route assigned to each."""
    return (
        Router(spark)
        .replay(data_dir)
        .select(*TOPIC_POSITION_COLUMNS, "sent_at", "route")
    )
