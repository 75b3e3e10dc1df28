"""Publish landed rows as they arrive, so the report includes late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators.layouts import landed_to_publishable
from tillflow.operators.report_rows import with_report_json
from tillflow.plans.publish import Destination
from tillflow.streaming.runner import start_batches


def _flush_outbox(spark: SparkSession, destination: Destination) -> int:
    """Send pending outbox requests and return the number of rows still rejected."""
    return sum(delivery.refused_rows for delivery in destination.flush(spark))


def publish_by_arrival(
    landed: DataFrame,
    destination: Destination,
    checkpoint_dir: str,
    interval: str | None = None,
) -> int:
    """Publish landed rows that have an event time and return the number of rows still rejected.

    The stream checkpoint replaces the high-water mark. Rejected requests stay in the outbox and
    are retried on startup and with every subsequent micro-batch.
    """
    spark = landed.sparkSession
    rejected_count = _flush_outbox(spark, destination)

    def publish_batch(batch: DataFrame, load_id: str) -> None:
        nonlocal rejected_count
        publishable = landed_to_publishable(batch.where(col("event_time").isNotNull()))
        destination.outbox(spark).add(
            with_report_json(publishable, destination.basic), load_id
        )
        rejected_count = _flush_outbox(spark, destination)

    start_batches(landed, publish_batch, checkpoint_dir, interval).awaitTermination()
    return rejected_count
