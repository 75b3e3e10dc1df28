"""Multi-stage pipeline jobs. Every stage is idempotent, so the jobs are safe to retry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.money import DEFAULT_RATE
from tillflow.plans.compact import CompactionReport, compact_snapshot
from tillflow.plans.export import export_landed
from tillflow.plans.publish import Destination, PublishReport, publish_snapshot
from tillflow.scratch import create_scratch_folder
from tillflow.sources.endpoints import FolderEndpoint
from tillflow.sources.inbox import received_rows
from tillflow.sources.tables import stream_table
from tillflow.streaming.curate import start_landing


@dataclass(frozen=True)
class RefreshReport:
    """Results of the compaction and publishing stages of a refresh."""

    compaction: CompactionReport
    publishing: PublishReport


def refresh(
    spark: SparkSession, batch_dir: str, snapshot_dir: str, destination: Destination
) -> RefreshReport:
    """Compact `batch_dir` into a snapshot, then publish the snapshot's new rows."""
    compaction = compact_snapshot(spark, batch_dir, snapshot_dir)
    return RefreshReport(compaction, publish_snapshot(spark, snapshot_dir, destination))


def curation_checkpoint_path(root: str) -> str:
    """Return the checkpoint location where `run_chain` stores its topic offsets."""
    return f"{root}/progress/curate"


def run_chain(
    messages: DataFrame,
    root: str,
    destination: Destination,
    rate_table: str | None = None,
    default_rate: float = DEFAULT_RATE,
) -> RefreshReport:
    """Process the stream's new messages through every stage: curate, export, compact and publish.

    Each stage reads the previous stage's output directory under `root`.
    """
    spark = messages.sparkSession
    landing_dir = f"{root}/landing"
    batch_dir = f"{root}/batches"
    query = start_landing(
        messages, landing_dir, curation_checkpoint_path(root), rate_table, default_rate
    )
    query.awaitTermination()
    export_landed(spark, landing_dir, batch_dir, f"{root}/progress/export")
    return refresh(spark, batch_dir, f"{root}/snapshots", destination)


def topic_to_bi_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stored messages through the full pipeline into a folder and return the delivered rows."""
    root = create_scratch_folder(spark)
    endpoint = FolderEndpoint(f"{root}/endpoint")
    messages = stream_table(spark, data_dir, "card_messages")
    run_chain(messages, root, Destination("dashboard", endpoint, f"{root}/state"))
    return received_rows(spark, endpoint.path).select(
        "user_num",
        "date_time",
        "amount",
        "merchant_name",
        "merchant_city",
        "bucket_2h",
        "weekday_name",
        "is_weekend",
        "has_error",
        "fraud_flag",
    )
