"""Reconcile a report with the snapshot after its watermark skipped late or corrected records."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    to_timestamp,
)

from tillflow.functions.times import timestamp_from_micros
from tillflow.operators.layouts import TEXT_NAMES
from tillflow.operators.report_rows import filter_since_mark, with_report_json
from tillflow.plans.publish import Destination, snapshot_rows
from tillflow.schemas import BASIC_REPORT_FIELDS
from tillflow.scratch import materialize
from tillflow.sources.inbox import received_rows

logger = logging.getLogger(__name__)

# Rows have no unique ID, so rows that match on all of these columns are treated as duplicates.
RECONCILIATION_KEY = ("event_time", "user_num", "amount", *TEXT_NAMES)
_COPIES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class RepairReport:
    """Row counts for a repair. `gaps` is the pre-repair result of `find_count_mismatches`."""

    accepted_rows: int
    refused_rows: int
    stale_rows: int
    gaps: DataFrame = field(repr=False)


def find_count_mismatches(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the keys whose expected (`owed_rows`) and actual (`held_rows`) row counts differ."""
    combined = expected_df.select(*RECONCILIATION_KEY, "currency").union(
        actual_df.select(*RECONCILIATION_KEY, lit(None))
    )
    counts = combined.groupBy(*RECONCILIATION_KEY).agg(
        count("currency").alias("owed_rows"),
        count_if(col("currency").isNull()).alias("held_rows"),
        F.max("currency").alias("currency"),
    )
    return counts.where(col("owed_rows") != col("held_rows"))


def _expand_missing_rows(mismatches: DataFrame) -> DataFrame:
    """Generate one row per missing occurrence, splitting large counts across tasks."""
    missing_count = col("owed_rows") - col("held_rows")
    block_starts = explode(sequence(lit(1), missing_count, lit(_COPIES_PER_BLOCK)))
    blocks = mismatches.where(missing_count > 0).withColumn("first", block_starts)
    copy_indices = sequence(
        "first", least(missing_count, col("first") + _COPIES_PER_BLOCK - 1)
    )
    num_partitions = mismatches.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(num_partitions, *RECONCILIATION_KEY, "first").withColumn(
        "copy", explode(copy_indices)
    )


def repair_report(
    spark: SparkSession,
    snapshot_dir: str,
    received_dir: str,
    destination: Destination,
    since: int = 0,
) -> RepairReport:
    """Send the snapshot rows missing from the report and record the report's stale rows.

    Compares rows after `since` (in microseconds) and up to the watermark. Later rows are left to
    the refresh, and the watermark is unchanged. Endpoints do not support deletes, so surplus rows
    are only recorded: they overwrite `Destination.stale_table`, each with its `stale_rows` count.

    Args:
        received_dir: Directory of accepted requests, as stored by a `FolderEndpoint`.
    """
    outbox = destination.outbox(spark)
    watermark = destination.marks(spark).get(destination.name)
    if outbox.open_shipments():
        raise RuntimeError(
            f"{destination.name} is still owed requests; publish those first"
        )
    expected_df = snapshot_rows(spark, snapshot_dir, destination, since)
    received_df = received_rows(spark, received_dir, BASIC_REPORT_FIELDS)
    actual_df = filter_since_mark(
        received_df.withColumn("event_time", to_timestamp("date_time")), since
    )
    mismatches = materialize(
        find_count_mismatches(expected_df, actual_df).where(
            col("event_time") <= timestamp_from_micros(watermark)
        )
    )

    surplus_count = col("held_rows") - col("owed_rows")
    stale_df = mismatches.where(surplus_count > 0).select(
        *RECONCILIATION_KEY, surplus_count.alias("stale_rows")
    )
    (stale_part,) = (
        destination.stale_table(spark)
        .replace(stale_df, copies=F.sum("stale_rows"))
        .parts
    )
    outbox.add(with_report_json(_expand_missing_rows(mismatches), destination.basic))
    deliveries = destination.flush(spark)
    report = RepairReport(
        accepted_rows=sum(delivery.accepted_rows for delivery in deliveries),
        refused_rows=sum(delivery.refused_rows for delivery in deliveries),
        stale_rows=stale_part.measures["copies"] or 0,
        gaps=mismatches.drop("currency"),
    )
    logger.info("%s: %s", destination.name, report)
    return report
