"""Batch jobs that curate historical transactions or quarantine rows curation would mishandle."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, to_date, when

from tillflow.functions.money import DEFAULT_RATE, amount_vnd
from tillflow.operators.curation import defect_conditions, filter_clean, project_curated
from tillflow.operators.payments import payment_time
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.operators.rates import join_last_known_rates
from tillflow.plans.rates import resolve_daily_rates
from tillflow.scratch import create_scratch_folder
from tillflow.sources.tables import read_table
from tillflow.sources.versioned import VersionedTable, parquet_writer

logger = logging.getLogger(__name__)


def curate_history(
    raw_df: DataFrame,
    rates: DataFrame,
    table_path: str,
    default_rate: float = DEFAULT_RATE,
) -> DataFrame:
    """Overwrite the table with clean rows converted at the last known rate as of each event date."""
    clean_df = filter_clean(raw_df).withColumn("event_time", payment_time())
    history = join_last_known_rates(
        clean_df, rates, to_date("event_time"), default_rate
    ).select(
        "user_id",
        "card_no",
        "event_time",
        "merchant_name",
        "merchant_city",
        "rate_date",
        "usd_sell",
        amount_vnd("amount", col("usd_sell")).alias("amount_vnd"),
    )
    table = VersionedTable(raw_df.sparkSession, table_path)
    return table.read(table.replace(history))


def quarantine(raw_df: DataFrame, table_path: str) -> dict[str, int]:
    """Write raw rows to the `status=accepted` and `status=quarantined` partitions in one pass.

    Quarantined rows list every failed check in `reasons`. Returns the row count for each reason.
    """
    checks = defect_conditions()
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
    status = when(col("reasons") == "", "accepted").otherwise("quarantined")
    version = VersionedTable(raw_df.sparkSession, table_path).replace(
        with_pushdown_barrier(raw_df, reasons=reasons).withColumn("status", status),
        parquet_writer("status"),
        **{name: count_if(col("reasons").contains(name)) for name in checks},
    )
    counts = version.parts[0].measures
    logger.info("quarantined rows by reason: %s", counts)
    return counts


def curate_transactions(
    spark: SparkSession, data_dir: str, rate: float = DEFAULT_RATE
) -> DataFrame:
    """Return clean transactions in the streaming job's curated schema, using a fixed rate."""
    return project_curated(
        filter_clean(read_table(spark, data_dir, "card_transactions")), rate
    )


def curate_history_at_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated history, converted at each payment date's rate instead of today's."""
    raw_df = read_table(spark, data_dir, "card_transactions")
    return curate_history(
        raw_df, resolve_daily_rates(spark, data_dir), create_scratch_folder(spark)
    )


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that curation would drop or silently corrupt, with all their reasons."""
    table_path = create_scratch_folder(spark)
    quarantine(read_table(spark, data_dir, "card_transactions"), table_path)
    df = VersionedTable(spark, table_path).read()
    return df.where(col("status") == "quarantined").drop("status")
