"""Audits of exchange rates and their effect on converted amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    median,
    sequence,
    to_date,
)

from tillflow.functions.money import amount_usd_abs, usd_to_vnd
from tillflow.operators.batch_records import parse_batch_cells
from tillflow.operators.curation import filter_clean
from tillflow.operators.layouts import DOLLARS, KNOWN_HEADER_NAMES, normalize_records
from tillflow.operators.messages import json_decode
from tillflow.operators.payments import filter_valid_time
from tillflow.operators.rates import (
    select_daily_rate_candidates,
    convert_to_vnd,
    join_rates,
    build_daily_rates,
)
from tillflow.plans.rates import read_rate_sources, resolve_daily_rates
from tillflow.scratch import materialize
from tillflow.sources.tables import read_table


def rate_audit(
    spark: SparkSession, data_dir: str, baseline_days: int = 7, tolerance: float = 0.05
) -> DataFrame:
    """Return daily rates and fetch counts, flagging rates that deviate from the trailing median."""
    rate_candidates = materialize(
        select_daily_rate_candidates(*read_rate_sources(spark, data_dir))
    )
    count_columns = ["api_fetches", "api_usable", "page_fetches", "page_usable"]
    following_days = sequence(
        date_add("rate_date", 1), date_add("rate_date", baseline_days)
    )
    baselines = (
        rate_candidates.where(col("usd_sell").isNotNull())
        .select(explode(following_days).alias("rate_date"), "usd_sell")
        .groupBy("rate_date")
        .agg(median("usd_sell").alias("baseline"))
    )
    exceeds_tolerance = F.abs(col("usd_sell") - col("baseline")) > tolerance * col(
        "baseline"
    )
    return (
        build_daily_rates(rate_candidates)
        .join(rate_candidates.select("rate_date", *count_columns), "rate_date", "left")
        .fillna(0, count_columns)
        .join(baselines, "rate_date", "left")
        .withColumn("suspicious", exceeds_tolerance.eqNullSafe(True))
    )


def rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clean spending per payment date at processing-date and payment-date rates."""
    rates = resolve_daily_rates(spark, data_dir)
    payments = filter_valid_time(
        filter_clean(json_decode(read_table(spark, data_dir, "card_messages")))
    ).select(
        to_date("event_time").alias("txn_date"),
        "sent_at",
        amount_usd_abs("amount").alias("usd"),
    )
    amount_vnd = usd_to_vnd(col("usd"), col("usd_sell"))
    booked = join_rates(payments, rates, to_date("sent_at")).select(
        "txn_date",
        "usd",
        amount_vnd.alias("booked"),
        col("rate_source").alias("booked_source"),
    )
    return (
        join_rates(booked, rates, col("txn_date"))
        .groupBy("txn_date")
        .agg(
            count("*").alias("txn_count"),
            count_if(col("booked_source") == "default").alias("default_count"),
            F.sum("booked").alias("booked_vnd"),
            F.sum(amount_vnd).alias("restated_vnd"),
            F.sum(amount_vnd - col("booked")).alias("difference_vnd"),
        )
    )


def batch_totals_in_dong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum batch record amounts per payment date, converting backfilled USD amounts to VND.

    Reports that sum the amounts as sent mix the two currencies. Every dated record is included,
    regardless of user, and `25,450.00` on a rate page is parsed as a decimal.
    """
    cells = parse_batch_cells(
        read_table(spark, data_dir, "batch_files"), KNOWN_HEADER_NAMES
    )
    records = normalize_records(cells).where(col("event_time").isNotNull())
    flagged_records = records.withColumn("backfilled", col("currency") == DOLLARS)
    cached_rates, api_rates, page_rates = read_rate_sources(spark, data_dir)
    rate_candidates = select_daily_rate_candidates(
        cached_rates,
        api_rates,
        page_rates.withColumn("usd_sell", col("usd_sell_decimal")),
    )
    return (
        convert_to_vnd(flagged_records, materialize(rate_candidates))
        .groupBy(to_date("event_time").alias("txn_date"))
        .agg(
            count("*").alias("txn_count"),
            count_if("backfilled").alias("backfilled_count"),
            F.sum("amount").alias("total_vnd"),
        )
    )
