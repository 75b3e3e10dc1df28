"""Delivery metrics from the producer to the topic and from the landing folder to the reports."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    pmod,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from tillflow.functions.money import finite_or_zero
from tillflow.functions.times import EPOCH, MICROS_PER_SECOND, MINUTE
from tillflow.operators.ordering import position_block
from tillflow.operators.skew import salted_join
from tillflow.scratch import materialize
from tillflow.sources.endpoints import ACCEPTED
from tillflow.sources.tables import read_table


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and total, sent, failed and retried row counts per producer run.

    Sent means queued by any attempt; it does not imply acknowledgement by the broker.
    """
    transactions = (
        read_table(spark, data_dir, "send_log")
        .groupBy("run_id", "row_no")
        .agg(
            bool_or(col("outcome").eqNullSafe("queued")).alias("sent"),
            bool_or(col("attempt") > 1).alias("retried"),
            F.min(unix_micros("logged_at")).alias("first"),
            F.max(unix_micros("logged_at")).alias("last"),
        )
    )
    total_count = count("*")
    sent_count = count_if("sent")
    elapsed_seconds = (F.max("last") - F.min("first")) / MICROS_PER_SECOND
    return transactions.groupBy("run_id").agg(
        total_count.alias("total_rows"),
        sent_count.alias("sent_rows"),
        (total_count - sent_count).alias("failed_rows"),
        count_if("retried").alias("retried_rows"),
        (100 * sent_count / total_count).alias("success_pct"),
        elapsed_seconds.alias("elapsed_seconds"),
        try_divide(total_count, elapsed_seconds).alias("rows_per_second"),
    )


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failure causes and accepted and refused rows per destination and day."""
    status = col("http_status")
    requests = (
        read_table(spark, data_dir, "push_log")
        .groupBy("destination", "run_id", "batch_no")
        .agg(
            to_date(F.min("sent_at")).alias("sent_date"),
            F.max("n_rows").alias("n_rows"),
            bool_or(status.eqNullSafe(ACCEPTED)).alias("accepted"),
            bool_or(status == HTTPStatus.TOO_MANY_REQUESTS.value).alias("throttled"),
            bool_and(status.isNull()).alias("unanswered"),
        )
    )
    is_refused = ~col("accepted")
    return requests.groupBy("destination", "sent_date").agg(
        count("*").alias("requests"),
        count_if(is_refused).alias("refused_requests"),
        count_if(is_refused & col("throttled")).alias("throttled_requests"),
        count_if("unanswered").alias("unanswered_requests"),
        F.sum(when(is_refused, 0).otherwise(col("n_rows"))).alias("accepted_rows"),
        F.sum(when(is_refused, col("n_rows")).otherwise(0)).alias("refused_rows"),
    )


def _merge_failure_spans(spans: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Merge spans of failed requests with consecutive batch numbers within each partition."""
    batch_window = Window.partitionBy(*partition_columns).orderBy("first_batch")
    starts_new_outage = col("first_batch") - 1 != lag("last_batch").over(batch_window)
    return (
        spans.withColumn("after_break", starts_new_outage)
        .withColumn("outage", count_if("after_break").over(batch_window))
        .groupBy(*partition_columns, "outage")
        .agg(
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
            F.sum("lost_rows").alias("lost_rows"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .drop("outage")
    )


def push_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of consecutive failed report requests and count the rows to resend.

    Spans are first merged within each block of a run. A second pass merges only the spans that
    touch a block boundary.
    """
    push_log = read_table(spark, data_dir, "push_log")
    is_accepted = col("http_status").eqNullSafe(ACCEPTED)
    failures = (
        push_log.groupBy("run_id", col("batch_no").alias("first_batch"))
        .agg(
            bool_or(is_accepted).alias("accepted"),
            F.max("n_rows").alias("lost_rows"),
            F.min("sent_at").alias("started_at"),
        )
        .where(~col("accepted"))
        .withColumns({"last_batch": col("first_batch"), "ended_at": col("started_at")})
        .withColumn("block", position_block(col("first_batch")))
    )
    partition_columns = ["run_id", "block"]
    is_interior_span = position_block(col("first_batch") - 1) == position_block(
        col("last_batch") + 1
    )
    block_spans = _merge_failure_spans(failures, partition_columns).withColumn(
        "block", when(is_interior_span, col("block"))
    )
    outages = _merge_failure_spans(block_spans, partition_columns).drop("block")
    run_stats = push_log.groupBy("run_id").agg(
        F.max(when(is_accepted, col("batch_no"))).alias("last_success"),
        count_if(~is_accepted).alias("failures"),
    )
    has_recovered = (col("last_success") > col("last_batch")).eqNullSafe(True)
    return salted_join(outages, run_stats, ["run_id"], "failures").select(
        *outages.columns, has_recovered.alias("recovered")
    )


def rows_missed_by_mark(
    spark: SparkSession, data_dir: str, refresh_minutes: int = 10
) -> DataFrame:
    """Count rows per landing date that are never published because they miss the watermark.

    The watermark history needs only the latest event time per refresh: one row per interval.
    """
    landed_micros = unix_micros("landed_at")
    micros_until_refresh = pmod(
        -landed_micros, lit(refresh_minutes * MINUTE * MICROS_PER_SECOND)
    )
    landed_df = read_table(spark, data_dir, "landed_transactions").select(
        (landed_micros + micros_until_refresh).alias("refresh"),
        to_date("landed_at").alias("landed_date"),
        "event_time",
        finite_or_zero("amount_vnd").alias("vnd"),
    )
    preceding_window = Window.orderBy("refresh").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        landed_df.groupBy("refresh")
        .agg(F.max("event_time").alias("latest"), count("*").alias("n"))
        .withColumn(
            "mark", greatest(F.max("latest").over(preceding_window), lit(EPOCH))
        )
    )
    event_time = col("event_time")
    watermark = col("mark")
    return (
        salted_join(landed_df, materialize(watermarks), ["refresh"], "n")
        .groupBy("landed_date")
        .agg(
            count_if(event_time > watermark).alias("published_rows"),
            count_if(event_time == watermark).alias("tied_rows"),
            count_if(event_time < watermark).alias("late_rows"),
            count_if(event_time.isNull()).alias("timeless_rows"),
            F.sum(when(event_time <= watermark, col("vnd")).otherwise(0.0)).alias(
                "missed_vnd"
            ),
        )
    )
