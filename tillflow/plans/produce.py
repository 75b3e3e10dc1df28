"""Publish the rows of a raw transaction CSV to the topic."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillflow.operators.messages import json_encode
from tillflow.sources.csv_files import scan_raw_csv
from tillflow.sources.topics import SEND_ATTEMPTS, Topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProduceReport:
    """Summary of a producer run.

    `outcomes` contains each message with its `attempts` and last rejection reason (`refusal`).
    """

    total_rows: int
    sent_rows: int
    failed_rows: int
    elapsed_seconds: float
    outcomes: DataFrame = field(repr=False)

    def by_key(self) -> DataFrame:
        """Return delivery metrics for each message key."""
        sent_count = count_if(col("refusal").isNull())
        return self.outcomes.groupBy("msg_key").agg(
            count("*").alias("total_rows"),
            sent_count.alias("sent_rows"),
            count("refusal").alias("failed_rows"),
            count_if(col("attempts") > 1).alias("retried_rows"),
            F.sum("attempts").alias("attempts"),
            (100 * sent_count / count("*")).alias("success_pct"),
        )


def produce(
    spark: SparkSession, csv_path: str, topic: Topic, given_up: str | None = None
) -> ProduceReport:
    """Send every row of `csv_path` as one message, unfiltered, with up to three attempts each.

    A missing file or column raises before anything is sent. Only rejected messages are retried,
    and those that still fail are appended to the dead-letter Parquet folder `given_up`. If the
    broker connection fails after the client's own retries, unacknowledged messages count as failed
    and are not resent.
    """
    start_time = time.monotonic()
    pending = json_encode(scan_raw_csv(spark, csv_path))
    outcomes = []
    sent_count = 0
    for attempt in range(1, SEND_ATTEMPTS + 1):
        result = topic.send(pending)
        outcomes.append(result.accepted.withColumn("attempts", lit(attempt)))
        pending = result.refused.drop("refusal")
        sent_count = sent_count + result.n_accepted
        if result.uncertain or not result.n_refused:
            break
    failed = result.refused.withColumn("attempts", lit(attempt))
    if given_up and result.n_refused:
        failed.write.mode("append").parquet(given_up)
    report = ProduceReport(
        total_rows=sent_count + result.n_refused,
        sent_rows=sent_count,
        failed_rows=result.n_refused,
        elapsed_seconds=time.monotonic() - start_time,
        outcomes=reduce(DataFrame.union, outcomes, failed),
    )
    logger.info("%s", report)
    return report
