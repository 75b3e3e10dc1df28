"""Streaming curation: decode messages, keep clean payments, convert currency and land the rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_date, to_json
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import DEFAULT_RATE
from tillflow.operators.curation import filter_clean, project_curated
from tillflow.operators.messages import json_decode
from tillflow.operators.rates import join_rates
from tillflow.plans.rates import read_daily_rates, write_daily_rates
from tillflow.schemas import CURATED_COLUMNS
from tillflow.scratch import create_scratch_folder
from tillflow.sources.landing import append_once, read_landed
from tillflow.sources.tables import stream_table
from tillflow.streaming.runner import start_batches, run_concurrent_queries

logger = logging.getLogger(__name__)

LANDING_INTERVAL = "30 seconds"
PREVIEW_ROWS = 20


def stream_curate(
    messages: DataFrame,
    rate_table: str | None = None,
    default_rate: float = DEFAULT_RATE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Transform clean messages into curated rows using the exchange rate for each send date.

    The send date is used as the processing date, so replays convert like the original run. Late and
    duplicate messages are retained. `keep` lists extra message columns to pass through.
    """
    clean = filter_clean(json_decode(messages))
    rates = read_daily_rates(messages.sparkSession, rate_table)
    with_rates = join_rates(clean, rates, to_date("sent_at"), default_rate)
    return project_curated(with_rates, col("usd_sell"), keep)


def start_landing(
    messages: DataFrame,
    landing: str,
    progress: str,
    rate_table: str | None = None,
    default_rate: float = DEFAULT_RATE,
    interval: str | None = None,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Append the curated rows to the landing directory exactly once.

    Each micro-batch reads the latest version of the rate table, so new rates need no restart.
    """

    def write_batch(batch: DataFrame, load_id: str) -> None:
        append_once(
            stream_curate(batch, rate_table, default_rate, keep), landing, load_id
        )

    return start_batches(messages, write_batch, progress, interval)


def start_preview(
    messages: DataFrame,
    progress: str,
    rate_table: str | None = None,
    default_rate: float = DEFAULT_RATE,
    interval: str | None = None,
) -> StreamingQuery:
    """Log the first curated rows of each micro-batch, untruncated.

    The console sink would show the same rows, but only after collecting the whole batch.
    """

    def log_preview(batch: DataFrame, _load_id: str) -> None:
        curated = stream_curate(batch, rate_table, default_rate)
        for (row_json,) in curated.select(to_json(struct("*"))).take(PREVIEW_ROWS):
            logger.info("%s", row_json)

    return start_batches(messages, log_preview, progress, interval)


def run_curation(
    messages: DataFrame,
    landing: str,
    progress: str,
    rate_table: str | None = None,
    default_rate: float = DEFAULT_RATE,
    interval: str | None = LANDING_INTERVAL,
    preview: bool = True,
) -> None:
    """Run landing and preview queries until either ends or, with no interval, both catch up."""
    common_args = (rate_table, default_rate, interval)
    start_fns = [partial(start_landing, messages, landing, progress, *common_args)]
    if preview:
        start_fns.append(
            partial(start_preview, messages, f"{progress}/preview", *common_args)
        )
    run_concurrent_queries(start_fns, endless=interval is not None)


def stream_curate_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored messages through curation at daily exchange rates and return the landed rows."""
    work_dir = create_scratch_folder(spark)
    landing_dir = create_scratch_folder(spark)
    write_daily_rates(spark, data_dir, f"{work_dir}/rates")
    messages = stream_table(spark, data_dir, "card_messages")
    run_curation(
        messages,
        landing_dir,
        f"{work_dir}/progress",
        f"{work_dir}/rates",
        interval=None,
    )
    return read_landed(spark, landing_dir).select(*CURATED_COLUMNS)
