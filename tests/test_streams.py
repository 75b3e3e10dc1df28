"""Test that streaming results are independent of micro-batch boundaries, failures and restarts."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from random import Random

import pytest

from tests.awkward import generate_edge_case_messages
from tests.builders import (
    add_parquet_file,
    at,
    make_df,
    landed,
    make_message,
    make_transaction,
    write_tables,
)
from tests.compare import assert_matches_sql
from tests.faults import inject_failure
from tillflow.catalog import MONITORS
from tillflow.crosscheck import crosscheck_sql
from tillflow.plans.refresh import curation_checkpoint_path, run_chain
from tillflow.sources.landing import BATCH_LIMIT_OPTIONS, read_landed
from tillflow.sources.topics import FolderTopic
from tillflow.sources.versioned import VersionedTable
from tillflow.streaming import curate
from tillflow.streaming.increments import cached_increment
from tillflow.streaming.runner import run_concurrent_queries

STATEMENTS = {
    "routes": "stream_route_by_outcome",
    "resends": "stream_drop_resends",
    "sessions": "stream_card_sessions",
    "city-totals": "stream_city_bucket_totals",
    "lag": "stream_lag_monitor",
    "profiles": "stream_card_profile_upsert",
    "bursts": "stream_card_bursts",
    "streaks": "stream_error_streaks",
    "retries": "stream_match_retries",
}


class StreamHarness:
    """A file-backed topic for tests to append to, with one consumer's landing and checkpoint paths."""

    def __init__(self, spark, root) -> None:
        self._spark, self._topic = spark, root / "topic"
        self._topic.mkdir()
        self.landing = f"{root}/landing"
        self.progress = f"{root}/progress"

    def add(self, messages: list[dict]) -> None:
        add_parquet_file(self._topic, "card_messages", messages)

    def pay(self, user_id: int, day: int = 1) -> None:
        self.add(
            [
                make_message(
                    user_id,
                    make_transaction(user_id=str(user_id)),
                    at(f"2024-08-0{day}"),
                )
            ]
        )

    def stream(self, checkpoint_path: str | None = None, skip_backlog: bool = False):
        topic = FolderTopic(str(self._topic))
        return topic.subscribe(
            self._spark, checkpoint_path or self.progress, skip_backlog
        )

    def landed(self) -> list[tuple]:
        df = read_landed(self._spark, self.landing).select("user_id", "amount_vnd")
        return sorted(df.collect())


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("name", MONITORS)
def test_monitors_match_sql_across_batches_restarts_and_crash(
    spark, tmp_path, awkward_dir, feed, as_if_huge, name
):
    def run_monitor():
        monitor = MONITORS[name](spark, f"{tmp_path}/monitor")
        return monitor.catch_up(feed.stream(monitor.progress))

    messages = generate_edge_case_messages()
    Random(7).shuffle(messages)
    for start, end in ((0, 700), (700, 710), (710, len(messages))):
        feed.add(messages[start:end])
        if start == 710 and name != "routes":
            with inject_failure(VersionedTable, "commit", after=True):
                run_monitor()
        result_df = run_monitor()
    statement = crosscheck_sql(STATEMENTS[name])
    assert_matches_sql(result_df.drop("msg_key", "msg_value"), awkward_dir, statement)


def test_error_streak_spanning_restarts_raises_one_alert(spark, tmp_path, feed):
    for offset in (10, 11, 15, 16):
        feed.add(
            [
                make_message(
                    offset, make_transaction(error_text="Bad PIN"), at("2024-08-01")
                )
            ]
        )
        monitor = MONITORS["streaks"](spark, f"{tmp_path}/monitor")
        alerts_df = monitor.catch_up(feed.stream(monitor.progress))
    assert alerts_df.select("first_offset", "alert_offset").collect() == [(10, 15)]


def test_monitors_match_sql_on_small_out_of_order_batches(
    spark, tmp_path, monkeypatch, feed
):
    """Late messages break one error streak, complete another, and precede a matched retry."""

    def make_attempt(offset: int, minute: int, error: str = "Bad PIN") -> dict:
        time = at("2024-08-01 10:00") + timedelta(minutes=minute)
        return make_message(offset, make_transaction(time, error_text=error), time)

    batches = [
        [make_attempt(3, 8), make_attempt(9, 15, error="")],
        [make_attempt(5, 50), make_attempt(7, 50)],
        [make_attempt(6, 90, error=""), make_attempt(1, 0)],
    ]
    monkeypatch.setitem(BATCH_LIMIT_OPTIONS, "maxBytesPerTrigger", "1")
    for batch in batches:
        feed.add(batch)
    data_dir = write_tables(tmp_path, card_messages=sum(batches, []))

    def check_monitor(name: str) -> None:
        monitor = MONITORS[name](spark, f"{tmp_path}/{name}")
        result_df = monitor.catch_up(feed.stream(monitor.progress)).drop(
            "msg_key", "msg_value"
        )
        assert_matches_sql(result_df, data_dir, crosscheck_sql(STATEMENTS[name]))

    with ThreadPoolExecutor(max_workers=len(MONITORS)) as pool:
        futures = {name: pool.submit(check_monitor, name) for name in MONITORS}
    assert {
        name: error for name, future in futures.items() if (error := future.exception())
    } == {}


def test_late_message_merges_two_sessions_across_midnight(spark, tmp_path, feed):
    for times in (["2024-08-01 23:30", "2024-08-02 00:30"], ["2024-08-02 00:00"]):
        feed.add(
            [
                make_message(0, make_transaction(time), at("2024-08-02 01:00"))
                for time in times
            ]
        )
        monitor = MONITORS["sessions"](spark, f"{tmp_path}/monitor")
        sessions_df = monitor.catch_up(feed.stream(monitor.progress))
        assert sessions_df.count() == len(times)
    assert sessions_df.select("txn_count", "net_cents").collect() == [(3, 3000)]


def test_increment_filter_matches_batch_rows_and_skips_large_gaps(spark):
    days = [at("2024-01-01") + timedelta(days=n) for n in range(200)]
    stored_df = make_df(spark, "landed_transactions", map(landed, days))
    batch_df = make_df(spark, "landed_transactions", map(landed, days[:40] + days[-1:]))
    with cached_increment(batch_df, "event_time") as increment:
        assert stored_df.where(increment.near("event_time")).count() == 41
        assert (
            stored_df.where(
                increment.near("event_time", reach=timedelta(days=1))
            ).count()
            == 43
        )


def test_curation_skips_backlog_only_on_first_start(feed):
    def run_landing() -> None:
        messages_df = feed.stream(skip_backlog=True)
        curate.start_landing(
            messages_df, feed.landing, feed.progress
        ).awaitTermination()

    feed.pay(1)
    run_landing()
    feed.pay(2)
    with inject_failure(curate, "append_once", after=True):
        run_landing()
    feed.pay(3)
    run_landing()
    run_landing()
    assert feed.landed() == [("2", 250_000), ("3", 250_000)]


def test_running_stream_picks_up_new_exchange_rate(spark, tmp_path, feed):
    rates = VersionedTable(spark, f"{tmp_path}/rates")
    schema = "rate_date date, usd_sell double, rate_source string"
    rates.replace(spark.createDataFrame([(date(2024, 8, 1), 24_000.0, "api")], schema))
    feed.pay(1, day=1)
    query = curate.start_landing(
        feed.stream(),
        feed.landing,
        feed.progress,
        rates.path,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        rates.replace(
            spark.createDataFrame([(date(2024, 8, 2), 26_000.0, "api")], schema)
        )
        feed.pay(2, day=2)
        # The first call may return based on a file listing taken before the payment was written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert feed.landed() == [("1", 240_000), ("2", 260_000)]


def test_preview_logs_rows_without_truncation(feed, caplog):
    feed.add(
        [make_message(0, make_transaction(merchant_city="x" * 3000), at("2024-08-01"))]
    )
    with caplog.at_level(logging.INFO, logger="tillflow"):
        curate.run_curation(feed.stream(), feed.landing, feed.progress, interval=None)
    assert "x" * 3000 in caplog.text and len(feed.landed()) == 1


def test_all_long_running_queries_stop_when_one_terminates_or_fails(
    spark, tmp_path, feed
):
    feed.pay(1)
    start_long_running = partial(
        curate.start_preview, feed.stream(), f"{tmp_path}/a", interval="1 second"
    )
    start_one_shot = partial(
        curate.start_landing, feed.stream(), feed.landing, feed.progress
    )
    with inject_failure(curate, "append_once", after=False):
        run_concurrent_queries([start_long_running, start_one_shot], endless=True)
    assert spark.streams.active == []
    run_concurrent_queries([start_long_running, start_one_shot], endless=True)
    assert spark.streams.active == [] and len(feed.landed()) == 1
