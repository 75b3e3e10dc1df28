"""Spark session configuration and helpers for running concurrent jobs in one session."""

from __future__ import annotations

import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

# Required for correct results. All dates and hours use UTC. Timestamps are stored in a Parquet
# type with min/max statistics, so time filters can skip row groups.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults, applied only when not already set on the session.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batch files are a few kilobytes each; the default would start a task for every 32 of them.
    "spark.sql.files.openCostInBytes": "256k",
    # Writes partitioned by route or status have few partitions, so they can skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Sketches are small, so a task can hold many before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Let AQE coalesce shuffle partitions when caching a small micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A Python worker holds several copies of each Arrow batch outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Applied only to sessions created by the library.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The default state store uses the executor heap, which cannot hold one state row per card.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# (session, config key) -> the original value, followed by the active `override_setting` values.
_OVERRIDES: dict[tuple[SparkSession, str], list[tuple[object, str | None]]] = {}
_OVERRIDES_LOCK = threading.Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. The table and folder readers also call this."""
    defaults = {
        k: v for k, v in PREFERRED_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    for key, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a block. Overrides may overlap in time."""
    override = object(), value
    with _OVERRIDES_LOCK:
        stack = _OVERRIDES.get((spark, key)) or [(None, spark.conf.get(key, None))]
        spark.conf.set(key, value)
        _OVERRIDES[spark, key] = stack
        stack.append(override)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            stack.remove(override)
            _, restore_value = stack[-1]
            if len(stack) == 1:
                del _OVERRIDES[spark, key]
            if restore_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restore_value)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Yield `func(item)` in input order, overlapping jobs to keep cores busy during planning."""
    futures: deque[Future[Result]] = deque()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for item in items:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), item))
            if len(futures) == MAX_CONCURRENT_JOBS:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def build_session(
    app_name: str = "tillflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session for the jobs. Cluster sizing is left to spark-submit or `settings`."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return prepare_session(builder.config(map=dict(settings or {})).getOrCreate())
