"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing an intermediate result truncates its lineage and survives executor loss. It also
gives the planner accurate size statistics, so small results are broadcast and large ones are not.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillflow.filesystem import TemporaryFolder

_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark), "tillflow")
    _SCOPE.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Intended for long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove_if_own()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the application or `scratch_scope` exits."""
    return _create_temp_folder(spark).path


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], None], /, **metrics: Column
) -> dict[str, Any]:
    """Write `rows` with `write_fn` and return the named metrics, observed in the same pass."""
    if not metrics:
        write_fn(rows)
        return {}
    observation = Observation()
    write_fn(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return observation.get


class ScratchTable:
    """A DataFrame materialized in the shared folder, with its observed metrics in `measures`."""

    def __init__(self, rows: DataFrame, /, **metrics: Column) -> None:
        spark = rows.sparkSession
        self._folder = _create_temp_folder(spark)
        path = f"{self._folder.path}/rows"
        self.measures = write_with_metrics(
            rows, lambda df: df.write.parquet(path), **metrics
        )
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        """Delete the table's files now instead of when the application exits."""
        self._folder.remove_if_own()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they are computed only once."""
    return ScratchTable(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
