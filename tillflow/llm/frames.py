"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    crc32,
    octet_length,
    struct,
    to_json,
    transform,
    translate,
    xxhash64,
)

from tillflow.llm import arrays
from tillflow.scratch import ScratchTable
from tillflow.session import prepare_session, override_setting
from tillflow.shipping import ship_library

BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(n_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of the `doc_id` string mod `n_folds` equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Return a hash key that distinguishes texts with the same or a null `doc_id`."""
    return xxhash64("doc_id", "text")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def nest_columns(df: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_columns`."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing columns of the same name."""
    row_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in row_cols), *result_cols)


def store(df: DataFrame, /, **measures: Column) -> ScratchTable:
    """Materialize `df` in the shared directory and immediately clean up its shuffle files."""
    with override_setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return ScratchTable(df, **measures)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df`, with a broadcast hint if its estimated size is within `BROADCAST_BYTES`."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    table = store(df, size=F.sum(row_bytes))
    can_broadcast = (table.measures["size"] or 0) <= BROADCAST_BYTES
    return broadcast(table.rows) if can_broadcast else table.rows


def _use_system_allocator() -> None:
    """Use the system allocator, as Arrow's default retains freed memory that numpy cannot reuse."""
    pa.set_memory_pool(pa.system_memory_pool())


def _release_freed_memory() -> None:
    """Release unused memory from every pool, since parts of Arrow ignore the configured one."""
    original_pool = pa.default_memory_pool()
    for backend in pa.supported_memory_backends():
        # `release_unused` acts on the current default pool, regardless of which it is called on.
        pa.set_memory_pool(getattr(pa, f"{backend}_memory_pool")())
        pa.default_memory_pool().release_unused()
    pa.set_memory_pool(original_pool)


@contextmanager
def release_memory_on_exit() -> Iterator[None]:
    """On exit, release memory freed by Arrow and numpy in the block to the operating system."""
    original_pool = pa.default_memory_pool()
    _use_system_allocator()
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        _release_freed_memory()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library available on the executors."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _use_system_allocator()
        yield from func(batches)
        # Python workers are reused and would otherwise hold peak memory while other stages run.
        _release_freed_memory()

    ship_library(prepare_session(df.sparkSession))
    return df.mapInArrow(map_partition, schema)


def batch_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | np.ndarray],
    result_type: str,
    limit: int = arrays.TEXT_BYTES_AT_ONCE,
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `func` on chunks of about `limit` bytes of its first column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        _use_system_allocator()
        chunks = arrays.slices_by_size(arrays.byte_lengths(columns[0]), limit)
        return pa.concat_arrays(
            [pa.array(func(*(c[chunk] for c in columns))) for chunk in chunks]
        )

    ship_library(prepare_session(spark))
    return arrow_udf(apply_in_chunks, result_type)
