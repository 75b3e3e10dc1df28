"""Readers for the standard tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.filesystem import Location
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.session import prepare_session
from tillflow.sources.landing import UNLIMITED_FILE_AGE_OPTIONS, BATCH_LIMIT_OPTIONS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`."""
    reader = prepare_session(spark).read.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in bounded micro-batches. File order is not guaranteed."""
    location = Location(prepare_session(spark), f"{data_dir}/{name}.parquet")
    if not location.exists():
        raise FileNotFoundError(location.path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS, **BATCH_LIMIT_OPTIONS
    )
    # The streaming file source expects a directory, but a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
