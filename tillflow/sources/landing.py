"""The landing folder: append-only Parquet files of curated rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.filesystem import Location
from tillflow.schemas import CURATED_SCHEMA
from tillflow.session import prepare_session

_PREFIX = "part-"
_SUFFIX = ".parquet"
_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": f"{_PREFIX}*{_SUFFIX}"}

# By default a file stream ignores files a week older than the newest, such as restored ones.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Cap the micro-batch size so progress is checkpointed while processing a large backlog.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}


def is_data_file(file_name_col: str = "file_name") -> Column:
    """Check whether a file name denotes a completed data file, not a copy or temporary file."""
    return col(file_name_col).startswith(_PREFIX) & col(file_name_col).endswith(_SUFFIX)


def append_once(rows: DataFrame, folder: str, load: str) -> None:
    """Atomically write `rows` as Parquet to the subfolder `load`, unless it already exists."""
    root = Location(rows.sparkSession, folder)
    target = root / load
    if not target.exists():
        staging = root / f"_draft-{uuid.uuid4().hex}"
        rows.write.parquet(staging.path)
        staging.rename(target)


def read_landed(
    spark: SparkSession, folder: str, schema: str = CURATED_SCHEMA
) -> DataFrame:
    """Read all landed rows, adding `file_name` and the file's modification time as `landed_at`."""
    return (
        prepare_session(spark)
        .read.schema(schema)
        .options(**_READ_OPTIONS)
        .parquet(folder)
        .select(
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_modification_time").alias("landed_at"),
            "*",
        )
    )


def scan_new_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed rows. The checkpoint tracks processed files, so they need not be moved."""
    reader = prepare_session(spark).readStream.schema(CURATED_SCHEMA)
    return reader.options(
        **_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS, **BATCH_LIMIT_OPTIONS
    ).parquet(folder)
