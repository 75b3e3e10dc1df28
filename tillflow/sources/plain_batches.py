"""Read a folder of plain CSV files, each with its own header.

Spark's CSV reader maps columns by position across all files, so these files are read in place as
numbered lines instead. The first pass finds each file's header and checks that the file is
complete; the second parses the records into cells. No lines are shuffled, and large files are split
across tasks. Files are loaded by path, so the cost of a batch is independent of the folder's size.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    concat_ws,
    count_if,
    greatest,
    is_valid_utf8,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    split,
    struct,
    substr,
    unix_micros,
    when,
    xxhash64,
)

from tillflow.filesystem import Location
from tillflow.functions.csv_text import csv_cells
from tillflow.operators.batch_records import extract_cell_columns
from tillflow.session import override_setting
from tillflow.sources.versioned import small_frame

# Maximum files per batch, which bounds the file metadata that is collected and broadcast.
FILES_PER_SCAN = 20_000
# Files up to this size are read whole, which is far cheaper than opening a line reader.
SMALL_FILE_BYTES = 2**17
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
_GLOB_METACHAR_PATTERN = re.compile(r"[][{}*?\\]")
# Hadoop looks for a checksum file beside each local file, which fails if the name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class ContentSummary(NamedTuple):
    """The header names and record count of a file or part."""

    names: tuple[str, ...]
    rows: int


def list_files(folder: Location, pattern: str) -> DataFrame:
    """List files with their version fingerprint (`piece`), URL-encoded name and length."""
    files = folder.spark.read.load(folder.path, "binaryFile", pathGlobFilter=pattern)
    file_id = col("_metadata.file_name")
    fingerprint = concat_ws("/", file_id, "length", unix_micros("modificationTime"))
    return files.select(fingerprint.alias("piece"), file_id.alias("file_id"), "length")


def batch_files(listing: DataFrame) -> Iterator[list[Row]]:
    """Yield the listed files in name order, in batches of up to `FILES_PER_SCAN`."""
    rows = listing.orderBy("piece").toLocalIterator()
    while batch := list(islice(rows, FILES_PER_SCAN)):
        yield batch


def _load_existing_files(
    folder: Location, files: Sequence[Row], file_format: str, **options: str | bool
) -> DataFrame:
    """Load the files that still exist, without listing the folder again where possible."""
    spark, root = folder.spark, folder.qualified()
    reader = spark.read.options(**_NO_CHECKSUM_OPTIONS, **options)
    names = [unquote(file.file_id) for file in files]
    # Hadoop paths cannot express a name with both a colon and a glob character, so list the folder.
    if any(":" in name and _GLOB_METACHAR_PATTERN.search(name) for name in names):
        # URL-encoded names contain no double quotes or backslashes, so they are safe to quote.
        quoted_ids = ", ".join(f'"{file.file_id}"' for file in files)
        return reader.load(root, file_format).where(
            f"_metadata.file_name IN ({quoted_ids})"
        )

    def load_by_path(file_names: Sequence[str]) -> DataFrame:
        return reader.load(
            [
                _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", f"{root}/{name}")
                for name in file_names
            ],
            file_format,
        )

    # By default Spark starts a task per path just to get its size. For mounted folders it is faster
    # to do this on the driver; for remote stores, limit it to one task per core.
    if root.startswith("file:"):
        discovery_override = override_setting(
            spark, f"{_PARTITION_DISCOVERY_PREFIX}.threshold", str(FILES_PER_SCAN)
        )
    else:
        cores = spark.sparkContext.defaultParallelism
        discovery_override = override_setting(
            spark, f"{_PARTITION_DISCOVERY_PREFIX}.parallelism", str(cores)
        )
    with discovery_override:
        try:
            return load_by_path(names)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return load_by_path([name for name in names if (folder / name).exists()])


def _read_small_file_lines(
    folder: Location, files: Sequence[Row], skip_errors: bool
) -> DataFrame:
    """Split whole files into lines. Invalid UTF-8 stays unsplit, as splitting replaces bad bytes."""
    text = col("content").cast("string")
    without_bom = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    lines = when(is_valid_utf8(text), split(without_bom, "\n")).otherwise(array(text))
    binary_files = _load_existing_files(
        folder, files, "binaryFile", ignoreCorruptFiles=skip_errors
    )
    numbered_lines = binary_files.select(
        "_metadata.file_name", length("content").alias("size"), posexplode(lines)
    )
    size = when(col("pos") == 0, col("size")).otherwise(0)
    return numbered_lines.select("file_name", lit(0), "pos", "col", size)


def _read_large_file_lines(
    folder: Location, files: Sequence[Row], skip_errors: bool
) -> DataFrame:
    return _load_existing_files(
        folder, files, "text", ignoreCorruptFiles=skip_errors, lineSep="\n"
    ).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        "value",
        octet_length("value") + 1,
    )


def _read_numbered_lines(
    folder: Location, files: Sequence[Row], skip_errors: bool
) -> DataFrame:
    """Return one row per line. Summing `bytes` per file gives the number of bytes read."""
    by_reader = {
        _read_large_file_lines: [
            file for file in files if file.length > SMALL_FILE_BYTES
        ],
        _read_small_file_lines: [
            file for file in files if file.length <= SMALL_FILE_BYTES
        ],
    }
    dfs = (
        read_fn(folder, subset, skip_errors)
        for read_fn, subset in by_reader.items()
        if subset
    )
    lines = reduce(DataFrame.union, dfs).toDF(
        "file_id", "block", "line_id", "line", "bytes"
    )
    text = col("line")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return lines.withColumn("line", line)


def _collect_file_stats(lines: DataFrame) -> dict[str, Row]:
    """Collect the header, record count, UTF-8 validity and bytes read for each file in `lines`."""
    is_non_empty = col("line") != ""
    stats = lines.groupBy("file_id").agg(
        F.min(when(is_non_empty, struct("block", "line_id", "line"))).alias("first"),
        greatest(count_if(is_non_empty) - 1, lit(0)).alias("records"),
        bool_and(is_valid_utf8("line")).alias("is_text"),
        F.sum("bytes").alias("bytes_read"),
    )
    header_columns = {
        "header": when(col("is_text") & (col("records") > 0), csv_cells("first.line")),
        "header_id": col("first.line_id"),
        "header_hash": xxhash64("first.line"),
    }
    return {
        row.file_id: row
        for row in stats.withColumns(header_columns).drop("first").collect()
    }


class PlainFiles:
    """A batch of files from `list_files`. `contents` summarizes the readable ones by `piece`.

    A file is unreadable if it is not valid UTF-8 or is shorter than its listed length. Read errors
    are raised unless `skip_errors` is set, in which case the rest of that file is skipped.
    """

    def __init__(
        self, folder: Location, files: Sequence[Row], skip_errors: bool
    ) -> None:
        self._folder = folder
        self._lines = _read_numbered_lines(folder, files, skip_errors)
        self._with_records: list[Row] = []
        self.contents: dict[str, ContentSummary] = {}
        self.unreadable_names: list[str] = []
        stats_by_file = _collect_file_stats(self._lines)
        for file in files:
            stats = stats_by_file.get(file.file_id)
            if not self._is_readable(file, stats):
                self.unreadable_names.append(unquote(file.file_id))
            elif stats and stats.records:
                self.contents[file.piece] = ContentSummary(
                    tuple(stats.header), stats.records
                )
                self._with_records.append(stats)
            else:
                self.contents[file.piece] = ContentSummary((), 0)

    def _is_readable(self, file: Row, stats: Row | None) -> bool:
        if stats is None or not stats.is_text:
            return file.length == 0
        missing_bytes = file.length - stats.bytes_read
        # The line reader silently strips the byte order mark (BOM).
        if 0 < missing_bytes <= len(BOM_UTF8):
            return (self._folder / unquote(file.file_id)).starts_with(BOM_UTF8)
        return missing_bytes <= 0

    def cells(self, columns: Mapping[str, str]) -> DataFrame:
        """Parse the readable files into cell columns. `columns` maps headers to column names."""

        @cache
        def get_column_indices(header: tuple[str, ...]) -> list[int]:
            first_index = {
                name: index for index, name in reversed(list(enumerate(header)))
            }
            return [first_index.get(name, -1) for name in columns]

        def build_metadata_row(stats: Row) -> tuple:
            indices = get_column_indices(tuple(stats.header))
            return (
                stats.file_id,
                unquote(stats.file_id),
                stats.header_id,
                stats.header_hash,
                indices,
            )

        schema = (
            "file_id string, file_name string, header_id bigint, header_hash bigint, "
            "places array<int>"
        )
        metadata = small_frame(
            self._folder.spark,
            list(map(build_metadata_row, self._with_records)),
            schema,
        )
        is_record = (
            when(col("line_id") != col("header_id"), col("line") != "")
            .when(xxhash64("line") == col("header_hash"), False)
            .otherwise(
                raise_error(
                    f"files in {self._folder.path} changed while they were read"
                )
            )
        )
        records = self._lines.join(broadcast(metadata), "file_id").where(is_record)
        return extract_cell_columns(records, columns.values())
