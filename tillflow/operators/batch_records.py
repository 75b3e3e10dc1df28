"""Parse CSV batches whose headers differ from file to file.

Records are combined in a *cell frame*: a DataFrame with `source_file` and one string column per
header name. A cell is null only if the source file lacks that column; an empty or missing value
becomes an empty string. Falling back to another column when a file lacks one is thus a `coalesce`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    explode,
    get,
    lit,
    transform,
    when,
)

from tillflow.functions.csv_text import csv_cells, csv_lines
from tillflow.functions.text import or_empty
from tillflow.operators.projection import with_pushdown_barrier

# Batch file naming. Manual batches contain raw history in USD; the others, exported rows in VND.
BATCH_PREFIX = "batch_"
MANUAL_BATCH_PREFIX = "batch_manual_"
BATCH_SUFFIX = ".csv"
BATCH_GLOB = f"{BATCH_PREFIX}*{BATCH_SUFFIX}"

SOURCE_FILE = "source_file"


def is_batch_file(file_name_col: str = "file_name") -> Column:
    return col(file_name_col).startswith(BATCH_PREFIX) & col(file_name_col).endswith(
        BATCH_SUFFIX
    )


def split_batch_texts(files: DataFrame) -> DataFrame:
    """Replace `file_text` with `header_line`, the parsed `header` and a `records` array."""
    lines = col("_lines")
    split_files = with_pushdown_barrier(
        files, _lines=csv_lines("file_text")
    ).withColumns(
        {"header_line": get(lines, 0), "records": F.slice(lines, 2, array_size(lines))}
    )
    return split_files.withColumn("header", csv_cells("header_line")).drop(
        "file_text", "_lines"
    )


def resolve_header_indices(files: DataFrame, header_names: Iterable[str]) -> DataFrame:
    """Replace `header` with `places`, the index of each name, to avoid a lookup per record.

    Missing names get index -1. Duplicate header names resolve to the first occurrence.
    """
    indices = transform(
        lit(list(header_names)), lambda name: array_position("header", name) - 1
    )
    return with_pushdown_barrier(files, places=indices.cast("array<int>")).drop(
        "header"
    )


def extract_cell_columns(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse (file_name, places, line) rows into a cell frame, with one of `columns` per index."""
    ordered_cells = transform(
        "places", lambda i: when(i >= 0, or_empty(get("_cells", i)))
    )
    parsed = with_pushdown_barrier(
        with_pushdown_barrier(records, _cells=csv_cells("line")), _ordered=ordered_cells
    )
    return parsed.select(
        col("file_name").alias(SOURCE_FILE),
        *(get("_ordered", index).alias(column) for index, column in enumerate(columns)),
    )


def parse_batch_cells(files: DataFrame, header_names: Sequence[str]) -> DataFrame:
    """Parse the text of each batch file in `files` into a cell frame with the given header names."""
    indexed_files = resolve_header_indices(
        split_batch_texts(files.where(is_batch_file())), header_names
    )
    return extract_cell_columns(
        indexed_files.withColumn("line", explode("records")), header_names
    )
