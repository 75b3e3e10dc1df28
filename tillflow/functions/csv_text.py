"""Parse CSV stored in a string column, for sources whose headers vary between files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from tillflow.functions.text import ColumnOrName, as_column

_CELL_AND_COMMA = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'


def csv_lines(text: ColumnOrName) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines and any leading byte order mark."""
    text = as_column(text)
    without_bom = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    return array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), "")


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(
        cell.startswith('"') & cell.endswith('"') & (cell != '"'), unquoted
    ).otherwise(cell)


def csv_cells(line: ColumnOrName) -> Column:
    """Split a line into cells. Quoted cells may contain commas and escaped (doubled) quotes."""
    line = as_column(line)
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )
