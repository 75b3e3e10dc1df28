"""Projections that evaluate expensive column expressions only once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def with_pushdown_barrier(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not re-evaluate them.

    The optimizer pushes a filter through an ordinary projection by inlining the expression, so a
    parse that is filtered on runs at least twice. Wrapping it in a generator prevents this.
    Filters on the other columns are still pushed down to the scan.
    """
    column_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(column_struct)))


def filter_non_null_with_barrier(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns using `with_pushdown_barrier` and drop rows where any of them is null."""
    df = with_pushdown_barrier(df, **columns)
    for name in columns:
        df = df.where(col(name).isNotNull())
    return df
