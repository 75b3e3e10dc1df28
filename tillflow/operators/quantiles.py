"""Exact quantiles for groups of any size, computed in two passes without sorting the groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    struct,
)

from tillflow.operators.ordering import magnitude_block
from tillflow.operators.skew import salted_join
from tillflow.scratch import materialize


def _int_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _select_entry_at_rank(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the histogram entry whose `_n` rows contain `_rank`, and make `_rank` relative to it."""
    preceding_count = F.sum("_n").over(
        Window.partitionBy(*keys, "_wanted").orderBy(order_by)
    ) - col("_n")
    relative_ranks = counts.withColumn("_rank", col("_rank") - preceding_count)
    return relative_ranks.where(col("_rank").between(1, col("_n")))


def _mean_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], list[Column]],
    output_col: str,
) -> DataFrame:
    """Return each group's mean of the values at the 1-based ranks `ranks_fn(group_size)`.

    The first pass counts rows per magnitude block to find the blocks containing the target ranks.
    The second counts rows per distinct value in only those blocks.
    """
    values = df.select(
        *keys, value_col, magnitude_block(col(value_col)).alias("_block")
    )
    block_keys = [*keys, "_block"]
    block_counts = (
        values.groupBy(*block_keys)
        .agg(count("*").alias("_n"))
        .withColumn("_size", F.sum("_n").over(Window.partitionBy(*keys)))
        .select(
            "*", posexplode(array(*ranks_fn(col("_size")))).alias("_wanted", "_rank")
        )
    )
    targets = _select_entry_at_rank(block_counts, keys, "_block").groupBy(
        *block_keys, "_n"
    )
    targets = materialize(
        targets.agg(collect_list(struct("_wanted", "_rank")).alias("_ranks"))
    )
    candidates = (
        salted_join(values, targets, block_keys, "_n")
        .groupBy(*keys, "_ranks", value_col)
        .agg(count("*").alias("_n"))
        .select(*keys, value_col, "_n", inline("_ranks"))
    )
    return (
        _select_entry_at_rank(candidates, keys, value_col)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median per group of non-null keys, averaging the middle two for even counts."""
    return _mean_at_ranks(
        df,
        keys,
        value_col,
        lambda n: [_int_divide(n + 1, 2), _int_divide(n + 2, 2)],
        output_col,
    )


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int, output_col: str
) -> DataFrame:
    """Return the nearest-rank percentile per group.

    This is the smallest value with at least `percent` percent of the rows at or below it.
    """
    return _mean_at_ranks(
        df, keys, value_col, lambda n: [_int_divide(n * percent + 99, 100)], output_col
    )
