"""Row numbers, running totals, ranks and lags over windows too large for a single task.

Each operator splits the ordered data into blocks, processes the blocks in parallel, and uses only
a few rows per block to propagate results to later blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
)

from tillflow.operators.skew import salted_join
from tillflow.scratch import materialize

# Number of consecutive integers (offsets, positions, small amounts) per block.
BLOCK_WIDTH = 65_536
_BLOCKS_PER_E_FOLD = 1_024


def position_block(position: Column) -> Column:
    """Return the block number for an integer position, such as an offset."""
    return floor(position / BLOCK_WIDTH)


def magnitude_block(value: Column) -> Column:
    """Return a log-scale block number that is non-decreasing in `value`.

    Blocks are `BLOCK_WIDTH` wide near zero and widen to a thousandth of the value, so all 64-bit
    integers fit into about 52,000 blocks.
    """
    scaled = log1p(F.abs(value) / (BLOCK_WIDTH * _BLOCKS_PER_E_FOLD))
    return floor(signum(value) * scaled * _BLOCKS_PER_E_FOLD)


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition rows into sorted blocks of similar size, adding `block` and `position`.

    `position` is consecutive within a block. Ties are broken arbitrarily, so equal rows can span
    several blocks. The result is materialized because re-sorting would change the block boundaries.
    """
    with_tiebreaker = df.withColumn("_origin", spark_partition_id())
    blocks = with_tiebreaker.repartitionByRange(
        *order_by, "_origin"
    ).sortWithinPartitions(*order_by)
    return materialize(
        blocks.drop("_origin").withColumns(
            {"block": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )


def with_row_number(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a consecutive, 1-based global row number. Broadcasts one row per shuffle partition."""
    blocks = sort_into_blocks(df, order_by)
    sizes = blocks.groupBy("block").agg(
        count("*").alias("n"), F.max("position").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("block")) - col("last")
    with_offsets = blocks.join(
        broadcast(sizes.select("block", offset.alias("_shift"))), "block"
    )
    return with_offsets.select(
        *df.columns, (col("position") + col("_shift")).alias(name)
    )


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    block: Column,
    order_by: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total `<name>_so_far` and group total `<name>_overall`.

    `block` must be non-decreasing along `order_by`. Neither it nor the keys may be null.
    """
    df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_block = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    block_totals = df.groupBy(*block_keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    block_offsets = block_totals.select(
        *block_keys,
        *(
            coalesce(F.sum(n).over(preceding_blocks), lit(0)).alias(f"{n}_so_far")
            for n in measures
        ),
        *(F.sum(n).over(all_blocks).alias(f"{n}_overall") for n in measures),
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(value).over(within_block)
        for name, value in measures.items()
    }
    return df.join(block_offsets, block_keys).withColumns(running_totals).drop("_block")


def value_distribution(
    df: DataFrame, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct value's count `n`, cumulative count `n_so_far` and total `n_overall`."""
    counts = df.groupBy(*keys, value).agg(count("*").alias("n"))
    return with_running_totals(
        counts, {"n": col("n")}, magnitude_block(col(value)), [col(value)], keys
    )


def with_rank(
    df: DataFrame, value: str, name: str, among: DataFrame | None = None
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a strictly greater value.

    Pass `among` to count the values from another DataFrame that has them and is cheaper to scan.
    """
    counts = value_distribution(df if among is None else among, value)
    rank = col("n_overall") - col("n_so_far") + 1
    ranks = materialize(counts.select(value, rank.alias(name), col("n").alias("_ties")))
    return salted_join(df, ranks, [value], "_ties").drop("_ties")


def with_lag_values(
    df: DataFrame, keys: Sequence[str], position: str, value: Column, depth: int = 1
) -> DataFrame:
    """Add `previous`, a null-padded array of `value` at lags 1 to `depth` within each key.

    `position` must be an integer column that is unique within the key. Only the boundary rows of
    each block go through a window over the whole key.
    """
    df = df.withColumn("_value", value)
    block_window = Window.partitionBy(*keys, position_block(col(position))).orderBy(
        position
    )
    key_window = Window.partitionBy(*keys).orderBy(position)
    block_lags, cross_block_lags = (
        array(*(lag("_value", offset).over(window) for offset in range(1, depth + 1)))
        for window in (block_window, key_window)
    )
    lagged = df.withColumns(
        {
            "previous": block_lags,
            "_opens": lag(position, depth).over(block_window).isNull(),
            "_closes": lead(position, depth).over(block_window).isNull(),
        }
    )
    boundary_rows = lagged.where(col("_opens") | col("_closes")).withColumn(
        "previous", cross_block_lags
    )
    result = lagged.where(~col("_opens")).unionByName(boundary_rows.where("_opens"))
    return result.drop("_value", "_opens", "_closes")
