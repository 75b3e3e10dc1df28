"""Join and window helpers for skewed data, where one key may account for a large share of rows.

`weight` names the column containing each key's row count on the large side of the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tillflow.scratch import ScratchTable

# A key must exceed this row count to be considered hot.
HOT_ROWS = 50_000

# Use more salt buckets than shuffle partitions so a hot key is distributed evenly across them.
_SLICES_PER_PARTITION = 4
_SALTED_COLUMNS = 4


def may_be_hot(weight: Column | int) -> Column | bool:
    """Check whether a key's row count is too large for a single task."""
    return weight > HOT_ROWS


def _slices(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Return the keys above `HOT_ROWS` that exceed one salt bucket's share of all such keys' rows.

    There are always fewer of them than salt buckets.
    """
    candidates = key_counts.select(*keys, col(weight).alias("_heat")).where(
        f"_heat > {HOT_ROWS}"
    )
    return candidates.where(
        col("_heat") * _slices(candidates) > candidates.agg(F.sum("_heat")).scalar()
    )


def _salt_count(df: DataFrame, weight: str) -> Column:
    required_salts = greatest(ceil(col(weight) / HOT_ROWS), lit(1))
    return least(required_salts, lit(_slices(df))).cast("int")


def with_salt(facts: DataFrame, weight: str) -> DataFrame:
    """Add a `salt` column that distributes the rows of hot keys and is 0 for all other keys.

    The salt is derived from the row's leading columns and its input partition ID, so exact
    duplicates are distributed too, and a retried task assigns the same salts.
    """
    row_hash = F.hash(*facts.columns[:_SALTED_COLUMNS]).cast("bigint") + col("_origin")
    num_salts = _salt_count(facts, weight)
    salt = when(col(weight) > HOT_ROWS, pmod(row_hash, num_salts)).otherwise(0)
    with_partition_id = facts.withColumn("_origin", spark_partition_id())
    return with_partition_id.withColumn("salt", salt.cast("int")).drop("_origin")


def replicate_for_salts(lookup: DataFrame, weight: str) -> DataFrame:
    """Replicate each row for every `salt` that `with_salt` can assign to a key of its weight."""
    salts = sequence(lit(0), _salt_count(lookup, weight) - 1)
    return lookup.withColumn("salt", explode(salts))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a lookup with one row per key, salting hot keys across multiple tasks.

    `lookup` must contain `weight`. It is read more than once, so materialize it if it is expensive.
    """
    weighted = facts.join(
        broadcast(_find_hot_keys(lookup, keys, weight)), list(keys), "left"
    )
    salted = with_salt(weighted, "_heat").drop("_heat")
    return salted.join(replicate_for_salts(lookup, weight), [*keys, "salt"], how).drop(
        "salt"
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], count_source: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into (regular-key rows, hot-key rows); the second is None if no key is hot.

    Regular keys can then use a plain window, so only hot keys incur the cost of skew handling.
    Keys are counted in `count_source`, which can be any superset of `df` that is cheap to scan.
    """
    hot_keys = ScratchTable(
        _find_hot_keys(count_source.groupBy(*keys).count(), keys, "count"), n=count("*")
    )
    if not hot_keys.measures["n"]:
        return df, None
    hot_keys_df = broadcast(hot_keys.rows)
    return df.join(hot_keys_df, list(keys), "left_anti"), df.join(
        hot_keys_df, list(keys), "left_semi"
    )
