"""Find owners with similar item sets using MinHash LSH, avoiding an all-pairs comparison."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillflow.operators.skew import replicate_for_salts, salted_join, with_salt
from tillflow.scratch import ScratchTable, materialize

# MinHash bins per band. Owners must match in all of them, so dissimilar sets rarely collide.
_ITEMS_PER_KEY = 4


def _compute_band_keys(
    owner_items: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Compute a `key` per owner and band using one-permutation MinHash (Li, Owen and Zhang, 2012).

    Each band hashes the items into a few bins and combines the minimum hash of each into its key.
    The collision probability is threshold ** bins for large sets and about half that for small sets.
    """
    collision_prob = float(threshold) ** _ITEMS_PER_KEY / 2
    bands = sequence(
        lit(1), lit(math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)))
    )
    hashed_items = owner_items.select("owner", "size", xxhash64("item").alias("code"))
    band_hash = xxhash64("code", "band")
    min_hashes = (
        F.min(when(pmod(band_hash, _ITEMS_PER_KEY) == n, band_hash))
        for n in range(_ITEMS_PER_KEY)
    )
    return (
        hashed_items.withColumn("band", explode(bands))
        .groupBy("owner", "size", "band")
        .agg(xxhash64(*min_hashes).alias("key"))
        .drop("band")
    )


def find_candidate_pairs(
    owner_items: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Pair owners from (owner, item, size) rows that share a band key and pass the size filter."""
    with ScratchTable(
        _compute_band_keys(owner_items, threshold, miss_rate)
    ) as band_keys:
        bucket_sizes = materialize(band_keys.groupBy("key").count().where("count > 1"))
        collisions = materialize(salted_join(band_keys, bucket_sizes, ["key"], "count"))
    weighted = collisions.withColumn("pairs", col("count") * col("count"))
    left, right = (
        salt_fn(weighted, "pairs")
        .select("key", "salt", "owner", "size")
        .toDF("key", "salt", f"owner_{suffix}", f"size_{suffix}")
        for salt_fn, suffix in ((replicate_for_salts, "a"), (with_salt, "b"))
    )
    is_ordered = struct("size_a", "owner_a") < struct("size_b", "owner_b")
    size_filter = (
        col("size_a") * threshold.denominator >= col("size_b") * threshold.numerator
    )
    pairs = left.join(right, ["key", "salt"]).where(is_ordered & size_filter)
    return pairs.drop("key", "salt").distinct()


def find_similar_sets(
    owner_items: DataFrame, threshold: Fraction, min_size: int, miss_rate: float = 0.01
) -> DataFrame:
    """Find owner pairs with Jaccard similarity >= `threshold` from distinct (owner, item) rows.

    Returns owner_a < owner_b with the exact `shared` item count and `similarity`. The false negative
    rate is about `miss_rate` at the threshold and much lower for more similar pairs.
    Candidates are verified by joining on individual items, so no set is ever collected in memory.
    """
    with ScratchTable(owner_items) as staged:
        sizes = staged.groupBy("owner").agg(count("*").alias("size"))
        with_sizes = salted_join(
            staged, sizes.where(col("size") >= min_size), ["owner"], "size"
        )
        # Co-locate each owner's items so its bands are aggregated map-side before the shuffle.
        with_sizes = materialize(
            with_salt(with_sizes, "size").repartition("owner", "salt").drop("salt")
        )
    candidates = replicate_for_salts(
        find_candidate_pairs(with_sizes, threshold, miss_rate), "size_a"
    )
    items_a = with_salt(
        with_sizes.select(col("owner").alias("owner_a"), "item", "size"), "size"
    )
    items_b = with_sizes.select(col("owner").alias("owner_b"), "item")
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        candidates.join(items_a, ["owner_a", "salt"])
        .join(items_b, ["owner_b", "item"], "left_semi")
        .groupBy("owner_a", "size_a", "owner_b", "size_b")
        .agg(count("*").alias("shared"))
        .where(
            col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            least("owner_a", "owner_b").alias("owner_a"),
            greatest("owner_a", "owner_b").alias("owner_b"),
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )
