"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard contains the rows that share its hash prefix. A bucket is split on the next bit only if it
exceeds the byte limit, so new rows split the shards they overflow and leave the others unchanged.

The directory is a multi-level table with eight bits per level. One aggregation resolves eight
split depths, and a deep bucket adds one 256-slot page instead of doubling the directory.
Everything is native Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    greatest,
    left,
    lit,
    lpad,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from tillflow.llm.frames import (
    broadcast_if_small,
    document_key,
    store,
    nest_columns,
    unnest_columns,
)
from tillflow.operators.ordering import with_row_number

SHARD_BYTES = 16 * 2**20
_HASH_BITS = 56
_LEVEL_BITS = 8


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", _HASH_BITS - bits)


def _build_directory_level(
    pending_df: DataFrame, bits: int, max_bytes: int
) -> DataFrame:
    """Map each occupied `slot` (a `bits`-bit prefix) to its shallowest `bucket` needing no split.

    A bucket needs no split if it fits in `max_bytes` or all its rows have the same hash. A null
    bucket means more bits are needed.
    """
    slots = pending_df.groupBy(_hash_prefix(bits).alias("slot")).agg(
        F.sum("n_bytes").alias("bytes"),
        F.max("n_bytes").alias("largest"),
        F.min("hash").alias("hash"),
        F.max("hash").alias("last_hash"),
    )
    pages = slots.withColumn("page", _hash_prefix(bits - _LEVEL_BITS)).repartition(
        "page"
    )

    def resolve_bucket(depth: int) -> Column:
        bucket_window = Window.partitionBy("page", _hash_prefix(depth))
        total_bytes = F.sum("bytes").over(bucket_window)
        has_single_hash = F.min("hash").over(bucket_window) == F.max("last_hash").over(
            bucket_window
        )
        bucket = struct(
            lit(depth).alias("depth"), total_bytes.alias("bytes"), "largest"
        )
        return when((total_bytes <= max_bytes) | has_single_hash, bucket)

    depths = range(bits - _LEVEL_BITS, bits + 1)
    return pages.select("slot", coalesce(*map(resolve_bucket, depths)).alias("bucket"))


def _is_overflowing(max_bytes: int) -> Column:
    """Check whether a bucket is oversized due to same-hash rows, which no split can separate."""
    return col("bucket.bytes") > greatest(lit(max_bytes), "bucket.largest")


def _assign_buckets(df: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Build the directory and add each row's `bucket`. Also return whether any bucket overflows."""
    sizes = store(df.select("hash", "n_bytes"))
    pending_df = sizes.rows
    bucket_cols = []
    has_overflow = False
    for bits in range(_LEVEL_BITS, _HASH_BITS + 1, _LEVEL_BITS):
        level = store(
            _build_directory_level(pending_df, bits, max_bytes),
            oversized=count_if(col("bucket").isNull()),
            overflowing=count_if(_is_overflowing(max_bytes)),
        )
        join_condition = _hash_prefix(bits) == col("slot")
        bucket_cols.append(f"bucket{bits}")
        resolved_slots = broadcast_if_small(
            level.rows.dropna().toDF("slot", bucket_cols[-1])
        )
        df = df.join(resolved_slots, join_condition, "left").drop("slot")
        has_overflow |= level.measures["overflowing"] > 0
        if not level.measures["oversized"]:
            break
        oversized_slots = level.rows.where(col("bucket").isNull()).select("slot")
        pending_df = sizes.rows.join(
            broadcast_if_small(oversized_slots), join_condition, "left_semi"
        )
    sizes.discard()
    return (
        df.withColumn("bucket", coalesce(*bucket_cols)).drop(*bucket_cols),
        has_overflow,
    )


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Distribute duplicates in overflowing buckets across numbered shards within the size limit."""
    overflow_df = with_row_number(
        df.where(_is_overflowing(max_bytes)), [col("hash")], "number"
    )
    rows_per_shard = greatest(floor(max_bytes / col("bucket.largest")), lit(1))
    shard_name = concat_ws("-", "shard", floor((col("number") - 1) / rows_per_shard))
    reassigned_df = overflow_df.withColumn("shard", shard_name).drop("number")
    return df.where(~_is_overflowing(max_bytes)).unionByName(reassigned_df)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add `shard` (`b` plus the hash prefix), its `depth` in bits, and the text's UTF-8 `n_bytes`.

    The hash covers both id and text, so large sources and duplicate texts do not cause skew. Each
    shard holds at most `max_bytes` of text; a larger document gets its own shard. Null and empty
    texts count as zero bytes, and null ids are hashed like any other id. Exact duplicate rows that
    together exceed the limit are distributed across shards with a numeric suffix. An empty input
    produces no shards. The new columns replace existing columns of the same name.
    """
    df = nest_columns(
        docs,
        hash=shiftrightunsigned(document_key(), 64 - _HASH_BITS),
        n_bytes=coalesce(octet_length("text"), lit(0)).cast("long"),
    )
    df, has_overflow = _assign_buckets(df, max_bytes)
    depth = col("bucket.depth")
    prefix = left(lpad(F.bin("hash"), _HASH_BITS, "0"), depth)
    df = df.withColumns({"shard": concat(lit("b"), prefix), "depth": depth})
    if has_overflow:
        df = _assign_overflow_shards(df, max_bytes)
    return unnest_columns(df, "shard", "depth", "n_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard under the new directory `path` and read the rows back."""
    sharded_df = assign_shards(docs, max_bytes)
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "doc_id")
    sorted_df.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
