"""Shortest-pack-first packing of documents into training sequences (Krell et al., 2021).

Documents are split into chunks no longer than a sequence. The packing plan is computed from the
histogram of chunk lengths, whose size is independent of the corpus size. Each chunk is then ranked
among chunks of the same length, and its rank determines its slot in the plan.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillflow.llm import arrays, subwords
from tillflow.llm.frames import map_batches, store, nest_columns, unnest_columns

SEQUENCE_TOKENS = 2_048
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Chunks are ranked in salted buckets ("lanes") of similar size to avoid skew from common lengths.
_LANES_PER_PARTITION = 4
_ID_BYTES = subwords.ID_TYPE.itemsize


def chunk_documents(
    docs: DataFrame,
    max_tokens: int = SEQUENCE_TOKENS,
    vocabulary: str = VOCABULARY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of at most `max_tokens` ids.

    Returns doc_id, `start`, `length`, `doc_tokens` and `ids` as little-endian 32-bit integers.
    Null or empty text yields only the end id. Duplicate rows and rows with a null id are chunked
    like any other row. Other columns are ignored.
    """
    broadcast_vocab = subwords.broadcast_vocabulary(docs.sparkSession, vocabulary)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, limit=subwords.TEXT_BYTES_PER_CALL):
            ids, bounds = subwords.load(
                subwords.JsonTokenizer, broadcast_vocab.value
            ).encode(batch["text"])
            doc_tokens = np.diff(bounds) + 1
            n_chunks = -(-doc_tokens // max_tokens)
            doc_idx = arrays.parent_indices(n_chunks)
            start = arrays.ranges(0, n_chunks) * max_tokens
            length = np.minimum(doc_tokens[doc_idx] - start, max_tokens)
            terminated_ids = np.insert(ids, bounds[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": arrays.to_blobs(
                        terminated_ids, arrays.lengths_to_offsets(length)
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"), chunk_partition, schema
    )


class PackingPattern(NamedTuple):
    """Layout of `count` sequences with the same (length, n_chunks) `parts`, `used` tokens each."""

    used: int
    parts: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> PackingPattern:
        parts = Counter(dict(self.parts)) + Counter([length])
        return PackingPattern(self.used + length, tuple(parts.items()), count)


def shortest_pack_first(
    histogram: Mapping[int, int], max_tokens: int
) -> list[PackingPattern]:
    """Assign chunk lengths, longest first, to the shortest sequences with enough capacity.

    Each length splits at most one pattern and creates at most two, so there are fewer than
    3 * `max_tokens` patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= max_tokens:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        # Any remaining chunks fit no existing sequence, so fill new ones to capacity in turn.
        capacity = max_tokens // length
        for n_chunks, count in (
            (capacity, remaining // capacity),
            (remaining % capacity, 1),
        ):
            if n_chunks and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(n_chunks * length, ((length, n_chunks),), count),
                )
    return patterns


def _broadcast_table(
    spark: SparkSession, rows: list[tuple[int, ...]], names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names.split())).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(names.split(), columns)))))


def _slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table of each pattern part's rank range, first sequence and first offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in sorted(patterns, reverse=True):
        offset = 0
        for length, n_chunks in pattern.parts:
            first_rank = next_rank[length]
            next_rank[length] += n_chunks * pattern.count
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    n_chunks,
                    sequence_id,
                    offset,
                )
            )
            offset += n_chunks * length
        sequence_id += pattern.count
    return _broadcast_table(
        spark, rows, "length first_rank last_rank each first_sequence first_offset"
    )


def _with_rank(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank chunks from 0 within each length. Broadcasts at most one row per length and bucket."""
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = sum(histogram.values()) / (_LANES_PER_PARTITION * n_partitions)
    buckets = [(length, math.ceil(n / bucket_size)) for length, n in histogram.items()]
    salted = chunks.join(
        _broadcast_table(chunks.sparkSession, buckets, "length lanes"), "length"
    )
    salted = salted.withColumn("lane", pmod("identity", "lanes"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets = salted.groupBy("length", "lane").count().withColumn("before", rank_offset)
    local_rank = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("identity")) - 1
    )
    ranked = salted.withColumn("within", local_rank).join(
        broadcast(offsets), ["length", "lane"]
    )
    return ranked.select("row", "length", (col("before") + col("within")).alias("rank"))


def pack_pieces(chunks: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `max_tokens`.

    Both are zero-based, leave no gaps, and replace columns of the same name. Chunks of equal length
    are assigned slots in hash order, and duplicates each get their own slot. Empty input yields no
    sequences.
    """
    # Include the partition id so that exact duplicate rows are also spread across buckets.
    row_hash = xxhash64(struct("*"), spark_partition_id())
    stored = store(
        nest_columns(chunks, length=col("length").cast("long"), identity=row_hash)
    ).rows
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    histogram = dict(stored.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {max_tokens}"
        )

    slots = _slots(chunks.sparkSession, shortest_pack_first(histogram, max_tokens))
    assigned = _with_rank(stored, histogram).join(slots, "length")
    assigned = assigned.where(col("rank").between(col("first_rank"), col("last_rank")))
    position_cols = {
        "sequence_id": expr("first_sequence + (rank - first_rank) div each"),
        "offset": expr("first_offset + (rank - first_rank) % each * length"),
    }
    return unnest_columns(assigned.withColumns(position_cols), *position_cols)


def pack_documents(
    docs: DataFrame, max_tokens: int = SEQUENCE_TOKENS, vocabulary: str = VOCABULARY
) -> DataFrame:
    """Split documents with `chunk_documents` and assign each chunk a sequence and offset."""
    return pack_pieces(chunk_documents(docs, max_tokens, vocabulary), max_tokens)


def assemble_sequences(
    packed: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded length `n_tokens` and chunk `offsets`.

    A sequence is padded to `max_tokens`, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_tokens
    )
    pad = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded = rpad(ids, (padded_length * _ID_BYTES).cast("int"), pad).alias("ids")
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded, "n_tokens", offsets)
