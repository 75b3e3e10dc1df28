"""A unigram baseline with add-one (Laplace) smoothing for evaluating language models.

Frequent words are looked up map-side in a size-limited broadcast. Only the remaining rare words
are joined to the counts, so the join has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    when,
)

from tillflow.llm import arrays
from tillflow.llm.frames import map_batches, store, nest_columns, unnest_columns
from tillflow.llm.word_index import WordIndex

# Maximum number of words to broadcast, and maximum bytes per word.
FREQUENT_WORDS, _FREQUENT_WORD_BYTES = 400_000, 64
_TIERS_PER_DOUBLING = 8
# Bytes of words that a task buffers before emitting partial counts.
_COUNT_BUDGET_BYTES = 48 * 2**20
# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""


def _counted(words: list[pa.Array]) -> pa.RecordBatch:
    counts = pa.chunked_array(words, pa.string()).value_counts()
    return pa.record_batch(counts.flatten(), ["word", "n"])


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return (word, n) counts of ASCII-lowercased words. The empty word marks end of text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Array] = []
        for batch in arrays.split_batches(batches):
            words, _ = arrays.split_words(pc.ascii_lower(batch["text"]))
            buffer += [words, pa.repeat(_END_TOKEN, len(batch))]
            if sum(chunk.nbytes for chunk in buffer) > _COUNT_BUDGET_BYTES:
                yield _counted(buffer)
                buffer = []
        yield _counted(buffer)

    partial_counts = map_batches(
        docs.select("text"), count_partition, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _select_frequent_words(counts: DataFrame) -> pa.Table:
    """Return the most frequent short words, taking the cutoff from a histogram to avoid a sort."""
    short_words = counts.where(octet_length("word") <= _FREQUENT_WORD_BYTES)
    tier = floor(log2("n") * _TIERS_PER_DOUBLING)
    remaining_capacity = FREQUENT_WORDS
    cutoff_tier = -1
    for level, n_words in sorted(
        short_words.groupBy(tier).count().collect(), reverse=True
    ):
        remaining_capacity -= n_words
        if remaining_capacity < 0:
            cutoff_tier = level
            break
    return short_words.where(tier > cutoff_tier).toArrow()


def _score_frequent_words(text: Column, counts: DataFrame) -> Column:
    """Return `n_words`, the sum of log10(count + 1) over frequent words, and the `rare` words."""
    frequent_words = _select_frequent_words(counts).sort_by([("n", "descending")])
    word_index = WordIndex(len(frequent_words))
    word_index.add(frequent_words["word"].combine_chunks())
    log_counts = np.log10(np.append(frequent_words["n"].to_numpy(), 0) + 1)
    lookup_bc = counts.sparkSession.sparkContext.broadcast((word_index, log_counts))

    def score_batch(texts: pa.Array) -> pa.Array:
        index, word_log_counts = lookup_bc.value
        words, offsets = arrays.split_words(pc.ascii_lower(texts))
        word_ids = index.find(words)
        log_sum = arrays.segment_sums(word_log_counts.take(word_ids), offsets)
        rare_indices = np.flatnonzero(word_ids < 0)
        rare_words = arrays.as_lists(
            words.take(rare_indices), np.searchsorted(rare_indices, offsets)
        )
        fields = {"n_words": np.diff(offsets), "log_sum": log_sum, "rare": rare_words}
        return pa.record_batch(fields).to_struct_array()

    return arrow_udf(score_batch, "n_words long, log_sum double, rare array<string>")(
        text
    )


def unigram_scores(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `train_tokens` and `base_score` (log10 probability).

    A token seen c times in N training tokens with vocabulary size V has probability
    (c + 1) / (N + V + 1). A null or blank text contains only the end token. Duplicate rows are
    counted and scored individually. If `train_docs` is empty, every score is 0. Existing columns
    with the same names are overwritten.
    """
    n_ends = F.sum(when(col("word") == _END_TOKEN, col("n")))
    counts = store(
        count_tokens(train_docs), total=F.sum("n"), kinds=count("*"), ends=n_ends
    )
    total, vocab_size, n_ends = (
        counts.measures[name] or 0 for name in ("total", "kinds", "ends")
    )

    partial_scores = docs.withColumn(
        "text", _score_frequent_words(col("text"), counts.rows)
    )
    indexed = nest_columns(
        partial_scores, number=monotonically_increasing_id(), rare=col("text.rare")
    )
    stats = col("row.text")
    # Keep the rare words out of `row`, which is shuffled again to join with their sums.
    pruned_row = col("row").withField("text.rare", size("rare"))
    rows = store(indexed.withColumn("row", pruned_row)).rows
    rare_scores = (
        rows.select("number", explode("rare").alias("word"))
        .join(counts.rows, "word")
        .groupBy("number")
        .agg(
            count("*").alias("rare_known"), F.sum(log10(col("n") + 1)).alias("rare_sum")
        )
    )
    n_tokens = stats["n_words"] + 1
    log_sum = stats["log_sum"] + col("rare_sum") + math.log10(n_ends + 1)
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": stats["n_words"]
        - stats["rare"]
        + col("rare_known")
        + min(n_ends, 1),
        "train_tokens": lit(total).cast("long"),
        "base_score": log_sum - n_tokens * math.log10(total + vocab_size + 1),
    }
    scored = (
        rows.join(rare_scores, "number", "left").fillna(0).withColumns(output_columns)
    )
    return unnest_columns(scored, *output_columns).drop("text")
