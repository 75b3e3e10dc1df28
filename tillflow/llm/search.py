"""Exact top-k search by inner product, with distributed histogram selection.

Queries are broadcast in blocks of bounded size, so the candidates are never shuffled. Each pass
scores all pairs and builds a histogram per query. The bin containing the k-th score is subdivided
in the next pass until its width is 1. A final pass keeps candidates scoring at least that value.
Scores are never stored because recomputing them is cheaper than reading them back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    row_number,
    sqrt,
    transform,
)

from tillflow.llm import arrays
from tillflow.llm.frames import map_batches, store
from tillflow.operators.ordering import with_row_number
from tillflow.scratch import create_scratch_folder

BINS = 512
SCORE_LIMIT = 2**62 - 1
_SCORE_SENTINEL = -SCORE_LIMIT - 1
_MAX_EXACT_DOUBLE_INT = 2**53
_SCORES_PER_CHUNK = 2**20
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and the `embedding` quantized to an integer `vector` of floor(scale * x).

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.where(is_finite & col("vec_id").isNotNull())
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def _to_matrix(vectors: pa.Array, min_width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max())), np.int64)
    matrix[arrays.parent_indices(lengths), arrays.ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


@dataclass
class _QueryBlock:
    ids: np.ndarray
    vectors: np.ndarray
    # Per-query bound on the magnitude of scores and their partial sums (Cauchy-Schwarz).
    reach: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, max_candidate_norm: float) -> _QueryBlock:
        vectors = _to_matrix(queries["vector"].combine_chunks(), 0)
        bound = (
            np.linalg.norm(vectors.astype(float), axis=1) * max_candidate_norm * 1.001
            + 1
        )
        clipped_bound = np.minimum(
            np.minimum(bound, SCORE_LIMIT).astype(np.int64), SCORE_LIMIT
        )
        return cls(queries["vec_id"].to_numpy(), vectors, clipped_bound)

    def scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of candidate ids with their query-by-candidate score matrices."""
        dim = self.vectors.shape[1]
        chunk_size = max(1, _SCORES_PER_CHUNK // len(self.ids))
        exact_dtype = float if self.reach.max() < _MAX_EXACT_DOUBLE_INT else object
        queries = self.vectors.astype(exact_dtype)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                ids = chunk["vec_id"].to_numpy()
                products = (
                    queries
                    @ _to_matrix(chunk["vector"], dim)[:, :dim].astype(exact_dtype).T
                )
                scores = np.clip(products, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
                scores[self.ids[:, None] == ids] = _SCORE_SENTINEL
                yield ids, scores


def _find_kth_bins(
    candidates: DataFrame, block: Broadcast, low: np.ndarray, width: np.ndarray, k: int
) -> np.ndarray:
    """Return the index of the bin containing each query's k-th score, with bins starting at `low`.

    A query with fewer than k scores gets the bin of its lowest score.
    """

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(low), BINS + 1), np.int64)
        for _, scores in block.value.scores(batches):
            query_idx, candidate_idx = np.nonzero(scores >= low[:, None])
            bins = np.minimum(
                (scores[query_idx, candidate_idx] - low[query_idx]) // width[query_idx],
                BINS,
            )
            np.add.at(counts.reshape(-1), query_idx * (BINS + 1) + bins, 1)
        # A bin with k scores above it in this task alone cannot contain the global k-th score.
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (n_above < k))
        yield pa.record_batch(
            {"query": query_idx, "bin": bins, "n": counts[query_idx, bins]}
        )

    partial_histograms = map_batches(
        candidates, build_histogram, "query long, bin long, n long"
    )
    histogram = partial_histograms.groupBy("query", "bin").agg(F.sum("n").alias("n"))
    n_above = F.sum("n").over(Window.partitionBy("query").orderBy(desc("bin"))) - col(
        "n"
    )
    top_bins = histogram.withColumn("above", n_above).where(col("above") < k)
    min_bins = top_bins.groupBy("query").agg(F.min("bin").alias("bin")).toArrow()
    kth_bins = np.zeros(len(low), np.int64)
    kth_bins[min_bins["query"].to_numpy()] = min_bins["bin"].to_numpy()
    return kth_bins


def _find_kth_scores(candidates: DataFrame, block: Broadcast, k: int) -> np.ndarray:
    low = -block.value.reach
    width = 2 * block.value.reach + 1
    while width.max() > 1:
        width = -(-width // BINS)
        low = low + width * _find_kth_bins(candidates, block, low, width, k)
    return low


def _rank_top_candidates(
    candidates: DataFrame, block: Broadcast, kth_scores: np.ndarray, k: int
) -> DataFrame:
    """Rank the candidates that score at least the k-th score.

    Each task emits at most k rows per query, regardless of ties.
    """

    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top = np.empty((3, 0), np.int64)
        for ids, scores in block.value.scores(batches):
            query_idx, candidate_idx = np.nonzero(scores >= kth_scores[:, None])
            top = np.hstack(
                [
                    top,
                    [query_idx, -scores[query_idx, candidate_idx], ids[candidate_idx]],
                ]
            )
            top = top[:, np.lexsort(top[::-1])]
            top = top[:, arrays.ranges(0, np.bincount(top[0])) < k]
        query_idx, neg_scores, ids = np.ascontiguousarray(top)
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": block.value.ids[query_idx],
                "vec_id": ids,
                "score": -neg_scores,
            }
        )

    local_top_df = map_batches(
        candidates,
        select_local_top_k,
        "query long, query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return local_top_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8_192
) -> DataFrame:
    """Return up to k top-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs use the output format of `quantize`; other columns are ignored. Candidates with the
    query's own id are excluded, and ties are broken by the smaller id. Neither input is
    deduplicated. Shorter vectors are zero-padded, and scores saturate at `SCORE_LIMIT`. The result
    is empty if either input is empty. `block_rows` limits how many queries are broadcast at a time.
    """
    spark = candidates.sparkSession
    squared_norm = aggregate("vector", lit(0.0), lambda total, x: total + F.pow(x, 2))
    stored_candidates = store(
        candidates.select("vec_id", "vector"), longest=F.max(sqrt(squared_norm))
    )
    numbered_queries = with_row_number(
        queries.select("vec_id", "vector"), [col("vec_id")], "number"
    )
    stored_queries = store(numbered_queries, n=count("*"))
    output_path = create_scratch_folder(spark)
    for start in range(0, stored_queries.measures["n"], block_rows):
        rows = stored_queries.rows.where(
            col("number").between(start + 1, start + block_rows)
        ).toArrow()
        block = spark.sparkContext.broadcast(
            _QueryBlock.of(rows, stored_candidates.measures["longest"] or 0)
        )
        kth_scores = _find_kth_scores(stored_candidates.rows, block, k)
        _rank_top_candidates(stored_candidates.rows, block, kth_scores, k).write.mode(
            "append"
        ).parquet(output_path)
        block.destroy()
    stored_candidates.discard()
    stored_queries.discard()
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)
