"""Exact substring deduplication across documents by prefix doubling.

Short word windows are compared first. Those that occur in at least two documents are doubled in
length at each level, until they reach the full window or no candidates remain. Each level reads
only the documents that still have candidates.

The first level uses winnowing to avoid starting at every word. Each full window selects a seed
(minimizer): the lowest-hash short window that has room to keep doubling inside it. Identical
windows select identical seeds, so no duplicate is missed, and adjacent windows usually share a
seed (Schleimer, Wilkerson and Aiken, 2003).

Consecutive windows that share a seed form a span. Duplicates are resolved a span at a time, so the
last level compares individual windows only where different spans have the same seed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    size,
    when,
)
from xxhash import xxh3_64_intdigest

from tillflow.llm import arrays
from tillflow.llm.frames import (
    batch_udf,
    map_batches,
    store,
    nest_columns,
    unnest_columns,
)
from tillflow.operators.skew import salted_join
from tillflow.scratch import ScratchTable

WINDOW_WORDS = 50
SEED_WORDS = 8
# `variant` distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "variant"]
# A seed hash collision only adds work. An exact-match collision would remove text by mistake, so
# this composite key has 128 bits.
_EXACT_MATCH_KEY = ["exact_low", "exact_high"]


def level_lengths(seed_words: int, window_words: int) -> list[int]:
    """Return the window length for each level, doubling up to a cap of `window_words`."""
    if window_words < 2:
        raise ValueError("a window needs two words at least")
    lengths = [min(seed_words, window_words - 1)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))
    return lengths


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]


def _flatten_positions(positions: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flatten per-document word positions into batch-level word indices."""
    lengths = pc.list_value_length(positions).fill_null(0).to_numpy()
    return positions.flatten().to_numpy() + np.repeat(offsets[:-1], lengths)


class _DocumentBatch:
    """A batch of documents as a flat array of word hashes, with candidate seed `positions`."""

    def __init__(self, rows: pa.RecordBatch, lengths: list[int]) -> None:
        self._rows, self._lengths = rows, lengths
        words, self._bounds = arrays.split_words(rows["text"])
        self._hashes = _hash_words(words)

    def _named_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and seed start indices for each full window with a candidate seed."""
        n_windows = np.maximum(np.diff(self._bounds) - self._lengths[-1] + 1, 0)
        starts = arrays.ranges(self._bounds[:-1], n_windows)
        n_choices = self._lengths[-1] - self._lengths[-2] + 1
        hashes = arrays.window_hashes(self._hashes, self._lengths[0])
        rolling_min = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < n_choices:
            step = min(width, n_choices - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        seeds = (rolling_min[starts] & np.uint64(2**32 - 1)).astype(np.int64)
        if "positions" not in self._rows.column_names:
            return starts, seeds
        is_candidate = np.isin(
            seeds,
            _flatten_positions(self._rows["positions"], self._bounds),
            kind="table",
        )
        return starts[is_candidate], seeds[is_candidate]

    def _exact_hashes(self) -> dict[str, np.ndarray]:
        halves = self._hashes, arrays.mix64(~self._hashes)
        return {
            name: arrays.window_hashes(h, self._lengths[-1])
            for name, h in zip(_EXACT_MATCH_KEY, halves)
        }

    def _table(
        self, keys: dict[str, np.ndarray], **places: np.ndarray
    ) -> pa.RecordBatch:
        doc_idx = np.searchsorted(self._bounds, places["position"], "right") - 1
        return pa.record_batch(
            {name: self._rows[name].take(doc_idx) for name in _DOCUMENT_KEY}
            | {name: values.view(np.int64) for name, values in keys.items()}
            | {
                name: (idx - self._bounds[doc_idx]).astype(np.int32)
                for name, idx in places.items()
            }
        )

    def seeds(self, length: int) -> pa.RecordBatch:
        """Return each seed's `position` and the `hash` of the `length` words starting there."""
        window_seeds = self._named_seeds()[1]
        seeds = window_seeds[np.diff(window_seeds, prepend=-1) != 0]
        hashes = arrays.window_hashes(self._hashes, length)[seeds]
        return self._table({"hash": hashes}, position=seeds)

    def stretches(self) -> pa.RecordBatch:
        """Return one row per span, with the `hash` of its seed at the maximum seed length.

        `open` and `close` are the start positions of the span's first and last windows.
        """
        starts, window_seeds = self._named_seeds()
        is_first = np.diff(window_seeds, prepend=-1) != 0
        is_last = np.diff(window_seeds, append=-1) != 0
        seeds = window_seeds[is_first]
        first = starts[is_first]
        last = starts[is_last]
        keys = {"hash": arrays.window_hashes(self._hashes, self._lengths[-2])[seeds]}
        span = (last - first).astype(np.uint64)
        for name, hashes in self._exact_hashes().items():
            keys[name] = arrays.mix64(hashes[first] + span) + hashes[last]
        return self._table(keys, position=seeds, open=first, close=last)

    def windows(self) -> pa.RecordBatch:
        starts = self._named_seeds()[0]
        keys = {name: hashes[starts] for name, hashes in self._exact_hashes().items()}
        return self._table(keys, position=starts)


def _map_to_scratch_table(
    docs: DataFrame,
    lengths: list[int],
    transform: Callable[[_DocumentBatch], pa.RecordBatch],
    columns: str,
) -> ScratchTable:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            transform(_DocumentBatch(rows, lengths))
            for rows in arrays.split_batches(batches)
        )

    return store(
        map_batches(docs, process_batches, f"doc_id long, variant int, {columns}")
    )


def _find_shared_keys(df: DataFrame, key: list[str]) -> ScratchTable:
    """Find keys shared by multiple documents, with the lowest id (`first`) and row count (`n`)."""
    id_range = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    counts = df.groupBy(*key).agg(*id_range, count("*").alias("n"))
    return store(counts.where(col("first") < col("last")).drop("last"))


def _collect_by_document(df: DataFrame, **columns: Column) -> ScratchTable:
    """Collect distinct values per document and count documents with `positions` as `candidates`."""
    aggs = (collect_set(value).alias(name) for name, value in columns.items())
    documents = df.groupBy(*_DOCUMENT_KEY).agg(*aggs)
    return store(documents, candidates=count_if(size("positions") > 0))


def _find_duplicate_seeds(
    docs: DataFrame, length: int, lengths: list[int]
) -> ScratchTable:
    """Find the `positions` of seeds of `length` words that also occur in another document."""
    seed_table = _map_to_scratch_table(
        docs, lengths, lambda batch: batch.seeds(length), "hash long, position int"
    )
    with seed_table as seeds, _find_shared_keys(seeds, ["hash"]) as shared_keys:
        candidates = salted_join(seeds, shared_keys, ["hash"], "n")
        return _collect_by_document(candidates, positions=col("position"))


def _find_duplicate_spans(docs: DataFrame, lengths: list[int]) -> ScratchTable:
    """Find the endpoints of duplicate spans (`settled`) and the `positions` of unresolved seeds.

    A seed remains a candidate only in the first document containing its span, and only if a
    different span with the same seed first occurs in another document.
    """
    key = ["hash", *_EXACT_MATCH_KEY]
    columns = ", ".join(
        [*(f"{name} long" for name in key), "position int, open int, close int"]
    )
    with _map_to_scratch_table(
        docs, lengths, _DocumentBatch.stretches, columns
    ) as spans:
        aggs = F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        with store(spans.groupBy(*key).agg(*aggs)) as distinct_spans:
            with _find_shared_keys(distinct_spans, ["hash"]) as shared_keys:
                joined = salted_join(distinct_spans, shared_keys, ["hash"], "n", "left")
                matched = joined.where("copies > 1 OR n IS NOT NULL")
                match_table = store(
                    matched.withColumnRenamed("doc_id", "holder").drop("first")
                )
        with match_table as matches:
            is_duplicate = col("doc_id") > col("holder")
            return _collect_by_document(
                salted_join(spans, matches, key, "copies"),
                positions=when(~is_duplicate & col("n").isNotNull(), col("position")),
                settled=when(is_duplicate, array("open", "close")),
            )


def _find_duplicate_windows(docs: DataFrame, lengths: list[int]) -> ScratchTable:
    """Find the `positions` of unresolved full windows that also occur in a lower-id document."""
    columns = ", ".join(
        [*(f"{name} long" for name in _EXACT_MATCH_KEY), "position int"]
    )
    window_table = _map_to_scratch_table(docs, lengths, _DocumentBatch.windows, columns)
    with window_table as windows, _find_shared_keys(
        windows, _EXACT_MATCH_KEY
    ) as shared_keys:
        duplicates = salted_join(windows, shared_keys, _EXACT_MATCH_KEY, "n").where(
            col("doc_id") > col("first")
        )
        return _collect_by_document(duplicates, positions=col("position"))


def _survivors(docs: DataFrame, length: int, lengths: list[int]) -> ScratchTable:
    if length == lengths[-1]:
        return _find_duplicate_windows(docs, lengths)
    if length == lengths[-2]:
        return _find_duplicate_spans(docs, lengths)
    return _find_duplicate_seeds(docs, length, lengths)


def _find_removal_positions(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the `positions` of full windows that cover the text to remove from each document."""
    levels = [_survivors(docs, lengths[0], lengths)]
    text_tables = []
    for length in lengths[1:]:
        if not levels[-1].measures["candidates"]:
            break
        candidates = levels[-1].rows.where(size("positions") > 0).drop("settled")
        text_tables.append(store(docs.join(candidates, _DOCUMENT_KEY)))
        if len(text_tables) > 1:
            text_tables.pop(0).discard()
        levels.append(_survivors(text_tables[0].rows, length, lengths))
        docs = text_tables[0].rows.drop("positions")
    for table in text_tables:
        table.discard()

    matches = levels[-1].rows.select(*_DOCUMENT_KEY, "positions")
    if len(levels) < len(lengths) - 1:
        return matches
    joined = (
        levels[len(lengths) - 2]
        .rows.drop("positions")
        .join(matches, _DOCUMENT_KEY, "left")
    )
    position_arrays = array_compact(array_append("settled", col("positions")))
    return joined.select(*_DOCUMENT_KEY, flatten(position_arrays).alias("positions"))


def _remove_windows(
    texts: pa.Array, positions: pa.Array, length: int
) -> pa.StructArray:
    words, offsets = arrays.split_words(texts)
    starts = _flatten_positions(positions, offsets)
    window_ends = np.zeros(len(words), np.int64)
    window_ends[starts] = starts + length
    keep_mask = np.maximum.accumulate(window_ends) <= np.arange(len(words))
    output_offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
    text = arrays.join_words(words.filter(keep_mask), output_offsets)
    columns = text, np.diff(offsets), np.diff(offsets - output_offsets)
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove every word inside a window that also occurs in a document with a lower `doc_id`.

    `text` becomes the remaining words joined by single spaces, and `n_words` and `n_removed` are
    added or replaced. Words are compared exactly, and windows are matched against the original
    input; `seed_words` only affects performance. Null and blank texts become empty strings. Rows
    that share an id are not deduplicated against each other, even if identical, and rows with a
    null id are excluded from matching.
    """
    key_columns = {"doc_id": col("doc_id").cast("long"), "variant": F.hash("text")}
    rows = nest_columns(docs, **key_columns, text=col("text"))
    docs_with_id = rows.where(col("doc_id").isNotNull()).drop("row")
    removals = _find_removal_positions(
        docs_with_id, level_lengths(seed_words, window_words)
    )
    remove_windows = partial(_remove_windows, length=window_words)
    schema = "text string, n_words long, n_removed long"
    result = batch_udf(docs.sparkSession, remove_windows, schema)("text", "positions")
    deduplicated = rows.join(removals, _DOCUMENT_KEY, "left").select(
        "row", result.alias("result")
    )
    return unnest_columns(
        deduplicated.select("row", "result.*"), "text", "n_words", "n_removed"
    )
