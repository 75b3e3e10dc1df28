"""Vectorised helpers for processing Arrow batches in Spark tasks.

Ragged lists are stored as flat values plus offsets: list i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working memory is tens of times the size of the text in a batch.
TEXT_BYTES_AT_ONCE = 2**19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning zero for empty lists."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices of total size up to `limit`; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    limit: int = TEXT_BYTES_AT_ONCE,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `limit` bytes of `column`; an oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slices_by_size(byte_lengths(batch[column]), limit):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace into flat words and per-text offsets. Nulls yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(as_lists(words.cast(pa.string()), offsets), " ")


def spaced_bytes(words: pa.Array) -> bytes:
    """Join all words with single spaces and return the UTF-8 bytes."""
    return join_words(words, np.array([0, len(words)])).cast(pa.binary())[0].as_py()


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric list into a binary value, which Spark transfers far faster than arrays."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def from_blobs(blobs: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy numeric view of non-null binary or string values, plus offsets."""
    large_blobs = blobs.cast(pa.large_binary())
    _, offset_buffer, data = large_blobs.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_blobs.offset : large_blobs.offset + len(large_blobs) + 1
    ]
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // dtype.itemsize,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` elements by combining hashes of shorter windows."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step]) + hashes[step:] * np.uint64(3)
        window_size += step
    return hashes
