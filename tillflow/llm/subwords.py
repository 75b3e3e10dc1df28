"""Subword tokenization inside Spark tasks.

A few frequent words make up most of a corpus, so each worker caches token ids by word.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillflow.llm import arrays
from tillflow.llm.word_index import WordIndex

ID_TYPE = np.dtype("<u4")
# About 45 MB per Python worker. Words over the byte limit are not worth caching.
CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_BYTES = 48
# Preallocated capacity of the token id buffer. It only uses physical memory as it is filled.
_RESERVED_IDS = 2**25
# Each call scans the whole word cache, so use large batches to minimize calls.
TEXT_BYTES_PER_CALL = 5 * 2**20
_WORDS_PER_CALL = 256
_SEPARATOR = "\x00"
_PROBE_TEXT = " A word, it's\tTwo.\n\n12 ...x.y ́é\x0bend.\r\n"

Encoded = tuple[np.ndarray, np.ndarray]


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, resolving relative paths against `TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the vocabulary file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(read_vocabulary(path))


def _flatten_ids(id_lists: list[list[int]]) -> Encoded:
    flat_ids = np.fromiter(itertools.chain.from_iterable(id_lists), ID_TYPE)
    return flat_ids, arrays.lengths_to_offsets([len(ids) for ids in id_lists])


class WordCache:
    """Encodes texts word by word, calling `encode_words` only for cache misses."""

    def __init__(self, encode_words: Callable[[list[str]], Encoded]) -> None:
        self._encode_words = encode_words
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _remember(self, entries: pa.Table) -> None:
        if len(self._known) > CACHED_WORDS:
            # Frequent words tend to appear early, so evict the newest entries.
            self._known = self._known[: CACHED_WORDS * 3 // 4]
        cacheable = entries.filter(
            arrays.byte_lengths(entries["word"]) <= _MAX_CACHED_WORD_BYTES
        )
        self._known = pa.concat_tables([self._known, cacheable])

    def _blobs(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value. The words must be distinct."""
        word_indices = pc.index_in(self._known["word"], words)
        hits = self._known["ids"].filter(word_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[word_indices.drop_null().to_numpy()] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        new_words = words.take(misses)
        encoded = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        entries = pa.table({"word": new_words, "ids": arrays.to_blobs(*encoded)})
        self._remember(entries)
        return pa.concat_arrays([*hits.chunks, entries["ids"].combine_chunks()]).take(
            take_indices
        )

    def encode(self, words: pa.DictionaryArray, offsets: np.ndarray) -> Encoded:
        """Encode words with per-text `offsets`, returning token ids and their per-text offsets."""
        ids_by_word = self._blobs(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        ids, id_offsets = arrays.from_blobs(ids_by_word, ID_TYPE)
        return ids, id_offsets[offsets]


def _append_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at `start` and return the buffer, reallocating it if it is too small."""
    if start + len(values) > len(buffer):
        existing = buffer[:start]
        buffer = np.empty(2 * start + len(values), buffer.dtype)
        buffer[:start] = existing
    buffer[start : start + len(values)] = values
    return buffer


class IndexedWordCache:
    """A `WordCache` variant that uses more memory for an index to avoid a full scan per call.

    This is useful when `encode_words` is fast and cache lookups dominate the runtime.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Encoded], id_type: np.dtype
    ) -> None:
        self._encode_words = encode_words
        self._known = WordIndex(CACHED_WORDS)
        self._ids = np.empty(_RESERVED_IDS, id_type)
        self._offsets = np.zeros(CACHED_WORDS * 5 // 4 + 1, np.int32)

    def _known_and(self, new_words: pa.Array) -> pa.Array:
        """Return the token ids of each cached word, then each new word, as binary values."""
        ids, offsets = self._encode_words(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        n_cached = len(self._known)
        id_bytes = self._ids.itemsize
        n_ids = int(self._offsets[n_cached]) // id_bytes
        self._ids = _append_to_buffer(self._ids, n_ids, ids)
        self._offsets = _append_to_buffer(
            self._offsets, n_cached, (n_ids + offsets) * id_bytes
        )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._ids)]
        return pa.Array.from_buffers(pa.binary(), n_cached + len(new_words), buffers)

    def _remember(self, words: pa.Array) -> None:
        """Cache new words up to capacity. Their ids must follow the cached ids in the buffer."""
        self._known.add(words[: CACHED_WORDS - len(self._known)])
        if len(self._known) == CACHED_WORDS:
            # Frequent words tend to appear early, so evict the newest entries.
            self._known.keep_first(CACHED_WORDS * 3 // 4)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> Encoded:
        """Encode words with per-text `offsets`, returning token ids and their per-text offsets."""
        indices = self._known.find(words)
        misses = np.flatnonzero(indices < 0)
        distinct = words.take(misses).dictionary_encode()
        is_oversized = arrays.byte_lengths(distinct.dictionary) > _MAX_CACHED_WORD_BYTES
        sort_order = np.argsort(is_oversized, kind="stable")
        new_words = distinct.dictionary.take(sort_order)
        indices[misses] = (
            len(self._known) + np.argsort(sort_order)[distinct.indices.to_numpy()]
        )

        ids, id_offsets = arrays.from_blobs(
            self._known_and(new_words).take(indices), self._ids.dtype
        )
        self._remember(new_words[: len(new_words) - is_oversized.sum()])
        return ids, id_offsets[offsets]


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase ASCII letter and `,` or `.` to reduce word cardinality."""
    data, offsets = arrays.from_blobs(texts, np.dtype(np.uint8))
    is_lower = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    insert_at = (
        np.flatnonzero(is_lower & ((data[1:] == ord(",")) | (data[1:] == ord(".")))) + 1
    )
    new_offsets = offsets + np.searchsorted(insert_at, offsets)
    spaced = arrays.to_blobs(np.insert(data, insert_at, ord(" ")), new_offsets)
    return spaced.view(pa.string())


class JsonTokenizer:
    """A `tokenizers` wrapper that returns the library's token ids without adding special tokens.

    Words are cached if the tokenizer ignores whitespace. Otherwise, texts are encoded whole.
    """

    def __init__(self, vocabulary: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        probe_words, _ = arrays.split_words(
            _detach_punctuation(pa.array([_PROBE_TEXT]))
        )
        by_word = self._encode_each(probe_words.to_pylist())
        by_text = self._encode_each([_PROBE_TEXT])
        self._separator = self._encode_each([_SEPARATOR])[0]
        self._by_word = len(self._separator) == 1 and np.array_equal(
            by_word[0], by_text[0]
        )

    def _encode_each(self, texts: list[str]) -> Encoded:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return _flatten_ids([encode([text])[0].ids for text in texts])

    def _encode_words(self, words: list[str]) -> Encoded:
        """Encode words in batches, falling back to one at a time if any contains the separator."""
        delimited = [f"{word} {_SEPARATOR} " for word in words]
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._encode_each(
            ["".join(delimited[i : i + _WORDS_PER_CALL]) for i in starts]
        )
        sep_idx = np.flatnonzero(ids == self._separator[0])
        if len(sep_idx) != len(words):
            return self._encode_each(words)
        return np.delete(ids, sep_idx), np.concatenate(
            [[0], sep_idx - np.arange(len(sep_idx))]
        )

    def encode(self, texts: pa.Array) -> Encoded:
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words, offsets = arrays.split_words(_detach_punctuation(texts))
        return self._cache.encode(words.dictionary_encode(), offsets)


class ByteRankTokenizer(IndexedWordCache):
    """Byte-level BPE from a `.tiktoken` rank file, applied to each word with a leading space.

    Distinct word sequences always produce distinct id sequences. `end_id` is the highest token id
    in the file plus one.
    """

    def __init__(self, vocabulary: bytes) -> None:
        lines = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_id = max(ranks.values()) + 1
        super().__init__(self._encode_spaced, np.min_scalar_type(self.end_id))
        self._opens_word = np.zeros(self.end_id, bool)
        self._opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True
        # BPE merging is quadratic in piece length, so split very long words into chunks.
        self._encoding = tiktoken.Encoding(
            "words", pat_str=r" ?[^ ]{1,64}", mergeable_ranks=ranks, special_tokens={}
        )

    def _encode_spaced(self, words: list[str]) -> Encoded:
        ids = np.array(self._encoding.encode_ordinary(" ".join(["", *words])), ID_TYPE)
        return ids, np.append(np.flatnonzero(self._opens_word[ids]), len(ids))


@functools.lru_cache(maxsize=1)
def load(kind: type, vocabulary: bytes) -> JsonTokenizer | ByteRankTokenizer:
    """Return the per-process tokenizer, reusing its word cache across tasks."""
    return kind(vocabulary)
