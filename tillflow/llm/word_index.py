"""A hash index for repeated batch lookups against a large vocabulary within a task.

Arrow's `index_in` rehashes the whole vocabulary on every call. This hash table is built once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm import arrays

# Words shorter than this are stored inline as keys: bytes, zero padding, then a length byte.
_KEY_BYTES = 16
_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_WORDS_PER_CHUNK = 2**15
_BYTE_DTYPE = np.dtype(np.uint8)


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key as two uint64 values, and a mask of words too long to fit in a key."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    byte_windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    keys = byte_windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= _MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys, lengths == _KEY_BYTES


class WordIndex:
    """Maps up to `capacity` distinct words to IDs in insertion order. Lookups are exact."""

    def __init__(self, capacity: int) -> None:
        self._size = 0
        self._bits = (capacity * 3 // 2 + 1).bit_length()
        self._slots = np.full(2**self._bits, -1, np.int32)
        self._keys = np.zeros((capacity + 1, 2), np.uint64)
        self._long = pa.schema(
            {"word": pa.string(), "number": pa.int64()}
        ).empty_table()

    def __len__(self) -> int:
        return self._size

    def _hold_others(self, word_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mismatches = (self._keys.take(word_ids, axis=0) != keys).view(np.uint16).ravel()
        return np.flatnonzero((mismatches > 0) & (word_ids >= 0))

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's matching or first empty slot, and the word ID in it (-1 if empty)."""
        hashes = keys[:, 0] * _MULTIPLIERS[0] + keys[:, 1] * _MULTIPLIERS[1]
        slots = (hashes >> (64 - self._bits)).view(np.int64)
        word_ids = self._slots.take(slots)
        pending = self._hold_others(word_ids, keys)
        step = 1
        while len(pending):
            slots[pending] = next_slots = (slots.take(pending) + step) & (
                len(self._slots) - 1
            )
            word_ids[pending] = probed_ids = self._slots.take(next_slots)
            pending = pending.take(
                self._hold_others(probed_ids, keys.take(pending, axis=0))
            )
            step += 1
        return slots, word_ids

    def _place(self, word_ids: np.ndarray) -> None:
        """Insert word IDs into slots, earlier words first because they tend to be more frequent."""
        for start in range(0, len(word_ids), _WORDS_PER_CHUNK):
            pending = word_ids[start : start + _WORDS_PER_CHUNK]
            while len(pending):
                slots, _ = self._probe(self._keys.take(pending, axis=0))
                self._slots[slots] = pending
                pending = pending[self._slots.take(slots) != pending]

    def add(self, words: pa.Array) -> None:
        """Add words, which must be distinct, not yet indexed, and fit the remaining capacity."""
        if self._size + len(words) >= len(self._keys):
            raise ValueError(f"the index has room for only {len(self._keys) - 1} words")
        word_ids = self._size + np.arange(len(words))
        keys, is_long = _keys(*arrays.from_blobs(words, _BYTE_DTYPE))
        self._keys[self._size : self._size + len(words)] = keys
        self._size += len(words)
        self._place(word_ids[~is_long])
        if is_long.any():
            entries = pa.table(
                [words.filter(is_long), word_ids[is_long]], schema=self._long.schema
            )
            self._long = pa.concat_tables([self._long, entries])

    def keep_first(self, size: int) -> None:
        """Truncate the index to the first `size` words added."""
        self._size = min(self._size, size)
        self._long = self._long[
            : np.searchsorted(self._long["number"].to_numpy(), size)
        ]
        retained_ids = np.sort(self._slots[(self._slots >= 0) & (self._slots < size)])
        self._slots.fill(-1)
        self._place(retained_ids)

    def _find_long(self, words: pa.Array) -> np.ndarray:
        encoded = words.cast(pa.string()).dictionary_encode()
        indices = pc.index_in(self._long["word"], encoded.dictionary)
        word_ids = np.full(len(encoded.dictionary), -1)
        matched_ids = self._long["number"].filter(indices.is_valid())
        word_ids[indices.drop_null().to_numpy()] = matched_ids.to_numpy()
        return word_ids.take(encoded.indices.to_numpy())

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's ID, or -1 if absent. Words too long for a key fall back to Arrow."""
        word_ids = np.empty(len(words), np.int32)
        is_long = np.empty(len(words), bool)
        data, offsets = arrays.from_blobs(words, _BYTE_DTYPE)
        for start in range(0, len(words), _WORDS_PER_CHUNK):
            chunk = slice(start, start + _WORDS_PER_CHUNK)
            keys, is_long[chunk] = _keys(data, offsets[start : chunk.stop + 1])
            _, word_ids[chunk] = self._probe(keys)
        if is_long.any():
            word_ids[is_long] = self._find_long(words.filter(is_long))
        return word_ids
