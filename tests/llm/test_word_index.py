import random
import timeit

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm import subwords
from tillflow.llm.word_index import WordIndex

# Synthetic words that differ only in length or trailing bytes.
SHARED_PREFIX_WORDS = sorted(
    {
        "a" * n + suffix
        for n in range(60)
        for suffix in ("", "\x00", "\x0f", "\x10", "b", "é")
    }
)


def build_index(words: list[str]) -> WordIndex:
    index = WordIndex(len(words))
    index.add(pa.array(words[:7], pa.string()))
    index.add(pa.array(words, pa.string())[7:])
    return index


@pytest.mark.parametrize("n_known", [0, 1, 40_000])
def test_find_matches_only_indexed_words(n_known):
    words = SHARED_PREFIX_WORDS + [f"w{i}" for i in range(70_000)]
    random.Random(1).shuffle(words)
    positions = build_index(words[:n_known]).find(
        pa.array(["skipped", *words, *words])[1:]
    )
    assert positions.tolist() == 2 * [*range(n_known), *[-1] * (len(words) - n_known)]


def test_evicting_words_frees_capacity():
    words = random.Random(1).sample(SHARED_PREFIX_WORDS, 300)
    index = build_index(words[:200])
    with pytest.raises(ValueError, match="room"):
        index.add(pa.array(words[200:201]))
    index.keep_first(100)
    index.add(pa.array(words[200:]))
    assert index.find(pa.array(words)).tolist() == [
        *range(100),
        *[-1] * 100,
        *range(100, 200),
    ]
    assert index.find(pa.array([], pa.string())).tolist() == []


def encode_code_points(words: list[str]) -> subwords.Encoded:
    ids = np.frombuffer("".join(words).encode("utf-32-le"), subwords.ID_TYPE)
    return ids, np.cumsum([0, *map(len, words)])


def test_cache_returns_correct_ids_after_eviction_and_resize(monkeypatch):
    monkeypatch.setattr(subwords, "CACHED_WORDS", 40)
    monkeypatch.setattr(subwords, "_RESERVED_IDS", 4)
    cache = subwords.IndexedWordCache(encode_code_points, subwords.ID_TYPE)
    rng = random.Random(1)
    for size in [0, 1, 5, 100, 0, 20] * 5:
        words = rng.choices(SHARED_PREFIX_WORDS[::5], k=size)
        ids, offsets = cache.encode(pa.array(words, pa.string()), np.arange(size + 1))
        assert [ids.tolist(), offsets.tolist()] == [
            part.tolist() for part in encode_code_points(words)
        ]


def test_encoding_time_does_not_grow_with_cache_size():
    def time_encode(n_cached: int) -> float:
        cache = subwords.IndexedWordCache(encode_code_points, subwords.ID_TYPE)
        words = pa.array(np.arange(n_cached)).cast(pa.string())
        cache.encode(words, np.array([0, n_cached]))
        return min(
            timeit.repeat(lambda: cache.encode(words[:3], np.array([0, 3])), number=5)
        )

    assert time_encode(1_000_000) < 5 * time_encode(100)
