import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm import corpus
from tillflow.llm import packing, queries, subwords


def expected_pieces(documents, max_tokens: int) -> Counter:
    tokenizer = Tokenizer.from_buffer(subwords.read_vocabulary(packing.VOCABULARY))
    pieces = Counter()
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            piece = ids[start : start + max_tokens]
            pieces[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    return pieces


def sequence_sizes(rows, max_tokens: int) -> list[int]:
    """Return sequence sizes, asserting no gaps or overlaps and consecutive sequence ids from 0."""
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert list(sizes) == list(range(len(sizes))) and max(sizes.values()) <= max_tokens
    return list(sizes.values())


def test_sample_is_packed_losslessly_with_little_padding(spark, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    documents = corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    assert Counter(row[:5] for row in rows) == expected_pieces(documents, 2_048)
    assert np.mean(sequence_sizes(rows, 2_048)) > 0.99 * 2_048


def test_edge_case_documents_round_trip_through_sequences(spark):
    documents = corpus.edge_case_documents() + [
        (n, "many equal lengths") for n in range(300)
    ]
    packed = packing.pack_documents(
        corpus.make_documents_df(spark, documents), max_tokens=100
    )
    rows = packed.collect()
    sizes = sequence_sizes(rows, 100)
    assembled = packing.assemble_sequences(packed, max_tokens=100, pad_id=7)
    sequences = {row.sequence_id: row for row in assembled.collect()}
    pieces = Counter()
    for row in rows:
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
            : row.length
        ]
        pieces[row.doc_id, row.start, row.length, zlib.crc32(ids), row.doc_tokens] += 1
    assert pieces == expected_pieces(documents, 100)
    assert [
        sequences[sequence_id].n_tokens for sequence_id in range(len(sizes))
    ] == sizes


def test_power_of_two_length_sequence_is_not_padded(spark):
    rows = [(n, 0, n, np.full(n, 9, "<u4").tobytes()) for n in (3, 4)]
    packed = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = packing.assemble_sequences(packed, max_tokens=6, pad_id=7).orderBy(
        "sequence_id"
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences.collect()]
    assert ids == [[9, 9, 9, 7, 7, 7], [9, 9, 9, 9]]


def test_preserves_columns_of_duplicate_pieces_and_rejects_oversized_pieces(spark):
    pieces = corpus.make_documents_df(spark, [(1, None)] * 50).withColumn(
        "length", lit(3)
    )
    packed = packing.pack_pieces(pieces, max_tokens=10)
    assert sequence_sizes(packed.collect(), 10) == [9] * 16 + [6]
    corpus.assert_extra_columns_preserved(packed, replaced=("length",))
    with pytest.raises(ValueError, match="50 pieces"):
        packing.pack_pieces(pieces, max_tokens=2)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_histogram_packing_matches_per_piece_packing(histogram):
    pack_sizes: list[int] = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_sizes and pack_sizes[0] + length <= 30
        heapq.heappush(pack_sizes, length + (heapq.heappop(pack_sizes) if fits else 0))
    patterns = packing.shortest_pack_first(histogram, 30)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: n_per_pack * pattern.count for length, n_per_pack in pattern.parts}
        )
    assert packed_counts == histogram
    assert sorted(p.used for p in patterns for _ in range(p.count)) == sorted(
        pack_sizes
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, vocabulary):
    monkeypatch.setattr(subwords, "CACHED_WORDS", 40)
    content = subwords.read_vocabulary(vocabulary)
    rng = random.Random(1)
    cached_tokenizer = subwords.JsonTokenizer(content)
    reference_tokenizer = Tokenizer.from_buffer(content)
    parts = [
        *"abZ.,' \n\x0b\x1c\x85\u00a0\u0301\u030cJİΣ9%😀",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    for batch in range(30):
        choices = parts + ["\x00"] * (batch % 2)
        texts = ["".join(rng.choices(choices, k=rng.randrange(25))) for _ in range(20)]
        ids, bounds = cached_tokenizer.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected
