import itertools
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import collect_rows
from tests.llm import corpus
from tillflow.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = corpus.split_words(corpus.ascii_lower(text))
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(
    fingerprints, max_distance: int = 4
) -> dict[int, frozenset]:
    pairs = itertools.combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return connected_components(fingerprints, edges)


def reference_simhash_groups(documents) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    groups = group_by_hamming_distance([value for _, value in fingerprints])
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    ):
        min_doc_ids[groups[value]] = doc_id
    return Counter(
        (doc_id, value, min_doc_ids.get(groups[value]))
        for doc_id, value in fingerprints
    )


def make_near_duplicates() -> list[corpus.Document]:
    words = corpus.generate_text(1, 600).split()
    variants = [
        (n, " ".join([*words[: 9 * n], "changed", *words[9 * n + 1 :]]))
        for n in range(60)
    ]
    return variants + [
        (100 + n, corpus.generate_text(2, 40).upper()) for n in range(150)
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = reference_simhash_groups(
        corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = Counter(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )
    assert (
        Counter(collect_rows(queries.simhash_groups(spark, sample_dir))) == expected_hex
    )


def test_edge_cases_and_large_duplicate_groups_match_brute_force(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(simhash, "TILE_SIDE", 4)
    documents = make_near_duplicates() + corpus.edge_case_documents()
    rows = collect_rows(
        simhash.find_near_duplicate_groups(corpus.make_documents_df(spark, documents))
    )
    assert Counter(
        (i, value % 2**64, group_id) for i, value, group_id in rows
    ) == reference_simhash_groups(documents)


@pytest.mark.parametrize("count, max_distance", [(2, 4), (3, 4), (3, 1), (3, 7)])
def test_edges_connect_only_fingerprints_within_max_distance(
    spark, monkeypatch, count, max_distance
):
    monkeypatch.setattr(simhash, "TILE_SIDE", 3)
    rng, fingerprints = random.Random(count), set()
    for cluster in range(250):
        centre = rng.getrandbits(64)
        distances = [
            0,
            *rng.choices([max_distance, max_distance + 1], k=3 if cluster else 120),
        ]
        fingerprints |= {
            centre ^ sum(1 << b for b in rng.sample(range(64), d)) for d in distances
        }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    segments = simhash.build_segments(count, max_distance)
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, segments, max_distance
    ).collect()
    assert connected_components(signed, edges) == group_by_hamming_distance(
        signed, max_distance
    )


def test_spanning_forest_reduces_clique_to_star():
    clique = np.array(list(itertools.combinations(range(5, 50), 2))).T
    assert simhash.spanning_forest(clique).T.tolist() == [
        [node, 5] for node in range(6, 50)
    ]


def test_deduplication_shuffles_text_once(spark, sample_dir, as_if_huge):
    deduped_df = simhash.drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text_a, text_b, text_c = (corpus.generate_text(seed, 80) for seed in range(3))
    documents = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
    ]
    documents += [(8, ""), (7, None)]
    deduped_df = simhash.drop_near_duplicates(
        corpus.make_documents_df(spark, documents)
    )
    expected = [(3, text_a), (3, text_b), (None, text_c), (7, None)]
    assert Counter(collect_rows(deduped_df.select("doc_id", "text"))) == Counter(
        expected
    )
    corpus.assert_extra_columns_preserved(deduped_df)
