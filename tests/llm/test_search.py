import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql, collect_rows
from tillflow.crosscheck import crosscheck_sql
from tillflow.llm import queries, search


def reference_top_k(embeddings, k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector in embeddings
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    rows = []
    for query_id, query in (row for row in vectors if row[0] % 50 == 0):
        dot_products = (
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        )
        limit = search.SCORE_LIMIT
        top_k = sorted(
            (-max(min(score, limit), -limit), i) for score, i in dot_products
        )[:k]
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(rows)


def run_search(spark, embeddings, k: int, **options) -> list[tuple]:
    df = spark.createDataFrame(embeddings, "vec_id long, embedding array<float>")
    vectors = search.quantize(df.withColumns({"vector": lit(1), "score": lit("other")}))
    return sorted(
        collect_rows(
            search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k, **options)
        )
    )


def test_nearest_vectors_match_reference_sql(spark, sample_dir):
    result = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result, sample_dir, crosscheck_sql("nearest_vectors"))


def test_ties_and_edge_case_vectors_match_brute_force_across_blocks(spark):
    rng = random.Random(1)
    vectors = (
        [rng.uniform(-1, 1) for _ in range(6)] if i % 3 else [0.9] * 6
        for i in range(300)
    )
    embeddings = [*enumerate(vectors), (300, None), (350, [1.0, None])]
    embeddings += [(400, [math.nan]), (401, [-math.inf]), (None, [9.0])]
    embeddings += [
        (450, []),
        (500, [0.0] * 6),
        (-50, [-0.001, 2.0]),
        (551, [3.0] * 9),
    ] * 2
    assert run_search(spark, embeddings, 5, block_rows=7) == reference_top_k(
        embeddings, 5
    )


@pytest.mark.parametrize(
    "embeddings",
    [
        [(0, [1.0])],
        [(0, [1.0, -1.0]), (1, [-2.0, 0.5]), (2, [0.25, 0.0])],
        [
            (0, [2.0**21, 0.004]),
            (1, [2.0**21, 0.004]),
            (2, [2.0**21, 0.008]),
            (3, [2.0**40, 0.0]),
        ],
    ],
    ids=["no candidate", "fewer than k", "beyond doubles"],
)
def test_boundary_cases_match_brute_force(spark, embeddings):
    assert run_search(spark, embeddings, 5) == reference_top_k(embeddings, 5)
