"""Test graph algorithms against brute-force results and graphs with known structure."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.builders import make_transaction, write_tables
from tests.compare import collect_rows, run_sql
from tillflow.crosscheck import crosscheck_sql
from tillflow.operators import graphs
from tillflow.operators.graphs import connected_components
from tillflow.operators.similarity import find_candidate_pairs, find_similar_sets
from tillflow.reports import networks


def reference_k_cores(edges: set[tuple]) -> dict[str, tuple[int, int, int]]:
    """Map each merchant to (degree, core number, in-core degree), given (card, merchant) edges."""
    degrees, cores, k = Counter(merchant for _, merchant in edges), {}, 1
    while edges:
        card_degrees, merchant_degrees = (
            Counter(endpoints) for endpoints in zip(*edges)
        )
        remaining_edges = {
            (c, m)
            for c, m in edges
            if card_degrees[c] >= k and merchant_degrees[m] >= k
        }
        if remaining_edges == edges:
            cores |= {
                merchant: (degrees[merchant], k, n)
                for merchant, n in merchant_degrees.items()
            }
            k += 1
        edges = remaining_edges
    return cores


def assert_cores_match_reference(spark, data_dir: str) -> None:
    rings = collect_rows(run_sql(data_dir, crosscheck_sql("fraud_rings")))
    actual = {
        row[0]: row[1:] for row in networks.fraud_ring_cores(spark, data_dir).collect()
    }
    assert actual == reference_k_cores({(row[:2], row[2]) for row in rings})


def test_connected_components_on_long_path_star_and_self_loop(spark, as_if_huge):
    path = Random(4).sample(range(200), 200)
    star = [(900, leaf) for leaf in range(500, 700)]
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), *star, *star, (999, 999)], "a int, b int"
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 700), 900], 500
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_send_on_large_graph_avoids_broadcast_and_preserves_session_config(
    spark, capsys
):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    edges_df = spark.range(30_000).selectExpr(
        "id div 3 AS left", "id % 1000 AS right", "1 AS weight"
    )
    with graphs.BipartiteGraph(edges_df) as graph:
        messages_df = graph.send(graph.nodes(graphs.RIGHT), graphs.RIGHT)
        messages_df.explain()
        assert messages_df.count() == 30_000
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "InMemoryTableScan" in plan
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_label_propagation_uses_numeric_ids_and_shuffles_once(spark, capsys):
    rows = [(f"user {n % 5}", f"shop {n % 3}", 1) for n in range(15)]
    edges_df = spark.createDataFrame(rows, "left string, right string, weight int")
    with graphs.BipartiteGraph(edges_df) as graph:
        merchants_df = graph.nodes(graphs.RIGHT)
        labelled_df = merchants_df.withColumn("label", merchants_df["node"])
        propagated_df = graphs._propagate_labels(
            graph, labelled_df, graphs.RIGHT, graph.links
        )
        propagated_df.explain()
        labels = graph.named(propagated_df.selectExpr("label AS node")).collect()
    assert labels == [("shop 2",)] * 5
    assert "string" not in dict(propagated_df.dtypes).values()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(node") == 1


def test_dissimilar_users_are_rarely_candidate_pairs_with_few_merchants(spark):
    rng = Random(8)
    edges = [
        (user, merchant, 11)
        for user in range(2000)
        for merchant in [-1, *rng.sample(range(500), 10)]
    ]
    edges_df = spark.createDataFrame(edges, "owner int, item int, size int")
    assert find_candidate_pairs(edges_df, Fraction(1, 2), miss_rate=0.01).count() < 500


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(1, 2), 10), (Fraction(3, 4), 1)]
)
def test_similar_sets_match_brute_force_jaccard(spark, as_if_huge, threshold, min_size):
    rng, sets = Random(5), {}
    for owner in range(120):
        pool = range(owner % 6 * 15, owner % 6 * 15 + 22)
        sets[owner] = {-1, *rng.sample(pool, rng.randrange(20))}
    sets |= {200: set(range(300)), 201: set(range(150)), 202: set(range(20, 310))}
    edges = [(owner, item) for owner, items in sets.items() for item in items]
    actual_df = find_similar_sets(
        spark.createDataFrame(edges, "owner int, item int"), threshold, min_size
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if min(len(x), len(y)) >= min_size and len(x & y) >= threshold * len(x | y)
    ]
    assert expected and sorted(map(tuple, actual_df.collect())) == expected


def test_community_detection_separates_towns_connected_by_a_hub(
    spark, tmp_path, as_if_huge
):
    rng = Random(6)
    visits = [(None, "a0"), ("a0", "")]
    for town in "abc":
        for user in range(30):
            local_merchants = [
                f"{town}{merchant}" for merchant in rng.sample(range(8), 6)
            ]
            visits += [
                (f"{town}{user}", merchant)
                for merchant in [*local_merchants, local_merchants[0], "hub"]
            ]
    rows = [
        make_transaction(
            user_id=user,
            merchant_name=merchant,
            is_fraud="Yes" if merchant == "a1" else "No",
        )
        for user, merchant in visits
    ]
    result_df = networks.merchant_communities(
        spark, write_tables(tmp_path, card_transactions=rows)
    )
    merchants = {row.merchant_name: row for row in result_df.collect()}
    hub = merchants.pop("hub")
    town_communities = {(name[0], row.community_id) for name, row in merchants.items()}
    assert (
        len(merchants) == 24
        and len(town_communities)
        == len({community for _, community in town_communities})
        == 3
    )
    assert hub.inside_share == pytest.approx(1 / 3)
    assert all(row.inside_share == 1 for row in merchants.values())
    assert merchants["a1"].fraud_rate == 1 > merchants["a1"].peer_fraud_rate > 0
