"""Graph analysis of fraud and payments across cards, users and merchants."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tillflow.functions.flags import is_fraud
from tillflow.functions.money import cents
from tillflow.functions.text import non_empty
from tillflow.operators.graphs import (
    LEFT,
    RIGHT,
    BipartiteGraph,
    connected_components,
    personalized_pagerank,
    right_communities,
    right_core_numbers,
)
from tillflow.operators.payments import has_card
from tillflow.operators.projection import with_pushdown_barrier
from tillflow.operators.similarity import find_similar_sets
from tillflow.operators.skew import salted_join
from tillflow.schemas import CARD_KEY_COLUMNS
from tillflow.scratch import ScratchTable, materialize
from tillflow.sources.tables import read_table


def _read_fraud_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct card-merchant pairs that have a fraudulent transaction."""
    raw_df = read_table(spark, data_dir, "card_transactions")
    fraud_df = raw_df.where(has_card() & non_empty("merchant_name") & is_fraud())
    return fraud_df.select(*CARD_KEY_COLUMNS, "merchant_name").distinct()


def _read_user_merchant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "card_transactions")
    return raw_df.where(non_empty("user_id") & non_empty("merchant_name"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each card-merchant fraud edge with its ring (connected component).

    Each card is replaced by edges from its merchant with the smallest name to its other merchants,
    so components are computed on merchants alone. A ring's ID is its smallest merchant name.
    """
    edges = materialize(_read_fraud_edges(spark, data_dir))
    anchor = F.min("merchant_name").alias("anchor")
    cards = edges.groupBy(*CARD_KEY_COLUMNS).agg(anchor, count("*").alias("n"))
    edges = materialize(salted_join(edges, cards, CARD_KEY_COLUMNS, "n").drop("n"))
    components = connected_components(edges.select("merchant_name", "anchor"))
    merchants = materialize(
        edges.groupBy("merchant_name")
        .agg(
            count("*").alias("links"),
            count_if(col("merchant_name") == col("anchor")).alias("anchored_cards"),
        )
        .join(
            components.withColumnRenamed("node", "merchant_name"),
            "merchant_name",
            "left",
        )
        .withColumn("ring_id", coalesce("root", "merchant_name"))
    )
    rings = merchants.groupBy("ring_id").agg(
        F.sum("anchored_cards").alias("ring_cards"), count("*").alias("ring_merchants")
    )
    ring_members = materialize(
        salted_join(merchants, rings, ["ring_id"], "ring_merchants")
    )
    return salted_join(edges, ring_members, ["merchant_name"], "links").select(
        *CARD_KEY_COLUMNS, "merchant_name", "ring_id", "ring_cards", "ring_merchants"
    )


def fraud_ring_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's exact k-core number in the card-merchant fraud graph."""
    card_key = concat_ws(":", length("user_id"), *CARD_KEY_COLUMNS)
    edges = _read_fraud_edges(spark, data_dir).select(card_key, "merchant_name", lit(1))
    with BipartiteGraph(edges.toDF(LEFT, RIGHT, "weight")) as graph:
        core_numbers = right_core_numbers(graph)
    return core_numbers.select(
        col("node").alias("merchant_name"),
        col("degree").alias("fraud_cards"),
        col("core").cast("int").alias("core_no"),
        col("core_links").alias("core_cards"),
    )


def fraud_risk_propagation(
    spark: SparkSession, data_dir: str, damping: float = 0.85, steps: int = 10
) -> DataFrame:
    """Score each user's and merchant's exposure to merchants with known fraud. Scores sum to 1."""
    pairs = _read_user_merchant_payments(spark, data_dir).groupBy(
        "user_id", "merchant_name"
    )
    counts = pairs.agg(count("*"), count_if(is_fraud())).toDF(
        LEFT, RIGHT, "weight", "frauds"
    )
    edge_table = ScratchTable(counts, frauds=F.sum("frauds"))
    with edge_table as edges, BipartiteGraph(edges) as graph:
        fraud_share = F.sum("frauds") / lit(edge_table.measures["frauds"])
        priors = (
            edges.where(col("frauds") > 0)
            .groupBy(RIGHT)
            .agg(fraud_share)
            .toDF("node", "mass")
        )
        scores = personalized_pagerank(graph, priors, damping, steps)
    node_type = when(col("side") == LEFT, "user").otherwise("merchant")
    return scores.select(
        node_type.alias("node_type"), col("node").alias("node_id"), "score"
    )


def _aggregate_merchant_stats(payments: DataFrame) -> DataFrame:
    """Aggregate payment, fraud and purchase counts and purchase cents per merchant `node`."""
    purchase_cents = when(col("cents") > 0, col("cents"))
    return (
        with_pushdown_barrier(payments, cents=cents("amount"))
        .groupBy(col("merchant_name").alias("node"))
        .agg(
            count("*").alias("payments"),
            count_if(is_fraud()).alias("frauds"),
            count(purchase_cents).alias("purchases"),
            F.sum(purchase_cents).alias("spent"),
        )
    )


def merchant_communities(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Cluster merchants by shared customers and compare fraud rate and ticket size with peers.

    A community's ID is its merchant with the most customers. `inside_share` is the share of a
    merchant's customers in its own community; it is low for merchants with a broad customer base.
    The search stops when an iteration improves modularity by less than `tolerance`.
    """
    payments = _read_user_merchant_payments(spark, data_dir)
    edges = payments.select("user_id", "merchant_name", lit(1)).distinct()
    with BipartiteGraph(edges.toDF(LEFT, RIGHT, "weight")) as graph:
        labels = right_communities(graph, tolerance)
    merchants = materialize(labels.join(_aggregate_merchant_stats(payments), "node"))
    community_stats = merchants.groupBy("label").agg(
        max_by("node", struct("degree", "node")).alias("community_id"),
        count("*").alias("community_merchants"),
        (F.sum("frauds") / F.sum("payments")).alias("peer_fraud_rate"),
        try_divide(F.sum("spent"), F.sum("purchases")).alias("peer_mean_cents"),
    )
    return salted_join(
        merchants, community_stats, ["label"], "community_merchants"
    ).select(
        col("node").alias("merchant_name"),
        "community_id",
        "community_merchants",
        col("degree").alias("customers"),
        (col("inside") / col("degree")).alias("inside_share"),
        (col("frauds") / col("payments")).alias("fraud_rate"),
        "peer_fraud_rate",
        try_divide("spent", "purchases").alias("mean_cents"),
        "peer_mean_cents",
    )


def approx_linked_users(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(1, 2),
    min_merchants: int = 10,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Find pairs of users with similar merchant sets, an indicator of linked accounts.

    Reported values are exact. A pair right at the threshold is missed with probability `miss_rate`.
    """
    edges = (
        _read_user_merchant_payments(spark, data_dir)
        .select("user_id", "merchant_name")
        .distinct()
    )
    pairs = find_similar_sets(
        edges.toDF("owner", "item"), threshold, min_merchants, miss_rate
    )
    return pairs.toDF("user_a", "user_b", "shared_merchants", "similarity")
