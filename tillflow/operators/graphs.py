"""Iterative algorithms on bipartite graphs, such as card-merchant or user-merchant graphs.

Each iteration is a join and an aggregation. Edges of high-degree nodes (hubs) are salted, and each
result is written to the shared checkpoint directory, so losing an executor recomputes at most part
of one iteration.
"""

from __future__ import annotations

import itertools
import math
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tillflow.operators.skew import (
    replicate_for_salts,
    may_be_hot,
    salted_join,
    with_salt,
)
from tillflow.scratch import ScratchTable, cached, materialize
from tillflow.session import override_setting

LEFT, RIGHT = "left", "right"
_OTHER_SIDE = {LEFT: RIGHT, RIGHT: LEFT}
_NODE_COLUMNS = ("node", "degree")
_STEPS_PER_COLLAPSE = 6

# Broadcast joins collect and rebroadcast on every iteration, so they only benefit small graphs.
LARGE_GRAPH_LINKS = 20_000
LINKS_PER_PARTITION = 1_000_000


class BipartiteGraph:
    """A bipartite graph of distinct (left, right, weight) edges. Each side has its own ID space.

    Nodes get numeric IDs, ordered by their original IDs, to avoid shuffling long strings.
    Use it as a context manager. For large graphs this caches the edges partitioned by each endpoint
    and disables automatic broadcast joins, so each iteration shuffles node state but not edges.
    """

    def __init__(self, links: DataFrame) -> None:
        edge_table = ScratchTable(links.select(LEFT, RIGHT, "weight"), links=count("*"))
        self.links = edge_table.measures["links"]
        with edge_table as edges:
            endpoints = edges.unpivot("weight", [LEFT, RIGHT], "side", "name")
            agg_exprs = count("*").alias("degree"), F.sum("weight").alias("strength")
            sorted_nodes = (
                endpoints.groupBy("side", "name")
                .agg(*agg_exprs)
                .orderBy("side", "name")
            )
            degree = col("degree")
            max_degrees = {
                s: F.max(when(col("side") == s, degree)) for s in (LEFT, RIGHT)
            }
            indexed_nodes = sorted_nodes.withColumn(
                "node", monotonically_increasing_id()
            )
            nodes = ScratchTable(indexed_nodes, **max_degrees)
            self._nodes = nodes.rows
            self.has_hubs = {
                side: may_be_hot(max_degree or 0)
                for side, max_degree in nodes.measures.items()
            }
            for side in (LEFT, RIGHT):
                lookup = self._nodes.where(col("side") == side).select(
                    "name", *_NODE_COLUMNS
                )
                lookup = lookup.toDF(side, "number", f"{side}_degree")
                edges = salted_join(edges, lookup, [side], f"{side}_degree")
                edges = edges.withColumn(side, col("number")).drop("number")
            edges = materialize(edges)
        self._edges_from = {
            side: with_salt(edges, f"{side}_degree") for side in (LEFT, RIGHT)
        }
        self._held = ExitStack()

    def __enter__(self) -> BipartiteGraph:
        if self.links > LARGE_GRAPH_LINKS:
            spark = self._nodes.sparkSession
            enter_context = self._held.enter_context
            enter_context(
                override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")
            )
            parallelism = spark.sparkContext.defaultParallelism
            min_partitions = min(parallelism, math.ceil(self.links / LARGE_GRAPH_LINKS))
            num_partitions = max(
                min_partitions, math.ceil(self.links / LINKS_PER_PARTITION)
            )
            for side, edges in self._edges_from.items():
                partitioned = edges.repartition(num_partitions, side, "salt")
                self._edges_from[side] = enter_context(
                    cached(partitioned.sortWithinPartitions(side, "salt"))
                )
        return self

    def __exit__(self, *_: object) -> None:
        self._held.close()

    def nodes(self, side: str) -> DataFrame:
        """Return `node`, `degree` and `strength` (total edge weight) for the nodes on one side."""
        return self._nodes.where(col("side") == side).select(*_NODE_COLUMNS, "strength")

    def names(self) -> DataFrame:
        """Return the mapping from numeric `node` ID to `side` and original ID (`name`)."""
        return self._nodes.select("node", "side", "name")

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the numeric IDs in `node` with the original IDs."""
        joined = df.join(self.names().drop("side"), "node")
        return joined.withColumn("node", col("name")).select(*df.columns)

    def send(self, state: DataFrame, src_side: str) -> DataFrame:
        """Send each row of `state` as a message to its node's neighbours.

        `state` must have `node` and `degree`. In the result these describe the destination node,
        and `weight` is the edge weight.
        """
        dst_side = _OTHER_SIDE[src_side]
        payload_cols = [name for name in state.columns if name not in _NODE_COLUMNS]
        senders = replicate_for_salts(state, "degree").withColumnRenamed(
            "node", src_side
        )
        messages = self._edges_from[src_side].join(senders, [src_side, "salt"])
        dst_cols = col(dst_side).alias("node"), col(f"{dst_side}_degree").alias(
            "degree"
        )
        return messages.select(*dst_cols, "weight", *payload_cols)


def _h_index(messages: DataFrame) -> DataFrame:
    """Compute each node's h-index: the largest h with at least h received `core` values >= h.

    The window runs over distinct values only, about sqrt(n) of them for a graph with n edges.
    """
    counts = messages.groupBy(
        *_NODE_COLUMNS, least("core", "degree").alias("core")
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("core"))
    )
    candidates = counts.select(
        *_NODE_COLUMNS, least("core", cumulative_count).alias("core")
    )
    return candidates.groupBy(*_NODE_COLUMNS).agg(F.max("core").alias("core"))


def _collapse_chains(
    graph: BipartiteGraph, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Decrement in one pass the right-node core estimates that h-index would lower one at a time.

    A node with estimate k is critical if at most k of its neighbours have an estimate >= k, and
    unsupported if fewer than k do. A critical node drops when any such neighbour drops below k, so
    an unsupported node's decrement cascades to all connected critical nodes with the same estimate.
    """
    senders = left.select(
        *_NODE_COLUMNS, col("node").alias("sender"), col("core").alias("left_core")
    )
    messages = salted_join(
        graph.send(senders, LEFT).drop("degree"), right, ["node"], "degree"
    )
    ids = {
        side: struct(lit(side).alias("side"), col(column).alias("node"))
        for side, column in ((LEFT, "sender"), (RIGHT, "node"))
    }
    with ScratchTable(
        messages.withColumns(ids).select(LEFT, RIGHT, "left_core", "core")
    ) as edges:
        endpoints = edges.select(LEFT, "left_core", "core")
        endpoints = endpoints.union(edges.select(RIGHT, "core", "left_core"))
        support = (
            endpoints.toDF("id", "core", "other")
            .where("other >= core")
            .groupBy("id", "core")
        )
        critical_nodes = materialize(support.count().where("count <= core"))
        chain_edges = edges.where("left_core = core").select(LEFT, RIGHT)
        for side in (LEFT, RIGHT):
            chain_edges = chain_edges.join(
                critical_nodes.select(col("id").alias(side)), side, "left_semi"
            )
        roots = connected_components(chain_edges).toDF("id", "root")
    chains = critical_nodes.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    affected_nodes = chains.join(
        chains.where("count < core").select("root"), "root", "left_semi"
    )
    decrements = affected_nodes.where(col("id.side") == RIGHT).select(
        "id.node", lit(1).alias("drop")
    )
    updated_core = (col("core") - zeroifnull("drop")).alias("core")
    return right.join(decrements, "node", "left").select(*_NODE_COLUMNS, updated_core)


def right_core_numbers(graph: BipartiteGraph) -> DataFrame:
    """Return each right node's `degree`, exact `core` number and `core_links` (edges in that core).

    Starting from the degrees, iterating the h-index of neighbouring values converges to the core
    numbers (Lü, Zhou, Zhang and Stanley, 2016). Iteration stops when their sum no longer changes.
    An iteration peels only one node off each end of a chain, so chains are collapsed periodically.
    """
    degrees = graph.nodes(RIGHT).select(*_NODE_COLUMNS, col("degree").alias("core"))
    right = ScratchTable(degrees, total=F.sum("core"))
    for iteration in itertools.count(1):
        prev_measures = right.measures
        should_collapse = iteration % _STEPS_PER_COLLAPSE == 0
        with right as prev_right:
            left = _h_index(graph.send(prev_right, RIGHT))
            if should_collapse:
                updated_right = _collapse_chains(graph, left, prev_right)
            else:
                updated_right = _h_index(graph.send(left, LEFT))
            right = ScratchTable(updated_right, total=F.sum("core"))
        if right.measures == prev_measures and not should_collapse:
            break

    left = _h_index(graph.send(right.rows, RIGHT)).withColumnRenamed(
        "core", "left_core"
    )
    cores = (
        right.rows.join(
            graph.send(left, LEFT).groupBy("node", "left_core").count(), "node"
        )
        .where(col("left_core") >= col("core"))
        .groupBy(*_NODE_COLUMNS, "core")
        .agg(F.sum("count").alias("core_links"))
    )
    return materialize(graph.named(cores))


def _build_edge_table(
    pairs: DataFrame, one: Column, other: Column, moved: Column
) -> ScratchTable:
    """Materialize distinct (high, low) edges without self-loops, counting those flagged `moved`."""
    high = greatest(one, other).alias("high")
    low = least(one, other).alias("low")
    edges = (
        pairs.where(one != other).groupBy(high, low).agg(bool_or(moved).alias("moved"))
    )
    return ScratchTable(edges, moved=count_if("moved"))


def _hook_and_jump(edges: DataFrame) -> ScratchTable:
    """Replace each edge endpoint with its parent: the smallest of the node and its neighbours.

    An edge from a node to its parent keeps the node and links to the grandparent (pointer jumping).
    """
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    with ScratchTable(
        endpoints.groupBy("node").agg(F.min("low"), count("*"))
    ) as parents:
        for endpoint in ("high", "low"):
            lookup = parents.toDF(endpoint, f"{endpoint}_parent", f"{endpoint}_degree")
            edges = salted_join(edges, lookup, [endpoint], f"{endpoint}_degree")
        is_parent_edge = col("low") == col("high_parent")
        new_high = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        moved = ~is_parent_edge | (col("low") != col("low_parent"))
        return _build_edge_table(edges, new_high, col("low_parent"), moved)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in a two-column edge list.

    The root is the smallest node in its component. Each iteration halves path lengths, and the
    edge list never grows (based on Liu and Tarjan, 2019).
    """
    src, dst = (col(name) for name in pairs.columns)
    edges = _build_edge_table(pairs, src, dst, moved=lit(True))
    while edges.measures["moved"]:
        with edges as prev_edges:
            edges = _hook_and_jump(prev_edges.drop("moved"))
    return edges.rows.select(col("high").alias("node"), col("low").alias("root"))


def personalized_pagerank(
    graph: BipartiteGraph, priors: DataFrame, damping: float, num_iterations: int
) -> DataFrame:
    """Return (side, node, score) after `num_iterations` of PageRank with restarts at right nodes.

    `priors` must have `node` and `mass`. The score is a weighted sum of the mass distributions
    after 0, 1, 2, ... hops. All mass is on one side at a time, so each hop joins the edges once.
    """
    side, terms = RIGHT, []
    node_ids = graph.names().where(col("side") == side)
    priors = (
        priors.withColumnRenamed("node", "name")
        .join(node_ids, "name")
        .select("node", "mass")
    )
    incoming_mass = graph.nodes(side).join(priors, "node", "left").fillna({"mass": 0.0})
    for hop in range(num_iterations + 1):
        mass = materialize(incoming_mass)
        factor = damping**hop * (1 if hop == num_iterations else 1 - damping)
        terms.append(mass.select(lit(side), "node", col("mass") * factor))
        shares = mass.select(
            *_NODE_COLUMNS, (col("mass") / col("strength")).alias("share")
        )
        messages_by_node = graph.send(shares, side).groupBy(*_NODE_COLUMNS)
        incoming_mass = messages_by_node.agg(
            F.sum("weight").alias("strength"),
            F.sum(col("share") * col("weight")).alias("mass"),
        )
        side = _OTHER_SIDE[side]
    scores = reduce(DataFrame.union, terms).toDF("side", "node", "score")
    return graph.named(
        scores.groupBy("side", "node").agg(F.sum("score").alias("score"))
    )


def _select_best_labels(votes: DataFrame, links: int) -> DataFrame:
    counts = votes.groupBy(*_NODE_COLUMNS, "label", "volume").count()
    gain = col("count") - col("degree") / links * col("volume")
    best = F.max(struct(gain.alias("gain"), "label", col("count").alias("inside")))
    return (
        counts.groupBy(*_NODE_COLUMNS)
        .agg(best.alias("best"))
        .select(*_NODE_COLUMNS, "best.*")
    )


def _propagate_labels(
    graph: BipartiteGraph, labelled: DataFrame, side: str, links: int
) -> DataFrame:
    """Assign each node on the opposite side the neighbour label with the highest modularity gain.

    A single shuffle co-locates each node's votes. Only hubs are aggregated across multiple tasks.
    """
    agg_exprs = F.sum("degree").alias("volume"), count("*").alias("members")
    labelled = labelled.select(*_NODE_COLUMNS, "label")
    senders = salted_join(
        labelled, labelled.groupBy("label").agg(*agg_exprs), ["label"], "members"
    )
    votes = graph.send(senders, side)
    is_hub = may_be_hot(col("degree"))
    best_labels = _select_best_labels(votes.where(~is_hub).repartition("node"), links)
    if graph.has_hubs[_OTHER_SIDE[side]]:
        best_labels = best_labels.union(_select_best_labels(votes.where(is_hub), links))
    return best_labels


def right_communities(graph: BipartiteGraph, tolerance: float) -> DataFrame:
    """Return each right node's community `label`, `degree` and `inside` (intra-community edges).

    Label propagation alternates between the two sides. No update decreases bipartite modularity
    (Barber, 2007), and iteration stops when a full round improves it by less than `tolerance`.
    """
    num_edges = max(graph.links, 1)
    right = ScratchTable(graph.nodes(RIGHT).withColumn("label", col("node")))
    modularity = float("-inf")
    while True:
        with right as prev_right, ScratchTable(
            _propagate_labels(graph, prev_right, RIGHT, num_edges)
        ) as left:
            right = ScratchTable(
                _propagate_labels(graph, left, LEFT, num_edges), gain=F.sum("gain")
            )
        prev_modularity = modularity
        modularity = (right.measures["gain"] or 0.0) / num_edges
        if modularity - prev_modularity < tolerance:
            return graph.named(right.rows.drop("gain"))
