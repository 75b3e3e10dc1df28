"""Hierarchical softmax (Morin and Bengio, 2005) over the token ids within each class.

The ids of a class are the leaves of a Huffman tree. Each internal node has a learned vector, whose
dot product with the network's hidden state is added to the node's prior log odds.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillflow.llm import arrays
from tillflow.llm.optimizer import (
    expand_row_factors,
    row_sums,
    sigmoid,
    scatter_add_rows,
    unique_row_indices,
)


@dataclass(frozen=True)
class IdTree:
    """Root-to-leaf paths flattened into `turns`: 2 * internal node index, +1 for a right branch.

    `odds` holds the prior log odds of branching left. It starts with one entry for each of the
    `n_within` nodes that split ids within a symbol, followed by entries for the other `n_between`
    nodes, conditioned on each previous symbol.
    """

    turns: np.ndarray
    starts: np.ndarray
    depths: np.ndarray
    odds: np.ndarray
    n_within: int
    n_between: int


def build_tree(
    frequency: np.ndarray,
    id_symbol: np.ndarray,
    symbol_class: np.ndarray,
    bigram_probs: np.ndarray,
) -> IdTree:
    """Build Huffman trees per symbol, then per class. `bigram_probs` is (previous, next symbol)."""
    n_ids = len(frequency)
    counts = frequency.tolist()
    children = []

    def merge_nodes(nodes: np.ndarray) -> int:
        heap = sorted((counts[node], node) for node in nodes.tolist())
        while len(heap) > 1:
            (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
            children.append((left, right))
            counts.append(counts[left] + counts[right])
            heapq.heappush(heap, (counts[-1], len(counts) - 1))
        return heap[0][1]

    roots = np.array(
        [
            merge_nodes(np.flatnonzero(id_symbol == symbol))
            for symbol in range(len(bigram_probs))
        ]
    )
    within_logits = np.log(
        [counts[left] / counts[right] for left, right in children], dtype=np.float32
    )
    n_within = len(children)
    for class_id in np.unique(symbol_class):
        merge_nodes(roots[symbol_class == class_id])
    subtree_probs = dict(zip(roots.tolist(), bigram_probs.T))
    between_logits = np.empty((len(bigram_probs), len(children) - n_within), np.float32)
    for i, (left, right) in enumerate(children[n_within:]):
        between_logits[:, i] = np.log(subtree_probs[left] / subtree_probs[right])
        subtree_probs[n_ids + n_within + i] = subtree_probs.pop(
            left
        ) + subtree_probs.pop(right)

    # The last entry is a sentinel, so paths that have reached their class root stay at -1.
    parent_edge = np.full(len(counts) + 1, -1, np.int32)
    parent_edge[np.array(children, int).ravel()] = np.arange(2 * len(children))
    levels = [parent_edge[:n_ids]]
    while levels[-1].max() >= 0:
        levels.append(
            parent_edge[np.where(levels[-1] >= 0, n_ids + levels[-1] // 2, -1)]
        )
    paths = np.stack(levels, axis=1)
    depths = (paths >= 0).sum(axis=1, dtype=np.min_scalar_type(len(levels)))
    return IdTree(
        turns=paths[paths >= 0],
        starts=arrays.lengths_to_offsets(depths)[:-1],
        depths=depths,
        odds=np.append(within_logits, between_logits),
        n_within=n_within,
        n_between=len(children) - n_within,
    )


class TreeTraversal:
    """Forward pass from class roots to `ids`, given each id's hidden state and previous symbol.

    An id of -1 is padding, and `states` has shape (feature, id). Edges are processed level by level
    with the deepest ids first, so each level's ids are a prefix of the previous level's and per-id
    sums reduce to adding slices.
    """

    def __init__(
        self,
        tree: IdTree,
        vectors: np.ndarray,
        states: np.ndarray,
        previous: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        depths = tree.depths.take(ids) * (ids >= 0)
        self._order = np.argsort(~depths, kind="stable")
        self._level_sizes = sizes = (len(ids) - np.bincount(depths).cumsum()).tolist()
        self._owners = np.concatenate([self._order[:size] for size in sizes])
        edge_indices = tree.starts.take(ids).take(self._owners)
        edge_indices += np.arange(len(sizes)).repeat(sizes)
        edges = tree.turns.take(edge_indices)
        self._forks = (edges >> 1).astype(np.intp)
        self._signs = (1 - 2 * (edges & 1)).astype(np.float32)

        prior_indices = (previous * tree.n_between).take(self._owners)
        prior_indices *= edges >= 2 * tree.n_within
        prior_indices += self._forks
        prior_logits = tree.odds.take(prior_indices)
        del edge_indices, edges, prior_indices

        self._vectors = vectors
        self._states = np.ascontiguousarray(states.T)
        self._margins = self._products()
        self._margins += prior_logits
        self._margins *= self._signs

    def _levels(self, edge_values: np.ndarray) -> Iterator[np.ndarray]:
        for size, end in zip(
            self._level_sizes, itertools.accumulate(self._level_sizes)
        ):
            yield edge_values[end - size : end]

    def _products(self) -> np.ndarray:
        """Return the dot product of each path node's vector with its id's hidden state."""
        terms = self._vectors.take(self._forks, axis=0)
        states = self._states.take(self._order, axis=0)
        for level in self._levels(terms):
            level *= states[: len(level)]
        return row_sums(terms)

    def _by_id(self, edge_values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self._order), *edge_values.shape[1:]), edge_values.dtype)
        for level in self._levels(edge_values):
            active_sums = sums[: len(level)]
            active_sums += level
        ranks = np.empty_like(self._order)
        ranks[self._order] = np.arange(len(ranks))
        return sums.take(ranks, axis=0)

    def log_probabilities(self) -> np.ndarray:
        """Return the log10 probability of each id given its class."""
        edge_log_probs = np.minimum(self._margins, 0) - np.log(
            1 + np.exp(-abs(self._margins))
        )
        return np.bincount(self._owners, edge_log_probs, len(self._order)) / np.log(10)

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (state gradients, visited nodes, node vector gradients) for the cross-entropy."""
        d_logits = expand_row_factors(
            -self._signs * sigmoid(-self._margins), self._vectors
        )
        terms = self._vectors.take(self._forks, axis=0)
        terms *= d_logits
        d_states = self._by_id(terms)
        del terms
        d_vectors = np.multiply(
            d_logits, self._states.take(self._owners, axis=0), out=d_logits
        )
        nodes, inverse = unique_row_indices(self._forks, len(self._vectors))
        return (
            np.ascontiguousarray(d_states.T),
            nodes,
            scatter_add_rows(d_vectors, inverse, len(nodes)),
        )
