"""Text scoring with a causal self-attention model over subword ids.

The network has one embedding per token id and predicts the next id over the full vocabulary with
a hierarchical softmax: first the class, then each branch on the tree path to the id. Bigram counts
only set the priors for these predictions before training.

Every training token is both counted and used as a gradient descent target. Tasks train on their
own partitions, and their weights are averaged after each phase (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillflow.llm import arrays, attention, id_tree, subwords
from tillflow.llm.frames import batch_udf, map_batches
from tillflow.llm.optimizer import (
    Adam,
    RowAdagrad,
    Weights,
    flatten,
    unflatten,
    unique_row_indices,
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ID_TYPE = np.dtype("<u2")
_TARGETS_PER_STEP = 4_096
_CLUSTER_PASSES = 12
# Pseudocount for additive smoothing, so unseen ids have nonzero probability.
_PRIOR_COUNT = 0.05
# Sparsely updated weights, with one row per id or internal tree node.
_TABLES = ("embedding", "forks")


class _TrainingPhase(NamedTuple):
    """Document hash buckets (of 16) to train on, with dense and sparse learning rates."""

    lots: range
    rate: float
    table_rate: float


# Early phases are short because per-task weights diverge fastest at the start of training.
_TRAINING_PHASES = (
    _TrainingPhase(range(0, 1), 0.03, 0.3),
    _TrainingPhase(range(1, 4), 0.02, 0.3),
    _TrainingPhase(range(4, 16), 0.005, 0.2),
)


class ModelConfig(NamedTuple):
    """Model dimensions. Windows advance by `stride` and overlap by `window - stride`.

    `classes` is the fan-out at the top of the softmax. The bigram priors are estimated over
    `symbols`: each frequent id has its own, and all other ids map to the last `shared` symbols.
    The network itself distinguishes all ids in both its inputs and its outputs.
    """

    window: int = 16
    stride: int = 14
    width: int = 8
    classes: int = 16
    symbols: int = 2_048
    shared: int = 64


def with_subword_ids(docs: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """Add or replace `ids` with the tokenized, ASCII-lowercased words of `text` plus the end id.

    The ids are 16-bit integers, so the rank file must have fewer than 65,535 entries.
    """
    broadcast_vocab = subwords.broadcast_vocabulary(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = subwords.load(subwords.ByteRankTokenizer, broadcast_vocab.value)
        words, bounds = arrays.split_words(pc.ascii_lower(texts))
        ids, bounds = tokenizer.encode(words, bounds)
        terminated_ids = np.insert(
            ids.astype(ID_TYPE, copy=False), bounds[1:], tokenizer.end_id
        )
        return arrays.to_blobs(terminated_ids, bounds + np.arange(len(bounds)))

    encode_udf = batch_udf(
        docs.sparkSession, encode, "binary", subwords.TEXT_BYTES_PER_CALL
    )
    return docs.withColumn("ids", encode_udf("text"))


def context_windows(
    ids: np.ndarray, bounds: np.ndarray, config: ModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans of `window + 1` ids and the span offsets of each document.

    Each id appears in the last `stride` positions of exactly one span. Documents are padded with
    -1, which indexes the end id, so windows never cross document boundaries.
    """
    lengths = np.diff(bounds)
    n_spans = -(-lengths // config.stride)
    offsets = arrays.lengths_to_offsets(config.window + n_spans * config.stride)
    padded = np.full(offsets[-1], -1, np.int32)
    gaps = np.diff(offsets[:-1] + config.window - bounds[:-1], prepend=0)
    is_token = np.tile([False, True], len(lengths)).repeat(
        np.column_stack([gaps, lengths]).ravel()
    )
    padded[: len(is_token)][is_token] = ids
    starts = (
        np.repeat(offsets[:-1], n_spans) + arrays.ranges(1, n_spans) * config.stride - 1
    )
    return sliding_window_view(padded, config.window + 1)[
        starts
    ], arrays.lengths_to_offsets(n_spans)


def _steps(spans: np.ndarray, config: ModelConfig) -> list[np.ndarray]:
    return np.array_split(spans, -(-len(spans) * config.stride // _TARGETS_PER_STEP))


@dataclass(frozen=True)
class Predictor:
    """Network parameters, with each id's symbol, class and tree path. The end id comes last."""

    shape: ModelConfig
    id_symbol: np.ndarray
    id_class: np.ndarray
    prior: np.ndarray
    tree: id_tree.IdTree
    weights: Weights


class Prediction:
    """Forward pass over a batch of spans from `context_windows`."""

    def __init__(self, predictor: Predictor, spans: np.ndarray) -> None:
        weights = predictor.weights
        id_symbol = predictor.id_symbol
        stride = predictor.shape.stride
        self._inputs = spans[:, :-1].astype(np.intp)
        self._n_ids = len(id_symbol)
        previous = id_symbol.take(self._inputs[:, -stride:])
        self._block = attention.ForwardPass(
            weights, predictor.prior, self._inputs, stride, previous
        )

        targets = spans[:, -stride:].astype(np.intp)
        self._classes = predictor.id_class.take(targets)
        self._counted = targets >= 0
        self._descent = id_tree.TreeTraversal(
            predictor.tree,
            weights["forks"],
            self._block.states,
            previous.ravel(),
            targets.ravel(),
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the total log10 probability of each span's targets."""
        class_log_probs = (
            np.log10(self._block.probabilities(self._classes)) * self._counted
        )
        path_log_probs = self._descent.log_probabilities().reshape(
            class_log_probs.shape
        )
        return (class_log_probs + path_log_probs).sum(axis=1)

    def gradients(self) -> tuple[Weights, dict[str, np.ndarray]]:
        """Return all cross-entropy gradients and the row indices of the two sparse gradients."""
        d_states, nodes, d_nodes = self._descent.gradients()
        used = unique_row_indices(self._inputs, self._n_ids)
        grads = self._block.gradients(
            self._classes, self._counted, d_states=d_states, used=used
        )
        return grads | {"forks": d_nodes}, {"embedding": used[0], "forks": nodes}


def _bigram_indices(
    ids: np.ndarray, bounds: np.ndarray, id_symbol: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Return each id's flat (previous symbol, symbol) index. The end id precedes each document."""
    symbols = id_symbol.take(ids)
    previous = np.roll(symbols, 1)
    previous[bounds[:-1]] = id_symbol[-1]
    return previous * n_symbols + symbols


@dataclass(frozen=True)
class LanguageModel:
    """Scores full texts with a next-token predictor."""

    predictor: Predictor

    def log_probabilities(self, blobs: pa.Array) -> np.ndarray:
        config = self.predictor.shape
        spans, span_bounds = context_windows(*arrays.from_blobs(blobs, ID_TYPE), config)
        span_log_probs = [
            Prediction(self.predictor, batch).log_probabilities()
            for batch in _steps(spans, config)
        ]
        return arrays.segment_sums(np.concatenate(span_log_probs), span_bounds)


def _count_ids(
    encoded: DataFrame,
    n_bins: int,
    assign_bins: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Count all ids into a histogram whose size is independent of the corpus size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for batch in arrays.split_batches(batches, "ids"):
            np.add.at(counts, assign_bins(*arrays.from_blobs(batch["ids"], ID_TYPE)), 1)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_bins, "n": counts[nonzero_bins]})

    partial_counts = map_batches(
        encoded.select("ids"), count_partition, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_bins, np.float32)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _assign_symbols(id_counts: np.ndarray, config: ModelConfig) -> np.ndarray:
    """Map each id to a symbol. Frequent ids get dedicated symbols in order of frequency."""
    n_dedicated = config.symbols - config.shared
    rank = np.argsort(np.argsort(-id_counts, kind="stable"))
    return np.where(rank < n_dedicated, rank, n_dedicated + rank % config.shared)


def _classes(bigram_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster symbols by their preceding symbols, using k-means with KL divergence.

    The `n_classes` most frequent symbols are each pinned to their own class, so none is empty.
    """
    classes = np.arange(len(bigram_counts)) % n_classes
    for _ in range(_CLUSTER_PASSES):
        contexts = (
            bigram_counts @ np.eye(n_classes, dtype=np.float32)[classes] + _PRIOR_COUNT
        )
        log_likelihoods = bigram_counts.T @ np.log(contexts / contexts.sum(axis=0))
        classes[n_classes:] = log_likelihoods[n_classes:].argmax(axis=1)
    return classes


def build_bigram_model(
    id_counts: np.ndarray, bigram_counts: np.ndarray, config: ModelConfig, seed: int
) -> LanguageModel:
    """Build the untrained model from symbol bigrams with Witten-Bell (1991) smoothing."""
    id_symbol = _assign_symbols(id_counts, config)
    frequency = id_counts + _PRIOR_COUNT
    symbol_counts = np.bincount(id_symbol, frequency).astype(np.float32)
    backoff_weight = (bigram_counts > 0).sum(
        axis=1, keepdims=True, dtype=np.float32
    ) + 1
    bigram_probs = bigram_counts + backoff_weight * (
        symbol_counts / symbol_counts.sum()
    )
    bigram_probs /= bigram_probs.sum(axis=1, keepdims=True)

    classes = _classes(bigram_counts, config.classes)
    prior = bigram_probs @ np.eye(config.classes, dtype=np.float32)[classes]
    tree = id_tree.build_tree(frequency, id_symbol, classes, bigram_probs)
    sizes = len(id_counts), config.classes, config.window, config.width
    weights = attention.initial_weights(*sizes, seed)
    weights["forks"] = np.zeros(
        (tree.n_within + tree.n_between, config.width), np.float32
    )
    return LanguageModel(
        Predictor(config, id_symbol, classes[id_symbol], prior, tree, weights)
    )


def _run_gradient_descent(
    predictor: Predictor, phase: _TrainingPhase, batches: Iterator[pa.RecordBatch]
) -> tuple[Weights, int]:
    """Train on all ids in `batches` and return the updated weights and the number of targets."""
    sparse_opts = {name: RowAdagrad(predictor.weights[name]) for name in _TABLES}
    adam = Adam(
        {
            name: values
            for name, values in predictor.weights.items()
            if name not in sparse_opts
        }
    )
    local_weights = adam.weights | {
        name: adagrad.table for name, adagrad in sparse_opts.items()
    }
    replica = replace(predictor, weights=predictor.weights | local_weights)
    rng, n_targets = np.random.default_rng(0), 0
    for batch in arrays.split_batches(batches, "ids"):
        ids, bounds = arrays.from_blobs(batch["ids"], ID_TYPE)
        spans, _ = context_windows(ids, bounds, replica.shape)
        for minibatch in _steps(spans[rng.permutation(len(spans))], replica.shape):
            gradients, row_indices = Prediction(replica, minibatch).gradients()
            adam.step(gradients, phase.rate)
            for name, adagrad in sparse_opts.items():
                adagrad.step(row_indices[name], gradients[name], phase.table_rate)
        n_targets += len(ids)
    return replica.weights, n_targets


def _train_phase(
    encoded: DataFrame, predictor: Predictor, phase: _TrainingPhase
) -> Predictor:
    """Train, then average each parameter over the tasks that updated it, weighted by token count.

    At most one task runs per core, so the shuffled weights do not grow with the corpus.
    """
    sc = encoded.sparkSession.sparkContext
    broadcast_predictor = sc.broadcast(predictor)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_targets = _run_gradient_descent(
            broadcast_predictor.value, phase, batches
        )
        vector = flatten(weights)
        changed = np.flatnonzero(vector != flatten(broadcast_predictor.value.weights))
        yield pa.record_batch(
            {
                "place": changed,
                "value": vector[changed],
                "n": np.full(len(changed), n_targets),
            }
        )

    shards = encoded.select("ids").coalesce(sc.defaultParallelism)
    updates = map_batches(shards, train_partition, "place long, value float, n long")
    mean = (F.sum(col("value").cast("double") * col("n")) / F.sum("n")).cast("float")
    averaged = (
        updates.repartition("place").groupBy("place").agg(mean.alias("value")).toArrow()
    )
    broadcast_predictor.destroy()
    vector = flatten(predictor.weights)
    vector[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return replace(predictor, weights=unflatten(vector, predictor.weights))


def fit_language_model(
    encoded: DataFrame,
    vocabulary: str = VOCABULARY,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> LanguageModel:
    """Train for one epoch on all `ids` produced by `with_subword_ids`.

    Materialize `encoded` first, as it is read several times. Duplicate rows are each counted.
    Empty input yields a uniform distribution over ids.
    """
    n_ids = subwords.ByteRankTokenizer(subwords.read_vocabulary(vocabulary)).end_id + 1
    id_counts = _count_ids(encoded, n_ids, lambda ids, _: ids.astype(np.int64))
    to_bigrams = partial(
        _bigram_indices,
        id_symbol=_assign_symbols(id_counts, config),
        n_symbols=config.symbols,
    )
    bigram_counts = _count_ids(encoded, config.symbols**2, to_bigrams).reshape(
        config.symbols, -1
    )
    model = build_bigram_model(id_counts, bigram_counts, config, seed)
    predictor = model.predictor
    bucket = pmod(xxhash64("ids"), lit(_TRAINING_PHASES[-1].lots.stop))
    for phase in _TRAINING_PHASES:
        predictor = _train_phase(
            encoded.where(bucket.isin(*phase.lots)), predictor, phase
        )
    return replace(model, predictor=predictor)


def with_log_probability(
    encoded: DataFrame, model: LanguageModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the total log10 probability of each row's `ids`.

    Null or blank text is scored as just the end id. Duplicate rows get the same score.
    """
    spark = encoded.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = batch_udf(
        spark, lambda ids: broadcast_model.value.log_probabilities(ids), "double"
    )
    return encoded.withColumn(output_col, score_udf("ids"))
