import math
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.gradients import assert_gradient
from tillflow.llm import attention, language_model, optimizer, queries, unigrams
from tillflow.llm.language_model import ModelConfig
from tillflow.scratch import materialize


def reference_baseline(documents, train_documents) -> list[tuple]:
    def tokenize(text):
        return [*corpus.split_words(corpus.ascii_lower(text)), None]

    counts = Counter(token for _, text in train_documents for token in tokenize(text))
    total, rows = counts.total(), []
    for doc_id, text in documents:
        frequencies = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in frequencies
        )
        rows.append(
            (doc_id, len(frequencies), sum(n > 0 for n in frequencies), total, score)
        )
    return rows


@pytest.fixture(scope="module")
def tiny_model() -> language_model.LanguageModel:
    """Build a model with random weights and a seven-token vocabulary, where id 6 is end-of-text."""
    rng = np.random.default_rng(1)
    config = ModelConfig(window=5, stride=3, width=4, classes=3, symbols=5, shared=1)
    counts = (rng.integers(0, 9, size).astype(np.float32) ** 3 for size in (7, (5, 5)))
    model = language_model.build_bigram_model(*counts, config, seed=0)
    for values in model.predictor.weights.values():
        values[:] = rng.normal(size=values.shape)
    return model


def score_texts(model, *texts: list[int]) -> np.ndarray:
    return model.log_probabilities(
        pa.array([np.array(ids, "<u2").tobytes() for ids in texts])
    )


def test_sample_baseline_matches_reference_and_junk_scores_lower(spark, sample_dir):
    documents = corpus.read_rows(sample_dir, "documents", "doc_id", "text")
    held_out = {i for i, _ in documents if zlib.crc32(str(i).encode()) % 7 == 2}
    rows = queries.language_model_scores(spark, sample_dir).collect()
    expected = reference_baseline(
        documents, [row for row in documents if row[0] not in held_out]
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in rows], expected)
    assert {row.doc_id for row in rows if row.held_out} == held_out

    junk_ids = {doc_id for doc_id, text in documents if "###" in text}
    score_per_token = {
        row.doc_id: row.score / row.n_tokens for row in rows if row.held_out
    }
    clean_median = np.median(
        [score_per_token[doc_id] for doc_id in held_out - junk_ids]
    )
    assert (
        np.median([score_per_token[doc_id] for doc_id in held_out & junk_ids])
        < clean_median - 1
    )
    assert -5 < clean_median < 0


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    scored = queries.language_model_scores(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    )
    score, base_score = (
        scored.where("held_out").groupBy().sum("score", "base_score").first()
    )
    assert score > base_score


@pytest.mark.parametrize(
    "learnt", [slice(3, None), slice(0)], ids=["most rows", "no rows"]
)
def test_baseline_matches_reference_on_edge_cases_with_few_frequent_words(
    spark, monkeypatch, learnt
):
    monkeypatch.setattr(unigrams, "FREQUENT_WORDS", 20)
    documents = [(1, "unseen Ka ka"), *corpus.edge_case_documents()]
    docs = corpus.make_documents_df(spark, documents)
    train_docs = corpus.make_documents_df(spark, documents[learnt])
    scored = unigrams.unigram_scores(docs, train_docs)
    rows = collect_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    )
    assert_same_rows(rows, reference_baseline(documents, documents[learnt]))
    corpus.assert_extra_columns_preserved(scored)


def test_attention_learns_dependencies_between_non_adjacent_words(spark):
    pairs = {"red": "apple", "blue": "sky", "green": "grass", "black": "night"}
    rng = np.random.default_rng(1)
    colours = (rng.choice(list(pairs), 200) for _ in range(900))
    texts = [
        " ".join(f"{colour} as the {pairs[colour]}" for colour in text)
        for text in colours
    ]
    documents = list(enumerate(texts)) + corpus.edge_case_documents()
    encoded = materialize(
        language_model.with_subword_ids(corpus.make_documents_df(spark, documents, 2))
    )
    model = language_model.fit_language_model(encoded)

    correct_text = "red as the apple blue as the sky"
    swapped_text = "red as the sky blue as the apple"
    eval_rows = [(1, correct_text), (2, swapped_text), (3, correct_text.upper())]
    eval_docs = corpus.make_documents_df(
        spark, eval_rows + corpus.edge_case_documents()
    )
    scored = language_model.with_log_probability(
        language_model.with_subword_ids(eval_docs), model
    )
    scores = dict(scored.select("text", "score").collect())
    assert scores[correct_text] == pytest.approx(scores[correct_text.upper()], rel=1e-4)
    assert scores[correct_text] > scores[swapped_text] + 2
    assert scores[None] == pytest.approx(scores[""], rel=1e-4)
    assert all(-math.inf < score < 0 for score in scores.values())
    corpus.assert_extra_columns_preserved(scored, replaced=("ids", "score"))


@pytest.mark.parametrize("length", range(9))
def test_next_token_probabilities_sum_to_one(tiny_model, length):
    """Probabilities sum to one only if every token is scored exactly once, without lookahead."""
    prefix = [n * n % 6 for n in range(length)]
    prefix_score = score_texts(tiny_model, prefix)[0] if prefix else 0
    extended_scores = score_texts(
        tiny_model, *([*prefix, next_id] for next_id in range(7))
    )
    assert (10 ** (extended_scores - prefix_score)).sum() == pytest.approx(1, abs=1e-3)


def test_windows_overlap_without_crossing_document_boundaries():
    ids = np.array([0, 1, 2, 3, 6, 5, 6])
    config = ModelConfig(window=5, stride=3)
    spans, bounds = language_model.context_windows(ids, np.array([0, 5, 7]), config)
    assert spans.tolist() == [
        [-1, -1, -1, 0, 1, 2],
        [0, 1, 2, 3, 6, -1],
        [-1, -1, -1, 5, 6, -1],
    ]
    assert bounds.tolist() == [0, 2, 3]


def test_large_weights_do_not_overflow():
    rng = np.random.default_rng(1)
    initial_weights = attention.initial_weights(6, 3, 4, 2, 0)
    weights = {
        n: rng.normal(0, 1e4, w.shape).astype(np.float32)
        for n, w in initial_weights.items()
    }
    forward = attention.ForwardPass(
        weights, np.ones((6, 3), np.float32), rng.integers(0, 6, (50, 4)), 3
    )
    probabilities = forward.probabilities(rng.integers(0, 3, (50, 3)))
    assert (0 < probabilities).all() and (probabilities <= 1).all()


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = attention.initial_weights(6, 3, 4, 2, 0)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    prior = rng.dirichlet(np.ones(3), 6)
    inputs = rng.integers(0, 6, (5, 4))
    classes, loss_mask = (rng.integers(0, high, (5, 3)) for high in (3, 2))

    def compute_loss() -> float:
        probabilities = attention.ForwardPass(weights, prior, inputs, 3).probabilities(
            classes
        )
        return -(np.log(probabilities) * loss_mask).sum()

    gradients = attention.ForwardPass(weights, prior, inputs, 3).gradients(
        classes, loss_mask > 0
    )
    for name, values in weights.items():
        assert_gradient(compute_loss, values, gradients[name])
    output_gradients = attention.ForwardPass(weights, prior, inputs, 3).gradients(
        classes, loss_mask > 0, deep=False
    )
    assert tuple(output_gradients) == attention.OUTPUT_LAYER
    assert all(
        np.array_equal(output_gradients[name], gradients[name])
        for name in output_gradients
    )


def test_earlier_token_changes_relative_probabilities_of_all_next_tokens(tiny_model):
    scores_a, scores_b = (
        score_texts(tiny_model, *([context_id, 2, next_id] for next_id in range(7)))
        for context_id in (0, 1)
    )
    assert np.diff(np.sort(scores_a - scores_b)).min() > 1e-4


def test_network_distinguishes_rare_tokens_that_share_a_symbol(tiny_model):
    id_symbol = tiny_model.predictor.id_symbol
    id_a, id_b = np.flatnonzero(id_symbol == id_symbol.max())[:2]
    next_scores = score_texts(tiny_model, [id_a, 2], [id_b, 2]) - score_texts(
        tiny_model, [id_a], [id_b]
    )
    assert abs(next_scores[0] - next_scores[1]) > 1e-3


def test_next_token_loss_gradients_match_finite_differences_in_all_layers(tiny_model):
    weights = {
        name: w.astype(float) / 2 for name, w in tiny_model.predictor.weights.items()
    }
    predictor = replace(tiny_model.predictor, weights=weights)
    ids = np.array([0, 1, 2, 3, 6, 5, 4, 1, 0, 6])
    spans, _ = language_model.context_windows(
        ids, np.array([0, 5, 10]), predictor.shape
    )

    def compute_loss() -> float:
        return -language_model.Prediction(
            predictor, spans
        ).log_probabilities().sum() * math.log(10)

    gradients, rows = language_model.Prediction(predictor, spans).gradients()
    for name, values in weights.items():
        dense_gradient = np.zeros_like(values)
        dense_gradient[rows.get(name, slice(None))] = gradients[name]
        assert_gradient(compute_loss, values, dense_gradient)


@pytest.mark.parametrize("width", [1, 3, 8])
@pytest.mark.parametrize("kind", [np.float32, np.float64])
def test_scatter_add_sums_values_by_row_for_any_width(width, kind):
    rng = np.random.default_rng(1)
    values = rng.integers(-9, 9, (width, 50)).astype(kind).T
    rows = rng.integers(0, 6, 50)
    expected = [values[rows == row].sum(axis=0) for row in range(7)]
    assert np.array_equal(optimizer.scatter_add_rows(values, rows, 7), expected)


def test_scoring_memory_does_not_grow_with_vocabulary_size():
    def measure_peak_bytes(vocab_size: int) -> int:
        counts = np.ones(vocab_size, np.float32), np.ones((32, 32), np.float32)
        model = language_model.build_bigram_model(
            *counts, ModelConfig(symbols=32, shared=4), seed=0
        )
        score_texts(model, [1, 2, 3])
        tracemalloc.start()
        try:
            score_texts(model, [1, 2, 3])
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(50_000) < 2 * measure_peak_bytes(100)


@pytest.mark.parametrize("n_rows", [1, 7, 8, 9, 1_001])
def test_adagrad_updates_only_referenced_rows(n_rows):
    indices = np.append(np.random.default_rng(1).integers(0, n_rows, 5), -1).reshape(
        2, 3
    )
    rows, inverse_indices = optimizer.unique_row_indices(indices, n_rows)
    assert np.array_equal(rows, np.unique(indices % n_rows))
    assert np.array_equal(rows[inverse_indices], indices % n_rows)

    adagrad = optimizer.RowAdagrad(np.zeros((n_rows, 3), np.float32))
    adagrad.step(rows, np.tile(np.float32([1, 2, 2]), (len(rows), 1)), rate=2)
    expected = [[-1, -2, -2] if row in rows else [0, 0, 0] for row in range(n_rows)]
    assert adagrad.table.tolist() == expected


def test_full_batch_gradients_match_sum_of_minibatch_gradients():
    rng = np.random.default_rng(1)
    initial_weights = attention.initial_weights(6, 3, 4, 2, 0)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    prior = rng.dirichlet(np.ones(3), 6)
    inputs = rng.integers(0, 6, (1_500, 4))

    def compute_gradients(windows: np.ndarray) -> np.ndarray:
        forward = attention.ForwardPass(weights, prior, windows, 3)
        targets = windows[:, 1:]
        return optimizer.flatten(forward.gradients(targets % 3, targets > 0))

    assert compute_gradients(inputs) == pytest.approx(
        sum(map(compute_gradients, np.split(inputs, 5))), abs=0.05
    )
