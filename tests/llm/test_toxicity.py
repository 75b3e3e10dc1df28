"""The insults in these tests are made-up words."""

import random
import string
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_rows
from tests.llm import corpus
from tests.llm.gradients import assert_gradient
from tillflow.llm import queries, recurrent, toxicity

INSULTS = ["grublet", "grubbish", "grubwit", "snarkface", "zzyxhead"]


def make_labelled_dfs(spark, documents, labels):
    return corpus.make_documents_df(spark, documents), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def examples() -> tuple[list, list]:
    rng, documents = random.Random(1), []
    for doc_id in range(400):
        words = corpus.generate_text(doc_id, rng.randrange(10, 150)).split()
        for _ in range(2 * (doc_id % 4 == 0)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
        documents.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in documents]
    # Many near-duplicates of one toxic document must not make its benign words score as toxic.
    documents += [
        (1_000 + n, f"{corpus.generate_text(77_777, 200)} grubwit {n}")
        for n in range(100)
    ]
    labels += [(1_000 + n, 1) for n in range(100)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (901, 1),
        (902, 0),
        (5_000, 1),
        (3, 7),
    ]
    return documents + corpus.edge_case_documents(), labels + edge_case_labels


@pytest.fixture(scope="module")
def model(spark, examples) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(*make_labelled_dfs(spark, *examples))


def test_classifies_held_out_documents_in_larger_sample(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = dict(corpus.read_rows(data_dir, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in queries.toxicity_scores(
        spark, data_dir
    ).collect():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        confusion_matrix[labels.get(doc_id), predicted] += held_out
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]


def test_detects_insult_anywhere_in_long_text(spark, model):
    long_text = corpus.generate_text(5, 20_000)
    toxic = [f"{long_text} SNARKFACE!", f"Grublet, {long_text}"]
    toxic.append(f"{long_text} grubwits {long_text}")
    clean = [long_text, corpus.generate_text(77_777, 200), "ka", "ka"]
    no_words = [None, "", " ... "]
    docs = corpus.make_documents_df(
        spark, [(None, text) for text in toxic + clean + no_words]
    )
    scores = dict(toxicity.with_toxicity(docs, model).select("text", "score").collect())
    assert [scores[text] for text in no_words] == [0, 0, 0]
    filtered_df = toxicity.drop_toxic(docs, model)
    assert Counter(text for (text,) in filtered_df.select("text").collect()) == Counter(
        clean + no_words
    )
    corpus.assert_extra_columns_preserved(filtered_df)


def test_scores_are_independent_of_partitioning(spark, model):
    def compute_scores(num_partitions: int) -> list[float]:
        docs = corpus.make_documents_df(
            spark, corpus.edge_case_documents(), num_partitions
        )
        return sorted(
            row.score for row in toxicity.with_toxicity(docs, model).collect()
        )

    assert compute_scores(1) == pytest.approx(compute_scores(16), abs=1e-5)


def test_training_sample_respects_row_and_byte_limits(spark, examples):
    dfs = make_labelled_dfs(spark, *examples)
    labels = toxicity._sample_labelled_texts(*dfs, 40, 10**6)["toxic"].to_pylist()
    assert Counter(labels) <= Counter({0: 30, 1: 10})
    texts = toxicity._sample_labelled_texts(*dfs, 4_000, 30_000)["text"].to_pylist()
    assert 25_000 < sum(len(text.encode()) for text in texts) <= 30_000


def test_training_peak_memory_is_bounded_with_large_vocabulary(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(string.ascii_lowercase + "   ", k=5_000))
        for _ in range(400)
    ]
    dfs = make_labelled_dfs(
        spark, list(enumerate(texts)), [(n, n % 2) for n in range(len(texts))]
    )
    original_backend = pa.default_memory_pool().backend_name
    tracemalloc.start()
    try:
        toxicity.fit_toxicity(*dfs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 45 * sum(map(len, texts))
    assert pa.default_memory_pool().backend_name == original_backend


def test_model_is_independent_of_chunk_size(spark, monkeypatch, examples, model):
    monkeypatch.setattr(toxicity, "_GRAMS_AT_ONCE", 100)
    monkeypatch.setattr(toxicity.arrays, "TEXT_BYTES_AT_ONCE", 2_000)
    chunked_model = toxicity.fit_toxicity(*make_labelled_dfs(spark, *examples))
    assert [e.to_dict() for e in chunked_model.evidence] == [
        e.to_dict() for e in model.evidence
    ]
    assert np.array_equal(chunked_model.vectors, model.vectors)
    assert all(
        np.array_equal(chunked_model.weights[n], w) for n, w in model.weights.items()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_score_is_neutral_without_both_classes(spark, labels):
    docs, labels_df = make_labelled_dfs(spark, [(1, "some words")], labels)
    scored_df = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels_df))
    assert collect_rows(scored_df.select("score")) == [(0.5,)]


def test_network_gradients_match_numerical_gradients():
    rng = np.random.default_rng(1)
    weights = {
        n: rng.normal(size=w.shape) for n, w in recurrent.init_weights(3, 2, 0).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    labels = np.array([1.0, 0.0, 1.0])
    mask = np.arange(5)[:, None] < [5, 3, 1]

    def loss() -> float:
        logits = recurrent.ForwardPass(weights, inputs, mask).logits
        return (np.logaddexp(0, logits) - labels * logits).sum()

    gradients, d_inputs = recurrent.ForwardPass(weights, inputs, mask).gradients(labels)
    assert_gradient(loss, inputs, d_inputs)
    for name, values in weights.items():
        assert_gradient(loss, values, gradients[name])
