"""Document toxicity scoring with a recurrent network over word and character features.

Each text is split into overlapping windows and gets the maximum window score, so a long clean text
cannot dilute an insult. Labels are document-level, so training alternates between selecting each
document's highest-scoring window and training on it.

Each word is represented by a learned word embedding and a learned character trigram embedding.
To train from only a few dozen toxic examples, the network also receives evidence weights for the
word and its character n-grams: log odds ratios of toxic to clean documents (Wang and Manning, 2012).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillflow.llm import arrays, recurrent
from tillflow.llm.frames import (
    batch_udf,
    release_memory_on_exit,
    store,
    nest_columns,
    unnest_columns,
)
from tillflow.llm.optimizer import Adam, Weights
from tillflow.sources.versioned import small_frame

THRESHOLD = 0.7
WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_GRAM_SIZES = range(4, 9)
_NUM_CHANNELS = 1 + len(_GRAM_SIZES)
_VECTOR_ROWS, _VECTOR_SIZE, _UNITS = 2**16, 6, 8
_WINDOWS_AT_ONCE, _GRAMS_AT_ONCE = 512, 2**16
# Keys are factorized in this many partitions, each with its own hash table.
_KEY_PARTITIONS = 13
_TOXIC_SHARE_OF_SAMPLE = 1 / 4
_LONGEST_SHARE_OF_SAMPLE = 1 / 8
# The highest-scoring windows are reselected for each learning rate.
_RATES, _STEPS_PER_RATE = (0.02, 0.01, 0.003), 100
_BATCH_WINDOWS, _VECTOR_RATE = 64, 0.002

_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[list(string.punctuation.encode())] = ord(" ")
_BYTE_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def _hash_to_embedding_rows(keys: np.ndarray) -> np.ndarray:
    return (arrays.mix64(keys) % _VECTOR_ROWS).astype(np.int32)


def _slice_words(offsets: np.ndarray, word_slice: slice) -> tuple[slice, np.ndarray]:
    """Return the value slice for a range of words, and their offsets relative to that slice."""
    word_offsets = offsets[word_slice.start : word_slice.stop + 1]
    return slice(word_offsets[0], word_offsets[-1]), word_offsets - word_offsets[0]


def _tokenize(texts: pa.ChunkedArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded lowercase words without punctuation, and per-text offsets."""
    chunks = []
    n_words = np.zeros(len(texts), np.int64)
    for text_slice in arrays.slices_by_size(
        arrays.byte_lengths(texts), arrays.TEXT_BYTES_AT_ONCE
    ):
        lowered = pc.utf8_lower(texts[text_slice].combine_chunks().fill_null(""))
        data, byte_offsets = arrays.from_blobs(lowered, np.dtype(np.uint8))
        normalized = arrays.to_blobs(_PUNCTUATION_TO_SPACE[data], byte_offsets).view(
            pa.string()
        )
        words, offsets = arrays.split_words(normalized)
        chunks.append(words)
        n_words[text_slice] = np.diff(offsets)
    encoded = pa.chunked_array(chunks, pa.string()).dictionary_encode()
    return encoded.combine_chunks(), arrays.lengths_to_offsets(n_words)


class _TokenizedTexts:
    """Texts encoded as vocabulary IDs (`tokens`) with per-text offsets (`bounds`)."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        encoded, self.bounds = _tokenize(texts)
        self.tokens = encoded.indices.to_numpy()

        # Each word has one n-gram per byte. The surrounding spaces count as characters.
        self.lengths = arrays.byte_lengths(encoded.dictionary)
        self.gram_bounds = arrays.lengths_to_offsets(self.lengths)
        padded = b" " + arrays.spaced_bytes(encoded.dictionary) + b" " * 8
        byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        word_starts = arrays.lengths_to_offsets(self.lengths + 1)[:-1]
        self._bytes = np.empty(self.gram_bounds[-1], np.uint64)
        self._word_keys = np.empty(len(self.lengths), np.uint64)
        self.trigram_rows = np.empty(
            len(self._bytes), np.min_scalar_type(_VECTOR_ROWS - 1)
        )
        for word_slice in arrays.slices_by_size(self.lengths, _GRAMS_AT_ONCE):
            lengths = self.lengths[word_slice]
            remaining_bytes = -arrays.ranges(-lengths - 2, lengths)
            ngrams = byte_windows[arrays.ranges(word_starts[word_slice], lengths)]
            ngrams &= _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            ngram_slice, offsets = _slice_words(self.gram_bounds, word_slice)
            self._bytes[ngram_slice] = ngrams
            self._word_keys[word_slice] = arrays.segment_sums(
                arrays.mix64(ngrams), offsets
            )
            self.trigram_rows[ngram_slice] = _hash_to_embedding_rows(
                ngrams & _BYTE_PREFIX_MASKS[3]
            )
        self.word_rows = _hash_to_embedding_rows(self._word_keys)

    def channels(self) -> Iterator[tuple[np.ndarray, np.uint64, np.ndarray]]:
        """Yield (values, key mask, offsets) for whole words and for each n-gram size."""
        yield self._word_keys, _BYTE_PREFIX_MASKS[8], np.arange(len(self.lengths) + 1)
        for size in _GRAM_SIZES:
            yield self._bytes, _BYTE_PREFIX_MASKS[size], self.gram_bounds

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and a (step, window) token matrix padded with -1."""
        n_words = np.diff(self.bounds)
        n_windows = (n_words > 0) - np.minimum(
            WINDOW_WORDS - n_words, 0
        ) // WINDOW_STRIDE
        text_ids = arrays.parent_indices(n_windows)
        starts = self.bounds[text_ids] + arrays.ranges(0, n_windows) * WINDOW_STRIDE
        ends = self.bounds[text_ids + 1]
        tokens = np.empty((WINDOW_WORDS, len(text_ids)), np.int32)
        for step, row in enumerate(tokens):
            positions = starts + step
            row[:] = np.where(
                positions < ends, self.tokens.take(positions, mode="clip"), -1
            )
        return text_ids, tokens

    def originals(self) -> np.ndarray:
        """Return non-empty text indices, deduplicated by three MinHashes of five-word shingles."""
        keys = self._word_keys[self.tokens]
        seen = set()
        unique_ids = []
        for text_id, (start, stop) in enumerate(zip(self.bounds, self.bounds[1:])):
            if stop > start:
                shingles = arrays.window_hashes(keys[start:stop], min(5, stop - start))
                minhashes = {
                    int((shingles * np.uint64(factor)).min())
                    for factor in (1, 3**21, 5**19)
                }
                unique_ids += [text_id] * seen.isdisjoint(minhashes)
                seen |= minhashes
        return np.array(unique_ids, np.int64)


@dataclass
class ToxicityModel:
    """Per-channel evidence weights, hashed word and trigram embeddings, and network weights."""

    evidence: list[pd.Series]
    vectors: np.ndarray
    weights: Weights

    def word_vectors(self, corpus: _TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
        lengths = corpus.lengths[word_ids]
        trigrams = corpus.trigram_rows[
            arrays.ranges(corpus.gram_bounds[word_ids], lengths)
        ]
        char_vectors = arrays.segment_sums(
            self.vectors.take(trigrams, 0), arrays.lengths_to_offsets(lengths)
        )
        char_vectors /= lengths[:, None]
        return np.hstack([self.vectors[corpus.word_rows[word_ids]], char_vectors])

    def window_logits(
        self, corpus: _TokenizedTexts, evidence: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Compute window logits from (word, channel) `evidence`. Token -1 maps to a zero row."""
        padded = np.zeros(
            (len(evidence) + 1, _NUM_CHANNELS + 2 * _VECTOR_SIZE), np.float32
        )
        for word_slice in arrays.slices_by_size(corpus.lengths, _GRAMS_AT_ONCE):
            vectors = self.word_vectors(
                corpus, np.arange(word_slice.start, word_slice.stop)
            )
            padded[word_slice] = np.hstack([evidence[word_slice], vectors])
        batches = np.array_split(
            tokens, tokens.shape[1] // _WINDOWS_AT_ONCE + 1, axis=1
        )
        passes = (
            recurrent.ForwardPass(self.weights, padded.take(batch, 0), batch >= 0)
            for batch in batches
        )
        return np.concatenate([forward.logits for forward in passes])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if it has no words."""
        corpus = _TokenizedTexts(pa.chunked_array([texts]))
        columns = []
        for evidence, (keys, mask, offsets) in zip(self.evidence, corpus.channels()):
            indices = evidence.index.get_indexer(keys & mask)
            values = np.append(evidence.to_numpy(), np.float32(0))[indices]
            columns.append(np.maximum.reduceat(values, offsets[:-1])[:, None])
        text_ids, tokens = corpus.windows()
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, text_ids, self.window_logits(corpus, np.hstack(columns), tokens)
        )
        return recurrent.sigmoid(max_logits)


def _shrunk_log_odds(toxic: np.ndarray, clean: np.ndarray, prior: float) -> np.ndarray:
    """Return the log odds relative to the prior, minus two standard errors, floored at 0."""
    toxic = np.maximum(toxic, 0) + 0.5
    clean = np.maximum(clean, 0) + 0.5
    lower_bound = np.log(toxic / clean / prior) - 2 * np.sqrt(1 / toxic + 1 / clean)
    return np.maximum(lower_bound, 0).astype(np.float32)


def _factorize_keys(values: np.ndarray, mask: np.uint64) -> tuple[np.ndarray, int]:
    """Return zero-based integer codes for the masked values, and the number of distinct keys."""
    partition_ids = np.empty(len(values), np.uint8)
    for start in range(0, len(values), _GRAMS_AT_ONCE):
        chunk = slice(start, start + _GRAMS_AT_ONCE)
        partition_ids[chunk] = (values[chunk] & mask) % _KEY_PARTITIONS
    codes, n_keys = np.empty(len(values), np.int32), 0
    for partition_id in range(_KEY_PARTITIONS):
        indices = np.flatnonzero(partition_ids == partition_id)
        local_codes, unique_keys = pd.factorize(values[indices] & mask)
        codes[indices] = local_codes + n_keys
        n_keys += len(unique_keys)
    return codes, n_keys


def _compute_evidence_weights(
    corpus: _TokenizedTexts, labels: np.ndarray, text_ids: np.ndarray
) -> tuple[list[pd.Series], np.ndarray]:
    """Return evidence weights by key, and leave-one-out weights by (label, word, channel).

    Training uses the leave-one-out weights so that the evidence is as weak as for unseen text.
    """
    loo_evidence = np.zeros((2, len(corpus.lengths), _NUM_CHANNELS), np.float32)
    text_words = [
        np.unique(corpus.tokens[corpus.bounds[i] : corpus.bounds[i + 1]])
        for i in text_ids
    ]

    def fit_channel(
        channel: int, values: np.ndarray, mask: np.uint64, offsets: np.ndarray
    ) -> pd.Series:
        codes, n_keys = _factorize_keys(values, mask)
        counts = np.zeros((2, n_keys), np.int32)
        for label, words in zip(labels[text_ids], text_words):
            text_codes = codes[
                arrays.ranges(offsets[words], offsets[words + 1] - offsets[words])
            ]
            counts[label, text_codes] += 1
        prior = (counts[1].sum() + 1) / (counts[0].sum() + 1)
        chunks = [pd.Series([], values[:0].copy(), np.float32)]
        for word_slice in arrays.slices_by_size(np.diff(offsets), _GRAMS_AT_ONCE):
            value_slice, local_offsets = _slice_words(offsets, word_slice)
            clean, toxic = counts.take(codes[value_slice], axis=1)
            evidence = pd.Series(
                _shrunk_log_odds(toxic, clean, prior), values[value_slice] & mask
            )
            chunks.append(evidence[evidence > 0])
            for label in (0, 1):
                log_odds = _shrunk_log_odds(toxic - label, clean - (1 - label), prior)
                loo_evidence[label, word_slice, channel] = np.maximum.reduceat(
                    log_odds, local_offsets[:-1]
                )
        evidence_by_key = pd.concat(chunks)
        return evidence_by_key[~evidence_by_key.index.duplicated()]

    return [
        fit_channel(i, *channel) for i, channel in enumerate(corpus.channels())
    ], loo_evidence


def _train_step(
    model: ToxicityModel,
    corpus: _TokenizedTexts,
    evidence: np.ndarray,
    tokens: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Update the embeddings with one SGD step on a batch, and return the network's gradients.

    Plain SGD rarely updates a rare word's embedding, which avoids memorizing individual documents.
    """
    token_mask = tokens >= 0
    word_ids = tokens[token_mask]
    inputs = np.zeros((*tokens.shape, _NUM_CHANNELS + 2 * _VECTOR_SIZE), np.float32)
    token_evidence = evidence[labels, tokens][token_mask]
    inputs[token_mask] = np.hstack(
        [token_evidence, model.word_vectors(corpus, word_ids)]
    )
    forward = recurrent.ForwardPass(model.weights, inputs, token_mask)
    gradients, d_inputs = forward.gradients(labels.astype(np.float32))

    d_word, d_char = np.split(
        d_inputs[token_mask][:, _NUM_CHANNELS:] * _VECTOR_RATE, 2, axis=1
    )
    lengths = corpus.lengths[word_ids]
    trigrams = corpus.trigram_rows[arrays.ranges(corpus.gram_bounds[word_ids], lengths)]
    np.subtract.at(model.vectors, corpus.word_rows[word_ids], d_word)
    d_char /= lengths[:, None]
    np.subtract.at(model.vectors, trigrams, np.repeat(d_char, lengths, axis=0))
    return gradients


def _train(texts: pa.ChunkedArray, labels: np.ndarray, seed: int) -> ToxicityModel:
    corpus = _TokenizedTexts(texts)
    rng = np.random.default_rng(seed)
    # Deduplicate first: copies of one toxic text would turn all of its words into evidence.
    unique_ids = corpus.originals()
    evidence, loo_evidence = _compute_evidence_weights(corpus, labels, unique_ids)
    optimizer = Adam(
        recurrent.init_weights(_NUM_CHANNELS + 2 * _VECTOR_SIZE, _UNITS, seed)
    )
    initial_vectors = np.zeros((_VECTOR_ROWS, _VECTOR_SIZE), np.float32)
    model = ToxicityModel(evidence, initial_vectors, optimizer.weights)
    if len(set(labels[unique_ids])) < 2:
        optimizer.vector[:] = 0
        return model

    text_ids, tokens = corpus.windows()
    targets = labels[text_ids]
    word_totals = loo_evidence.sum(axis=2)
    scores = np.zeros(len(text_ids), np.float32)
    for word_ids in tokens:
        np.maximum(
            scores,
            np.where(word_ids >= 0, word_totals[targets, word_ids], 0),
            out=scores,
        )
    for stage, lr in enumerate(_RATES):
        if stage:
            for label, label_evidence in enumerate(loo_evidence):
                has_label = targets == label
                scores[has_label] = model.window_logits(
                    corpus, label_evidence, tokens[:, has_label]
                )
        top_windows = (
            pd.Series(scores).groupby(text_ids).idxmax()[unique_ids].to_numpy()
        )
        for batch in rng.choice(top_windows, (_STEPS_PER_RATE, _BATCH_WINDOWS)):
            optimizer.step(
                _train_step(
                    model, corpus, loo_evidence, tokens[:, batch], targets[batch]
                ),
                lr,
            )
    return model


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample labelled texts in `doc_id` hash order, within the document and byte limits."""
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    fractions = (1 - _TOXIC_SHARE_OF_SAMPLE, _TOXIC_SHARE_OF_SAMPLE)
    clean, toxic = (
        matched.where(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(int(max_documents * fraction))
        for label, fraction in enumerate(fractions)
    )
    candidates = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    texts = (
        candidates.dropna().groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    with store(texts) as stored:
        byte_budgets = [max_bytes * fraction for fraction in fractions]
        sample_ids = []
        sizes = stored.select(*sort_keys, "toxic", octet_length("text"))
        for _, doc_id, label, size in sorted(sizes.collect()):
            if size <= min(
                byte_budgets[label],
                max_bytes * fractions[label] * _LONGEST_SHARE_OF_SAMPLE,
            ):
                byte_budgets[label] -= size
                sample_ids.append(doc_id)
        ids_df = small_frame(
            docs.sparkSession, list(zip(sample_ids)), stored.select("doc_id").schema
        )
        return stored.join(broadcast(ids_df), "doc_id").toArrow().sort_by("doc_id")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_bytes: int = 12 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a sample of the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    The sample is capped at `max_documents` whole texts and `max_bytes`, with a quarter of each
    reserved for toxic texts. Null labels are skipped, and a document with both labels counts as
    toxic. If either class is missing, the model scores every text that has words as 0.5.
    """
    with release_memory_on_exit():
        sample = _sample_labelled_texts(docs, labels, max_documents, max_bytes)
        model = _train(sample["text"], sample["toxic"].to_numpy(), seed)
        del sample
    return model


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add or replace a toxicity score column in [0, 1] that depends only on the row's full `text`.

    Null texts and texts without words score 0. Duplicate rows get the same score.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = batch_udf(
        docs.sparkSession, lambda texts: model_bc.value.scores(texts), "double"
    )
    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    return docs.withColumn(name, score_udf.asNondeterministic()("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all input columns."""
    scored = with_toxicity(nest_columns(docs, text=col("text")), model)
    return unnest_columns(scored.where(col("score") < threshold))
