"""A fastText-style quality classifier based on subword embeddings.

Every hashed word n-gram and character n-gram has a learned embedding. A document is represented by
the mean of its n-gram embeddings, which a softmax layer maps to label probabilities.
Mean pooling cannot distinguish a text from the same text repeated twice, so every repeated word
trigram in a document also adds one shared repetition embedding.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareloom.llm.arrays import (
    lengths_to_offsets,
    mix_hash,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_start_mask,
    ngram_hashes,
    softmax,
)
from fareloom.llm.labelled import LABELS, LabelledSample, sample_by_label
from fareloom.llm.tasks import iter_chunks, text_column
from fareloom.llm.words import character_ngrams, split_words

WORD_NGRAM_ORDERS = (1, 2)
CHAR_NGRAM_ORDERS = (2, 3, 4)
REPETITION_ORDER = 3
BUCKET_BITS = 18
END_OF_TEXT = 1 << BUCKET_BITS
REPETITION = END_OF_TEXT + 1


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds_by_feature(self) -> np.ndarray:
        """Return each feature's log-odds.

        Both layers are linear, so averaging these is equivalent to averaging the embeddings first.
        """
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 2_000,
    max_bytes: int = 8 << 20,
    dimensions: int = 16,
    steps: int = 20_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model to ``labels`` (doc_id, quality) by stochastic gradient descent.

    Trains on untruncated texts, sampling at most ``max_rows`` and ``max_bytes`` per label, then
    corrects the bias for the true class priors. Null or conflicting labels are ignored, and
    duplicate rows count once. With no labels, the model scores every text 0.5.
    """
    sample = sample_by_label(documents, labels, "quality", max_rows, max_bytes)
    return fit_embeddings(sample, dimensions, steps, learning_rate, seed)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, from each row's full text.

    Null text is scored as empty text. Null ids and duplicate rows are scored like any other row.
    """
    spark = documents.sparkSession
    broadcast_log_odds = spark.sparkContext.broadcast(model.log_odds_by_feature())
    bias = model.bias

    def score_batch(texts: pa.Array) -> pa.Array:
        log_odds_sum, n_features = np.zeros((2, len(texts)))
        for features, offsets in subword_features(texts):
            log_odds_sum += reduce_rows(
                np.add, broadcast_log_odds.value.take(features), offsets
            )
            n_features += np.diff(offsets)
        return pa.array(
            softmax(np.outer(log_odds_sum / n_features, LABELS) + bias)[:, 1]
        )

    return documents.select(
        "doc_id", text_column(spark, score_batch, "double").alias("score")
    )


def subword_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield embedding indices and per-text offsets for each type of n-gram feature."""
    yield from character_ngrams(texts, CHAR_NGRAM_ORDERS, BUCKET_BITS)
    words = split_words(texts)
    hashes = words.hashes()

    def hash_word_ngrams(order: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(words.counts - order + 1, 0)
        return ngram_hashes(hashes, order)[
            concat_ranges(words.bounds[:-1], counts)
        ], lengths_to_offsets(counts)

    for order in WORD_NGRAM_ORDERS:
        ngrams, offsets = hash_word_ngrams(order)
        yield (ngrams >> (64 - BUCKET_BITS)).astype(np.intp), offsets

    ngrams, offsets = hash_word_ngrams(REPETITION_ORDER)
    text_idx = offsets_to_row_indices(offsets)
    salted_hashes = ngrams ^ mix_hash(text_idx)
    order = np.argsort(salted_hashes)
    repeat_counts = np.bincount(
        text_idx[order[~run_start_mask(salted_hashes[order])]], minlength=len(texts)
    )
    yield np.full(repeat_counts.sum(), REPETITION), lengths_to_offsets(repeat_counts)


def fit_embeddings(
    sample: LabelledSample, dimensions: int, steps: int, learning_rate: float, seed: int
) -> QualityModel:
    """Minimise cross-entropy with per-document SGD and a learning rate decaying linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((REPETITION + 1, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, len(LABELS))).astype(
        np.float32
    )
    bias = np.zeros(len(LABELS), np.float32)
    examples = list(_feature_weights(sample.texts))
    if not examples:
        return QualityModel(embeddings, output, bias)

    epochs = [
        rng.permutation(len(examples)) for _ in range(math.ceil(steps / len(examples)))
    ]
    for step, doc_idx in enumerate(np.concatenate(epochs)[:steps]):
        features, weights = examples[doc_idx]
        vectors = embeddings.take(features, axis=0)
        doc_vector = weights @ vectors
        error = softmax(doc_vector @ output + bias)
        error[sample.labels[doc_idx]] -= 1
        error *= learning_rate * (1 - step / steps)
        # Normalise the update so the mean embedding moves equally far for long and short texts.
        vectors -= np.outer(weights / (weights @ weights), output @ error)
        embeddings[features] = vectors
        output -= np.outer(doc_vector, error)
        bias -= error

    sampled_counts = np.bincount(sample.labels, minlength=len(LABELS))
    return QualityModel(
        embeddings, output, bias + np.log((sample.available + 1) / (sampled_counts + 1))
    )


def _feature_weights(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct features and their relative frequencies."""
    for rows in iter_chunks(texts):
        features_by_type = [
            np.split(ids, offsets[1:-1])
            for ids, offsets in subword_features(texts[rows])
        ]
        for parts in zip(*features_by_type):
            features, counts = np.unique(
                np.concatenate(parts).astype(np.int32), return_counts=True
            )
            yield features, (counts / counts.sum()).astype(np.float32)
