"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fareloom.llm.arrays import reduce_rows, softmax
from fareloom.llm.corpus import sanitize_text
from fareloom.llm.tasks import sum_over_chunks, text_column
from fareloom.llm.words import character_ngrams

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NGRAM_ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    """Shape (languages, buckets). Buckets unseen in training are 0 and favour no language."""

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            confidence = self._confidence(texts.filter(has_letters))
            predictions[has_letters] = np.array(self.languages, object)[
                confidence.argmax(axis=1)
            ]
            scores[has_letters] = confidence.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions), scores], ["lang_pred", "score"]
        )

    def _confidence(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix of posteriors, scaled by each text's n-gram coverage."""
        log_likelihood = np.zeros((len(texts), len(self.languages)))
        num_seen, num_ngrams = np.zeros((2, len(texts)))
        for buckets, offsets in character_ngrams(
            pc.utf8_lower(texts), NGRAM_ORDERS, BUCKET_BITS
        ):
            for language_idx, weights in enumerate(self.log_probabilities):
                ngram_log_probs = weights.take(buckets)
                log_likelihood[:, language_idx] += reduce_rows(
                    np.add, ngram_log_probs, offsets
                )
            num_seen -= reduce_rows(np.add, np.sign(ngram_log_probs), offsets)
            num_ngrams += reduce_rows(
                np.add, (buckets < NUM_BUCKETS).astype(np.int32), offsets
            )
        # Each character is counted once per n-gram order, so rescale to avoid overconfidence.
        posterior = softmax((log_likelihood + self.log_priors) / len(NGRAM_ORDERS))
        return posterior * np.minimum(num_seen / num_ngrams, 1)[:, None]


def train_language_model(
    documents: DataFrame, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Train a model by counting the n-grams of all ``documents`` (text, lang) on the executors.

    Rows with a null language or no letters are ignored; duplicate rows count each time. The model
    uses half a megabyte per language, and more than ``max_languages`` raises a ``ValueError``.
    """
    examples = documents.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN))
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages")
    language_to_row = {language: row for row, language in enumerate(doc_counts)}

    def count_ngrams(counts: np.ndarray, chunk: pa.RecordBatch) -> None:
        for language in chunk["lang"].unique():
            texts = pc.utf8_lower(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            for buckets, _ in character_ngrams(texts, NGRAM_ORDERS, BUCKET_BITS):
                np.add.at(counts[language_to_row[language.as_py()]], buckets, 1)

    counts = sum_over_chunks(
        examples, count_ngrams, (len(doc_counts), NUM_BUCKETS + 1), np.int64
    )
    seen_buckets = np.flatnonzero(counts[:, :NUM_BUCKETS].any(axis=0))
    smoothed = counts[:, seen_buckets] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    priors = np.array(
        [num_docs / sum(doc_counts.values()) for num_docs in doc_counts.values()]
    )
    return LanguageModel(tuple(doc_counts), np.log(priors), log_probabilities)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, including duplicates and null IDs.

    The score is the language's posterior times the fraction of the text's n-grams seen in training,
    so text in an unknown script scores low. Ties are broken by language name. Null texts and texts
    with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep the rows, unchanged, whose language is identified with at least ``min_score``."""
    prediction = _predict_language(documents, model)
    return documents.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return text_column(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
