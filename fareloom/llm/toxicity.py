"""Toxicity scoring using a support vector machine with a subsequence string kernel.

A single insult makes a sentence or document toxic regardless of its length, so each text takes the
maximum score of its spans. A span is a word stripped of punctuation, or a word spelled out letter
by letter. The kernel's gapped subsequences make it robust to inserted letters.

The model is trained as a multiple-instance SVM on labelled sentences: all spans of a clean sentence
are negatives, and a toxic sentence is represented by its highest-scoring span under the current
model. The Nystrom landmarks are those positive spans and the hard negatives most similar to them.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fareloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_start_mask,
    find_true_runs,
)
from fareloom.llm.labelled import sample_by_label
from fareloom.llm.string_kernel import (
    WORDS_PER_BATCH,
    KernelExpansion,
    NystromBasis,
    SubsequenceKernel,
)
from fareloom.llm.tasks import text_column
from fareloom.llm.words import split_words

SENTENCE_END = re.compile(r"(?<=\w\w[.!?])\s+|\n")
NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
MIN_SPELLED_OUT_LETTERS = 3
MAX_SPAN_LENGTH = 32
LONG_WORD_WINDOW = 12
SENTENCES_PER_TEXT = 4
HARD_NEGATIVES = 2_000
AUGMENTED_WORDS = 100
# Never occurs in a span, so it acts as a placeholder for any letter that is not part of the insult.
NOISE_CHAR = "?"
CHUNK_BYTES = 8 << 20
# The maximum over hundreds of clean spans can slightly exceed the SVM decision boundary at 0, so a
# score of 0.5 is calibrated to lie halfway between it and the toxic examples' margin of 1.
DECISIVE_MARGIN = 0.5
MARGIN_SLOPE = 4.0

_SUBSTRING_KERNEL = SubsequenceKernel(lengths=(4, 5, 6, 7, 8), most_skipped=0)


@dataclass(frozen=True)
class Spans:
    """A vocabulary of distinct spans, plus the span index and text index of each occurrence."""

    vocabulary: pa.Array
    spans: np.ndarray
    texts: np.ndarray

    def highest(self, scores: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the maximum span score of each text, or ``-inf`` for texts with no spans."""
        max_scores = np.full(num_texts, -np.inf)
        np.maximum.at(max_scores, self.texts, scores[self.spans])
        return max_scores

    def best(self, scores: np.ndarray, text_mask: np.ndarray) -> np.ndarray:
        """Return the top-scoring span of each text in ``text_mask``, skipping texts with none."""
        span_ids = self.spans[text_mask[self.texts]]
        text_ids = self.texts[text_mask[self.texts]]
        order = np.lexsort([span_ids, -scores[span_ids], text_ids])
        return span_ids[order[run_start_mask(text_ids[order])]]


@dataclass(frozen=True)
class ToxicityModel:
    margin: KernelExpansion | None
    """The SVM decision function, or None if the training data lacked toxic or clean examples."""

    def score(self, texts: pa.Array) -> pa.Array:
        if self.margin is None:
            return pa.array(np.zeros(len(texts)))
        spans = find_spans(texts)
        max_margins = spans.highest(self.margin(spans.vocabulary), len(texts))
        return pa.array(
            0.5 + np.tanh(MARGIN_SLOPE * (max_margins - DECISIVE_MARGIN) / 2) / 2
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3_000,
    max_bytes: int = 4 << 20,
    landmarks: int = 768,
) -> ToxicityModel:
    """Fit the SVM to ``labels`` (doc_id, toxic). Texts may be sentences or longer documents.

    Training samples whole texts, up to ``max_rows`` and ``max_bytes`` per label. Null or
    conflicting labels are dropped, and duplicate rows count once. If either the toxic or the clean
    class has no examples, the model scores every text 0.
    """
    sample = sample_by_label(documents, labels, "toxic", max_rows, max_bytes)
    return fit_sentences(*label_sentences(sample.texts, sample.labels == 1), landmarks)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row; 0.5 or above counts as toxic.

    Every span in the text is scored. Null texts and texts without letters score 0. Rows with null
    ids and duplicate rows are scored like any other.
    """
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score = text_column(
        spark, lambda texts: model_bc.value.score(texts), "double", CHUNK_BYTES
    )
    return documents.select("doc_id", score.alias("score"))


def find_spans(texts: pa.Array) -> Spans:
    """Tokenize texts into lowercase, letter-only spans.

    Runs of single letters are also joined into one word, and long words are split into windows.
    """
    words = split_words(texts)
    word_ids, distinct_words = words.numbered()
    lowercased = pc.utf8_lower(pc.ascii_rtrim(distinct_words, " "))
    normalized = pc.replace_substring_regex(lowercased, NON_LETTER_PATTERN, "")
    lengths = pc.utf8_length(normalized).to_numpy()[word_ids]
    text_ids = offsets_to_row_indices(words.bounds)

    run_text_ids, starts, ends = find_true_runs(lengths == 1, words.bounds)
    is_word = ends - starts >= MIN_SPELLED_OUT_LETTERS
    run_text_ids, starts, sizes = (
        run_text_ids[is_word],
        starts[is_word],
        (ends - starts)[is_word],
    )
    letters = normalized.take(
        word_ids[concat_ranges(words.bounds[run_text_ids] + starts, sizes)]
    )
    runs = pa.LargeListArray.from_arrays(lengths_to_offsets(sizes), letters)
    joined_runs = pc.binary_join(runs, pa.scalar("", normalized.type))

    candidates = pa.concat_arrays([normalized, joined_runs])
    ids = np.concatenate([word_ids, len(normalized) + np.arange(len(joined_runs))])
    spans, counts = _split_long_words(candidates)
    encoded = spans.dictionary_encode()
    return Spans(
        encoded.dictionary,
        encoded.indices.to_numpy()[
            concat_ranges(lengths_to_offsets(counts)[ids], counts[ids])
        ],
        np.repeat(np.concatenate([text_ids, run_text_ids]), counts[ids]),
    )


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into labelled training sentences.

    All sentences of a clean text are kept. A toxic text contributes its top-ranked sentence by
    evidence score, plus the next few if their evidence is strong.
    """
    per_text = [SENTENCE_END.split(text) for text in texts.to_pylist()]
    per_text = pa.array(per_text, pa.list_(pa.string()))
    sentences = per_text.flatten()
    offsets = per_text.offsets.to_numpy()
    spans = find_spans(sentences)
    text_ids = offsets_to_row_indices(offsets)
    spans_by_text = Spans(spans.vocabulary, spans.spans, text_ids[spans.texts])
    evidence = spans.highest(_evidence(spans_by_text, is_toxic), len(sentences))
    rank = np.empty(len(sentences), int)
    rank[np.lexsort([-evidence, text_ids])] = concat_ranges(0, np.diff(offsets))

    in_toxic_text = is_toxic[text_ids]
    is_strong = evidence > (1 + in_toxic_text.sum() / max(len(sentences), 1)) / 2
    keep_mask = ~in_toxic_text | (rank == 0) | (is_strong & (rank < SENTENCES_PER_TEXT))
    return sentences.filter(keep_mask), in_toxic_text[keep_mask]


def fit_sentences(
    sentences: pa.Array,
    is_toxic: np.ndarray,
    landmarks: int = 768,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 10.0,
    num_iterations: int = 3,
) -> ToxicityModel:
    """Fit the model by alternating between selecting training spans and solving the SVM."""
    spans = find_spans(sentences)
    clean_counts = np.bincount(
        spans.spans[~is_toxic[spans.texts]], minlength=len(spans.vocabulary)
    )
    clean_ids = np.flatnonzero(clean_counts)
    if not len(clean_ids) or not is_toxic[spans.texts].any():
        return ToxicityModel(None)

    scores = _evidence(spans, is_toxic)
    negatives = clean_ids[:0]
    for iteration in range(1, num_iterations + 1):
        positives, counts = np.unique(spans.best(scores, is_toxic), return_counts=True)
        hard_negatives = clean_ids[
            np.argsort(-scores[clean_ids], kind="stable")[:HARD_NEGATIVES]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        landmark_ids = positives[np.argsort(-counts, kind="stable")][: landmarks // 2]
        similarity = kernel.matrix(
            spans.vocabulary.take(negatives),
            kernel.features(spans.vocabulary.take(landmark_ids)),
        )
        nearest_negatives = negatives[
            np.argsort(-similarity.max(axis=1), kind="stable")
        ]
        landmark_ids = np.union1d(
            landmark_ids, nearest_negatives[: landmarks - len(landmark_ids)]
        )
        basis = NystromBasis(kernel, spans.vocabulary.take(landmark_ids))
        variants, weights = _augment_with_insertions(
            spans.vocabulary.take(positives), counts
        )
        words = pa.concat_arrays([variants, spans.vocabulary.take(negatives)])
        features = basis.coordinates(words)
        labels = np.repeat([1.0, -1.0], [len(variants), len(negatives)])
        costs = cost * np.concatenate([weights, clean_counts[negatives]])
        decision_function = basis.function(*solve_svm(features, labels, costs))
        if iteration < num_iterations:
            scores = decision_function(spans.vocabulary)
    return ToxicityModel(decision_function)


def solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by damped Newton steps; return weights and bias."""
    features = np.hstack([features, np.ones((len(features), 1))])

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = labels * (features @ weights) < 1
        scaled = features[is_support].T * costs[is_support]
        target = np.linalg.solve(
            scaled @ features[is_support] + np.eye(len(weights)),
            scaled @ labels[is_support],
        )
        new_weights = min(
            (weights + (target - weights) / 2**n for n in range(8)), key=objective
        )
        if objective(new_weights) >= (1 - 1e-4) * objective(weights):
            return new_weights[:-1], float(new_weights[-1])
        weights = new_weights


def _augment_with_insertions(
    words: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words plus noisy variants of the most frequent ones, with sample weights.

    Each variant has ``NOISE_CHAR`` inserted at one interior position. This forces the SVM to use
    gapped subsequences, which it has no reason to do on the original examples alone.
    """
    variants = words.to_pylist()
    weights = counts.tolist()
    for word_id in np.argsort(-counts, kind="stable")[:AUGMENTED_WORDS]:
        word = variants[word_id]
        for position in range(1, len(word) if counts[word_id] > 1 else 0):
            variants.append(word[:position] + NOISE_CHAR + word[position:])
            weights.append(counts[word_id] / len(word))
    return pa.array(variants, words.type), np.array(weights)


def _split_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the spans of all words in order, and the span count per word.

    Empty words produce no spans, and long words produce several overlapping windows.
    """
    lengths = pc.utf8_length(words).to_numpy()
    stride = LONG_WORD_WINDOW // 3
    is_long = lengths > MAX_SPAN_LENGTH
    counts = np.where(
        is_long, -(-(lengths - LONG_WORD_WINDOW) // stride) + 1, lengths > 0
    )
    windows = [
        word[start : start + LONG_WORD_WINDOW]
        for word in words.filter(is_long).to_pylist()
        for start in range(0, len(word) - LONG_WORD_WINDOW + stride, stride)
    ]
    indices = np.repeat(np.arange(len(words)), counts)
    indices[is_long[indices]] = len(words) + np.arange(len(windows))
    return (
        pa.concat_arrays([words, pa.array(windows, words.type)]).take(indices),
        counts,
    )


def _evidence(spans: Spans, is_toxic: np.ndarray) -> np.ndarray:
    """Compute initial span scores from the substring most strongly associated with toxic texts."""
    vocab_size = len(spans.vocabulary)
    if not vocab_size:
        return np.zeros(0)
    pair_keys = np.sort(spans.texts * vocab_size + spans.spans)
    text_ids, span_ids = np.divmod(pair_keys[run_start_mask(pair_keys)], vocab_size)
    batches = [
        _SUBSTRING_KERNEL.features(spans.vocabulary[start : start + WORDS_PER_BATCH])
        for start in range(0, vocab_size, WORDS_PER_BATCH)
    ]
    counts = np.concatenate([np.diff(batch.bounds) for batch in batches])
    substrings = pa.array(
        np.concatenate([batch.keys for batch in batches])
    ).dictionary_encode()
    substring_ids = substrings.indices.to_numpy()
    toxic_counts, total_counts = (
        np.bincount(
            substring_ids, np.repeat(np.bincount(span_ids, weights, vocab_size), counts)
        )
        for weights in (is_toxic[text_ids], None)
    )
    # Lower bound of the Wilson score interval (z = 2) for the proportion of toxic texts.
    spread = 2 * np.sqrt(
        toxic_counts * (total_counts - toxic_counts) / total_counts + 1
    )
    lower_bound = (toxic_counts + 2 - spread) / (total_counts + 4)
    return reduce_rows(
        np.maximum, lower_bound[substring_ids], lengths_to_offsets(counts)
    )
