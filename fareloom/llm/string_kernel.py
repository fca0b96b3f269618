"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nyström approximation.

The similarity of two words is based on their common subsequences, with a decay factor applied for
each skipped character. Subsequences with more than a few skips contribute little and are pruned.
The rest can be enumerated for a whole batch of words at once, which is far cheaper than pairwise
dynamic programming.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from fareloom.llm.arrays import (
    GOLDEN_RATIO,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    run_start_mask,
)
from fareloom.llm.words import to_code_points, pad_texts

WORDS_PER_BATCH = 1024
HASH_BITS = 44
SKIP_BITS = 4
WORD_BITS = 64 - HASH_BITS - SKIP_BITS


@dataclass(frozen=True)
class SparseRows:
    """CSR-style sparse matrix with one row per word and columns keyed by subsequence hash."""

    keys: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def inner_products(self, other: "SparseRows") -> np.ndarray:
        sort_order = np.argsort(other.keys)
        keys = other.keys[sort_order]
        values = other.values[sort_order]
        columns = offsets_to_row_indices(other.bounds)[sort_order]
        match_starts = np.searchsorted(keys, self.keys)
        match_counts = np.searchsorted(keys, self.keys, "right") - match_starts
        matches = concat_ranges(match_starts, match_counts)
        flat_indices = (
            np.repeat(offsets_to_row_indices(self.bounds) * len(other), match_counts)
            + columns[matches]
        )
        products = np.repeat(self.values, match_counts) * values[matches]
        return np.bincount(flat_indices, products, len(self) * len(other)).reshape(
            len(self), len(other)
        )


@dataclass(frozen=True)
class SubsequenceKernel:
    """Subsequence kernel normalised to self-similarity 1. Word boundaries count as characters."""

    lengths: tuple[int, ...] = (3, 4)
    most_skipped: int = 2
    decay: float = 0.8

    def features(self, words: pa.Array) -> SparseRows:
        """Return L2-normalised feature vectors whose inner products are the kernel values."""
        if len(words) >> WORD_BITS:
            raise ValueError("Too many words for one batch")
        code_points, bounds = to_code_points(pad_texts(words, " ", " "))
        word_indices = offsets_to_row_indices(bounds)
        remaining_chars = bounds[1:][word_indices] - np.arange(len(code_points))
        word_tags = word_indices.astype(np.uint64) << HASH_BITS + SKIP_BITS
        chars = np.pad(
            code_points.astype(np.uint64), (0, max(self.lengths) + self.most_skipped)
        )

        entry_arrays = []
        prefixes = [(chars[: len(code_points)] * GOLDEN_RATIO, 0)]
        for length in range(2, max(self.lengths) + 1):
            prefixes = [
                (
                    _extend_hashes(
                        hashes, chars[length - 1 + skips :][: len(code_points)]
                    ),
                    skips,
                )
                for hashes, prefix_skips in prefixes
                for skips in range(prefix_skips, self.most_skipped + 1)
            ]
            for hashes, skips in prefixes if length in self.lengths else ():
                entries = (
                    word_tags
                    | (hashes >> 64 - HASH_BITS << SKIP_BITS)
                    | np.uint64(skips)
                )
                entry_arrays.append(entries.compress(remaining_chars >= length + skips))
        return self._unit_rows(np.sort(np.concatenate(entry_arrays)), len(words))

    def matrix(self, words: pa.Array, landmarks: SparseRows) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        batch_size = WORDS_PER_BATCH // 4
        batches = [
            self.features(words[i : i + batch_size])
            for i in range(0, len(words), batch_size)
        ]
        return np.vstack([batch.inner_products(landmarks) for batch in batches])

    def _unit_rows(self, entries: np.ndarray, num_words: int) -> SparseRows:
        weights = self.decay ** np.arange(1 << SKIP_BITS)
        subsequences = (entries >> SKIP_BITS).view(np.int64)
        is_first = run_start_mask(subsequences)
        skips = entries.view(np.int64) & (1 << SKIP_BITS) - 1
        values = np.bincount(np.cumsum(is_first) - 1, weights[skips])
        subsequences = subsequences[is_first]
        bounds = np.searchsorted(subsequences, np.arange(num_words + 1) << HASH_BITS)
        norms = np.sqrt(reduce_rows(np.add, values * values, bounds))
        values = values / np.repeat(norms, np.diff(bounds))
        return SparseRows(subsequences & (1 << HASH_BITS) - 1, values, bounds)


class NystromBasis:
    """Feature map whose inner products approximate the kernel and are exact at the landmarks."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: pa.Array):
        self._kernel = kernel
        self._landmarks = kernel.features(landmarks)
        eigvals, eigvecs = np.linalg.eigh(kernel.matrix(landmarks, self._landmarks))
        self._whitening = eigvecs[:, eigvals > 1e-9] / np.sqrt(eigvals[eigvals > 1e-9])

    def coordinates(self, words: pa.Array) -> np.ndarray:
        return self._kernel.matrix(words, self._landmarks) @ self._whitening

    def function(self, weights: np.ndarray, bias: float) -> "KernelExpansion":
        """Return ``coordinates(words) @ weights + bias`` as a landmark kernel expansion."""
        landmarks = self._landmarks
        coefficients = np.repeat(self._whitening @ weights, np.diff(landmarks.bounds))
        keys, key_indices = np.unique(landmarks.keys, return_inverse=True)
        key_weights = np.bincount(
            key_indices, coefficients * landmarks.values, len(keys) + 1
        )
        return KernelExpansion(self._kernel, pd.Index(keys), key_weights, bias)


@dataclass(frozen=True)
class KernelExpansion:
    """Weighted sum of landmark vectors, precomputed so scoring cost is independent of their count."""

    kernel: SubsequenceKernel
    keys: pd.Index
    weights: np.ndarray
    """One weight per key, plus a trailing zero for subsequences that occur in no landmark."""
    bias: float

    def __call__(self, words: pa.Array) -> np.ndarray:
        scores = np.full(len(words), self.bias, float)
        for start in range(0, len(words), WORDS_PER_BATCH):
            features = self.kernel.features(words[start : start + WORDS_PER_BATCH])
            terms = self.weights[self.keys.get_indexer(features.keys)] * features.values
            scores[start : start + WORDS_PER_BATCH] += reduce_rows(
                np.add, terms, features.bounds
            )
        return scores


def _extend_hashes(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 29) + chars) * GOLDEN_RATIO
