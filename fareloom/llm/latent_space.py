"""Latent semantic analysis of TF-IDF passages, using a randomised SVD computed on the executors.

A passage is two adjacent blocks of words, so passages overlap by half. Terms are hashed, so every
matrix a task returns has a fixed size. The passage-term matrix is never materialised: each task
multiplies its rows by a tall-skinny matrix, and the products are summed by tree aggregation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from fareloom.llm.corpus import sanitize_text
from fareloom.llm.tasks import sum_over_chunks
from fareloom.llm.words import Words, split_terms

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
TERM_BITS = 15
NO_TERM = 1 << TERM_BITS
NUM_TERMS = NO_TERM + 1
OVERSAMPLING = 8
BLOCKS_PER_BATCH = 512
TERMS_PER_SLICE = 2048
# Eigenvalues below this fraction of the largest are rounding noise from float32 sums.
RANK_TOLERANCE = 1e-5


class Passages:
    """Sparse passage-term count matrix for a batch of texts. A short text is a single passage."""

    def __init__(self, words: Words):
        self.hashes = words.hashes()
        block_counts = np.maximum(
            -(-words.counts // BLOCK_WORDS), 2 * (words.counts > 0)
        )
        block_offsets = lengths_to_offsets(block_counts)
        term_ids = np.full(block_offsets[-1] * BLOCK_WORDS, NO_TERM)
        term_ids[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, words.counts)] = (
            self.hashes >> 64 - TERM_BITS
        )
        self._terms = term_ids.reshape(-1, BLOCK_WORDS)

        passage_counts = np.maximum(block_counts - 1, 0)
        self._first_blocks = concat_ranges(block_offsets[:-1], passage_counts)
        self.texts = offsets_to_row_indices(lengths_to_offsets(passage_counts))
        self.starts = concat_ranges(0, passage_counts) * BLOCK_WORDS

    def __len__(self) -> int:
        return len(self.starts)

    def distinct_terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of distinct terms per selected passage, with ``NO_TERM`` in unused slots."""
        terms = np.hstack(
            [self._terms[self._first_blocks[indices] + half] for half in (0, 1)]
        )
        terms = np.sort(terms.astype(np.int32), axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
        return terms

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Return ``counts @ term_matrix``. The ``NO_TERM`` row of ``term_matrix`` must be zero."""
        block_sums = np.empty(
            (len(self._terms), term_matrix.shape[1]), term_matrix.dtype
        )
        for start in range(0, len(block_sums), BLOCKS_PER_BATCH):
            batch = slice(start, start + BLOCKS_PER_BATCH)
            term_matrix.take(self._terms[batch].T, axis=0).sum(
                axis=0, out=block_sums[batch]
            )
        return block_sums[self._first_blocks] + block_sums[self._first_blocks + 1]

    def add_transposed_times(self, passage_matrix: np.ndarray, acc: np.ndarray) -> None:
        """Add ``counts.T @ passage_matrix`` to ``acc`` in place."""
        block_matrix = np.zeros(
            (len(self._terms), passage_matrix.shape[1]), passage_matrix.dtype
        )
        block_matrix[self._first_blocks] = passage_matrix
        block_matrix[self._first_blocks + 1] += passage_matrix
        term_ids = self._terms.ravel()
        blocks_by_term = (
            np.argsort(term_ids.astype(np.uint16), kind="stable") // BLOCK_WORDS
        )
        term_counts = np.bincount(term_ids, minlength=NUM_TERMS)[:NO_TERM]
        term_offsets = lengths_to_offsets(term_counts)
        # Group terms by frequency so each group is a rectangular array that numpy sums in one call.
        for count in np.flatnonzero(np.bincount(term_counts)[1:]) + 1:
            terms = np.flatnonzero(term_counts == count)
            blocks = blocks_by_term[term_offsets[terms] + np.arange(count)[:, None]]
            acc[terms] += block_matrix.take(blocks, axis=0).sum(axis=0)


@dataclass(frozen=True)
class LatentSpace:
    idf: np.ndarray
    directions: np.ndarray
    """The leading right singular vectors, with shape (terms, dimensions)."""
    singular_values: np.ndarray

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each hashed word."""
        return self.idf[hashes >> 64 - TERM_BITS]

    def projection(self) -> np.ndarray:
        """Return the matrix that projects term counts to latent coordinates.

        The leading components, which hold half the spectral energy, mostly encode language and
        style. They are damped to the next singular value; otherwise all passages in the same
        language or style would look similar.
        """
        energy = np.cumsum(self.singular_values**2)
        cap = self.singular_values[energy >= energy.max(initial=0) / 2].max(initial=0)
        damping = np.minimum(cap / self.singular_values, 1)
        return (self.idf[:, None] * self.directions * damping).astype(
            np.float32, order="C"
        )


def embed_passages(passages: Passages, projection: np.ndarray) -> np.ndarray:
    vectors = passages.times(projection)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, np.finfo(np.float32).tiny)[:, None]


def fit_latent_space(
    documents: DataFrame,
    queries: DataFrame,
    rank: int = 96,
    passes: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Compute a truncated SVD of the TF-IDF matrix of all passages in both ``text`` columns.

    Rows are scaled so that the few ``queries`` have the same total weight as all ``documents``,
    which lets the space distinguish between queries. A random basis gets one cheap power iteration
    on the queries alone, then ``passes`` iterations on both tables. The last product also yields
    the decomposition.
    """
    text_dfs = [df.select(sanitize_text().alias("text")) for df in (documents, queries)]
    counts = [
        sum_over_chunks(df, _count_passages, (NUM_TERMS,), np.int64) for df in text_dfs
    ]
    idf = np.log((sum(counts)[NO_TERM] + 2) / (sum(counts) + 1))
    idf[NO_TERM] = 0
    weighted_dfs = [
        (df, 1 / max(count[NO_TERM], 1)) for df, count in zip(text_dfs, counts)
    ]

    basis = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, rank + OVERSAMPLING), np.float32
    )
    product = _gram_product(weighted_dfs[1:], idf, basis)
    product += basis * (
        max(np.linalg.norm(product), 1) / (1000 * np.linalg.norm(basis))
    )
    for _ in range(passes):
        basis = _orthonormalize(product)
        product = _gram_product(weighted_dfs, idf, basis)
    eigenvectors, eigenvalues = _nystrom_eigenvectors(basis, product)
    return LatentSpace(idf, eigenvectors[:, :rank], np.sqrt(eigenvalues[:rank]))


def _count_passages(counts: np.ndarray, chunk: pa.RecordBatch) -> None:
    passages = Passages(split_terms(chunk["text"]))
    counts[:NO_TERM] += np.bincount(
        passages.distinct_terms().ravel(), minlength=NUM_TERMS
    )[:NO_TERM]
    counts[NO_TERM] += len(passages)


def _gram_product(
    weighted_dfs: Sequence[tuple[DataFrame, float]], idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return ``A.T @ A @ basis``, where ``A`` is the TF-IDF matrix of the weighted DataFrames."""
    sc = weighted_dfs[0][0].sparkSession.sparkContext
    idf_weights = idf[:, None].astype(np.float32)
    broadcast_basis = sc.broadcast(idf_weights * basis)

    def add_chunk(acc: np.ndarray, chunk: pa.RecordBatch) -> None:
        passages = Passages(split_terms(chunk["text"]))
        passages.add_transposed_times(passages.times(broadcast_basis.value), acc)

    product = np.zeros_like(basis)
    for df, weight in weighted_dfs:
        product += weight * sum_over_chunks(
            df, add_chunk, basis.shape, np.float32, chunk_bytes=2 << 20
        )
    broadcast_basis.destroy()
    product *= idf_weights
    return product


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalise the columns of ``matrix`` in place, zeroing those in excess of its rank."""
    values, vectors = np.linalg.eigh(_inner_products(matrix, matrix))
    above_noise = values > np.finfo(np.float32).eps ** 2 * values.max(initial=0)
    return _matmul_in_place(
        matrix, vectors / np.sqrt(np.where(above_noise, values, np.inf))
    )


def _term_slices() -> Iterator[slice]:
    """Yield row slices so that float32 term matrices are upcast to float64 one slice at a time."""
    return (
        slice(start, start + TERMS_PER_SLICE)
        for start in range(0, NUM_TERMS, TERMS_PER_SLICE)
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(left[terms].T.astype(float) @ right[terms] for terms in _term_slices())


def _matmul_in_place(matrix: np.ndarray, transform: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ transform``, overwriting the leading columns of ``matrix``."""
    result = matrix[:, : transform.shape[1]]
    for terms in _term_slices():
        result[terms] = matrix[terms] @ transform
    return result


def _nystrom_eigenvectors(
    basis: np.ndarray, product: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate a Gram matrix's eigenpairs, largest first, from its product with ``basis``.

    The eigenvectors overwrite ``product``.
    """
    values, vectors = _leading_eigenpairs(_inner_products(basis, product))
    factor = _matmul_in_place(product, vectors / np.sqrt(values))
    values, vectors = _leading_eigenpairs(_inner_products(factor, factor))
    return _matmul_in_place(factor, vectors / np.sqrt(values)), values


def _leading_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    leading_idx = np.flatnonzero(values > RANK_TOLERANCE * values.max(initial=0))[::-1]
    return values[leading_idx], vectors[:, leading_idx]
