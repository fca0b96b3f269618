"""Find text spans that are similar to a benchmark item in a latent semantic space."""

from collections.abc import Iterator

import numpy as np

from fareloom.llm.item_lookup import merge_spans
from fareloom.llm.latent_space import LatentSpace, Passages, embed_passages

COSINES_PER_BATCH = 1 << 18
PAIRS_PER_BATCH = 1 << 13
TERM_CLASSES = 1024


class LatentSearch:
    """Brute-force cosine similarity search between text passages and the passages of ``items``.

    Unrelated passages can look similar in a low-rank space, so a pair that reaches ``min_cosine``
    must also share ``min_term_share`` of the item passage's terms, weighted by IDF.
    """

    def __init__(
        self,
        items: Passages,
        space: LatentSpace,
        min_cosine: float,
        min_term_share: float,
    ):
        self._projection = space.projection()
        self._min_cosine = min_cosine
        self._vectors = embed_passages(items, self._projection)
        self._items = items.texts
        self._starts = items.starts

        terms = items.distinct_terms()
        self._idf = space.idf.astype(np.float32)
        self._has_term = np.zeros((len(terms), TERM_CLASSES), bool)
        np.put_along_axis(self._has_term, terms % TERM_CLASSES, True, axis=1)
        self._least_shared = min_term_share * self._idf[terms].sum(axis=1)

    def spans(
        self,
        passages: Passages,
        offsets: np.ndarray,
        item_lengths: np.ndarray,
        window_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return candidate spans as (item, start, end) rows, indexing the texts' flattened words.

        Each similar pair gives an estimated position for the item. Its span covers every window
        of the item's window size that contains the item at that position, clipped to one text.
        """
        span_batches = [np.empty((0, 3), int)]
        for passage_idx, target_idx in self._close_pairs(passages):
            terms = passages.distinct_terms(passage_idx)
            is_shared = self._has_term.take(
                target_idx[:, None] * TERM_CLASSES + terms % TERM_CLASSES
            )
            is_match = (self._idf.take(terms) * is_shared).sum(
                axis=1
            ) >= self._least_shared[target_idx]
            passage_idx = passage_idx[is_match]
            target_idx = target_idx[is_match]

            text_idx = passages.texts[passage_idx]
            item_idx = self._items[target_idx]
            text_starts = offsets[text_idx]
            text_ends = offsets[text_idx + 1]
            starts = (
                text_starts + passages.starts[passage_idx] - self._starts[target_idx]
            )
            ends = np.minimum(starts + window_sizes[item_idx], text_ends)
            starts = np.maximum(
                starts + item_lengths[item_idx] - window_sizes[item_idx], text_starts
            )
            span_batches.append(merge_spans(item_idx, starts, ends))
        return merge_spans(*np.vstack(span_batches).T)

    def cosines(self, span_passages: Passages, item_idx: np.ndarray) -> list[float]:
        """Return the maximum cosine similarity between each span's passages and its item's."""
        vectors = embed_passages(span_passages, self._projection)
        vectors = np.split(vectors, np.flatnonzero(span_passages.starts == 0)[1:])
        item_slices = map(
            slice, *np.searchsorted(self._items, [item_idx, item_idx + 1])
        )
        return [
            float((span @ self._vectors[rows].T).max())
            for span, rows in zip(vectors, item_slices)
        ]

    def _close_pairs(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (text passage, item passage) indices that reach ``min_cosine``."""
        vectors = embed_passages(passages, self._projection)
        n_targets = len(self._vectors)
        batch_size = max(COSINES_PER_BATCH // max(n_targets, 1), 64)
        for start in range(0, len(vectors), batch_size):
            hits = np.flatnonzero(
                vectors[start : start + batch_size] @ self._vectors.T
                >= self._min_cosine
            )
            for offset in range(0, len(hits), PAIRS_PER_BATCH):
                yield np.divmod(
                    hits[offset : offset + PAIRS_PER_BATCH] + start * n_targets,
                    n_targets,
                )
