"""Find the candidate text spans that may contain a leaked benchmark item, with no false negatives.

Each kind of leak has a signature that can be indexed. A quotation contains one of the item's word
n-grams, and a paraphrase contains every n-gram of the answer. A copy missing up to ``m`` of the
item's words contains ``k`` of any ``m + k`` of them, so the rarest are indexed; the same applies to
a paraphrase whose answer is too short to form an n-gram. Rarity affects only cost, not the result.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from fareloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    ngram_hashes,
)
from fareloom.llm.overlap import ItemPattern

ANSWER_NGRAM_WORDS = 3
PREFILTER_BITS = 20
HITS_PER_BATCH = 1 << 19


class ItemLookup:
    """N-gram indexes for one or more items. ``rarity`` gives rarer word hashes a higher score."""

    def __init__(
        self, items: Sequence[ItemPattern], rarity: Callable[[np.ndarray], np.ndarray]
    ):
        quote_length = items[0].quoted
        window_sizes = np.array([item.reach for item in items])
        quote_ngrams = [ngram_hashes(item.words, quote_length) for item in items]
        answer_ngrams = [
            _rarest_ngram(item.answer, rarity(item.answer)) for item in items
        ]
        rare_words, min_hits = zip(
            *(_rarest_words(item, rarity(item.words)) for item in items)
        )
        single_hit = np.ones(len(items), int)
        self._clues = [
            _NgramIndex(quote_length, quote_ngrams, single_hit, window_sizes),
            _NgramIndex(ANSWER_NGRAM_WORDS, answer_ngrams, single_hit, window_sizes),
            _NgramIndex(1, rare_words, np.array(min_hits), window_sizes),
        ]

    def spans(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return (item, start, end) spans in the ragged word ``hashes``, each within one text."""
        candidates = (
            spans for index in self._clues for spans in index.spans(hashes, offsets)
        )
        return merge_spans(*np.vstack([np.empty((0, 3), int), *candidates]).T)


class _NgramIndex:
    """Index of each item's hashed n-grams. A match needs ``min_hits`` within the item's window."""

    def __init__(
        self,
        n: int,
        ngrams: Sequence[np.ndarray],
        min_hits: np.ndarray,
        window_sizes: np.ndarray,
    ):
        self._length = n
        self._needed = min_hits
        self._reach = window_sizes
        ngrams = [np.unique(item_ngrams) for item_ngrams in ngrams]
        self._runs = np.concatenate(ngrams)
        self._items = offsets_to_row_indices(lengths_to_offsets(list(map(len, ngrams))))
        self._sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self._sieve[self._runs >> 64 - PREFILTER_BITS] = True

    def spans(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        for items, positions in self._hits(hashes):
            last = np.arange(len(items)) + self._needed[items] - 1
            first = np.flatnonzero(last < len(items))
            first = first[items[first] == items[last[first]]]
            items, starts, ends = (
                items[first],
                positions[first],
                positions[last[first]] + self._length,
            )
            in_window = ends - starts <= self._reach[items]
            items, starts, ends = items[in_window], starts[in_window], ends[in_window]

            rows = np.searchsorted(offsets, starts, "right") - 1
            window_sizes = self._reach[items]
            text_starts, text_ends = offsets[rows], offsets[rows + 1]
            spans = (
                items,
                np.maximum(ends - window_sizes, text_starts),
                np.minimum(starts + window_sizes, text_ends),
            )
            yield merge_spans(*(column[ends <= text_ends] for column in spans))

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all hits as sorted (items, positions) arrays, in batches that never split an item."""
        ngrams = ngram_hashes(hashes, self._length)
        positions = np.flatnonzero(self._sieve[ngrams >> 64 - PREFILTER_BITS])
        positions = positions[np.argsort(ngrams[positions])]
        starts, ends = (
            np.searchsorted(ngrams[positions], self._runs, side)
            for side in ("left", "right")
        )
        items, starts, counts = (
            column[ends > starts] for column in (self._items, starts, ends - starts)
        )

        item_starts = np.flatnonzero(run_start_mask(items))
        batch_starts = item_starts[
            run_start_mask(lengths_to_offsets(counts)[item_starts] // HITS_PER_BATCH)
        ]
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            hits = np.repeat(items[batch] * len(hashes), counts[batch])
            hits += positions[concat_ranges(starts[batch], counts[batch])]
            yield np.divmod(np.sort(hits), len(hashes))


def _rarest_ngram(answer: np.ndarray, rarities: np.ndarray) -> np.ndarray:
    ngrams = ngram_hashes(answer, ANSWER_NGRAM_WORDS)
    scores = sum(rarities[i : i + len(ngrams)] for i in range(ANSWER_NGRAM_WORDS))
    return ngrams[np.argsort(-scores)[:1]]


def _rarest_words(item: ItemPattern, rarities: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the words to index and how many must occur in a leak that the other indexes miss."""
    min_overlap = (
        item.copied if len(item.answer) >= ANSWER_NGRAM_WORDS else item.reworded
    )
    min_hits = min(max(min_overlap // 4, 2), min_overlap)
    rarest_indices = np.argsort(-rarities)[: len(item.words) - min_overlap + min_hits]
    return ngram_hashes(item.words[rarest_indices], 1), min_hits


def merge_spans(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge each item's overlapping spans and return (item, start, end) rows."""
    stride = ends.max(initial=0) + 1
    starts = np.sort(items * stride + starts)
    ends = np.sort(items * stride + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return np.column_stack(
        [
            *np.divmod(starts[is_new_span], stride),
            ends[np.roll(is_new_span, -1)] % stride,
        ]
    )
