"""FM-index over many short sequences, with matching statistics computed by backward search."""

import numpy as np

from fareloom.llm.arrays import lengths_to_offsets, run_start_mask
from fareloom.llm.wavelet_tree import WaveletTree

SENTINEL = 0


class FMIndex:
    """Index of ragged sequences of small non-negative symbols. Matches never span two sequences.

    Neither the text nor its suffix array is stored. One wavelet tree holds the Burrows-Wheeler
    transform, and a second answers range-minimum queries over the suffix positions.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.append(
            np.insert(symbols.astype(np.int32) + 1, offsets[1:-1], SENTINEL),
            np.int32(SENTINEL),
        )
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._positions = WaveletTree(
            lengths_to_offsets(text != SENTINEL)[suffix_array].astype(np.int32)
        )

        frequencies = np.bincount(text)
        alphabet = np.arange(len(frequencies), dtype=np.int32)
        leaf_starts = self._transform.descend(alphabet, np.zeros_like(alphabet))
        self._leaf_to_row = (lengths_to_offsets(frequencies)[:-1] - leaf_starts).astype(
            np.int32
        )
        self._shared = _build_lcp_array(text, suffix_array)
        self._enclosing = _build_lcp_intervals(self._shared)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query sequences.

        Only occurrences that start at an indexed position below ``limits`` count. Within a query
        sequence, the limit must either stay at the end of an indexed sequence or increase by one
        per symbol. All sequences are searched together from right to left: a match is extended by
        one symbol if possible, and otherwise falls back to its longest prefix with more occurrences.
        """
        statistics = np.zeros(len(symbols), np.int32)
        symbols = symbols.astype(np.int32) + 1
        cursor, starts = offsets[1:] - 1, offsets[:-1]
        ranges = np.tile(np.array([[0], [self._size]], np.int32), len(cursor))
        lengths = np.zeros(len(cursor), np.int32)
        while len(active := np.flatnonzero(cursor >= starts)):
            cursor, starts, lengths, ranges = (
                x.take(active, -1) for x in (cursor, starts, lengths, ranges)
            )
            extended, new_ranges = self._extend(ranges, symbols[cursor], limits[cursor])
            needs_fallback = lengths > 0
            needs_fallback[extended] = False
            ranges[:, extended] = new_ranges
            lengths[extended] += 1
            ranges[:, needs_fallback], lengths[needs_fallback] = self._parents(
                ranges[:, needs_fallback]
            )
            statistics[cursor] = lengths
            cursor = cursor - ~needs_fallback
        return statistics

    def _extend(
        self, ranges: np.ndarray, symbols: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step; return the extended matches' indices and new ranges."""
        in_alphabet = symbols < len(self._leaf_to_row)
        new_ranges = (
            self._transform.descend(symbols, ranges)
            + self._leaf_to_row[symbols * in_alphabet]
        )
        occurrences = (new_ranges[1] - new_ranges[0]) * in_alphabet
        # If every occurrence extends with the symbol, so does the earliest: skip the limit check.
        is_extended = occurrences == ranges[1] - ranges[0]
        narrowed = np.flatnonzero((occurrences > 0) & ~is_extended)
        is_extended[narrowed] = (
            self._positions.minimum(new_ranges.take(narrowed, 1)) < limits[narrowed]
        )
        return np.flatnonzero(is_extended), new_ranges.compress(is_extended, 1)

    def _parents(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        boundary = np.where(
            self._shared[ranges[0]] >= self._shared[ranges[1]], ranges[0], ranges[1]
        )
        return self._enclosing.take(boundary, 1), self._shared[boundary]


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting only the tied suffixes in each round."""
    is_sentinel = text == SENTINEL
    keys = np.where(
        is_sentinel, np.cumsum(is_sentinel), text + np.count_nonzero(is_sentinel)
    )
    order = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = np.zeros(len(text), np.int64)
    prefix_len = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied[key_order]]
        is_group_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = ranks[order[tied]] * len(text) + ranks[order[tied] + prefix_len]
        prefix_len *= 2
    return order


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.int32)
    rows = np.arange(1, len(text))
    prev_pos = suffix_array[:-1]
    curr_pos = suffix_array[1:]
    while len(rows):
        symbols = text[prev_pos]
        matching = np.flatnonzero((symbols == text[curr_pos]) & (symbols != SENTINEL))
        rows = rows[matching]
        prev_pos = prev_pos[matching] + 1
        curr_pos = curr_pos[matching] + 1
        lcp[rows] += 1
    return lcp.astype(np.min_scalar_type(lcp.max()))


def _build_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """For each adjacent suffix pair, return the range of all suffixes with their common prefix."""
    intervals = np.tile(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp))
    for depth in np.flatnonzero(np.bincount(lcp))[1:]:
        in_interval = lcp >= depth
        boundaries = np.flatnonzero(in_interval[1:] != in_interval[:-1])
        rows = np.flatnonzero(lcp == depth)
        end_idx = np.searchsorted(boundaries, rows)
        intervals[0, rows], intervals[1, rows] = (
            boundaries[end_idx - 1],
            boundaries[end_idx] + 1,
        )
    return intervals
