"""Byte-pair encoding (BPE) merges of adjacent symbols into vocabulary pieces, highest score first.

Each segment has a priority queue of the adjacent pairs that form a piece, ordered by the piece's
score and then by position. The top pair is merged and its two new neighbouring pairs are queued,
until the queue is empty. Nearly all segments are short, and those are vectorised as rows of a
matrix. Long segments use a heap, which keeps the running time near linear.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from fareloom.llm.arrays import concat_ranges

TOMBSTONE = -1
MAX_MATRIX_SEGMENT_LENGTH = 64
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Maps a pair of adjacent symbols to the merged piece and its priority (rank by score)."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._stride = len(scores)
        merges = {
            ids[piece[:split]] * self._stride + ids[piece[split:]]: merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._results = np.array([*merges.values(), TOMBSTONE], np.int32)
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._priorities = np.append(ranks[self._results[:-1]], _NO_MERGE).astype(
            np.int32
        )
        self._by_pair = dict(
            zip(merges, zip(self._priorities.tolist(), merges.values()))
        )

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge each segment and return the piece id starting at each position, or ``TOMBSTONE``."""
        pieces = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for length in np.unique(lengths[lengths > 1]).tolist():
            starts = offsets[:-1][lengths == length]
            indices = concat_ranges(starts, np.full(len(starts), length))
            segments = pieces[indices].reshape(-1, length)
            if length <= MAX_MATRIX_SEGMENT_LENGTH:
                pieces[indices] = self._merge_together(segments).ravel()
            else:
                pieces[indices] = np.ravel(
                    [self._merge_alone(segment) for segment in segments.tolist()]
                )
        return pieces

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = np.where((left | right) < 0, -1, left * self._stride + right)
        return self._pairs.get_indexer(pair_keys)

    def _merge_together(self, segments: np.ndarray) -> np.ndarray:
        width = segments.shape[1] + 1
        symbols = np.pad(segments, ((0, 0), (0, 1)), constant_values=TOMBSTONE).ravel()
        prev_idx, next_idx = (
            np.roll(np.arange(len(symbols)), shift) for shift in (1, -1)
        )
        merges = self._look_up(symbols, np.roll(symbols, -1))
        priorities = self._priorities[merges]
        active_rows = np.arange(len(segments))
        while len(active_rows):
            left = active_rows * width + priorities.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            mergeable = np.flatnonzero(priorities[left] != _NO_MERGE)
            active_rows = active_rows[mergeable]
            left = left[mergeable]
            right = next_idx[left]
            symbols[left], symbols[right] = self._results[merges[left]], TOMBSTONE
            priorities[right] = _NO_MERGE
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            for pair_start in (left, prev_idx[left]):
                merges[pair_start] = new_merges = self._look_up(
                    symbols[pair_start], symbols[next_idx[pair_start]]
                )
                priorities[pair_start] = self._priorities[new_merges]
        return symbols.reshape(-1, width)[:, :-1]

    def _merge_alone(self, segment: list[int]) -> list[int]:
        symbols = [*segment, TOMBSTONE]
        prev_idx = list(range(-1, len(segment)))
        next_idx = list(range(1, len(segment) + 1)) + [0]
        heap = []

        def push_pair(left: int) -> None:
            pair = symbols[left], symbols[next_idx[left]]
            if min(pair) >= 0 and (
                merge := self._by_pair.get(pair[0] * self._stride + pair[1])
            ):
                heapq.heappush(heap, (merge[0], left, pair, merge[1]))

        for left in range(len(segment)):
            push_pair(left)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            right = next_idx[left]
            if pair == (symbols[left], symbols[right]):
                symbols[left], symbols[right] = merged_id, TOMBSTONE
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[right]] = left
                push_pair(left)
                push_pair(prev_idx[left])
        return symbols[:-1]
