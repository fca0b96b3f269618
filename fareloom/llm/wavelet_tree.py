"""An integer wavelet tree with vectorized batch queries."""

from collections.abc import Iterator

import numpy as np


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        # Prepend a zero so that an exclusive rank can be computed as an inclusive one.
        packed = np.packbits(np.append(False, bits), bitorder="little")
        self._words = np.pad(packed, (0, -len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = (positions >> 6).astype(np.intp)
        prefix_bits = self._words[word_indices]
        prefix_bits <<= (~positions & 63).astype(np.uint64)
        return self._before[word_indices] + np.bitwise_count(prefix_bits)


class WaveletTree:
    """Stores a sequence as one bit vector per level, using 1.5 bits per value per level.

    Uses the wavelet matrix layout: the nodes of a level are contiguous, with all left children
    first, so descending a level takes one rank query and no pointers.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(values.max(initial=0)).bit_length())):
            is_right = (values & (1 << shift)) != 0
            self._levels.append(RankBitVector(is_right))
            values = np.concatenate(
                [values.compress(~is_right), values.compress(is_right)]
            )

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before its position) plus its leaf's offset."""
        for shift, level in self._from_the_root():
            ranks = level.ones_before(positions)
            positions = _child_positions(level, positions, ranks, (values >> shift) & 1)
        return positions

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range, given a row of starts and a row of ends."""
        min_values = np.zeros(ranges.shape[1], np.int32)
        for _, level in self._from_the_root():
            ranks = level.ones_before(ranges)
            all_right = ranks[1] - ranks[0] == ranges[1] - ranges[0]
            min_values += min_values + all_right
            ranges = _child_positions(level, ranges, ranks, all_right)
        return min_values

    def _from_the_root(self) -> Iterator[tuple[int, RankBitVector]]:
        return zip(reversed(range(len(self._levels))), self._levels)


def _child_positions(
    level: RankBitVector, positions: np.ndarray, ranks: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    left_positions = positions - ranks
    return left_positions + is_right * (level.zeros + ranks - left_positions)
