"""Measure word overlap between a benchmark item and a span of text."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from heapq import heappop, heappush

import numpy as np


class WordPattern:
    """A word sequence, preprocessed for bit-parallel comparison with many others."""

    def __init__(self, words: Sequence[Hashable]):
        self.length = len(words)
        position_masks = defaultdict(int)
        for position, word in enumerate(words):
            position_masks[word] |= 1 << position
        self._places = dict(position_masks)

    def longest_common_subsequence(self, words: Sequence[Hashable]) -> int:
        """Return the length of the longest common subsequence (LCS) with ``words``."""
        full_mask = unmatched = (1 << self.length) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matched = unmatched & position_mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return self.length - unmatched.bit_count()

    def shares_run(self, words: Sequence[Hashable], length: int) -> bool:
        """Return whether the pattern and ``words`` share an n-gram of ``length`` words."""
        run_masks, run_length = [self._places.get(word, 0) for word in words], 1
        while run_length < length:
            step = min(run_length, length - run_length)
            run_masks = [
                first & (second >> step)
                for first, second in zip(run_masks, run_masks[step:])
            ]
            run_length += step
        return any(run_masks)


class ItemPattern:
    """A benchmark item's hashed words and answer, with the thresholds for detecting a leak.

    A window of ``window_size`` words is a leak if it contains ``min_copied`` of the item's words
    in order, ``min_reworded`` in order plus the full answer, or ``min_quoted`` consecutively.
    """

    def __init__(
        self,
        words: np.ndarray,
        answer: np.ndarray,
        window_size: int,
        min_copied: int,
        min_reworded: int,
        min_quoted: int,
    ):
        self.words = words
        self.answer = answer
        self.reach = window_size
        self.copied = min_copied
        self.reworded = min(min_reworded, min_copied)
        self.quoted = min_quoted
        self._words = WordPattern(words.tolist())
        self._answer = WordPattern(answer.tolist())

    def best_leak(self, words: list[int]) -> tuple[float, bool, int] | None:
        """Return (overlap ratio, has answer, start) for the best leaking window, or None.

        Uses best-first branch and bound. A span's score is an upper bound for every window in it,
        so ranges of start positions are bisected until a single window reaches its range's bound.
        """
        heap = []

        def push_range(low: int, high: int) -> None:
            if low <= high and (
                bound := self._evidence(words[low : high + self.reach])
            ):
                heappush(heap, (-bound[0], -bound[1], high - low, low, high, bound))

        push_range(0, max(len(words) - self.reach, 0))
        while heap:
            *_, low, high, bound = heappop(heap)
            mid = (low + high) // 2
            if low == high or self._evidence(words[mid : mid + self.reach]) == bound:
                return *bound, mid
            push_range(low, mid - 1)
            push_range(mid + 1, high)
        return None

    def reordered_leak(self, words: list[int]) -> tuple[float, bool, int] | None:
        """Like ``best_leak``, but match the answer plus ``self.copied`` item words in any order.

        Unordered matches are weaker evidence, so the sliding window is kept tight: the length of
        the item and its answer, plus a quarter of the item's length as slack.
        """
        if not all(word in words for word in self.answer.tolist()):
            return None
        window_size = self._words.length + self._answer.length + self._words.length // 4
        missing_counts = Counter(self.words.tolist())
        n_matched = 0
        leaks = []
        for end, word in enumerate(words, 1):
            n_matched += missing_counts[word] > 0
            missing_counts[word] -= 1
            if start := max(end - window_size, 0):
                missing_counts[words[start - 1]] += 1
                n_matched -= missing_counts[words[start - 1]] > 0
            if n_matched >= self.copied and self._answer.shares_run(
                words[start:end], len(self.answer)
            ):
                lcs_length = self._words.longest_common_subsequence(words[start:end])
                leaks.append((lcs_length / self._words.length, True, start))
        return max(leaks, default=None)

    def _evidence(self, words: list[int]) -> tuple[float, bool] | None:
        """Return (overlap ratio, has answer) if ``words`` meets a leak threshold, else None."""
        lcs_length = self._words.longest_common_subsequence(words)
        if lcs_length < min(self.reworded, self.quoted):
            return None
        has_answer = self._answer.shares_run(words, self._answer.length)
        threshold = self.reworded if has_answer else self.copied
        is_leak = lcs_length >= threshold or self._words.shares_run(words, self.quoted)
        return (lcs_length / self._words.length, has_answer) if is_leak else None
