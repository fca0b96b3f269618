"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets.

Row ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning ``fill_value`` for empty rows."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if len(nonempty_rows):
        result[nonempty_rows] = ufunc.reduceat(
            values[: offsets[-1]], offsets[nonempty_rows]
        )
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and row-relative start and end of each maximal run of true values."""
    positions = np.flatnonzero(mask)
    rows = offsets_to_row_indices(offsets)[positions]
    first_idx = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions))) | run_start_mask(rows)
    )
    starts = positions[first_idx] - offsets[rows[first_idx]]
    return rows[first_idx], starts, starts + np.diff(first_idx, append=len(positions))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` values, indexed by its start position."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:ngram_count].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + ngram_count]
    return mix_hash(combined)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
