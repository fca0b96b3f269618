"""Bounded Levenshtein distance as a column expression, using the banded bit-parallel algorithm.

Only the diagonals within the bound can affect the result. For each column of the edit matrix, the
positive and negative vertical deltas within that band are stored as bit vectors, and a few bitwise
operations compute the next column (Myers, 1999; banded variant from Hyyrö, 2003).
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_get,
    bitwise_not,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    when,
)

from fareloom.llm.corpus import let

MAX_SUPPORTED_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the character-level edit distance, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"The band holds from 0 to {MAX_SUPPORTED_EDITS} edits")
    # Apply twice to strip both the common prefix and the common suffix.
    trimmed = let(
        let(_pair(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    characters = let(
        trimmed,
        lambda pair: _pair(_split_characters(pair.one), _split_characters(pair.other)),
    )
    distance = let(
        characters, lambda pair: _banded_edit_distance(pair.one, pair.other, max_edits)
    )
    lengths_within_bound = F.abs(length(left) - length(right)) <= max_edits
    return when(lengths_within_bound, distance).otherwise(max_edits + 1)


def _pair(left: Column, right: Column) -> Column:
    return struct(left.alias("one"), right.alias("other"))


def _split_characters(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, and reverse both strings."""
    min_length = least(length(pair.one), length(pair.other))

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        candidate_len = prefix_len + F.pow(lit(2), exponent).cast("int")
        prefixes_match = F.left(pair.one, candidate_len) == F.left(
            pair.other, candidate_len
        )
        return when(prefixes_match, candidate_len).otherwise(prefix_len)

    exponents = sequence(floor(log2(min_length + 1)), lit(0), lit(-1))
    return let(
        aggregate(exponents, lit(0), extend_prefix),
        lambda prefix_len: _pair(
            *(reverse(substr(x, prefix_len + 1)) for x in (pair.one, pair.other))
        ),
    )


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Compute the edit distance between two character arrays within a diagonal band.

    Bit ``t`` of a column's bit vectors represents the cell ``t - max_edits`` rows below the main
    diagonal. The distance is tracked along the diagonal that ends in the last cell. It never
    decreases along that diagonal, so the computation stops once it exceeds the bound.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    above_first_row = (1 << max_edits) - 1
    length_diff = size(row_chars) - size(column_chars)

    def make_state(
        column: Column, distance: Column, v_pos: Column, v_neg: Column
    ) -> Column:
        fields = {
            "column": column,
            "distance": distance,
            "rises": v_pos,
            "falls": v_neg,
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def advance(state: Column, character: Column) -> Column:
        def compute_diagonal_zero(match_mask: Column) -> Column:
            carries = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
                state.rises
            )
            return (
                carries.bitwiseOR(match_mask)
                .bitwiseOR(state.falls)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diag_zero: Column) -> Column:
            h_pos = state.falls.bitwiseOR(bitwise_not(diag_zero.bitwiseOR(state.rises)))
            h_neg = diag_zero.bitwiseAND(state.rises)
            shifted = shiftright(diag_zero, 1)
            return make_state(
                state.column + 1,
                state.distance + 1 - bit_get(diag_zero, length_diff + max_edits),
                h_neg.bitwiseOR(bitwise_not(shifted.bitwiseOR(h_pos))).bitwiseAND(
                    band_mask
                ),
                shifted.bitwiseAND(h_pos),
            )

        top_row = (state.column - max_edits).cast("int")
        matches = (
            get(row_chars, top_row + bit) == character for bit in range(band_width)
        )
        bits = (
            when(is_match, 1 << bit).otherwise(0)
            for bit, is_match in enumerate(matches)
        )
        next_state = let(
            let(reduce(operator.add, bits), compute_diagonal_zero), compute_next_state
        )
        return when(state.distance > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        lit(0),
        F.abs(length_diff),
        lit(band_mask - above_first_row),
        lit(above_first_row),
    )
    return aggregate(column_chars, initial_state, advance).distance.cast("int")
