"""Column expressions that check whether two strings are within a given Levenshtein distance.

An edit is the insertion, deletion or substitution of one character.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of 2 * edits + 1 diagonals, plus a carry bit, must fit in a signed 64-bit word.
MAX_SUPPORTED_EDITS = 30
# The number of characters processed between early-exit checks.
_CHUNK_SIZE = 8


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the edit distance is at most ``max_edits``; false if either string is null."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}")

    def to_char_arrays(pair: Column) -> Column:
        # Prepending the same sentinel to both strings preserves the distance and ensures neither is empty.
        return F.transform(pair, lambda text: F.split(F.concat(F.lit("^"), text), ""))

    # Each pass strips the common prefix and reverses the rest, so two passes strip both prefix and suffix.
    trimmed = F.aggregate(
        F.lit([1, 2]),
        F.array(left, right),
        lambda pair, _: _strip_prefix_and_reverse(pair),
        to_char_arrays,
    )
    distance = _let(trimmed, lambda pair: _banded_distance(pair[0], pair[1], max_edits))
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= max_edits, distance <= max_edits
    ).otherwise(False)


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature holding the parity of each hash bucket's bigram count. An edit flips at most 4 bits."""

    def compute_parity(characters: Column) -> Column:
        hashes = F.transform(
            characters, lambda character, i: F.hash(character, F.get(characters, i + 1))
        )
        return F.aggregate(
            hashes,
            _long_literal(0),
            lambda acc, bigram_hash: acc.bitwiseXOR(
                _bit_mask(bigram_hash.bitwiseAND(63))
            ),
        )

    return _let(F.split(text, ""), compute_parity)


def may_be_within_edits(
    left_parity: Column, right_parity: Column, max_edits: int
) -> Column:
    """Prefilter a pair by its ``bigram_parity`` signatures, in constant time and with no false negatives."""
    return F.bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * max_edits


def _strip_prefix_and_reverse(pair: Column) -> Column:
    def extend_prefix(prefix_len: Column, stride: Column) -> Column:
        left, right = (
            F.substring(pair[side], prefix_len + 1, stride) for side in (0, 1)
        )
        return F.when(left == right, prefix_len + stride).otherwise(prefix_len)

    powers = F.sequence(
        F.floor(F.log2(F.length(pair[0]) + 1)).cast("int"), F.lit(0), F.lit(-1)
    )
    common_prefix_len = F.aggregate(
        F.transform(powers, lambda power: _bit_mask(power).cast("int")),
        F.lit(0),
        extend_prefix,
    )
    return _let(
        common_prefix_len,
        lambda prefix_len: F.transform(
            pair, lambda text: F.reverse(F.substr(text, prefix_len + 1))
        ),
    )


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays if it is at most ``max_edits``, otherwise some larger value.

    Uses Myers' bit-vector recurrence on a diagonal band (Hyyrö, 2003). ``rises`` and ``falls`` are the vertical
    deltas: the cells of a column that are one more or one less than the cell above. The band moves down one row
    per column. ``edits`` tracks the diagonal that ends in the last cell, along which values never decrease.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    above_start_mask = (1 << max_edits) - 1
    last_diagonal = max_edits + F.size(rows) - F.size(columns)

    def build_match_mask(column: Column) -> Column:
        comparisons = (
            F.get(rows, column + (bit - max_edits)) == F.get(columns, column)
            for bit in range(width)
        )
        bits = (
            F.when(is_equal, _long_literal(1 << bit)).otherwise(0)
            for bit, is_equal in enumerate(comparisons)
        )
        return reduce(Column.bitwiseOR, bits)

    def advance(state: Column, match_mask: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_diagonal = F.shiftright(diagonal_zero, 1)
            return _make_state(
                horizontal_neg.bitwiseOR(
                    F.bitwise_not(shifted_diagonal.bitwiseOR(horizontal_pos))
                ).bitwiseAND(band_mask),
                shifted_diagonal.bitwiseAND(horizontal_pos),
                state["edits"] + 1 - F.bit_get(diagonal_zero, last_diagonal),
            )

        carry_bits = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
            vertical_pos
        )
        return _let(
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(vertical_neg)
            .bitwiseAND(band_mask),
            next_state,
        )

    def advance_chunk(state: Column, start: Column) -> Column:
        chunk = F.sequence(start, F.least(start + _CHUNK_SIZE, F.size(columns)) - 1)
        new_state = F.aggregate(F.transform(chunk, build_match_mask), state, advance)
        return F.when(state["edits"] > max_edits, state).otherwise(new_state)

    initial_state = _make_state(
        _long_literal(band_mask - above_start_mask),
        _long_literal(above_start_mask),
        F.abs(F.size(rows) - F.size(columns)),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(columns) - 1, F.lit(_CHUNK_SIZE)),
        initial_state,
        advance_chunk,
    )["edits"]


def _make_state(vertical_pos: Column, vertical_neg: Column, edits: Column) -> Column:
    return F.struct(
        vertical_pos.alias("rises"), vertical_neg.alias("falls"), edits.alias("edits")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda, Spark would re-evaluate it at each use."""
    return F.transform(F.array(value), body)[0]


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", _long_literal(1), position)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
