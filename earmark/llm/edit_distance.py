"""A bounded Levenshtein distance check as a column expression, using the banded bit-vector algorithm (Hyyrö, 2003).

Only diagonals within the edit threshold of the main diagonal affect the result. Each column of that band is encoded as
two bit vectors, marking its positive and negative vertical deltas, and a few bitwise operations yield the next column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.llm.expressions import bind

MAX_EDITS = 30


def within_edit_distance(text_a: Column, text_b: Column, max_edits: int) -> Column:
    """Check whether the character-level Levenshtein distance between two non-null strings is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the band holds from 0 to {MAX_EDITS} edits")

    def compare_without_affixes(prefix_length: Column) -> Column:
        remainders = F.array(
            F.substr(text_a, prefix_length + 1), F.substr(text_b, prefix_length + 1)
        )
        return bind(
            remainders,
            lambda pair: bind(
                _strip_common_suffix(pair),
                lambda chars: _banded_edit_distance(chars, max_edits),
            ),
        )

    length_filter = F.abs(F.length(text_a) - F.length(text_b)) <= max_edits
    return F.when(
        length_filter,
        bind(common_affix_length(text_a, text_b, F.left), compare_without_affixes),
    ).otherwise(False)


def bigram_sketch(text: Column) -> Column:
    """Compute a 64-bit sketch in which each character bigram flips one bit. One edit changes at most four bits."""

    def xor_bigram_masks(chars: Column) -> Column:
        masks = F.transform(
            chars, lambda char, index: _bit_mask(F.hash(char, F.get(chars, index + 1)))
        )
        return F.aggregate(
            masks, F.lit(0).cast("long"), lambda sketch, mask: sketch.bitwiseXOR(mask)
        )

    return bind(F.split(text, ""), xor_bigram_masks)


def sketches_may_match(sketch_a: Column, sketch_b: Column, max_edits: int) -> Column:
    """Return false only if two :func:`bigram_sketch` values rule out a match within ``max_edits``. Nulls pass."""
    return F.coalesce(
        F.bit_count(sketch_a.bitwiseXOR(sketch_b)) <= 4 * max_edits, F.lit(True)
    )


def common_affix_length(
    text_a: Column, text_b: Column, affix_fn: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of the common prefix (``F.left``) or suffix (``F.right``) of two strings by binary search."""

    def binary_search(max_length: Column) -> Column:
        def extend(acc: Column, exponent: Column) -> Column:
            length = acc + _bit_mask(exponent).cast("int")
            return F.when(
                (length <= max_length)
                & (affix_fn(text_a, length) == affix_fn(text_b, length)),
                length,
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0)), F.lit(0), extend
        )

    return bind(F.least(F.length(text_a), F.length(text_b)), binary_search)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _strip_common_suffix(pair: Column) -> Column:
    """Return both strings as character arrays without their common suffix. A leading space keeps both non-empty."""

    def to_char_arrays(suffix_length: Column) -> Column:
        return F.transform(
            pair,
            lambda text: F.split(
                F.concat(F.lit(" "), F.left(text, F.length(text) - suffix_length)), ""
            ),
        )

    return bind(common_affix_length(pair[0], pair[1], F.right), to_char_arrays)


def _banded_edit_distance(chars: Column, max_edits: int) -> Column:
    """Check whether two character arrays are within ``max_edits`` edits of each other.

    In column ``j``, bit ``b`` represents row ``j - max_edits + b``. The score tracks the diagonal of the final cell.
    """
    row_chars, col_chars = chars[0], chars[1]
    band_mask = 2 ** (2 * max_edits + 1) - 1
    upper_band_mask = 2**max_edits - 1
    length_diff = F.size(row_chars) - F.size(col_chars)

    def build_state(
        vertical_pos: Column, vertical_neg: Column, score: Column
    ) -> Column:
        return F.struct(
            vertical_pos.cast("long").alias("rises"),
            vertical_neg.cast("long").alias("falls"),
            score.alias("score"),
        )

    def advance_column(state: Column, j: Column) -> Column:
        char_matches = (
            F.get(row_chars, j - max_edits + bit) == F.get(col_chars, j)
            for bit in range(2 * max_edits + 1)
        )
        match_mask = sum(
            F.when(is_match, 2**bit).otherwise(0).cast("long")
            for bit, is_match in enumerate(char_matches)
        )

        def compute_diagonal_zero(matches: Column) -> Column:
            carry_bits = (matches.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
                state.rises
            )
            return (
                carry_bits.bitwiseOR(matches)
                .bitwiseOR(state.falls)
                .bitwiseAND(band_mask)
            )

        def update_state(diagonal_zero: Column) -> Column:
            horizontal_pos = state.falls.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(state.rises))
            )
            shifted_zero = F.shiftright(diagonal_zero, 1)
            vertical_pos = diagonal_zero.bitwiseAND(state.rises).bitwiseOR(
                F.bitwise_not(shifted_zero.bitwiseOR(horizontal_pos))
            )
            score = state.score + 1 - F.bit_get(diagonal_zero, max_edits + length_diff)
            return build_state(
                vertical_pos.bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_pos),
                score,
            )

        return F.when(state.score > max_edits, state).otherwise(
            bind(bind(match_mask, compute_diagonal_zero), update_state)
        )

    initial_state = build_state(
        F.lit(band_mask - upper_band_mask), F.lit(upper_band_mask), F.abs(length_diff)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(col_chars) - 1),
        initial_state,
        advance_column,
        lambda state: state.score <= max_edits,
    )
