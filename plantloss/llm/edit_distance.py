"""Thresholded edit distance between strings, as built-in Spark expressions over their code points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantloss.llm.documents import let

MAX_THRESHOLD = 30

# The lookahead captures overlapping bigrams, skipping positions in the middle of a surrogate pair.
_BIGRAM_PATTERN = r"(?s)(?=([^\uDC00-\uDFFF].))"


def within_edit_distance(first: Column, second: Column, threshold: int) -> Column:
    """Return whether the Levenshtein distance between two non-empty strings is at most ``threshold``.

    Uses Myers' bit-parallel algorithm (1999) on a diagonal band (Hyyrö, 2003). One machine word holds the
    deltas between the ``2 * threshold + 1`` cells of a column that lie in the band, regardless of string length.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"the threshold must be from 0 to {MAX_THRESHOLD}")
    distance = let(
        code_points(first), lambda pattern: _banded_distance(pattern, second, threshold)
    )
    return F.when(
        F.abs(F.length(first) - F.length(second)) > threshold, False
    ).otherwise(distance <= threshold)


def bigram_parities(text: Column) -> Column:
    """Return a 64-bit signature with the count parity of each bigram hash bucket. One edit flips at most four bits."""
    bigrams = F.regexp_extract_all(text, F.lit(_BIGRAM_PATTERN))
    return F.aggregate(
        bigrams,
        _long_lit(0),
        lambda acc, bigram: acc.bitwiseXOR(_bit_mask(F.hash(bigram))),
    )


def passes_bigram_filter(
    first_parities: Column, second_parities: Column, threshold: int
) -> Column:
    """Prefilter a pair by its ``bigram_parities``. Returns false only if the edit distance exceeds the threshold."""
    return F.bit_count(first_parities.bitwiseXOR(second_parities)) <= 4 * threshold


def code_points(text: Column) -> Column:
    return F.transform(F.split(text, ""), lambda char: F.ascii(char))


def _banded_distance(pattern: Column, text: Column, threshold: int) -> Column:
    """Return the edit distance if it is within the threshold, otherwise some value above the threshold.

    Bit ``b`` of column ``j`` represents row ``j - threshold + b`` of the dynamic programming matrix. As in the
    literature, ``vp`` and ``vn`` are the positive and negative vertical deltas, ``hp`` the positive horizontal deltas
    and ``d0`` the zero diagonal deltas.
    """
    band_width = 2 * threshold + 1
    band_mask = _long_lit((1 << band_width) - 1)
    padding_mask = _long_lit((1 << threshold) - 1)

    def make_state(
        column: Column, vp: Column, vn: Column, distance: Column, diagonal: Column
    ) -> Column:
        fields = {
            "column": column,
            "rises": vp,
            "falls": vn,
            "distance": distance,
            "diagonal": diagonal,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def advance(state: Column, char: Column) -> Column:
        vp, vn = state["rises"], state["falls"]
        char_matches = [
            F.get(pattern, state["column"] + (bit - threshold)) == char
            for bit in range(band_width)
        ]
        match_mask = _either(
            *[
                F.when(eq, _long_lit(1 << bit)).otherwise(_long_lit(0))
                for bit, eq in enumerate(char_matches)
            ]
        )

        def compute_d0(mask: Column) -> Column:
            return _either(
                (mask.bitwiseAND(vp) + vp).bitwiseXOR(vp), mask, vn
            ).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = _either(vn, _either(d0, vp).bitwiseXOR(band_mask))
            shifted_d0 = F.shiftright(d0, 1)
            return make_state(
                state["column"] + 1,
                _either(
                    d0.bitwiseAND(vp), _either(shifted_d0, hp).bitwiseXOR(band_mask)
                ),
                shifted_d0.bitwiseAND(hp),
                state["distance"] + 1 - F.getbit(d0, state["diagonal"]),
                state["diagonal"],
            )

        # The distance is tracked along the diagonal ending in the last cell. It never decreases there, so it is safe
        # to stop updating once it exceeds the threshold.
        return F.when(state["distance"] > threshold, state).otherwise(
            let(let(match_mask, compute_d0), compute_next_state)
        )

    length_diff = F.size(pattern) - F.length(text)
    initial = make_state(
        F.lit(0),
        band_mask.bitwiseXOR(padding_mask),
        padding_mask,
        F.abs(length_diff),
        length_diff + threshold,
    )
    return F.aggregate(code_points(text), initial, advance)["distance"]


def _either(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _bit_mask(position: Column) -> Column:
    """Return a mask with a single bit set, indexed by the lowest six bits of ``position``."""
    return F.call_function("shiftleft", _long_lit(1), position)


def _long_lit(value: int) -> Column:
    return F.lit(value).cast("long")
