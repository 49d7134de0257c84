"""Convert cutting-stock patterns into a layout from which a task can locate any piece using only its rank.

The pieces of all slots are concatenated into one virtual token stream, and the *spans* reserved for them in the output
sequences are concatenated in the same way. Each pattern slot reserves a span of exactly the piece's length in each of
the pattern's sequences, so the piece is not split. Some length distributions leave gaps that no pattern can fill. In
that case the least-filled sequences are dropped, and their pieces move to the end of the stream, where they map to
the largest gaps in the remaining sequences. These overflow pieces are split at gap boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from plantloss.llm import arrays
from plantloss.llm.cutting_stock import Pattern


class Fragments(NamedTuple):
    """Piece fragments, in order. Each covers ``length`` tokens from offset ``skipped`` of the piece at index ``owner``."""

    owner: np.ndarray
    skipped: np.ndarray
    length: np.ndarray
    sequence_id: np.ndarray
    offset: np.ndarray


class SequenceLayout:
    """A run-length encoded lookup table whose size depends on the number of pattern slots, not the number of pieces."""

    def __init__(
        self, patterns: Sequence[Pattern], histogram: np.ndarray, max_padding: float
    ):
        capacity = len(histogram) - 1
        next_rank = arrays.lengths_to_offsets(histogram).tolist()
        total_tokens = sum(sum(lengths) * count for lengths, count in patterns)
        max_sequences = max(
            -(-total_tokens // capacity),
            int(total_tokens / (capacity * (1 - max_padding))),
        )
        n_excess = max(sum(count for _, count in patterns) - max_sequences, 0)
        intact_runs = []
        overflow_runs = []
        span_runs = []
        gap_runs = []
        sequence_id = 0
        for lengths, count in sorted(
            patterns, key=lambda pattern: sum(pattern.lengths)
        ):
            n_retained = max(count - n_excess, 0)
            n_excess = max(n_excess - count, 0)
            offset = 0
            for length in lengths:
                intact_runs.append((length, n_retained, next_rank[length]))
                overflow_runs.append(
                    (length, count - n_retained, next_rank[length] + n_retained)
                )
                span_runs.append((length, n_retained, sequence_id, offset))
                next_rank[length] += count
                offset += length
            gap_runs.append((capacity - offset, n_retained, sequence_id, offset))
            sequence_id += n_retained

        lengths, counts, ranks = _nonempty_runs_to_columns(
            intact_runs + overflow_runs, 3
        )
        rank_order = np.argsort(ranks)
        self._slot_ranks = ranks[rank_order]
        self._slot_starts = arrays.lengths_to_offsets(lengths * counts)[rank_order]
        self._sizes, counts, self._sequences, self._offsets = _nonempty_runs_to_columns(
            span_runs + gap_runs, 4
        )
        self._room_numbers, self._room_starts = arrays.lengths_to_offsets(
            counts
        ), arrays.lengths_to_offsets(self._sizes * counts)

    def place(self, ranks: np.ndarray, lengths: np.ndarray) -> Fragments:
        """Return the fragment placements of the given pieces. Ranks are zero-based and ordered by ascending length."""
        slots = np.searchsorted(self._slot_ranks, ranks, "right") - 1
        piece_starts = (
            self._slot_starts[slots] + (ranks - self._slot_ranks[slots]) * lengths
        )
        first_spans = self._room_at(piece_starts)
        fragment_counts = self._room_at(piece_starts + lengths - 1) - first_spans + 1
        piece_indices = arrays.segment_ids(fragment_counts)
        spans = arrays.concat_ranges(first_spans, fragment_counts)

        runs = np.searchsorted(self._room_numbers, spans, "right") - 1
        index_in_run = spans - self._room_numbers[runs]
        span_starts = self._room_starts[runs] + index_in_run * self._sizes[runs]
        starts = np.maximum(piece_starts[piece_indices], span_starts)
        ends = np.minimum(
            (piece_starts + lengths)[piece_indices], span_starts + self._sizes[runs]
        )
        offsets = self._offsets[runs] + starts - span_starts
        return Fragments(
            piece_indices,
            starts - piece_starts[piece_indices],
            ends - starts,
            self._sequences[runs] + index_in_run,
            offsets,
        )

    def _room_at(self, positions: np.ndarray) -> np.ndarray:
        runs = np.searchsorted(self._room_starts, positions, "right") - 1
        return (
            self._room_numbers[runs]
            + (positions - self._room_starts[runs]) // self._sizes[runs]
        )


def _nonempty_runs_to_columns(
    runs: list[tuple[int, ...]], n_columns: int
) -> np.ndarray:
    """Transpose ``(size, count, ...)`` tuples into columns, dropping runs whose size or count is zero."""
    return (
        np.array([run for run in runs if run[0] and run[1]], np.int64)
        .reshape(-1, n_columns)
        .T.copy()
    )
