"""A byte-level suffix array with vectorized lookup of an entire vocabulary."""

from __future__ import annotations

import numpy as np

from plantloss.llm import arrays

# Suffixes are compared four bytes at a time. 0xFF never occurs in UTF-8, so it marks the end of the text.
_STEP = 4
END_MARKER = 0xFF


class SuffixArray:
    """The suffixes of a text, sorted by at least their first ``depth`` bytes or up to their first ``END_MARKER``.

    Each sort level breaks the ties left by the previous level. Its keys combine the start of the tied run with the
    next four bytes and are in ascending order across the array, so a lookup takes one binary search per level.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n_levels = -(-depth // _STEP)
        padded = np.concatenate(
            [text, np.full((n_levels + 1) * _STEP, END_MARKER, np.uint8)]
        )
        digits = np.ndarray(len(padded) - _STEP, ">u4", padded, strides=1).astype(
            np.uint64
        )
        self.positions = np.arange(len(text))
        self._levels = []
        ends = np.flatnonzero(padded == END_MARKER)
        bytes_to_end = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(
            len(padded)
        )
        ranks = np.arange(len(text))
        run_starts = np.zeros(len(text), np.uint64)
        for level in range(n_levels):
            positions = self.positions[ranks]
            keys = run_starts << 32 | digits[positions + level * _STEP]
            order = np.argsort(keys)
            keys, positions = keys[order], positions[order]
            self.positions[ranks] = positions
            self._levels.append((keys, np.append(ranks, len(text))))
            runs = arrays.run_offsets(keys)
            is_active = bytes_to_end[positions] >= (level + 1) * _STEP
            ranks, run_starts = ranks[is_active], np.repeat(
                ranks[runs[:-1]], np.diff(runs)
            )[is_active].astype(np.uint64)

    def find(
        self, patterns: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of each pattern's matches in ``positions``. Patterns must be non-empty."""
        lengths = np.diff(offsets)
        starts, counts = np.zeros((2, len(lengths)), np.int64)
        active = np.arange(len(lengths))
        for level, (keys, ranks) in enumerate(self._levels):
            byte_indices = level * _STEP + np.arange(_STEP)
            in_bounds = byte_indices < lengths[active, None]
            pattern_bytes = patterns.take(
                offsets[active, None] + byte_indices, mode="clip"
            )
            run_key = starts[active].astype(np.uint64) << 32
            low, high = (
                np.searchsorted(
                    keys,
                    run_key
                    | np.where(in_bounds, pattern_bytes, np.uint8(pad_byte))
                    .view(">u4")
                    .ravel(),
                    side,
                )
                for pad_byte, side in ((0, "left"), (END_MARKER, "right"))
            )
            starts[active], counts[active] = ranks[low], high - low
            active = active[(high > low) & (lengths[active] > byte_indices[-1] + 1)]
        return starts, counts
