"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` belongs to lane ``i mod lanes``. Each lane has a 64-bit state, and all lanes share one stream of 32-bit
words. A checkpoint is written every ``checkpoint_interval`` steps, holding the stream position, the state of every
lane and the CRC-32 of the symbols up to the next checkpoint. Decoding can start at any checkpoint and is vectorised
across all requested segments.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from plantloss.llm import arrays

_STATE_LOWER_BOUND = np.uint64(1 << 32)
_STREAM_HEADER = struct.Struct("<QII")
_TABLE_HEADER = struct.Struct("<II")


class CorruptDataError(ValueError):
    """Raised when stored data does not match its checksum."""


class FrequencyTable:
    """The observed symbols in ascending order, with integer frequencies that sum to ``2 ** scale_bits``."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray, scale_bits: int):
        self.symbols = symbols.astype("<u4")
        self.scale_bits = scale_bits
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = arrays.lengths_to_offsets(frequencies)[:-1].astype(np.uint64)

    @classmethod
    def fitted(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalise symbol counts by the largest remainder method, giving each observed symbol at least one slot."""
        symbols = np.flatnonzero(counts)
        scale_bits = max(12, len(symbols).bit_length() + 4)
        scaled_counts = (
            counts[symbols] / counts.sum() * ((1 << scale_bits) - len(symbols))
        )
        frequencies = scaled_counts.astype(np.int64) + 1
        frequencies[
            np.argsort(-(scaled_counts % 1), kind="stable")[
                : (1 << scale_bits) - frequencies.sum()
            ]
        ] += 1
        return cls(symbols, frequencies, scale_bits)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        size, scale_bits = _TABLE_HEADER.unpack_from(data)
        symbols, frequencies = np.frombuffer(
            data, "<u4", 2 * size, _TABLE_HEADER.size
        ).reshape(2, size)
        return cls(symbols, frequencies, scale_bits)

    def to_bytes(self) -> bytes:
        header = _TABLE_HEADER.pack(len(self.symbols), self.scale_bits)
        return (
            header + self.symbols.tobytes() + self.frequencies.astype("<u4").tobytes()
        )

    @cached_property
    def row_of_symbol(self) -> np.ndarray:
        rows = np.zeros(int(self.symbols[-1]) + 1, np.int32)
        rows[self.symbols] = np.arange(len(self.symbols))
        return rows

    @cached_property
    def row_of_slot(self) -> np.ndarray:
        return arrays.segment_ids(self.frequencies.astype(np.int64))


def encode(
    symbols: np.ndarray,
    table: FrequencyTable,
    max_lanes: int = 1024,
    checkpoint_interval: int = 512,
) -> bytes:
    """Encode symbols, which must all be in the table. Short inputs use fewer lanes, since each lane stores a state."""
    lanes = int(np.clip(-(-len(symbols) // checkpoint_interval), 1, max_lanes))
    steps = -(-len(symbols) // lanes)
    checkpoints = np.zeros(-(-steps // checkpoint_interval), _checkpoint_dtype(lanes))
    rows = table.row_of_symbol[symbols]
    states = np.full(lanes, _STATE_LOWER_BOUND)
    emitted_words, n_emitted = [np.empty(0, "<u4")], 0
    for step in reversed(range(steps)):
        step_rows = rows[step * lanes : (step + 1) * lanes]
        state = states[: len(step_rows)]
        frequency = table.frequencies.take(step_rows)
        renorm_lanes = np.flatnonzero(state >> (64 - table.scale_bits) >= frequency)
        renorm_states = state[renorm_lanes]
        emitted_words.append(renorm_states.astype("<u4"))
        n_emitted += len(renorm_lanes)
        state[renorm_lanes] = renorm_states >> 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.scale_bits) + remainder + table.starts.take(step_rows)
        )
        if step % checkpoint_interval == 0:
            segment = symbols[
                step * lanes : (step + checkpoint_interval) * lanes
            ].astype("<u4")
            checkpoints[step // checkpoint_interval] = (
                n_emitted,
                zlib.crc32(segment),
                states,
            )
    checkpoints["position"] = n_emitted - checkpoints["position"]
    header = _STREAM_HEADER.pack(len(symbols), lanes, checkpoint_interval)
    return (
        header + checkpoints.tobytes() + np.concatenate(emitted_words[::-1]).tobytes()
    )


def decode(
    data: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Decode the symbols in ``[start, end)``. Only the segments overlapping that range are decoded and verified."""
    n_symbols, lanes, checkpoint_interval = _STREAM_HEADER.unpack_from(data)
    end = n_symbols if end is None else min(end, n_symbols)
    segment_size = lanes * checkpoint_interval
    if start >= end:
        return np.empty(0, "<u4")
    checkpoints = np.frombuffer(
        data,
        _checkpoint_dtype(lanes),
        -(-n_symbols // segment_size),
        _STREAM_HEADER.size,
    )
    # Append a padding word for lanes that read past the last symbol. Their extra output is truncated below.
    stream = np.append(
        np.frombuffer(data, "<u4", offset=_STREAM_HEADER.size + checkpoints.nbytes),
        np.uint32(0),
    )
    first_segment = start // segment_size
    checkpoints = checkpoints[first_segment : -(-end // segment_size)]
    states = checkpoints["states"].flatten()
    positions = checkpoints["position"].astype(np.int64)
    lane_offsets = np.arange(len(checkpoints) + 1) * lanes
    symbols = np.empty((len(checkpoints), checkpoint_interval, lanes), "<u4")
    for step in range(min(checkpoint_interval, -(-n_symbols // lanes))):
        slots = states & np.uint64((1 << table.scale_bits) - 1)
        rows = table.row_of_slot.take(slots.view(np.int64))
        symbols[:, step] = table.symbols.take(rows).reshape(-1, lanes)
        states = (
            table.frequencies.take(rows) * (states >> table.scale_bits)
            + slots
            - table.starts.take(rows)
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        read_counts = np.diff(np.searchsorted(renorm_lanes, lane_offsets))
        states[renorm_lanes] = states[renorm_lanes] << 32 | stream.take(
            arrays.concat_ranges(positions, read_counts), mode="clip"
        )
        positions += read_counts
    symbols = symbols.ravel()[: n_symbols - first_segment * segment_size]
    for index, checksum in enumerate(checkpoints["crc32"]):
        if (
            zlib.crc32(symbols[index * segment_size : (index + 1) * segment_size])
            != checksum
        ):
            raise CorruptDataError(
                f"segment {first_segment + index} does not decode to the symbols that were written"
            )
    return symbols[
        start - first_segment * segment_size : end - first_segment * segment_size
    ]


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("crc32", "<u4"), ("states", "<u8", (lanes,))]
    )
