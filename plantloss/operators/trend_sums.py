"""Executor-side regression sums for ``trend``. Input rows must be sorted by pair and ``production_id``.

The slope of leakage y on position x needs the window's run count, sum of y and sum of x * y. The
last is harder to compute because positions restart in each window. However, a run's position is the
number of window runs with a lower id, so the sum of x * y equals the sum, over every two runs, of the
leakage of the one with the higher id. Both runs are in a window exactly when the earlier-dated one is.
Attributing the term to that date makes the sum additive over days, like the other two.

This module imports nothing from the package, so that it can be pickled by value and sent to executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# A condensed row aggregates ``_runs`` runs from one day, of which ``_unpriced`` have null leakage.
# ``_carry`` is the part of the sum of x * y that cannot be recovered from the order of the condensed rows.
CONDENSED_SCHEMA = (
    "machine_id bigint, product_id bigint, production_id bigint, run_date date,"
    " total_leakage double, _runs double, _unpriced double, _carry double"
)

# A day key packs the pair index into the high bits and the day number into the low bits.
# Undated runs map to day 0, which precedes every window.
_DAY_BITS = 34
_EPOCH = 1 << (_DAY_BITS - 1)


class _DailyTotals(NamedTuple):
    """Totals sorted by pair and day. ``of_row`` maps each input row to the index of its pair-day."""

    key: np.ndarray
    runs: np.ndarray
    unpriced: np.ndarray
    sum_y: np.ndarray
    sum_xy: np.ndarray
    of_row: np.ndarray

    def one_row_each(self) -> np.ndarray:
        row_indices = np.empty_like(self.key)
        row_indices[self.of_row] = np.arange(len(self.of_row))
        return row_indices


def fit(
    batches: Iterable[pa.RecordBatch],
    window_days: int,
    chunk_rows: int,
    once_per_day: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Append ``pair_runs``, ``window_runs`` and ``trend_slope`` to a partition that contains complete pairs."""
    for rows in _rebatch_by_pair(batches, chunk_rows):
        daily = _aggregate_by_day(rows)
        pair_index = daily.key >> _DAY_BITS
        totals = np.column_stack(
            [daily.runs, daily.unpriced, daily.sum_y, daily.sum_xy]
        )
        suffix_sums = _grouped_cumsum(totals[::-1], pair_index[::-1])[::-1]
        has_date = daily.key > pair_index << _DAY_BITS
        n, unpriced, sum_y, sum_xy = suffix_sums[
            np.searchsorted(daily.key, daily.key - window_days)
        ].T
        n = np.where(has_date, n, 0)
        slope = (12 * sum_xy - 6 * (n - 1) * sum_y) / np.maximum(n * (n * n - 1), 1)
        results = {
            "pair_runs": pa.array(
                suffix_sums[_first_day_of_pair(daily.key), 0].astype(np.int64)
            ),
            "window_runs": pa.array(n.astype(np.int64)),
            "trend_slope": pa.array(slope, mask=(n < 3) | (unpriced > 0)),
        }
        row_to_day = pa.array(daily.of_row, mask=_has_null_pair_key(rows))
        for name, daily_values in results.items():
            rows = rows.append_column(name, daily_values.take(row_to_day))
        yield from (
            rows.take(daily.one_row_each()) if once_per_day else rows
        ).to_batches()


def condense(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate each contiguous segment of a pair's rows to one row per day, preserving every window's sums."""
    for rows in _rebatch(batches, chunk_rows):
        daily = _aggregate_by_day(rows)
        day_indices = np.arange(len(daily.key))
        # Daily rows reuse the first ids of their segment, which preserves its position in production_id order.
        segment_start = np.searchsorted(_pair_index(rows), daily.key >> _DAY_BITS)
        row_indices = segment_start + day_indices - _first_day_of_pair(daily.key)
        columns = {
            **{
                name: rows[name].take(row_indices)
                for name in ("machine_id", "product_id", "production_id")
            },
            "run_date": rows["run_date"].take(daily.one_row_each()),
            "total_leakage": daily.sum_y,
            "_runs": daily.runs,
            "_unpriced": daily.unpriced,
            "_carry": daily.sum_xy
            - _xy_contributions(daily.key, day_indices, daily.runs, daily.sum_y),
        }
        yield from pa.table(columns).to_batches()


def _aggregate_by_day(rows: pa.Table) -> _DailyTotals:
    day = (
        rows["run_date"].cast(pa.int32()).cast(pa.int64()).fill_null(-_EPOCH).to_numpy()
        + _EPOCH
    )
    day_keys, row_to_day = np.unique(
        _pair_index(rows) << _DAY_BITS | day, return_inverse=True
    )
    y = rows["total_leakage"].fill_null(0).to_numpy()
    if "_carry" in rows.column_names:
        runs, unpriced, carry = (
            rows[name].to_numpy() for name in ("_runs", "_unpriced", "_carry")
        )
    else:
        runs = np.ones(len(y))
        unpriced = rows["total_leakage"].is_null().to_numpy()
        carry = 0
    measures = (
        runs,
        unpriced,
        y,
        carry + _xy_contributions(day_keys, row_to_day, runs, y),
    )
    return _DailyTotals(
        day_keys,
        *(np.bincount(row_to_day, measure) for measure in measures),
        row_to_day,
    )


def _xy_contributions(
    day_keys: np.ndarray, row_to_day: np.ndarray, runs: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return each row's contribution to the sum of x * y when combined with rows of the same or later days.

    Uses divide and conquer over a pair's days. Two different days fall into opposite halves of a block at
    exactly one level, where cumulative sums over the later half cover all their rows at once: O(rows * log days).
    """
    contributions = y * (_grouped_cumsum(runs, row_to_day)[:, 0] - runs)
    first_day = _first_day_of_pair(day_keys)
    pair_day_count = np.bincount(first_day)[first_day][row_to_day]
    day_rank = row_to_day - first_day[row_to_day]
    for bit in range(int(day_rank.max()).bit_length()):
        half_size = 1 << bit
        rows = np.flatnonzero(pair_day_count > half_size)
        offset = day_rank[rows] & (2 * half_size - 1)
        block_start = row_to_day[rows] - offset
        is_later = offset >= half_size
        later_runs = runs[rows] * is_later
        later_y = y[rows] * is_later
        runs_before, y_before = _grouped_cumsum(
            np.array([later_runs, later_y]).T, block_start
        ).T
        y_after = np.bincount(block_start, later_y)[block_start] - y_before
        contributions[rows] += np.where(
            is_later, 0, y[rows] * runs_before + runs[rows] * y_after
        )
    return contributions


def _grouped_cumsum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return compensated cumulative sums per group, so one pair's values never affect another's precision."""
    return pd.DataFrame(values).groupby(groups, sort=False).cumsum().to_numpy()


def _first_day_of_pair(day_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(day_keys, day_keys >> _DAY_BITS << _DAY_BITS)


def _has_null_pair_key(rows: pa.Table) -> np.ndarray:
    return (
        rows["machine_id"].is_null().to_numpy()
        | rows["product_id"].is_null().to_numpy()
    )


def _pair_index(rows: pa.Table) -> np.ndarray:
    """Return each row's zero-based pair index in input order. A row with a null key gets its own index."""
    machine_ids, product_ids = (
        rows[name].fill_null(0).to_numpy() for name in ("machine_id", "product_id")
    )
    has_null_key = _has_null_pair_key(rows)
    is_boundary = (
        (machine_ids[1:] != machine_ids[:-1])
        | (product_ids[1:] != product_ids[:-1])
        | has_null_key[1:]
        | has_null_key[:-1]
    )
    return np.concatenate([[0], np.cumsum(is_boundary)])


def _rebatch(batches: Iterable[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _rebatch_by_pair(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    remainder = None
    for chunk in _rebatch(batches, chunk_rows):
        rows = chunk if remainder is None else pa.concat_tables([remainder, chunk])
        pair_index = _pair_index(rows)
        last_pair_start = int(np.searchsorted(pair_index, pair_index[-1]))
        if last_pair_start:
            yield rows.slice(0, last_pair_start)
        remainder = rows.slice(last_pair_start)
    if remainder is not None:
        yield remainder
