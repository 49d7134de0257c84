"""Exact quantiles for data too large for ``percentile``, which collects all values in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.ordering import compute_running_totals
from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count, total
from plantloss.sources.scratch import materialize

# The sketch's relative rank error is at most 1 / accuracy; the bracket margin is five times that.
_SKETCH_ACCURACY = 2_000
_MEDIAN_BRACKET_MARGIN = 5 / _SKETCH_ACCURACY


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the linearly interpolated quantile of a column's non-null values, or None if there are none."""
    if not 0 <= probability <= 1:
        raise ValueError(f"probability must lie between 0 and 1, not {probability}")
    counts_df = (
        df.filter(f"{column} IS NOT NULL").groupBy(column).agg(row_count("copies"))
    )
    cumulative_df, grand_totals = compute_running_totals(
        counts_df, [column], through="copies"
    )
    if grand_totals["through"] == 0:
        return None
    position = Fraction(str(probability)) * (grand_totals["through"] - 1)
    lower, upper = cumulative_df.selectExpr(
        f"min({column}) FILTER (WHERE through > {math.floor(position)})",
        f"min({column}) FILTER (WHERE through > {math.ceil(position)})",
    ).first()
    return lower + (upper - lower) * float(position % 1)


def exact_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``median`` and ``value_count`` of the non-null ``value`` column for each group.

    A mergeable quantile sketch first bounds each median. Clamping values to those bounds preserves
    the middle values and collapses nearly all others, leaving few distinct values to sort.
    """
    keys = list(keys)
    bracket_expr = f"percentile_approx(value, array({0.5 - _MEDIAN_BRACKET_MARGIN}D, {0.5 + _MEDIAN_BRACKET_MARGIN}D), {_SKETCH_ACCURACY}) AS bracket"
    brackets_df = materialize(
        df.groupBy(*keys).agg(F.expr(bracket_expr)), "median_brackets"
    )
    counts_df = (
        join_lookup(df, brackets_df, keys)
        .groupBy(
            *keys, F.expr("least(greatest(value, bracket[0]), bracket[1]) AS value")
        )
        .agg(row_count("copies"))
    )
    cumulative_df = compute_running_totals(
        counts_df, [*keys, "value"], through="copies"
    ).rows
    group_stats_df = cumulative_df.groupBy(*keys).agg(
        F.expr("min(through - copies) AS before"), total("value_count", "copies")
    )
    lower_expr = "min(value) FILTER (WHERE 2 * (through - before) >= value_count)"
    upper_expr = "min(value) FILTER (WHERE 2 * (through - before) > value_count)"
    return (
        join_lookup(cumulative_df, materialize(group_stats_df, "median_extents"), keys)
        .groupBy(*keys, "value_count")
        .agg(F.expr(f"({lower_expr} + {upper_expr}) / 2 AS median"))
    )
