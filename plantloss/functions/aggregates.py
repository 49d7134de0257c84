"""Aliased aggregates. Each takes an output column name and a SQL expression, which defaults to that name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(name: str, of: str | None = None) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.expr(f"coalesce(sum({of or name}), 0) AS {name}")


def total_or_null(name: str, of: str | None = None) -> Column:
    """Return the sum, or null if there are no non-null values."""
    return F.expr(f"sum({of or name}) AS {name}")


def mean(name: str, of: str | None = None) -> Column:
    """Return the mean of the non-null values."""
    return F.expr(f"avg({of or name}) AS {name}")


def row_count(name: str, condition: str | None = None) -> Column:
    """Count all rows, or only those matching ``condition``."""
    return F.expr(
        f"count_if({condition}) AS {name}" if condition else f"count(*) AS {name}"
    )


def partial_mean_aggs(*columns: str) -> list[Column]:
    """Return the partial sums and counts that ``merged_mean`` uses to compute means at a coarser grain."""
    return [
        F.expr(f"{agg}({column}) AS {column}_{agg}")
        for column in columns
        for agg in ("sum", "count")
    ]


def merged_mean(name: str, of: str | None = None) -> Column:
    """Return the mean over the original rows of a column pre-aggregated with ``partial_mean_aggs``."""
    column = of or name
    return F.expr(f"try_divide(sum({column}_sum), sum({column}_count)) AS {name}")
