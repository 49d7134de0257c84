"""Declarative specs for reports that aggregate runs by one dimension, so that several can share a single scan."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import partial, update_wrapper
from typing import Generic, NamedTuple, ParamSpec

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.functions.calendar import month_start
from plantloss.sources.scratch import materialize

MONTH = "month"

# Low-cardinality dimensions, for which one combined grouping set is cheaper than a separate set for each.
_COARSE_LABELS = (MONTH, "shift", "department")

# Matches a sum, count or avg call whose argument has at most two levels of nested parentheses.
_AGGREGATE_CALL = re.compile(
    r"\b(sum|count|avg)\(((?:[^()]|\((?:[^()]|\([^()]*\))*\))*)\)"
)

_Arguments = ParamSpec("_Arguments")


class Rollup(NamedTuple):
    """Named aggregates grouped by one column or by ``MONTH``, plus a final transformation that builds the report.

    Each aggregate is a SQL expression over ``sum``, ``count`` and ``avg``, which can be merged from subtotals.
    """

    by: str
    aggregates: Mapping[str, str]
    finish: Callable[[DataFrame], DataFrame]

    def of(self, runs: DataFrame) -> DataFrame:
        aggs = [
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in self.aggregates.items()
        ]
        return self.finish(
            runs.groupBy(month_start() if self.by == MONTH else self.by).agg(*aggs)
        )


class RollupReport(Generic[_Arguments]):
    """Decorator for a function that returns a ``Rollup``.

    Call the result with the runs as the first argument to build the report, or use its ``rollup`` to share a scan.
    """

    def __init__(self, rollup: Callable[_Arguments, Rollup]) -> None:
        self.rollup = rollup
        update_wrapper(self, rollup)

    def __call__(
        self, runs: DataFrame, *args: _Arguments.args, **options: _Arguments.kwargs
    ) -> DataFrame:
        return self.rollup(*args, **options).of(runs)


def sum_aggregates(*columns: str, **named_exprs: str) -> dict[str, str]:
    """Build sum aggregates, aliasing columns by their own name and expressions by their keyword."""
    return {
        name: f"sum({expr})"
        for name, expr in (dict(zip(columns, columns)) | named_exprs).items()
    }


def sum_and_count(column: str) -> dict[str, str]:
    """Build the partial aggregates that ``merged_mean`` needs to compute a mean over coarser groups."""
    return {
        f"{column}_{function}": f"{function}({column})" for function in ("sum", "count")
    }


def materialize_rollups(
    runs: DataFrame, rollups: Mapping[str, Rollup]
) -> dict[str, Callable[[], DataFrame]]:
    """Eagerly materialize the subtotals for all reports in one grouping-sets pass and return a builder per report.

    Each grouping set duplicates every input row, so the low-cardinality dimensions share one set. Each distinct sum
    and count is computed once.
    """
    aliases: dict[str, str] = {}

    def rewrite_over_subtotals(aggregate_sql: str, merge_func: str) -> str:
        def register_subtotal(function: str, argument: str) -> str:
            return f"{merge_func}({aliases.setdefault(f'{function}({argument})', f'part_{len(aliases)}')})"

        def rewrite_call(call: re.Match[str]) -> str:
            if call[1] == "avg":
                return f"try_divide({register_subtotal('sum', call[2])}, {register_subtotal('count', call[2])})"
            return register_subtotal(*call.groups())

        return _AGGREGATE_CALL.sub(rewrite_call, aggregate_sql)

    report_exprs = {}
    for report, (dim, aggs, _) in rollups.items():
        merge_func = "sum" if dim in _COARSE_LABELS else ""
        report_exprs[report] = [
            F.expr(f"{rewrite_over_subtotals(sql, merge_func)} AS {name}")
            for name, sql in aggs.items()
        ]
    dims = list(dict.fromkeys(rollup.by for rollup in rollups.values()))
    coarse_dims = tuple(dim for dim in dims if dim in _COARSE_LABELS)
    grouping_sets = dict.fromkeys(
        coarse_dims if dim in coarse_dims else (dim,) for dim in dims
    )
    flags = [F.expr(f"grouping({dim}) = 0 AS by_{dim}") for dim in dims]
    grouped = runs.withColumn(MONTH, month_start()).groupingSets(
        list(map(list, grouping_sets)), *dims
    )
    subtotals = materialize(
        grouped.agg(
            *flags, *[F.expr(f"{sql} AS {name}") for sql, name in aliases.items()]
        ),
        "totals",
    )

    def build_report(report: str) -> DataFrame:
        dim, _, finish = rollups[report]
        df = subtotals.filter(f"by_{dim}")
        exprs = report_exprs[report]
        return finish(
            df.groupBy(dim).agg(*exprs)
            if dim in coarse_dims
            else df.select(dim, *exprs)
        )

    return {report: partial(build_report, report) for report in rollups}
