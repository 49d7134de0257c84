"""Scalable top-N, ranking and running totals."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal, localcontext
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count, total
from plantloss.sources.scratch import checkpoint

# Monetary totals that are equal when rounded to this many decimals share a rank.
RANK_DECIMALS = 4


class RunningTotals(NamedTuple):
    rows: DataFrame
    grand_totals: dict[str, int | Decimal]


def desc_sort_key(expr: str, decimals: int = 6) -> Column:
    """Return a descending, nulls-last sort key, rounded so that equal sums tie regardless of summation order."""
    return F.expr(f"round({expr}, {decimals})").desc()


def top_n(df: DataFrame, count: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``count`` rows with a 1-based ``place`` column. Each task emits only its local top N."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(count).select(row_number, "*")


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **sum_exprs: str
) -> RunningTotals:
    """Add a cumulative sum column for each keyword argument, an integer or decimal SQL expression.

    Rows are range-partitioned by ``order_by``, which must be unique. Each partition is summed independently
    and offset by the total of the preceding partitions. One row per shuffle partition is collected to the driver.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums_df = partitioned_df.groupBy("_range").agg(
        *[total(name, expr) for name, expr in sum_exprs.items()]
    )
    sums_by_partition = {row["_range"]: row for row in sums_df.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    columns, grand_totals = {}, {}
    for name, expr in sum_exprs.items():
        subtotals = [
            sums_by_partition[i][name] if i in sums_by_partition else 0
            for i in range(max(sums_by_partition, default=0) + 1)
        ]
        with localcontext(prec=38):
            *offsets, grand_totals[name] = accumulate(subtotals, initial=0)
        sql_type = sums_df.schema[name].dataType.simpleString()
        offset = F.expr(
            f"CAST(split('{','.join(map(str, offsets))}', ',') AS array<{sql_type}>)[_range]"
        )
        columns[name] = offset + F.expr(f"sum({expr})").over(window)
    return RunningTotals(
        partitioned_df.withColumns(columns).drop("_range"), grand_totals
    )


def with_average_ranks(df: DataFrame, **rank_columns: str) -> DataFrame:
    """Add a descending rank for each keyword argument, a non-null column. Ties get their average rank: 1, 2.5, 2.5, 4.

    Tied values are aggregated to one row before sorting, and all rankings are stacked so they share a single sort.
    """
    df = checkpoint(df)
    rounded_exprs = [
        f"round({column}, {RANK_DECIMALS})" for column in rank_columns.values()
    ]
    tie_counts_df = (
        df.selectExpr(
            f"posexplode(array({', '.join(rounded_exprs)})) AS (_ranking, _amount)"
        )
        .groupBy("_ranking", "_amount")
        .agg(row_count("_tied"))
    )
    cumulative_df, grand_totals = compute_running_totals(
        tie_counts_df, ["_ranking", F.desc("_amount")], _through="_tied"
    )
    num_rows = grand_totals["_through"] // len(rank_columns)
    for index, (name, expr) in enumerate(zip(rank_columns, rounded_exprs)):
        ranks_df = cumulative_df.filter(f"_ranking = {index}").selectExpr(
            "_amount", f"_through - {index * num_rows}L - (_tied - 1) / 2 AS {name}"
        )
        df = join_lookup(
            df.withColumn("_amount", F.expr(expr)), ranks_df, ["_amount"]
        ).drop("_amount")
    return df


def with_top_average_ranks(
    top_df: DataFrame, df: DataFrame, count: int, **rank_columns: str
) -> DataFrame:
    """Like ``with_average_ranks``, but only for the top ``count`` rows of ``df``. Ties beyond the cutoff still count."""
    for name, column in rank_columns.items():
        amount = F.expr(f"round({column}, {RANK_DECIMALS}) AS _amount")
        tie_counts_df = (
            df.groupBy(amount)
            .agg(row_count("_tied"))
            .orderBy(F.desc("_amount"))
            .limit(count)
        )
        ranks_df = tie_counts_df.selectExpr(
            "_amount",
            f"sum(_tied) OVER (ORDER BY _amount DESC) - (_tied - 1) / 2 AS {name}",
        )
        top_df = top_df.select("*", amount).join(ranks_df, "_amount").drop("_amount")
    return top_df
