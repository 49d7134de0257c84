"""Sufficient statistics for correlation and least-squares regression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pairwise_moments(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the moments of each column pair (``x``, ``y``) in a single scan, using rows where both are non-null.

    Returns one row per pair with its ``position`` in ``column_pairs``, the count ``n``, ``mean_x``, ``mean_y``,
    ``covariance``, ``variance_x`` and ``variance_y``. The variance of a constant column is null. Constant columns are
    detected by comparing min and max, because merging partial moments can leave a tiny non-zero variance.
    """
    points_sql = ", ".join(
        f"struct(double({x}) AS x, double({y}) AS y)" for x, y in column_pairs
    )
    names_sql = ", ".join(f"struct('{x}' AS x, '{y}' AS y)" for x, y in column_pairs)
    moments_sql = """
        struct(
            avg(x) AS mean_x,
            avg(y) AS mean_y,
            covar_pop(x, y) AS covariance,
            IF(min(x) < max(x), var_pop(x), NULL) AS variance_x,
            IF(min(y) < max(y), var_pop(y), NULL) AS variance_y
        ) AS moments"""
    return (
        df.selectExpr(f"posexplode(array({points_sql})) AS (position, point)")
        .select("position", "point.*")
        .dropna()
        .groupBy("position")
        .agg(F.expr(f"struct(count(*) AS n, {moments_sql}) AS found"))
        # Look up results by position in a small map so that pairs with no complete observations still get a row.
        .agg(
            F.expr("map_from_entries(collect_list(struct(position, found))) AS results")
        )
        .selectExpr("results", f"posexplode(array({names_sql})) AS (position, names)")
        .withColumn("found", F.expr("try_element_at(results, position)"))
        .selectExpr(
            "position", "names.*", "coalesce(found.n, 0) AS n", "found.moments.*"
        )
    )


def pairwise_scatter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``sxx``, ``syy`` and ``sxy`` for each column pair (``x``, ``y``) with any complete observations.

    These are centred sums of squares and cross-products over rows where both columns are non-null, and are exactly 0
    for a constant column. Unlike ``pairwise_moments``, this does not explode rows per pair: each task reduces its
    partition to a few matrices.
    """
    columns = list(columns)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [y, x] of each matrix holds the statistic for x over the rows where y is also non-null.
        n, mean, sxx, sxy = np.zeros((4, len(columns), len(columns)))
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null, (batch_n, batch_mean) = ~np.isnan(values), np.zeros((2, *n.shape))
            for y, has_y in enumerate(not_null):
                mask = not_null & has_y
                mins = np.where(
                    mask.any(axis=1), values.min(axis=1, where=mask, initial=np.inf), 0
                )
                batch_n[y] = mask.sum(axis=1)
                batch_mean[y] = mins + (values - mins[:, None]).sum(
                    axis=1, where=mask
                ) / np.maximum(batch_n[y], 1)
            for y, has_y in enumerate(not_null):
                deviations = np.where(
                    not_null & has_y, values - batch_mean[y, :, None], 0
                )
                sxx[y] += np.einsum("xr,xr->x", deviations, deviations)
                sxy[y] += np.einsum(
                    "xr,xr->x",
                    deviations,
                    np.nan_to_num(values[y]) - batch_mean[:, y, None],
                )
            weight = batch_n / np.maximum(n + batch_n, 1)
            delta = batch_mean - mean
            sxx += n * weight * delta * delta
            sxy += n * weight * delta * delta.T
            n, mean = n + batch_n, mean + weight * delta
        pair_names = zip(("y", "x"), zip(*product(columns, repeat=2)))
        stats = {
            "n": n,
            "mean_x": mean,
            "mean_y": mean.T,
            "sxx": sxx,
            "syy": sxx.T,
            "sxy": sxy,
        }
        yield pa.record_batch(
            dict(pair_names) | {name: matrix.ravel() for name, matrix in stats.items()}
        )

    schema = "y string, x string, n double, mean_x double, mean_y double, sxx double, syy double, sxy double"
    partials = df.selectExpr(
        *[f"double({name}) AS {name}" for name in columns]
    ).mapInArrow(summarise_partition, schema)
    # Centre on the largest partition's means so that the merge stays numerically stable for values far from zero.
    pair_window = Window.partitionBy("x", "y")
    offsets = {
        f"d{axis}": F.col(f"mean_{axis}")
        - F.max_by(f"mean_{axis}", "n").over(pair_window)
        for axis in "xy"
    }
    sums = [
        F.expr(
            f"sum(s{a}{b} + n * d{a} * d{b}) - sum(n * d{a}) * sum(n * d{b}) / sum(n) AS s{a}{b}"
        )
        for a, b in ("xx", "yy", "xy")
    ]
    return (
        partials.filter("n > 0")
        .withColumns(offsets)
        .groupBy("x", "y")
        .agg(F.expr("bigint(sum(n)) AS n"), *sums)
    )
