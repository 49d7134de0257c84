"""Find leakage hot spots: combinations of dimension values whose mean leakage clearly exceeds all of their roll-ups.

A *slice* is a cube cell: it fixes some of the six dimensions to one value each and is null in the others. A full cube
would shuffle every run 64 times, mostly into slices far too small to matter. Instead, the id dimensions are processed
one at a time, as in bottom-up iceberg cubing (Beyer and Ramakrishnan, 1999). A subtotal keeps an id only if that id,
combined with those already fixed, meets the minimum support, since no narrower slice can have more runs. Rolling up
the id merges the rows into fewer subtotals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import total
from plantloss.operators.anomalies import EPSILON
from plantloss.sources.scratch import materialize, materialize_with_cleanup

# Ordered by descending cardinality, since high-cardinality ids prune the most.
_ID_COLUMNS = ["operator_id", "product_id", "machine_id", "supplier_id"]
_LABEL_COLUMNS = ["shift", "department"]
DIMENSIONS = ["machine_id", "product_id", "supplier_id", "operator_id", *_LABEL_COLUMNS]


def leakage_hot_spots(
    priced_runs: DataFrame, min_runs: int = 30, margin: float = 0.2
) -> DataFrame:
    """Return slices with at least ``min_runs`` runs whose mean leakage exceeds ``baseline`` by a relative ``margin``.

    The baseline is the highest mean among a slice's ancestors (its roll-ups, including the grand total), so a bad
    machine is reported once, not again for each of its products. ``excess_leakage`` is the slice's leakage above the
    baseline; it is not additive because slices overlap. Results are sorted by descending excess.
    """
    if not 0 <= margin <= 1:
        raise ValueError("the margin must be from 0 to 1")

    def exceeds_baseline(baseline: Column) -> Column:
        return F.col("avg_leakage") - baseline > margin * F.abs(baseline) + EPSILON

    slices = materialize_with_cleanup(
        priced_runs.sparkSession,
        "slices",
        lambda: frequent_slices(priced_runs, min_runs),
    )
    is_grand_total = " AND ".join(f"{dimension} IS NULL" for dimension in DIMENSIONS)
    overall_mean = F.lit(
        slices.filter(is_grand_total).agg(F.max("avg_leakage")).first()[0]
    ).cast("double")
    # Few slices exceed even the overall mean, so filter to those before joining with their ancestors.
    candidates = slices.filter(exceeds_baseline(overall_mean)).select(
        F.struct(*slices.columns).alias("spot"), *DIMENSIONS
    )
    slice_means = slices.selectExpr(*DIMENSIONS, "avg_leakage AS broader_mean")
    with_ancestors = join_lookup(
        _expand_grouping_sets(candidates, DIMENSIONS).filter(f"NOT ({is_grand_total})"),
        slice_means,
        DIMENSIONS,
    )
    is_same_slice = " AND ".join(
        f"{dimension} <=> spot.{dimension}" for dimension in DIMENSIONS
    )
    return (
        with_ancestors.groupBy("spot")
        .agg(
            F.greatest(
                overall_mean, F.expr(f"max(IF({is_same_slice}, NULL, broader_mean))")
            ).alias("baseline")
        )
        .select("spot.*", "baseline")
        .filter(exceeds_baseline(F.col("baseline")))
        .withColumn("excess_leakage", F.expr("run_count * (avg_leakage - baseline)"))
        .orderBy(F.desc("excess_leakage"), *DIMENSIONS)
    )


def frequent_slices(priced_runs: DataFrame, min_runs: int) -> DataFrame:
    """Return ``run_count`` and ``avg_leakage`` for every slice with at least ``min_runs`` runs of non-null leakage.

    A run with a null dimension still counts toward the slices that roll up that dimension.
    """
    subtotals = priced_runs.filter("total_leakage IS NOT NULL").selectExpr(
        *DIMENSIONS, "1L AS run_count", "total_leakage"
    )
    for depth, dimension in enumerate(_ID_COLUMNS, 1):
        non_null_rows = subtotals.dropna(subset=dimension)
        prefix_columns = _ID_COLUMNS[:depth]
        frequent_keys = (
            _merged(non_null_rows, prefix_columns)
            .filter(F.col("run_count") >= min_runs)
            .select(*prefix_columns)
        )
        frequent_rows = join_lookup(
            non_null_rows,
            materialize(frequent_keys, "frequent_values"),
            prefix_columns,
            "left_semi",
        )
        rolled_up = _merged(
            subtotals, [other for other in DIMENSIONS if other != dimension]
        )
        subtotals = materialize(
            frequent_rows.unionByName(rolled_up, allowMissingColumns=True), "subtotals"
        )
    slices = _merged(
        _expand_grouping_sets(subtotals, _LABEL_COLUMNS), DIMENSIONS
    ).filter(F.col("run_count") >= min_runs)
    return slices.selectExpr(
        *DIMENSIONS, "run_count", "total_leakage / run_count AS avg_leakage"
    )


def _merged(subtotals: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    return subtotals.groupBy(*dimensions).agg(
        total("run_count"), total("total_leakage")
    )


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Emit each row once per subset of its non-null ``dimensions``, including the empty one, with that subset nulled."""
    for name in dimensions:
        df = df.withColumn(
            name,
            F.expr(f"explode(IF({name} IS NULL, array({name}), array({name}, NULL)))"),
        )
    return df
