"""Anomaly detection for runs: downtime outliers, control limits and robust z-scores. All statistics are exact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantloss.distributed.quantiles import exact_medians, exact_quantile
from plantloss.distributed.skew import (
    MAX_GROUP_ROWS,
    join_lookup,
    null_key_salt,
    split_large_groups,
)
from plantloss.functions.aggregates import row_count, total
from plantloss.sources.scratch import checkpoint, materialize

# Absolute tolerance for floating-point comparisons.
EPSILON = 1e-9

# Scales a median absolute deviation to the standard deviation, assuming normally distributed values.
_MAD_TO_SIGMA = 1.4826

# Features used for anomaly scoring. On a tie, the one listed first is reported as the driver.
_FEATURES = {
    "energy": "IF(actual_quantity > 0, energy_consumption_kwh / actual_quantity, NULL)",
    "material": "IF(standard_material_usage > 0, actual_material_usage / standard_material_usage, NULL)",
    "downtime": "downtime_hrs",
    "rejection": "rejection_rate",
}

# Terms summed to compute a control limit. Shifting by the minimum keeps the variance numerically stable.
_MOMENTS = {
    "kept": "runs",
    "sum": "runs * (hours - lowest)",
    "squares": "runs * (hours - lowest) * (hours - lowest)",
}


def downtime_outliers(runs: DataFrame, quantile: float = 0.98) -> DataFrame:
    """Return every run with an ``is_outlier`` flag, set if its downtime exceeds the given quantile across all runs."""
    threshold = F.lit(exact_quantile(runs, "downtime_hrs", quantile)).cast("double")
    with_threshold = runs.select(
        "production_id", "downtime_hrs", threshold.alias("threshold")
    )
    return with_threshold.withColumn(
        "is_outlier", F.expr("(downtime_hrs > threshold) IS TRUE")
    )


def anomaly_scores(
    runs: DataFrame,
    cutoff: float = 3.5,
    min_values: int = 30,
    max_product_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Score each run by its highest robust z-score across all features.

    Z-scores use the product's median and median absolute deviation (MAD), so outliers do not inflate
    the scale. A feature is scored only if it has at least ``min_values`` values and a non-zero MAD.
    """
    features = runs.selectExpr(
        "production_id",
        "product_id",
        *[f"{_FEATURES[name]} AS {name}" for name in _FEATURES],
    )
    small_groups, large_groups = split_large_groups(
        features, ["product_id"], max_product_rows
    )
    with_stats = _with_median_mad_by_window(small_groups)
    if large_groups is not None:
        with_stats = with_stats.unionByName(_with_median_mad_by_selection(large_groups))

    z_score_exprs = [
        f"IF({name}_count >= {min_values} AND {name}_mad > {EPSILON}D,"
        f" ({name} - {name}_median) / ({_MAD_TO_SIGMA}D * {name}_mad), NULL) AS {name}"
        for name in _FEATURES
    ]
    # round() is slow, so evaluate it only for the rare z-score that is close to the maximum but not equal to it.
    driver_cases = " ".join(
        f"WHEN {name} = anomaly_score"
        f" OR anomaly_score - {name} <= {EPSILON}D AND round({name}, 9) = round(anomaly_score, 9) THEN '{name}'"
        for name in _FEATURES
    )
    return (
        with_stats.selectExpr("production_id", *z_score_exprs)
        .withColumn("anomaly_score", F.greatest(*_FEATURES))
        .selectExpr(
            "production_id",
            "anomaly_score",
            f"CASE {driver_cases} END AS driver",
            f"(anomaly_score > {cutoff}D) IS TRUE AS is_anomaly",
        )
    )


def control_limits(
    runs: DataFrame, sigmas: float = 3.0, max_machine_values: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute each machine's normal downtime and upper control limit by iterative sigma clipping.

    The limit is the mean plus ``sigmas`` sample standard deviations. Runs above it are excluded and it is
    recomputed until no remaining run exceeds it. ``rounds`` counts the iterations that excluded any runs.
    """
    valid_runs = runs.dropna(subset=["machine_id", "downtime_hrs"])
    histogram = checkpoint(
        valid_runs.groupBy("machine_id", F.expr("downtime_hrs AS hours")).agg(
            row_count("runs")
        )
    )
    small_groups, large_groups = split_large_groups(
        histogram, ["machine_id"], max_machine_values
    )
    limits = _sigma_clip_by_window(small_groups, sigmas)
    return (
        limits
        if large_groups is None
        else limits.unionByName(_sigma_clip_iteratively(large_groups, sigmas))
    )


def _with_median_mad_by_window(features: DataFrame) -> DataFrame:
    """Add each feature's count, median and MAD for products that fit in one task, using one shuffle and no join."""
    product_window = Window.partitionBy("product_id", "_salt")
    median_cols = {
        f"{name}_{statistic}": F.expr(f"{statistic}({name})").over(product_window)
        for name in _FEATURES
        for statistic in ("count", "median")
    }
    mad_cols = {
        f"{name}_mad": F.expr(f"median(abs({name} - {name}_median))").over(
            product_window
        )
        for name in _FEATURES
    }
    salted = features.withColumn("_salt", null_key_salt(["product_id"]))
    return salted.withColumns(median_cols).withColumns(mad_cols).drop("_salt")


def _with_median_mad_by_selection(features: DataFrame) -> DataFrame:
    """Add each feature's count, median and MAD for products too large for one task, using distributed selection."""

    def compute_medians(
        df: DataFrame, value_template: str, **statistics: str
    ) -> DataFrame:
        values_sql = ", ".join(value_template.format(name=name) for name in _FEATURES)
        values = df.selectExpr(
            "product_id", f"posexplode(array({values_sql})) AS (feature, value)"
        ).dropna()
        pivot_aggs = [
            F.expr(
                f"max({statistic}) FILTER (WHERE feature = {index}) AS {name}_{suffix}"
            )
            for index, name in enumerate(_FEATURES)
            for suffix, statistic in statistics.items()
        ]
        return (
            exact_medians(values, ["product_id", "feature"])
            .groupBy("product_id")
            .agg(*pivot_aggs)
        )

    medians = materialize(
        compute_medians(features, "{name}", count="value_count", median="median"),
        "centres",
    )
    mads = compute_medians(
        join_lookup(features, medians, ["product_id"]),
        "abs({name} - {name}_median)",
        mad="median",
    )
    product_stats = materialize(medians.join(mads, "product_id"), "norms")
    return join_lookup(features, product_stats, ["product_id"], "left")


def _control_limit_exprs(sigmas: float) -> dict[str, str]:
    """Return SQL expressions for the mean and upper control limit.

    They read the count ``kept`` and the ``sum`` and sum of ``squares`` of offsets from the minimum, ``lowest``.
    """
    variance_sql = "greatest(squares - sum * sum / kept, 0) / greatest(kept - 1, 1)"
    return {
        "normal_downtime": "lowest + sum / kept",
        "upper_limit": f"lowest + sum / kept + {sigmas}D * sqrt({variance_sql})",
    }


def _sigma_clip_by_window(histogram: DataFrame, sigmas: float) -> DataFrame:
    """Run all sigma-clipping iterations in one query, for machines whose distinct values fit in one task.

    The retained values are always a prefix of the sorted values, so a cumulative window gives the limit for
    every possible prefix. Folding over the prefixes from longest to shortest reproduces the iterations.
    """
    cumulative_window = (
        Window.partitionBy("machine_id")
        .orderBy("hours")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    clip_sql = f"""
        aggregate(
            steps,
            named_struct('top', steps[0], 'rounds', 0, 'cutoff', steps[0].upper_limit),
            (walk, step) -> IF(
                walk.top.hours - walk.cutoff > {EPSILON}D AND step.hours - walk.cutoff <= {EPSILON}D,
                named_struct('top', step, 'rounds', walk.rounds + 1, 'cutoff', step.upper_limit),
                walk)
        ) AS walk"""
    return (
        histogram.withColumn("lowest", F.first("hours").over(cumulative_window))
        .withColumns(
            {
                name: F.expr(f"sum({term})").over(cumulative_window)
                for name, term in _MOMENTS.items()
            }
        )
        .withColumns(
            {
                name: F.expr(formula)
                for name, formula in _control_limit_exprs(sigmas).items()
            }
        )
        .groupBy("machine_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hours, kept, normal_downtime, upper_limit)), false) AS steps"
            )
        )
        .selectExpr("machine_id", "steps[0].kept AS all_runs", clip_sql)
        .selectExpr(
            "machine_id",
            "walk.top.kept AS kept_runs",
            "all_runs - walk.top.kept AS removed_runs",
            "walk.rounds",
            "walk.top.normal_downtime",
            "walk.top.upper_limit",
        )
    )


def _sigma_clip_iteratively(histogram: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip with one aggregation per iteration, for machines with too many distinct values for one task."""
    unconverged = histogram.groupBy("machine_id").agg(
        total("all_runs", "runs"),
        F.expr("min(hours) AS lowest"),
        F.expr("max(hours) AS upper_limit"),
    )
    unconverged = materialize(unconverged, "control_limits")
    converged_dfs = []
    while not converged_dfs or not unconverged.isEmpty():
        limits = (
            join_lookup(histogram, unconverged, ["machine_id"])
            .filter(f"hours - upper_limit <= {EPSILON}D")
            .groupBy("machine_id", "all_runs", "lowest")
            .agg(
                F.expr("max(hours) AS highest"),
                *[total(name, term) for name, term in _MOMENTS.items()],
            )
            .withColumns(
                {
                    name: F.expr(formula)
                    for name, formula in _control_limit_exprs(sigmas).items()
                }
            )
        )
        limits = materialize(limits, "control_limits")
        has_converged = F.expr(f"highest - upper_limit <= {EPSILON}D")
        unconverged = limits.filter(~has_converged).select(
            "machine_id", "all_runs", "lowest", "upper_limit"
        )
        converged_dfs.append(
            limits.filter(has_converged).selectExpr(
                "machine_id",
                "kept AS kept_runs",
                "all_runs - kept AS removed_runs",
                f"{len(converged_dfs)} AS rounds",
                "normal_downtime",
                "upper_limit",
            )
        )
    return reduce(DataFrame.unionByName, converged_dfs)
