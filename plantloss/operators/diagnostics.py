"""Root-cause analysis of losses: correlations, top contributors and trends."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal, localcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantloss.distributed.ordering import (
    RANK_DECIMALS,
    desc_sort_key,
    compute_running_totals,
)
from plantloss.functions.aggregates import (
    mean,
    partial_mean_aggs,
    merged_mean,
    row_count,
    total,
)
from plantloss.operators.moments import pairwise_moments
from plantloss.schemas import MACHINE_PRODUCT_KEY
from plantloss.sources.scratch import checkpoint

_CORRELATION_PAIRS = (
    ("downtime_hrs", "total_leakage"),
    ("overtime_hours", "rejection_rate"),
)

# Rates and hours per day that are equal to this many decimal places are treated as ties.
_METRIC_DECIMALS = 12


def loss_correlations(priced_runs: DataFrame) -> DataFrame:
    """Compute Pearson's r for downtime vs. leakage and overtime vs. rejection rate; null if either variance is zero."""
    return pairwise_moments(priced_runs, _CORRELATION_PAIRS).selectExpr(
        "x",
        "y",
        "n AS run_count",
        "try_divide(covariance, sqrt(variance_x * variance_y)) AS r",
    )


def root_cause_leaders(runs: DataFrame) -> DataFrame:
    """Return the top machine by downtime per active day, and the top product and its top supplier by rejection rate."""
    machine_downtime = (
        runs.filter("run_date IS NOT NULL")
        .groupBy("machine_id")
        .agg(F.expr("sum(downtime_hrs) / count(DISTINCT run_date) AS figure"))
    )
    product_suppliers = runs.filter("product_id IS NOT NULL").groupBy(
        "product_id", "supplier_id"
    )
    product_suppliers = checkpoint(
        product_suppliers.agg(*partial_mean_aggs("rejection_rate"))
    )
    avg_rejection = merged_mean("figure", "rejection_rate")
    top_product = _top_member(
        product_suppliers.groupBy("product_id").agg(avg_rejection), "product"
    )
    by_supplier = product_suppliers.join(
        top_product, F.expr("product_id = member_id"), "left_semi"
    ).groupBy("supplier_id")
    return (
        _top_member(machine_downtime, "machine")
        .unionByName(top_product)
        .unionByName(_top_member(by_supplier.agg(avg_rejection), "supplier"))
    )


def shift_uplift(runs: DataFrame, base_shift: str = "Morning") -> DataFrame:
    """Return each shift's fractional increase in mean overtime and rejection rate over ``base_shift``."""
    metrics = {"overtime": "overtime_hours", "rejection": "rejection_rate"}
    means = checkpoint(
        runs.groupBy("shift").agg(
            *[mean(name, column) for name, column in metrics.items()]
        )
    )
    base_means = means.filter(F.col("shift") == base_shift).first() or dict.fromkeys(
        metrics
    )
    uplifts = [
        (F.try_divide(name, F.lit(base_means[name])) - 1).alias(f"{name}_uplift")
        for name in metrics
    ]
    return means.select("shift", *uplifts)


def quarterly_growth(priced_runs: DataFrame) -> DataFrame:
    """Return leakage per quarter and its growth relative to that year's first quarter with runs."""
    first_quarter_leakage = F.first("total_leakage").over(
        Window.partitionBy("year").orderBy("quarter")
    )
    return (
        priced_runs.filter("run_date IS NOT NULL")
        .groupBy(
            F.expr("year(run_date) AS year"), F.expr("quarter(run_date) AS quarter")
        )
        .agg(total("total_leakage"))
        .withColumn("growth", F.try_divide("total_leakage", first_quarter_leakage) - 1)
    )


def leakage_pareto(priced_runs: DataFrame, vital_share: float = 0.8) -> DataFrame:
    """Rank machine-product pairs with positive leakage, flagging the top pairs that together reach ``vital_share``.

    Amounts are summed as decimals, so the cumulative share is non-decreasing and ends at exactly 1.
    """
    pairs = (
        priced_runs.dropna(subset=MACHINE_PRODUCT_KEY)
        .groupBy(*MACHINE_PRODUCT_KEY)
        .agg(
            F.expr(
                f"CAST(sum(total_leakage) AS decimal(38, {RANK_DECIMALS})) AS amount"
            )
        )
        .filter("amount > 0")
    )
    ranked, grand_totals = compute_running_totals(
        pairs, [F.desc("amount"), *MACHINE_PRODUCT_KEY], place="1L", so_far="amount"
    )
    total_amount = Decimal(grand_totals["so_far"])
    with localcontext(prec=38, rounding=ROUND_CEILING):
        cutoff_amount = round(total_amount * Decimal(str(vital_share)), RANK_DECIMALS)
    return ranked.selectExpr(
        *MACHINE_PRODUCT_KEY,
        "place",
        "double(amount) AS total_leakage",
        f"try_divide(double(so_far), double({total_amount}BD)) AS cumulative_share",
        f"so_far - amount < {cutoff_amount}BD AS is_vital",
    )


def machine_age_effect(priced_runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Return mean downtime, maintenance cost, rejection rate and leakage by machine type and age in whole years."""
    mean_columns = {
        "avg_downtime": "downtime_hrs",
        "avg_maintenance_cost": "maintenance_cost",
        "avg_rejection": "rejection_rate",
        "avg_leakage": "total_leakage",
    }
    return (
        priced_runs.groupBy("machine_id", "run_date")
        .agg(row_count("run_count"), *partial_mean_aggs(*mean_columns.values()))
        .join(machines, "machine_id")
        .filter("installation_date <= run_date")
        .groupBy(
            "machine_type",
            F.expr("int(datediff(run_date, installation_date) DIV 365) AS age_years"),
        )
        .agg(
            total("run_count"),
            F.expr("count(DISTINCT machine_id) AS machine_count"),
            *[merged_mean(name, column) for name, column in mean_columns.items()],
        )
    )


def operator_skill_effect(runs: DataFrame, operators: DataFrame) -> DataFrame:
    """Return mean rejection rate and overtime by skill level, shift and whether the operator prefers that shift."""
    return (
        runs.groupBy("operator_id", "shift")
        .agg(
            row_count("run_count"),
            *partial_mean_aggs("rejection_rate", "overtime_hours"),
        )
        .join(operators, "operator_id", "left")
        .groupBy(
            "skill_level",
            "shift",
            F.expr("shift = shift_preference AS on_preferred_shift"),
        )
        .agg(
            total("run_count"),
            row_count("operator_count", "operator_id IS NOT NULL"),
            merged_mean("avg_rejection", "rejection_rate"),
            merged_mean("avg_overtime_hours", "overtime_hours"),
        )
    )


def _top_member(metrics: DataFrame, dimension: str) -> DataFrame:
    candidates = metrics.selectExpr(
        f"'{dimension}' AS dimension", f"{dimension}_id AS member_id", "figure"
    ).dropna()
    return candidates.orderBy(
        desc_sort_key("figure", _METRIC_DECIMALS), "member_id"
    ).limit(1)
