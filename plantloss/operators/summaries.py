"""Aggregated tables for the dashboard charts.

Charts cannot display a null label, so runs with a null grouping key are excluded. Empty sums default to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from plantloss.config import Rates, Recovery
from plantloss.distributed.ordering import desc_sort_key, top_n
from plantloss.functions.aggregates import total
from plantloss.functions.calendar import month_label
from plantloss.functions.leakage import (
    LEAKAGE_CATEGORIES,
    leakage_percent,
    lost_production_sql,
)
from plantloss.functions.priority import recoverable_leakage
from plantloss.operators.rollups import MONTH, Rollup, RollupReport, sum_aggregates


def executive_kpis(scored: DataFrame, recovery: Recovery = Recovery()) -> DataFrame:
    """Return total cost, leakage, leakage as a percentage of cost, and recoverable savings.

    Only runs with a priority level count towards recoverable savings.
    """
    return (
        scored.withColumn("recoverable", recoverable_leakage(recovery))
        .agg(
            total("total_cost", "total_production_cost"),
            total("total_leakage"),
            total(
                "recoverable_savings", "IF(priority_level IS NULL, NULL, recoverable)"
            ),
        )
        .select(
            "total_cost",
            "total_leakage",
            leakage_percent().alias("leakage_pct"),
            "recoverable_savings",
        )
    )


def top_machines(priced: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` machines with the highest total leakage."""
    totals = _group_by_non_null(priced, "machine_id").agg(total("total_leakage"))
    return top_n(totals, count, [desc_sort_key("total_leakage"), "machine_id"])


def leakage_by_category(priced: DataFrame) -> DataFrame:
    """Return the leakage in each of the six categories and its share of their total."""
    return (
        priced.agg(
            *[total(label, column) for label, column in LEAKAGE_CATEGORIES.items()]
        )
        .withColumn("overall", F.expr(" + ".join(LEAKAGE_CATEGORIES)))
        .unpivot("overall", list(LEAKAGE_CATEGORIES), "category", "leakage")
        .selectExpr("category", "leakage", "try_divide(leakage, overall) AS share")
    )


@RollupReport
def monthly_trends() -> Rollup:
    """Aggregate leakage, mean rejection rate and overtime cost for each month that has priced runs."""
    metrics = {
        **_totals("total_leakage"),
        "rejection_rate": "avg(rejection_rate)",
        **_totals("overtime_cost"),
    }
    label = month_label(MONTH)
    return Rollup(
        MONTH,
        metrics,
        lambda df: df.dropna(subset=MONTH).withColumn(MONTH, label).orderBy(MONTH),
    )


def expected_vs_actual(priced: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Compare budget with spend in the four budgeted categories. Unlike in leakage, savings offset overruns."""
    spend = {
        "Material": "material_cost",
        "Labor": f"overtime_cost + actual_quantity * {rates.labor}D",
        "Energy": "energy_cost",
        "Maintenance": "maintenance_cost",
    }
    budget = {label: f"expected_{label.lower()}_cost" for label in spend}
    sum_cols = [
        *budget.values(),
        "material_cost",
        "overtime_cost",
        "actual_quantity",
        "energy_cost",
        "maintenance_cost",
    ]
    stack_args = ", ".join(
        f"'{label}', {budget[label]}, {spend[label]}" for label in spend
    )
    return priced.agg(*map(total, sum_cols)).selectExpr(
        f"stack({len(spend)}, {stack_args}) AS (category, expected, actual)"
    )


def product_leaderboards(priced: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by each of leakage, material usage above standard and rework cost."""
    # Spark applies the rank filter in each task before the shuffle, so no window partition receives all products.
    rank_window = Window.partitionBy("board").orderBy(
        desc_sort_key("amount"), "product_id"
    )
    return (
        _product_totals(priced)
        .unpivot(
            "product_id", ["leakage", "material_variance", "rework"], "board", "amount"
        )
        .select(
            "board",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "amount",
        )
        .filter(F.col("place") <= count)
    )


def top_material_variance(priced: DataFrame, count: int = 10) -> DataFrame:
    """Return the products with the highest material variance, with their standard and actual usage."""
    usage = _product_totals(priced).drop("leakage", "rework")
    return top_n(usage, count, [desc_sort_key("material_variance"), "product_id"])


def leakage_by_shift_and_department(priced: DataFrame) -> DataFrame:
    """Sum leakage per shift and, separately, per department in a single scan."""
    return (
        priced.groupBy("shift", "department")
        .agg(total("total_leakage"))
        .unpivot("total_leakage", ["shift", "department"], "dimension", "member")
        .filter("member IS NOT NULL")
        .groupBy("dimension", "member")
        .agg(total("total_leakage"))
    )


@RollupReport
def machine_performance(rates: Rates = Rates()) -> Rollup:
    """Aggregate actual and planned output, maintenance cost, downtime and lost production value per machine."""
    metrics = {
        **_totals("actual_quantity", "planned_quantity"),
        "utilisation": "try_divide(coalesce(sum(actual_quantity), 0), sum(planned_quantity))",
        **_totals(
            "maintenance_cost", "downtime_hrs", lost_prod=lost_production_sql(rates)
        ),
    }
    return Rollup("machine_id", metrics, lambda df: df.filter("machine_id IS NOT NULL"))


def downtime_by_reason(runs: DataFrame) -> DataFrame:
    """Sum downtime hours per non-null downtime reason."""
    return _group_by_non_null(runs, "downtime_reason").agg(total("downtime_hrs"))


def supplier_waste(runs: DataFrame) -> DataFrame:
    """Sum material waste and rejected units per supplier."""
    return _group_by_non_null(runs, "supplier_id").agg(
        total("material_waste"), total("rejected_units")
    )


def department_energy_kwh(priced: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Compare each department's energy consumption with its energy budget converted to kWh."""
    return (
        _group_by_non_null(priced, "department")
        .agg(total("energy_consumption_kwh"), total("expected_energy_cost"))
        .withColumn(
            "expected_kwh", F.expr(f"try_divide(expected_energy_cost, {rates.kwh}D)")
        )
    )


def shift_productivity(runs: DataFrame) -> DataFrame:
    """Return units per hour and overtime hours per shift."""
    throughput_cols = ["actual_quantity", "production_time_hrs"]
    return (
        _group_by_non_null(runs, "shift")
        .agg(*map(total, throughput_cols), total("overtime_hours"))
        .selectExpr(
            "shift",
            *throughput_cols,
            "try_divide(actual_quantity, production_time_hrs) AS units_per_hr",
            "overtime_hours",
        )
    )


def _totals(*columns: str, **named_exprs: str) -> dict[str, str]:
    return {
        name: f"coalesce({sum_expr}, 0)"
        for name, sum_expr in sum_aggregates(*columns, **named_exprs).items()
    }


def _group_by_non_null(runs: DataFrame, group_col: str) -> GroupedData:
    return runs.filter(f"{group_col} IS NOT NULL").groupBy(group_col)


def _product_totals(priced: DataFrame) -> DataFrame:
    return (
        _group_by_non_null(priced, "product_id")
        .agg(
            total("leakage", "total_leakage"),
            total("rework", "rework_cost"),
            total("standard_material_usage"),
            total("actual_material_usage"),
        )
        .withColumn(
            "material_variance",
            F.expr("actual_material_usage - standard_material_usage"),
        )
    )
