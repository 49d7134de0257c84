"""Cost and variance reports for finance.

Several reports define their own signed leakage, not floored at zero; ``leakage_definitions`` compares them.
Null grouping keys form their own group, and empty sums are null. Runs are aggregated by id before
being joined to a dimension table, which avoids join skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantloss.config import Rates
from plantloss.distributed.ordering import desc_sort_key
from plantloss.functions.aggregates import merged_mean, total, total_or_null
from plantloss.functions.calendar import month_label, month_start
from plantloss.operators.rollups import (
    MONTH,
    Rollup,
    RollupReport,
    sum_and_count,
    sum_aggregates,
)

_BRIDGE_SUM_COLUMNS = ["units", "leakage", "previous_units", "previous_leakage"]


def total_production_cost(runs: DataFrame) -> DataFrame:
    """Sum production cost over all runs."""
    return runs.agg(total_or_null("total_cost", "total_production_cost"))


@RollupReport
def monthly_category_variance(
    rates: Rates = Rates(), overheads: bool = False
) -> Rollup:
    """Compare planned and actual cost per month and category; ``overheads`` adds maintenance and transport."""
    categories = {
        "material": (rates.planned_material, "material_cost"),
        "labor": (rates.planned_labor, _labor_cost_sql(rates)),
        "energy": (rates.planned_energy, "energy_cost"),
    }
    if overheads:
        categories["maintenance"] = (rates.planned_maintenance, "maintenance_cost")
        categories["transport"] = (rates.planned_transport, "transportation_cost")
    cost_exprs, select_exprs = {}, [MONTH]
    for name, (planned_rate, cost) in categories.items():
        expected = f"expected_{name}"
        actual = f"actual_{name}"
        cost_exprs |= {expected: f"planned_quantity * {planned_rate}D", actual: cost}
        select_exprs += [expected, actual, f"{actual} - {expected} AS {name}_leakage"]
    return Rollup(
        MONTH,
        sum_aggregates(**cost_exprs),
        lambda df: df.dropna(subset=MONTH).selectExpr(*select_exprs).orderBy(MONTH),
    )


@RollupReport
def loss_making_machines(
    machines: DataFrame, rates: Rates = Rates(), count: int = 10
) -> Rollup:
    """Return the top ``count`` registered machines by combined downtime, maintenance, rework and waste cost."""

    def select_top_machines(totals: DataFrame) -> DataFrame:
        registered = totals.join(machines.select("machine_id"), "machine_id")
        return registered.orderBy(desc_sort_key("total_leakage"), "machine_id").limit(
            count
        )

    cost_exprs = _machine_cost_exprs(rates)
    return Rollup(
        "machine_id",
        sum_aggregates(**cost_exprs, total_leakage=" + ".join(cost_exprs.values())),
        select_top_machines,
    )


@RollupReport
def supplier_material_variance(suppliers: DataFrame, rates: Rates = Rates()) -> Rollup:
    """Aggregate the cost of material used above standard and the mean rejection rate per supplier name."""
    metrics = sum_aggregates(
        expected_cost=f"standard_material_usage * {rates.material}D",
        actual_cost=f"actual_material_usage * {rates.material}D",
        leakage=_excess_material_cost_sql(rates),
    )
    return _rollup_by_name(suppliers, "supplier", metrics, "leakage")


@RollupReport
def shift_performance() -> Rollup:
    """Aggregate mean plan attainment, overtime cost, mean rejection rate and downtime per shift."""
    metrics = {
        "efficiency": "avg(try_divide(actual_quantity, planned_quantity))",
        "total_overtime": "sum(overtime_cost)",
        "avg_rejection": "avg(rejection_rate)",
        "total_downtime": "sum(downtime_hrs)",
    }
    return _ranked_rollup("shift", metrics, "efficiency")


@RollupReport
def product_rejection_rework(products: DataFrame) -> Rollup:
    """Aggregate rejected units, rework cost and mean rejection rate per product name."""
    return _rollup_by_name(
        products,
        "product",
        sum_aggregates(total_rejected="rejected_units") | sum_aggregates("rework_cost"),
        "rework_cost",
    )


@RollupReport
def department_energy_variance(rates: Rates = Rates()) -> Rollup:
    """Compare energy consumption with the allowance for the units produced, per department."""
    actual_kwh = "energy_consumption_kwh"
    expected_kwh = f"actual_quantity * {rates.kwh_per_unit}D"
    metrics = sum_aggregates(
        actual_energy=actual_kwh,
        expected_energy=expected_kwh,
        energy_variance=f"{actual_kwh} - {expected_kwh}",
    )
    return _ranked_rollup(
        "department", metrics | sum_aggregates("energy_cost"), "energy_variance"
    )


@RollupReport
def monthly_overtime() -> Rollup:
    """Sum overtime hours and cost per month."""
    metrics = sum_aggregates(
        total_ot_hours="overtime_hours", total_ot_cost="overtime_cost"
    )
    return Rollup(MONTH, metrics, lambda df: df.orderBy(F.asc_nulls_last(MONTH)))


@RollupReport
def department_gross_leakage(rates: Rates = Rates()) -> Rollup:
    """Total five costs per department, summing each separately so a null in one does not drop a run's other costs."""
    leakage_expr = " + ".join(f"sum({cost})" for cost in _department_cost_exprs(rates))
    return _ranked_rollup(
        "department", {"total_leakage": leakage_expr}, "total_leakage"
    )


@RollupReport
def leakage_moving_average(rates: Rates = Rates(), months: int = 3) -> Rollup:
    """Return monthly cost above plan and its moving average over months that have runs. Undated runs sort last."""
    # The unpartitioned window has only one row per calendar month, regardless of the number of runs.
    moving_avg = F.avg("leakage").over(
        Window.orderBy(F.asc_nulls_last(MONTH)).rowsBetween(
            1 - months, Window.currentRow
        )
    )
    return Rollup(
        MONTH,
        sum_aggregates(leakage=_cost_above_plan_sql(rates)),
        lambda df: df.withColumn(f"ma_{months}m", moving_avg),
    )


def leakage_definitions(priced: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Return monthly leakage as defined by the dashboard and by five of the reports, for reconciliation."""
    budget = f"planned_quantity * {rates.planned_material + rates.planned_labor + rates.planned_energy}D"
    return (
        priced.groupBy(month_start())
        .agg(
            total("dashboard_leakage", "total_leakage"),
            total(
                "category_leakage",
                f"material_cost + {_labor_cost_sql(rates)} + energy_cost - {budget}",
            ),
            total("machine_leakage", " + ".join(_machine_cost_exprs(rates).values())),
            total("supplier_leakage", _excess_material_cost_sql(rates)),
            total("department_leakage", " + ".join(_department_cost_exprs(rates))),
            total("trend_leakage", _cost_above_plan_sql(rates)),
        )
        .withColumn("month", month_label("month"))
    )


def leakage_bridge(priced: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in leakage, using runs with positive output and non-null leakage.

    ``volume_effect`` values the change in units at the previous month's leakage per unit. ``rate_effect`` comes
    from the change in leakage per unit of the products made in both months. The residual is ``mix_effect``:
    output shifting between products, including new and discontinued ones.
    """
    return (
        priced.dropna(subset=["run_date", "total_leakage"])
        .filter("actual_quantity > 0")
        .groupBy("product_id", month_start())
        .agg(total("units", "actual_quantity"), total("leakage", "total_leakage"))
        # Emit each month twice: as the current period and as the baseline for the next month.
        .selectExpr(
            "product_id",
            "stack(2, month, units, leakage, NULL, NULL, add_months(month, 1), NULL, NULL, units, leakage)"
            " AS (month, units, leakage, previous_units, previous_leakage)",
        )
        .groupBy("product_id", "month")
        .agg(*map(total, _BRIDGE_SUM_COLUMNS))
        .withColumn(
            "rate_effect",
            F.expr("leakage - units * try_divide(previous_leakage, previous_units)"),
        )
        .groupBy("month")
        .agg(*map(total, _BRIDGE_SUM_COLUMNS), total("rate_effect"))
        .filter("units > 0 AND previous_units > 0")
        .withColumn(
            "volume_effect",
            F.expr("(units - previous_units) * previous_leakage / previous_units"),
        )
        .withColumn(
            "mix_effect",
            F.expr("leakage - previous_leakage - volume_effect - rate_effect"),
        )
        .select(
            "month",
            "previous_leakage",
            "volume_effect",
            "mix_effect",
            "rate_effect",
            "leakage",
        )
    )


def _ranked_rollup(group_col: str, metrics: dict[str, str], sort_col: str) -> Rollup:
    return Rollup(
        group_col, metrics, lambda totals: totals.orderBy(F.desc(sort_col), group_col)
    )


def _rollup_by_name(
    dim_df: DataFrame, dim_name: str, metrics: dict[str, str], sort_col: str
) -> Rollup:
    """Aggregate sums and the mean rejection rate by id, then merge the dimension members that share a name."""

    def merge_by_name(totals: DataFrame) -> DataFrame:
        grouped = totals.join(dim_df, f"{dim_name}_id").groupBy(f"{dim_name}_name")
        merged = grouped.agg(
            *map(total_or_null, metrics), merged_mean("avg_rejection", "rejection_rate")
        )
        return merged.orderBy(F.desc(sort_col), f"{dim_name}_name")

    return Rollup(
        f"{dim_name}_id", metrics | sum_and_count("rejection_rate"), merge_by_name
    )


def _labor_cost_sql(rates: Rates) -> str:
    return f"overtime_cost + actual_quantity * {rates.labor}D"


def _machine_cost_exprs(rates: Rates) -> dict[str, str]:
    return {
        "downtime_cost": f"downtime_hrs * {rates.downtime_hour}D",
        "maintenance_cost": "maintenance_cost",
        "rework_cost": "rework_cost",
        "waste_cost": f"material_waste * {rates.machine_waste}D",
    }


def _excess_material_cost_sql(rates: Rates) -> str:
    return f"(actual_material_usage - standard_material_usage) * {rates.material}D"


def _department_cost_exprs(rates: Rates) -> list[str]:
    return [
        f"material_cost - standard_material_usage * {rates.material}D",
        "overtime_cost",
        f"downtime_hrs * {rates.downtime_hour}D",
        "rework_cost",
        "maintenance_cost",
    ]


def _cost_above_plan_sql(rates: Rates) -> str:
    return f"total_production_cost - planned_quantity * {rates.planned_total}D"
