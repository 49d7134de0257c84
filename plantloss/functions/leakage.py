"""Leakage: a run's cost above standard. Each amount is null if any of its inputs is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantloss.config import Rates

# Category labels and their columns, in reporting order.
LEAKAGE_CATEGORIES = {
    "Material": "material_leakage",
    "Labor": "labor_leakage",
    "Energy": "energy_leakage",
    "Maintenance": "maintenance_leakage",
    "Quality": "quality_leakage",
    "Downtime": "downtime_leakage",
}


def expected_costs(rates: Rates) -> dict[str, Column]:
    """Return the run's expected cost in each of the four budgeted categories."""
    return {
        "expected_material_cost": F.expr(
            f"standard_material_usage * {rates.material}D"
        ),
        "expected_labor_cost": F.expr(f"planned_quantity * {rates.planned_labor}D"),
        "expected_energy_cost": F.expr(f"planned_quantity * {rates.planned_energy}D"),
        "expected_maintenance_cost": F.expr(
            f"planned_quantity * {rates.planned_maintenance}D"
        ),
    }


def cost_overrun(actual: str, expected: str) -> Column:
    """Return the cost above budget, floored at 0. Unlike ``greatest``, this propagates nulls."""
    return F.expr(f"IF({actual} < {expected}, 0D, {actual} - {expected})")


def category_leakages(rates: Rates) -> dict[str, Column]:
    """Return the leakage in each of the six categories. Requires the run columns and ``expected_costs``.

    Quality and downtime have no budget and are not floored at 0, so a refund or reversal reduces them.
    """
    return {
        "material_leakage": cost_overrun("material_cost", "expected_material_cost"),
        "labor_leakage": cost_overrun(
            f"overtime_cost + actual_quantity * {rates.labor}D", "expected_labor_cost"
        ),
        "energy_leakage": cost_overrun("energy_cost", "expected_energy_cost"),
        "maintenance_leakage": cost_overrun(
            "maintenance_cost", "expected_maintenance_cost"
        ),
        "quality_leakage": F.expr(
            f"rework_cost + rejected_units * {rates.rejected_unit}D"
        ),
        "downtime_leakage": F.expr(f"downtime_hrs * {rates.downtime_hour}D"),
    }


def total_leakage() -> Column:
    """Return the sum of the six category leakage columns."""
    return F.expr(" + ".join(LEAKAGE_CATEGORIES.values()))


def lost_production_sql(rates: Rates) -> str:
    """Return SQL for the value of planned units that were not produced; negative on overproduction."""
    return f"(double(planned_quantity) - actual_quantity) * {rates.lost_unit}D"


def leakage_percent() -> Column:
    """Return ``total_leakage`` as a percentage of ``total_cost``, or 0 if that cost is null or not positive."""
    return F.expr("IF(total_cost > 0, 100 * total_leakage / total_cost, 0D)")
