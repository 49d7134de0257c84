"""What-if analysis: estimated savings from applying an improvement to historical runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import Improvements, Rates
from plantloss.functions.aggregates import row_count, total

SCENARIOS = ("material_waste", "downtime", "rejection", "overtime")


def whatif_savings(
    runs: DataFrame, cuts: Improvements = Improvements(), rates: Rates = Rates()
) -> DataFrame:
    """Estimate the savings from reducing material waste, downtime, rejects and overtime."""
    savings = runs.agg(
        total(
            "material_waste",
            f"material_waste * {cuts.material_waste * rates.material}D",
        ),
        total("downtime", f"downtime_hrs * {cuts.downtime * rates.downtime_hour}D"),
        total("rejection", f"rejected_units * {cuts.rejection * rates.scrapped_unit}D"),
        total("overtime", f"overtime_cost * {cuts.overtime}D"),
    )
    return savings.unpivot([], list(SCENARIOS), "scenario", "saving")


def downtime_saving_curve(
    priced: DataFrame, cuts: Improvements = Improvements(), max_percent: int = 50
) -> DataFrame:
    """Estimate savings, including indirect effects, for each whole-percent downtime reduction up to ``max_percent``."""
    return (
        priced.agg(total("downtime_leakage"))
        .withColumn("reduce_pct", F.expr(f"explode(sequence(0, {max_percent}))"))
        .selectExpr(
            "reduce_pct",
            f"downtime_leakage * (reduce_pct / 100) * {cuts.knock_on_factor}D AS saving",
        )
    )


def supplier_switch_savings(
    runs: DataFrame, rates: Rates = Rates(), min_runs: int = 10
) -> DataFrame:
    """Estimate per-product savings from moving volume from the supplier with the highest reject rate to the lowest.

    Only suppliers with at least ``min_runs`` runs of the product are compared. Ties are broken by lowest supplier id.
    """
    supplier_stats = (
        runs.dropna(subset=["product_id", "supplier_id", "rejected_units"])
        .filter("actual_quantity > 0")
        .groupBy("product_id", "supplier_id")
        .agg(
            row_count("runs"),
            total("rejected_units"),
            total("units", "actual_quantity"),
        )
        .filter(F.col("runs") >= min_runs)
        .withColumn("rate", F.expr("rejected_units / units"))
    )
    return (
        supplier_stats.groupBy("product_id")
        .agg(
            F.expr("min(struct(-rate AS badness, supplier_id, rate, units)) AS worst"),
            F.expr("min(struct(rate, supplier_id)) AS best"),
        )
        .filter("worst.rate > best.rate")
        .selectExpr(
            "product_id",
            "worst.supplier_id AS from_supplier_id",
            "best.supplier_id AS to_supplier_id",
            "worst.rate AS from_rate",
            "best.rate AS to_rate",
            "worst.units AS units_moved",
            f"{rates.scrapped_unit}D * worst.units * (worst.rate - best.rate) AS saving",
        )
    )


def shift_rotation_savings(
    runs: DataFrame,
    rates: Rates = Rates(),
    baseline_shift: str = "Morning",
    min_runs: int = 10,
) -> DataFrame:
    """Estimate what each other shift would save by matching the baseline shift's per-unit overtime cost and rejects.

    Shifts are compared per product to control for product mix. A product is included only if the baseline shift has
    at least ``min_runs`` runs of it. Savings are negative for a shift that outperforms the baseline.
    """
    shift_totals = (
        runs.dropna(subset=["product_id", "shift", "overtime_cost", "rejected_units"])
        .filter("actual_quantity > 0")
        .groupBy("product_id", "shift")
        .agg(
            row_count("runs"),
            total("units", "actual_quantity"),
            total("overtime_cost"),
            total("rejected_units"),
        )
    )
    is_baseline = F.col("shift") == baseline_shift
    baseline_rates = shift_totals.filter(
        is_baseline & (F.col("runs") >= min_runs)
    ).selectExpr(
        "product_id",
        "overtime_cost / units AS base_overtime",
        "rejected_units / units AS base_rejects",
    )
    return (
        shift_totals.filter(~is_baseline)
        .join(baseline_rates, "product_id")
        .groupBy("shift")
        .agg(
            total("units_compared", "units"),
            total("overtime_saving", "overtime_cost - units * base_overtime"),
            total(
                "rejection_saving",
                f"(rejected_units - units * base_rejects) * {rates.scrapped_unit}D",
            ),
        )
        .withColumn("saving", F.expr("overtime_saving + rejection_saving"))
    )
