"""Run the ten cost and variance reports over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.config import Rates
from plantloss.operators import variance
from plantloss.operators.rollups import Rollup, materialize_rollups, sum_aggregates
from plantloss.plans import star_schema
from plantloss.sources import files, scratch
from plantloss.sources.outputs import (
    control_sheet,
    mark_stale,
    write_table,
    write_tables,
)

# The column summed to produce each report's control total.
CONTROL_COLUMNS = {
    "total_production_cost": "total_cost",
    "monthly_category_variance": "material_leakage",
    "loss_making_machines": "total_leakage",
    "supplier_material_variance": "leakage",
    "shift_performance": "total_overtime",
    "product_rejection_rework": "rework_cost",
    "department_energy_variance": "energy_variance",
    "monthly_overtime": "total_ot_cost",
    "department_gross_leakage": "total_leakage",
    "leakage_moving_average": "ma_3m",
}


def run(
    spark: SparkSession, data_dir: str, output: str, rates: Rates = Rates()
) -> DataFrame:
    """Overwrite each report's directory under ``output`` and return the control totals, which are written last.

    All reports share one scan of the runs. The star schema stays registered in the session for follow-up SQL.
    """
    star_schema.register(spark, data_dir)
    runs, machines, products, suppliers = map(spark.table, star_schema.STAR_TABLES)
    reports = {
        "total_production_cost": Rollup(
            "shift",
            sum_aggregates("total_production_cost"),
            variance.total_production_cost,
        ),
        "monthly_category_variance": variance.monthly_category_variance.rollup(rates),
        "loss_making_machines": variance.loss_making_machines.rollup(machines, rates),
        "supplier_material_variance": variance.supplier_material_variance.rollup(
            suppliers, rates
        ),
        "shift_performance": variance.shift_performance.rollup(),
        "product_rejection_rework": variance.product_rejection_rework.rollup(products),
        "department_energy_variance": variance.department_energy_variance.rollup(rates),
        "monthly_overtime": variance.monthly_overtime.rollup(),
        "department_gross_leakage": variance.department_gross_leakage.rollup(rates),
        "leakage_moving_average": variance.leakage_moving_average.rollup(rates),
    }
    control_totals_path = files.join(output, "control_sheet")
    mark_stale(
        spark,
        control_totals_path,
        "a later run of the reports was started and has not finished",
    )
    with scratch.scope(spark):
        control_totals = control_sheet(
            write_tables(spark, materialize_rollups(runs, reports), output),
            CONTROL_COLUMNS,
        )
    return write_table(
        control_totals.withColumnRenamed("table_name", "report"), control_totals_path
    )
