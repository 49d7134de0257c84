"""Cost and variance reports for finance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.operators import variance
from plantloss.queries.inputs import PRICED_RUNS_SQL, read_priced
from plantloss.sources.tables import read_runs, read_table


def total_production_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cost of all production runs."""
    return variance.total_production_cost(read_runs(spark, data_dir))


TOTAL_PRODUCTION_COST_SQL = (
    "SELECT sum(total_production_cost) AS total_cost FROM fact_production"
)


def monthly_category_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned and actual material, labor and energy costs per month, with signed variances."""
    return variance.monthly_category_variance(read_runs(spark, data_dir))


MONTHLY_CATEGORY_VARIANCE_SQL = """
    SELECT date_trunc('month', run_date)::DATE AS month,
        sum(1e1 * planned_quantity) AS expected_material, sum(material_cost) AS actual_material,
        actual_material - expected_material AS material_leakage,
        sum(2e0 * planned_quantity) AS expected_labor, sum(overtime_cost + 5 * actual_quantity) AS actual_labor,
        actual_labor - expected_labor AS labor_leakage,
        sum(1.5e0 * planned_quantity) AS expected_energy, sum(energy_cost) AS actual_energy,
        actual_energy - expected_energy AS energy_leakage
    FROM fact_production WHERE run_date IS NOT NULL GROUP BY 1"""


def monthly_variance_with_overheads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly variance report with additional maintenance and transport categories."""
    return variance.monthly_category_variance(
        read_runs(spark, data_dir), overheads=True
    )


MONTHLY_VARIANCE_WITH_OVERHEADS_SQL = f"""
    SELECT * FROM ({MONTHLY_CATEGORY_VARIANCE_SQL}) JOIN (
        SELECT date_trunc('month', run_date)::DATE AS month,
            sum(0.5e0 * planned_quantity) AS expected_maintenance, sum(maintenance_cost) AS actual_maintenance,
            actual_maintenance - expected_maintenance AS maintenance_leakage,
            sum(0.1e0 * planned_quantity) AS expected_transport, sum(transportation_cost) AS actual_transport,
            actual_transport - expected_transport AS transport_leakage
        FROM fact_production GROUP BY 1) USING (month)"""


def loss_making_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines in ``dim_machine`` by total downtime, maintenance, rework and waste cost."""
    return variance.loss_making_machines(
        read_runs(spark, data_dir), read_table(spark, data_dir, "dim_machine")
    )


LOSS_MAKING_MACHINES_SQL = """
    SELECT machine_id, sum(stops) AS downtime_cost, sum(upkeep) AS maintenance_cost, sum(rework) AS rework_cost,
        sum(waste) AS waste_cost, sum(stops + upkeep + rework + waste) AS total_leakage
    FROM (
        SELECT machine_id, 200 * downtime_hrs AS stops, maintenance_cost AS upkeep, rework_cost AS rework,
            15 * material_waste AS waste
        FROM fact_production SEMI JOIN dim_machine USING (machine_id))
    GROUP BY ALL ORDER BY round(total_leakage, 6) DESC NULLS LAST, machine_id LIMIT 10"""


def supplier_material_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the material usage cost variance and average rejection rate per supplier name."""
    return variance.supplier_material_variance(
        read_runs(spark, data_dir), read_table(spark, data_dir, "dim_supplier")
    )


SUPPLIER_MATERIAL_VARIANCE_SQL = """
    SELECT supplier_name, 10 * sum(standard_material_usage) AS expected_cost,
        10 * sum(actual_material_usage) AS actual_cost,
        10 * sum(actual_material_usage - standard_material_usage) AS leakage, avg(rejection_rate) AS avg_rejection
    FROM fact_production JOIN dim_supplier USING (supplier_id) GROUP BY ALL"""


def shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return efficiency (actual / planned quantity), overtime cost, rejection rate and downtime per shift."""
    return variance.shift_performance(read_runs(spark, data_dir))


SHIFT_PERFORMANCE_SQL = """
    SELECT shift, avg(actual_quantity / nullif(planned_quantity, 0)) AS efficiency,
        sum(overtime_cost) AS total_overtime, avg(rejection_rate) AS avg_rejection, sum(downtime_hrs) AS total_downtime
    FROM fact_production GROUP BY ALL"""


def product_rejection_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected units, rework cost and average rejection rate per product name."""
    return variance.product_rejection_rework(
        read_runs(spark, data_dir), read_table(spark, data_dir, "dim_product")
    )


PRODUCT_REJECTION_REWORK_SQL = """
    SELECT product_name, sum(rejected_units)::BIGINT AS total_rejected, sum(rework_cost) AS rework_cost,
        avg(rejection_rate) AS avg_rejection
    FROM fact_production JOIN dim_product USING (product_id) GROUP BY ALL"""


def department_energy_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's energy consumption with the expected consumption for the units produced."""
    return variance.department_energy_variance(read_runs(spark, data_dir))


DEPARTMENT_ENERGY_VARIANCE_SQL = """
    SELECT department, sum(energy_consumption_kwh) AS actual_energy, sum(allowance) AS expected_energy,
        sum(energy_consumption_kwh - allowance) AS energy_variance, sum(energy_cost) AS energy_cost
    FROM (SELECT *, 0.8e0 * actual_quantity AS allowance FROM fact_production) GROUP BY ALL"""


def monthly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total overtime hours and cost per month."""
    return variance.monthly_overtime(read_runs(spark, data_dir))


MONTHLY_OVERTIME_SQL = """
    SELECT date_trunc('month', run_date)::DATE AS month,
        sum(overtime_hours) AS total_ot_hours, sum(overtime_cost) AS total_ot_cost
    FROM fact_production GROUP BY ALL"""


def department_gross_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum excess material, overtime, downtime, rework and maintenance costs per department, not clamped at zero."""
    return variance.department_gross_leakage(read_runs(spark, data_dir))


DEPARTMENT_GROSS_LEAKAGE_SQL = f"""
    SELECT department, sum(material_cost - expected_material_cost) + sum(overtime_cost) + sum(downtime_leakage)
        + sum(rework_cost) + sum(maintenance_cost) AS total_leakage
    FROM {PRICED_RUNS_SQL} GROUP BY ALL"""


def leakage_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost in excess of the total budget, with a three-month moving average."""
    return variance.leakage_moving_average(read_runs(spark, data_dir))


LEAKAGE_MOVING_AVERAGE_SQL = """
    SELECT *, avg(leakage) OVER (ORDER BY month NULLS LAST ROWS 2 PRECEDING) AS ma_3m
    FROM (
        SELECT date_trunc('month', run_date)::DATE AS month,
            sum(total_production_cost - 8 * planned_quantity) AS leakage
        FROM fact_production GROUP BY ALL)"""


def leakage_definition_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly leakage under all six definitions in use, to reconcile differences between reports."""
    return variance.leakage_definitions(read_priced(spark, data_dir))


LEAKAGE_DEFINITION_RECONCILIATION_SQL = f"""
    SELECT month, coalesce(sum(total_leakage), 0) AS dashboard_leakage,
        coalesce(sum(material_cost + overtime_cost + 5 * actual_quantity + energy_cost - 13.5 * planned_quantity), 0)
            AS category_leakage,
        coalesce(sum(downtime_leakage + maintenance_cost + rework_cost + 15 * material_waste), 0) AS machine_leakage,
        coalesce(10 * sum(actual_material_usage - standard_material_usage), 0) AS supplier_leakage,
        coalesce(sum(
            material_cost - expected_material_cost + overtime_cost + downtime_leakage + rework_cost + maintenance_cost
        ), 0) AS department_leakage,
        coalesce(sum(total_production_cost - 8 * planned_quantity), 0) AS trend_leakage
    FROM {PRICED_RUNS_SQL} GROUP BY ALL"""


def leakage_variance_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month change in leakage into volume, product mix and per-unit rate effects."""
    return variance.leakage_bridge(read_priced(spark, data_dir))


LEAKAGE_BRIDGE_SQL = f"""
    WITH products AS (
        SELECT product_id, date_trunc('month', run_date)::DATE AS first_day,
            sum(actual_quantity) AS units, sum(total_leakage) / units AS rate
        FROM {PRICED_RUNS_SQL} WHERE actual_quantity > 0 AND total_leakage IS NOT NULL GROUP BY 1, 2),
    months AS (
        SELECT now.first_day, sum(now.units) AS units, sum(now.units * now.rate) AS leakage,
            coalesce(sum(now.units * (now.rate - past.rate)), 0) AS rate_effect
        FROM products AS now LEFT JOIN products AS past
            ON now.product_id IS NOT DISTINCT FROM past.product_id AND now.first_day = past.first_day + INTERVAL 1 MONTH
        GROUP BY 1)
    SELECT now.first_day AS month, past.leakage AS previous_leakage,
        (now.units / past.units - 1) * past.leakage AS volume_effect,
        now.leakage - now.rate_effect - now.units * past.leakage / past.units AS mix_effect,
        now.rate_effect, now.leakage
    FROM months AS now JOIN months AS past ON now.first_day = past.first_day + INTERVAL 1 MONTH"""
