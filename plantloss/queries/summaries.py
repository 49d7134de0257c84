"""Queries for per-run leakage, dashboard charts and what-if savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.functions.calendar import month_label, month_start
from plantloss.operators import leakage, measures, scenarios, summaries
from plantloss.queries.inputs import PRICED_RUNS_SQL, read_priced
from plantloss.sources.tables import read_runs


def run_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar columns, expected costs, leakage by category and lost production value for each run."""
    return leakage.run_leakage(read_runs(spark, data_dir))


RUN_LEAKAGE_SQL = f"""
    SELECT production_id, month, week(run_date)::INT AS week, dayname(run_date) AS day_of_week,
        COLUMNS('^expected_'), COLUMNS('_leakage$'), 5e1 * (planned_quantity - actual_quantity) AS lost_prod
    FROM {PRICED_RUNS_SQL}"""


def downtime_vs_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run for the downtime vs. leakage scatter plot."""
    return leakage.downtime_vs_leakage(read_priced(spark, data_dir))


DOWNTIME_VS_LEAKAGE_SQL = (
    f"SELECT production_id, downtime_hrs, total_leakage, shift FROM {PRICED_RUNS_SQL}"
)


def top_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five machines by total leakage."""
    return summaries.top_machines(read_priced(spark, data_dir))


TOP_MACHINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY round(total_leakage, 6) DESC, machine_id)::INT AS place, *
    FROM (
        SELECT machine_id, coalesce(sum(total_leakage), 0) AS total_leakage
        FROM {PRICED_RUNS_SQL} WHERE machine_id IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 5"""


def top_sources_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five machines by leakage for each month and department, including ties."""
    priced_df = read_priced(spark, data_dir).select("*", month_start())
    return measures.top_sources(priced_df, by=["month", "department"]).withColumn(
        "month", month_label("month")
    )


TOP_SOURCES_BY_SLICE_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY month, department ORDER BY round(loss, 4) DESC)::INT AS loss_rank
    FROM (SELECT month, department, machine_id, sum(total_leakage) AS loss FROM {PRICED_RUNS_SQL} GROUP BY ALL)
    WHERE loss IS NOT NULL QUALIFY loss_rank <= 5"""


def leakage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leakage amount and share of the total for each of the six categories."""
    return summaries.leakage_by_category(read_priced(spark, data_dir))


LEAKAGE_BY_CATEGORY_SQL = f"""
    SELECT category, coalesce(amount, 0) AS leakage, leakage / nullif(sum(amount) OVER (), 0) AS share
    FROM (
        SELECT unnest(['Material', 'Labor', 'Energy', 'Maintenance', 'Quality', 'Downtime']) AS category,
            unnest([sum(material_leakage), sum(labor_leakage), sum(energy_leakage), sum(maintenance_leakage),
                sum(quality_leakage), sum(downtime_leakage)]) AS amount
        FROM {PRICED_RUNS_SQL})"""


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total leakage, mean rejection rate and overtime cost by month."""
    return summaries.monthly_trends(read_priced(spark, data_dir))


MONTHLY_TRENDS_SQL = f"""
    SELECT month, coalesce(sum(total_leakage), 0) AS total_leakage, avg(rejection_rate) AS rejection_rate,
        coalesce(sum(overtime_cost), 0) AS overtime_cost
    FROM {PRICED_RUNS_SQL} WHERE month IS NOT NULL GROUP BY ALL"""


def expected_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and actual costs for material, labor, energy and maintenance."""
    return summaries.expected_vs_actual(read_priced(spark, data_dir))


EXPECTED_VS_ACTUAL_SQL = f"""
    SELECT unnest(['Material', 'Labor', 'Energy', 'Maintenance']) AS category,
        unnest([expected_material_cost, expected_labor_cost, expected_energy_cost, expected_maintenance_cost])
            AS expected,
        unnest([material_cost, overtime_cost + 5 * actual_quantity, energy_cost, maintenance_cost]) AS actual
    FROM (SELECT coalesce(sum(COLUMNS('(.*_cost|actual_quantity)')), 0) AS "\\1" FROM {PRICED_RUNS_SQL})"""


def product_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each of three metrics: leakage, material usage variance and rework cost."""
    return summaries.product_leaderboards(read_priced(spark, data_dir))


_PRODUCT_TOTALS_SQL = f"""(
    SELECT *, actual_material_usage - standard_material_usage AS material_variance
    FROM (
        SELECT product_id, coalesce(sum(total_leakage), 0) AS leakage, coalesce(sum(rework_cost), 0) AS rework,
            coalesce(sum(standard_material_usage), 0) AS standard_material_usage,
            coalesce(sum(actual_material_usage), 0) AS actual_material_usage
        FROM {PRICED_RUNS_SQL} WHERE product_id IS NOT NULL GROUP BY ALL))"""

PRODUCT_LEADERBOARDS_SQL = f"""
    SELECT board, row_number() OVER (PARTITION BY board ORDER BY round(amount, 6) DESC, product_id)::INT AS place,
        product_id, amount
    FROM {_PRODUCT_TOTALS_SQL} UNPIVOT (amount FOR board IN (leakage, material_variance, rework))
    QUALIFY place <= 10"""


def top_material_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by material usage variance, with their standard and actual usage."""
    return summaries.top_material_variance(read_priced(spark, data_dir))


TOP_MATERIAL_VARIANCE_SQL = f"""
    SELECT row_number() OVER (ORDER BY round(material_variance, 6) DESC, product_id)::INT AS place,
        * EXCLUDE (leakage, rework)
    FROM {_PRODUCT_TOTALS_SQL} QUALIFY place <= 10"""


def leakage_by_shift_and_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total leakage by shift and, separately, by department."""
    return summaries.leakage_by_shift_and_department(read_priced(spark, data_dir))


LEAKAGE_BY_SHIFT_AND_DEPARTMENT_SQL = f"""
    SELECT dimension, member, coalesce(sum(total_leakage), 0) AS total_leakage
    FROM {PRICED_RUNS_SQL} UNPIVOT (member FOR dimension IN (shift, department)) GROUP BY ALL"""


def machine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return utilisation, maintenance cost, downtime and lost production for each machine."""
    return summaries.machine_performance(read_runs(spark, data_dir))


MACHINE_PERFORMANCE_SQL = """
    SELECT machine_id, coalesce(sum(actual_quantity), 0)::BIGINT AS actual_quantity,
        coalesce(sum(planned_quantity), 0)::BIGINT AS planned_quantity,
        coalesce(sum(actual_quantity), 0) / nullif(sum(planned_quantity), 0) AS utilisation,
        coalesce(sum(maintenance_cost), 0) AS maintenance_cost, coalesce(sum(downtime_hrs), 0) AS downtime_hrs,
        coalesce(5e1 * sum(planned_quantity - actual_quantity), 0) AS lost_prod
    FROM fact_production WHERE machine_id IS NOT NULL GROUP BY ALL"""


def downtime_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total downtime hours by reason."""
    return summaries.downtime_by_reason(read_runs(spark, data_dir))


DOWNTIME_BY_REASON_SQL = """
    SELECT downtime_reason, coalesce(sum(downtime_hrs), 0) AS downtime_hrs
    FROM fact_production WHERE downtime_reason IS NOT NULL GROUP BY ALL"""


def supplier_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total material waste and rejected units by supplier."""
    return summaries.supplier_waste(read_runs(spark, data_dir))


SUPPLIER_WASTE_SQL = """
    SELECT supplier_id, coalesce(sum(material_waste), 0) AS material_waste,
        coalesce(sum(rejected_units), 0)::BIGINT AS rejected_units
    FROM fact_production WHERE supplier_id IS NOT NULL GROUP BY ALL"""


def department_energy_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected kWh by department, deriving expected kWh from the expected energy cost."""
    return summaries.department_energy_kwh(read_priced(spark, data_dir))


DEPARTMENT_ENERGY_KWH_SQL = f"""
    SELECT department, coalesce(sum(energy_consumption_kwh), 0) AS energy_consumption_kwh,
        coalesce(sum(expected_energy_cost), 0) AS expected_energy_cost,
        coalesce(sum(expected_energy_cost), 0) / 10 AS expected_kwh
    FROM {PRICED_RUNS_SQL} WHERE department IS NOT NULL GROUP BY ALL"""


def shift_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units produced per hour and total overtime hours by shift."""
    return summaries.shift_productivity(read_runs(spark, data_dir))


SHIFT_PRODUCTIVITY_SQL = """
    SELECT shift, coalesce(sum(actual_quantity), 0)::BIGINT AS actual_quantity,
        coalesce(sum(production_time_hrs), 0) AS production_time_hrs,
        coalesce(sum(actual_quantity), 0) / nullif(sum(production_time_hrs), 0) AS units_per_hr,
        coalesce(sum(overtime_hours), 0) AS overtime_hours
    FROM fact_production WHERE shift IS NOT NULL GROUP BY ALL"""


def whatif_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from each default reduction scenario: waste, downtime, rejections and overtime."""
    return scenarios.whatif_savings(read_runs(spark, data_dir))


WHATIF_SAVINGS_SQL = """
    SELECT scenario, coalesce(cost * cut, 0) AS saving
    FROM (
        SELECT unnest(['material_waste', 'downtime', 'rejection', 'overtime']) AS scenario,
            unnest([0.1, 0.15, 0.4, 0.2]) AS cut,
            unnest([10 * sum(material_waste), 200 * sum(downtime_hrs), 50 * sum(rejected_units), sum(overtime_cost)])
                AS cost
        FROM fact_production)"""


def downtime_saving_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from reducing downtime by 0 to 50 percent, including indirect effects."""
    return scenarios.downtime_saving_curve(read_priced(spark, data_dir))


DOWNTIME_SAVING_CURVE_SQL = """
    SELECT range::INT AS reduce_pct,
        (SELECT coalesce(200 * sum(downtime_hrs), 0) FROM fact_production) * range / 100 * 1.3 AS saving
    FROM range(51)"""


def supplier_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings per product from replacing its worst supplier with its best, ranked by rejection rate."""
    return scenarios.supplier_switch_savings(read_runs(spark, data_dir))


SUPPLIER_SWITCH_SAVINGS_SQL = """
    SELECT product_id,
        first(supplier_id ORDER BY rate DESC, supplier_id) AS from_supplier_id,
        first(supplier_id ORDER BY rate, supplier_id) AS to_supplier_id,
        max(rate) AS from_rate, min(rate) AS to_rate,
        first(units ORDER BY rate DESC, supplier_id) AS units_moved,
        50 * units_moved * (from_rate - to_rate) AS saving
    FROM (
        SELECT product_id, supplier_id, sum(actual_quantity)::BIGINT AS units, sum(rejected_units) / units AS rate
        FROM fact_production
        WHERE product_id + supplier_id + rejected_units IS NOT NULL AND actual_quantity > 0
        GROUP BY 1, 2 HAVING count(*) >= 10)
    GROUP BY 1 HAVING from_rate > to_rate"""


def shift_rotation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rotation and training savings if each shift matched the morning shift's overtime and rejection rates."""
    return scenarios.shift_rotation_savings(read_runs(spark, data_dir))


SHIFT_ROTATION_SAVINGS_SQL = """
    WITH runs AS (
        SELECT * FROM fact_production WHERE actual_quantity > 0 AND overtime_cost + rejected_units IS NOT NULL)
    SELECT shift, sum(actual_quantity)::BIGINT AS units_compared,
        sum(overtime_cost - actual_quantity * base_overtime) AS overtime_saving,
        50 * sum(rejected_units - actual_quantity * base_rejects) AS rejection_saving,
        overtime_saving + rejection_saving AS saving
    FROM runs JOIN (
        SELECT product_id, sum(overtime_cost) / sum(actual_quantity) AS base_overtime,
            sum(rejected_units) / sum(actual_quantity) AS base_rejects
        FROM runs WHERE shift = 'Morning' GROUP BY 1 HAVING count(*) >= 10) USING (product_id)
    WHERE shift != 'Morning' GROUP BY 1"""
