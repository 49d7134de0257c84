"""Derived input tables shared by the queries, and their reference SQL equivalents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plantloss.operators.cascade import run_impacts
from plantloss.operators.leakage import with_leakage
from plantloss.operators.priority import with_priority
from plantloss.sources.tables import read_runs


def read_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read production runs and add the leakage columns."""
    return with_leakage(read_runs(spark, data_dir))


def read_scored(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read runs with their priority, retaining the columns required for scoring plus those in ``keep``."""
    return with_priority(read_priced(spark, data_dir), keep=keep)


def read_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read runs and compute the cascade table using the default rules."""
    return run_impacts(read_priced(spark, data_dir))


def priced_sql(runs_table: str) -> str:
    """Build a subquery that adds month, leakage and cascade loss columns to a table of runs."""
    return f"""(
        SELECT *,
            strftime(run_date, '%Y-%m') AS month,
            1e1 * standard_material_usage AS expected_material_cost,
            2e0 * planned_quantity AS expected_labor_cost,
            1.5e0 * planned_quantity AS expected_energy_cost,
            0.5e0 * planned_quantity AS expected_maintenance_cost,
            {_clamp_to_zero_sql("material_cost - expected_material_cost")} AS material_leakage,
            {_clamp_to_zero_sql("overtime_cost + 5 * actual_quantity - expected_labor_cost")} AS labor_leakage,
            {_clamp_to_zero_sql("energy_cost - expected_energy_cost")} AS energy_leakage,
            {_clamp_to_zero_sql("maintenance_cost - expected_maintenance_cost")} AS maintenance_leakage,
            rework_cost + 5 * rejected_units AS quality_leakage,
            200 * downtime_hrs AS downtime_leakage,
            material_leakage + labor_leakage + energy_leakage + maintenance_leakage
                + quality_leakage + downtime_leakage AS total_leakage,
            downtime_hrs * (if(overtime_hours > 0, 90, 0) + if(rejected_units > 0, 10, 0)
                    + if(maintenance_cost > 0, 0.1e0, 0))
                + rejected_units * (if(rework_units > 0, 32, 0) + if(material_waste > 0, 4, 0))
                + overtime_hours * if(rejected_units > 0, 5, 0) AS indirect_loss,
            total_leakage + indirect_loss AS total_cascade_loss
        FROM {runs_table})"""


def trends_sql(runs_table: str) -> str:
    """Build a subquery with the trend score per machine, product and run date, fitting each window separately."""
    return f"""(
        SELECT machine_id, product_id, run_date, count(*) AS window_runs,
            if(count(*) < 3 OR count(y) < count(*), 50, least(100, greatest(0, 50 + 10 * regr_slope(y, x))))
                AS trend_score
        FROM (
            SELECT day.*, run.total_leakage AS y,
                row_number() OVER (
                    PARTITION BY day.machine_id, day.product_id, day.run_date ORDER BY run.production_id) AS x
            FROM (SELECT DISTINCT machine_id, product_id, run_date FROM {runs_table}) AS day
            JOIN {priced_sql(runs_table)} AS run
                ON run.machine_id = day.machine_id AND run.product_id = day.product_id
                AND run.run_date >= day.run_date - 90)
        GROUP BY ALL)"""


def scored_sql(runs_table: str) -> str:
    """Build a subquery that adds leakage and priority columns to a table of runs."""
    return f"""(
        SELECT * EXCLUDE (pair_runs, trend),
            if(total_leakage < 5000, total_leakage / 50, 100) AS impact_score,
            least(100, 2e0 * coalesce(pair_runs, 0)) AS frequency_score,
            coalesce(trend, 50) AS trend_score,
            if(downtime_reason IN ('Breakdown', 'Maintenance'), 8e1, 5e1) AS preventability_score,
            0.4 * impact_score + 0.2 * (frequency_score + trend_score + preventability_score) AS priority_score,
            {level_sql("priority_score")} AS priority_level
        FROM {priced_sql(runs_table)}
        LEFT JOIN (SELECT machine_id, product_id, count(*) AS pair_runs FROM {runs_table} GROUP BY ALL)
            USING (machine_id, product_id)
        LEFT JOIN (SELECT machine_id, product_id, run_date, trend_score AS trend FROM {trends_sql(runs_table)})
            USING (machine_id, product_id, run_date))"""


def level_sql(score_expr: str) -> str:
    """Build a CASE expression that maps a score to its priority level."""
    return f"""
        CASE
            WHEN round({score_expr}, 9) > 80 THEN 'Critical'
            WHEN round({score_expr}, 9) > 60 THEN 'High'
            WHEN round({score_expr}, 9) > 40 THEN 'Medium'
            WHEN round({score_expr}, 9) > 0 THEN 'Low'
        END"""


def _clamp_to_zero_sql(amount_expr: str) -> str:
    return f"if({amount_expr} < 0, 0, {amount_expr})"


PRICED_RUNS_SQL = priced_sql("fact_production")
SCORED_RUNS_SQL = scored_sql("fact_production")

LATEST_MESSAGES_SQL = """(
    SELECT * FROM production_feed
    QUALIFY row_number() OVER (PARTITION BY production_id ORDER BY revision DESC, message_id DESC) = 1)"""
