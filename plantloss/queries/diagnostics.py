"""Queries for root cause analysis, trends and maintenance planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.operators import diagnostics, hot_spots, maintenance, trend
from plantloss.queries.inputs import PRICED_RUNS_SQL, read_priced
from plantloss.sources.tables import read_runs, read_table


def loss_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of downtime with leakage, and of overtime with the rejection rate."""
    return diagnostics.loss_correlations(read_priced(spark, data_dir))


LOSS_CORRELATIONS_SQL = f"""
    SELECT unnest(['downtime_hrs', 'overtime_hours']) AS x, unnest(['total_leakage', 'rejection_rate']) AS y,
        unnest([count(downtime_hrs + total_leakage), count(overtime_hours + rejection_rate)]) AS run_count,
        nullif(unnest([corr(downtime_hrs, total_leakage), corr(overtime_hours, rejection_rate)]), 'NaN') AS r
    FROM {PRICED_RUNS_SQL}"""


def root_cause_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top machine by daily downtime, the top product by rejection rate and that product's worst supplier."""
    return diagnostics.root_cause_leaders(read_runs(spark, data_dir))


ROOT_CAUSE_LEADERS_SQL = """
    WITH products AS (
        SELECT 'product' AS dimension, product_id AS member_id, avg(rejection_rate) AS figure
        FROM fact_production WHERE product_id IS NOT NULL GROUP BY ALL
        ORDER BY round(figure, 12) DESC NULLS LAST, member_id LIMIT 1)
    SELECT * FROM (
        SELECT * FROM products
        UNION ALL
        SELECT 'machine', machine_id, sum(downtime_hrs) / count(DISTINCT run_date)
        FROM fact_production WHERE run_date IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT 'supplier', supplier_id, avg(rejection_rate)
        FROM fact_production WHERE product_id IN (SELECT member_id FROM products) GROUP BY ALL)
    WHERE member_id IS NOT NULL AND figure IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY round(figure, 12) DESC, member_id) = 1"""


def shift_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's overtime and rejection rate relative to the morning shift."""
    return diagnostics.shift_uplift(read_runs(spark, data_dir))


SHIFT_UPLIFT_SQL = """
    WITH morning AS (SELECT * FROM fact_production WHERE shift = 'Morning')
    SELECT shift,
        avg(overtime_hours) / (SELECT nullif(avg(overtime_hours), 0) FROM morning) - 1 AS overtime_uplift,
        avg(rejection_rate) / (SELECT nullif(avg(rejection_rate), 0) FROM morning) - 1 AS rejection_uplift
    FROM fact_production GROUP BY 1"""


def quarterly_leakage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's leakage and its growth relative to the earliest quarter of the same year."""
    return diagnostics.quarterly_growth(read_priced(spark, data_dir))


QUARTERLY_LEAKAGE_GROWTH_SQL = f"""
    SELECT *, total_leakage / nullif(arg_min(total_leakage, quarter) OVER (PARTITION BY year), 0) - 1 AS growth
    FROM (
        SELECT year(run_date)::INT AS year, quarter(run_date)::INT AS quarter,
            coalesce(sum(total_leakage), 0) AS total_leakage
        FROM {PRICED_RUNS_SQL} WHERE run_date IS NOT NULL GROUP BY ALL)"""


def trailing_leakage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 90-day mean and slope of leakage per machine, product and run date."""
    return trend.trailing_trend(read_priced(spark, data_dir))


TRAILING_LEAKAGE_TREND_SQL = f"""
    WITH runs AS (SELECT * FROM {PRICED_RUNS_SQL} WHERE total_leakage IS NOT NULL)
    SELECT machine_id, product_id, day.run_date, count(*) AS window_runs, avg(total_leakage) AS avg_leakage,
        CASE WHEN count(*) >= 3 AND count(DISTINCT runs.run_date) > 1
            THEN regr_slope(total_leakage, runs.run_date - day.run_date) END AS slope_per_day
    FROM (SELECT DISTINCT machine_id, product_id, run_date FROM runs) AS day JOIN runs USING (machine_id, product_id)
    WHERE day.run_date - runs.run_date BETWEEN 0 AND 90 GROUP BY 1, 2, 3"""


def leakage_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank machine-product pairs by leakage and flag the top pairs that account for 80 percent of the total."""
    return diagnostics.leakage_pareto(read_priced(spark, data_dir))


LEAKAGE_PARETO_SQL = f"""
    SELECT machine_id, product_id, row_number() OVER worst_first AS place, amount::DOUBLE AS total_leakage,
        sum(amount) OVER worst_first / sum(amount) OVER () AS cumulative_share,
        5 * (sum(amount) OVER worst_first - amount) < 4 * sum(amount) OVER () AS is_vital
    FROM (
        SELECT machine_id, product_id, sum(total_leakage)::DECIMAL(30, 4) AS amount
        FROM {PRICED_RUNS_SQL} WHERE machine_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
    WHERE amount > 0 WINDOW worst_first AS (ORDER BY amount DESC, machine_id, product_id)"""


def leakage_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube slices whose mean leakage exceeds that of every broader slice by more than 20 percent.

    The cube dimensions are machine, product, supplier, operator, shift and department.
    """
    return hot_spots.leakage_hot_spots(read_priced(spark, data_dir))


_SLICE = ", ".join(hot_spots.DIMENSIONS)
_SLICE_BITS = {name: 32 >> index for index, name in enumerate(hot_spots.DIMENSIONS)}

LEAKAGE_HOT_SPOTS_SQL = f"""
    WITH slices AS (
        SELECT {_SLICE}, count(*) AS run_count, avg(total_leakage) AS avg_leakage, 63 - grouping({_SLICE}) AS fixed
        FROM {PRICED_RUNS_SQL} WHERE total_leakage IS NOT NULL GROUP BY CUBE ({_SLICE})
        HAVING run_count >= 30
            AND fixed = {" + ".join(f"if({name} IS NULL, 0, {bit})" for name, bit in _SLICE_BITS.items())}),
    compared AS (
        SELECT spot.* EXCLUDE (fixed, kept), max(broader.avg_leakage) AS baseline
        FROM (SELECT * FROM slices, range(64) AS subsets (kept) WHERE kept & fixed = kept AND kept < fixed) AS spot
        JOIN slices AS broader ON {" AND ".join(
            f"broader.{name} IS NOT DISTINCT FROM if(kept & {bit} > 0, spot.{name}, NULL)"
            for name, bit in _SLICE_BITS.items())}
        GROUP BY ALL)
    SELECT *, run_count * (avg_leakage - baseline) AS excess_leakage
    FROM compared WHERE avg_leakage - baseline > abs(baseline) / 5 + 1e-9"""


def machine_age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean downtime, maintenance cost, rejection rate and leakage by machine type and age in years."""
    return diagnostics.machine_age_effect(
        read_priced(spark, data_dir), read_table(spark, data_dir, "dim_machine")
    )


MACHINE_AGE_EFFECT_SQL = f"""
    SELECT machine_type, ((run_date - installation_date) // 365)::INT AS age_years, count(*) AS run_count,
        count(DISTINCT machine_id) AS machine_count, avg(downtime_hrs) AS avg_downtime,
        avg(maintenance_cost) AS avg_maintenance_cost, avg(rejection_rate) AS avg_rejection,
        avg(total_leakage) AS avg_leakage
    FROM {PRICED_RUNS_SQL} JOIN dim_machine USING (machine_id) WHERE installation_date <= run_date GROUP BY ALL"""


def operator_skill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rejection and overtime by operator skill, shift and shift preference to guide training and rotation."""
    return diagnostics.operator_skill_effect(
        read_runs(spark, data_dir), read_table(spark, data_dir, "dim_operator")
    )


OPERATOR_SKILL_EFFECT_SQL = """
    SELECT skill_level, shift, shift = shift_preference AS on_preferred_shift, count(*) AS run_count,
        count(DISTINCT operator_id) AS operator_count, avg(rejection_rate) AS avg_rejection,
        avg(overtime_hours) AS avg_overtime_hours
    FROM fact_production LEFT JOIN dim_operator USING (operator_id) GROUP BY ALL"""


def maintenance_due_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's last service date, next due date, days overdue and breakdowns since the last service."""
    return maintenance.service_due_dates(
        read_runs(spark, data_dir), read_table(spark, data_dir, "dim_machine")
    )


_SERVICE_DAYS_SQL = """(
    SELECT DISTINCT machine_id, run_date AS service_day
    FROM fact_production WHERE downtime_reason = 'Maintenance' AND run_date IS NOT NULL)"""

MAINTENANCE_DUE_LIST_SQL = f"""
    WITH machines AS (
        SELECT *, coalesce(last_service, installation_date) AS start,
            start + maintenance_interval_days::INT AS due_date,
            (SELECT max(run_date) FROM fact_production) - due_date AS late_by
        FROM dim_machine
        LEFT JOIN (SELECT machine_id, max(service_day) AS last_service FROM {_SERVICE_DAYS_SQL} GROUP BY ALL)
            USING (machine_id))
    SELECT machine_id, last_service, due_date, if(late_by < 0, 0, late_by)::INT AS days_overdue,
        (SELECT count(run_date) FROM fact_production AS run
            WHERE run.machine_id = machines.machine_id AND downtime_reason = 'Breakdown'
            AND (start IS NULL OR run_date > start)) AS breakdowns_since
    FROM machines"""


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breakdown rate and mean downtime by weeks since the last service, for reviewing service intervals."""
    return maintenance.effect_of_service_age(
        read_runs(spark, data_dir), read_table(spark, data_dir, "dim_machine")
    )


MAINTENANCE_EFFECT_SQL = f"""
    SELECT maintenance_interval_days AS interval_days, ((run_date - service_day) // 7)::INT AS weeks_since,
        count(*) AS run_count, avg(if(downtime_reason = 'Breakdown', 1, 0)) AS breakdown_share,
        avg(downtime_hrs) AS avg_downtime
    FROM fact_production AS run
    ASOF JOIN {_SERVICE_DAYS_SQL} AS service ON run.machine_id = service.machine_id AND run_date > service_day
    LEFT JOIN dim_machine ON run.machine_id = dim_machine.machine_id
    GROUP BY ALL"""


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's mean time between failures (MTBF), mean time to repair (MTTR) and availability."""
    return maintenance.reliability(read_runs(spark, data_dir))


MACHINE_RELIABILITY_SQL = """
    SELECT *, running_hrs / nullif(breakdowns, 0) AS hrs_between_breakdowns,
        running_hrs / nullif(running_hrs + downtime_hrs, 0) AS availability
    FROM (
        SELECT machine_id, sum(production_time_hrs) AS running_hrs, sum(downtime_hrs) AS downtime_hrs,
            count(*) FILTER (downtime_reason = 'Breakdown') AS breakdowns,
            avg(downtime_hrs) FILTER (downtime_reason = 'Breakdown') AS hrs_to_repair
        FROM fact_production WHERE machine_id + production_time_hrs + downtime_hrs IS NOT NULL GROUP BY 1)"""
