"""Data quality queries for missing values, inconsistent records, duplicates and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.operators import anomalies, audit, labels
from plantloss.plans import cleaning
from plantloss.queries.inputs import PRICED_RUNS_SQL, read_priced
from plantloss.schemas import MEASURE_COLUMNS, RUN_COLUMNS
from plantloss.sources.scratch import allocate_scratch_path
from plantloss.sources.tables import read_runs, read_table


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the production table."""
    return audit.missing_value_profile(read_runs(spark, data_dir))


MISSING_VALUE_PROFILE_SQL = """
    SELECT column_name, production_id - known AS missing, missing / nullif(production_id, 0) AS missing_share
    FROM (SELECT count(COLUMNS(*)) FROM fact_production)
    UNPIVOT (known FOR column_name IN (COLUMNS(* EXCLUDE (production_id))))"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map shift, department and downtime reason variants that split report groups to their most common spelling."""
    return labels.label_variants(read_runs(spark, data_dir))


LABEL_VARIANTS_SQL = r"""
    SELECT column_name, spelling,
        first(spelling) OVER (
            PARTITION BY column_name, lower(trim(regexp_replace(spelling, '[\s\v\pZ]+', ' ', 'g')))
            ORDER BY count(*) DESC, spelling) AS usual_spelling,
        count(*) AS run_count
    FROM fact_production UNPIVOT (spelling FOR column_name IN (shift, department, downtime_reason))
    GROUP BY 1, 2 QUALIFY spelling != usual_spelling"""


def run_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and failed consistency check."""
    return audit.inconsistent_runs(
        read_runs(spark, data_dir), read_table(spark, data_dir, "dim_machine")
    )


RUN_CONSISTENCY_AUDIT_SQL = f"""
    SELECT production_id, check_name
    FROM (
        SELECT production_id,
            {" OR ".join(f"{name} < 0" for name in MEASURE_COLUMNS if name != "material_waste")} AS negative_measure,
            rejected_units > actual_quantity AS rejects_over_output,
            rework_units > rejected_units AS rework_over_rejects,
            abs(actual_material_usage - standard_material_usage - material_waste) > 0.015 AS waste_mismatch,
            total_production_cost + 0.015 < material_cost + rework_cost + maintenance_cost + energy_cost
                + overtime_cost + transportation_cost AS total_too_low,
            run_date < installation_date AS before_installation
        FROM fact_production LEFT JOIN dim_machine USING (machine_id))
    UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (production_id))))
    WHERE failed"""


def double_booked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that duplicate an earlier record, with the leakage each one double-counts."""
    return audit.duplicate_run_leakage(read_priced(spark, data_dir))


DOUBLE_BOOKED_RUNS_SQL = f"""
    SELECT production_id, min(production_id) OVER copies AS first_production_id, count(*) OVER copies AS bookings,
        total_leakage AS overstated_leakage
    FROM {PRICED_RUNS_SQL} WINDOW copies AS (PARTITION BY {", ".join(RUN_COLUMNS)})
    QUALIFY production_id > first_production_id"""


def clean_production_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with normalized labels and no duplicate or inconsistent runs; return each input run's status."""
    return cleaning.clean(
        spark, data_dir, allocate_scratch_path(spark, "clean")
    ).account()


def _expand_label_template(template: str) -> str:
    return ", ".join(
        template.replace("LABEL", column) for column in labels.LABEL_COLUMNS
    )


CLEAN_PRODUCTION_TABLE_SQL = f"""
    WITH trimmed AS (
        SELECT * REPLACE (
            {_expand_label_template("nullif(trim(LABEL, ' ' || chr(160) || chr(9) || chr(13) || chr(10)), '') AS LABEL")})
        FROM {PRICED_RUNS_SQL}),
    counted AS (SELECT *, {_expand_label_template("count(*) OVER (PARTITION BY LABEL) AS LABEL_uses")} FROM trimmed),
    unified AS (
        SELECT * REPLACE (
            {_expand_label_template("first(LABEL) OVER (PARTITION BY lower(LABEL) ORDER BY LABEL_uses DESC, LABEL) AS LABEL")})
        FROM counted),
    compared AS (
        SELECT *, nullif(min(production_id) OVER copies, production_id) AS first_production_id
        FROM unified WINDOW copies AS (PARTITION BY {", ".join(RUN_COLUMNS)}))
    SELECT production_id,
        CASE
            WHEN first_production_id IS NOT NULL THEN 'double_booked'
            WHEN production_id IN (SELECT production_id FROM ({RUN_CONSISTENCY_AUDIT_SQL})) THEN 'inconsistent'
            ELSE 'kept'
        END AS status,
        first_production_id, shift, department, downtime_reason, total_leakage
    FROM compared"""


def downtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs, flagging those with downtime above the exact 98th percentile."""
    return anomalies.downtime_outliers(read_runs(spark, data_dir))


DOWNTIME_OUTLIERS_SQL = """
    SELECT *, (downtime_hrs > threshold) IS TRUE AS is_outlier
    FROM (SELECT production_id, downtime_hrs, quantile_cont(downtime_hrs, 0.98) OVER () AS threshold
        FROM fact_production)"""


def downtime_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's mean downtime and three-sigma control limit after iteratively removing outliers."""
    return anomalies.control_limits(read_runs(spark, data_dir))


DOWNTIME_CONTROL_LIMITS_SQL = """
    WITH RECURSIVE passes AS (
        SELECT machine_id, count(downtime_hrs) AS all_runs, 0::BIGINT AS kept_runs, -1 AS rounds,
            0e0 AS normal_downtime, max(downtime_hrs) AS upper_limit, false AS is_stable
        FROM fact_production GROUP BY 1
        UNION ALL
        SELECT * EXCLUDE (highest), highest - upper_limit <= 1e-9
        FROM (
            SELECT machine_id, all_runs, count(*), rounds + 1, avg(downtime_hrs),
                avg(downtime_hrs) + 3 * coalesce(stddev_samp(downtime_hrs), 0) AS upper_limit,
                max(downtime_hrs) AS highest
            FROM passes JOIN fact_production USING (machine_id)
            WHERE NOT is_stable AND downtime_hrs - passes.upper_limit <= 1e-9
            GROUP BY machine_id, all_runs, rounds))
    SELECT machine_id, kept_runs, all_runs - kept_runs AS removed_runs, rounds, normal_downtime, upper_limit
    FROM passes WHERE is_stable"""


def run_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run by its highest per-product robust z-score across energy, material, downtime and rejection."""
    return anomalies.anomaly_scores(read_runs(spark, data_dir))


RUN_ANOMALY_SCORES_SQL = """
    WITH features AS (
        SELECT production_id, product_id, unnest([1, 2, 3, 4]) AS feature,
            unnest([
                if(actual_quantity > 0, energy_consumption_kwh / actual_quantity, NULL),
                if(standard_material_usage > 0, actual_material_usage / standard_material_usage, NULL),
                downtime_hrs, rejection_rate]) AS value
        FROM fact_production),
    centred AS (SELECT *, value - median(value) OVER (PARTITION BY product_id, feature) AS gap FROM features),
    deviations AS (
        SELECT *, CASE WHEN product_id IS NOT NULL AND count(gap) OVER peers >= 30
            AND median(abs(gap)) OVER peers > 1e-9 THEN gap / (1.4826 * median(abs(gap)) OVER peers) END AS deviation
        FROM centred WINDOW peers AS (PARTITION BY product_id, feature))
    SELECT production_id, max(deviation) AS anomaly_score,
        first(['energy', 'material', 'downtime', 'rejection'][feature] ORDER BY round(deviation, 9) DESC, feature)
            FILTER (deviation IS NOT NULL) AS driver,
        (anomaly_score > 3.5) IS TRUE AS is_anomaly
    FROM deviations GROUP BY 1"""
