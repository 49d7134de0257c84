"""Batch jobs that write multiple tables and return a summary or control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.plans import batch_analysis as analysis
from plantloss.plans import dashboard, exports, report_pack
from plantloss.plans import management_report as report
from plantloss.queries import cascade, priority, summaries, variance
from plantloss.sources.scratch import allocate_scratch_path
from plantloss.sources.tables import read_runs, read_table, table_path


def _get_query_sql(table: str) -> str:
    """Return the SQL for the query with the same name as the given output table."""
    constant_name = f"{table.upper()}_SQL"
    return next(
        getattr(module, constant_name)
        for module in (cascade, priority, summaries, variance)
        if hasattr(module, constant_name)
    )


def batch_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis, write its output tables and return the summary of findings."""
    return analysis.run(
        spark,
        table_path(data_dir, "fact_production"),
        allocate_scratch_path(spark, "analysis"),
    )


BATCH_ANALYSIS_SQL = f"""
    SELECT section, place::INT AS place, label, item_id, amount FROM (
        SELECT 'category',
            list_position(['Material', 'Labor', 'Energy', 'Maintenance', 'Quality', 'Downtime'], category),
            category, NULL, leakage
        FROM ({summaries.LEAKAGE_BY_CATEGORY_SQL})
        UNION ALL
        SELECT 'month', rank() OVER (ORDER BY month), month, NULL, total_leakage FROM ({summaries.MONTHLY_TRENDS_SQL})
        UNION ALL
        SELECT 'priority', list_position(['Low', 'Medium', 'High', 'Critical'], priority_level),
            priority_level, NULL, run_count
        FROM ({priority.PRIORITY_SUMMARY_SQL})
        UNION ALL
        SELECT 'whatif', list_position(['material_waste', 'downtime', 'rejection', 'overtime'], scenario),
            scenario, NULL, saving
        FROM ({summaries.WHATIF_SAVINGS_SQL})
        UNION ALL
        SELECT 'product', place, NULL, product_id, amount FROM ({summaries.PRODUCT_LEADERBOARDS_SQL})
        WHERE board = 'leakage' AND place <= 5
        UNION ALL
        SELECT 'critical', place, NULL, production_id, priority_score FROM ({priority.TOP_CRITICAL_ISSUES_SQL})
        UNION ALL
        SELECT 'cascade', place, NULL, machine_id, total_cascade_loss FROM ({cascade.TOP_CASCADE_MACHINES_SQL})
        WHERE place <= 5
    ) AS lines (section, place, label, item_id, amount)"""


def sql_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten cost and variance reports and return the row count and control total for each."""
    return report_pack.run(spark, data_dir, allocate_scratch_path(spark, "reports"))


SQL_REPORT_PACK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, sum({column}) AS control_total"
    f" FROM ({_get_query_sql(name)})"
    for name, column in report_pack.CONTROL_COLUMNS.items()
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cascade table, write all dashboard tables and return the row count and control total for each."""
    runs_df = read_runs(spark, data_dir)
    cascade_path = allocate_scratch_path(spark, "cascade")
    exports.export_cascade(runs_df, cascade_path)
    return dashboard.refresh(
        runs_df, cascade_path, allocate_scratch_path(spark, "dashboard")
    )


DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{page}' AS page, count(*) AS row_count,"
    f" coalesce(sum({column}), 0) AS control_total FROM ({_get_query_sql(name)})"
    for name, (page, column) in dashboard.PAGE_TABLES.items()
)


def dashboard_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine, cascade and dashboard tables from raw CSV lines and return the control totals."""
    return dashboard.refresh_from_lines(
        read_table(spark, data_dir, "production_csv"),
        allocate_scratch_path(spark, "dashboard"),
    )


def management_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the management report as text and return each metric with its formatted rupee or percent value."""
    return report.publish(
        read_runs(spark, data_dir), allocate_scratch_path(spark, "management_report")
    )


MANAGEMENT_REPORT_SQL = f"""
    WITH machines AS ({cascade.CASCADE_MACHINE_LIST_SQL}),
    problems AS (
        SELECT place, format('Machine {{}} - Product {{}}', machine_id, product_id) AS subject,
            total_leakage AS fix_loss, potential_saving AS fix_saving
        FROM ({priority.TOP_PROBLEMS_SQL}) WHERE place <= 3),
    figures (section, item, subject, amount) AS (
        SELECT 'overview', item, NULL::VARCHAR, amount FROM ({priority.EXECUTIVE_KPIS_SQL})
        UNPIVOT (amount FOR item IN (total_cost, total_leakage, leakage_pct, recoverable_savings))
        UNION ALL SELECT 'category', category, NULL, leakage FROM ({summaries.LEAKAGE_BY_CATEGORY_SQL})
        UNION ALL SELECT 'whatif', scenario, NULL, saving FROM ({summaries.WHATIF_SAVINGS_SQL})
        UNION ALL SELECT 'downtime_cut', reduce_pct::VARCHAR, NULL, saving FROM ({summaries.DOWNTIME_SAVING_CURVE_SQL})
        UNION ALL SELECT section, machine_id::VARCHAR, NULL, amount FROM machines
        UNPIVOT (amount FOR section IN (machine_direct, machine_indirect, machine_total))
        UNION ALL SELECT section, place::VARCHAR, subject, amount FROM problems
        UNPIVOT (amount FOR section IN (fix_loss, fix_saving))),
    rounded AS (
        SELECT *,
            CASE WHEN section IN ('category', 'whatif') THEN 100 WHEN item = 'leakage_pct' THEN 10 ELSE 1 END AS scale,
            round_even(round(amount * 10000) / (10000 / scale), 0)::BIGINT AS units,
            if(units < 0, '-', '') || format('{{:,}}', abs(units) // scale) AS whole
        FROM figures)
    SELECT section, item, subject, amount,
        CASE scale
            WHEN 10 THEN format('{{}}.{{}}%', replace(whole, ',', ''), abs(units) % 10)
            WHEN 100 THEN format('{{}}{{}}.{{:02d}}', if(section = 'whatif', '₹', ''), whole, abs(units) % 100)
            ELSE '₹' || whole
        END AS display
    FROM rounded"""
