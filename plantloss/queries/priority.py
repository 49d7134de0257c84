"""Queries for priority scores and the action lists, KPIs and BI measures derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.functions.calendar import month_label, month_start
from plantloss.models import score_review
from plantloss.operators import actions, measures, priority, summaries, trend
from plantloss.operators.cascade import with_cascade
from plantloss.queries.inputs import (
    PRICED_RUNS_SQL,
    SCORED_RUNS_SQL,
    level_sql,
    priced_sql,
    read_priced,
    read_scored,
    scored_sql,
    trends_sql,
)
from plantloss.schemas import PROBLEM_KEY


def priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact, frequency, trend and preventability scores and the overall priority for each run."""
    return read_scored(spark, data_dir).select(
        "production_id", "total_leakage", *priority.SCORE_COLUMNS
    )


PRIORITY_SCORES_SQL = f"SELECT production_id, total_leakage, COLUMNS('_score$'), priority_level FROM {SCORED_RUNS_SQL}"


def pair_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend component of the priority score for each machine, product and production day."""
    return trend.pair_trend_scores(read_priced(spark, data_dir))


PAIR_TREND_SCORES_SQL = f"SELECT * FROM {trends_sql('fact_production')}"


def priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs at each priority level."""
    return priority.level_counts(read_scored(spark, data_dir))


PRIORITY_SUMMARY_SQL = f"""
    SELECT priority_level, count(production_id) AS run_count
    FROM (SELECT unnest(['Low', 'Medium', 'High', 'Critical']) AS priority_level)
    LEFT JOIN {SCORED_RUNS_SQL} USING (priority_level) GROUP BY ALL"""


def priority_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leakage over the last 90 days by each machine-product pair's priority level before that period."""
    return score_review.backtest(read_priced(spark, data_dir))


PRIORITY_BACKTEST_SQL = f"""
    WITH paired AS (
        SELECT *, (SELECT max(run_date) FROM fact_production) - run_date AS days_ago
        FROM fact_production WHERE machine_id IS NOT NULL AND product_id IS NOT NULL
    ), earlier AS (
        SELECT * FROM paired WHERE days_ago >= 90
    ), recent AS (
        SELECT machine_id, product_id, avg(priority_score) AS score, sum(total_leakage) AS leakage
        FROM {scored_sql("earlier")} WHERE days_ago < 180 GROUP BY ALL
    ), later AS (
        SELECT machine_id, product_id, count(total_leakage) AS runs, sum(total_leakage) AS leakage
        FROM {priced_sql("paired")} WHERE days_ago < 90 GROUP BY ALL
    )
    SELECT {level_sql("score")} AS priority_level, count(*) AS pairs, coalesce(sum(runs), 0)::BIGINT AS later_runs,
        coalesce(sum(recent.leakage), 0) AS recent_leakage, coalesce(sum(later.leakage), 0) AS later_leakage,
        later_leakage / pairs AS later_leakage_per_pair, later_leakage / nullif(later_runs, 0) AS later_leakage_per_run
    FROM recent FULL JOIN later USING (machine_id, product_id) GROUP BY 1"""


def priority_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts and leakage per priority level transition when each score component is dropped in turn."""
    return score_review.level_transitions(
        read_priced(spark, data_dir), score_review.ablate_components()
    )


PRIORITY_WEIGHT_SENSITIVITY_SQL = f"""
    SELECT proposal, priority_level AS old_level, {level_sql("score")} AS new_level,
        count(*) AS run_count, coalesce(sum(total_leakage), 0) AS total_leakage
    FROM (
        SELECT priority_level, total_leakage,
            'without_' || unnest(['impact', 'frequency', 'trend', 'preventability']) AS proposal,
            unnest([
                (frequency_score + trend_score + preventability_score) / 3,
                (2 * impact_score + trend_score + preventability_score) / 4,
                (2 * impact_score + frequency_score + preventability_score) / 4,
                (2 * impact_score + frequency_score + trend_score) / 4]) AS score
        FROM {SCORED_RUNS_SQL})
    GROUP BY ALL"""


def top_critical_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three Critical runs by priority score."""
    return priority.top_critical_issues(read_scored(spark, data_dir, keep=["shift"]))


TOP_CRITICAL_ISSUES_SQL = f"""
    SELECT row_number() OVER (ORDER BY round(priority_score, 9) DESC, production_id)::INT AS place,
        production_id, machine_id, product_id, shift, total_leakage, priority_score
    FROM {SCORED_RUNS_SQL} WHERE priority_level = 'Critical' QUALIFY place <= 3"""


def problem_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leakage, priority, recommended action and savings per machine, product, shift and downtime reason."""
    return actions.problem_table(read_scored(spark, data_dir, keep=PROBLEM_KEY))


PROBLEM_TABLE_SQL = f"""
    SELECT machine_id, product_id, shift, downtime_reason,
        coalesce(sum(total_leakage), 0) AS total_leakage, avg(priority_score) AS priority_score,
        coalesce(any_value(priority_level ORDER BY level_runs DESC, priority_score), 'Low') AS priority_level,
        CASE downtime_reason
            WHEN 'Breakdown' THEN 'Schedule preventive maintenance'
            WHEN 'Setup' THEN 'Optimize setup procedure'
            WHEN 'Maintenance' THEN 'Review maintenance schedule'
            ELSE 'Investigate root cause'
        END AS recommended_action,
        0.7 * coalesce(sum(total_leakage), 0) AS potential_saving
    FROM (
        SELECT *, count(*) OVER (PARTITION BY machine_id, product_id, shift, downtime_reason, priority_level)
            AS level_runs
        FROM {SCORED_RUNS_SQL}
        WHERE COLUMNS(['machine_id', 'product_id', 'shift', 'downtime_reason']) IS NOT NULL)
    GROUP BY 1, 2, 3, 4"""


def top_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the management action list: the top ten problems by leakage, with the top three flagged ``fix_first``."""
    runs_df = actions.filter_top_problem_runs(read_priced(spark, data_dir))
    return actions.top_problems(priority.with_priority(runs_df, keep=PROBLEM_KEY))


TOP_PROBLEMS_SQL = f"""
    SELECT row_number() OVER (
            ORDER BY round(total_leakage, 6) DESC, machine_id, product_id, shift, downtime_reason)::INT AS place,
        * EXCLUDE (priority_score), place <= 3 AS fix_first
    FROM ({PROBLEM_TABLE_SQL}) QUALIFY place <= 10"""


def financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plant-wide direct and indirect loss, and the potential savings from fixing the top three problems."""
    return actions.financial_impact(read_priced(spark, data_dir))


FINANCIAL_IMPACT_SQL = f"""
    SELECT *, direct_loss + indirect_loss AS total_loss, indirect_loss / nullif(direct_loss, 0) AS indirect_ratio,
        (SELECT coalesce(sum(potential_saving), 0) FROM ({TOP_PROBLEMS_SQL}) WHERE fix_first) AS fix_first_saving
    FROM (
        SELECT coalesce(sum(total_leakage), 0) AS direct_loss, coalesce(sum(indirect_loss), 0) AS indirect_loss
        FROM {PRICED_RUNS_SQL})"""


def priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count (frequency) and total leakage (impact) for each machine-product pair."""
    return actions.priority_matrix(read_priced(spark, data_dir))


PRIORITY_MATRIX_SQL = f"""
    SELECT machine_id, product_id, count(*) AS frequency, coalesce(sum(total_leakage), 0) AS impact
    FROM {PRICED_RUNS_SQL} WHERE machine_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with production cost, leakage, leakage as a percentage of cost, and recoverable savings."""
    return summaries.executive_kpis(
        read_scored(spark, data_dir, keep=["total_production_cost"])
    )


EXECUTIVE_KPIS_SQL = f"""
    SELECT cost AS total_cost, leakage AS total_leakage, if(cost > 0, 100 * leakage / cost, 0) AS leakage_pct,
        0.7 * urgent + 0.3 * routine AS recoverable_savings
    FROM (
        SELECT coalesce(sum(total_production_cost), 0) AS cost, coalesce(sum(total_leakage), 0) AS leakage,
            coalesce(sum(total_leakage) FILTER (priority_level IN ('High', 'Critical')), 0) AS urgent,
            coalesce(sum(total_leakage) FILTER (priority_level IN ('Low', 'Medium')), 0) AS routine
        FROM {SCORED_RUNS_SQL})"""


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten BI measures overall, over a cube of month, department and shift, by machine and by product."""
    runs_df = with_cascade(read_priced(spark, data_dir))
    scored_df = priority.with_priority(
        runs_df, keep=["department", "shift", *measures.MEASURE_INPUTS]
    )
    return measures.compute_measures(scored_df.select("*", month_start())).withColumn(
        "month", month_label("month")
    )


BI_MEASURES_SQL = f"""
    SELECT coalesce(nullif(concat_ws('+',
            if(grouping(month) = 0, 'month', NULL), if(grouping(department) = 0, 'department', NULL),
            if(grouping(shift) = 0, 'shift', NULL), if(grouping(machine_id) = 0, 'machine_id', NULL),
            if(grouping(product_id) = 0, 'product_id', NULL)), ''), 'all') AS slice_name,
        month, department, shift, machine_id, product_id,
        sum(total_leakage) AS total_leakage, sum(total_production_cost) AS total_production_cost,
        coalesce(sum(total_leakage) / nullif(sum(total_production_cost), 0), 0) AS leakage_ratio,
        sum(material_leakage) AS material_leakage, sum(downtime_leakage) AS downtime_loss,
        sum(energy_leakage) AS energy_leakage, sum(quality_leakage) AS quality_loss,
        avg(priority_score) AS priority_score, sum(total_cascade_loss) AS cascade_loss,
        sum(total_leakage * if(priority_level IN ('High', 'Critical'), 0.7, 0.3)) AS recoverable_savings
    FROM {SCORED_RUNS_SQL}
    GROUP BY GROUPING SETS (CUBE (month, department, shift), machine_id, product_id) HAVING count(*) > 0"""
