"""Queries that apply the correction feed to the production table, priority scores and monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.plans.corrections import ProductionStore
from plantloss.plans.rescoring import ScoreStore
from plantloss.plans.restatement import MonthlyLedger
from plantloss.queries.inputs import (
    LATEST_MESSAGES_SQL,
    PRICED_RUNS_SQL,
    SCORED_RUNS_SQL,
    priced_sql,
    scored_sql,
)
from plantloss.schemas import RUN_COLUMNS
from plantloss.sources.scratch import allocate_scratch_path
from plantloss.sources.tables import read_runs, read_table


def merge_run_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the production table, merge the correction feed into it and return the merged table."""
    store = ProductionStore(spark, allocate_scratch_path(spark, "production"))
    store.load(read_runs(spark, data_dir))
    store.apply(read_table(spark, data_dir, "production_feed"))
    return store.read()


MERGE_RUN_CORRECTIONS_SQL = f"""
    SELECT production_id, revision, {", ".join(RUN_COLUMNS)} FROM {LATEST_MESSAGES_SQL} WHERE NOT is_void
    UNION ALL BY NAME
    SELECT * FROM fact_production ANTI JOIN production_feed USING (production_id)"""


def incremental_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all priority scores, apply the feed and return the runs that were added, removed or changed level."""
    store = ScoreStore(spark, allocate_scratch_path(spark, "scores"))
    store.load(read_runs(spark, data_dir))
    return store.apply(read_table(spark, data_dir, "production_feed"))


INCREMENTAL_RESCORING_SQL = f"""
    WITH merged AS ({MERGE_RUN_CORRECTIONS_SQL})
    SELECT production_id,
        CASE WHEN earlier.priority_score IS NULL THEN 'added' WHEN later.priority_score IS NULL THEN 'removed'
            ELSE 'relevelled' END AS change_type,
        earlier.priority_level AS old_level, later.priority_level AS new_level, later.priority_score AS new_score
    FROM {SCORED_RUNS_SQL} AS earlier FULL JOIN {scored_sql("merged")} AS later USING (production_id)
    WHERE change_type != 'relevelled' OR old_level IS DISTINCT FROM new_level"""


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly leakage, restate the months affected by the feed and return each month's before/after totals."""
    ledger = MonthlyLedger(spark, allocate_scratch_path(spark, "ledger"))
    ledger.load(read_runs(spark, data_dir))
    return ledger.apply(read_table(spark, data_dir, "production_feed"))


MONTHLY_RESTATEMENT_SQL = f"""
    WITH merged AS ({MERGE_RUN_CORRECTIONS_SQL})
    SELECT month, count(*) FILTER (NOT is_merged) AS runs_before, count(*) FILTER (is_merged) AS runs_after,
        coalesce(sum(total_leakage) FILTER (NOT is_merged), 0) AS leakage_before,
        coalesce(sum(total_leakage) FILTER (is_merged), 0) AS leakage_after,
        bool_or(production_id IN (SELECT production_id FROM production_feed)) AS restated
    FROM (
        SELECT *, false AS is_merged FROM {PRICED_RUNS_SQL}
        UNION ALL BY NAME
        SELECT *, true AS is_merged FROM {priced_sql("merged")})
    GROUP BY 1"""
