"""Streaming queries. Each processes all available input, then reads and returns its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.config import DEFAULT_RULES
from plantloss.queries.inputs import (
    LATEST_MESSAGES_SQL,
    PRICED_RUNS_SQL,
    SCORED_RUNS_SQL,
    priced_sql,
)
from plantloss.schemas import RUN_COLUMNS
from plantloss.sources.scratch import allocate_scratch_path
from plantloss.sources.tables import read_runs, stream_table
from plantloss.streaming.events import CascadeAlerts
from plantloss.streaming.messages import (
    CascadeTotals,
    CurrentRuns,
    MessageLog,
    RejectionAlerts,
)
from plantloss.streaming.production import (
    BreakdownEpisodes,
    DailyLeakage,
    PriorityScores,
    SlidingDowntime,
)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest terminal messages into a deduplicated log, computing leakage and indirect loss on arrival."""
    message_log = MessageLog(spark, allocate_scratch_path(spark, "message_log"))
    return message_log.catch_up(stream_table(spark, data_dir, "production_feed"))


STREAM_INGEST_FEED_SQL = f"""
    SELECT DISTINCT message_id, production_id, revision,
        CASE
            WHEN is_void THEN 'void'
            WHEN run_date IS NULL OR machine_id + product_id + total_cascade_loss IS NULL THEN 'incomplete'
            ELSE 'ok'
        END AS status,
        if(is_void, NULL, total_leakage) AS total_leakage, if(is_void, NULL, indirect_loss) AS indirect_loss
    FROM {priced_sql("production_feed")}"""


def stream_current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each run in the feed, excluding voided runs."""
    current_runs = CurrentRuns(spark, allocate_scratch_path(spark, "current_runs"))
    return current_runs.catch_up(stream_table(spark, data_dir, "production_feed"))


STREAM_CURRENT_RUNS_SQL = f"""
    SELECT production_id, message_id, revision, {", ".join(RUN_COLUMNS)} FROM {LATEST_MESSAGES_SQL} WHERE NOT is_void"""


def stream_cascade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and indirect loss per machine, updated as runs are corrected, reassigned or voided."""
    totals = CascadeTotals(spark, allocate_scratch_path(spark, "cascade_totals"))
    return totals.catch_up(stream_table(spark, data_dir, "production_feed"))


STREAM_CASCADE_TOTALS_SQL = f"""
    SELECT machine_id, count(*) AS run_count, coalesce(sum(total_leakage), 0) AS direct_loss,
        coalesce(sum(indirect_loss), 0) AS indirect_loss, coalesce(sum(total_cascade_loss), 0) AS total_cascade_loss
    FROM {priced_sql(LATEST_MESSAGES_SQL)} WHERE NOT is_void AND machine_id IS NOT NULL GROUP BY ALL"""


def stream_rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each message whose rejection rate exceeds its product's historical mean plus three sigma."""
    alerts = RejectionAlerts(spark, allocate_scratch_path(spark, "rejection_alerts"))
    alerts.learn_limits(read_runs(spark, data_dir))
    return alerts.catch_up(stream_table(spark, data_dir, "production_feed"))


STREAM_REJECTION_ALERTS_SQL = """
    SELECT DISTINCT message_id, production_id, machine_id, product_id, rejection_rate, rate_limit
    FROM production_feed JOIN (
        SELECT product_id, avg(rejection_rate) + 3 * stddev_samp(rejection_rate) AS rate_limit
        FROM fact_production GROUP BY 1 HAVING count(rejection_rate) >= 30) USING (product_id)
    WHERE NOT is_void AND rejection_rate - rate_limit > 1e-9"""


def stream_priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's priority, recomputed whenever a new run arrives for the same machine and product."""
    scores = PriorityScores(spark, allocate_scratch_path(spark, "priority_scores"))
    return scores.catch_up(stream_table(spark, data_dir, "fact_production"))


STREAM_PRIORITY_SCORES_SQL = (
    f"SELECT production_id, priority_score, priority_level FROM {SCORED_RUNS_SQL}"
)


def stream_daily_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leakage and cost by day and department, attributing late-arriving runs to their run date."""
    daily_leakage = DailyLeakage(spark, allocate_scratch_path(spark, "daily_leakage"))
    return daily_leakage.catch_up(stream_table(spark, data_dir, "fact_production"))


STREAM_DAILY_LEAKAGE_SQL = f"""
    SELECT *, if(total_cost > 0, 100 * total_leakage / total_cost, 0) AS leakage_pct
    FROM (
        SELECT run_date, department, count(*) AS run_count, coalesce(sum(total_leakage), 0) AS total_leakage,
            coalesce(sum(total_production_cost), 0) AS total_cost
        FROM {PRICED_RUNS_SQL} WHERE run_date IS NOT NULL GROUP BY ALL)"""


def stream_sliding_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate downtime and breakdowns per machine over seven-day sliding windows."""
    sliding_downtime = SlidingDowntime(
        spark, allocate_scratch_path(spark, "sliding_downtime")
    )
    return sliding_downtime.catch_up(stream_table(spark, data_dir, "fact_production"))


STREAM_SLIDING_DOWNTIME_SQL = """
    SELECT machine_id, window_start, count(*) AS run_count,
        count(*) FILTER (downtime_reason = 'Breakdown') AS breakdowns, coalesce(sum(downtime_hrs), 0) AS downtime_hrs
    FROM (SELECT *, run_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM fact_production)
    WHERE machine_id IS NOT NULL AND run_date IS NOT NULL GROUP BY ALL"""


def stream_breakdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's breakdowns into episodes and compute the downtime cost per episode."""
    episodes = BreakdownEpisodes(
        spark, allocate_scratch_path(spark, "breakdown_episodes")
    )
    return episodes.catch_up(stream_table(spark, data_dir, "fact_production"))


STREAM_BREAKDOWN_EPISODES_SQL = """
    WITH gaps AS (
        SELECT *, run_date - lag(run_date) OVER (PARTITION BY machine_id ORDER BY run_date) AS gap
        FROM fact_production WHERE downtime_reason = 'Breakdown' AND machine_id IS NOT NULL AND run_date IS NOT NULL)
    SELECT machine_id, min(run_date) AS first_day, max(run_date) AS last_day, count(*) AS breakdowns,
        coalesce(200 * sum(downtime_hrs), 0) AS downtime_loss
    FROM (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY machine_id ORDER BY run_date) AS episode FROM gaps)
    GROUP BY machine_id, episode"""


def stream_cascade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each run and cascade rule where the effect event follows its cause within 30 minutes."""
    alerts = CascadeAlerts(spark, allocate_scratch_path(spark, "cascade_alerts"))
    return alerts.catch_up(stream_table(spark, data_dir, "loss_events"))


STREAM_CASCADE_ALERTS_SQL = f"""
    SELECT production_id, cause, effect,
        first(earlier.started_at ORDER BY later.started_at, earlier.started_at DESC) AS cause_at,
        min(later.started_at) AS effect_at, count(DISTINCT later.started_at) AS firings
    FROM loss_events AS earlier JOIN loss_events AS later USING (production_id)
    JOIN (VALUES {", ".join(str((rule.cause, rule.effect)) for rule in DEFAULT_RULES)}) AS rules (cause, effect)
        ON earlier.measure = cause AND later.measure = effect
    WHERE later.started_at > earlier.started_at AND later.started_at <= earlier.started_at + INTERVAL 30 MINUTES
    GROUP BY ALL"""
