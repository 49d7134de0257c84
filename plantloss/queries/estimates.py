"""Sketches, samples and fitted models. Most results are approximate, so their tests check error bounds."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from plantloss.config import DEFAULT_RULES
from plantloss.models import (
    breakdown,
    cascade_rules,
    effects,
    forecast,
    rejection,
    schedule,
    segments,
    work_orders,
)
from plantloss.models.rule_screening import screen_links
from plantloss.operators import sketches
from plantloss.queries.inputs import read_priced
from plantloss.schemas import MEASURE_COLUMNS
from plantloss.sources.tables import read_optional_table, read_runs, read_table


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 98th percentiles of leakage and downtime, per machine and overall."""
    return sketches.loss_quantiles(read_priced(spark, data_dir))


def approx_distinct_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active machine-product pairs and problems, per month and overall."""
    return sketches.distinct_problems(read_runs(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the machine-product pairs with at least 0.1 percent of total leakage, without shuffling the other pairs."""
    return sketches.heavy_hitter_pairs(read_priced(spark, data_dir))


def downtime_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 500 runs per shift, for plotting downtime against leakage."""
    return sketches.scatter_sample(read_priced(spark, data_dir))


def fit_cascade_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit coefficients for the six default cascade rules and return them alongside the assumed values."""
    return cascade_rules.fit_coefficients(read_runs(spark, data_dir))


FIT_CASCADE_COEFFICIENTS_SQL = f"""
    WITH readings AS (
        SELECT production_id, measure, value::DOUBLE AS value FROM fact_production
        UNPIVOT (value FOR measure IN (
            downtime_hrs, overtime_hours, rejected_units, rework_units, material_waste, maintenance_cost))),
    points AS (
        SELECT a.measure AS cause, b.measure AS effect, a.value AS x, b.value AS y
        FROM readings AS a JOIN readings AS b USING (production_id))
    SELECT cause, effect, assumed::DOUBLE AS assumed, count(x) AS run_count,
        CASE WHEN run_count >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS coefficient,
        CASE WHEN coefficient IS NOT NULL THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN coefficient IS NOT NULL AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
    FROM (VALUES {", ".join(str(astuple(rule)) for rule in DEFAULT_RULES)}) AS rules (cause, effect, assumed)
    LEFT JOIN points USING (cause, effect) GROUP BY 1, 2, 3"""


def cascade_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every ordered pair of measures for a candidate cascade rule, using regression fit and onset order."""
    return screen_links(
        read_runs(spark, data_dir), read_table(spark, data_dir, "loss_events")
    )


CASCADE_RULE_DISCOVERY_SQL = f"""
    WITH measures AS (SELECT unnest({MEASURE_COLUMNS}) AS measure),
    readings AS (
        SELECT production_id, measure, value::DOUBLE AS value
        FROM fact_production UNPIVOT (value FOR measure IN ({", ".join(MEASURE_COLUMNS)}))),
    fits AS (
        SELECT a.measure AS cause, b.measure AS effect, regr_slope(b.value, a.value) AS coefficient,
            CASE WHEN min(b.value) < max(b.value) THEN corr(b.value, a.value) ** 2 END AS r_squared
        FROM readings AS a JOIN readings AS b USING (production_id)
        GROUP BY 1, 2 HAVING count(*) >= 3 AND min(a.value) < max(a.value)),
    onsets AS (
        SELECT production_id, measure, min(started_at) AS onset,
            dense_rank() OVER (PARTITION BY production_id ORDER BY min(started_at)) AS place
        FROM loss_events SEMI JOIN fact_production USING (production_id) SEMI JOIN measures USING (measure)
        WHERE started_at IS NOT NULL GROUP BY 1, 2),
    counts AS (
        SELECT a.measure AS cause, b.measure AS effect, count(*) AS shared, count(*) FILTER (a.place < b.place) AS led,
            count(*) FILTER (b.place = a.place + 1 AND b.onset <= a.onset + INTERVAL 30 MINUTES) AS prompt,
            count(*) FILTER (a.place = b.place + 1 AND a.onset <= b.onset + INTERVAL 30 MINUTES) AS reverse
        FROM onsets AS a JOIN onsets AS b USING (production_id) GROUP BY 1, 2)
    SELECT cause, effect, [cause, effect] IN {[[rule.cause, rule.effect] for rule in DEFAULT_RULES]} AS is_assumed,
        coefficient, r_squared,
        coalesce(shared, 0) AS shared_runs, coalesce(led, 0) AS lead_runs, coalesce(prompt, 0) AS prompt_runs,
        (coefficient > 0 AND 10 * led > 7 * shared AND led >= 30
            AND (r_squared > 0.2 OR 10 * prompt > shared AND prompt >= greatest(30, 5 * reverse))) IS TRUE AS proposed
    FROM (SELECT * FROM measures AS a (cause), measures AS b (effect) WHERE cause != effect)
    LEFT JOIN fits USING (cause, effect) LEFT JOIN counts USING (cause, effect)"""


def cascade_rule_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each candidate link between two losses, controlling for the other losses, and return its verdict."""
    return cascade_rules.discover_rules(
        read_runs(spark, data_dir), read_optional_table(spark, data_dir, "loss_events")
    )


def leakage_root_cause_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each machine, product and supplier on leakage per run, controlling for the other two."""
    return effects.leakage_root_causes(read_priced(spark, data_dir))


def rejection_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rejection rates for the last 90 days using a model trained on earlier runs."""
    return rejection.backtest(read_runs(spark, data_dir))


def breakdown_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the breakdown probability of each run in the last 90 days, as of the end of the day before the run."""
    return breakdown.backtest(
        read_runs(spark, data_dir), read_table(spark, data_dir, "dim_machine")
    )


def machine_loss_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines into four segments by loss composition."""
    return segments.loss_segments(read_priced(spark, data_dir))


def leakage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each machine's leakage for the next 28 days, with backtest results for the last 28 days."""
    return forecast.forecast_leakage(read_priced(spark, data_dir))


def maintenance_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule service dates for each machine at the interval that minimizes expected loss."""
    return schedule.plan_services(
        read_priced(spark, data_dir), read_table(spark, data_dir, "dim_machine")
    )


def crew_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active machine's next service to a crew on the first day with capacity, on or after its due date."""
    intervals_df = schedule.service_intervals(
        read_priced(spark, data_dir), read_table(spark, data_dir, "dim_machine")
    )
    service_log_df, calendar_df = (
        read_table(spark, data_dir, name) for name in ("service_log", "crew_calendar")
    )
    return work_orders.assign_crews(intervals_df, service_log_df, calendar_df)
