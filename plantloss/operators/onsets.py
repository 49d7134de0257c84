"""Sequence analysis of loss onsets within a run, based on machine event logs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import CascadeRule
from plantloss.distributed.quantiles import exact_medians
from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count, total
from plantloss.schemas import MEASURE_COLUMNS
from plantloss.sources.scratch import materialize

# Maximum lag (inclusive) between two onsets for the second to count as following promptly.
PROMPT_MINUTES = 30


def run_onsets(
    events: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return ``onsets`` for each run with events: the first start time of each measure, sorted by time, then name.

    Events with a null field or an unknown measure are ignored. Partial aggregation reduces a noisy sensor's repeated
    events to one row per task.
    """
    first_onsets = (
        events.dropna()
        .filter(F.col("measure").isin(*measures))
        .groupBy("production_id", "measure")
        .agg(F.expr("min(started_at) AS onset"))
    )
    return first_onsets.groupBy("production_id").agg(
        F.expr("sort_array(collect_list(struct(onset, measure))) AS onsets")
    )


def loss_paths(impacts: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate run counts, machine counts and losses per onset sequence, such as ``downtime_hrs>overtime_hours``.

    ``median_minutes`` is the exact median time from the first onset to the last. Runs without events have an empty
    path and a null duration. Events with no matching run are ignored.
    """
    seconds_sql = (
        "CAST(element_at(onsets, -1).onset - onsets[0].onset AS decimal(24, 6))"
    )
    runs = impacts.join(run_onsets(events), "production_id", "left").selectExpr(
        "concat_ws('>', onsets.measure) AS path",
        "machine_id",
        "direct_loss",
        "indirect_loss",
        f"double({seconds_sql}) / 60 AS value",
    )
    runs = materialize(runs, "run_paths")
    durations = runs.select("path", "value").dropna()
    medians = exact_medians(durations, ["path"]).selectExpr(
        "path", "median AS median_minutes"
    )
    aggs = [
        F.expr("count(DISTINCT machine_id) AS machine_count"),
        total("direct_loss"),
        total("indirect_loss"),
    ]
    return (
        runs.groupBy("path")
        .agg(row_count("run_count"), *aggs)
        .join(medians, "path", "left")
    )


def precedence_counts(
    events: DataFrame, measures: Sequence[str]
) -> dict[tuple[str, str], int]:
    """For each ordered pair of measures, count the runs in which the first started strictly before the second."""
    onset_pairs = (
        run_onsets(events, measures)
        .selectExpr("onsets", "explode(onsets) AS earlier")
        .selectExpr("earlier", "explode(onsets) AS later")
        .filter("earlier.onset < later.onset")
    )
    rows = (
        onset_pairs.groupBy(
            F.expr("earlier.measure AS first"), F.expr("later.measure AS second")
        )
        .count()
        .collect()
    )
    return dict.fromkeys(permutations(measures, 2), 0) | {
        (first, second): count for first, second, count in rows
    }


def succession_counts(
    runs: DataFrame, events: DataFrame, prompt_minutes: int = PROMPT_MINUTES
) -> DataFrame:
    """Count runs by onset order for each ``cause`` and ``effect`` that co-occur in at least one of ``runs``.

    ``shared_runs`` counts runs with both onsets, ``lead_runs`` those where the cause starts strictly earlier, and
    ``prompt_runs`` those where the effect also follows within ``prompt_minutes`` with no other onset in between.
    A run has at most one onset per measure, which bounds the number of pairs it generates.
    """
    onset_pairs = (
        run_onsets(events)
        .join(runs, "production_id", "left_semi")
        .selectExpr("onsets", "inline(onsets) AS (cause_at, cause)")
        .withColumn(
            "next_at",
            F.expr("array_min(filter(onsets.onset, onset -> onset > cause_at))"),
        )
        .selectExpr(
            "cause", "cause_at", "next_at", "inline(onsets) AS (effect_at, effect)"
        )
        .filter("cause != effect")
    )
    is_prompt = f"effect_at = next_at AND effect_at - cause_at <= INTERVAL {prompt_minutes} MINUTES"
    return onset_pairs.groupBy("cause", "effect").agg(
        row_count("shared_runs"),
        row_count("lead_runs", "cause_at < effect_at"),
        row_count("prompt_runs", is_prompt),
    )


def cascade_alerts(
    events: DataFrame, rules: Sequence[CascadeRule], minutes: int = PROMPT_MINUTES
) -> DataFrame:
    """Return one alert per run and rule whose effect started after its cause and within ``minutes`` of it.

    ``events`` must be materialized and deduplicated on ``production_id``, ``measure`` and ``started_at``. ``firings``
    counts the matching effect events, ``effect_at`` is the first of them, and ``cause_at`` is the latest start of the
    cause before it.

    Events are bucketed into tumbling windows of length ``minutes``. An effect matches if it follows the first cause in
    its own window or is within ``minutes`` of the last cause in the previous window. Each effect therefore joins to
    at most one row per rule, regardless of how many events a sensor emits.
    """
    interval = f"{minutes} MINUTES"
    cause_key = ["production_id", "cause"]
    edges = ", ".join(
        f"('{cause}', '{effect}')"
        for cause, effect in dict.fromkeys((r.cause, r.effect) for r in rules)
    )
    windowed = events.withColumn("period", F.window("started_at", interval)["start"])
    causes = windowed.filter(
        F.col("measure").isin([rule.cause for rule in rules])
    ).withColumnRenamed("measure", "cause")
    cause_bounds = (
        causes.withColumn("is_carried", F.expr("explode(array(false, true))"))
        .groupBy(
            *cause_key,
            F.expr(f"IF(is_carried, period + INTERVAL {interval}, period) AS period"),
        )
        .agg(
            F.expr("min(started_at) FILTER (WHERE NOT is_carried) AS first_within"),
            F.expr("max(started_at) FILTER (WHERE is_carried) AS last_before"),
        )
    )
    effects = windowed.selectExpr(
        "*",
        f"inline(CAST(array({edges}) AS array<struct<cause string, effect string>>))",
    )
    fired_rules = (
        join_lookup(
            effects.filter("measure = effect"),
            materialize(cause_bounds, "cause_periods"),
            [*cause_key, "period"],
        )
        .filter(
            f"started_at > first_within OR started_at - last_before <= INTERVAL {interval}"
        )
        .groupBy(*cause_key, "effect")
        .agg(F.min("started_at").alias("effect_at"), row_count("firings"))
    )
    return (
        join_lookup(causes, materialize(fired_rules, "fired_rules"), cause_key)
        .filter("started_at < effect_at")
        .groupBy(*fired_rules.columns)
        .agg(F.max("started_at").alias("cause_at"))
        .select(*cause_key, "effect", "cause_at", "effect_at", "firings")
    )
