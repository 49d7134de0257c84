"""Evaluate how well the priority score predicts future losses and how sensitive it is to its weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import Scoring
from plantloss.functions.aggregates import mean, row_count, total
from plantloss.functions.priority import priority_level, priority_score
from plantloss.models.holdout import days_ago
from plantloss.operators.priority import with_priority
from plantloss.schemas import MACHINE_PRODUCT_KEY

_WEIGHT_FIELDS = (
    "impact_weight",
    "frequency_weight",
    "trend_weight",
    "preventability_weight",
)


def backtest(
    priced_df: DataFrame, scoring: Scoring = Scoring(), horizon_days: int = 90
) -> DataFrame:
    """Aggregate leakage in the last ``horizon_days`` by the priority level of each machine-product pair at the cutoff.

    The trend component looks ahead, so runs before the cutoff are scored without the holdout runs. A pair's level comes
    from its mean score over the ``horizon_days`` before the cutoff, which is also the ``recent_leakage`` window. Pairs
    that ran only after the cutoff, or whose mean is outside the level edges, have a null level. Runs with a null date,
    machine or product are excluded, and ``later_runs`` counts only runs with non-null leakage. The result is sorted by
    ``later_leakage_per_pair``, descending.
    """
    if horizon_days < 1:
        raise ValueError("the horizon must be at least a day")
    runs_df = priced_df.dropna(subset=MACHINE_PRODUCT_KEY)
    age_days = days_ago(priced_df)
    scored_df = with_priority(
        runs_df.filter(age_days >= horizon_days), scoring, keep=()
    )
    recent_df = scored_df.filter(age_days < 2 * horizon_days).selectExpr(
        *MACHINE_PRODUCT_KEY, "priority_score", "total_leakage AS recent_leakage"
    )
    holdout_df = runs_df.filter(age_days < horizon_days).selectExpr(
        *MACHINE_PRODUCT_KEY, "total_leakage AS later_leakage"
    )
    leakage_aggs = [total("recent_leakage"), total("later_leakage")]
    return (
        recent_df.unionByName(holdout_df, allowMissingColumns=True)
        .groupBy(*MACHINE_PRODUCT_KEY)
        .agg(
            mean("priority_score"),
            row_count("later_runs", "later_leakage IS NOT NULL"),
            *leakage_aggs,
        )
        .groupBy(priority_level(scoring).alias("priority_level"))
        .agg(row_count("pairs"), total("later_runs"), *leakage_aggs)
        .selectExpr(
            "*",
            "later_leakage / pairs AS later_leakage_per_pair",
            "try_divide(later_leakage, later_runs) AS later_leakage_per_run",
        )
        .orderBy(F.desc("later_leakage_per_pair"), "priority_level")
    )


def ablate_components(scoring: Scoring = Scoring()) -> dict[str, Scoring]:
    """Return one scoring per component, with that component's weight redistributed proportionally to the others.

    A component is skipped if the other weights sum to zero.
    """
    proposals = {}
    for dropped_field in _WEIGHT_FIELDS:
        other_weights = {
            name: getattr(scoring, name)
            for name in _WEIGHT_FIELDS
            if name != dropped_field
        }
        if other_total := sum(other_weights.values()):
            rescaled_weights = {
                name: weight * (1 + getattr(scoring, dropped_field) / other_total)
                for name, weight in other_weights.items()
            }
            proposals[f"without_{dropped_field.removesuffix('_weight')}"] = replace(
                scoring, **rescaled_weights, **{dropped_field: 0.0}
            )
    return proposals


def level_transitions(
    priced_df: DataFrame, proposals: Mapping[str, Scoring], scoring: Scoring = Scoring()
) -> DataFrame:
    """Aggregate run count and leakage by ``proposal``, ``old_level`` and ``new_level``, including unchanged levels.

    Proposals may differ from ``scoring`` only in their weights and level edges. This lets them reuse its component
    scores, so all proposals are compared in a single pass. A score outside the level edges has a null level.
    """
    if not proposals:
        raise ValueError("there is no proposal to compare")
    adjustable_fields = {
        name: getattr(scoring, name) for name in (*_WEIGHT_FIELDS, "level_edges")
    }
    if invalid_names := [
        name
        for name, proposal in proposals.items()
        if replace(proposal, **adjustable_fields) != scoring
    ]:
        raise ValueError(
            f"the proposals {invalid_names} change more than weights and level edges"
        )
    scores = [
        F.struct(
            F.lit(name).alias("proposal"),
            priority_score(proposal).alias("priority_score"),
        )
        for name, proposal in proposals.items()
    ]
    levels = [
        F.when(F.col("proposal") == name, priority_level(proposal))
        for name, proposal in proposals.items()
    ]
    return (
        with_priority(priced_df, scoring, keep=())
        .select(
            "total_leakage",
            F.col("priority_level").alias("old_level"),
            F.inline(F.array(*scores)),
        )
        .groupBy("proposal", "old_level", F.coalesce(*levels).alias("new_level"))
        .agg(row_count("run_count"), total("total_leakage"))
    )
