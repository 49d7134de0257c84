"""Column expressions for production run priority scores and recommended actions by downtime reason."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantloss.config import (
    RECOMMENDED_ACTIONS,
    DEFAULT_ACTION,
    PRIORITY_LEVELS,
    URGENT_LEVELS,
    Recovery,
    Scoring,
)

# Scores are compared at this precision so that floating-point error never changes a level or rank.
SCORE_DECIMALS = 9


def impact_score(scoring: Scoring) -> Column:
    """Score a run by its total leakage. Null leakage gets the maximum score so that the run is reviewed."""
    return F.expr(f"least(100D, total_leakage / {scoring.full_impact_leakage / 100}D)")


def frequency_score(scoring: Scoring) -> Column:
    """Score how often the product runs on the machine, based on ``pair_runs``."""
    return F.expr(f"least(100D, pair_runs * {100 / scoring.full_frequency_runs}D)")


def trend_score(scoring: Scoring) -> Column:
    """Score rising leakage based on ``trend_slope``, using the neutral score if no slope could be fitted."""
    score_expr = f"{scoring.neutral_trend}D + {scoring.points_per_slope}D * coalesce(trend_slope, 0D)"
    return F.expr(f"least(100D, greatest(0D, {score_expr}))")


def preventability_score(scoring: Scoring) -> Column:
    """Score a run by whether better maintenance could have prevented its downtime."""
    is_preventable = F.col("downtime_reason").isin(*scoring.preventable_reasons)
    return F.when(is_preventable, float(scoring.preventable_score)).otherwise(
        float(scoring.unpreventable_score)
    )


def priority_score(scoring: Scoring) -> Column:
    """Return the weighted sum of the four component score columns."""
    return F.expr(
        f"impact_score * {scoring.impact_weight}D + frequency_score * {scoring.frequency_weight}D"
        f" + trend_score * {scoring.trend_weight}D + preventability_score * {scoring.preventability_weight}D"
    )


def priority_level(scoring: Scoring) -> Column:
    """Bin ``priority_score`` into a priority level, or null if it falls outside the bin edges.

    Shifting the edges by half a unit in the last decimal place is equivalent to rounding the score,
    and avoids per-row decimal arithmetic.
    """
    lower_bound, *upper_bounds = (
        edge + 0.5 * 10**-SCORE_DECIMALS for edge in scoring.level_edges
    )
    cases = " ".join(
        f"WHEN priority_score < {bound}D THEN '{level}'"
        for level, bound in zip(PRIORITY_LEVELS, upper_bounds)
    )
    return F.expr(f"CASE WHEN priority_score < {lower_bound}D THEN NULL {cases} END")


def recoverable_leakage(recovery: Recovery) -> Column:
    """Return the recoverable portion of a scored run's leakage. Urgent runs have a higher recovery rate."""
    recovery_rate = F.when(
        F.col("priority_level").isin(*URGENT_LEVELS), recovery.urgent
    ).otherwise(recovery.routine)
    return F.col("total_leakage") * recovery_rate


def recommended_action() -> Column:
    """Map ``downtime_reason`` to its recommended action."""
    cases = " ".join(
        f"WHEN '{reason}' THEN '{action}'"
        for reason, action in RECOMMENDED_ACTIONS.items()
    )
    return F.expr(f"CASE downtime_reason {cases} ELSE '{DEFAULT_ACTION}' END")
