"""Priority scoring of runs by how urgently their leakage needs attention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import PRIORITY_LEVELS, Scoring
from plantloss.distributed.ordering import desc_sort_key, top_n
from plantloss.functions import priority
from plantloss.functions.aggregates import row_count
from plantloss.operators.trend import (
    HISTORY_INPUTS,
    look_up_pair_history,
    with_pair_history,
)

SCORE_COLUMNS = [
    "impact_score",
    "frequency_score",
    "trend_score",
    "preventability_score",
    "priority_score",
    "priority_level",
]


def with_priority(
    priced_runs: DataFrame,
    scoring: Scoring = Scoring(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the four component scores, ``priority_score`` and ``priority_level`` to every run.

    A score depends on all runs of the same machine and product, so apply filters after scoring.
    By default all columns are kept: trends are fitted per machine-product pair on a narrow projection and joined back,
    so no string columns are sent to Python workers. If only a few columns are needed besides the id, pair key, date
    and total leakage, list them in ``keep``. They are then passed through the fit, which avoids the join.
    """
    if keep is None:
        passthrough_columns = priced_runs.drop(*SCORE_COLUMNS).columns
        with_history = look_up_pair_history
    else:
        passthrough_columns = dict.fromkeys([*HISTORY_INPUTS, *keep])
        with_history = with_pair_history
    runs = priced_runs.select(
        *passthrough_columns,
        priority.preventability_score(scoring).alias("preventability_score"),
    )
    components = {
        "impact_score": priority.impact_score(scoring),
        "frequency_score": priority.frequency_score(scoring),
        "trend_score": priority.trend_score(scoring),
    }
    return (
        with_history(runs, scoring.trend_days)
        .withColumns(components)
        .withColumn("priority_score", priority.priority_score(scoring))
        .withColumn("priority_level", priority.priority_level(scoring))
        .drop("pair_runs", "window_runs", "trend_slope")
    )


def filter_by_levels(scored_runs: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return the runs with one of the given priority levels."""
    unknown = sorted(set(levels) - set(PRIORITY_LEVELS))
    if unknown:
        raise ValueError(
            f"unknown priority levels {unknown}; choose from {PRIORITY_LEVELS}"
        )
    return scored_runs.filter(F.col("priority_level").isin(*levels))


def level_counts(scored_runs: DataFrame) -> DataFrame:
    """Count the runs in each of the four priority levels, sorted by count descending."""
    counts = scored_runs.agg(
        *[row_count(level, f"priority_level = '{level}'") for level in PRIORITY_LEVELS]
    )
    return counts.unpivot(
        [], list(PRIORITY_LEVELS), "priority_level", "run_count"
    ).orderBy(F.desc("run_count"))


def top_critical_issues(scored_runs: DataFrame, count: int = 3) -> DataFrame:
    """Return the highest-scoring Critical runs, breaking ties by lowest ``production_id``."""
    critical_runs = filter_by_levels(scored_runs, ["Critical"]).select(
        "production_id",
        "machine_id",
        "product_id",
        "shift",
        "total_leakage",
        "priority_score",
    )
    return top_n(
        critical_runs,
        count,
        [desc_sort_key("priority_score", priority.SCORE_DECIMALS), "production_id"],
    )
