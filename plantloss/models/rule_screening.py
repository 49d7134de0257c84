"""Screen all pairs of measures for candidate cascade rules.

Run measures show whether two losses are correlated, and machine event logs show which starts first and with what lag.
This is a coarse first pass; ``cascade_rules.discover_rules`` tests links while controlling for the other losses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import DEFAULT_RULES, CascadeRule
from plantloss.operators.moments import pairwise_scatter
from plantloss.operators.onsets import PROMPT_MINUTES, succession_counts
from plantloss.schemas import MEASURE_COLUMNS
from plantloss.sources.scratch import materialize

_LINK_KEYS = ["cause", "effect"]
_COUNT_COLUMNS = ["shared_runs", "lead_runs", "prompt_runs"]


@dataclass(frozen=True)
class ScreeningThresholds:
    """Thresholds for proposing a link with a positive coefficient. Shares are relative to runs with both onsets.

    The cause must start first in more than ``lead_share`` of the runs and in at least ``min_runs``. In addition,
    either the fit must exceed ``r_squared`` or the link must have a short lag: the effect follows within
    ``prompt_minutes`` in more than ``prompt_share`` of the runs, in at least ``min_runs``, and at least
    ``over_reverse`` times as often as the reverse. A common cause would not produce this asymmetry.
    """

    lead_share: float = 0.7
    prompt_share: float = 0.1
    r_squared: float = 0.2
    min_runs: int = 30
    over_reverse: float = 5.0
    prompt_minutes: int = PROMPT_MINUTES


def screen_links(
    runs_df: DataFrame,
    events_df: DataFrame,
    assumed_rules: Sequence[CascadeRule] = DEFAULT_RULES,
    thresholds: ScreeningThresholds = ScreeningThresholds(),
) -> DataFrame:
    """Return one row per ordered pair of measures, with its fit, ``succession_counts`` and ``proposed`` flag.

    ``coefficient`` is the least-squares slope of the effect on the cause over runs where both are non-null. It is null
    for fewer than three runs or a constant cause. ``r_squared`` is null in those cases and for a constant effect.
    """
    measures_sql = f"explode(array({', '.join(map(repr, MEASURE_COLUMNS))}))"
    links_df = runs_df.sparkSession.sql(f"SELECT {measures_sql} AS cause").selectExpr(
        "cause", f"{measures_sql} AS effect"
    )
    fits_df = pairwise_scatter(runs_df, MEASURE_COLUMNS).filter("n >= 3 AND sxx > 0")
    fits_df = fits_df.selectExpr(
        "x AS cause",
        "y AS effect",
        "sxy / sxx AS coefficient",
        "try_divide(sxy / sxx * sxy, syy) AS r_squared",
    )
    counts_df = materialize(
        succession_counts(runs_df, events_df, thresholds.prompt_minutes), "successions"
    )
    reverse_counts_df = counts_df.selectExpr(
        "effect AS cause", "cause AS effect", "prompt_runs AS reverse_runs"
    )
    # The shares are decimal literals, so rounding cannot push a count that equals a threshold above it.
    cause_leads = f"lead_runs > {thresholds.lead_share} * shared_runs AND lead_runs >= {thresholds.min_runs}"
    has_short_lag = (
        f"prompt_runs > {thresholds.prompt_share} * shared_runs"
        f" AND prompt_runs >= greatest({thresholds.min_runs}, {thresholds.over_reverse} * reverse_runs)"
    )
    is_proposed = F.expr(
        f"(coefficient > 0 AND {cause_leads} AND (r_squared > {thresholds.r_squared} OR {has_short_lag})) IS TRUE"
    )
    is_assumed = F.concat_ws(">", *_LINK_KEYS).isin(
        [f"{rule.cause}>{rule.effect}" for rule in assumed_rules]
    )
    return (
        links_df.filter("cause != effect")
        .join(fits_df, _LINK_KEYS, "left")
        .join(counts_df, _LINK_KEYS, "left")
        .join(reverse_counts_df, _LINK_KEYS, "left")
        .fillna(0, [*_COUNT_COLUMNS, "reverse_runs"])
        .withColumns({"is_assumed": is_assumed, "proposed": is_proposed})
        .select(
            *_LINK_KEYS,
            "is_assumed",
            "coefficient",
            "r_squared",
            *_COUNT_COLUMNS,
            "proposed",
        )
    )


def proposed_rules(links_df: DataFrame) -> tuple[CascadeRule, ...]:
    """Convert the links proposed by ``screen_links`` to ``CascadeModel`` rules with their fitted coefficients."""
    return tuple(
        CascadeRule(*row)
        for row in sorted(
            links_df.filter("proposed").select(*_LINK_KEYS, "coefficient").collect()
        )
    )
