"""Test the priority score backtest and weight comparison against hand-computed values."""

from collections import Counter

import pytest

from plantloss.config import Scoring
from plantloss.models.score_review import backtest, level_transitions, ablate_components
from plantloss.operators.priority import with_priority
from plantloss.queries.inputs import read_priced
from tests import factory
from tests.factory import day, run


def test_backtest_counts_holdout_runs_but_excludes_them_from_scoring(spark):
    # On its own, the first run scores exactly 40. Including any other run of its machine-product pair would raise it to Medium.
    boundary_runs = [
        run(2450.0, run_date=day(90)),
        run(9000.0, run_date=day(91)),
        run(None, run_date=day(100)),
    ]
    history_only_runs = [
        run(5000.0, machine_id=2, run_date=day(81)),
        run(0.0, machine_id=2, run_date=day(80)),
    ]
    holdout_only_runs = [
        run(30.0, machine_id=3, run_date=day(95)),
        run(10.0, machine_id=3, run_date=day(95)),
    ]
    excluded_runs = [
        run(7.0, run_date=None),
        run(7.0, product_id=None, run_date=day(99)),
        run(7.0, machine_id=4),
    ]
    priced = factory.make_priced_runs_df(
        spark, [*boundary_runs, *history_only_runs, *holdout_only_runs, *excluded_runs]
    )
    assert backtest(priced, horizon_days=10).collect() == [
        ("Low", 1, 1, 2450.0, 9000.0, 9000.0, 9000.0),
        (None, 1, 2, 0.0, 40.0, 40.0, 20.0),
        ("High", 1, 0, 5000.0, 0.0, 0.0, None),
    ]


def test_ablation_redistributes_dropped_weight_proportionally():
    scoring = ablate_components()["without_trend"]
    assert (
        scoring.impact_weight,
        scoring.frequency_weight,
        scoring.trend_weight,
    ) == pytest.approx((0.5, 0.25, 0))
    assert "without_impact" not in ablate_components(Scoring(1, 0, 0, 0))


def test_level_transitions_match_full_rescoring(spark, awkward):
    priced = read_priced(spark, awkward)
    proposal = Scoring(0.7, 0.1, 0.1, 0.1, level_edges=(10, 30, 50, 70, 90))
    old_levels, new_levels = (
        dict(
            with_priority(priced, scoring, keep=())
            .select("production_id", "priority_level")
            .collect()
        )
        for scoring in (Scoring(), proposal)
    )
    transitions = level_transitions(priced, {"finance's": proposal}).collect()
    assert {row[:3]: row.run_count for row in transitions} == Counter(
        ("finance's", old_levels[key], new_levels[key]) for key in old_levels
    )


@pytest.mark.parametrize("proposals", [{}, {"shorter": Scoring(trend_days=30)}])
def test_level_transitions_reject_proposals_not_comparable_in_single_pass(
    spark, proposals
):
    with pytest.raises(ValueError, match="proposal"):
        level_transitions(factory.make_priced_runs_df(spark, []), proposals)
