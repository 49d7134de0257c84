"""Test cascade rule screening: fit statistics against exact arithmetic, and counts and proposals on synthetic links."""

import random
from fractions import Fraction
from itertools import product

from pytest import approx

from plantloss.config import CascadeRule
from plantloss.models.rule_screening import proposed_rules, screen_links
from plantloss.operators.moments import pairwise_scatter
from plantloss.operators.onsets import succession_counts
from tests import factory
from tests.factory import make_event, run


def test_scatter_is_numerically_stable_and_zero_for_column_constant_on_pairwise_complete_rows(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng, rows = random.Random(0), []
    for _ in range(200):
        sparse_value = rng.choice([None, None, None, rng.random()])
        large_value = rng.choice([None, 1e9 + rng.randrange(9)])
        mixed_value = 1e15 * rng.random() if sparse_value is None else 0.1
        rows.append((large_value, sparse_value, mixed_value, None))
    columns = ["far", "rare", "mixed", "never"]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in columns))
    actual = {
        (row.x, row.y): row[2:] for row in pairwise_scatter(df, columns).collect()
    }

    assert actual["mixed", "rare"][1] == 0 and len(actual) == 9
    for (i, x), (j, y) in product(enumerate(columns[:3]), repeat=2):
        xs, ys = zip(
            *[
                (Fraction(row[i]), Fraction(row[j]))
                for row in rows
                if None not in (row[i], row[j])
            ]
        )
        dx, dy = (
            [value - sum(values) / len(values) for value in values]
            for values in (xs, ys)
        )
        expected_sums = [
            float(sum(a * b for a, b in zip(*pair)))
            for pair in ((dx, dx), (dy, dy), (dx, dy))
        ]
        assert actual[x, y] == approx((len(xs), *expected_sums), rel=1e-5)


def test_prompt_succession_requires_lag_within_30_minutes_and_no_onset_strictly_between(
    spark,
):
    events = [
        make_event("downtime_hrs", 0),
        make_event("downtime_hrs", 20),
        make_event("energy_cost", 0),
        make_event("shift", 10),
    ]
    events += [
        make_event("rejected_units", 30),
        make_event("rework_units", 30),
        make_event("overtime_hours", 60.001),
    ]
    events += [
        make_event("downtime_hrs", 0, 1),
        make_event("rejected_units", 5, 1),
        make_event("rework_units", 6, 1),
    ]
    events += [make_event("downtime_hrs", 0, 99), make_event("rejected_units", 5, 99)]
    counts = succession_counts(
        factory.runs(spark, [run(), run()]), factory.table(spark, "loss_events", events)
    )
    counts = {row[:2]: row[2:] for row in counts.collect()}
    assert counts["downtime_hrs", "rejected_units"] == (2, 2, 2) and counts[
        "downtime_hrs", "rework_units"
    ] == (2, 2, 1)
    assert counts["downtime_hrs", "energy_cost"] == (1, 0, 0) and counts[
        "rework_units", "overtime_hours"
    ] == (1, 1, 0)


def test_proposes_short_lag_and_strongly_correlated_links_but_not_transitive_or_reversed_links(
    spark,
):
    rng, rows, events = random.Random(1), [], []
    for run_id in range(300):
        downtime = rng.randrange(10)
        rejects = downtime + rng.randrange(40)
        measures = {
            "downtime_hrs": downtime,
            "rejected_units": rejects,
            "rework_units": rejects + rng.randrange(160),
        }
        rows.append(run(**measures, overtime_hours=downtime / 4))
        onsets = zip([*measures, "overtime_hours"], [0, 10, 20, 400])
        events += [make_event(measure, minutes, run_id) for measure, minutes in onsets]
    rules = proposed_rules(
        screen_links(
            factory.runs(spark, rows), factory.table(spark, "loss_events", events)
        )
    )
    assert [(rule.cause, rule.effect) for rule in rules] == [
        ("downtime_hrs", "overtime_hours"),
        ("downtime_hrs", "rejected_units"),
        ("rejected_units", "rework_units"),
    ]
    assert isinstance(rules[0], CascadeRule) and rules[0].coefficient == approx(0.25)
