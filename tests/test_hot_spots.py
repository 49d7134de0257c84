"""Tests for hot spot detection against a brute-force cube aggregation and on synthetic data with a known hot spot."""

import random
from collections import defaultdict
from itertools import product
from statistics import fmean

from pytest import approx

from plantloss.operators.hot_spots import DIMENSIONS, leakage_hot_spots
from tests import factory
from tests.factory import run


def cube_grouping_keys(values):
    return set(product(*[{value, None} for value in values]))


def test_hot_spots_match_brute_force_with_nulls_and_negative_means(spark):
    rng = random.Random(0)
    leakages_by_key = defaultdict(list)
    rows = []
    for _ in range(400):
        values = [rng.choice([None, 0, 0, 1, 2, rng.randrange(50)]) for _ in range(4)]
        values += [rng.choice([None, "", "Night", "night"]) for _ in range(2)]
        leakage = rng.choice([None, -300.0, -40.0, 0.0, 100.0])
        rows.append(run(leakage, **dict(zip(DIMENSIONS, values))))
        for key in cube_grouping_keys(values) if leakage is not None else ():
            leakages_by_key[key].append(leakage)

    expected = {}
    for key, amounts in leakages_by_key.items():
        if len(amounts) >= 4 and (ancestor_keys := cube_grouping_keys(key) - {key}):
            mean = fmean(amounts)
            baseline = max(
                fmean(leakages_by_key[ancestor]) for ancestor in ancestor_keys
            )
            if mean - baseline > abs(baseline) / 5 + 1e-9:
                expected[key] = approx(
                    (len(amounts), mean, baseline, len(amounts) * (mean - baseline))
                )
    actual = leakage_hot_spots(
        factory.make_priced_runs_df(spark, rows), min_runs=4
    ).collect()
    assert (
        len(actual) == len(expected) > 50
        and {row[:6]: row[6:] for row in actual} == expected
    )
    assert [row.excess_leakage for row in actual] == sorted(
        (row.excess_leakage for row in actual), reverse=True
    )


def test_hot_spots_omit_redundant_dimensions(spark):
    def get_leakage(machine_id, shift):
        return 1000.0 if (machine_id, shift) == (1, "Night") else 100.0

    combinations = product([1, 2], ["Morning", "Night"], [1, 2], range(30))
    rows = [
        run(
            get_leakage(machine_id, shift),
            machine_id=machine_id,
            shift=shift,
            product_id=product_id,
        )
        for machine_id, shift, product_id, _ in combinations
    ]
    hot_spots_df = leakage_hot_spots(factory.make_priced_runs_df(spark, rows))
    assert hot_spots_df.select(
        "machine_id", "shift", "product_id", "run_count", "avg_leakage", "baseline"
    ).collect() == [
        (None, "Night", None, 120, 550.0, 325.0),
        (1, None, None, 120, 550.0, 325.0),
        (1, "Night", None, 60, 1000.0, 550.0),
    ]
