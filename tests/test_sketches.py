"""Check that approximate results are within their documented error bounds of the exact results."""

import numpy as np
import pytest
from pytest import approx

from plantloss.operators import sketches
from plantloss.queries import estimates
from plantloss.queries.inputs import PRICED_RUNS_SQL, read_priced
from plantloss.schemas import MACHINE_PRODUCT_KEY, PROBLEM_KEY
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, data_root, awkward):
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def runs(data_dir):
    return run_sql(f"SELECT * FROM {PRICED_RUNS_SQL}", data_dir).to_pandas()


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir, runs):
    groups = {None: runs, **dict(iter(runs.groupby("machine_id")))}
    values_by_group = {
        (machine_id, measure): np.sort(group[measure].dropna())
        for machine_id, group in groups.items()
        for measure in ("total_leakage", "downtime_hrs")
    }
    rows = estimates.approx_loss_quantiles(spark, data_dir).collect()
    assert (
        len(rows)
        == len({row[:3] for row in rows})
        == 3 * sum(len(values) > 0 for values in values_by_group.values())
    )
    for machine_id, measure, percentile, count, estimate in rows:
        sorted_values = values_by_group[machine_id, measure]
        ranks = 1 + np.flatnonzero(np.isclose(sorted_values, estimate, rtol=1e-12))
        assert count == len(sorted_values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.005 * count + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir, runs):
    periods = {"all": runs, **dict(iter(runs.groupby("month")))}
    rows = estimates.approx_distinct_problems(spark, data_dir).collect()
    assert {row.period: row.run_count for row in rows} == {
        period: len(group) for period, group in periods.items()
    }
    for row in rows:
        exact_counts = [
            len(periods[row.period][columns].dropna().drop_duplicates())
            for columns in (MACHINE_PRODUCT_KEY, PROBLEM_KEY)
        ]
        assert [row.pairs, row.problems] == approx(exact_counts, rel=0.05, abs=2)


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_heavy_hitters_have_no_false_negatives_and_bounded_error(
    spark, data_dir, runs, share
):
    exact_by_pair = (
        runs[runs.total_leakage > 0].groupby(MACHINE_PRODUCT_KEY).total_leakage.sum()
    )
    exact_total = exact_by_pair.sum()
    rows = sketches.heavy_hitter_pairs(
        read_priced(spark, data_dir).repartition(3), share
    ).collect()
    assert set(exact_by_pair[exact_by_pair >= share * exact_total].index) <= {
        row[:2] for row in rows
    }
    for machine_id, product_id, estimate, reported_total in rows:
        assert reported_total == approx(exact_total)
        assert exact_by_pair[machine_id, product_id] >= share * exact_total / 2
        assert estimate == approx(
            exact_by_pair[machine_id, product_id], abs=share * exact_total / 4
        )


def test_stratified_sample_has_expected_size_and_distribution_per_shift(
    spark, data_dir, runs
):
    sample = estimates.downtime_scatter_sample(spark, data_dir).toPandas()
    assert sample.production_id.is_unique
    for shift, population in runs.dropna(subset="total_leakage").groupby("shift"):
        shift_sample = sample[sample["shift"] == shift]
        assert len(shift_sample) == min(len(population), 500)
        assert shift_sample.weight.sum() == approx(len(population))
        assert shift_sample.production_id.isin(population.production_id).all()
        for column in ("total_leakage", "production_id"):
            for threshold in population[column].quantile(np.linspace(0, 1, 21)) + 1e-6:
                assert (shift_sample[column] <= threshold).mean() == approx(
                    (population[column] <= threshold).mean(), abs=0.12
                )


def test_sample_is_independent_of_row_order(spark, awkward):
    priced_df = read_priced(spark, awkward)
    assert_tables_equal(
        sketches.scatter_sample(priced_df.repartition(5), 20),
        sketches.scatter_sample(priced_df, 20),
    )
