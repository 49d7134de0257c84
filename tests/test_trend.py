"""Compare machine-product trends with a brute-force linear regression per window, using exact arithmetic."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from plantloss.operators import trend, trend_sums
from plantloss.queries.inputs import read_priced
from plantloss.queries.priority import PAIR_TREND_SCORES_SQL
from tests.compare import assert_tables_equal, run_sql
from tests.factory import day

SCHEMA = pa.schema(
    zip(
        trend.HISTORY_INPUTS,
        [pa.int64(), pa.int64(), pa.int64(), pa.date32(), pa.float64()],
    )
)


def to_arrow_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def brute_force_trend(rows, machine_id, product_id, run_date, window_days):
    pair_rows = (
        []
        if None in (machine_id, product_id)
        else sorted(row for row in rows if row[1:3] == (machine_id, product_id))
    )
    window = [
        y
        for *_, row_date, y in pair_rows
        if row_date and run_date and (run_date - row_date).days <= window_days
    ]
    if len(window) < 3 or None in window:
        return len(pair_rows), len(window), None
    xs = [position - Fraction(len(window) - 1, 2) for position in range(len(window))]
    return (
        len(pair_rows),
        len(window),
        float(
            sum(x * Fraction(y) for x, y in zip(xs, window)) / sum(x * x for x in xs)
        ),
    )


def assert_trends_match_reference(fitted_rows, input_rows, window_days):
    for row in fitted_rows:
        expected = brute_force_trend(
            input_rows,
            row["machine_id"],
            row["product_id"],
            row["run_date"],
            window_days,
        )
        assert (
            row["pair_runs"] or 0,
            row["window_runs"] or 0,
            row["trend_slope"],
        ) == approx(expected, abs=1e-9)


@st.composite
def sorted_runs(draw):
    run_dates = st.none() | st.integers(-12, 12).map(day)
    leakages = st.integers(-1, 200).map(lambda n: None if n < 0 else n * 37.01 - 900)
    records = draw(
        st.lists(
            st.tuples(st.integers(0, 1), st.just(0), run_dates, leakages), max_size=60
        )
    )
    return [
        (3 * index, *record)
        for index, record in enumerate(sorted(records, key=lambda record: record[0]))
    ]


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(sorted_runs(), st.integers(0, 10), st.integers(1, 25), st.integers(0, 2))
def test_fit_is_invariant_to_batching_and_partial_aggregation(
    rows, window_days, chunk_rows, num_passes
):
    batches = to_arrow_table(rows).to_batches(max_chunksize=4)
    for _ in range(num_passes):
        batches = trend_sums.condense(batches, chunk_rows)
    fitted_rows = [
        row
        for batch in trend_sums.fit(batches, window_days, chunk_rows)
        for row in batch.to_pylist()
    ]
    assert {(row["machine_id"], row["run_date"]) for row in fitted_rows} == {
        (row[1], row[3]) for row in rows
    }
    assert_trends_match_reference(fitted_rows, rows, window_days)


@pytest.mark.parametrize(
    "with_history", [trend.with_pair_history, trend.look_up_pair_history]
)
@pytest.mark.parametrize("max_pair_rows", [100_000, 60, 5])
def test_history_matches_reference_with_and_without_skew_splitting(
    spark, configure, max_pair_rows, with_history
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng = random.Random(3)
    rows = []
    for production_id in rng.sample(range(-1000, 2**60), 500):
        pair = (
            (1, 1)
            if rng.random() < 0.5
            else (rng.choice([None, 0, 2, 3]), rng.choice([None, 0, 1]))
        )
        run_date = rng.choice([None, *map(day, range(0, 400, 15))])
        leakage = (
            None
            if run_date == day(0) and rng.random() < 0.3
            else round(rng.uniform(-50, 9000), 2)
        )
        rows.append((production_id, *pair, run_date, leakage))
    fitted_rows = with_history(
        spark.createDataFrame(to_arrow_table(rows)), 90, max_pair_rows
    ).collect()
    assert sorted(row.production_id for row in fitted_rows) == sorted(
        row[0] for row in rows
    )
    assert_trends_match_reference(fitted_rows, rows, 90)


def test_daily_trend_scores_match_sql_with_skew_splitting(spark, awkward):
    scores_df = trend.pair_trend_scores(read_priced(spark, awkward), max_pair_rows=40)
    assert_tables_equal(scores_df, run_sql(PAIR_TREND_SCORES_SQL, awkward))


def test_outlier_outside_window_does_not_cause_precision_loss(spark):
    constant_rows = [(i, 2, 1, day(200 + i), 0.1) for i in range(10, 16)]
    rows = [
        (0, 1, 1, day(200), 1e18),
        (1, 2, 1, day(0), 1e18),
        *constant_rows,
        (20, 2, 1, day(1), -1e18),
    ]
    fitted_df = trend.with_pair_history(
        spark.createDataFrame(to_arrow_table(rows)), 90
    ).filter("window_runs = 6")
    assert [row.trend_slope for row in fitted_df.collect()] == approx(
        [0] * 6, abs=1e-12
    )
