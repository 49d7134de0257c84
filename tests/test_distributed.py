"""Tests for distributed ordering, quantiles and skew handling against single-process reference implementations."""

import random
import statistics
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from plantloss.distributed import ordering, quantiles, skew
from plantloss.operators import anomalies
from plantloss.queries import data_quality
from plantloss.sources.tables import read_runs
from tests import factory
from tests.compare import assert_tables_equal, run_sql


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = [Decimal(i * 37 % 101 - 20) / 4 for i in range(300)]
    df = spark.createDataFrame(
        list(enumerate(amounts)), "id bigint, amount decimal(20, 2)"
    )
    running_totals_df, grand_totals = ordering.compute_running_totals(
        df, [F.desc("id")], place="1L", so_far="amount"
    )
    assert sorted(running_totals_df.select("place", "so_far").collect()) == list(
        enumerate(accumulate(reversed(amounts)), 1)
    )
    assert grand_totals == {"place": 300, "so_far": sum(amounts)}


def test_large_tie_group_gets_average_rank(spark):
    df = spark.range(300).selectExpr(
        "id", "IF(id BETWEEN 100 AND 199, 150 + id * 1e-9, double(id)) AS loss"
    )
    ranked_df = ordering.with_average_ranks(
        df.withColumn("gain", -F.col("id").cast("double")), a="loss", b="gain"
    )
    for row in ranked_df.collect():
        assert (row.a, row.b) == (
            150.5 if 100 <= row.id < 200 else 300 - row.id,
            row.id + 1,
        )


def test_equal_sums_tie_despite_floating_point_error(spark):
    df = spark.createDataFrame(
        [(2, 0.1 + 0.2), (1, 0.3), (0, None)], "id bigint, loss double"
    )
    assert [
        row.id
        for row in ordering.top_n(
            df, 2, [ordering.desc_sort_key("loss"), "id"]
        ).collect()
    ] == [1, 2]


@pytest.mark.parametrize(
    ("size", "probability"),
    [(1, 0.98), (2, 0.98), (51, 0.98), (400, 0.5), (7, 0), (7, 1)],
)
def test_exact_quantile(spark, size, probability):
    values = np.random.default_rng(size).normal(size=size).round(1).tolist()
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    assert quantiles.exact_quantile(df, "x", probability) == approx(
        np.quantile(values, probability), abs=1e-12
    )


def test_medians_are_exact_when_quantile_sketch_is_approximate(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.expovariate(1) for _ in range(size)]
        for size in (1, 2, 3, 400, 401, 30_000)
    }
    groups[0] = [1.0] * 5000 + [2.0] * 5000
    df = spark.createDataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], "key int, value double"
    )
    medians = {
        row.key: (row.value_count, row.median)
        for row in quantiles.exact_medians(df, ["key"]).collect()
    }
    assert medians == {
        key: (len(xs), statistics.median(xs)) for key, xs in groups.items()
    }


def test_split_large_groups_isolates_skewed_key_and_preserves_rows(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 300 END AS key"
    )
    non_skewed_df, skewed_df = skew.split_large_groups(df, ["key"], max_rows=2000)
    assert skewed_df.groupBy("key").count().collect() == [(-1, 10_000)]
    assert_tables_equal(non_skewed_df.union(skewed_df), df)
    assert skew.split_large_groups(df, ["key"], max_rows=25_000).large is None


@pytest.mark.parametrize("limit", [1, 150])
def test_anomaly_scores_are_exact_for_skewed_products(spark, awkward, limit):
    scores_df = anomalies.anomaly_scores(
        read_runs(spark, awkward), max_product_rows=limit
    )
    assert_tables_equal(
        scores_df, run_sql(data_quality.RUN_ANOMALY_SCORES_SQL, awkward)
    )


@pytest.mark.parametrize("limit", [1, 40])
def test_control_limits_are_exact_for_skewed_machines(spark, awkward, limit):
    control_limits_df = anomalies.control_limits(
        read_runs(spark, awkward), max_machine_values=limit
    )
    assert_tables_equal(
        control_limits_df, run_sql(data_quality.DOWNTIME_CONTROL_LIMITS_SQL, awkward)
    )


def test_control_limits_iterate_until_all_masked_outliers_are_removed(spark):
    hours = [1.0] * 30 + [10.0**power for power in range(1, 61)]
    row = anomalies.control_limits(
        factory.runs(spark, [factory.run(downtime_hrs=value) for value in hours])
    ).first()
    assert tuple(row) == (1, 30, 60, 60, 1.0, 1.0)
