"""Leakage trends per machine-product pair."""

from __future__ import annotations

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantloss.config import Scoring
from plantloss.distributed.skew import (
    MAX_GROUP_ROWS,
    join_lookup,
    null_key_salt,
    split_large_groups,
)
from plantloss.functions.aggregates import row_count, total
from plantloss.functions.priority import trend_score
from plantloss.operators import trend_sums
from plantloss.schemas import BIGINT, DOUBLE, MACHINE_PRODUCT_KEY, build_schema
from plantloss.sources.scratch import materialize, materialize_with_cleanup

# Serialize trend_sums by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(trend_sums)

HISTORY_INPUTS = ["production_id", *MACHINE_PRODUCT_KEY, "run_date", "total_leakage"]
_HISTORY_SCHEMA = build_schema(pair_runs=BIGINT, window_runs=BIGINT, trend_slope=DOUBLE)
_SORT_KEYS = [*MACHINE_PRODUCT_KEY, "production_id"]
_PAIR_DAY_KEYS = [*MACHINE_PRODUCT_KEY, "run_date"]


def with_pair_history(
    priced: DataFrame, window_days: int, max_pair_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Add the run counts and leakage trend of each run's machine-product pair.

    * ``pair_runs`` counts all runs of the pair; it is 0 if the machine or product is null.
    * ``window_runs`` counts those dated at most ``window_days`` before this run, or any time after.
    * ``trend_slope`` is the least-squares slope of their leakage on their position in ``production_id``
      order. It is null for fewer than three runs, or if any of them has null leakage.

    Non-skewed pairs need one shuffle and no join. A pair with more than ``max_pair_rows`` runs is first
    range-partitioned by id and pre-aggregated, and its daily results are joined back to its runs.
    All columns of ``priced`` are shuffled and serialized to Python; for wide rows use ``look_up_pair_history``.
    """
    regular, skewed = split_large_groups(priced, MACHINE_PRODUCT_KEY, max_pair_rows)
    history = _fit_trends(regular, window_days, max_pair_rows)
    if skewed is not None:
        daily_trends = _fit_daily_trends(
            _compact_large_pairs(skewed.select(*HISTORY_INPUTS), max_pair_rows),
            window_days,
            max_pair_rows,
        )
        history = history.unionByName(
            join_lookup(
                skewed, materialize(daily_trends, "large_pair_days"), _PAIR_DAY_KEYS
            )
        )
    return history.fillna(0, ["pair_runs", "window_runs"])


def look_up_pair_history(
    priced: DataFrame, window_days: int, max_pair_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Add the same columns as ``with_pair_history`` by joining to the materialized ``pair_day_history``.

    The runs are read twice, but only five columns leave the JVM. The rest is a regular join, so Spark can
    apply column pruning and predicate pushdown, and split skewed pair-day keys.
    """
    daily_trends = materialize_with_cleanup(
        priced.sparkSession,
        "pair_days",
        lambda: pair_day_history(priced, window_days, max_pair_rows),
    )
    return join_lookup(priced, daily_trends, _PAIR_DAY_KEYS, "left").fillna(
        0, ["pair_runs", "window_runs"]
    )


def pair_day_history(
    priced: DataFrame, window_days: int, max_pair_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the ``with_pair_history`` columns per pair and ``run_date``. A pair's undated runs share one row."""
    regular, skewed = split_large_groups(
        priced.select(*HISTORY_INPUTS).dropna(subset=MACHINE_PRODUCT_KEY),
        MACHINE_PRODUCT_KEY,
        max_pair_rows,
    )
    daily_trends = _fit_daily_trends(regular, window_days, max_pair_rows)
    if skewed is not None:
        daily_trends = daily_trends.unionByName(
            _fit_daily_trends(
                _compact_large_pairs(skewed, max_pair_rows), window_days, max_pair_rows
            )
        )
    return daily_trends


def pair_trend_scores(
    priced: DataFrame, scoring: Scoring = Scoring(), max_pair_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the trend component of the priority score per pair and production day."""
    daily_trends = pair_day_history(
        priced.dropna(subset="run_date"), scoring.trend_days, max_pair_rows
    )
    return daily_trends.select(
        *_PAIR_DAY_KEYS, "window_runs", trend_score(scoring).alias("trend_score")
    )


def trailing_trend(priced: DataFrame, window_days: int = 90) -> DataFrame:
    """Return mean leakage and its slope per calendar day over a trailing window, per pair and production day.

    Unlike the priority trend, this never looks ahead. Runs are pre-aggregated by day, so a pair's
    window holds at most one row per calendar day regardless of its run count.
    """
    daily_totals = (
        priced.dropna(subset=[*_PAIR_DAY_KEYS, "total_leakage"])
        .groupBy(*_PAIR_DAY_KEYS)
        .agg(row_count("runs"), total("y", "total_leakage"))
        .withColumn("day", F.unix_date("run_date"))
    )
    pair_window = Window.partitionBy(*MACHINE_PRODUCT_KEY).orderBy("day")
    trailing_window = pair_window.rangeBetween(-window_days, Window.currentRow)
    terms = {
        "n": "runs",
        "sum_y": "y",
        "sum_x": "runs * x",
        "sum_xx": "runs * x * x",
        "sum_xy": "x * y",
    }
    return (
        daily_totals.withColumn("x", F.col("day") - F.first("day").over(pair_window))
        .withColumns(
            {
                name: F.expr(f"sum({term})").over(trailing_window)
                for name, term in terms.items()
            }
        )
        # Shift the origin of x to the window's end in integer arithmetic to avoid precision loss in its variance.
        .withColumns(
            {
                "sum_x": F.expr("sum_x - x * n"),
                "sum_xx": F.expr("sum_xx - x * sum_x - x * (sum_x - x * n)"),
                "sum_xy": F.expr("sum_xy - x * sum_y"),
            }
        )
        .selectExpr(
            *_PAIR_DAY_KEYS,
            "n AS window_runs",
            "sum_y / n AS avg_leakage",
            "IF(n < 3, NULL, try_divide(sum_xy - sum_x / n * sum_y, sum_xx - sum_x / n * sum_x)) AS slope_per_day",
        )
    )


def _fit_trends(
    df: DataFrame, window_days: int, chunk_rows: int, once_per_day: bool = False
) -> DataFrame:
    return (
        df.repartition(*MACHINE_PRODUCT_KEY, null_key_salt(MACHINE_PRODUCT_KEY))
        .sortWithinPartitions(*_SORT_KEYS)
        .mapInArrow(
            partial(
                trend_sums.fit,
                window_days=window_days,
                chunk_rows=chunk_rows,
                once_per_day=once_per_day,
            ),
            StructType([*df.schema, *_HISTORY_SCHEMA]),
        )
    )


def _fit_daily_trends(df: DataFrame, window_days: int, chunk_rows: int) -> DataFrame:
    return _fit_trends(df, window_days, chunk_rows, once_per_day=True).select(
        *_PAIR_DAY_KEYS, *_HISTORY_SCHEMA.names
    )


def _compact_large_pairs(df: DataFrame, max_pair_rows: int) -> DataFrame:
    """Pre-aggregate pairs until each fits in a task or is reduced to a few rows per calendar day.

    Each pass reduces about ``max_pair_rows`` rows to one row per day, roughly 100x for two years of runs.
    """
    condense = partial(trend_sums.condense, chunk_rows=max_pair_rows)
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    previous_max_size = math.inf
    while True:
        total_rows, max_size = (
            df.groupBy(*MACHINE_PRODUCT_KEY)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if (
            not total_rows
            or max_size <= max_pair_rows
            or max_size > previous_max_size / 2
        ):
            return df
        partitioned = df.repartitionByRange(
            min(max_partitions, math.ceil(total_rows / max_pair_rows)), *_SORT_KEYS
        )
        condensed = partitioned.sortWithinPartitions(*_SORT_KEYS).mapInArrow(
            condense, trend_sums.CONDENSED_SCHEMA
        )
        df = materialize(condensed, "condensed_pairs")
        previous_max_size = max_size
