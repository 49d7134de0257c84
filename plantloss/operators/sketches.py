"""Approximate aggregations with documented error bounds, using sketches whose size is independent of the run count."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count, total
from plantloss.functions.calendar import month_label, month_start
from plantloss.schemas import MACHINE_PRODUCT_KEY, PROBLEM_KEY
from plantloss.sources.scratch import materialize


def loss_quantiles(
    priced_runs: DataFrame,
    percentiles: Sequence[int] = (50, 90, 98),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate leakage and downtime percentiles per machine and overall (the rows with a null ``machine_id``).

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    measures = ["total_leakage", "downtime_hrs"]
    summaries = [F.expr(f"""
            struct(
                count({measure}) AS value_count,
                percentile_approx({measure}, array({fractions}), {math.ceil(1 / rank_error)}) AS estimates
            ) AS {measure}""") for measure in measures]
    return (
        priced_runs.filter("machine_id IS NOT NULL")
        .groupBy("machine_id")
        .agg(*summaries)
        .unionByName(priced_runs.agg(*summaries), allowMissingColumns=True)
        .unpivot("machine_id", measures, "measure", "summary")
        .selectExpr(
            "machine_id",
            "measure",
            "summary.value_count",
            "posexplode(summary.estimates) AS (slot, estimate)",
        )
        .select(
            "machine_id",
            "measure",
            F.get(F.lit(list(percentiles)), "slot").alias("pct"),
            "value_count",
            "estimate",
        )
    )


def distinct_problems(runs: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct machine-product pairs and problems per month and overall (period ``all``).

    The HyperLogLog sketches have 2 ** ``precision`` registers; the default gives a relative error of about 0.8%.
    The overall estimate merges the monthly sketches instead of rescanning the runs.
    """
    distinct_keys = {"pairs": MACHINE_PRODUCT_KEY, "problems": PROBLEM_KEY}
    sketches, estimates = [], []
    for name, columns in distinct_keys.items():
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        key_hash = f"IF({all_not_null}, xxhash64({', '.join(columns)}), NULL)"
        sketches.append(F.expr(f"hll_sketch_agg({key_hash}, {precision}) AS {name}"))
        estimates.append(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        )
    return (
        runs.groupBy(month_start())
        .agg(row_count("run_count"), *sketches)
        # Add a zero-count row so that empty input still produces the overall row.
        .unionByName(
            runs.limit(0).agg(row_count("run_count")), allowMissingColumns=True
        )
        .withColumn("period", F.explode(F.array(month_label("month"), F.lit("all"))))
        .filter("period IS NOT NULL")
        .groupBy("period")
        .agg(total("run_count"), *estimates)
    )


def heavy_hitter_pairs(priced_runs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the machine-product pairs that each account for at least ``min_share`` of total positive leakage.

    Each task reduces its partition to a weighted Misra-Gries summary, so shuffle size does not grow with the
    number of pairs. Leakage is underestimated by at most ``min_share / 4`` of the total. There are no false
    negatives, and no pair below ``0.75 * min_share`` is reported.
    """
    num_counters = math.ceil(4 / min_share)
    positive_leakage = (
        priced_runs.select(*MACHINE_PRODUCT_KEY, "total_leakage")
        .dropna()
        .filter("total_leakage > 0")
    )
    return (
        positive_leakage.mapInArrow(
            _misra_gries_summarizer(num_counters), positive_leakage.schema
        )
        .groupBy(*MACHINE_PRODUCT_KEY)
        .agg(total("estimated_leakage", "total_leakage"))
        # The limit is safe: the grand total is the largest row, and fewer than num_counters rows can reach the threshold.
        .orderBy(F.desc("estimated_leakage"))
        .limit(num_counters)
        .withColumn(
            "all_leakage",
            F.expr("max(IF(machine_id IS NULL, estimated_leakage, NULL)) OVER ()"),
        )
        .filter(
            f"machine_id IS NOT NULL AND estimated_leakage >= {0.75 * min_share}D * all_leakage"
        )
    )


def scatter_sample(
    priced_runs: DataFrame, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` runs per shift uniformly for plotting; each point represents ``weight`` runs.

    The runs with the lowest id hashes are selected, so the sample is independent of row order. Rows are pre-filtered
    by a hash threshold to keep the sort small; the probability that too few remain is below 1e-40.
    """
    eligible = priced_runs.select(
        "production_id", "shift", "downtime_hrs", "total_leakage"
    ).dropna()
    shift_sizes = materialize(
        eligible.groupBy("shift").agg(row_count("size")), "shift_sizes"
    )
    sample_window = Window.partitionBy("shift").orderBy("draw", "production_id")
    return (
        join_lookup(eligible, shift_sizes, ["shift"])
        .withColumn(
            "draw", F.expr(f"xxhash64({seed}L, production_id) / pow(2, 64) + 0.5")
        )
        .filter(f"draw * size <= {2 * sample_size + 100}")
        .withColumn("drawn_as", F.row_number().over(sample_window))
        .filter(F.col("drawn_as") <= sample_size)
        .selectExpr(*eligible.columns, f"size / least(size, {sample_size}) AS weight")
    )


def _misra_gries_summarizer(
    num_counters: int,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that emits a weighted Misra-Gries summary of each partition.

    The summary has at most ``num_counters`` pairs, plus a row with null keys holding the exact partition total.
    """

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "machine_id": pa.int64(),
                "product_id": pa.int64(),
                "total_leakage": pa.float64(),
            }
        )
        summary = schema.empty_table()
        partition_total = 0.0
        for batch in batches:
            partition_total += batch["total_leakage"].to_numpy().sum()
            combined = pa.concat_tables([summary, pa.table(batch).cast(schema)])
            sums = combined.group_by(MACHINE_PRODUCT_KEY, use_threads=False).aggregate(
                [("total_leakage", "sum")]
            )
            weights = sums["total_leakage_sum"].to_numpy()
            if len(weights) > num_counters:
                weights = (
                    weights
                    - np.partition(weights, -num_counters - 1)[-num_counters - 1]
                )
            summary = (
                sums.select(MACHINE_PRODUCT_KEY)
                .append_column("total_leakage", [weights])
                .filter(weights > 0)
            )
        yield from summary.to_batches()
        yield pa.RecordBatch.from_pylist([{"total_leakage": partition_total}], schema)

    return summarise_partition
