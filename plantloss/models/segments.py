"""Cluster machines by their loss category shares, so that one corrective action can target a whole segment."""

from __future__ import annotations

import json
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.functions.aggregates import row_count
from plantloss.functions.leakage import LEAKAGE_CATEGORIES
from plantloss.sources.scratch import checkpoint

SHARE_COLUMNS = [f"{label.lower()}_share" for label in LEAKAGE_CATEGORIES]

# A trial has converged when at least this fraction of machines is nearest to the mean of their own cluster.
_CONVERGENCE_RATIO = 0.99
_NUM_FINALISTS = 4

_Centroids = list[list[float]]


class _KMeansTrial(NamedTuple):
    """The clustering defined by ``centres``, with its cluster ``means`` and within-cluster sum of squares."""

    cost: float
    centres: _Centroids
    means: _Centroids


def loss_segments(
    priced_df: DataFrame,
    num_segments: int = 4,
    num_restarts: int = 32,
    max_passes: int = 200,
) -> DataFrame:
    """Return the six category shares and zero-based k-means ``segment`` of each machine with leakage.

    A single random initialization often ends in a poor local optimum, so many trials run on the full dataset and
    share each pass over it. After every pass the worse half is pruned (successive halving), down to a few that run
    to convergence. Raises ``RuntimeError`` if none converges. Each pass collects one row per trial and segment.
    """
    shares_df = checkpoint(category_shares(priced_df))
    trials = [
        _KMeansTrial(0.0, [], centroids)
        for centroids in _init_centroids(shares_df, num_segments, num_restarts)
    ]
    if not trials:
        return shares_df.withColumn("segment", F.lit(0))
    converged: list[_KMeansTrial] = []
    for _ in range(max_passes):
        newly_converged, active = _run_lloyd_iteration(shares_df, trials)
        converged += newly_converged
        trials = sorted(active)[: max(_NUM_FINALISTS, len(active) // 2)]
        if not trials or converged and min(converged) <= trials[0]:
            break
    if not converged:
        raise RuntimeError(
            f"no split into {num_segments} segments settled in {max_passes} passes"
        )
    return _assign_clusters(shares_df, [min(converged).centres]).select(
        *shares_df.columns, "nearest.segment"
    )


def category_shares(priced_df: DataFrame) -> DataFrame:
    """Compute each category's share of a machine's leakage. A category with a net gain counts as 0."""
    category_totals = [
        F.expr(f"greatest(sum({column}), 0D) AS {share}")
        for share, column in zip(SHARE_COLUMNS, LEAKAGE_CATEGORIES.values())
    ]
    return (
        priced_df.filter("machine_id IS NOT NULL")
        .groupBy("machine_id")
        .agg(*category_totals)
        .withColumn("overall", F.expr(" + ".join(SHARE_COLUMNS)))
        .filter("overall > 0")
        .selectExpr(
            "machine_id", *[f"{share} / overall AS {share}" for share in SHARE_COLUMNS]
        )
    )


def _init_centroids(
    shares_df: DataFrame, num_segments: int, num_restarts: int
) -> list[_Centroids]:
    """Initialize centroids for all trials at once using k-means++.

    Machines are sampled in proportion to their squared distance, using exponential keys for weighted sampling.
    A trial gets fewer than ``num_segments`` centroids only if there are fewer distinct share vectors.
    """
    trial_centroids: list[_Centroids] = [[] for _ in range(num_restarts)]
    for step in range(num_segments):
        uniform = f"(shiftrightunsigned(xxhash64(machine_id, trial, {step}), 12) + 0.5D) / pow(2, 52)"
        weighted_sample = F.expr(
            f"max_by(array({', '.join(SHARE_COLUMNS)}), nearest.gap / -ln({uniform}))"
        )
        samples = (
            _assign_clusters(shares_df, trial_centroids)
            .filter("nearest.gap > 0")
            .groupBy("trial")
            .agg(weighted_sample)
            .collect()
        )
        if len(samples) < num_restarts:
            break
        for trial, centroid in samples:
            trial_centroids[trial].append(centroid)
    return [centroids for centroids in trial_centroids if centroids]


def _run_lloyd_iteration(
    shares_df: DataFrame, trials: list[_KMeansTrial]
) -> tuple[list[_KMeansTrial], list[_KMeansTrial]]:
    """Return the converged trials, and the rest advanced by one iteration. Drop the latter if a cluster is empty."""
    cluster_aggs = [
        row_count("size"),
        row_count("stayed", "nearest.segment = was"),
        F.expr(
            f"count(*) * ({' + '.join(f'var_pop({share})' for share in SHARE_COLUMNS)}) AS cost"
        ),
        F.array(*map(F.avg, SHARE_COLUMNS)).alias("mean"),
    ]
    previous_segment = F.expr(
        _nearest_centroid_sql([trial.centres for trial in trials])
    )["segment"]
    assigned_df = _assign_clusters(
        shares_df, [trial.means for trial in trials]
    ).withColumn("was", previous_segment)
    clusters_by_trial = defaultdict(list)
    for cluster in sorted(
        assigned_df.groupBy("trial", "nearest.segment").agg(*cluster_aggs).collect()
    ):
        clusters_by_trial[cluster.trial].append(cluster)

    converged, active = [], []
    for trial, clusters in zip(trials, clusters_by_trial.values()):
        if sum(cluster.stayed for cluster in clusters) >= _CONVERGENCE_RATIO * sum(
            cluster.size for cluster in clusters
        ):
            converged.append(trial)
        elif len(clusters) == len(trial.means):
            cost = round(sum(cluster.cost for cluster in clusters), 9)
            active.append(
                _KMeansTrial(cost, trial.means, [cluster.mean for cluster in clusters])
            )
    return converged, active


def _assign_clusters(
    shares_df: DataFrame, trial_centroids: list[_Centroids]
) -> DataFrame:
    """Return one row per machine and ``trial``, with the ``nearest`` centroid's ``segment`` and squared distance ``gap``."""
    exploded_df = shares_df.withColumn(
        "trial", F.expr(f"explode(sequence(0, {len(trial_centroids) - 1}))")
    )
    return exploded_df.withColumn(
        "nearest", F.expr(_nearest_centroid_sql(trial_centroids))
    )


def _nearest_centroid_sql(trial_centroids: list[_Centroids]) -> str:
    """Build the SQL expression for the nearest centroid in each row's trial.

    Centroids are array literals, which Spark does not inline during codegen, so all passes reuse the generated code.
    """
    candidates = []
    for segment, centroids in enumerate(zip(*trial_centroids)):
        coordinates = [
            f"from_json('{json.dumps(values)}', 'array<double>')[trial]"
            for values in zip(*centroids)
        ]
        squared_distance = " + ".join(
            f"pow({share} - {value}, 2)"
            for share, value in zip(SHARE_COLUMNS, coordinates)
        )
        candidates.append(f"struct({squared_distance} AS gap, {segment} AS segment)")
    return (
        f"array_min(array({', '.join(candidates)}))"
        if candidates
        else "struct(1D AS gap, -1 AS segment)"
    )
