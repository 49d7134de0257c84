"""Additive effects of crossed factors, such as machine, product and supplier, each adjusted for the others."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count, total
from plantloss.sources.scratch import checkpoint, materialize, materialize_with_cleanup

# Each member is a row of three numbers, so this limit keeps the broadcast to a few dozen megabytes.
MAX_BROADCAST_MEMBERS = 1_000_000

_MAX_ITERATIONS = 1_000
_MEMBER_KEYS = ["factor", "member_id"]
_MEMBER_PAIR_KEYS_SQL = "factor, member_id, other_factor, other_id"
_SOLVER_STATE_COLUMNS = [
    "run_count",
    "target_sum",
    "effect",
    "residual",
    "direction",
    "response",
]


def fit_effects(
    df: DataFrame,
    target: str,
    factors: Mapping[str, str],
    shrinkage: float,
    tolerance: float,
    max_broadcast_members: int = MAX_BROADCAST_MEMBERS,
) -> DataFrame:
    """Fit a ridge regression on member ids, modeling ``target`` as its global mean plus one effect per factor.

    ``factors`` maps dimension names to bigint columns; a null id contributes no effect. Each effect converges
    to the sum of its rows' partial residuals divided by (row count + ``shrinkage``), to within ``tolerance``
    standard deviations of the target. The result has one row per ``dimension`` and ``member_id``,
    with its ``run_count``, its unadjusted ``mean`` and its ``effect``.

    The input is aggregated once into pairwise co-occurrence counts. The normal equations are then solved
    with the conjugate gradient variant of Chronopoulos and Gear (1989), which needs one join and one
    aggregation per iteration. The effects are never collected to the driver.
    """
    df = df.filter(f"{target} IS NOT NULL")
    global_mean, stddev = df.agg(F.avg(target), F.stddev_pop(target)).first()
    cooccurrences_df = materialize(
        _count_cooccurrences(df, target, list(factors.values())), "members_together"
    )
    links = cooccurrences_df.filter("factor != other_factor").selectExpr(
        f"stack(2, {_MEMBER_PAIR_KEYS_SQL}, other_factor, other_id, factor, member_id) AS ({_MEMBER_PAIR_KEYS_SQL})",
        "run_count AS shared",
    )
    state = cooccurrences_df.filter("factor = other_factor").selectExpr(
        *_MEMBER_KEYS,
        "run_count",
        "target_sum",
        "0D AS effect",
        f"target_sum - run_count * {global_mean or 0}D AS residual",
        "0D AS direction",
        "0D AS response",
    )
    if member_count := state.count():
        solve = partial(
            _solve_normal_equations,
            state,
            links,
            shrinkage,
            tolerance * stddev + 1e-7,
            member_count <= max_broadcast_members,
        )
        state = materialize_with_cleanup(df.sparkSession, "effects", solve)
    dimensions_sql = ", ".join(map(repr, factors))
    return state.selectExpr(
        f"array({dimensions_sql})[factor] AS dimension",
        "member_id",
        "run_count",
        "target_sum / run_count AS mean",
        "effect",
    )


def leakage_root_causes(
    priced_df: DataFrame, shrinkage: float = 25.0, tolerance: float = 0.0018
) -> DataFrame:
    """Estimate the leakage per run added by each machine, product and supplier, controlling for the other factors."""
    factors = {
        "machine": "machine_id",
        "product": "product_id",
        "supplier": "supplier_id",
    }
    complete_df = priced_df.dropna(subset=list(factors.values()))
    effects_df = fit_effects(
        complete_df, "total_leakage", factors, shrinkage, tolerance
    )
    return effects_df.withColumnRenamed("mean", "avg_leakage")


def _count_cooccurrences(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Aggregate row counts and target sums per pair of co-occurring members, including self-pairs."""
    members = [f"{index}, {column}" for index, column in enumerate(columns)]
    pairs = [", ".join(pair) for pair in combinations_with_replacement(members, 2)]
    return (
        df.groupBy(*columns)
        .agg(row_count("run_count"), total("target_sum", target))
        .selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS ({_MEMBER_PAIR_KEYS_SQL})",
            "run_count",
            "target_sum",
        )
        .dropna(subset=["member_id", "other_id"])
        .groupBy(*_MEMBER_KEYS, "other_factor", "other_id")
        .agg(total("run_count"), total("target_sum"))
    )


def _solve_normal_equations(
    state: DataFrame,
    links: DataFrame,
    shrinkage: float,
    max_miss: float,
    can_broadcast: bool,
) -> DataFrame:
    """Run conjugate gradient iterations until no preconditioned residual exceeds ``max_miss`` in absolute value.

    ``miss`` is the Jacobi-preconditioned residual. ``pull`` is the normal matrix times ``miss``, and
    ``response`` is the normal matrix times the search direction.
    """
    scaled_residual = f"residual / (run_count + {shrinkage}D)"
    alpha = gamma = None
    for _ in range(_MAX_ITERATIONS):
        residuals_df = state.selectExpr(*_MEMBER_KEYS, f"{scaled_residual} AS miss")
        joined_df = (
            links.join(F.broadcast(residuals_df), _MEMBER_KEYS)
            if can_broadcast
            else join_lookup(links, residuals_df, _MEMBER_KEYS)
        )
        off_diagonal_df = joined_df.selectExpr(
            "other_factor AS factor", "other_id AS member_id", "shared * miss AS pull"
        )
        observation = Observation()
        state = checkpoint(
            state.selectExpr("*", "residual AS pull")
            .unionByName(off_diagonal_df, allowMissingColumns=True)
            .groupBy(*_MEMBER_KEYS)
            .agg(*map(total, [*_SOLVER_STATE_COLUMNS, "pull"]))
            .observe(
                observation,
                F.expr(f"max(abs({scaled_residual})) AS worst"),
                F.expr(f"sum({scaled_residual} * residual) AS energy"),
                F.expr(f"sum({scaled_residual} * pull) AS curvature"),
            )
        )
        metrics = observation.get
        if metrics["worst"] <= max_miss:
            return state
        beta = metrics["energy"] / gamma if gamma else 0.0
        gamma = metrics["energy"]
        alpha = gamma / (
            metrics["curvature"] - (beta * gamma / alpha if alpha else 0.0)
        )
        direction = f"({scaled_residual} + {beta}D * direction)"
        response = f"(pull + {beta}D * response)"
        state = state.selectExpr(
            *_MEMBER_KEYS,
            "run_count",
            "target_sum",
            f"effect + {alpha}D * {direction} AS effect",
            f"residual - {alpha}D * {response} AS residual",
            f"{direction} AS direction",
            f"{response} AS response",
        )
    raise RuntimeError(f"the effects did not converge in {_MAX_ITERATIONS} iterations")
