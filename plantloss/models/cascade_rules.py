"""Estimate the coefficients of assumed cascade rules and discover new rules from run data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import DEFAULT_RULES, CascadeRule
from plantloss.functions.aggregates import mean, row_count, total
from plantloss.operators.moments import pairwise_moments
from plantloss.operators.onsets import precedence_counts
from plantloss.schemas import MACHINE_PRODUCT_KEY

# Loss measures in their assumed order of occurrence during a run. The remaining measures are excluded because they
# describe run size or restate these losses as costs and rates, which would only produce trivial self-links.
PROCESS_ORDER = (
    "downtime_hrs",
    "maintenance_cost",
    "overtime_hours",
    "rejected_units",
    "rework_units",
    "material_waste",
    "production_time_hrs",
    "energy_consumption_kwh",
    "fuel_consumption",
)

# Control for run size: larger runs have more of every loss, which would otherwise look like a causal link.
_RUN_SIZE_COLUMNS = ("planned_quantity", "standard_material_usage")

# Runs are only compared within groups of these keys, since each is a confounder that can raise several losses.
_CONTROL_KEYS = [*MACHINE_PRODUCT_KEY, "supplier_id", "shift"]

_FINDINGS_SCHEMA = (
    "cause string, effect string, coefficient double, std_error double, partial_r double,"
    " is_replicated boolean, assumed double, run_count bigint, cause_first_share double, direction string"
)


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for supporting a link, establishing its direction and contradicting an assumed coefficient."""

    sigmas: float = 2.0
    min_partial_r: float = 0.01
    min_first_share: float = 0.75
    coefficient_factor: float = 2.0


class _ScatterMatrix(NamedTuple):
    """Within-group sums of squares and cross-products, with their degrees of freedom and run count."""

    products: np.ndarray
    freedom: int
    runs: int


class _Slope(NamedTuple):
    coefficient: float | None = None
    std_error: float | None = None
    partial_r: float | None = None

    def is_clearly_positive(self, sigmas: float) -> bool:
        return (
            self.coefficient is not None and self.coefficient > sigmas * self.std_error
        )


def fit_coefficients(
    runs_df: DataFrame, rules: Sequence[CascadeRule] = DEFAULT_RULES
) -> DataFrame:
    """Regress each rule's effect on its cause and return the least-squares fit with the assumed coefficient."""
    assumed_sql = ", ".join(f"{rule.coefficient}D" for rule in rules)
    return (
        pairwise_moments(runs_df, [(rule.cause, rule.effect) for rule in rules])
        .withColumn(
            "coefficient", F.expr("IF(n < 3, NULL, try_divide(covariance, variance_x))")
        )
        .selectExpr(
            "x AS cause",
            "y AS effect",
            f"array({assumed_sql})[position] AS assumed",
            "n AS run_count",
            "coefficient",
            "mean_y - coefficient * mean_x AS intercept",
            "try_divide(coefficient * covariance, variance_y) AS r_squared",
        )
    )


def discover_rules(
    runs_df: DataFrame,
    events_df: DataFrame | None = None,
    assumed_rules: Sequence[CascadeRule] = DEFAULT_RULES,
    order: Sequence[str] = PROCESS_ORDER,
    thresholds: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Test every link from an earlier to a later measure, and every assumed rule, as a candidate cascade rule.

    Each measure is regressed on run size and all earlier measures, using the runs where all of these are non-null
    and comparing only within groups of machine, product, supplier and shift. This excludes links explained by those
    confounders or by a mediator. To be supported, a link must be significantly positive in both of two disjoint
    folds of the machine-product pairs.

    Regression alone cannot establish direction. If given, ``events_df`` is used to infer it and to rearrange
    ``order``: ``direction`` is ``observed`` or ``reversed`` if one loss significantly tends to start first, and
    ``assumed`` otherwise. The ``verdict`` is one of:

    * ``reversed``: an assumed rule whose effect starts before its cause.
    * ``unsupported``: the regression does not support the link.
    * ``associated``: the link is supported, but its direction is not observed.
    * ``proposed``: a supported link with an observed direction and no matching assumed rule.
    * ``contradicted`` or ``confirmed``: such a link with a matching assumed rule, whose coefficient is
      respectively outside or within tolerance.
    """
    precedence = {} if events_df is None else precedence_counts(events_df, order)
    order = _reorder_by_precedence(order, precedence)
    measures = [*_RUN_SIZE_COLUMNS, *order]
    scatters = _compute_scatter_matrices(runs_df, measures)
    assumed_coefficients = {
        (rule.cause, rule.effect): float(rule.coefficient) for rule in assumed_rules
    }
    fits = dict.fromkeys(assumed_coefficients, (_Slope(), False, 0))
    for effect_index, effect in enumerate(order, len(_RUN_SIZE_COLUMNS)):
        eligible = {
            key: scatter for key, scatter in scatters.items() if key[1] > effect_index
        }
        pooled = _sum_scatter_matrices(eligible.values(), len(measures))
        folds = [
            _sum_scatter_matrices(
                (scatter for key, scatter in eligible.items() if key[0] == fold),
                len(measures),
            )
            for fold in (0, 1)
        ]
        for cause, pooled_slope, *fold_slopes in zip(
            measures,
            *(_partial_slopes(scatter, effect_index) for scatter in (pooled, *folds)),
        ):
            if cause in order:
                is_replicated = all(
                    slope.is_clearly_positive(thresholds.sigmas)
                    for slope in fold_slopes
                )
                fits[cause, effect] = pooled_slope, is_replicated, pooled.runs
    findings = [
        (
            *link,
            *slope,
            is_replicated,
            assumed_coefficients.get(link),
            run_count,
            *_infer_direction(link, precedence, thresholds),
        )
        for link, (slope, is_replicated, run_count) in fits.items()
    ]
    margin = f"{thresholds.sigmas}D * std_error"
    factor = f"{thresholds.coefficient_factor}D"
    verdict = F.expr(f"""
        CASE
            WHEN direction = 'reversed' AND assumed IS NOT NULL THEN 'reversed'
            WHEN NOT is_replicated OR (partial_r >= {thresholds.min_partial_r}D) IS NOT TRUE THEN 'unsupported'
            WHEN direction != 'observed' THEN 'associated'
            WHEN assumed IS NULL THEN 'proposed'
            WHEN coefficient - {margin} > assumed * {factor} THEN 'contradicted'
            WHEN coefficient + {margin} < assumed / {factor} THEN 'contradicted'
            ELSE 'confirmed'
        END""")
    return runs_df.sparkSession.createDataFrame(findings, _FINDINGS_SCHEMA).withColumn(
        "verdict", verdict
    )


def supported_rules(findings_df: DataFrame) -> tuple[CascadeRule, ...]:
    """Convert supported ``discover_rules`` links with an observed direction to fitted ``CascadeModel`` rules."""
    supported_df = findings_df.filter(
        "verdict IN ('proposed', 'confirmed', 'contradicted')"
    )
    return tuple(
        CascadeRule(*row)
        for row in sorted(
            supported_df.select("cause", "effect", "coefficient").collect()
        )
    )


def _reorder_by_precedence(
    order: Sequence[str], precedence: Mapping[tuple[str, str], int]
) -> list[str]:
    """Sort the logged measures by how often they start after the others, leaving unlogged measures in place."""
    lag_shares = {}
    for (first, second), run_count in precedence.items():
        if pair_count := run_count + precedence[second, first]:
            lag_shares.setdefault(second, []).append(run_count / pair_count)
    sorted_logged = iter(
        sorted(
            (name for name in order if name in lag_shares),
            key=lambda name: np.mean(lag_shares[name]),
        )
    )
    return [next(sorted_logged) if name in lag_shares else name for name in order]


def _infer_direction(
    link: tuple[str, str],
    precedence: Mapping[tuple[str, str], int],
    thresholds: EvidenceThresholds,
) -> tuple[float | None, str]:
    """Return the share of runs with both losses where the cause started first, and the direction from a sign test."""
    lead_count = precedence.get(link, 0)
    lag_count = precedence.get(link[::-1], 0)
    if lead_count + lag_count == 0:
        return None, "assumed"
    share = lead_count / (lead_count + lag_count)
    is_significant = (
        abs(lead_count - lag_count)
        > thresholds.sigmas * (lead_count + lag_count) ** 0.5
    )
    if not is_significant or max(share, 1 - share) < thresholds.min_first_share:
        return share, "assumed"
    return share, "observed" if lead_count > lag_count else "reversed"


def _compute_scatter_matrices(
    runs_df: DataFrame, measures: Sequence[str]
) -> dict[tuple[int, int], _ScatterMatrix]:
    """Compute a within-group scatter matrix per fold and number of leading non-null measures.

    Within-group scatter is total scatter minus between-group scatter, so only each group's means are
    shuffled rather than its full matrix. A null control key is treated like any other value.
    """
    cells = {
        f"cell_{i}_{j}": (i, j)
        for i, j in combinations_with_replacement(range(len(measures)), 2)
    }
    null_cases = " ".join(
        f"WHEN {name} IS NULL THEN {position}" for position, name in enumerate(measures)
    )
    filled_df = runs_df.selectExpr(
        *_CONTROL_KEYS,
        f"CASE {null_cases} ELSE {len(measures)} END AS known",
        *[f"coalesce(double({name}), 0D) AS {name}" for name in measures],
    )
    group_means_df = filled_df.groupBy(*_CONTROL_KEYS, "known").agg(
        *map(mean, measures), F.expr("-count(*) AS weight")
    )
    cross_products = [
        total(name, f"weight * {measures[i]} * {measures[j]}")
        for name, (i, j) in cells.items()
    ]
    sums_df = (
        filled_df.withColumn("weight", F.lit(1))
        .unionByName(group_means_df)
        .groupBy(F.expr("pmod(xxhash64(machine_id, product_id), 2) AS half"), "known")
        .agg(
            total("freedom", "IF(weight > 0, 1, -1)"),
            row_count("runs", "weight > 0"),
            *cross_products,
        )
    )
    scatters = {}
    for row in sums_df.collect():
        matrix = np.zeros((len(measures), len(measures)))
        for name, (i, j) in cells.items():
            matrix[i, j] = matrix[j, i] = row[name]
        scatters[row.half, row.known] = _ScatterMatrix(matrix, row.freedom, row.runs)
    return scatters


def _sum_scatter_matrices(
    scatters: Iterable[_ScatterMatrix], size: int
) -> _ScatterMatrix:
    return _ScatterMatrix(
        *map(sum, zip(_ScatterMatrix(np.zeros((size, size)), 0, 0), *scatters))
    )


def _partial_slopes(scatter: _ScatterMatrix, effect_index: int) -> Iterator[_Slope]:
    """Yield the slope of a measure on each earlier measure, controlling for the other earlier measures."""
    scale = np.sqrt(np.maximum(np.diag(scatter.products), np.finfo(float).eps))
    correlations = scatter.products / np.outer(scale, scale)
    dof = scatter.freedom - effect_index
    for cause_index in range(effect_index):
        link = [cause_index, effect_index]
        controls = [index for index in range(effect_index) if index != cause_index]
        cross_corr = correlations[np.ix_(link, controls)]
        explained = (
            cross_corr
            @ np.linalg.pinv(correlations[np.ix_(controls, controls)], rcond=1e-10)
            @ cross_corr.T
        )
        (sxx, sxy), (_, syy) = (correlations[np.ix_(link, link)] - explained).tolist()
        if dof < 1 or min(sxx, syy) < 1e-9:
            yield _Slope()
            continue
        scale_ratio = float(scale[effect_index] / scale[cause_index])
        std_error = (max(syy - sxy * sxy / sxx, 0) / dof / sxx) ** 0.5
        yield _Slope(
            scale_ratio * sxy / sxx, scale_ratio * std_error, sxy / (sxx * syy) ** 0.5
        )
