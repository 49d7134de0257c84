"""Predict a run's rejection rate from features available before it starts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.concurrency import run_concurrently
from plantloss.distributed.skew import join_lookup
from plantloss.models.holdout import is_held_out
from plantloss.sources.scratch import checkpoint, materialize

# Factors within a stage are nearly independent, so they can be estimated in the same pass. Products and
# operators are correlated with machines, so they are fitted on the residuals of the first stage.
_FACTOR_STAGES = (("machine_id", "supplier_id", "shift"), ("product_id", "operator_id"))


class RejectionModel(NamedTuple):
    """The mean rejection rate and, per factor column, a lookup table of each value's ``effect``."""

    baseline: float | None
    effects: dict[str, DataFrame]


def fit(train_df: DataFrame, shrinkage: float = 10.0) -> RejectionModel:
    """Fit the additive effect of each machine, supplier, shift, product and operator on the rejection rate.

    Each effect is the mean residual of its runs, shrunk by adding ``shrinkage`` pseudo-observations with
    zero residual. Two such passes predict nearly as well as a joint fit, at a fraction of the cost.
    """
    labeled_df = train_df.filter("rejection_rate IS NOT NULL")
    model = RejectionModel(labeled_df.agg(F.avg("rejection_rate")).first()[0], {})
    for factors in _FACTOR_STAGES:
        model.effects.update(
            _fit_residual_effects(
                _with_prediction(model, labeled_df), factors, shrinkage
            )
        )
    return model


def predict(model: RejectionModel, runs_df: DataFrame) -> DataFrame:
    """Add the global ``baseline_rate`` and each run's ``predicted_rate``. Null or unseen ids have zero effect."""
    clipped_rate = (
        "CASE WHEN estimate < 0 THEN 0D WHEN estimate > 1 THEN 1D ELSE estimate END"
    )
    return _with_prediction(model, runs_df).selectExpr(
        *runs_df.columns, "baseline_rate", f"{clipped_rate} AS predicted_rate"
    )


def backtest(runs_df: DataFrame, test_days: int = 90) -> DataFrame:
    """Predict the runs of the last ``test_days`` days with a model trained on the earlier runs."""
    labeled_df = runs_df.dropna(subset=["run_date", "rejection_rate"])
    is_test = is_held_out(runs_df, test_days)
    predictions_df = predict(
        fit(labeled_df.filter(~is_test)), labeled_df.filter(is_test)
    )
    return predictions_df.select(
        "production_id", "rejection_rate", "baseline_rate", "predicted_rate"
    )


def _with_prediction(model: RejectionModel, runs_df: DataFrame) -> DataFrame:
    baseline = F.lit(model.baseline).cast("double")
    runs_df = runs_df.withColumns({"baseline_rate": baseline, "estimate": baseline})
    for factor, effects_df in model.effects.items():
        runs_df = join_lookup(runs_df, effects_df, [factor], "left")
        runs_df = runs_df.withColumn(
            "estimate", F.expr("estimate + coalesce(effect, 0)")
        ).drop("effect")
    return runs_df


def _fit_residual_effects(
    predictions_df: DataFrame, factors: Sequence[str], shrinkage: float
) -> dict[str, DataFrame]:
    effect = F.expr(
        f"sum(rejection_rate - estimate) / (count(*) + {shrinkage}D) AS effect"
    )
    effects_df = checkpoint(
        predictions_df.groupingSets([[factor] for factor in factors], *factors).agg(
            effect
        )
    )

    # Materialize each factor separately so small tables can be broadcast even when others are too large.
    def materialize_factor(factor: str) -> DataFrame:
        return materialize(
            effects_df.select(factor, "effect").dropna(), f"{factor}_effects"
        )

    return dict(
        zip(
            factors,
            run_concurrently(predictions_df.sparkSession, materialize_factor, factors),
        )
    )
