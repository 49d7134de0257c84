"""Early-warning model that predicts the probability of a breakdown during a run."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.models.holdout import is_held_out
from plantloss.operators.maintenance import IS_BREAKDOWN, machine_days
from plantloss.sources.scratch import materialize

# Smoothing pseudo-counts: a rate based on few observations is shrunk towards the next broader rate, used as its prior.
_LIFETIME_PRIOR_RUNS = 20
_RECENT_PRIOR_RUNS = 10
_DAILY_RATE_PRIOR_DAYS = 15

# Initial fraction of a planned service cycle during which a machine counts as being serviced or recently serviced.
_EARLY_CYCLE_FRACTION = 0.15

_MACHINE_DAY_KEYS = ["machine_id", "run_date"]
_FEATURES = {
    "proneness": "ln(lifetime_rate / (1 - lifetime_rate))",
    "usual_day": "ln(daily_rate / (1 - daily_rate))",
    "last_week": "ln(rate_7 / lifetime_rate)",
    "last_month": "ln(rate_28 / lifetime_rate)",
    "decades_old": "coalesce(age_days / 3650, 0D)",
    "age_unknown": "double(age_days IS NULL)",
    "cycle_progress": "coalesce(cycle_share, 0.5D)",
    "freshly_serviced": f"coalesce(double(cycle_share < {_EARLY_CYCLE_FRACTION}D), {_EARLY_CYCLE_FRACTION}D)",
    "since_service": "least(datediff(run_date, previous_service) / 28, 1D)",
}


def backtest(
    runs: DataFrame,
    machines: DataFrame,
    test_days: int = 90,
    max_examples_per_day: int = 50,
) -> DataFrame:
    """Predict ``risk`` for each run in the last ``test_days`` days with a logistic regression trained on earlier runs.

    Features describe the machine as of the end of the previous day: its lifetime and recent breakdown
    rates, its age, and its position in the service cycle. All runs in a machine-day share the same
    features, so the model is trained on weighted machine-days instead of individual runs.

    Runs in the same machine-day are not independent and may be duplicates, so each machine-day's training weight
    is capped at ``max_examples_per_day``. The cap does not apply to the features, which count every run.
    """
    is_test = is_held_out(runs, test_days)
    labelled_df = runs.filter("machine_id IS NOT NULL").withColumn(
        "is_breakdown", F.expr(IS_BREAKDOWN)
    )
    machine_days_df = materialize(machine_days(runs), "machine_days")
    base_rate = (
        machine_days_df.filter(~is_test)
        .agg(F.expr("avg(breakdowns / runs)"))
        .first()[0]
    )
    test_df = labelled_df.filter(is_test)
    if base_rate in (None, 0, 1):
        scored_df = test_df.withColumn("risk", F.lit(base_rate).cast("double"))
    else:
        features_df = materialize(
            _build_features(machine_days_df, machines, base_rate), "breakdown_features"
        )
        risk = _fit_logistic_regression(
            features_df.filter(~is_test), max_examples_per_day
        ).alias("risk")
        scored_df = join_lookup(
            test_df,
            features_df.filter(is_test).select(*_MACHINE_DAY_KEYS, risk),
            _MACHINE_DAY_KEYS,
        )
    return scored_df.select("production_id", "machine_id", "is_breakdown", "risk")


def _build_features(
    machine_days_df: DataFrame, machines: DataFrame, base_rate: float
) -> DataFrame:
    machine_window = Window.partitionBy("machine_id").orderBy("day")

    def smoothed_rate(start_offset: int, prior: Column, prior_runs: int) -> Column:
        breakdowns, runs = (
            F.coalesce(
                F.sum(column).over(machine_window.rangeBetween(start_offset, -1)),
                F.lit(0),
            )
            for column in ("breakdowns", "runs")
        )
        return (breakdowns + prior * prior_runs) / (runs + prior_runs)

    lifetime_rate = smoothed_rate(
        Window.unboundedPreceding, F.lit(base_rate), _LIFETIME_PRIOR_RUNS
    )
    recent_rates = {
        f"rate_{days}": smoothed_rate(-days, F.col("lifetime_rate"), _RECENT_PRIOR_RUNS)
        for days in (7, 28)
    }
    history_window = machine_window.rowsBetween(Window.unboundedPreceding, -1)
    rate_sum = F.expr("sum(breakdowns / runs)").over(history_window)
    day_count = F.count("*").over(history_window)
    daily_rate = (
        F.coalesce(rate_sum, F.lit(0)) + base_rate * _DAILY_RATE_PRIOR_DAYS
    ) / (day_count + _DAILY_RATE_PRIOR_DAYS)
    interval_sql = "IF(maintenance_interval_days > 0, maintenance_interval_days, NULL)"
    return (
        machine_days_df.withColumn("day", F.unix_date("run_date"))
        .withColumns({"lifetime_rate": lifetime_rate, "daily_rate": daily_rate})
        .withColumns(recent_rates)
        .join(machines, "machine_id", "left")
        .withColumn("age_days", F.datediff("run_date", "installation_date"))
        .withColumn(
            "cycle_share", F.expr(f"pmod(age_days, {interval_sql}) / {interval_sql}")
        )
        .selectExpr(
            "machine_id",
            "run_date",
            "runs",
            "breakdowns",
            *[f"{formula} AS {name}" for name, formula in _FEATURES.items()],
        )
    )


def _fit_logistic_regression(train_df: DataFrame, max_examples_per_day: int) -> Column:
    """Fit the model and return its predicted probability as an expression over the feature columns."""
    weighted_df = train_df.withColumn(
        "share", F.expr(f"least(1D, {max_examples_per_day} / runs)")
    ).selectExpr(
        *_FEATURES,
        "stack(2, 1D, share * breakdowns, 0D, share * (runs - breakdowns)) AS (label, weight)",
    )
    examples_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(weighted_df.filter("weight > 0"))
    # Light L2 regularization keeps the coefficients finite when a feature perfectly separates the classes.
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        examples_df
    )
    terms = [
        f"{float(coefficient)}D * {name}"
        for coefficient, name in zip(model.coefficients, _FEATURES)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
