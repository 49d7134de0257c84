"""Forecast each machine's leakage over the coming weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.functions.aggregates import row_count, total
from plantloss.models.holdout import days_ago

# Prior odds that a machine was retired after its latest run, before accounting for inactivity.
_RETIREMENT_ODDS = 0.02

# Cap on what one inactive day adds to the log-odds of retirement, so a holiday does not mark a busy machine as retired.
_MAX_DAILY_EVIDENCE = 0.2


def forecast_leakage(
    priced_df: DataFrame, horizon_days: int = 28, half_life_days: float = 180.0
) -> DataFrame:
    """Forecast each machine's leakage for the next ``horizon_days`` and backtest on the latest such period.

    The forecast is the exponentially weighted average leakage per period over the machine's time in service,
    times the probability that it is still in service given how long it has been inactive. Amounts are not
    clipped, so an increase raises the forecast proportionally. The backtest uses only runs before the test
    period, and ``naive_forecast`` is the leakage of the period preceding the test period.
    """
    decay = 0.5 ** (horizon_days / half_life_days)
    return (
        priced_df.dropna(subset=["machine_id", "run_date"])
        .withColumn("ago", days_ago(priced_df))
        .groupBy("machine_id", F.expr(f"ago DIV {horizon_days} AS periods_ago"))
        .agg(
            row_count("runs"),
            total("leakage", "total_leakage"),
            F.expr("max(ago) AS first_run_ago"),
            F.expr("min(ago) AS last_run_ago"),
        )
        .groupBy("machine_id")
        .agg(
            total("actual_leakage", "IF(periods_ago = 0, leakage, NULL)"),
            total("naive_forecast", "IF(periods_ago = 1, leakage, NULL)"),
            _history(1, horizon_days, decay).alias("before_test"),
            _history(0, horizon_days, decay).alias("to_date"),
        )
        .filter("before_test.runs > 0")
        .withColumns(
            {
                "backtest_forecast": _forecast_expr("before_test", horizon_days, decay),
                "next_forecast": _forecast_expr("to_date", horizon_days, decay),
            }
        )
        .drop("before_test", "to_date")
    )


def _history(origin: int, horizon_days: int, decay: float) -> Column:
    """Aggregate a machine's history as of ``origin`` periods ago, with day counts relative to that cutoff."""
    as_of_filter = f"FILTER (WHERE periods_ago >= {origin})"
    return F.expr(
        f"""
        struct(
            sum(runs) {as_of_filter} AS runs,
            max(first_run_ago) {as_of_filter} - {origin * horizon_days} + 1 AS days_known,
            min(last_run_ago) {as_of_filter} - {origin * horizon_days} AS days_silent,
            sum(leakage * pow({decay}D, periods_ago - {origin})) {as_of_filter} AS weighted_leakage)"""
    )


def _forecast_expr(history_col: str, horizon_days: int, decay: float) -> Column:
    # Assume at least one full period, to avoid extrapolating from a new machine's first few days.
    weighted_periods = f"(1 - pow({decay}D, greatest({history_col}.days_known / {horizon_days}, 1))) / {1 - decay}D"
    runs_per_day = f"{history_col}.runs / greatest({history_col}.days_known - {history_col}.days_silent, {horizon_days})"
    log_likelihood_ratio = (
        f"{history_col}.days_silent * least({runs_per_day}, {_MAX_DAILY_EVIDENCE}D)"
    )
    in_service_prob = f"1 / (1 + {_RETIREMENT_ODDS}D * exp({log_likelihood_ratio}))"
    return F.expr(
        f"greatest(0D, {history_col}.weighted_leakage / ({weighted_periods}) * {in_service_prob})"
    )
