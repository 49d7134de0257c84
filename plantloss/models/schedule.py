"""Planning preventive maintenance so that service and breakdown losses together are lowest.

A run's chance of a breakdown rises by ``wear`` with each day since the last service. With a service
every T days, a machine therefore loses, per day and beyond what no service can prevent,

    service_cost / T + runs_per_day * breakdown_cost * wear * T / 2,

which is least where the two terms are equal (periodic service with minimal repair; Barlow and Hunter, 1960).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.config import CascadeModel
from plantloss.functions.aggregates import partial_mean_aggs, row_count, total
from plantloss.operators.cascade import with_cascade
from plantloss.operators.maintenance import (
    IS_BREAKDOWN,
    IS_SERVICE,
    latest_run_date,
    machine_days,
)
from plantloss.sources.scratch import checkpoint


@dataclass(frozen=True)
class ServicePolicy:
    """Service scheduling constraints, in days."""

    horizon: int = 90
    shortest_interval: int = 7
    longest_interval: int = 365
    # Maintenance stops at most this many days apart count as a single service.
    service_duration: int = 3
    # Lookback window for a machine's workload. A machine with no runs in the window is idle.
    recent: int = 90


# Maps each estimate to (numerator, denominator, prior weight). The per-machine ratio is shrunk toward the fleet-wide
# ratio, whose weight is in units of the denominator. A machine without history gets the fleet-wide ratio.
_ESTIMATES = {
    "wear": ("age_covariation", "age_variation", 20_000),
    "breakdown_cost": ("breakdown_excess", "breakdown_loss_count", 10),
    "service_cost": ("service_excess", "visits", 3),
}


def plan_services(
    priced_df: DataFrame,
    machines_df: DataFrame,
    policy: ServicePolicy = ServicePolicy(),
    model: CascadeModel = CascadeModel(),
) -> DataFrame:
    """Return a row for the next service of each machine in ``service_intervals``, plus any others within the horizon.

    The schedule starts the day after the latest run. As in the due list, the interval counts from the last recorded
    service, falling back to the installation date. An active machine that is overdue or has neither is due immediately.
    """
    return (
        service_intervals(priced_df, machines_df, policy, model)
        .withColumn("first_in", days_until_due())
        .selectExpr(
            "*",
            f"posexplode(sequence(first_in, greatest(first_in, {policy.horizon}), interval_days))",
        )
        .selectExpr(
            "machine_id",
            "pos + 1 AS service_no",
            "date_add(today, col) AS service_date",
            "interval_days",
            "registered_interval",
            "daily_loss",
            "daily_saving",
            "last_service",
            "is_idle",
        )
    )


def service_intervals(
    priced_df: DataFrame,
    machines_df: DataFrame,
    policy: ServicePolicy = ServicePolicy(),
    model: CascadeModel = CascadeModel(),
) -> DataFrame:
    """Compute the optimal ``interval_days`` and underlying estimates for every machine that is registered or has runs.

    ``daily_loss`` is the expected avoidable loss at that interval, and ``daily_saving`` is the reduction relative to
    the registered interval. Idle machines accrue no wear, so they get the longest interval and zero loss and saving.
    """
    today = latest_run_date(priced_df)
    history_df = checkpoint(
        _aggregate_machine_history(
            with_cascade(priced_df, model), machines_df, policy, today
        )
    )
    priors_df = history_df.selectExpr(
        *[
            f"try_divide(sum({numerator}), sum({denominator}))"
            for numerator, denominator, _ in _ESTIMATES.values()
        ]
    )
    estimates = {
        name: F.expr(
            f"greatest(0D, (ifnull({numerator}, 0) + {weight * (prior or 0)}D) / (ifnull({denominator}, 0) + {weight}))"
        )
        for (name, (numerator, denominator, weight)), prior in zip(
            _ESTIMATES.items(), priors_df.first()
        )
    }

    def daily_loss_sql(interval_col: str) -> str:
        return f"IF(is_idle, 0D, service_cost / {interval_col} + daily_wear_cost * {interval_col} / 2)"

    # The optimal integer interval is the smallest T with T * (T + 1) >= 2 * service_cost / daily_wear_cost.
    optimal_interval = (
        "ceil(sqrt(0.25D + try_divide(2 * service_cost, daily_wear_cost)) - 0.5D)"
    )
    clamped_interval = f"greatest({policy.shortest_interval}, least({optimal_interval}, {policy.longest_interval}))"
    undated_machines_df = (
        priced_df.filter("run_date IS NULL AND machine_id IS NOT NULL")
        .select("machine_id")
        .distinct()
    )
    return (
        _with_registered_interval(machines_df)
        .join(history_df, "machine_id", "full")
        .join(undated_machines_df, "machine_id", "full")
        .withColumns(
            {
                **estimates,
                "today": today,
                "runs_per_day": F.expr("coalesce(runs_per_day, 0)"),
            }
        )
        .selectExpr(
            "*",
            "runs_per_day = 0 AS is_idle",
            "runs_per_day * breakdown_cost * wear AS daily_wear_cost",
        )
        .withColumn("interval_days", F.expr(f"int({clamped_interval})"))
        .withColumn("daily_loss", F.expr(daily_loss_sql("interval_days")))
        .withColumn(
            "daily_saving",
            F.expr(f"{daily_loss_sql('registered_interval')} - daily_loss"),
        )
    )


def days_until_due() -> Column:
    """Return the number of days (at least one) until the next service for a ``service_intervals`` row."""
    days_since_service = "datediff(today, coalesce(last_service, installation_date))"
    return F.expr(
        f"IF(is_idle, interval_days, greatest(1, interval_days - {days_since_service}))"
    )


def _with_registered_interval(machines_df: DataFrame) -> DataFrame:
    valid_interval = (
        "IF(maintenance_interval_days > 0, int(maintenance_interval_days), NULL)"
    )
    return machines_df.selectExpr(
        "machine_id", "installation_date", f"{valid_interval} AS registered_interval"
    )


def _aggregate_machine_history(
    impacts_df: DataFrame, machines_df: DataFrame, policy: ServicePolicy, today: Column
) -> DataFrame:
    """Aggregate the ``_ESTIMATES`` inputs, recent workload and last recorded service date per machine."""
    stoppage_loss = "downtime_leakage + maintenance_cost + indirect_loss"
    losses = {
        "breakdown_loss": F.expr(f"IF({IS_BREAKDOWN}, {stoppage_loss}, NULL)"),
        "service_loss": F.expr(f"IF({IS_SERVICE}, {stoppage_loss}, NULL)"),
        "usual_loss": F.expr(
            f"IF({IS_BREAKDOWN} OR {IS_SERVICE}, NULL, {stoppage_loss})"
        ),
    }
    baseline_loss = (
        "coalesce(try_divide(sum(usual_loss_sum), sum(usual_loss_count)), 0)"
    )
    # Services on days without runs are not recorded, so the wear estimate assumes all scheduled services took place.
    days_since_scheduled = (
        "pmod(datediff(run_date, installation_date), registered_interval)"
    )
    age = f"least(datediff(run_date, previous_service), {days_since_scheduled})"
    window_days = f"least({policy.recent}, greatest(max(days_ago) + 1, {policy.shortest_interval}))"
    mean_age = "try_divide(sum(at_risk * age), sum(at_risk))"
    return (
        machine_days(impacts_df.withColumns(losses), *partial_mean_aggs(*losses))
        .join(_with_registered_interval(machines_df), "machine_id", "left")
        .withColumns(
            {"age": F.expr(f"double({age})"), "days_ago": F.datediff(today, "run_date")}
        )
        .withColumn("at_risk", F.expr("IF(age IS NULL, NULL, runs - services)"))
        .groupBy("machine_id")
        .agg(
            F.expr(
                f"sum(at_risk * age * age) - {mean_age} * sum(at_risk * age) AS age_variation"
            ),
            F.expr(
                f"sum(breakdowns * age) - {mean_age} * sum(IF(age IS NULL, 0, breakdowns)) AS age_covariation"
            ),
            F.expr(
                f"sum(breakdown_loss_sum) - {baseline_loss} * sum(breakdown_loss_count) AS breakdown_excess"
            ),
            F.expr(
                f"sum(service_loss_sum) - {baseline_loss} * sum(service_loss_count) AS service_excess"
            ),
            total("breakdown_loss_count"),
            row_count(
                "visits",
                f"services > 0 AND (datediff(run_date, previous_service) > {policy.service_duration}) IS NOT FALSE",
            ),
            F.expr(
                f"sum(IF(days_ago < {policy.recent}, runs, 0)) / {window_days} AS runs_per_day"
            ),
            F.expr("max(IF(services > 0, run_date, NULL)) AS last_service"),
        )
    )
