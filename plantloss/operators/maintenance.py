"""Service history derived from runs. Any day on which a machine had maintenance downtime counts as a service day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantloss.config import BREAKDOWN, MAINTENANCE
from plantloss.functions.aggregates import (
    mean,
    partial_mean_aggs,
    merged_mean,
    row_count,
    total,
)

IS_BREAKDOWN = f"downtime_reason <=> '{BREAKDOWN}'"
IS_SERVICE = f"downtime_reason <=> '{MAINTENANCE}'"


def latest_run_date(runs: DataFrame) -> Column:
    """Return the latest ``run_date`` as a literal column, used as the as-of date for planning."""
    epoch_days = runs.agg(F.expr("unix_date(max(run_date))")).first()[0]
    return F.date_from_unix_date(F.lit(epoch_days))


def machine_days(runs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``runs``, ``breakdowns``, ``services`` and ``previous_service`` per machine and production day.

    ``previous_service`` is the latest service date strictly before the row's date. ``extra_aggs`` are added to the
    aggregation. Windows over the result contain at most one row per calendar day, regardless of run volume.
    """
    prior_days = (
        Window.partitionBy("machine_id")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.dropna(subset=["machine_id", "run_date"])
        .groupBy("machine_id", "run_date")
        .agg(
            row_count("runs"),
            row_count("breakdowns", IS_BREAKDOWN),
            row_count("services", IS_SERVICE),
            *extra_aggs,
        )
        .withColumn(
            "previous_service",
            F.expr("max(IF(services > 0, run_date, NULL))").over(prior_days),
        )
    )


def service_due_dates(runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Return each registered machine's service due date, days overdue and breakdowns since its last service.

    Falls back to the installation date for machines that have never been serviced.
    """
    downtime_days = machine_days(
        runs.filter(f"{IS_BREAKDOWN} OR {IS_SERVICE}")
    ).withColumn(
        "last_service",
        F.expr("max(IF(services > 0, run_date, NULL))").over(
            Window.partitionBy("machine_id")
        ),
    )
    return (
        machines.join(downtime_days, "machine_id", "left")
        .withColumn("start", F.coalesce("last_service", "installation_date"))
        .groupBy(
            "machine_id",
            "last_service",
            F.expr("date_add(start, int(maintenance_interval_days)) AS due_date"),
        )
        .agg(total("breakdowns_since", "IF(run_date <= start, 0, breakdowns)"))
        .withColumn("late_by", F.datediff(latest_run_date(runs), "due_date"))
        .selectExpr(
            "machine_id",
            "last_service",
            "due_date",
            "IF(late_by < 0, 0, late_by) AS days_overdue",
            "breakdowns_since",
        )
    )


def effect_of_service_age(runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute breakdown rate and mean downtime by planned service interval and whole weeks since the last service."""
    return (
        machine_days(runs, *partial_mean_aggs("downtime_hrs"))
        .filter("previous_service IS NOT NULL")
        .join(machines, "machine_id", "left")
        .groupBy(
            F.expr("maintenance_interval_days AS interval_days"),
            F.expr("int(datediff(run_date, previous_service) DIV 7) AS weeks_since"),
        )
        .agg(
            total("run_count", "runs"),
            F.expr("sum(breakdowns) / sum(runs) AS breakdown_share"),
            merged_mean("avg_downtime", "downtime_hrs"),
        )
    )


def reliability(runs: DataFrame) -> DataFrame:
    """Compute mean time between failures (MTBF), mean time to repair (MTTR) and availability per machine.

    Runs with a null production time or downtime are excluded so that missing values do not bias the ratios.
    """
    return (
        runs.dropna(subset=["machine_id", "production_time_hrs", "downtime_hrs"])
        .groupBy("machine_id")
        .agg(
            total("running_hrs", "production_time_hrs"),
            total("downtime_hrs"),
            row_count("breakdowns", IS_BREAKDOWN),
            mean("hrs_to_repair", f"IF({IS_BREAKDOWN}, downtime_hrs, NULL)"),
        )
        .withColumns(
            {
                "hrs_between_breakdowns": F.expr("try_divide(running_hrs, breakdowns)"),
                "availability": F.expr(
                    "try_divide(running_hrs, running_hrs + downtime_hrs)"
                ),
            }
        )
    )
