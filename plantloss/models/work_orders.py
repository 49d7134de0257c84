"""Schedule due machine services into the maintenance crews' available slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantloss.distributed.ordering import desc_sort_key, compute_running_totals
from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import total
from plantloss.models.schedule import days_until_due
from plantloss.sources.scratch import materialize


def assign_crews(
    intervals: DataFrame, service_log: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Create a work order for the next service of each active machine in ``intervals`` (from ``service_intervals``).

    The last service date is the later of those in the runs and the service log. Future-dated log entries are ignored
    as data entry errors. Machines are queued by ``due_date``, then by descending ``daily_risk``, the expected loss per
    additional day of delay. Each is assigned the first free slot on or after its due date. ``work_date`` and
    ``crew_id`` are null if the calendar has no such slot.
    """
    intervals = materialize(intervals.filter("NOT is_idle"), "service_intervals")
    today = F.lit(intervals.agg(F.max("today")).first()[0]).cast("date")
    past_services = service_log.filter(F.col("service_date") <= today)
    latest_services = past_services.groupBy("machine_id").agg(
        F.max("service_date").alias("logged")
    )
    age_when_due_sql = "coalesce(datediff(due_date, coalesce(last_service, installation_date)), interval_days)"
    due_services = (
        intervals.join(latest_services, "machine_id", "left")
        .withColumn("last_service", F.greatest("last_service", "logged"))
        .withColumn("due_date", F.date_add("today", days_until_due()))
        .selectExpr(
            "machine_id",
            "last_service",
            "due_date",
            f"daily_wear_cost * {age_when_due_sql} AS daily_risk",
        )
    )
    queue = compute_running_totals(
        due_services,
        ["due_date", desc_sort_key("daily_risk"), "machine_id"],
        place="1L",
    ).rows
    shifts = calendar.filter((F.col("work_date") > today) & (F.col("slots") > 0))
    slots = compute_running_totals(
        shifts, ["work_date", "crew_id"], through="slots"
    ).rows.selectExpr(
        "explode(sequence(through - slots + 1, through)) AS slot",
        "work_date",
        "crew_id",
    )
    return (
        join_lookup(
            queue,
            materialize(_cumulative_unused_slots(queue, shifts), "unused_slots"),
            ["due_date"],
        )
        .withColumn("slot", F.expr("place + unused"))
        .join(slots, "slot", "left")
        .selectExpr(
            *due_services.columns,
            "work_date",
            "crew_id",
            "datediff(work_date, due_date) AS days_late",
        )
    )


def _cumulative_unused_slots(queue: DataFrame, shifts: DataFrame) -> DataFrame:
    """Count the slots left unused before each day, as the running maximum of cumulative slots minus services due.

    The unpartitioned window holds only one row per calendar day, regardless of the number of machines and crews.
    """
    date_window = Window.orderBy("due_date")
    capacity_deltas = shifts.selectExpr(
        "work_date AS due_date", "slots AS spare"
    ).union(queue.selectExpr("due_date", "-1"))
    return (
        capacity_deltas.groupBy("due_date")
        .agg(total("spare"))
        .withColumn("ahead", F.sum("spare").over(date_window) - F.col("spare"))
        .select("due_date", F.max("ahead").over(date_window).alias("unused"))
    )
