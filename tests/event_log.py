"""Helpers for inspecting Spark's event log. A final query plan omits the jobs that ran while it was being built."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Record the SQL execution and task-end events of the block. The yielded list is populated on exit."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    events: list[dict] = []
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        events += [
            json.loads(line)
            for line in log_file
            if ".sql.execution." in line[:100] or "TaskEnd" in line[:100]
        ]


def iter_plan_nodes(events: list[dict]) -> Iterator[tuple[str, dict]]:
    """Yield ``(job description, node)`` for each node in every version of every query plan."""
    descriptions = {
        event["executionId"]: event["description"]
        for event in events
        if "description" in event
    }
    for event in events:
        stack = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        while stack:
            node = stack.pop()
            stack += node["children"]
            yield descriptions.get(event["executionId"]), node


def count_scans(events: list[dict], table_path: str) -> int:
    """Count the executed file scans whose location contains ``table_path``."""
    accumulator_ids = _get_scan_accumulator_ids(
        events, table_path, "number of files read"
    )
    return len(
        accumulator_ids
        & {
            accumulator_id
            for event in events
            for accumulator_id, _ in event.get("accumUpdates", [])
        }
    )


def count_scanned_rows(events: list[dict], table_path: str) -> int:
    """Count the rows output by all scans of the table, before Spark applies any post-scan filters."""
    accumulator_ids = _get_scan_accumulator_ids(
        events, table_path, "number of output rows"
    )
    updates = [
        update
        for event in events
        for update in event.get("Task Info", {}).get("Accumulables", [])
    ]
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def _get_scan_accumulator_ids(
    events: list[dict], table_path: str, metric_name: str
) -> set[int]:
    scans = (
        node
        for _, node in iter_plan_nodes(events)
        if table_path in node["metadata"].get("Location", "")
    )
    return {
        metric["accumulatorId"]
        for node in scans
        for metric in node["metrics"]
        if metric["name"] == metric_name
    }
