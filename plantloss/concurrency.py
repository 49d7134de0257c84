"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, func: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Apply ``func`` to each item in a thread pool, so one job's small final stages do not leave the cluster idle.

    Each call inherits the caller's job group and scratch scope. The first exception is raised after all calls finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
