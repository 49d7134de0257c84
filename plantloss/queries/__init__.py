"""Predefined queries: functions of ``(spark, data_dir)`` that return a DataFrame using the default settings.

``data_dir`` contains the tables in ``schemas.TABLE_SCHEMAS`` as ``<name>.parquet``. Queries that write
data use a scratch directory; to persist the output, run the corresponding job from ``plans`` or ``streaming``.

If a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant is its DuckDB reference
implementation, written for clarity rather than scale. The tests compare each query against its reference SQL.
"""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plantloss.queries import (
    cascade,
    corrections,
    data_quality,
    diagnostics,
    estimates,
    jobs,
    loading,
    priority,
    streams,
    summaries,
    variance,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    jobs,
    summaries,
    variance,
    priority,
    cascade,
    data_quality,
    diagnostics,
    corrections,
    streams,
    estimates,
)


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
