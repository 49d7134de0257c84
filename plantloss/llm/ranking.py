"""Row numbering within groups of any size, avoiding a window that would send a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.ordering import compute_running_totals
from plantloss.distributed.skew import join_lookup
from plantloss.llm.execution import store


def with_positions(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, along with ``group_size`` and ``group_start``.

    ``group_start`` is the row count of all preceding groups, with nulls first. ``order_by`` must have no ties.
    """
    numbered_df = compute_running_totals(df, [group_col, *order_by], through="1").rows
    extents_df = numbered_df.groupBy(group_col).agg(
        F.expr("min(through) - 1 AS group_start"), F.expr("count(*) AS group_size")
    )
    joined_df = join_lookup(
        numbered_df, store(extents_df, "group_extents"), [group_col]
    )
    return joined_df.withColumn("position", F.expr("through - 1 - group_start")).drop(
        "through"
    )
