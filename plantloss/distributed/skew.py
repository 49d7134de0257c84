"""Data skew helpers: detect and handle groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.sources.scratch import materialize

# Approximate maximum number of rows per group to process in a single task.
MAX_GROUP_ROWS = 100_000

# Expected sample size for a group at the limit, high enough that a group twice as large is never missed.
_SAMPLE_ROWS_PER_GROUP = 200
_SMALL_GROUP_COUNT = 10_000


class SplitGroups(NamedTuple):
    ordinary: DataFrame
    large: DataFrame | None


def split_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> SplitGroups:
    """Split rows into two DataFrames by group size; ``large`` is None if there are no large groups.

    Sizes are estimated from a sample to avoid shuffling all keys. The estimate only selects the code path,
    and callers compute the same result on both. Rows with a null key belong to no group and go to ``ordinary``.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_GROUP / max_rows)
    sample_counts_df = (
        df.select(*keys).dropna().sample(fraction, seed=0).groupBy(*keys).count()
    )
    hot_keys_df = sample_counts_df.filter(f"count > {max_rows * fraction}").drop(
        "count"
    )
    # There are usually few hot keys, so reuse the collected rows instead of recomputing the estimate.
    collected_keys = hot_keys_df.take(_SMALL_GROUP_COUNT + 1)
    if not collected_keys:
        return SplitGroups(df, None)
    if len(collected_keys) <= _SMALL_GROUP_COUNT:
        hot_keys_df = df.sparkSession.createDataFrame(
            collected_keys, hot_keys_df.schema
        ).coalesce(1)
    hot_keys_df = materialize(hot_keys_df, "large_groups")
    return SplitGroups(
        ordinary=join_lookup(df, hot_keys_df, keys, "left_anti"),
        # Large groups take several passes, so materialize them to avoid rescanning the full input.
        large=materialize(
            join_lookup(df, hot_keys_df, keys, "left_semi"), "rows_of_large_groups"
        ),
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to a materialized lookup table with one row per key.

    Spark broadcasts the lookup table if its files are small enough, and otherwise splits the skewed
    partitions of a shuffle join. It would skip that optimization to preserve partitioning by key for
    a downstream step, but a null-safe join has no such output partitioning to preserve.
    """
    aliases = {key: f"_stored_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def null_key_salt(keys: Sequence[str]) -> Column:
    """Return a salt column to partition by with ``keys``. It spreads out null-key runs and keeps groups together."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return F.expr(f"IF({has_null_key}, production_id, NULL)")
