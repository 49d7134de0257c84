"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of labelled documents and total text bytes in a training sample.

    Texts are never truncated, so any text larger than an eighth of ``max_bytes`` is excluded.
    """

    max_rows: int = 4000
    max_bytes: int = 24 << 20


def draw(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit("sample")), 11) / float(
        1 << 53
    )


def is_within_size_limit(limits: SampleLimits) -> Column:
    return F.octet_length("text") <= limits.max_bytes // 8


def collect_examples(
    examples: DataFrame, limits: SampleLimits, priority: Column | None = None
) -> pa.Table:
    """Collect distinct (``text``, ``label``) pairs up to ``limits``, in a deterministic pseudo-random order.

    If ``priority`` is given, rows with the lowest values are selected first.
    """
    order_by = ["draw", "label"] if priority is None else [priority, "draw", "label"]
    eligible_df = (
        examples.select("text", "label")
        .filter(is_within_size_limit(limits))
        .distinct()
        .withColumn("draw", draw("text"))
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(Window.orderBy(*order_by))
    limited_df = (
        eligible_df.orderBy(*order_by)
        .limit(limits.max_rows)
        .withColumn("bytes", cumulative_bytes)
    )
    sample = limited_df.filter(F.col("bytes") <= limits.max_bytes).toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).select(
        ["text", "label"]
    )
