"""Pair each document with the next one by id, using a single shuffle and only built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantloss.llm.documents import text_or_empty

_RANGES_PER_TASK = 16
# Each range's lower bound is collected to the driver and embedded in the query plan, so the range count is capped.
_MAX_RANGES = 1 << 16


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` by ascending id, wrapping around at the end. Null text becomes empty.

    The result stays partitioned by ``id_range``, so later windows over a range need no shuffle. Each range ends with
    copies of the next range's first rows, which are flagged ``borrowed`` and must be dropped after those windows.
    Order among rows with the same id is undefined. Rows with a null id sort first and are never the successor of a row
    with an id.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(_RANGES_PER_TASK * num_partitions, _MAX_RANGES)
    quantiles = _array_literal([i / num_ranges for i in range(num_ranges)], "double")
    min_id, lower_bounds = docs.agg(
        F.min("doc_id"), F.percentile_approx("doc_id", quantiles, 4 * num_ranges)
    ).first()
    lower_bounds = sorted({min_id or 0, *(lower_bounds or [])})
    is_range_start = (
        F.col("doc_id") == _array_literal(lower_bounds, "long")[F.col("id_range")]
    )
    return (
        docs.select(
            "doc_id",
            text_or_empty().alias("text"),
            _find_range_index(F.col("doc_id"), lower_bounds).alias("id_range"),
        )
        .withColumn(
            "borrowed",
            F.explode(
                F.when(is_range_start, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn(
            "id_range", F.expr(f"pmod(id_range - int(borrowed), {len(lower_bounds)})")
        )
        .repartition(num_partitions, "id_range")
        .withColumn(
            "next_text",
            F.lead("text").over(
                Window.partitionBy("id_range").orderBy("borrowed", "doc_id")
            ),
        )
    )


def _find_range_index(doc_id: Column, lower_bounds: list[int]) -> Column:
    """Binary search for the index of the last range whose lower bound is at most ``doc_id``."""
    bounds = _array_literal(lower_bounds, "long")
    steps = F.lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds, index + step) <= doc_id, index + step
        ).otherwise(index),
    )


def _array_literal(values: list[int] | list[float], element_type: str) -> Column:
    """Build an array literal, sending it to the JVM as one string instead of element by element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
