"""Detect and normalize inconsistent label spellings. Reports group by exact text, so each variant gets its own row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count, total
from plantloss.sources.scratch import materialize

LABEL_COLUMNS = ["shift", "department", "downtime_reason"]

# Characters trimmed from typed or pasted labels: spaces, non-breaking spaces, tabs and line breaks.
_WHITESPACE_CHARS = " \u00a0\t\r\n"


def label_variants(runs: DataFrame) -> DataFrame:
    """Return each ``spelling`` that differs only in case or whitespace from the most frequent one, ``usual_spelling``."""
    label_key = ["column_name", "plain"]
    spellings = (
        runs.groupBy(*LABEL_COLUMNS)
        .agg(row_count("run_count"))
        .unpivot("run_count", LABEL_COLUMNS, "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(total("run_count"))
        .withColumn(
            "plain",
            F.expr(r"lower(trim(regexp_replace(spelling, r'[\s\p{Z}]+', ' ')))"),
        )
    )
    spellings = materialize(spellings, "spellings")
    canonical_spellings = spellings.groupBy(*label_key).agg(
        F.expr("min_by(spelling, (-run_count, spelling)) AS usual_spelling")
    )
    return (
        join_lookup(spellings, canonical_spellings, label_key)
        .filter("spelling != usual_spelling")
        .select("column_name", "spelling", "usual_spelling", "run_count")
    )


def normalize_labels(runs: DataFrame) -> DataFrame:
    """Replace each label with its canonical spelling, so that ``breakdown`` counts as ``Breakdown``, for example."""
    variants = materialize(label_variants(runs), "label_variants")
    for column in LABEL_COLUMNS:
        corrections = variants.filter(f"column_name = '{column}'").selectExpr(
            f"spelling AS {column}", "usual_spelling"
        )
        runs = join_lookup(runs, corrections, [column], "left")
        runs = runs.withColumn(column, F.coalesce("usual_spelling", column)).drop(
            "usual_spelling"
        )
    return runs


def label_corrections(runs: DataFrame) -> DataFrame:
    """Return each combination of the three labels that needs correcting, with the new labels in the ``unified`` struct.

    This is more conservative than ``label_variants`` because the result is persisted. It trims leading and trailing
    whitespace, converts empty labels to null, and maps labels that match case-insensitively to their most frequent
    spelling, breaking ties by code point order. All steps operate on the distinct label combinations, not on the runs.
    """
    trimmed_cols = [
        F.nullif(F.btrim(column, F.lit(_WHITESPACE_CHARS)), F.lit("")).alias(column)
        for column in LABEL_COLUMNS
    ]
    label_counts = runs.groupBy(*LABEL_COLUMNS).agg(row_count("run_count"))
    labels = materialize(
        label_counts.select(
            F.struct(*LABEL_COLUMNS).alias("written"), "run_count", *trimmed_cols
        ),
        "labels",
    )
    canonical_spellings = (
        labels.unpivot("run_count", LABEL_COLUMNS, "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(total("run_count"))
        .groupBy("column_name", F.lower("spelling").alias("plain"))
        .agg(
            F.expr("min_by(spelling, (-run_count, spelling)) AS usual_spelling"),
            row_count("spellings"),
        )
    )
    canonical_spellings = materialize(
        canonical_spellings.filter("spellings > 1"), "usual_spellings"
    )
    for column in LABEL_COLUMNS:
        corrections = canonical_spellings.filter(F.col("column_name") == column).select(
            "plain", "usual_spelling"
        )
        labels = join_lookup(
            labels.withColumn("plain", F.lower(column)), corrections, ["plain"], "left"
        )
        labels = labels.withColumn(column, F.coalesce("usual_spelling", column)).drop(
            "usual_spelling"
        )
    changed_labels = labels.withColumn("unified", F.struct(*LABEL_COLUMNS)).filter(
        "unified != written"
    )
    return changed_labels.select("written.*", "unified")
