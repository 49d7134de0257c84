"""Clean the production table before analysis. Every run is either kept or quarantined with a reason.

Most runs need no changes. Three passes, each over a few columns, flag the *suspects*: runs with a label to correct, a
failed check or a possible duplicate. Only those are compared as full rows; the rest go straight to the clean table.
Full rows are only joined on their unique id, so no machine, label or heavily duplicated run can cause join skew.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.concurrency import run_concurrently
from plantloss.config import Rates
from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count, total
from plantloss.operators import audit
from plantloss.operators.labels import LABEL_COLUMNS, label_corrections
from plantloss.operators.leakage import with_leakage
from plantloss.schemas import FACT_PRODUCTION
from plantloss.sources import files, scratch
from plantloss.sources.outputs import mark_stale, write_table, write_tables
from plantloss.sources.tables import read_runs, read_table

KEPT = "kept"
DOUBLE_BOOKED = "double_booked"
INCONSISTENT = "inconsistent"

_RUNS_PATH = "fact_production.parquet"
_QUARANTINE_PATH = "quarantined_runs"
_SUMMARY_PATH = "cleaning_summary"


class CleaningResult(NamedTuple):
    """The output tables. Quarantined runs include ``status``, ``first_production_id`` and ``failed_checks``."""

    runs: DataFrame
    quarantine: DataFrame

    def account(self, rates: Rates = Rates()) -> DataFrame:
        """Return one row per run with its cleaning status, normalized labels and leakage."""
        all_runs = self.runs.withColumn("status", F.lit(KEPT)).unionByName(
            self.quarantine, allowMissingColumns=True
        )
        priced = with_leakage(all_runs, rates)
        return priced.select(
            "production_id",
            "status",
            "first_production_id",
            *LABEL_COLUMNS,
            "total_leakage",
        )


def clean(
    spark: SparkSession, data_dir: str, output: str, rates: Rates = Rates()
) -> CleaningResult:
    """Write the clean production table, the quarantine and a summary under ``output``, overwriting existing ones.

    Labels are normalized first. A run that then duplicates an earlier one is marked double booked, and any other that
    fails a check is marked inconsistent. Nulls, unknown ids and outliers do not cause a run to be quarantined.
    ``output`` can serve as the data directory of any query that needs only runs, and cleaning is idempotent.
    """
    if files.qualify_path(spark, output) == files.qualify_path(spark, data_dir):
        raise FileExistsError(
            f"not replacing the production table in {output}: it is the one being cleaned"
        )
    runs = read_runs(spark, data_dir)
    machines = read_table(spark, data_dir, "dim_machine")
    mark_stale(
        spark,
        files.join(output, _SUMMARY_PATH),
        "a later cleaning was started and has not finished",
    )
    with scratch.scope(spark):
        classified = scratch.materialize_with_cleanup(
            spark, "judged_runs", lambda: classify_suspect_runs(runs, machines)
        )
        valid_runs = classified.filter(F.col("status") == KEPT).select(
            *FACT_PRODUCTION.names
        )
        table_builders = {
            _RUNS_PATH: lambda: runs.join(
                classified, "production_id", "left_anti"
            ).unionByName(valid_runs),
            _QUARANTINE_PATH: lambda: classified.filter(F.col("status") != KEPT),
        }
        cleaned = CleaningResult(*write_tables(spark, table_builders, output).values())
    summary = (
        cleaned.account(rates)
        .groupBy("status")
        .agg(row_count("run_count"), total("total_leakage"))
    )
    write_table(summary, files.join(output, _SUMMARY_PATH))
    return cleaned


def read_summary(spark: SparkSession, output: str) -> DataFrame:
    """Read the run count and leakage per status. The summary is written last, so it is also a completion marker."""
    return spark.read.parquet(files.join(output, _SUMMARY_PATH))


def classify_suspect_runs(runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Return suspect runs with normalized labels and the quarantine columns.

    ``as_written`` holds the original labels if they were changed.
    """
    normalized_labels = {
        label: F.expr(f"IF(unified IS NULL, {label}, unified.{label})")
        for label in LABEL_COLUMNS
    }
    original_labels = F.when(F.col("unified").isNotNull(), F.struct(*LABEL_COLUMNS))
    suspects = runs.join(
        _flag_suspect_runs(runs, machines), "production_id"
    ).withColumns(normalized_labels | {"as_written": original_labels})
    suspects = scratch.materialize(suspects.drop("unified"), "suspects")
    duplicates = audit.find_duplicate_runs(suspects.filter("may_be_copy")).select(
        "production_id", "first_production_id"
    )
    status = (
        F.when(F.col("first_production_id").isNotNull(), DOUBLE_BOOKED)
        .when(F.size("failed_checks") > 0, INCONSISTENT)
        .otherwise(KEPT)
    )
    return (
        suspects.join(duplicates, "production_id", "left")
        .withColumn("status", status)
        .drop("may_be_copy")
    )


def _flag_suspect_runs(runs: DataFrame, machines: DataFrame) -> DataFrame:
    """Return one row per suspect run with ``unified`` (corrected labels, if any), ``failed_checks`` and ``may_be_copy``."""

    def flag_mislabelled_runs() -> DataFrame:
        corrections = scratch.materialize(label_corrections(runs), "label_repairs")
        return join_lookup(runs, corrections, LABEL_COLUMNS).select(
            "production_id", "unified"
        )

    def flag_duplicate_candidates() -> DataFrame:
        return audit.find_duplicate_candidates(runs).selectExpr(
            "production_id", "true AS may_be_copy"
        )

    checks = [
        flag_mislabelled_runs,
        flag_duplicate_candidates,
        partial(audit.inconsistent_runs, runs, machines),
    ]
    check_results = run_concurrently(runs.sparkSession, lambda check: check(), checks)
    flags = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), check_results
    )
    flags_per_run = flags.groupBy("production_id").agg(
        F.first("unified", ignorenulls=True).alias("unified"),
        F.sort_array(F.collect_list("check_name")).alias("failed_checks"),
        F.bool_or("may_be_copy").alias("may_be_copy"),
    )
    return scratch.materialize(flags_per_run, "suspicions")
