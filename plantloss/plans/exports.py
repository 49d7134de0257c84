"""Export per-run tables for downstream tools. Each export overwrites the previous one and returns the data read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plantloss.config import Settings
from plantloss.operators.cascade import run_impacts
from plantloss.operators.leakage import with_calendar, with_leakage
from plantloss.operators.priority import filter_by_levels, with_priority
from plantloss.schemas import CASCADE_IMPACTS, FACT_PRODUCTION, conform_to_schema
from plantloss.sources import csv_files, scratch
from plantloss.sources.outputs import write_table


def export_production(runs: DataFrame, folder: str) -> DataFrame:
    """Write the production table as CSV."""
    csv_files.write_production(runs, folder)
    return csv_files.read_production(runs.sparkSession, folder)


def export_cascade(
    runs: DataFrame, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Write each run's direct and indirect loss as CSV."""
    csv_files.write_cascade(
        run_impacts(with_leakage(runs, settings.rates), settings.cascade), folder
    )
    return csv_files.read_csv(runs.sparkSession, folder, CASCADE_IMPACTS)


def enrich(runs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add calendar columns, expected costs, leakage, and priority score and level to the runs."""
    runs = conform_to_schema(runs, FACT_PRODUCTION, "production runs")
    priority_columns = ["priority_score", "priority_level"]
    scored = with_priority(with_leakage(runs, settings.rates), settings.scoring)
    # Recomputing the derived columns is cheaper than carrying them through the scoring join.
    enriched = with_leakage(
        with_calendar(scored.selectExpr(*runs.columns, *priority_columns)),
        settings.rates,
    )
    return enriched.selectExpr(
        *[column for column in enriched.columns if column not in priority_columns],
        *priority_columns,
    )


def export_enriched(
    runs: DataFrame, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the enriched table as Parquet."""
    with scratch.scope(runs.sparkSession):
        return write_table(enrich(runs, settings), folder)


def read_enriched(
    spark: SparkSession, folder: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Read the enriched table, optionally filtered by priority level. Scores remain those computed on the full table."""
    enriched = spark.read.parquet(str(folder))
    return enriched if levels is None else filter_by_levels(enriched, levels)
