"""Per-run leakage cost calculations. All transformations are narrow (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import Rates
from plantloss.functions import leakage
from plantloss.functions.calendar import calendar_features


def with_leakage(runs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Add the four expected costs, the six leakage categories and ``total_leakage``."""
    return (
        runs.withColumns(leakage.expected_costs(rates))
        .withColumns(leakage.category_leakages(rates))
        .withColumn("total_leakage", leakage.total_leakage())
    )


def with_calendar(runs: DataFrame) -> DataFrame:
    """Add ``month``, ``week`` and ``day_of_week``."""
    return runs.withColumns(calendar_features())


def run_leakage(runs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Return each run's derived calendar, leakage and lost production columns, keyed by ``production_id``."""
    lost_production = F.expr(leakage.lost_production_sql(rates))
    derived = with_leakage(with_calendar(runs), rates).withColumn(
        "lost_prod", lost_production
    )
    return derived.drop(
        *[column for column in runs.columns if column != "production_id"]
    )


def downtime_vs_leakage(priced_runs: DataFrame) -> DataFrame:
    """Select the data for the downtime vs. leakage scatter plot, one point per run."""
    return priced_runs.select("production_id", "downtime_hrs", "total_leakage", "shift")
