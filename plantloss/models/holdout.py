"""Time-based train/test splits for out-of-sample model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.operators.maintenance import latest_run_date


def days_ago(runs_df: DataFrame) -> Column:
    """Return the number of days from ``run_date`` to the latest run date in ``runs_df``."""
    return F.datediff(latest_run_date(runs_df), "run_date")


def is_held_out(runs_df: DataFrame, test_days: int) -> Column:
    """Return whether ``run_date`` falls in the last ``test_days`` days of ``runs_df``."""
    return days_ago(runs_df) < test_days
