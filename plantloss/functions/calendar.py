"""Calendar attributes of a run's date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start() -> Column:
    """Return the first day of the run's month, which is a cheaper grouping key than the month label."""
    return F.expr("trunc(run_date, 'month') AS month")


def month_label(date_column: str = "run_date") -> Column:
    """Format a date column as ``yyyy-MM``."""
    return F.date_format(date_column, "yyyy-MM")


def calendar_features() -> dict[str, Column]:
    """Return the month label, ISO week number and full English weekday name."""
    return {
        "month": month_label(),
        "week": F.weekofyear("run_date"),
        "day_of_week": F.date_format("run_date", "EEEE"),
    }
