"""Display formatting for the final step of a report. Results stay numeric unless a caller applies these functions.

Rounding is half-even. Amounts are first rounded to four decimals, so that floating-point summation order cannot
change the rounding direction. Formatting is locale-independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(
    amount: Column | str, decimals: int = 0, symbol: str = "₹"
) -> Column:
    """Format an amount with a currency symbol and thousands separators."""
    return F.concat(F.lit(symbol), _format_with_separators(amount, decimals))


def format_percent(percentage: Column | str, decimals: int = 1) -> Column:
    """Format a percentage (not a fraction) with a trailing percent sign."""
    return F.concat(
        F.replace(_format_with_separators(percentage, decimals), F.lit(",")), F.lit("%")
    )


def _format_with_separators(number: Column | str, decimals: int) -> Column:
    number = F.col(number) if isinstance(number, str) else number
    rounded = F.bround(number.try_cast("decimal(37, 4)"), decimals)
    return F.coalesce(
        F.format_number(rounded, decimals), F.format_number(number, decimals)
    )
