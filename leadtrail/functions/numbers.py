"""Column expressions for flags, monetary amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, try_divide, when

MONEY = "decimal(18,2)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts and cast back to ``MONEY`` so later divisions do not lose decimal scale."""
    return F.sum(amount).cast(MONEY)


def null_to_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Divide decimals exactly and round half away from zero; return null for a zero divisor."""
    return try_divide(numerator, denominator).cast(f"decimal(18,{places})")


def format_percent(numerator: str, denominator: str) -> Column:
    """Format a ratio of counts as a percentage (``2.50%``); return null for a zero divisor."""
    percent = rounded_ratio(
        col(numerator).cast("decimal(19,0)") * 100, denominator, places=2
    )
    return concat(percent.cast("string"), lit("%"))
