"""Row filters written to support predicate pushdown to the file scan."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit, to_date

from leadtrail.functions.times import date_literal, day_start_in_utc
from leadtrail.settings import DateRange, DateRanges, Dates


def in_date_range(column: str, dates: Dates) -> Column:
    """Check whether a date or timestamp falls within ``dates``."""
    bounds = (
        (date_literal(date_range.from_date), date_literal(date_range.to_date))
        for date_range in dates.ranges
    )
    return _any_of([to_date(column).between(start, end) for start, end in bounds])


def filter_date_range(df: DataFrame, column: str, dates: Dates) -> DataFrame:
    return df.where(in_date_range(column, dates))


def filter_calendar_month(df: DataFrame, column: str, dates: Dates) -> DataFrame:
    """Keep rows dated in any calendar month that overlaps ``dates``."""
    months = dict.fromkeys(date_range.whole_months for date_range in dates.ranges)
    return filter_date_range(df, column, DateRanges(tuple(months)))


def filter_local_date_range(
    df: DataFrame, columns: Sequence[str], dates: Dates, timezone: str
) -> DataFrame:
    """Keep rows whose first non-null UTC time in ``columns`` is within ``dates`` in ``timezone``.

    Predicate pushdown only supports comparisons on bare columns, so this converts the bounds to
    UTC and expands the null fallback into explicit conditions instead of using ``coalesce``.
    """

    def build_range_predicate(date_range: DateRange) -> Column:
        start = day_start_in_utc(date_literal(date_range.from_date), timezone)
        end = day_start_in_utc(date_add(date_literal(date_range.to_date), 1), timezone)
        in_range = lit(False)
        for column in map(col, reversed(columns)):
            in_range = ((column >= start) & (column < end)) | (
                column.isNull() & in_range
            )
        return in_range

    return df.where(
        _any_of([build_range_predicate(date_range) for date_range in dates.ranges])
    )


def filter_allowed(df: DataFrame, **allowed: Collection[str]) -> DataFrame:
    """Keep rows where each named column exactly matches one of its allowed values."""
    for column, values in allowed.items():
        df = df.where(col(column).isin(list(values)))
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this filter is pushed down."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where the string ``columns`` are neither null nor empty."""
    return df.where(" AND ".join(f"`{column}` != ''" for column in columns))


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR ``conditions`` together as a balanced tree. A long chain would overflow Spark's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
