"""Calendar arithmetic on dates and `timestamp_ntz` values, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def week_start(date_column: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_column, "week")


def month_start(date_column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.col(end) - F.col(start)).cast("decimal(18, 6)").cast("double")


def trailing_days_window(
    keys: Sequence[str], date_column: str, start_days_ago: int, end_days_ago: int = 0
) -> WindowSpec:
    """Build a window partitioned by `keys`, from `start_days_ago` to `end_days_ago` calendar days before each row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_column))
        .rangeBetween(-start_days_ago, -end_days_ago)
    )
