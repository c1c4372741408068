"""Time-zone-independent date arithmetic."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end`` as a bigint."""
    return F.datediff(end, start).cast("long")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_ends(year: int) -> list[date]:
    """Return the last day of each month of ``year``."""
    return [
        month_start(date(year, month, 1), 1) - timedelta(days=1)
        for month in range(1, 13)
    ]
