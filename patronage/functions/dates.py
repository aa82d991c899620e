"""Calendar arithmetic on dates and ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.schemas import TIMESTAMP_NTZ


def day_start(day: date | Column) -> Column:
    """Return the start of the day as a timestamp without time zone."""
    return F.lit(day).cast(TIMESTAMP_NTZ)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week."""
    return F.trunc(F.to_date(timestamp), "week")


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``. For example, 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def whole_days_until(snapshot: date | Column, timestamp: Column) -> Column:
    """Count complete 24-hour days from a date or timestamp to the start of the snapshot day."""
    day = F.to_date(timestamp)
    return F.datediff(F.lit(snapshot), day) - (
        timestamp.cast(TIMESTAMP_NTZ) > day_start(day)
    ).cast("int")
