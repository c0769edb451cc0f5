"""Date and time expressions. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_PARTS = ("year", "month", "quarter", "month_name")
# Abbreviated English month names. An array lookup is much cheaper than formatting a date for every row.
_MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def timestamp_ntz_lit(value: date) -> Column:
    """Return a date (at midnight) or datetime as a ``timestamp_ntz`` literal; ``lit`` would use the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(end.cast("date"), start.cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return year, month, quarter and abbreviated English month name columns for ``withColumns``."""
    date_col = timestamp.cast("date")
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "month_name": F.get(F.lit(_MONTH_NAMES), F.month(date_col) - 1),
    }
