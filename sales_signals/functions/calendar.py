"""Calendar parts of a date, named in English."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday first, as day_of_week 0..6 numbers them.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Month abbreviations, January first.
MONTH_ABBRS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def day_name(day: Column) -> Column:
    """English weekday name, Monday .. Sunday."""
    return F.date_format(day, "EEEE")


def day_of_week(day: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(day)


def month_name(day: Column) -> Column:
    """English month name, January .. December."""
    return F.date_format(day, "MMMM")


def month_abbr(day: Column) -> Column:
    """Three-letter English month name, Jan .. Dec."""
    return F.date_format(day, "MMM")
