"""The dashboard's row filters.

Each test compares the stored column with a literal of the column's own
type, so the predicate reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "all"


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_date_range(df: DataFrame, start=None, end=None, date_col: str = "date") -> DataFrame:
    """Rows with ``start <= date <= end``; the whole table unless both
    ends are given; no rows when start is after end."""
    start, end = _as_date(start), _as_date(end)
    if start is None or end is None:
        return df
    return df.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def filter_dimensions(df: DataFrame, restaurant_id=ALL, restaurant_type=ALL, meal_type=ALL, promotion=ALL) -> DataFrame:
    """Rows passing every chosen equality test; ``all`` (or None) skips a
    test. A null never equals a chosen value."""
    cond = None

    def add(c):
        nonlocal cond
        cond = c if cond is None else cond & c

    if restaurant_id not in (None, ALL):
        add(F.col("restaurant_id") == F.lit(int(restaurant_id)))
    if restaurant_type not in (None, ALL):
        add(F.col("restaurant_type") == F.lit(str(restaurant_type)))
    if meal_type not in (None, ALL):
        add(F.col("meal_type") == F.lit(str(meal_type)))
    if promotion not in (None, ALL):
        add(F.col("has_promotion") == F.lit(int(promotion)))
    return df if cond is None else df.where(cond)
