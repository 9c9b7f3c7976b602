"""Weekday and month patterns, and the type-by-period matrices.

Matrices are conditional aggregates with one column per period, so every
period column is always present and each cell is computed in a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.calendar import MONTH_ABBRS, WEEKDAYS, day_name, day_of_week, month_abbr, month_name
from .metrics import MONEY, money_sum


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """English day and month names, month number, calendar year and ISO
    week. Year and week are not paired by ISO rules: 2024-12-30 is
    Monday, December, year 2024, week 1."""
    d = F.col(date_col)
    return df.select(
        "*",
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        month_abbr(d).alias("month_abbr"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.weekofyear(d).alias("week"),
    )


def _weekday_spine(spark) -> DataFrame:
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return spark.range(7).select(
        F.get(names, F.col("id").cast("int")).alias("day_name"),
        F.col("id").cast("int").alias("day_of_week"),
    )


def weekday_sales(df: DataFrame) -> DataFrame:
    """Revenue per weekday: always seven rows, Monday first; null for a
    weekday without rows, 0 for one with rows but no revenue."""
    totals = df.groupBy(day_of_week(F.col("date")).alias("_dow")).agg(money_sum("sales").alias("sales"))
    spine = _weekday_spine(df.sparkSession)
    return spine.join(F.broadcast(totals), spine["day_of_week"] == totals["_dow"], "left").select(
        "day_name", "day_of_week", "sales"
    )


def weekday_extremes(weekly: DataFrame) -> DataFrame:
    """Best and worst weekday by revenue (ties to the earlier day) and the
    percentage variation between them; nulls when no day has revenue."""
    rows = weekly.where(F.col("sales").isNotNull())
    best = F.min_by(F.struct("day_name", "sales"), F.struct(F.negative("sales"), F.col("day_of_week")))
    worst = F.min_by(F.struct("day_name", "sales"), F.struct(F.col("sales"), F.col("day_of_week")))
    out = rows.agg(best.alias("b"), worst.alias("w"))
    hi = F.col("b.sales").cast("double")
    lo = F.col("w.sales").cast("double")
    return out.select(
        F.col("b.day_name").alias("best_day"),
        F.col("w.day_name").alias("worst_day"),
        F.when(lo.isNull(), F.lit(None).cast("double")).when(lo > 0, (hi / lo - 1) * 100).otherwise(F.lit(0.0)).alias("variation_pct"),
    )


def monthly_sales(df: DataFrame) -> DataFrame:
    """Revenue per calendar month, stamped on the first day of the month."""
    return df.groupBy(F.trunc("date", "month").alias("month")).agg(money_sum("sales").alias("sales"))


def weekday_type_matrix(df: DataFrame, by: str = "restaurant_type") -> DataFrame:
    """Type by weekday matrix of summed revenue, columns monday..sunday.

    A cell is null when the type has no row on that weekday and 0 when it
    has rows but no revenue value."""
    dow = day_of_week(F.col("date"))
    cells = []
    for i, name in enumerate(WEEKDAYS):
        has_rows = F.count_if(dow == i) > 0
        cells.append(F.when(has_rows, money_sum(F.when(dow == i, F.col("sales")))).cast(MONEY).alias(name.lower()))
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(*cells)


def month_type_matrix(df: DataFrame, by: str = "restaurant_type", measure: str = "quantity_sold") -> DataFrame:
    """Type by month-of-year matrix of mean ``measure`` per line, years
    pooled, columns jan..dec; a cell without values is 0."""
    month = F.month(F.col("date"))
    cells = [
        F.coalesce(F.avg(F.when(month == i + 1, F.col(measure))), F.lit(0.0)).alias(abbr.lower())
        for i, abbr in enumerate(MONTH_ABBRS)
    ]
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(*cells)


def best_weekday_type(df: DataFrame, by: str = "restaurant_type") -> DataFrame:
    """The type and weekday with the highest summed revenue; ties to the
    day name first alphabetically, then to the type."""
    cells = df.where(F.col(by).isNotNull()).groupBy(by, day_name(F.col("date")).alias("day_name")).agg(
        money_sum("sales").alias("sales")
    )
    return cells.orderBy(F.desc("sales"), F.asc("day_name"), F.asc(by)).limit(1)


def best_month_per_type(matrix: DataFrame, by: str = "restaurant_type") -> DataFrame:
    """Each type's month with the highest cell of the month matrix, zero
    cells included; ties to the earlier month."""
    cells = F.array(
        *[F.struct(F.lit(i).alias("m"), F.lit(a).alias("month_abbr"), F.col(a.lower()).alias("mean"))
          for i, a in enumerate(MONTH_ABBRS)]
    )
    long = matrix.select(by, F.explode(cells).alias("_c")).select(by, "_c.m", "_c.month_abbr", "_c.mean")
    w = Window.partitionBy(by).orderBy(F.desc("mean"), F.asc("m"))
    return long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(by, "month_abbr", "mean")
