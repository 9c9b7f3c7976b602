"""Schema checks, null counts and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import ranking
from .prepare import null_cell_counts

# Columns the batch analysis needs.
REQUIRED_COLUMNS = ["quantity_sold", "sentiment", "sales", "restaurant_type", "date"]

# Dimensions offered as dashboard filters.
FILTER_DIMENSIONS = ["restaurant_id", "restaurant_type", "meal_type"]


def _unpivot(row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(key), F.col(f"`{n}`").alias(value)) for n in names])
    return row.select(F.explode(pairs).alias("_p")).select(f"_p.{key}", f"_p.{value}")


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, nulls)`` for every column holding a null or NaN."""
    return _unpivot(null_cell_counts(df), df.columns, "column_name", "nulls").where(F.col("nulls") > 0)


def required_columns(df: DataFrame, names: list[str] | None = None, strict: bool = True) -> DataFrame:
    """``(column_name, present)`` per required name, from the schema only.

    With ``strict`` a missing name raises ``ValueError`` listing all of them.
    """
    return present_columns(df.sparkSession, df.columns, names, strict)


def present_columns(spark: SparkSession, have: list[str], names: list[str] | None = None,
                    strict: bool = True) -> DataFrame:
    """``required_columns`` for a table known by its column names alone."""
    names = names or REQUIRED_COLUMNS
    missing = [n for n in names if n not in have]
    if missing and strict:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return spark.createDataFrame([(n, n in have) for n in names], "column_name string, present boolean")


def dataset_profile(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Row count, column count and date span."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
    )


def dimension_values(df: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Distinct non-null values of each filter dimension as text, numbered
    from 1 in code point order within the dimension (so id 10 precedes 2).
    Numbering uses range-partitioned running counts, so a dimension with
    very many values is spread over many tasks."""
    dims = dims or FILTER_DIMENSIONS
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    values = (
        df.select(F.explode(pairs).alias("_d"))
        .select("_d.dimension", "_d.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return ranking.positions(values, ["dimension"], "value")


def _numeric_names(df: DataFrame) -> list[str]:
    numeric = ("byte", "short", "integer", "long", "float", "double", "decimal")
    return [f.name for f in df.schema.fields if f.dataType.typeName() in numeric]


def describe(df: DataFrame, names: list[str] | None = None, approx: bool = False, accuracy: int = 1000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    Exact quartiles interpolate linearly between order statistics and are
    selected without sorting whole columns. With ``approx`` they come from
    ``percentile_approx`` and one pass is enough.

    Moments are taken of the distance from some value of the column, so large
    ids lose no digits.
    """
    names = names or _numeric_names(df)
    # Any value serves as origin; null, for a column without values, makes no difference.
    some = df.agg(*[F.any_value(F.col(f"`{n}`").cast("double"), F.lit(True)) for n in names]).first()
    figures = []
    for name, origin in zip(names, some):
        x = F.col(f"`{name}`").cast("double")
        away = x - F.lit(origin or 0.0)
        parts = [F.count(x).alias("count"), (F.avg(away) + F.lit(origin or 0.0)).alias("mean"),
                 F.stddev_samp(away).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")]
        if approx:
            parts.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("_q"))
        figures.append(F.struct(*parts).alias(name))
    # One row with a struct per column, turned into one row per column.
    stats = _unpivot(df.agg(*figures), names, "column_name", "_s").select("column_name", "_s.*")
    if not approx:
        stats = stats.join(ranking.column_quantiles(df, names), "column_name", "left")
    return stats.select(
        "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max",
    )
