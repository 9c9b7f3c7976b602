"""Least squares on sales: one fit over all restaurants, and one for each."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import WEEKDAYS, day_name
from ..functions.stats import f_upper_tail

WEATHER = ["Cloudy", "Rainy", "Windy", "Snowy"]

# Ship the solver to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Smallest eigenvalue of the factors' correlations that counts as a unique solution.
SINGULAR = 1e-10


def solve_normal_equations(products: np.ndarray, freedom: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors from the cross products of centred
    factors and, last, the outcome; None if they aren't determined."""
    xx, xy, yy = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    scale = np.sqrt(np.diag(xx))
    if freedom < 1 or not np.all(scale > 0):
        return None
    values, vectors = np.linalg.eigh(xx / np.outer(scale, scale))
    if values[0] < SINGULAR:
        return None
    inverse = (vectors / values) @ vectors.T / np.outer(scale, scale)
    coefficients = inverse @ xy
    residual = max(yy - coefficients @ xy, 0.0)
    return coefficients, np.sqrt(residual / freedom * np.diag(inverse))


def fixed_effects(observations: DataFrame, unit: str, outcome: str, factors: Sequence[str]) -> DataFrame:
    """``(factor, coefficient, std_error, observations)`` of the least-squares
    fit ``outcome = a constant per unit + sum of coefficient * factor``.

    Centring every column on its unit's mean removes the constants. What is
    left enters one matrix of cross products, as wide as there are factors
    whatever the number of rows, and only that is solved. Figures are null if
    the solution isn't unique or no degree of freedom remains.
    """
    columns = [*factors, outcome]
    own = Window.partitionBy(unit)
    centred = observations.select(unit, *[(F.col(c) - F.avg(c).over(own)).alias(c) for c in columns])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = centred.groupBy(unit).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"_{i}_{j}") for i, j in pairs]
    )
    total = sums.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("observations"),
        F.count(F.lit(1)).alias("units"),
        F.array(*[F.coalesce(F.sum(f"_{i}_{j}"), F.lit(0.0)) for i, j in pairs]).alias("products"),
    )
    width = len(columns)

    @F.arrow_udf("array<struct<coefficient double, std_error double>>")
    def solved(products: pa.Array, freedom: pa.Array) -> pa.Array:
        rows = []
        for flat, free in zip(products.to_pylist(), freedom.to_pylist()):
            matrix = np.zeros((width, width))
            for (i, j), value in zip(pairs, flat):
                matrix[i, j] = matrix[j, i] = value
            found = solve_normal_equations(matrix, free) or ([None] * width, [None] * width)
            rows.append([{"coefficient": c, "std_error": e} for c, e in zip(*found)])
        return pa.array(rows, pa.list_(pa.struct([("coefficient", pa.float64()), ("std_error", pa.float64())])))

    freedom = F.col("observations") - F.col("units") - len(factors)
    names = F.array(*map(F.lit, factors))
    fits = total.select("observations", F.posexplode(solved("products", freedom)).alias("i", "fit"))
    return fits.where(F.col("i") < len(factors)).select(
        F.get(names, "i").alias("factor"), "fit.coefficient", "fit.std_error", "observations"
    )


def daily_drivers(enriched: DataFrame) -> DataFrame:
    """One observation per restaurant and day: its units relative to the
    restaurant's mean day, and what may have moved them.

    Days need a line with a promotion flag and one with a weather. Restaurants
    that sold nothing on balance are left out.
    """
    known = F.col("weather_condition").isNotNull()
    daily = (
        enriched.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", "date")
        .agg(
            F.coalesce(F.sum("quantity_sold"), F.lit(0)).alias("quantity"),
            F.max("sentiment").alias("sentiment"),
            F.avg((F.col("has_promotion") == 1).cast("double")).alias("promotion"),
            *[F.avg(F.when(known, (F.col("weather_condition") == w).cast("double"))).alias(w) for w in WEATHER],
        )
        .where(F.col("promotion").isNotNull() & F.col(WEATHER[0]).isNotNull())
    )
    mean = F.avg("quantity").over(Window.partitionBy("restaurant_id"))
    weekdays = [(day_name(F.col("date")) == day).cast("double").alias(day) for day in WEEKDAYS[1:]]
    return (
        daily.withColumn("_mean", mean)
        .where("_mean > 0")
        .select("restaurant_id", "date", (F.col("quantity") / F.col("_mean")).alias("units"), "sentiment", "promotion", *WEATHER, *weekdays)
    )


def sales_drivers(enriched: DataFrame) -> DataFrame:
    """The effect of sentiment, promotion, weather and weekday on a day's
    units, each with the others held equal; Sunny and Monday are the base."""
    factors = ["sentiment", "promotion", *WEATHER, *WEEKDAYS[1:]]
    return fixed_effects(daily_drivers(enriched), "restaurant_id", "units", factors)


def _lagged_fits(units: np.ndarray, mood: np.ndarray, days: int) -> tuple[float, float, float] | None:
    """Effect of the past days' mood on units, and the squared residuals
    without and with it; None if the larger fit isn't determined."""
    n = len(units) - days
    past = [series[days - k : days - k + n] for series in (units, mood) for k in range(1, days + 1)]
    y, x = units[days:] - units[days:].mean(), np.stack([p - p.mean() for p in past], axis=1)
    scale = np.sqrt((x * x).sum(axis=0))
    if n < 2 * days + 2 or not np.all(scale > 1e-9 * (1 + np.abs(np.stack(past)).max(axis=1))):
        return None
    x = x / scale
    if np.linalg.svd(x, compute_uv=False)[-1] ** 2 < SINGULAR:
        return None
    residuals = []
    for width in (days, 2 * days):
        coefficients = np.linalg.lstsq(x[:, :width], y, rcond=None)[0]
        error = y - x[:, :width] @ coefficients
        residuals.append(float(error @ error))
    if residuals[1] <= 1e-20 * float(units @ units):
        return None
    return float((coefficients / scale)[days:].sum()), *residuals


def mood_leads_units(series: DataFrame, days: int = 7) -> DataFrame:
    """``(restaurant_id, n, effect, f, p_value, significant)``: whether the
    past ``days`` of sentiment help to predict a restaurant's units beyond its
    own past units.

    ``series`` has one row per restaurant and day without gaps (restaurant_id,
    date, quantity, sentiment). A series holds at most one row per calendar
    day, so each is fitted in one task. Undetermined fits give nulls.
    """

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date")
        units, mood = frame["quantity"].to_numpy(float), frame["sentiment"].to_numpy(float)
        found = _lagged_fits(units, mood, days) if len(units) > 2 * days else None
        row = [frame["restaurant_id"].iloc[0], max(len(units) - days, 0), *(found or (None, None, None))]
        return pd.DataFrame([row], columns=["restaurant_id", "n", "effect", "rss0", "rss1"])

    fits = series.select("restaurant_id", "date", "quantity", "sentiment").groupBy("restaurant_id").applyInPandas(
        fit, "restaurant_id bigint, n bigint, effect double, rss0 double, rss1 double"
    )
    freedom = F.col("n") - 2 * days - 1
    f = (F.col("rss0") - F.col("rss1")) / days / (F.col("rss1") / freedom)
    tested = fits.select("restaurant_id", "n", "effect", F.when(F.col("effect").isNotNull(), f).alias("f"))
    p = F.when(F.col("f").isNotNull(), f_upper_tail(F.col("f"), F.lit(days), freedom))
    return tested.withColumn("p_value", p).withColumn("significant", F.col("p_value") < 0.05)
