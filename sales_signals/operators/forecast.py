"""Daily series preparation, backtests and grouped ARIMA forecasts.

Every operator takes ``keys`` so that many series (per restaurant, per
item) are handled in one job; ``keys=()`` is a single chain-wide series.
Windows are partitioned by the series keys over rows already reduced to
days, so a partition holds at most one row per calendar day of a series,
however many sale lines feed it.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from . import arima

# Ship the per-series fitting code to the Python workers by value.
cloudpickle.register_pickle_by_value(arima)

_SERIES = "_series"
#: Days of series that a task fits side by side.
FRAME_ROWS = 200_000


def _keyed(df: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_SERIES, F.lit(0)), [_SERIES]


def regularize_daily(daily: DataFrame, keys: tuple[str, ...] = ("restaurant_id",),
                     values: tuple[str, ...] = ("quantity", "revenue")) -> DataFrame:
    """Every day from each series' first to its last observed day.

    A missing day repeats the latest earlier observed day's values (not 0)
    and has ``filled`` true. Each observed day expands into itself and the
    missing days up to the next observed day, found with one ``lead``, so
    no calendar spine is joined.
    """
    df, k = _keyed(daily, keys)
    w = Window.partitionBy(*k).orderBy("date")
    with_next = df.select(*k, "date", *values, F.lead("date").over(w).alias("_next"))
    stop = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date"))
    rows = with_next.select(*k, "date", *values, F.explode(F.sequence(F.col("date"), stop)).alias("_day"))
    out = rows.select(*k, F.col("_day").alias("date"), *values, (F.col("_day") != F.col("date")).alias("filled"))
    return out.drop(_SERIES) if not keys else out


def chronological_split(series: DataFrame, keys: tuple[str, ...] = ("restaurant_id",),
                        fraction: float = 0.9) -> DataFrame:
    """Label each series' first floor(fraction * n) days 'train' and the
    rest 'test'; the floor is taken exactly, in decimal arithmetic."""
    df, k = _keyed(series, keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*k))
    pos = F.row_number().over(Window.partitionBy(*k).orderBy("date"))
    cut = F.floor(F.lit(decimal.Decimal(str(fraction))) * n)
    out = df.withColumn("split", F.when(pos <= cut, "train").otherwise("test"))
    return out.drop(_SERIES) if not keys else out


def score_forecast(rows: DataFrame, keys: list[str], actual: str = "actual", predicted: str = "forecast") -> DataFrame:
    """MAE, RMSE and MAPE per series over rows of (actual, forecast).

    MAPE skips days where actual and error are both 0 and is null when an
    actual is 0 with a non-zero error, or when no day is left.
    """
    y = F.col(actual).cast("double")
    e = y - F.col(predicted).cast("double")
    zero_bad = F.count_if((y == 0) & (e != 0)) > 0
    ape = F.when(~((y == 0) & (e == 0)), F.abs(e / F.when(y != 0, y)) * 100)
    return rows.groupBy(*keys).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(zero_bad, F.lit(None).cast("double")).otherwise(F.avg(ape)).alias("mape"),
    )


def naive_backtest(split: DataFrame, keys: tuple[str, ...] = ("restaurant_id",), value: str = "quantity") -> DataFrame:
    """Score the last-value forecast: every test day is predicted by the
    last train day's value. Series without train or test days are absent."""
    df, k = _keyed(split, keys)
    w = Window.partitionBy(*k).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_train = F.last(F.when(F.col("split") == "train", F.col(value)), ignorenulls=True).over(w)
    rows = df.withColumn("forecast", last_train)
    counts = rows.groupBy(*k).agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    scores = score_forecast(rows.where(F.col("split") == "test").withColumnRenamed(value, "actual"), k)
    out = counts.where((F.col("n_train") > 0) & (F.col("n_test") > 0)).join(scores, k)
    out = out.select(*k, "n_train", "n_test", "mae", "rmse", "mape")
    return out.drop(_SERIES) if not keys else out


FIT_FIELDS = "status string, ar array<double>, ma array<double>, sigma2 double, loglik double, aic double, bic double"


def fit_series(series: DataFrame, keys: tuple[str, ...] = ("restaurant_id",), value: str = "quantity",
               horizon: int = 7, order: tuple[int, int, int] = (5, 1, 2), train_only: bool = False) -> DataFrame:
    """Fit ARIMA ``order`` to every series and forecast ``horizon`` days.

    One row per series with the fit (status 'too_short' below 30 days,
    'constant', 'failed' or 'ok'), the last fitted date and the forecast
    array. With ``train_only`` the model is fitted on the 'train' rows of
    a ``chronological_split`` and forecasts all 'test' days in one run.
    A series has at most one row per day; a failed fit is reported as a status
    and never fails the job. Tasks fit many series side by side.
    """
    df, k = _keyed(series, keys)
    key_types = ", ".join(f"{name} {df.schema[name].dataType.simpleString()}" for name in k)
    schema = (
        f"{key_types}, n_obs bigint, n_train bigint, n_test bigint, {FIT_FIELDS}, last_date date, "
        "forecast array<double>, actual array<double>"
    )
    key_names = list(k)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in _whole_series(frames, key_names):
            yield arima.fit_frame(whole, key_names, value, horizon, order, train_only)

    days = [F.unix_date("date").alias("date"), F.col(value).cast("double").alias(value)]
    if train_only:
        days.append((F.col("split") == "train").alias("train"))
    # One task per few series: an explicit partition count keeps the
    # adaptive planner from merging the small shuffle into a single task.
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism * 4)
    spread = df.select(*k, *days).repartition(parts, *k).sortWithinPartitions(*k)
    out = spread.mapInPandas(run, schema)
    return out.drop(_SERIES) if not keys else out


def _whole_series(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of about ``FRAME_ROWS`` rows without a series in two of them,
    from frames sorted by ``keys``."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= FRAME_ROWS:
            rows = pd.concat(held, ignore_index=True)
            last = rows.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            cut = int(np.searchsorted(last, last[-1]))
            if cut:
                yield rows[:cut]
            held = [rows[cut:]]
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def forecast_rows(fits: DataFrame, keys: tuple[str, ...] = ("restaurant_id",), with_status: bool = False) -> DataFrame:
    """``(keys..., step, date, forecast)`` rows of the fits with status
    'ok'; ``with_status`` appends the status column."""
    ok = fits.where((F.col("status") == "ok") & F.col("forecast").isNotNull())
    exploded = ok.select(*keys, "last_date", "status", F.posexplode("forecast").alias("_i", "forecast"))
    return exploded.select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("step"),
        F.date_add("last_date", (F.col("_i") + 1).cast("int")).alias("date"),
        "forecast",
        *(["status"] if with_status else []),
    )


def arima_backtest(fits: DataFrame, keys: tuple[str, ...] = ("restaurant_id",)) -> DataFrame:
    """Scores of train-only fits against their test days; null scores for
    series whose fit is not 'ok'; series without test days are absent."""
    df, k = _keyed(fits, keys)
    with_test = df.where(F.col("n_test") > 0)
    pairs = with_test.where(F.col("status") == "ok").select(
        *k, F.explode(F.arrays_zip(F.col("actual").alias("actual"), F.col("forecast").alias("forecast"))).alias("_p")
    ).select(*k, "_p.actual", "_p.forecast")
    scores = score_forecast(pairs, k)
    out = with_test.select(*k, "n_train", "n_test", "status").join(scores, k, "left").select(
        *k, "n_train", "n_test", "status", "mae", "rmse", "mape"
    )
    return out.drop(_SERIES) if not keys else out


def history_with_forecast(series: DataFrame, forecast: DataFrame, value: str = "revenue", last: int = 30) -> DataFrame:
    """The last ``last`` days of a single series, tagged 'history',
    followed by its forecast rows, tagged 'forecast'."""
    recent = series.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("date"))))
    hist = recent.where(F.col("_r") <= last).select("date", F.lit("history").alias("kind"),
                                                   F.col(value).cast("double").alias("value"))
    fc = forecast.select("date", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    return hist.unionByName(fc)


def forecast_summary(forecast: DataFrame, observed: DataFrame, value: str = "revenue") -> DataFrame:
    """Mean, max and min of a forecast, the mean of the observed days and
    whether the forecast mean is strictly above it ('up') or not ('down').

    Both inputs are stacked into one frame and reduced in one aggregate."""
    rows = forecast.select(F.col("forecast").cast("double").alias("_f"), F.lit(None).cast("double").alias("_o")).unionByName(
        observed.select(F.lit(None).cast("double").alias("_f"), F.col(value).cast("double").alias("_o"))
    )
    out = rows.agg(
        F.avg("_f").alias("mean"), F.max("_f").alias("max"), F.min("_f").alias("min"),
        F.avg("_o").alias("observed_mean"),
    )
    return out.withColumn("trend", F.when(F.col("mean") > F.col("observed_mean"), "up").otherwise("down"))
