"""Per-series jobs: daily totals, gap-free series, backtests, correlation
per restaurant and ARIMA fits and forecasts for many series in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import item_key
from ..operators import forecast, metrics, regression, stats
from . import etl
from .common import enriched, materialized

RESTAURANT = ("restaurant_id",)
ITEM = ("menu_item_name",)


def daily_totals_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per restaurant and observed day."""
    return metrics.daily_totals(enriched(spark, tables_dir), RESTAURANT)


def daily_totals_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per menu item and observed day."""
    return metrics.daily_totals(enriched(spark, tables_dir), ITEM)


def regularize_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily series per restaurant, missing days carrying the previous values."""
    return forecast.regularize_daily(daily_totals_by_restaurant(spark, tables_dir), RESTAURANT)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's regular series split 90 / 10 by time."""
    series = regularize_daily(spark, tables_dir)
    return forecast.chronological_split(series, RESTAURANT).select("restaurant_id", "date", "quantity", "split")


def naive_backtest_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-value forecast of daily units scored per restaurant."""
    return forecast.naive_backtest(chronological_split(spark, tables_dir), RESTAURANT)


def correlation_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment correlation with each restaurant's daily units and revenue.

    Every line of a day carries the chain-wide sentiment of that day, so
    the restaurant's daily rows take it from the same aggregate that sums
    its units and revenue; no join is needed."""
    e = enriched(spark, tables_dir).where(F.col("restaurant_id").isNotNull())
    daily = e.groupBy("restaurant_id", "date").agg(
        metrics.count_sum("quantity_sold").alias("quantity"),
        metrics.money_sum("sales").alias("revenue"),
        F.max("sentiment").alias("sentiment"),
    )
    return stats.correlation(daily.drop("date"), keys=RESTAURANT)


def _restaurant_fits(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Full-series fits of every restaurant, fitted once and shared by the
    fit report and the forecasts."""
    def build() -> DataFrame:
        return forecast.fit_series(regularize_daily(spark, tables_dir), RESTAURANT, "quantity", horizon)

    return materialized(spark, "restaurant_fits", tables_dir, build, f"horizon={horizon}")


def arima_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA(5,1,2) fit of every restaurant's regular daily units series."""
    fits = _restaurant_fits(spark, tables_dir)
    return fits.select("restaurant_id", "n_obs", "status", "ar", "ma", "sigma2", "loglik", "aic", "bic")


def arima_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Seven-day unit forecasts of every restaurant from its full-series fit."""
    return forecast.forecast_rows(_restaurant_fits(spark, tables_dir, horizon), RESTAURANT)


def arima_backtest_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA(5,1,2) fitted on each restaurant's first 90% of days, scored on the rest."""
    split = forecast.chronological_split(regularize_daily(spark, tables_dir), RESTAURANT)
    fits = forecast.fit_series(split, RESTAURANT, "quantity", train_only=True)
    return forecast.arima_backtest(fits, RESTAURANT)


def item_demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Seven-day unit forecasts for every menu item with an 'ok' fit."""
    daily = daily_totals_by_item(spark, tables_dir)
    series = forecast.regularize_daily(daily, ITEM)
    fits = forecast.fit_series(series, ITEM, "quantity", horizon)
    return forecast.forecast_rows(fits, ITEM, with_status=True)


def sentiment_leads_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the past week's sentiment helps to predict each restaurant's units."""
    mood = etl.daily_sentiment(spark, tables_dir).select("date", "sentiment")
    series = regularize_daily(spark, tables_dir).join(mood, "date", "left").fillna(0.0, ["sentiment"])
    return regression.mood_leads_units(series)


def kitchen_plan(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Units of each dish that every restaurant should prepare on the forecast
    days: its forecast, dealt by what it sold in its last ``days``.

    Lines are reduced to one row per restaurant and dish before they meet the
    forecast.
    """
    lines = enriched(spark, tables_dir).where(F.col("restaurant_id").isNotNull())
    last = lines.groupBy("restaurant_id").agg(F.max("date").alias("last"))
    recent = lines.join(last, "restaurant_id").where(F.col("date") > F.date_sub("last", days))
    sold = (
        recent.where(F.col("menu_item_name").isNotNull())
        .groupBy("restaurant_id", item_key(F.col("menu_item_name")).alias("item"))
        .agg(F.sum("quantity_sold").alias("sold"))
        .where("sold > 0")
    )
    share = F.col("sold") / F.sum("sold").over(Window.partitionBy("restaurant_id"))
    mix = sold.select("restaurant_id", "item", share.alias("share"))
    planned = arima_forecast(spark, tables_dir).select(
        "restaurant_id", "date", F.greatest("forecast", F.lit(0.0)).alias("restaurant_units")
    )
    return planned.join(mix, "restaurant_id").select(
        "restaurant_id", "date", "item", "share", "restaurant_units", (F.col("restaurant_units") * F.col("share")).alias("units")
    )
