"""The batch analysis: trend, correlation, group comparison, seasonality
and an ARIMA backtest and forecast, gathered into one metrics table.

Everything runs on the enriched table built from the raw tables; the fact
rows are reduced to days or groups first and all later work reads those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast, metrics, quality, regression, seasonality, stats
from ..session import job_folder
from ..sources import sinks
from .common import enriched, enriched_columns


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five columns the analysis needs, each marked present; fails
    naming any that are missing. Only schemas are read."""
    return quality.present_columns(spark, enriched_columns(spark, tables_dir))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and date span of the enriched table."""
    return quality.dataset_profile(enriched(spark, tables_dir))


def daily_trend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of daily units with the best and worst day."""
    return metrics.daily_trend_stats(enriched(spark, tables_dir))


def daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units, revenue and mean sentiment, one row per day."""
    return metrics.daily_panel(enriched(spark, tables_dir))


def sentiment_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of daily sentiment with daily units and revenue, with p-values."""
    return stats.correlation(metrics.daily_panel(enriched(spark, tables_dir)))


def interpret_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain labels for the sentiment correlations."""
    return stats.interpret_correlation(sentiment_correlation(spark, tables_dir))


def sentiment_trendline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares lines of daily units and revenue on sentiment."""
    return stats.trendline(metrics.daily_panel(enriched(spark, tables_dir)))


def anova_units_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of units per line across restaurant types."""
    return stats.anova(enriched(spark, tables_dir), "restaurant_type", "quantity_sold")


def sales_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sentiment, promotion, weather and weekday do to an outlet's daily units."""
    return regression.sales_drivers(enriched(spark, tables_dir))


def type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units statistics and revenue per type, rounded as the report prints them."""
    return metrics.type_stats(enriched(spark, tables_dir))


def type_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types ranked by mean units per line."""
    return metrics.type_ranking(enriched(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbers behind the units-by-type box plot."""
    return metrics.box_stats(enriched(spark, tables_dir), "restaurant_type", "quantity_sold")


def month_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type by month-of-year matrix of mean units per line."""
    return seasonality.month_type_matrix(enriched(spark, tables_dir))


def best_month_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each type's month with the highest mean units per line."""
    return seasonality.best_month_per_type(seasonality.month_type_matrix(enriched(spark, tables_dir)))


def units_series(e: DataFrame) -> DataFrame:
    """Chain-wide daily units, gaps filled with the previous day's value."""
    daily = metrics.daily_totals(e).select("date", "quantity")
    return forecast.regularize_daily(daily, keys=(), values=("quantity",))


def metrics_report(e: DataFrame, horizon: int = 7, fit_on: str = "full") -> DataFrame:
    """The batch metrics table ``(section, metric, date, value)``.

    correlation: r and p of daily sentiment with units and revenue;
    anova: f and p of units by restaurant type; backtest: MAE, RMSE and
    MAPE of an ARIMA(5,1,2) fitted on the first 90% of days; forecast:
    the next ``horizon`` days from a fit on the whole series (``fit_on``
    'train' reuses the backtest model instead). A section whose fit
    failed is left out.
    """
    quality.required_columns(e)
    corr = stats.correlation(metrics.daily_panel(e))
    short = {"quantity": "units", "revenue": "revenue"}
    corr_rows = corr.select(
        F.explode(F.array(
            F.struct(F.concat(F.lit("r_"), F.element_at(F.create_map(*[F.lit(x) for kv in short.items() for x in kv]), F.col("measure"))).alias("metric"), F.col("r").alias("value")),
            F.struct(F.concat(F.lit("p_"), F.element_at(F.create_map(*[F.lit(x) for kv in short.items() for x in kv]), F.col("measure"))).alias("metric"), F.col("p_value").alias("value")),
        )).alias("_m")
    ).select(F.lit("correlation").alias("section"), "_m.metric", F.lit(None).cast("date").alias("date"), "_m.value")
    an = stats.anova(e, "restaurant_type", "quantity_sold")
    anova_rows = an.select(F.explode(F.array(
        F.struct(F.lit("f").alias("metric"), F.col("f").alias("value")),
        F.struct(F.lit("p").alias("metric"), F.col("p_value").alias("value")),
    )).alias("_m")).select(F.lit("anova").alias("section"), "_m.metric", F.lit(None).cast("date").alias("date"), "_m.value")

    series = units_series(e)
    split = forecast.chronological_split(series, keys=())
    back_fit = forecast.fit_series(split, keys=(), value="quantity", train_only=True)
    scores = forecast.arima_backtest(back_fit, keys=()).where(F.col("status") == "ok")
    back_rows = scores.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("mae", "rmse", "mape")]
    )).alias("_m")).select(F.lit("backtest").alias("section"), "_m.metric", F.lit(None).cast("date").alias("date"), "_m.value")

    if fit_on == "train":
        fc_source = forecast.fit_series(split.where(F.col("split") == "train"), keys=(), value="quantity", horizon=horizon)
    else:
        fc_source = forecast.fit_series(series, keys=(), value="quantity", horizon=horizon)
    fc = forecast.forecast_rows(fc_source, keys=())
    fc_rows = fc.select(
        F.lit("forecast").alias("section"),
        F.concat(F.lit("day_"), F.col("step").cast("string")).alias("metric"),
        "date",
        F.col("forecast").alias("value"),
    )
    return corr_rows.unionByName(anova_rows).unionByName(back_rows).unionByName(fc_rows)


def batch_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the batch metrics table, write it under the session's output
    folder and return the written table."""
    quality.present_columns(spark, enriched_columns(spark, tables_dir))  # before any work
    report = metrics_report(enriched(spark, tables_dir))
    out = job_folder(spark, "metrics_report", tables_dir) + "/table"
    sinks.write_table(report, out)
    return spark.read.parquet(out)
