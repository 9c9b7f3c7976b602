"""The interactive analysis: one filtered view of the enriched table
feeding KPIs, rankings, seasonality, statistical comparisons, a revenue
forecast and a data summary.

Each function takes ``(spark, tables_dir)`` plus the dashboard's choices
as keyword arguments, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import WEEKDAYS
from ..functions.display import money_text
from ..operators import filters, forecast, metrics, quality, seasonality, stats
from ..session import job_folder
from ..sources import sinks
from .common import enriched

# The dashboard's default choices.
DEFAULT_START = "2024-03-01"
DEFAULT_END = "2024-05-31"
DEFAULT_CHOICES = {"restaurant_id": "all", "restaurant_type": "Cafe", "meal_type": "Lunch", "promotion": 1}
FORECAST_HORIZON = 7


def filtered_view(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, **choices) -> DataFrame:
    """Rows of the enriched table passing the date and dimension filters."""
    picks = {**DEFAULT_CHOICES, **choices}
    return filters.filter_dimensions(filters.filter_date_range(enriched(spark, tables_dir), start, end), **picks)


def enriched_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table with English day and month names, month, year and ISO week."""
    return seasonality.add_calendar(enriched(spark, tables_dir))


def filter_date_range(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Enriched rows with start <= date <= end."""
    return filters.filter_date_range(enriched(spark, tables_dir), start, end)


def filter_dimensions(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Enriched rows passing the optional restaurant, type, meal and promotion tests."""
    return filters.filter_dimensions(enriched(spark, tables_dir), **{**DEFAULT_CHOICES, **choices})


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the whole enriched table."""
    return metrics.kpis(enriched(spark, tables_dir))


def kpis_filtered(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, **choices) -> DataFrame:
    """The KPI panel and row count under the dashboard filters."""
    return metrics.kpis_with_count(filtered_view(spark, tables_dir, start, end, **choices))


def kpis_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI panel of every restaurant at once."""
    return metrics.kpis_by(enriched(spark, tables_dir), "restaurant_id")


def revenue_box_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes of line revenue per meal type, restaurant type, promotion and weather."""
    return metrics.boxes_by_dimension(enriched(spark, tables_dir))


def kpis_by_month_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI panel per calendar month and restaurant type."""
    return metrics.kpis_by_month_and_type(enriched(spark, tables_dir))


def like_for_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue growth on a year earlier per month and type, comparable outlets apart."""
    return metrics.like_for_like_growth(enriched(spark, tables_dir))


def kpis_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs with an approximate distinct item count."""
    return metrics.kpis_approx(enriched(spark, tables_dir))


def type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per restaurant type, ranked by revenue."""
    return metrics.type_totals(enriched(spark, tables_dir))


def type_revenue_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst restaurant type by revenue and the gap."""
    return metrics.type_revenue_gap(metrics.type_totals(enriched(spark, tables_dir)))


def format_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue-by-type table with money rendered as dollar text."""
    totals = metrics.type_totals(enriched(spark, tables_dir))
    return totals.select("restaurant_type", money_text(F.col("sales")).alias("sales_text"), "quantity", "rank")


def meal_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per meal type and its share of the total."""
    return metrics.meal_share(enriched(spark, tables_dir))


def promotion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units with and without promotion."""
    return metrics.promotion_impact(enriched(spark, tables_dir))


def weather_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per weather condition, ranked."""
    return metrics.weather_sales(enriched(spark, tables_dir))


def group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue statistics per value of each comparison dimension."""
    return metrics.group_stats(enriched(spark, tables_dir))


def sentiment_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-weighted mean sentiment and revenue per restaurant type."""
    return metrics.sentiment_by_type(enriched(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k items with the most units sold."""
    return metrics.top_items(enriched(spark, tables_dir), k)


def box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue-by-restaurant box statistics with approximate quartiles."""
    return metrics.box_stats_approx(enriched(spark, tables_dir), "restaurant_id", "sales")


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted choices of the dashboard filters."""
    return quality.dimension_values(enriched(spark, tables_dir))


# Numeric columns summarised by the data summary panel.
SUMMARY_COLUMNS = [
    "ticket_id", "line_no", "restaurant_id", "has_promotion", "actual_selling_price", "quantity_sold",
    "sales", "sentiment", "num_posts", "month", "year", "week",
]


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric column, exact quartiles."""
    return quality.describe(enriched_calendar(spark, tables_dir), SUMMARY_COLUMNS)


def describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric column, approximate quartiles."""
    return quality.describe(enriched_calendar(spark, tables_dir), SUMMARY_COLUMNS, approx=True)


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per weekday, seven rows Monday first."""
    return seasonality.weekday_sales(enriched(spark, tables_dir))


def weekday_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst weekday and the variation between them."""
    return seasonality.weekday_extremes(seasonality.weekday_sales(enriched(spark, tables_dir)))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month."""
    return seasonality.monthly_sales(enriched(spark, tables_dir))


def weekday_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant type by weekday matrix of summed revenue."""
    return seasonality.weekday_type_matrix(enriched(spark, tables_dir))


def best_weekday_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type and weekday with the highest summed revenue."""
    return seasonality.best_weekday_type(enriched(spark, tables_dir))


def anova_revenue_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ANOVA of line revenue across the values of each comparison dimension."""
    return stats.anova_by_dimension(enriched(spark, tables_dir))


def correlation_filtered(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                         **choices) -> DataFrame:
    """Correlation of daily revenue and units with sentiment on the filtered rows."""
    daily = metrics.daily_panel(filtered_view(spark, tables_dir, start, end, **choices))
    return stats.correlation_summary(daily)


def revenue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-wide daily revenue over the unfiltered table, gaps filled
    with the previous day's value."""
    panel = metrics.daily_panel(enriched(spark, tables_dir))
    return forecast.regularize_daily(panel.select("date", "revenue"), keys=(), values=("revenue",))


def _revenue_forecast(series: DataFrame, horizon: int) -> DataFrame:
    fits = forecast.fit_series(series, keys=(), value="revenue", horizon=horizon)
    return forecast.forecast_rows(fits, keys=())


def revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Chain-wide daily revenue forecast for 1 to 30 days, ignoring filters."""
    if not 1 <= horizon <= 30:
        raise ValueError("horizon must be between 1 and 30 days")
    return _revenue_forecast(revenue_series(spark, tables_dir), horizon)


def history_with_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 30 days of daily revenue followed by the forecast days."""
    series = revenue_series(spark, tables_dir)
    return forecast.history_with_forecast(series, _revenue_forecast(series, FORECAST_HORIZON))


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and min of the revenue forecast and its trend."""
    panel = metrics.daily_panel(enriched(spark, tables_dir))
    series = forecast.regularize_daily(panel.select("date", "revenue"), keys=(), values=("revenue",))
    return forecast.forecast_summary(_revenue_forecast(series, FORECAST_HORIZON), panel)


def dashboard_session(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                      **choices) -> DataFrame:
    """Every dashboard panel for one set of choices, as one long table
    ``(panel, item, metric, value)``.

    The filtered view is kept in memory while the panels, which all read it,
    are written; the written table is returned. The revenue forecast ignores
    the filters as the dashboard's forecast does.
    """
    view = filtered_view(spark, tables_dir, start, end, **choices).persist()
    panels = []

    def add(name: str, df: DataFrame, item: str | None, measures: list[str]):
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in measures])
        panels.append(
            df.select(F.lit(name).alias("panel"), item_col.alias("item"), F.explode(pairs).alias("_m"))
            .select("panel", "item", "_m.metric", "_m.value")
        )

    add("kpis", metrics.kpis_with_count(view), None,
        ["row_count", "total_sales", "total_quantity", "avg_sentiment", "unique_items"])
    add("top_items", metrics.top_items(view), "menu_item_name", ["rank", "quantity"])
    add("type_totals", metrics.type_totals(view), "restaurant_type", ["rank", "sales", "quantity"])
    gap = metrics.type_revenue_gap(metrics.type_totals(view))
    add("type_revenue_gap", gap.withColumn("item", F.concat_ws(" over ", "best_type", "worst_type")), "item",
        ["best_sales", "worst_sales", "gap"])
    add("meal_share", metrics.meal_share(view), "meal_type", ["rank", "sales", "share"])
    add("promotion_impact", metrics.promotion_impact(view), "promotion", ["sales", "quantity"])
    add("weekday_sales", seasonality.weekday_sales(view), "day_name", ["day_of_week", "sales"])
    extremes = seasonality.weekday_extremes(seasonality.weekday_sales(view))
    add("weekday_extremes", extremes.withColumn("item", F.concat_ws(" over ", "best_day", "worst_day")), "item",
        ["variation_pct"])
    add("weekday_type_matrix", seasonality.weekday_type_matrix(view), "restaurant_type",
        [day.lower() for day in WEEKDAYS])
    best_cell = seasonality.best_weekday_type(view)
    add("best_weekday_type", best_cell.withColumn("item", F.concat_ws(" on ", "restaurant_type", "day_name")), "item",
        ["sales"])
    add("monthly_sales", seasonality.monthly_sales(view), "month", ["sales"])
    add("weather_sales", metrics.weather_sales(view), "weather_condition", ["rank", "sales"])
    add("group_stats", metrics.group_stats(view).withColumn("item", F.concat_ws("=", "dimension", "value")), "item",
        ["rank", "mean", "std", "count", "total"])
    add("anova", stats.anova_by_dimension(view), "dimension", ["groups", "n", "f", "p_value"])
    add("correlation", stats.correlation_summary(metrics.daily_panel(view)), None, ["n", "r_revenue", "r_quantity"])
    add("sentiment_by_type", metrics.sentiment_by_type(view), "restaurant_type", ["rank", "sentiment", "sales"])
    add("summary", quality.describe(seasonality.add_calendar(view), SUMMARY_COLUMNS), "column_name",
        ["count", "mean", "std", "min", "q1", "median", "q3", "max"])
    add("revenue_forecast", revenue_forecast(spark, tables_dir), "date", ["step", "forecast"])
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    picks = [f"{name}={value}" for name, value in sorted({**DEFAULT_CHOICES, **choices}.items())]
    path = job_folder(spark, "dashboard_session", tables_dir, str(start), str(end), *picks) + "/table"
    try:
        sinks.write_table(out, path)
    finally:
        view.unpersist()
    return spark.read.parquet(path)
