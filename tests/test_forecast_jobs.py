"""The forecasting and approximate jobs, checked against their own parts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sales_signals.operators import forecast
from sales_signals.plans import analysis, dashboard, series
from sales_signals.plans.common import enriched


def test_history_precedes_the_forecast(spark):
    day = dt.date(2024, 1, 1)
    past = spark.createDataFrame([(day + dt.timedelta(i), float(i)) for i in range(40)], "date date, revenue double")
    ahead = spark.createDataFrame([(1, day + dt.timedelta(40), 7.5)], "step int, date date, forecast double")
    rows = forecast.history_with_forecast(past, ahead).orderBy("date").collect()
    assert [r["value"] for r in rows] == [*map(float, range(10, 40)), 7.5]
    assert [r["kind"] for r in rows] == ["history"] * 30 + ["forecast"]


@pytest.mark.parametrize("observed, trend", [(3.0, "up"), (4.0, "down"), (5.0, "down")])
def test_summary_trend_is_strictly_above_the_observed_mean(spark, observed, trend):
    ahead = spark.createDataFrame([(3.0,), (5.0,)], "forecast double")
    (row,) = forecast.forecast_summary(ahead, spark.createDataFrame([(observed,)], "revenue double")).collect()
    assert tuple(row) == (4.0, 5.0, 3.0, observed, trend)


def test_revenue_forecast_follows_the_last_day(spark, small_dir):
    ahead = dashboard.revenue_forecast(spark, small_dir).orderBy("step").collect()
    last = dashboard.revenue_series(spark, small_dir).agg(F.max("date")).first()[0]
    assert [(r["step"], r["date"]) for r in ahead] == [(i, last + dt.timedelta(i)) for i in range(1, 8)]
    both = dashboard.history_with_forecast(spark, small_dir).orderBy("date").collect()
    assert [r["value"] for r in both[30:]] == pytest.approx([r["forecast"] for r in ahead])
    (summary,) = dashboard.forecast_summary(spark, small_dir).collect()
    assert summary["mean"] == pytest.approx(sum(r["forecast"] for r in ahead) / 7)


def test_restaurants_with_a_fit_get_seven_days(spark, small_dir):
    fits = {r["restaurant_id"]: r for r in series.arima_fit(spark, small_dir).collect()}
    fitted = {k for k, r in fits.items() if r["status"] == "ok"}
    assert fitted and all(r["n_obs"] >= 30 for k, r in fits.items() if k in fitted)
    steps = series.arima_forecast(spark, small_dir).groupBy("restaurant_id").agg(F.sort_array(F.collect_list("step")))
    assert {k: s for k, s in steps.collect()} == {k: list(range(1, 8)) for k in fitted}


def test_backtest_scores_every_restaurant_with_a_fit(spark, small_dir):
    naive = {r["restaurant_id"]: r for r in series.naive_backtest_by_restaurant(spark, small_dir).collect()}
    for r in series.arima_backtest_by_restaurant(spark, small_dir).collect():
        if r["restaurant_id"] in naive:
            assert (r["n_train"], r["n_test"]) == naive[r["restaurant_id"]][1:3]
        assert (r["mae"] is not None) == (r["status"] == "ok")


def test_report_has_every_section(spark, small_dir):
    rows = analysis.batch_analysis_report(spark, small_dir).collect()
    value = {(r["section"], r["metric"]): r["value"] for r in rows}
    assert set(value) == {
        *(("correlation", m) for m in ("r_units", "p_units", "r_revenue", "p_revenue")), ("anova", "f"), ("anova", "p"),
        *(("backtest", m) for m in ("mae", "rmse", "mape")), *(("forecast", f"day_{i}") for i in range(1, 8)),
    }
    assert len(rows) == len(value)
    assert all((r["date"] is not None) == (r["section"] == "forecast") for r in rows)
    (anova,) = analysis.anova_units_by_type(spark, small_dir).collect()
    assert value["anova", "f"] == pytest.approx(anova["f"])


def test_approximate_quartiles_are_close_values_of_the_group(spark, small_dir):
    sales = enriched(spark, small_dir).where("restaurant_id IS NOT NULL AND sales IS NOT NULL")
    groups = dict(sales.groupBy("restaurant_id").agg(F.sort_array(F.collect_list(F.col("sales").cast("double")))).collect())
    rows = dashboard.box_stats_approx(spark, small_dir).collect()
    assert {r["restaurant_id"]: r["n"] for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        values = groups[r["restaurant_id"]]
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            low, high = math.floor((p - 0.01) * (len(values) - 1)), math.ceil((p + 0.01) * (len(values) - 1))
            assert r[name] in values[max(low, 0) : high + 1]


def test_approximate_item_count_is_close(spark, small_dir):
    (near,) = dashboard.kpis_approx(spark, small_dir).collect()
    (exact,) = dashboard.kpis(spark, small_dir).collect()
    assert near["total_sales"] == exact["total_sales"]
    assert abs(near["unique_items_approx"] - exact["unique_items"]) <= 0.05 * exact["unique_items"]


def test_the_kitchen_plan_deals_out_the_forecast(spark, small_dir):
    plan = series.kitchen_plan(spark, small_dir).toPandas()
    forecast = series.arima_forecast(spark, small_dir).toPandas().set_index(["restaurant_id", "date"])["forecast"]
    assert len(plan) and not plan.duplicated(["restaurant_id", "date", "item"]).any()
    for key, day in plan.groupby(["restaurant_id", "date"]):
        units = max(forecast[key], 0.0)
        assert day["share"].sum() == pytest.approx(1)
        assert (day["restaurant_units"] == units).all() and day["units"].sum() == pytest.approx(units)
