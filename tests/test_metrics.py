"""Aggregates, rankings, calendar parts, seasonality and display forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sales_signals.functions.display import money_text
from sales_signals.operators import metrics, quality, seasonality

E_SCHEMA = ("date date, restaurant_id bigint, restaurant_type string, menu_item_name string, meal_type string, "
            "weather_condition string, has_promotion int, quantity_sold bigint, sales decimal(38,2), sentiment double")


def rows(spark, data):
    return spark.createDataFrame(data, E_SCHEMA)


def line(day="2024-01-01", rid=1, rtype="Cafe", item="tea", meal="Lunch", weather="Sunny", promo=0, qty=1,
         sales="1.00", sentiment=0.0):
    return (dt.date.fromisoformat(day), rid, rtype, item, meal, weather, promo, qty,
            Decimal(sales) if sales is not None else None, sentiment)


def test_kpis_on_empty_table(spark):
    r = metrics.kpis(rows(spark, [])).collect()[0]
    assert r["total_sales"] == Decimal("0.00") and r["total_quantity"] == 0
    assert r["avg_sentiment"] is None and r["unique_items"] == 0


def test_null_weather_left_out_of_weather_but_kept_in_kpis(spark):
    df = rows(spark, [line(weather=None, sales="5.00"), line(weather="Rainy", sales="2.00")])
    assert [r["weather_condition"] for r in metrics.weather_sales(df).collect()] == ["Rainy"]
    assert metrics.kpis(df).collect()[0]["total_sales"] == Decimal("7.00")


def test_top_items_tie_at_cut_off(spark):
    data = [line(item=f"item{i:02d}", qty=100 - i) for i in range(9)] + [line(item="b", qty=5), line(item="a", qty=5)]
    top = metrics.top_items(rows(spark, data)).orderBy("rank").collect()
    assert len(top) == 10 and top[-1]["menu_item_name"] == "a" and top[-1]["rank"] == 10


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v int")
    r = quality.describe(df, ["v"]).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)
    assert r["count"] == 4 and r["std"] == pytest.approx(4.0824829, rel=1e-6)


def test_describe_column_without_values(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "a double, b int")
    r = {x["column_name"]: x for x in quality.describe(df, ["a", "b"]).collect()}
    assert r["a"]["count"] == 0 and r["a"]["mean"] is None and r["a"]["q1"] is None
    assert r["b"]["std"] == pytest.approx(0.70710678, rel=1e-6)


def test_calendar_pairs_calendar_year_with_iso_week(spark):
    df = rows(spark, [line(day="2024-12-30")])
    r = seasonality.add_calendar(df).collect()[0]
    assert (r["day_name"], r["month_name"], r["month_abbr"], r["month"], r["year"], r["week"]) == (
        "Monday", "December", "Dec", 12, 2024, 1)


def test_type_stats_round_half_to_even(spark):
    df = rows(spark, [line(qty=0), line(qty=0), line(qty=0), line(qty=0), line(qty=0), line(qty=0), line(qty=0),
                      line(qty=1)])
    r = metrics.type_stats(df).collect()[0]
    assert r["mean"] == 0.12


def test_weekday_sales_and_extremes(spark):
    df = rows(spark, [line(day="2024-01-01", sales="100.00"), line(day="2024-01-02", sales="150.00")])
    weekly = seasonality.weekday_sales(df).orderBy("day_of_week").collect()
    assert [r["day_name"] for r in weekly][:2] == ["Monday", "Tuesday"] and len(weekly) == 7
    assert sum(r["sales"] is None for r in weekly) == 5
    ext = seasonality.weekday_extremes(seasonality.weekday_sales(df)).collect()[0]
    assert (ext["best_day"], ext["worst_day"], ext["variation_pct"]) == ("Tuesday", "Monday", 50.0)


def test_weekday_extremes_without_sales(spark):
    ext = seasonality.weekday_extremes(seasonality.weekday_sales(rows(spark, []))).collect()[0]
    assert ext["best_day"] is None and ext["variation_pct"] is None


def test_matrix_cells_null_against_zero(spark):
    df = rows(spark, [line(day="2024-01-01", rtype="Cafe", sales=None, qty=None),
                      line(day="2024-02-06", rtype="Cafe", sales="3.00", qty=4)])
    wk = seasonality.weekday_type_matrix(df).collect()[0]
    assert wk["monday"] == Decimal("0.00") and wk["tuesday"] == Decimal("3.00") and wk["friday"] is None
    mo = seasonality.month_type_matrix(df).collect()[0]
    assert mo["jan"] == 0.0 and mo["feb"] == 4.0 and mo["dec"] == 0.0
    best = seasonality.best_month_per_type(seasonality.month_type_matrix(df)).collect()[0]
    assert (best["month_abbr"], best["mean"]) == ("Feb", 4.0)


def test_best_month_ties_go_to_january(spark):
    df = rows(spark, [line(day="2024-01-01", qty=2), line(day="2024-03-01", qty=2)])
    best = seasonality.best_month_per_type(seasonality.month_type_matrix(df)).collect()[0]
    assert best["month_abbr"] == "Jan"


def test_type_revenue_gap_cases(spark):
    none = metrics.type_revenue_gap(metrics.type_totals(rows(spark, []))).collect()[0]
    assert none["best_type"] is None and none["gap"] is None
    one = metrics.type_revenue_gap(metrics.type_totals(rows(spark, [line(sales="4.00")]))).collect()[0]
    assert one["best_type"] == one["worst_type"] == "Cafe" and one["gap"] == Decimal("0.00")
    tie = rows(spark, [line(rtype="B", sales="4.00"), line(rtype="A", sales="4.00"), line(rtype="C", sales="1.00")])
    r = metrics.type_revenue_gap(metrics.type_totals(tie)).collect()[0]
    assert (r["best_type"], r["worst_type"], r["gap"]) == ("A", "C", Decimal("3.00"))


def test_meal_share_adds_up_and_zero_total(spark):
    df = rows(spark, [line(meal="Lunch", sales="3.00"), line(meal="Dinner", sales="1.00")])
    shares = metrics.meal_share(df).collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    zero = metrics.meal_share(rows(spark, [line(sales="0.00")])).collect()[0]
    assert zero["share"] is None


def test_type_ranking_type_without_values_ranks_last(spark):
    df = rows(spark, [line(rtype="A", qty=3), line(rtype="B", qty=None), line(rtype="C", qty=5)])
    r = {x["restaurant_type"]: x for x in metrics.type_ranking(df).collect()}
    assert r["C"]["rank"] == 1 and r["C"]["is_best"] and r["B"]["rank"] == 3 and r["B"]["is_worst"]


def test_box_stats_whiskers_and_outliers(spark):
    data = [line(qty=q) for q in (1, 2, 3, 4, 100)]
    r = metrics.box_stats(rows(spark, data)).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 4.0, 1)
    assert r["global_mean"] == pytest.approx(22.0)


def test_group_stats_one_scan_per_dimension_value(spark):
    df = rows(spark, [line(promo=1, sales="2.00"), line(promo=1, sales="4.00"), line(promo=None, sales="9.00")])
    g = {(r["dimension"], r["value"]): r for r in metrics.group_stats(df).collect()}
    assert g[("has_promotion", "1")]["mean"] == 3.0 and ("has_promotion", None) not in g
    assert g[("meal_type", "Lunch")]["count"] == 3


def test_dimension_values_sort_as_text(spark):
    df = rows(spark, [line(rid=10), line(rid=2), line(rid=None)])
    vals = quality.dimension_values(df).where("dimension = 'restaurant_id'").orderBy("position").collect()
    assert [v["value"] for v in vals] == ["10", "2"]


def test_required_columns_fail_naming_missing(spark):
    df = spark.createDataFrame([(1,)], "quantity_sold int")
    with pytest.raises(ValueError, match="sentiment"):
        quality.required_columns(df)


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("-1.00"),), (None,), (Decimal("0.125"),)],
                               "m decimal(12,3)")
    got = [r[0] for r in df.select(money_text(df["m"])).collect()]
    assert got == ["$1,234.50", "$-1.00", None, "$0.12"]


def test_grouped_revenue_adds_up_to_total(spark, small_dir):
    from sales_signals.plans.common import enriched

    e = enriched(spark, small_dir)
    total = metrics.kpis(e).collect()[0]["total_sales"]
    by_rest = metrics.kpis_by(e.where("restaurant_id is not null"), "restaurant_id")
    non_null_total = metrics.kpis(e.where("restaurant_id is not null")).collect()[0]["total_sales"]
    assert sum(r["total_sales"] for r in by_rest.collect()) == non_null_total <= total


def test_approximate_quartiles_stay_within_a_hundredth(spark, odd_dir):
    import numpy as np

    from sales_signals.plans import dashboard

    cal = dashboard.enriched_calendar(spark, odd_dir)
    approx = {r["column_name"]: r for r in dashboard.describe_numeric_approx(spark, odd_dir).collect()}
    for name in ("quantity_sold", "sales", "sentiment", "ticket_id", "week"):
        vals = np.array([float(r[0]) for r in cal.select(name).where(f"{name} is not null").collect()])
        for key, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            got = approx[name][key]
            low, high = np.quantile(vals, [p - 0.01, p + 0.01])
            assert low <= got <= high and got in set(vals), (name, key, got, low, high)


def test_statistics_of_constant_sentiment_and_cancelled_revenue_are_undefined(spark):
    from pyspark.sql import functions as F

    from sales_signals.operators import stats

    rows = [(f"2024-01-{day:02d}", day * 7 + line, f"{day}.{line}0", 0.1 + 0.2, "Cafe", "Lunch")
            for day in range(1, 12) for line in range(day % 4 + 1)]
    df = spark.createDataFrame(rows, "date string, quantity_sold long, sales string, sentiment double, "
                                     "restaurant_type string, meal_type string")
    df = df.withColumn("date", F.to_date("date")).withColumn("sales", F.col("sales").cast("decimal(38,2)"))
    assert {r["r"] for r in stats.correlation(metrics.daily_panel(df)).collect()} == {None}
    assert {r["slope"] for r in stats.trendline(metrics.daily_panel(df)).collect()} == {None}
    sales = spark.createDataFrame([("Lunch", "0.10"), ("Lunch", "0.20"), ("Dinner", "-0.30")], "meal_type string, sales string")
    shares = metrics.meal_share(sales.withColumn("sales", F.col("sales").cast("decimal(38,2)"))).collect()
    assert [r["share"] for r in shares] == [None, None]


def test_boxes_never_sort_the_lines_of_a_group(spark, capsys):
    rows = spark.createDataFrame([(i % 3, i) for i in range(300)], "kind int, units long")
    metrics.boxes(rows, "kind", "units").explain()
    assert "SortAggregate" not in capsys.readouterr().out
