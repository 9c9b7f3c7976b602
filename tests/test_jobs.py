"""Jobs that keep tables of their own, and the dashboard's panels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sales_signals.operators import metrics, quality, stats
from sales_signals.plans import analysis, dashboard, etl

LINES = "ticket_id bigint, line_no int, quantity_sold bigint, loaded_at timestamp_ntz"


def line(ticket, number, quantity, day):
    return ticket, number, quantity, dt.datetime(2024, 1, day)


def test_curated_lines_keep_what_earlier_exports_brought(spark, tmp_path):
    path = str(tmp_path / "curated")
    first = spark.createDataFrame([line(1, 1, 5, 1), line(1, 2, 7, 1), line(1, 2, 7, 1)], LINES)
    second = spark.createDataFrame([line(1, 2, 9, 3), line(2, 1, 4, 3)], LINES)
    stale = spark.createDataFrame([line(1, 2, 8, 2)], LINES)
    assert etl.merge_curated(first, path).count() == 2
    etl.merge_curated(second, path)
    for repeat in (second, stale, first):
        rows = etl.merge_curated(repeat, path).collect()
        assert {(r["ticket_id"], r["line_no"]): r["quantity_sold"] for r in rows} == {(1, 1): 5, (1, 2): 9, (2, 1): 4}
        assert len(rows) == 3


def test_dimension_figures_combine_all_rows_of_a_value(spark):
    rows = [("x", "p", Decimal("1.00")), ("x", "q", Decimal("2.00")), ("x", None, Decimal("6.00")), ("y", "p", None),
            (None, "q", Decimal("4.00")), ("z", "p", Decimal("0.10")), ("z", "q", Decimal("0.10")), ("z", "q", Decimal("0.10"))]
    df = spark.createDataFrame(rows, "a string, b string, sales decimal(38,2)")
    got = {(r["dimension"], r["value"]): r for r in metrics.group_stats(df, ["a", "b"]).collect()}
    assert set(got) == {("a", "x"), ("a", "y"), ("a", "z"), ("b", "p"), ("b", "q")}
    x = got["a", "x"]
    assert (x["mean"], x["count"], x["total"], x["rank"]) == (3.0, 3, Decimal("9.00"), 1)
    assert x["std"] == pytest.approx(7 ** 0.5)
    y = got["a", "y"]
    assert (y["mean"], y["std"], y["count"], y["total"], y["rank"]) == (None, None, 0, Decimal("0.00"), 3)
    assert got["a", "z"]["std"] == 0.0


def test_constant_groups_have_no_anova(spark):
    rows = [(g, v) for g, v in (("x", 0.1), ("y", 0.7)) for _ in range(7)]
    (row,) = stats.anova_by_dimension(spark.createDataFrame(rows, "a string, sales double"), ["a"]).collect()
    assert row["groups"] == 2 and row["n"] == 14 and row["f"] is None


def test_dashboard_has_every_panel(spark, small_dir):
    rows = dashboard.dashboard_session(spark, small_dir, restaurant_type="all", meal_type="all", promotion="all").collect()
    value = {(r["panel"], r["item"], r["metric"]): r["value"] for r in rows}
    assert {r["panel"] for r in rows} == {
        "kpis", "top_items", "type_totals", "type_revenue_gap", "meal_share", "promotion_impact", "weekday_sales",
        "weekday_extremes", "weekday_type_matrix", "best_weekday_type", "monthly_sales", "weather_sales", "group_stats",
        "anova", "correlation", "sentiment_by_type", "summary", "revenue_forecast",
    }
    total = value["kpis", None, "total_sales"]
    assert value["summary", "ticket_id", "count"] == value["kpis", None, "row_count"]
    assert sum(v for (p, _, m), v in value.items() if p == "monthly_sales" and m == "sales") == pytest.approx(total)
    assert sum(v for (p, _, m), v in value.items() if p == "meal_share" and m == "share") == pytest.approx(1)
    sales = [v for (p, _, m), v in value.items() if p == "type_totals" and m == "sales"]
    (gap,) = [v for (p, _, m), v in value.items() if p == "type_revenue_gap" and m == "gap"]
    assert gap == pytest.approx(max(sales) - min(sales))
    (best,) = [v for (p, _, _), v in value.items() if p == "best_weekday_type"]
    assert best == max(v for (p, _, _), v in value.items() if p == "weekday_type_matrix" and v is not None)


def test_large_ids_keep_their_digits(spark):
    ids = spark.range(7_000_000_000_000, 7_000_000_010_001).select(F.col("id").alias("ticket_id"))
    (row,) = quality.describe(ids).collect()
    assert row["mean"] == 7_000_000_005_000.0 and row["median"] == 7_000_000_005_000.0
    assert row["std"] == pytest.approx((10_001 * 10_002 / 12) ** 0.5, rel=1e-12)


@pytest.fixture
def folder_without_rows(spark, small_dir, tmp_path):
    for name in ("pos_lines", "social_posts", "lexicon"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_statistics_of_an_empty_table_have_all_their_rows(spark, folder_without_rows):
    found = analysis.sentiment_correlation(spark, folder_without_rows).collect()
    assert sorted(map(tuple, found)) == [("quantity", 0, None, None), ("revenue", 0, None, None)]
    found = analysis.sentiment_trendline(spark, folder_without_rows).collect()
    assert sorted(map(tuple, found)) == [("quantity", None, None, None), ("revenue", None, None, None)]
    assert [tuple(r) for r in analysis.anova_units_by_type(spark, folder_without_rows).collect()] == [(0, 0, None, None, None)]
    found = dashboard.anova_revenue_by_dimension(spark, folder_without_rows).collect()
    assert {tuple(r) for r in found} == {(d, 0, 0, None, None, None) for d in metrics.DIMENSIONS}
    assert dashboard.revenue_box_by_dimension(spark, folder_without_rows).count() == 0


def test_all_missing_columns_are_named(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/pos_lines.parquet").drop("quantity_sold", "restaurant_type")
    lines.write.parquet(str(tmp_path / "pos_lines.parquet"))
    with pytest.raises(ValueError, match="quantity_sold, sales, restaurant_type"):
        analysis.required_columns(spark, str(tmp_path))
