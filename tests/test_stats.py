"""Correlation, trend lines and ANOVA, with their degenerate cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sales_signals.functions.stats import pearson_p_value
from sales_signals.operators import stats


def panel(spark, rows):
    return spark.createDataFrame(rows, "quantity bigint, revenue double, sentiment double")


def test_constant_sentiment_gives_null(spark):
    df = panel(spark, [(1, 1.0, 0.0), (2, 3.0, 0.0), (4, 2.0, 0.0)])
    for r in stats.correlation(df).collect():
        assert r["r"] is None and r["p_value"] is None and r["n"] == 3
    labels = stats.interpret_correlation(stats.correlation(df)).collect()
    assert all(r["strength"] is None and r["significant"] is None for r in labels)


def test_p_value_of_the_saved_report(spark):
    row = spark.range(1).select(pearson_p_value(F.lit(-0.2415), F.lit(30)).alias("p")).collect()[0]
    assert row["p"] == pytest.approx(0.1986, abs=5e-5)


def test_two_days_give_p_one(spark):
    df = panel(spark, [(1, 1.0, 0.1), (3, 2.0, 0.5)])
    r = {x["measure"]: x for x in stats.correlation(df).collect()}
    assert r["quantity"]["r"] == pytest.approx(1.0) and r["quantity"]["p_value"] == 1.0


def test_labels_at_thresholds(spark):
    df = spark.createDataFrame([("a", 0.7, 0.01), ("b", 0.0, 0.9), ("c", -0.55, 0.04)],
                               "measure string, r double, p_value double")
    r = {x["measure"]: x for x in stats.interpret_correlation(df).collect()}
    assert r["a"]["strength"] == "strong" and r["a"]["direction"] == "positive" and r["a"]["relevant"]
    assert r["b"]["strength"] == "very weak" and r["b"]["direction"] == "negative" and not r["b"]["significant"]
    assert r["c"]["high_impact"] and r["c"]["relevant"]


def test_trendline_recovers_line(spark):
    df = panel(spark, [(3, 7.0, 1.0), (5, 11.0, 2.0), (7, 15.0, 3.0)])
    r = {x["measure"]: x for x in stats.trendline(df).collect()}
    assert r["revenue"]["slope"] == pytest.approx(4.0) and r["revenue"]["intercept"] == pytest.approx(3.0)
    assert r["quantity"]["r2"] == pytest.approx(1.0)


def test_trendline_constant_measure(spark):
    df = panel(spark, [(3, 7.0, 1.0), (3, 7.0, 2.0)])
    r = stats.trendline(df).where("measure = 'quantity'").collect()[0]
    assert r["slope"] == 0.0 and r["r2"] is None


def test_anova_known_case(spark):
    data = [("a", float(v)) for v in (1, 2, 3)] + [("b", float(v)) for v in (2, 3, 4)] + [("c", float(v)) for v in (6, 7, 8)]
    df = spark.createDataFrame(data, "restaurant_type string, quantity_sold double")
    r = stats.anova(df).collect()[0]
    assert (r["groups"], r["n"]) == (3, 9)
    assert r["f"] == pytest.approx(21.0) and r["p_value"] == pytest.approx(0.001953125, rel=1e-9)
    assert r["significant"]


def test_anova_two_groups_is_squared_t(spark):
    a, b = [1.0, 2.0, 4.0, 7.0], [3.0, 5.0, 6.0, 9.0, 10.0]
    df = spark.createDataFrame([("a", v) for v in a] + [("b", v) for v in b], "restaurant_type string, quantity_sold double")
    f = stats.anova(df).collect()[0]["f"]
    import statistics as st

    na, nb = len(a), len(b)
    sp2 = ((na - 1) * st.variance(a) + (nb - 1) * st.variance(b)) / (na + nb - 2)
    t = (st.mean(a) - st.mean(b)) / (sp2 * (1 / na + 1 / nb)) ** 0.5
    assert f == pytest.approx(t * t, rel=1e-12)


def test_anova_degenerate(spark):
    one = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "restaurant_type string, quantity_sold double")
    assert stats.anova(one).collect()[0]["f"] is None
    flat = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "restaurant_type string, quantity_sold double")
    r = stats.anova(flat).collect()[0]
    assert r["f"] is None and r["p_value"] is None and r["significant"] is None
