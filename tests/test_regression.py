"""Least squares with a constant per unit against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from sales_signals.operators import regression
from sales_signals.plans import analysis

FIELDS = "unit string, y double, a double, b double, row int"


def dense(rows, factors=("a", "b")):
    """Coefficients and errors with one column of ones for each unit."""
    units = sorted({r[0] for r in rows})
    y = np.array([r[1] for r in rows])
    x = np.array([[*r[2 : 2 + len(factors)], *(r[0] == u for u in units)] for r in rows], float)
    coefficients, *_ = np.linalg.lstsq(x, y, rcond=None)
    residual = y - x @ coefficients
    errors = np.sqrt(residual @ residual / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    return {f: (coefficients[i], errors[i]) for i, f in enumerate(factors)}


def fitted(spark, rows):
    found = regression.fixed_effects(spark.createDataFrame(rows, FIELDS), "unit", "y", ["a", "b"]).collect()
    return {r["factor"]: (r["coefficient"], r["std_error"]) for r in found}, {r["observations"] for r in found}


def test_equals_a_dense_solution(spark):
    draw = np.random.default_rng(5)
    rows = []
    for unit, level in zip("uvwx", (0.0, 1e3, -50.0, 7.0)):
        for _ in range(int(draw.integers(1, 40))):
            a, b = draw.normal(level, 2), draw.integers(0, 2)
            rows.append((unit, float(level + 3 * a - 2 * b + draw.normal()), float(a), float(b), 0))
    found, sizes = fitted(spark, rows)
    assert sizes == {len(rows)}
    for factor, expected in dense(rows).items():
        assert found[factor] == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("rows", [
    [],
    [("u", 1.0, 1.0, 2.0, 0), ("u", 2.0, 3.0, 1.0, 0), ("v", 2.0, 1.0, 5.0, 0)],
    [("u", float(i * i), float(i), 2.0 * i, 0) for i in range(20)],
    [("u", float(i * i), float(i), 1.0, 0) for i in range(20)],
], ids=["none", "no freedom", "collinear", "constant"])
def test_undetermined_fits_are_null(spark, rows):
    found, sizes = fitted(spark, rows)
    assert found == {"a": (None, None), "b": (None, None)} and sizes == {len(rows)}


def test_drivers_of_the_sample_sales(spark, small_dir):
    rows = analysis.sales_drivers(spark, small_dir).collect()
    assert [r["factor"] for r in rows] == [
        "sentiment", "promotion", "Cloudy", "Rainy", "Windy", "Snowy",
        "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday",
    ]
    daily = regression.daily_drivers(analysis.enriched(spark, small_dir)).toPandas()
    factors = [r["factor"] for r in rows]
    expected = dense([(r.restaurant_id, r.units, *(r[f] for f in factors)) for _, r in daily.iterrows()], factors)
    for r in rows:
        assert (r["coefficient"], r["std_error"]) == pytest.approx(expected[r["factor"]], rel=1e-7)
        assert r["observations"] == len(daily)


def by_hand(y, s):
    """Effect and F of the past week's ``s`` on ``y`` by plain least squares."""
    target = y[7:]
    lags = [[1.0, *(y[d - k] for k in range(1, 8)), *(s[d - k] for k in range(1, 8))] for d in range(7, len(y))]
    rss = []
    for width in (8, 15):
        x = np.array(lags)[:, :width]
        coefficients = np.linalg.lstsq(x, target, rcond=None)[0]
        rss.append(((target - x @ coefficients) ** 2).sum())
    return coefficients[8:].sum(), (rss[0] - rss[1]) / 7 / (rss[1] / (len(target) - 15))


def test_past_mood_against_plain_least_squares(spark):
    draw = np.random.default_rng(2)
    mood = draw.normal(size=120)
    led = 100 + np.array([0.0, *(20 * mood[:-1])]) + draw.normal(size=120)
    series = {1: (led, mood), 2: (draw.normal(50, 9, 120), mood), 3: (led[:22], mood[:22]), 4: (led[:5], mood[:5]),
              5: (led, mood * 0), 6: (np.full(60, 3.0), mood[:60]), 7: (led[:23], mood[:23])}
    rows = [(r, f"2024-{1 + d // 28:02}-{1 + d % 28:02}", float(a), float(b)) for r, (y, s) in series.items() for d, (a, b) in enumerate(zip(y, s))]
    table = spark.createDataFrame(rows, "restaurant_id bigint, date string, quantity double, sentiment double")
    found = {r["restaurant_id"]: r for r in regression.mood_leads_units(table).collect()}
    assert {r: row["n"] for r, row in found.items()} == {1: 113, 2: 113, 3: 15, 4: 0, 5: 113, 6: 53, 7: 16}
    for r in (1, 2, 7):
        assert (found[r]["effect"], found[r]["f"]) == pytest.approx(by_hand(*series[r]), rel=1e-6)
    assert found[1]["significant"] and found[1]["p_value"] < 1e-9 and not found[2]["significant"]
    for r in (3, 4, 5, 6):
        assert tuple(found[r])[2:] == (None, None, None, None)
