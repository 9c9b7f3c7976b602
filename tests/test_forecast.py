"""Series preparation, backtests and the grouped ARIMA fits."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from sales_signals.operators import arima, forecast


def daily(spark, rows):
    return spark.createDataFrame([(k, dt.date.fromisoformat(d), q, float(q)) for k, d, q in rows],
                                 "restaurant_id bigint, date date, quantity bigint, revenue double")


def test_regularize_carries_previous_value(spark):
    out = forecast.regularize_daily(daily(spark, [(1, "2024-01-01", 10), (1, "2024-01-04", 40), (2, "2024-03-01", 5)]))
    got = [(r["restaurant_id"], r["date"].day, r["quantity"], r["filled"]) for r in out.orderBy("restaurant_id", "date").collect()]
    assert got == [(1, 1, 10, False), (1, 2, 10, True), (1, 3, 10, True), (1, 4, 40, False), (2, 1, 5, False)]


def test_split_fifteen_days_and_one_day(spark):
    rows = [(1, (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), i) for i in range(15)] + [(2, "2024-01-01", 3)]
    out = forecast.chronological_split(daily(spark, rows)).groupBy("restaurant_id", "split").count().collect()
    counts = {(r["restaurant_id"], r["split"]): r["count"] for r in out}
    assert counts == {(1, "train"): 13, (1, "test"): 2, (2, "test"): 1}


def test_score_forecast_known_case(spark):
    df = spark.createDataFrame([(1, 100.0, 110.0), (1, 200.0, 180.0)], "k int, actual double, forecast double")
    r = forecast.score_forecast(df, ["k"]).collect()[0]
    assert r["mae"] == pytest.approx(15.0) and r["rmse"] == pytest.approx(15.811388, rel=1e-6)
    assert r["mape"] == pytest.approx(10.0)


def test_mape_zero_actual_rules(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 10.0, 5.0), (2, 0.0, 1.0), (2, 4.0, 4.0)],
                               "k int, actual double, forecast double")
    r = {x["k"]: x for x in forecast.score_forecast(df, ["k"]).collect()}
    assert r[1]["mape"] == pytest.approx(50.0) and r[2]["mape"] is None


def test_naive_backtest(spark):
    rows = [(1, (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), q) for i, q in enumerate([5] * 9 + [7])]
    split = forecast.chronological_split(daily(spark, rows))
    r = forecast.naive_backtest(split).collect()[0]
    assert (r["n_train"], r["n_test"], r["mae"], r["mape"]) == (9, 1, 2.0, pytest.approx(200 / 7))


def test_zero_coefficients_forecast_last_value():
    y = np.array([3.0, 5.0, 4.0, 8.0])
    assert list(arima.forecast(y, np.zeros(5), np.zeros(2), 3)) == [8.0, 8.0, 8.0]


def test_ar1_closed_form_forecast():
    y = np.array([1.0, 2.0, 4.0, 5.0])
    fc = arima.forecast(y, np.array([0.5]), np.zeros(0), 2)
    # x = diff(y) = 1, 2, 1; next differences 0.5 and 0.25.
    assert fc == pytest.approx([5.5, 5.75])


def _simulate(ar, ma, n, seed, sigma=1.0):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, sigma, n + 300)
    x = np.zeros(n + 300)
    for t in range(n + 300):
        x[t] = e[t] + sum(a * x[t - 1 - i] for i, a in enumerate(ar) if t - 1 - i >= 0) \
            + sum(m * e[t - 1 - j] for j, m in enumerate(ma) if t - 1 - j >= 0)
    return 100 + np.cumsum(x[300:])


def _dense_loglik(x, ar, ma, sigma2):
    n = len(x)
    psi = np.zeros(3000)
    psi[0] = 1
    for k in range(1, 3000):
        psi[k] = (ma[k - 1] if k - 1 < len(ma) else 0) + sum(ar[i] * psi[k - 1 - i] for i in range(len(ar)) if k - 1 - i >= 0)
    gamma = np.array([psi[:3000 - h] @ psi[h:] for h in range(n)]) * sigma2
    cov = gamma[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    _, logdet = np.linalg.slogdet(cov)
    return -0.5 * (n * math.log(2 * math.pi) + logdet + x @ np.linalg.solve(cov, x))


def test_exact_likelihood_matches_dense_gaussian():
    x = np.diff(_simulate([0.4], [0.3], 250, seed=5))
    ar, ma = np.array([0.3, -0.1, 0.05, 0.0, 0.1]), np.array([0.2, -0.3])
    ll, s2 = arima.exact_loglik(x, ar, ma)
    assert ll == pytest.approx(_dense_loglik(x, ar, ma, s2), rel=1e-9)
    ll, s2 = arima.exact_loglik(x, ar * 0.5, ma * 0.5)
    assert ll == pytest.approx(_dense_loglik(x, ar * 0.5, ma * 0.5, s2), rel=1e-9)


def test_fit_recovers_ar1_and_reports_exact_loglik():
    y = _simulate([0.6], [], 600, seed=11)
    res = arima.fit(y, 1, 0)
    assert res["status"] == "ok" and res["ar"][0] == pytest.approx(0.6, abs=0.08)
    big = arima.fit(y)
    x = np.diff(y)
    ll, _ = arima.exact_loglik(x, big["ar"], big["ma"], big["sigma2"])
    assert big["loglik"] == pytest.approx(ll, rel=1e-6)
    ll0, _ = arima.exact_loglik(x, np.zeros(5), np.zeros(2))
    assert big["loglik"] >= ll0 - 1e-9
    assert big["aic"] == pytest.approx(-2 * big["loglik"] + 16)
    assert big["bic"] == pytest.approx(-2 * big["loglik"] + 8 * math.log(len(y) - 1))
    assert np.all(np.abs(np.roots(np.r_[1, big["ma"]])) < 1)
    assert np.all(np.abs(np.roots(np.r_[1, -big["ar"]])) < 1)


def test_series_fitted_side_by_side_share_every_step(monkeypatch):
    passes, pass_over = [], arima.Differences.without_ma
    monkeypatch.setattr(arima.Differences, "without_ma", lambda *args: passes.append(1) or pass_over(*args))
    levels = [_simulate([0.5], [0.2], n, seed=n) for n in (80, 120, 95)]
    alone = [arima.fit(y) for y in levels]
    each = len(passes)
    together = arima.fit_many([*levels * 20, np.full(40, 3.0)])
    assert len(passes) - each <= each
    assert together[-1] == {"status": "constant"}
    for one, other in zip(alone * 20, together):
        assert other["loglik"] == pytest.approx(one["loglik"], rel=1e-6)
        assert list(other["ar"]) == pytest.approx(list(one["ar"]), abs=0.01)


def test_status_rules():
    assert arima.fit(np.arange(29.0))["status"] == "too_short"
    assert arima.fit(np.full(40, 3.0))["status"] == "constant"
    assert arima.fit(np.r_[np.arange(40.0), np.nan])["status"] == "failed"


def test_search_that_does_not_settle_fails(monkeypatch):
    y = _simulate([0.5], [0.2], 80, seed=2)
    assert arima.fit(y)["status"] == "ok"
    monkeypatch.setattr(arima, "MAX_STEPS", 2)
    assert arima.fit(y)["status"] == "failed"


@pytest.mark.parametrize("y", [np.arange(60.0), np.arange(60.0) % 2, np.r_[np.zeros(59), 1.0], 1e9 + np.arange(60) % 7],
                         ids=["line", "alternating", "one jump", "weekly"])
def test_series_without_noise_never_stop_the_job(y):
    res = arima.fit(y)
    assert res["status"] in ("ok", "failed")
    if res["status"] == "ok":
        assert np.all(np.isfinite(arima.forecast(y, res["ar"], res["ma"], 7)))


def test_grouped_fit_keeps_going_past_bad_series(spark):
    good = _simulate([0.5], [0.2], 80, seed=2)
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(good)]
    rows += [(2, dt.date(2024, 1, 1) + dt.timedelta(days=i), 5.0) for i in range(40)]
    rows += [(3, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "restaurant_id bigint, date date, quantity double")
    fits = {r["restaurant_id"]: r for r in forecast.fit_series(df).collect()}
    assert (fits[1]["status"], fits[2]["status"], fits[3]["status"]) == ("ok", "constant", "too_short")
    fc = forecast.forecast_rows(forecast.fit_series(df)).orderBy("step").collect()
    assert [r["step"] for r in fc] == list(range(1, 8)) and fc[0]["date"] == dt.date(2024, 1, 1) + dt.timedelta(days=80)
    expect = arima.forecast(good, np.array(fits[1]["ar"]), np.array(fits[1]["ma"]), 7)
    assert [r["forecast"] for r in fc] == pytest.approx(list(expect), rel=1e-9)


def test_fit_frame_reads_unsorted_days():
    days = pd.date_range("2024-01-01", periods=40, freq="D")
    pdf = pd.DataFrame({"k": 1, "date": days[::-1], "quantity": np.arange(40.0)[::-1] ** 1.5})
    row = arima.fit_frame(pdf, ["k"], "quantity", 3, (5, 1, 2), False).iloc[0]
    assert row["last_date"] == days[-1].date() and row["n_obs"] == 40
