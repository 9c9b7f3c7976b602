"""ARIMA(p, 1, q) without constant, fitted to many series at once.

This is the per-series step of the grouped forecasting job. It imports only
NumPy and pandas, so it can be shipped to the workers by value. The series of
one call are columns of a table; each follows a search of its own, and every
step of it is computed for all that still search.

Model: ``(1 - a1 B - ... - ap B^p)(1 - B) y_t = (1 + m1 B + ... + mq B^q) e_t``
with independent normal shocks, AR part stationary and MA part invertible.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

MIN_OBS = 30
#: The search has settled when a step promises less log-likelihood than this.
LEAST_GAIN = 1e-6
#: A search that takes more steps than this has failed.
MAX_STEPS = 1000
#: First MA coefficients that a search may start from.
MA_STARTS = (-0.9, -0.5, 0.0, 0.5)
#: Series that are fitted side by side.
SIDE_BY_SIDE = 256


def _inverse_series(ma: np.ndarray, n: int) -> np.ndarray:
    """First ``n`` coefficients of 1 / (1 + m1 z + ... + mq z^q).

    What the coefficients found so far leave over gives as many again.
    """
    polynomial, found = np.concatenate([[1.0], ma, [0.0]]), np.ones(1)
    while len(found) < n:
        left = np.convolve(polynomial, found)[len(found) :]
        found = np.concatenate([found, -np.convolve(left, found)[: len(found)]])
    return found[:n]


def shocks(x: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, float, float]:
    """(expected shocks, their weighted sum of squares, log-determinant) of
    the ARMA series ``x``, which is longer than the order.

    What came before the series adds an unknown start to its first values.
    The start is normal with a known covariance, so it is integrated out
    exactly by a regression with one column for each of its values.
    """
    n, size = len(x), max(len(ar), len(ma) + 1)
    moves = np.eye(size, k=1)
    moves[: len(ar), 0] = ar
    shock = moves[:, 0] + moves[:, 1 : len(ma) + 1] @ ma
    spread = np.linalg.solve(np.eye(size * size) - np.kron(moves, moves), np.outer(shock, shock).ravel())
    spread = spread.reshape(size, size)
    response = _inverse_series(ma, n)
    without_start = np.convolve(np.convolve(x, np.concatenate([[1.0], -ar]))[:n], response)[:n]
    effects = np.zeros((size, n))
    for i in range(min(size, n)):
        effects[i, i:] = response[: n - i]
    weights = np.eye(size) + spread @ (effects @ effects.T)
    start = np.linalg.solve(weights, spread @ (effects @ without_start))
    expected = without_start - start @ effects
    return expected, float(without_start @ expected), float(np.linalg.slogdet(weights)[1])


def _solved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solutions of many small linear systems; NaN where there is none."""
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(a) == 1:
            return np.full(b.shape, math.nan)
        half = len(a) // 2
        return np.concatenate([_solved(a[:half], b[:half]), _solved(a[half:], b[half:])])


def _lagged_sums(a: np.ndarray, b: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """Sums over time of ``a`` i days ago times ``b`` k days ago, for each
    column of both, i below ``rows`` and k below ``columns``."""
    n, sums = len(a), np.empty((a.shape[1], rows, columns))
    for i in range(rows):
        for k in range(columns):
            if i and k:
                sums[:, i, k] = sums[:, i - 1, k - 1] - a[n - i] * b[n - k]
            else:
                sums[:, i, k] = np.einsum("tj,tj->j", a[k : n - i], b[i : n - k])
    return sums


class Differences:
    """Differenced series as columns of one table. They end in its last row;
    before its start a series is zero."""

    def __init__(self, series: list[np.ndarray]):
        self.lengths = np.array([len(x) for x in series])
        self.starts = self.lengths.max() - self.lengths
        self.values = np.zeros((self.lengths.max(), len(series)))
        for i, x in enumerate(series):
            self.values[self.starts[i] :, i] = x

    def without_ma(self, which: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The series ``which`` with the MA part of each row of ``ma`` undone,
        and how one unit on the first day would go on."""
        n, q = len(self.values), ma.shape[1]
        both = np.zeros((n + q, 2, len(which)))
        both[q:, 0] = self.values[:, which]
        both[q + self.starts[which], 1, np.arange(len(which))] = 1
        days, part, factors = list(both), np.empty((2, len(which))), list(np.ascontiguousarray(ma.T))
        if q:
            for t in range(q, n + q):
                for k, factor in enumerate(factors, 1):
                    np.multiply(days[t - k], factor, out=part)
                    np.subtract(days[t], part, out=days[t])
        return both[q:, 0], both[q:, 1]

    def sums(self, which: np.ndarray, p: int, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All that the likelihood of any AR part of order ``p`` needs to know
        of the series ``which`` beside the MA part of each."""
        x, response = self.without_ma(which, ma)
        size = max(p, ma.shape[1] + 1)
        return (
            _lagged_sums(x, x, p + 1, p + 1),
            _lagged_sums(response, x, size, p + 1),
            _lagged_sums(response, response, size, size),
        )


def _logliks(n: np.ndarray, sums: tuple[np.ndarray, np.ndarray, np.ndarray], ar: np.ndarray, ma: np.ndarray,
             sigma2: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Exact log-likelihoods and sigma2 of series of ``n`` values, as
    ``exact_loglik`` gives them for one; a row of each argument per series.

    The start is integrated out as in ``shocks``, from the sums alone.
    """
    squares, onto_start, start_squares = sums
    count, size = len(ar), start_squares.shape[1]
    moves = np.zeros((count, size, size)) + np.eye(size, k=1)
    moves[:, : ar.shape[1], 0] = ar
    shock = moves[:, :, 0].copy()
    shock[:, 0] += ma[:, 0] if ma.shape[1] and size > 1 else 0
    for k in range(1, ma.shape[1]):
        shock[:, k] += ma[:, k]
    both = (moves[:, :, None, :, None] * moves[:, None, :, None, :]).reshape(count, size * size, size * size)
    spread = _solved(np.eye(size * size) - both, (shock[:, :, None] * shock[:, None, :]).reshape(count, -1))
    spread = spread.reshape(count, size, size)
    filter_ = np.concatenate([np.ones((count, 1)), -ar], axis=1)[:, :, None]
    effects = onto_start @ filter_
    weights = np.eye(size) + spread @ start_squares
    start = _solved(weights, (spread @ effects)[:, :, 0])
    total = (filter_.transpose(0, 2, 1) @ squares @ filter_)[:, 0, 0] - (start * effects[:, :, 0]).sum(axis=1)
    with np.errstate(all="ignore"):
        spread = np.linalg.slogdet(weights)[1]
        sigma2 = total / n if sigma2 is None else np.full(count, sigma2)
        found = -0.5 * (n * np.log(2 * math.pi * sigma2) + spread + total / sigma2)
    good = (sigma2 > 0) & (sigma2 < math.inf) & np.isfinite(spread)
    return np.where(good, found, -math.inf), np.where(good, sigma2, math.nan)


def exact_loglik(x: np.ndarray, ar: np.ndarray, ma: np.ndarray, sigma2: float | None = None) -> tuple[float, float]:
    """Exact Gaussian log-likelihood of the ARMA series ``x`` and sigma2,
    which takes its most likely value if it is not given."""
    sums = Differences([x]).sums(np.zeros(1, int), len(ar), ma[None])
    loglik, sigma2 = _logliks(np.array([len(x)]), sums, ar[None], ma[None], sigma2)
    return float(loglik[0]), float(sigma2[0])


def _from_partial(partial: np.ndarray) -> np.ndarray:
    """AR coefficients with the given partial autocorrelations, by rows."""
    found = partial[:, :0]
    for value in partial.T[:, :, None]:
        found = np.concatenate([found - value * found[:, ::-1], value], axis=1)
    return found


def _coefficients(free: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Stationary AR and invertible MA coefficients from any real numbers, by rows."""
    partial = free / np.sqrt(1 + free * free)
    return _from_partial(partial[:, :p]), -_from_partial(partial[:, p:])


class Search:
    """Negative log-likelihoods of series and their slopes at free numbers."""

    def __init__(self, series: Differences, p: int, q: int):
        self.series, self.p, self.q = series, p, q

    def start(self, first_ma: float) -> np.ndarray:
        """Free numbers for a first MA coefficient and, by Burg's method, the
        partial autocorrelations of what it leaves."""
        every = np.arange(len(self.series.lengths))
        ahead = behind = self.series.without_ma(every, np.full((len(every), 1), first_ma))[0]
        late = np.flatnonzero(self.series.starts)
        partial = np.zeros((len(every), self.p + self.q))
        for k in range(self.p):
            ahead, behind = ahead[1:].copy(), behind[:-1]
            ahead[self.series.starts[late] - 1, late] = 0  # has no day behind it
            size = (ahead * ahead + behind * behind).sum(axis=0)
            partial[:, k] = 2 * (ahead * behind).sum(axis=0) / np.where(size > 0, size, 1)
            ahead, behind = ahead - partial[:, k] * behind, behind - partial[:, k] * ahead
        if self.q:
            partial[:, self.p] = -first_ma
        partial = np.clip(partial, -0.99, 0.99)
        return partial / np.sqrt(1 - partial * partial)

    def logliks(self, which: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ar, ma = _coefficients(free, self.p)
        return _logliks(self.series.lengths[which], self.series.sums(which, self.p, ma), ar, ma)

    def cost(self, which: np.ndarray, free: np.ndarray) -> np.ndarray:
        return -self.logliks(which, free)[0]

    def slope(self, which: np.ndarray, free: np.ndarray) -> np.ndarray:
        """Central differences. Moves of the AR part share the sums of one MA part."""
        count, p, q = len(which), self.p, self.q
        sizes = 1e-5 * np.maximum(1, np.abs(free))
        moved = free[:, None] + np.concatenate([np.eye(p + q), -np.eye(p + q)]) * np.tile(sizes, 2)[:, :, None]
        ar, ma = _coefficients(moved.reshape(-1, p + q), p)
        # The first move leaves the MA part as it is.
        parts = [0, *range(p, p + q), *range(2 * p + q, 2 * (p + q))] if p else list(range(2 * q))
        own = np.array([parts.index(i) if i in parts else 0 for i in range(2 * (p + q))])
        some = ma.reshape(count, 2 * (p + q), q)[:, parts].reshape(count * len(parts), q)
        sums = self.series.sums(np.repeat(which, len(parts)), p, some)
        chosen = (np.arange(count)[:, None] * len(parts) + own).ravel()
        n = np.repeat(self.series.lengths[which], 2 * (p + q))
        costs = -_logliks(n, tuple(part[chosen] for part in sums), ar, ma)[0].reshape(count, 2, p + q)
        with np.errstate(invalid="ignore"):
            return (costs[:, 0] - costs[:, 1]) / (2 * sizes)

    def minimise(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the cost of each series is least near its row of ``at``, by
        BFGS, and whether its search has settled."""
        at, every, unit = at.copy(), np.arange(len(at)), np.eye(at.shape[1])
        curve, fresh = np.tile(unit, (len(at), 1, 1)), np.ones(len(at), bool)
        value, slope = self.cost(every, at), self.slope(every, at)
        settled, live = np.zeros(len(at), bool), every
        for _ in range(MAX_STEPS):
            with np.errstate(invalid="ignore", over="ignore"):
                step = -(curve[live] @ slope[live][:, :, None])[:, :, 0]
                gain = -(slope[live] * step).sum(axis=1)
            done = (gain >= 0) & (gain < 2 * LEAST_GAIN)
            settled[live[done]] = True
            live, step, gain = live[~done], step[~done], gain[~done]
            if not len(live):
                break
            length, reached = np.ones(len(live)), np.full(len(live), math.nan)
            tried = np.flatnonzero(gain > 0)
            while len(tried):
                costs = self.cost(live[tried], at[live[tried]] + length[tried, None] * step[tried])
                low = costs <= value[live[tried]] - 1e-4 * length[tried] * gain[tried]
                reached[tried[low]] = costs[low]
                tried = tried[~low]
                length[tried] /= 2
                tried = tried[length[tried] > 1e-9]
            moves = ~np.isnan(reached)
            stuck = live[~moves]
            # Where not even the steepest way leads down, the search is over.
            over = stuck[fresh[stuck]]
            settled[over] = np.isfinite(slope[over]).all(axis=1)
            curve[stuck], fresh[stuck] = unit, True
            went, moved = live[moves], length[moves, None] * step[moves]
            live = np.setdiff1d(live, over)
            if not len(went):
                continue
            at[went] += moved
            before, value[went] = slope[went], reached[moves]
            slope[went] = self.slope(went, at[went])
            turned = slope[went] - before
            along = (moved * turned).sum(axis=1)
            bent = along > 1e-12
            went, moved, turned, along = went[bent], moved[bent], turned[bent], along[bent, None, None]
            keep = unit - moved[:, :, None] * turned[:, None] / along
            curve[went] = keep @ curve[went] @ keep.transpose(0, 2, 1) + moved[:, :, None] * moved[:, None] / along
            fresh[went] = False
        return at, settled


def _status(y: np.ndarray) -> str:
    """Why the levels ``y`` can't be fitted, or 'ok'."""
    if len(y) < MIN_OBS:
        return "too_short"
    if np.all(y == y[0]):
        return "constant"
    return "ok" if np.all(np.isfinite(y)) else "failed"


def fit_many(levels: list[np.ndarray], p: int = 5, q: int = 2) -> list[dict]:
    """Fit ARIMA(p, 1, q) to each of ``levels`` by exact maximum likelihood.

    ``status`` is 'too_short' below ``MIN_OBS`` values, 'constant' if all are
    equal, 'failed' if a value is missing or the search does not settle, and
    else 'ok', with ``ar``, ``ma``, ``sigma2``, ``loglik``, ``aic``, ``bic``.
    """
    levels = [np.asarray(y, dtype=float) for y in levels]
    fits = [{"status": _status(y)} for y in levels]
    fitted = [i for i, fit in enumerate(fits) if fit["status"] == "ok"]
    for first in range(0, len(fitted), SIDE_BY_SIDE):
        chosen = fitted[first : first + SIDE_BY_SIDE]
        moves = [np.diff(levels[i]) for i in chosen]
        scales = np.array([math.sqrt(np.mean(x * x)) for x in moves])
        series = Differences([x / scale for x, scale in zip(moves, scales)])
        search, every = Search(series, p, q), np.arange(len(chosen))
        starts = np.stack([*map(search.start, MA_STARTS if q else (0.0,)), np.zeros((len(chosen), p + q))])
        best = np.argmin([search.cost(every, start) for start in starts], axis=0)
        free, settled = search.minimise(starts[best, every])
        ar, ma = _coefficients(free, p)
        logliks, sigma2 = search.logliks(every, free)
        for i in every:
            if not settled[i]:
                fits[chosen[i]] = {"status": "failed"}
                continue
            n, k = int(series.lengths[i]), p + q + 1
            loglik = float(logliks[i]) - n * math.log(scales[i])
            fits[chosen[i]] |= {
                "ar": ar[i], "ma": ma[i], "sigma2": float(sigma2[i] * scales[i] ** 2), "loglik": loglik,
                "aic": 2 * k - 2 * loglik, "bic": k * math.log(n) - 2 * loglik,
            }
    return fits


def fit(y: np.ndarray, p: int = 5, q: int = 2) -> dict:
    """``fit_many`` for one series."""
    return fit_many([y], p, q)[0]


def forecast(y: np.ndarray, ar: np.ndarray, ma: np.ndarray, horizon: int) -> np.ndarray:
    """Conditional mean of the next ``horizon`` levels given all of ``y``."""
    x = np.diff(np.asarray(y, dtype=float))
    past, errors = list(x), list(shocks(x, ar, ma)[0])
    for _ in range(horizon):
        past.append(sum(a * v for a, v in zip(ar, past[::-1])) + sum(m * e for m, e in zip(ma, errors[::-1])))
        errors.append(0.0)
    return y[-1] + np.cumsum(past[len(x) :])


def fit_frame(pdf: pd.DataFrame, key_names: list[str], value: str, horizon: int, order: tuple[int, int, int],
              train_only: bool) -> pd.DataFrame:
    """One row with the fit and forecast of each series in ``pdf``, which has
    their days in any order. ``date`` may count days from 1970 on."""
    number = pdf.groupby(key_names, dropna=False, sort=False).ngroup().to_numpy()
    days = pdf["date"].to_numpy().astype("datetime64[D]")
    order_of_days = np.lexsort((days, number))
    ends = np.cumsum(np.bincount(number))
    days, values = days[order_of_days], pdf[value].to_numpy(dtype=float)[order_of_days]
    trains = pdf["train"].to_numpy(dtype=bool)[order_of_days] if train_only else np.ones(len(pdf), bool)
    parts = [(values[a:b], int(trains[a:b].sum()), days[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
    rows = []
    for (y, known, dates), found in zip(parts, fit_many([y[:known] for y, known, _ in parts], order[0], order[2])):
        steps = len(y) - known if train_only else horizon
        row = {"n_obs": known, "n_train": known, "n_test": len(y) - known}
        row |= {name: found.get(name) for name in ("status", "ar", "ma", "sigma2", "loglik", "aic", "bic")}
        row["last_date"] = dates[known - 1].item() if known else None
        good = found["status"] == "ok" and steps
        row["forecast"] = forecast(y[:known], found["ar"], found["ma"], steps) if good else None
        row["actual"] = y[known:] if train_only else None
        rows.append(row)
    keys = pdf[key_names].iloc[order_of_days[ends - 1]].reset_index(drop=True)
    return pd.concat([keys, pd.DataFrame(rows)], axis=1)
