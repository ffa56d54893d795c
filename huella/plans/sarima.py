"""Seasonal ARIMA with a stepwise order search, fitted per series on executors.

Spark groups the monthly grid by series key and hands each series to
:func:`fit_and_forecast` through ``applyInPandas`` (Arrow batches, one
series per call). Inside, NumPy does the work:

* seasonal differencing D (0 or 1) when the seasonal strength of a
  classical decomposition exceeds 0.64, then ordinary differencing d (0 or
  1) when a KPSS level-stationarity test rejects at 5%;
* ARMA(p, q)(P, Q)[12] coefficients by the Hannan-Rissanen two-stage
  regression (a long autoregression estimates the innovations, then least
  squares on lagged values and lagged innovations); seasonal and
  non-seasonal lags enter as one subset model;
* the stepwise search of Hyndman and Khandakar (2008): start from four
  models, then move one order at a time while the AIC of the conditional
  sum of squares improves;
* point forecasts by recursion and 95% intervals from psi weights of the
  model with its differencing.

A series with gaps, too few points or no finite fit returns no rows, so the
caller falls back to the linear model.
"""

from __future__ import annotations

import sys

import itertools

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Executors receive this module's functions by value, so the package does
# not have to be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD = 12
Z975 = 1.959963984540054
MAX_P, MAX_Q, MAX_SP, MAX_SQ = 3, 3, 1, 1


def seasonal_strength(y: np.ndarray, m: int = PERIOD) -> float:
    """1 - var(remainder) / var(seasonal + remainder) of a classical decomposition."""
    n = len(y)
    if n < 2 * m + 1:
        return 0.0
    kernel = np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.convolve(y, kernel, mode="valid")
    half = m // 2
    detr = y[half:half + len(trend)] - trend
    idx = (np.arange(len(detr)) + half) % m
    means = np.array([detr[idx == k].mean() for k in range(m)])
    means -= means.mean()
    seasonal = means[idx]
    rem = detr - seasonal
    denom = np.var(seasonal + rem)
    return 0.0 if denom <= 0 else max(0.0, 1.0 - np.var(rem) / denom)


def kpss_rejects(y: np.ndarray) -> bool:
    """KPSS test of level stationarity at 5% (critical value 0.463)."""
    n = len(y)
    if n < 10:
        return False
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(3 * np.sqrt(n) / 13)
    gamma0 = np.dot(e, e) / n
    lrv = gamma0
    for k in range(1, lags + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * np.dot(e[k:], e[:-k]) / n
    if lrv <= 0:
        return False
    stat = np.dot(s, s) / (n * n * lrv)
    return stat > 0.463


def difference(y: np.ndarray, d: int, D: int, m: int = PERIOD) -> np.ndarray:
    w = y.copy()
    for _ in range(D):
        w = w[m:] - w[:-m]
    for _ in range(d):
        w = w[1:] - w[:-1]
    return w


def _lags(p: int, P: int, m: int = PERIOD) -> list[int]:
    """Lags of a multiplicative polynomial of orders (p, P), as one subset."""
    out = set(range(1, p + 1))
    for k in range(1, P + 1):
        out.add(k * m)
        out.update(k * m + i for i in range(1, p + 1))
    return sorted(out)


def _filter_residuals(w, mu, ar_lags, ar, ma_lags, ma):
    n = len(w)
    x = w - mu
    e = np.zeros(n)
    start = max(ar_lags + ma_lags + [0])
    for t in range(start, n):
        v = x[t]
        for lag, c in zip(ar_lags, ar):
            v -= c * x[t - lag]
        for lag, c in zip(ma_lags, ma):
            v -= c * e[t - lag]
        e[t] = v
    return e[start:], e


def fit(w: np.ndarray, p: int, q: int, P: int, Q: int, constant: bool, first_scored: int):
    """Hannan-Rissanen estimates; returns (aic, params) or None.

    The score counts residuals from ``first_scored`` on. It is the same for all
    candidates of a series, so their scores compare whatever the unit.
    """
    ar_lags, ma_lags = _lags(p, P), _lags(q, Q)
    n = len(w)
    k = len(ar_lags) + len(ma_lags) + int(constant)
    start = max(ar_lags + ma_lags + [0])
    if start > first_scored or n - first_scored <= k + 5:
        return None
    mu = w.mean() if constant else 0.0
    x = w - mu
    # Stage 1: a long autoregression estimates the innovations.
    long_order = min(max(start + 2, 2 * PERIOD), n // 3)
    if ma_lags:
        rows = np.column_stack([x[long_order - j:n - j] for j in range(1, long_order + 1)])
        coef, *_ = np.linalg.lstsq(rows, x[long_order:], rcond=None)
        innov = np.zeros(n)
        innov[long_order:] = x[long_order:] - rows @ coef
    else:
        innov = np.zeros(n)
    # Stage 2: least squares on lagged values and lagged innovations.
    first = max(start, long_order if ma_lags else start)
    if n - first <= k + 5:
        return None
    cols = [x[first - lag:n - lag] for lag in ar_lags] + \
           [innov[first - lag:n - lag] for lag in ma_lags]
    if cols:
        design = np.column_stack(cols)
        beta, *_ = np.linalg.lstsq(design, x[first:], rcond=None)
    else:
        beta = np.zeros(0)
    ar, ma = beta[:len(ar_lags)], beta[len(ar_lags):]
    if not np.all(np.isfinite(beta)):
        return None
    if ar_lags and not _stable(ar_lags, ar):
        return None
    if ma_lags and not _stable(ma_lags, -ma):
        return None
    resid = _filter_residuals(w, mu, ar_lags, ar, ma_lags, ma)[1][first_scored:]
    sse = float(np.dot(resid, resid))
    m_eff = len(resid)
    if not np.isfinite(sse) or sse <= 0 or m_eff <= k:
        return None
    sigma2 = sse / m_eff
    aic = m_eff * np.log(sigma2) + 2 * (k + 1)
    return aic, dict(ar_lags=ar_lags, ar=ar, ma_lags=ma_lags, ma=ma, mu=mu, sigma2=sigma2,
                     order=(p, q, P, Q))


def _stable(lags, coefs) -> bool:
    """All roots of 1 - sum(c_k z^k) lie outside the unit circle."""
    poly = np.zeros(max(lags) + 1)
    poly[0] = 1.0
    for lag, c in zip(lags, coefs):
        poly[lag] -= c
    roots = np.roots(poly[::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6)) if len(roots) else True


def stepwise(w: np.ndarray, constant: bool, seasonal: bool):
    """Hyndman-Khandakar stepwise search over (p, q, P, Q)."""
    seen: dict[tuple, object] = {}
    first_scored = max(_lags(MAX_P, MAX_SP) + _lags(MAX_Q, MAX_SQ)) if seasonal else max(MAX_P, MAX_Q)

    def score(order):
        if order in seen:
            return seen[order]
        p, q, P, Q = order
        ok = (0 <= p <= MAX_P and 0 <= q <= MAX_Q and 0 <= P <= MAX_SP and 0 <= Q <= MAX_SQ
              and (seasonal or (P == 0 and Q == 0)))
        seen[order] = fit(w, p, q, P, Q, constant, first_scored) if ok else None
        return seen[order]

    starts = [(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)]
    best = None
    for order in starts:
        r = score(order)
        if r is not None and (best is None or r[0] < best[0]):
            best = r
    if best is None:
        return None
    improved = True
    while improved:
        improved = False
        p, q, P, Q = best[1]["order"]
        moves = [(dp, dq, dP, dQ) for dp, dq, dP, dQ in itertools.product((-1, 0, 1), repeat=4)
                 if sum(map(abs, (dp, dq, dP, dQ))) == 1]
        moves += [(1, 1, 0, 0), (-1, -1, 0, 0), (0, 0, 1, 1), (0, 0, -1, -1)]
        for dp, dq, dP, dQ in moves:
            r = score((p + dp, q + dq, P + dP, Q + dQ))
            if r is not None and r[0] < best[0] - 1e-9:
                best, improved = r, True
                break
    return best[1]


def forecast(y: np.ndarray, model: dict, d: int, D: int, h: int):
    """Point forecasts and 95% bounds ``h`` steps past the end of ``y``."""
    n_ar = max(model["ar_lags"] + [0])
    ar_poly = np.zeros(n_ar + 1)
    ar_poly[0] = 1.0
    for lag, c in zip(model["ar_lags"], model["ar"]):
        ar_poly[lag] -= c
    full = ar_poly
    for _ in range(D):
        seas = np.zeros(PERIOD + 1)
        seas[0], seas[PERIOD] = 1.0, -1.0
        full = np.convolve(full, seas)
    for _ in range(d):
        full = np.convolve(full, np.array([1.0, -1.0]))
    phi = -full[1:]
    n_ma = max(model["ma_lags"] + [0])
    theta = np.zeros(n_ma)
    for lag, c in zip(model["ma_lags"], model["ma"]):
        theta[lag - 1] = c
    w = difference(y, d, D)
    _, innov = _filter_residuals(w, model["mu"], model["ar_lags"], model["ar"],
                                 model["ma_lags"], model["ma"])
    e = np.zeros(len(y))
    e[len(y) - len(innov):] = innov
    # The constant is the mean of the differenced series: each step adds the
    # AR-filtered mean, mu * (1 - sum(ar)).
    level = model["mu"] * (1.0 - float(np.sum(model["ar"])))
    hist = list(y)
    errs = list(e)
    out = []
    for step in range(h):
        v = 0.0
        for i, c in enumerate(phi, start=1):
            v += c * hist[-i]
        for j, c in enumerate(theta, start=1):
            if j > step:
                v += c * errs[-j]
        v += level
        hist.append(v)
        errs.append(0.0)
        out.append(v)
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = theta[j - 1] if j - 1 < len(theta) else 0.0
        for i in range(1, min(j, len(phi)) + 1):
            v += phi[i - 1] * psi[j - i]
        psi[j] = v
    sd = np.sqrt(model["sigma2"] * np.cumsum(psi ** 2))
    mean = np.array(out)
    return mean, mean - Z975 * sd, mean + Z975 * sd


def fit_series(values: np.ndarray, h: int):
    """Fit and forecast one gap-free monthly series; None when no model fits."""
    y = np.asarray(values, dtype=float)
    if len(y) < 2 * PERIOD + 6 or not np.all(np.isfinite(y)):
        return None
    if np.ptp(y) == 0:
        return None
    D = 1 if seasonal_strength(y) > 0.64 else 0
    d = 1 if kpss_rejects(difference(y, 0, D)) else 0
    w = difference(y, d, D)
    model = stepwise(w, constant=(d + D) <= 1, seasonal=len(w) > 3 * PERIOD)
    if model is None:
        return None
    mean, lo, hi = forecast(y, model, d, D, h)
    if not (np.all(np.isfinite(mean)) and np.all(np.isfinite(lo)) and np.all(np.isfinite(hi))):
        return None
    p, q, P, Q = model["order"]
    return mean, lo, hi, f"({p},{d},{q})({P},{D},{Q})[{PERIOD}]"


def fit_and_forecast(keys: list[str], h: int):
    """A grouped-map function: grid rows of one series in, forecast rows out."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("posicion")
        cols = keys + ["anio", "mes", "pronostico", "inferior", "superior", "orden"]
        values = pdf["co2eq"].astype(float).to_numpy()
        if pdf["co2eq"].isna().any():
            return pd.DataFrame(columns=cols)
        res = fit_series(values, h)
        if res is None:
            return pd.DataFrame(columns=cols)
        mean, lo, hi, order = res
        last = int(pdf["anio"].iloc[-1]) * 12 + int(pdf["mes"].iloc[-1]) - 1
        months = last + np.arange(1, h + 1)
        out = pd.DataFrame({
            "anio": (months // 12).astype("int32"), "mes": (months % 12 + 1).astype("int32"),
            "pronostico": mean, "inferior": lo, "superior": hi, "orden": order})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[cols]
    return run
