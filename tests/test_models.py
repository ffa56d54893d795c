"""Per-series models recover planted structure."""

from __future__ import annotations

import numpy as np
from huella.plans.sarima import fit_series


def test_sarima_recovers_planted_seasonality():
    rng = np.random.default_rng(7)
    t = np.arange(144)
    y = 200 + 0.3 * t + 15 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 1.0, len(t))
    mean, lo, hi, order = fit_series(y, 24)
    future = np.arange(144, 168)
    truth = 200 + 0.3 * future + 15 * np.sin(2 * np.pi * future / 12)
    assert np.all(lo <= mean) and np.all(mean <= hi)
    assert np.abs(mean - truth).max() < 5
    assert np.mean((lo <= truth) & (truth <= hi)) > 0.8
    assert order.endswith("[12]")


def test_sarima_declines_short_or_constant_series():
    assert fit_series(np.arange(10, dtype=float), 12) is None
    assert fit_series(np.ones(60), 12) is None


def test_backtest_scores_held_out_months(spark):
    from decimal import Decimal
    from huella.plans.forecast import forecast_backtest
    from huella.plans.series import monthly_grid
    # Made-up monthly series: a noisy line, the same line with two missing
    # held-out months, and a series with a single training month.
    rng = np.random.default_rng(11)
    rows = []
    for m in range(48):
        y = 1000 + 5 * m + float(rng.normal(0, 0.5))
        year, month = 2000 + m // 12, m % 12 + 1
        rows.append(("CO2", "line", year, month, Decimal(f"{y:.6f}")))
        if m not in (40, 41):
            rows.append(("CH4", "gappy", year, month, Decimal(f"{y:.6f}")))
    for m in range(3):
        rows.append(("N2O", "short", 2000, m + 1, Decimal("1.000000")))
    series = spark.createDataFrame(
        rows, "gas_codigo string, sector string, anio int, mes int, co2eq decimal(38,6)")
    got = {(r.gas_codigo, r.sector): r for r in
           forecast_backtest(monthly_grid(series), holdout=12, n_arima=0).collect()}
    assert set(got) == {("CO2", "line"), ("CH4", "gappy")}
    assert got[("CO2", "line")].meses == 12
    assert got[("CH4", "gappy")].meses == 10
    for r in got.values():
        assert r.modelo == "LINEAL"
        assert r.mae < 3 and r.rmse >= r.mae and r.mape < 0.01
        # the linear band bounds the mean line, not single months
        assert 0.0 <= r.cobertura <= 1.0
