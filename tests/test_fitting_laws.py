"""Laws that fitted models keep."""

from __future__ import annotations

import numpy as np
import pytest
from cabcast.operators._kernels import arima


def test_arima_fits_are_stationary_and_invertible():
    rng = np.random.default_rng(5)
    walks = np.cumsum(rng.normal(size=(30, 90)), axis=1)
    order = arima.Order(p=2, d=0, q=1, P=1, D=0, Q=1, s=7)
    fit = arima.fit_css(walks, order)
    ar, ma, _ = arima.expand(fit.params, order)
    for a, b in zip(ar, ma):
        for lags in (a, -b):
            roots = np.roots(np.r_[1, -lags])
            assert (np.abs(roots) < 1).all()


def test_planted_series_is_forecast_close_to_its_next_value():
    rng = np.random.default_rng(3)
    noise, y = rng.normal(scale=0.01, size=400), np.zeros(400)
    for t in range(1, 400):
        y[t] = 0.8 * y[t - 1] + noise[t]
    order = arima.Order(p=1, d=0, q=0)
    fit = arima.fit_css(y[None], order)
    assert fit.ok.all() and fit.params[0, 0] == pytest.approx(0.8, abs=0.08)
    forecast, _ = arima.forecast(y[None], fit.params, order, 1)
    assert forecast[0, 0] == pytest.approx(0.8 * y[-1], abs=0.01)
