"""Seasonal ARIMA by conditional least squares, vectorised over many series.

Runs inside Spark tasks.  A batch holds many series of equal length (for
example every rolling 24-hour window in an Arrow batch), and every step below
works on the whole batch at once: the residual recursion loops over time, not
over series.

Model: ``phi(B) Phi(B^s) (1-B)^d (1-B^s)^D (y_t - mu) = theta(B) Theta(B^s) e_t``
with ``mu`` estimated only when there is no differencing.  Parameters minimise
the conditional sum of squares (Box and Jenkins) by damped Gauss-Newton
(Levenberg-Marquardt) with a numerical Jacobian.  Residuals before the
conditioning start ``t0`` are set to zero; ``t0`` is the expanded AR order when
enough points remain, otherwise 0 (pre-sample values taken as zero).
Prediction intervals use the psi-weights of the integrated model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Order:
    p: int = 0
    d: int = 0
    q: int = 0
    P: int = 0
    D: int = 0
    Q: int = 0
    s: int = 0

    @property
    def with_mean(self) -> bool:
        return self.d == 0 and self.D == 0

    @property
    def n_params(self) -> int:
        return self.p + self.q + self.P + self.Q + int(self.with_mean)

    @property
    def ar_span(self) -> int:
        return self.p + self.P * self.s

    @property
    def ma_span(self) -> int:
        return self.q + self.Q * self.s

    @property
    def diff_span(self) -> int:
        return self.d + self.D * self.s

    def names(self) -> list[str]:
        out = [f"ar.L{i}" for i in range(1, self.p + 1)]
        out += [f"ma.L{i}" for i in range(1, self.q + 1)]
        out += [f"ar.S.L{self.s * i}" for i in range(1, self.P + 1)]
        out += [f"ma.S.L{self.s * i}" for i in range(1, self.Q + 1)]
        if self.with_mean:
            out.append("const")
        return out

    def label(self) -> str:
        base = f"({self.p},{self.d},{self.q})"
        return base + (f"({self.P},{self.D},{self.Q},{self.s})" if self.s else "")


def _lag_poly(coefs: np.ndarray, step: int, sign: float) -> np.ndarray:
    """Batch of polynomials ``1 + sign * sum_i c_i B^(i*step)`` as (N, span+1) arrays."""
    n, k = coefs.shape
    out = np.zeros((n, k * step + 1))
    out[:, 0] = 1.0
    for i in range(k):
        out[:, (i + 1) * step] = sign * coefs[:, i]
    return out


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n = a.shape[0]
    out = np.zeros((n, a.shape[1] + b.shape[1] - 1))
    for j in range(b.shape[1]):
        out[:, j:j + a.shape[1]] += a * b[:, j:j + 1]
    return out


def diff_poly(order: Order) -> np.ndarray:
    """Coefficients of ``(1-B)^d (1-B^s)^D`` (index = lag)."""
    poly = np.array([1.0])
    for _ in range(order.d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(order.D):
        seasonal = np.zeros(order.s + 1)
        seasonal[0], seasonal[-1] = 1.0, -1.0
        poly = np.convolve(poly, seasonal)
    return poly


def difference(y: np.ndarray, order: Order) -> np.ndarray:
    """Apply the differencing operator along the last axis (drops the first span values)."""
    poly = diff_poly(order)
    span = len(poly) - 1
    t = y.shape[-1]
    out = np.zeros(y.shape[:-1] + (t - span,))
    for lag, c in enumerate(poly):
        out += c * y[..., span - lag: t - lag]
    return out


def expand(params: np.ndarray, order: Order) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """AR lag coefficients ``a`` (x_t = sum a_i x_{t-i} + ...), MA ``b`` and the mean."""
    n = params.shape[0]
    i = 0
    phi = params[:, i:i + order.p]; i += order.p
    theta = params[:, i:i + order.q]; i += order.q
    sphi = params[:, i:i + order.P]; i += order.P
    stheta = params[:, i:i + order.Q]; i += order.Q
    mu = params[:, i] if order.with_mean else np.zeros(n)
    ar = _poly_mul(_lag_poly(phi, 1, -1.0), _lag_poly(sphi, max(order.s, 1), -1.0))
    ma = _poly_mul(_lag_poly(theta, 1, 1.0), _lag_poly(stheta, max(order.s, 1), 1.0))
    return -ar[:, 1:], ma[:, 1:], mu


def residuals(params: np.ndarray, w: np.ndarray, order: Order, t0,
              start: np.ndarray | None = None) -> np.ndarray:
    """Conditional residuals of the differenced series ``w`` (N, T); zero before ``t0``.

    ``t0`` is an int or a per-series array.  ``start`` (per series) marks where a
    front-padded series really begins; padded values count as zero deviations.
    """
    a, b, mu = expand(params, order)
    n, t_len = w.shape
    pa, qb = a.shape[1], b.shape[1]
    dev = w - mu[:, None]
    if start is not None:
        dev = np.where(np.arange(t_len)[None, :] >= start[:, None], dev, 0.0)
    x = np.concatenate([np.zeros((n, pa)), dev], axis=1)
    e = np.zeros((n, qb + t_len))
    a_rev = a[:, ::-1]
    b_rev = b[:, ::-1]
    t0 = np.broadcast_to(np.asarray(t0), (n,))
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(int(t0.min()) if n else 0, t_len):
            pred = np.einsum("ij,ij->i", a_rev, x[:, t:t + pa]) if pa else 0.0
            if qb:
                pred = pred + np.einsum("ij,ij->i", b_rev, e[:, t:t + qb])
            e[:, qb + t] = np.where(t >= t0, x[:, pa + t] - pred, 0.0)
    return e[:, qb:]


def conditioning_start(order: Order, t_len: int) -> int:
    span = order.ar_span
    return span if t_len - span > order.n_params else 0


@dataclass
class Fit:
    params: np.ndarray      # (N, k)
    sse: np.ndarray         # (N,)
    n_eff: np.ndarray       # (N,) residuals per series
    t0: np.ndarray          # (N,) conditioning start within each series
    cov: np.ndarray         # (N, k, k)
    ok: np.ndarray          # (N,) bool

    @property
    def sigma2(self) -> np.ndarray:
        return self.sse / np.maximum(self.n_eff, 1)

    def loglik(self) -> np.ndarray:
        s2 = np.maximum(self.sigma2, 1e-300)
        return -0.5 * self.n_eff * (np.log(2 * np.pi * s2) + 1.0)

    def aic(self) -> np.ndarray:
        return -2 * self.loglik() + 2 * (self.params.shape[1] + 1)

    def bic(self) -> np.ndarray:
        return -2 * self.loglik() + np.log(np.maximum(self.n_eff, 1)) * (self.params.shape[1] + 1)


def stable(lags: np.ndarray) -> np.ndarray:
    """Whether ``1 - sum(lags_i z^i)`` has all roots outside the unit circle, per row.

    The recursion from lag polynomials to partial autocorrelations ends with values inside
    (-1, 1) exactly then.
    """
    a, inside = lags.copy(), np.ones(len(lags), bool)
    for k in range(a.shape[1] - 1, -1, -1):
        last = a[:, k]
        inside &= np.abs(last) < 1 - 1e-6
        scale = np.where(inside, 1 - last ** 2, 1.0)[:, None]
        a = (a[:, :k] + last[:, None] * a[:, :k][:, ::-1]) / scale
    return inside


def fit_css(w: np.ndarray, order: Order, t0=None, lengths: np.ndarray | None = None,
            max_iter: int = 300, tol: float = 1e-8) -> Fit:
    """Batch conditional-least-squares fit of ``order`` to differenced series ``w`` (N, T).

    Series shorter than ``T`` are right-aligned (front-padded) with their true
    ``lengths`` given; each series conditions on its own first values.
    """
    w = np.asarray(w, dtype=float)
    n, t_len = w.shape
    k = order.n_params
    lengths = np.full(n, t_len) if lengths is None else np.asarray(lengths, dtype=int)
    start = t_len - lengths
    if t0 is None:
        own_t0 = np.array([conditioning_start(order, int(m)) for m in lengths], dtype=int)
    else:
        own_t0 = np.broadcast_to(np.asarray(t0, dtype=int), (n,)).copy()
    t0_abs = start + own_t0
    params = np.zeros((n, k))
    if order.with_mean:
        valid = np.arange(t_len)[None, :] >= start[:, None]
        params[:, -1] = np.where(valid, w, 0.0).sum(axis=1) / np.maximum(lengths, 1)
    n_eff = t_len - t0_abs
    e = residuals(params, w, order, t0_abs, start)
    sse = np.einsum("ij,ij->i", e, e)
    lam = np.full(n, 1e-3)
    active = np.isfinite(sse)
    jac = np.zeros((n, t_len, k))
    for _ in range(max_iter if k else 0):
        if not active.any():
            break
        idx = np.where(active)[0]
        p_act, e_act = params[idx], e[idx]
        h = 1e-6 * np.maximum(1.0, np.abs(p_act))
        j_act = np.empty((len(idx), t_len, k))
        for j in range(k):
            bumped = p_act.copy()
            bumped[:, j] += h[:, j]
            j_act[:, :, j] = (residuals(bumped, w[idx], order, t0_abs[idx], start[idx])
                              - e_act) / h[:, j:j + 1]
        jac[idx] = j_act
        jtj = np.einsum("ntk,ntl->nkl", j_act, j_act)
        grad = np.einsum("ntk,nt->nk", j_act, e_act)
        diag = np.einsum("nkk->nk", jtj)
        damp = jtj + (lam[idx, None] * (diag + 1e-12))[:, :, None] * np.eye(k)[None]
        try:
            step = np.linalg.solve(damp, -grad[:, :, None])[:, :, 0]
        except np.linalg.LinAlgError:
            step = -np.einsum("nkl,nl->nk", np.linalg.pinv(damp), grad)
        cand = p_act + step
        e_c = residuals(cand, w[idx], order, t0_abs[idx], start[idx])
        sse_c = np.einsum("ij,ij->i", e_c, e_c)
        # Steps out of the stationary and invertible region are shortened like any bad step.
        ar, ma, _ = expand(cand, order)
        better = np.isfinite(sse_c) & (sse_c < sse[idx]) & stable(ar) & stable(-ma)
        gain = np.where(better, (sse[idx] - sse_c) / np.maximum(sse[idx], 1e-300), 0.0)
        upd = idx[better]
        params[upd], e[upd], sse[upd] = cand[better], e_c[better], sse_c[better]
        lam[upd] *= 0.3
        lam[idx[~better]] *= 10.0
        done = (better & (gain < tol)) | (lam[idx] > 1e10) | (sse[idx] <= 1e-300)
        active[idx[done]] = False
    jtj = np.einsum("ntk,ntl->nkl", jac, jac) if k else np.zeros((n, 0, 0))
    sigma2 = sse / np.maximum(n_eff, 1)
    cov = np.full((n, k, k), np.nan)
    for i in range(n):
        if k:
            try:
                cov[i] = sigma2[i] * np.linalg.inv(jtj[i])
            except np.linalg.LinAlgError:
                pass
    ok = np.isfinite(sse) & np.all(np.isfinite(params), axis=1) & ~active
    return Fit(params, sse, n_eff, own_t0, cov, ok)


def forecast(y: np.ndarray, params: np.ndarray, order: Order, horizon: int,
             t0: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts of ``y`` (N, T) ``horizon`` steps ahead and psi-weights (N, horizon)."""
    y = np.asarray(y, dtype=float)
    n, t_len = y.shape
    w = difference(y, order)
    t0 = conditioning_start(order, w.shape[1]) if t0 is None else t0
    e = residuals(params, w, order, np.asarray(t0))
    a, b, mu = expand(params, order)
    pa, qb = a.shape[1], b.shape[1]
    x = np.concatenate([np.zeros((n, pa)), w - mu[:, None], np.zeros((n, horizon))], axis=1)
    ee = np.concatenate([np.zeros((n, qb)), e, np.zeros((n, horizon))], axis=1)
    dpoly = diff_poly(order)
    span = len(dpoly) - 1
    yy = np.concatenate([y, np.zeros((n, horizon))], axis=1)
    for h in range(horizon):
        t = w.shape[1] + h
        xt = np.einsum("ij,ij->i", a[:, ::-1], x[:, t:t + pa]) if pa else np.zeros(n)
        if qb:
            xt = xt + np.einsum("ij,ij->i", b[:, ::-1], ee[:, t:t + qb])
        x[:, pa + t] = xt
        wt = xt + mu
        yt = wt.copy()
        for lag in range(1, span + 1):
            yt -= dpoly[lag] * yy[:, t_len + h - lag]
        yy[:, t_len + h] = yt
    # psi-weights of theta*(B) / (phi*(B) (1-B)^d (1-B^s)^D)
    full_ar = np.concatenate([np.ones((n, 1)), -a], axis=1)
    full_ar = _poly_mul(full_ar, np.tile(dpoly, (n, 1)))
    phi_star = -full_ar[:, 1:]
    psi = np.zeros((n, horizon))
    psi[:, 0] = 1.0
    for j in range(1, horizon):
        val = b[:, j - 1].copy() if j - 1 < qb else np.zeros(n)
        for i in range(1, min(j, phi_star.shape[1]) + 1):
            val += phi_star[:, i - 1] * psi[:, j - i]
        psi[:, j] = val
    return yy[:, t_len:], psi


def fitted_values(y: np.ndarray, params: np.ndarray, order: Order,
                  t0: int | None = None) -> np.ndarray:
    """One-step in-sample predictions of ``y``; NaN where no residual is defined."""
    y = np.asarray(y, dtype=float)
    w = difference(y, order)
    t0 = int(conditioning_start(order, w.shape[1]) if t0 is None else np.max(t0))
    e = residuals(params, w, order, t0)
    out = np.full(y.shape, np.nan)
    span = order.diff_span
    out[:, span + t0:] = y[:, span + t0:] - e[:, t0:]
    return out


def roots_outside_unit_circle(params: np.ndarray, order: Order) -> tuple[float, float]:
    """Smallest modulus of the AR and of the MA roots (inf when there are none)."""
    a, b, _ = expand(params[None, :], order)
    ar_poly = np.concatenate([[1.0], -a[0]])
    ma_poly = np.concatenate([[1.0], b[0]])

    def min_mod(poly):
        poly = np.trim_zeros(poly, "b")
        if len(poly) <= 1:
            return math.inf
        return float(np.min(np.abs(np.roots(poly[::-1]))))

    return min_mod(ar_poly), min_mod(ma_poly)
