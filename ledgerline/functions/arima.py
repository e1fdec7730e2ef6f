"""Non-seasonal ARIMA(p, d, q) without constant, fitted by conditional least squares.

Small NumPy helpers called once per series (or series and fold) inside a
grouped pandas job. Estimation: Hannan-Rissanen start (a long autoregression
gives residual estimates, then least squares on lagged values and lagged
residuals), refined by Gauss-Newton steps on the conditional sum of squares;
MA polynomials are kept invertible. Every candidate order is scored on the
same rows (from the fourth observation on), so AICs compare across d.
These estimate the same model family as state-space maximum likelihood but
will not reproduce its numbers exactly.
"""

from __future__ import annotations

import math

import numpy as np

# Candidate orders: p and q in 0..2, d in 0..1, without p = q = 0; ties keep the first.
ORDERS = [(p, d, q) for p in range(3) for d in range(2) for q in range(3) if not (p == 0 and q == 0)]
FALLBACK_ORDER = (1, 1, 1)
SCORE_FROM = 3


def _residuals(w: np.ndarray, phi: np.ndarray, theta: np.ndarray, start: int) -> np.ndarray:
    """e_t = w_t - sum phi_i w_(t-i) - sum theta_j e_(t-j), with e before ``start`` taken as 0.

    The autoregressive part is vectorised; the moving-average recursion (q <= 2)
    runs over plain floats.
    """
    n = len(w)
    e = np.zeros(n)
    if start >= n:
        return e
    u = w[start:].astype(float).copy()
    for i in range(len(phi)):
        u -= phi[i] * w[start - 1 - i: n - 1 - i]
    q = len(theta)
    if q == 0:
        e[start:] = u
        return e
    t1 = float(theta[0])
    t2 = float(theta[1]) if q > 1 else 0.0
    out = [0.0, 0.0]
    for x in u.tolist():
        v = x - t1 * out[-1] - t2 * out[-2]
        out.append(v)
    e[start:] = out[2:]
    return e


def _invertible(theta: np.ndarray) -> np.ndarray:
    """Reflect MA roots inside the unit circle to keep the polynomial invertible."""
    if len(theta) == 0:
        return theta
    roots = np.roots(np.r_[theta[::-1], 1.0]) if np.any(theta) else np.array([])
    if len(roots) == 0 or np.all(np.abs(roots) > 1.0):
        return theta
    roots = np.where(np.abs(roots) < 1.0, 1.0 / np.conj(roots), roots)
    roots = np.where(np.abs(roots) < 1.0 + 1e-3, roots * (1.0 + 1e-3) / np.abs(roots), roots)
    poly = np.real(np.poly(roots))
    poly = poly / poly[-1]
    return poly[::-1][1:][: len(theta)]


def _ls(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    if x.shape[1] == 0:
        return np.zeros(0)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return coef


def _lagged(v: np.ndarray, lags: int, rows: np.ndarray) -> np.ndarray:
    return np.column_stack([v[rows - 1 - i] for i in range(lags)]) if lags else np.zeros((len(rows), 0))


def fit_css(y: np.ndarray, order: tuple[int, int, int], score_from: int = SCORE_FROM, iterations: int = 6) -> dict | None:
    """Fit one order; None when too few rows. Returns parameters, SSE, AIC and forecast state."""
    p, d, q = order
    y = np.asarray(y, dtype=float)
    w = np.diff(y, n=d) if d else y.copy()
    start = max(score_from - d, p)
    rows = np.arange(start, len(w))
    k = p + q
    if len(rows) < k + 2:
        return None
    phi = np.zeros(p)
    theta = np.zeros(q)
    if q == 0:
        phi = _ls(_lagged(w, p, rows), w[rows])
    else:
        m = min(max(p + q + 2, 6), max(1, len(w) // 3))
        long_rows = np.arange(m, len(w))
        if len(long_rows) > m + 2:
            a = _ls(_lagged(w, m, long_rows), w[long_rows])
            e0 = np.zeros(len(w))
            e0[long_rows] = w[long_rows] - _lagged(w, m, long_rows) @ a
        else:
            e0 = w - np.mean(w)
        hr_rows = rows[rows >= q]
        if len(hr_rows) > k + 1:
            coef = _ls(np.column_stack([_lagged(w, p, hr_rows), _lagged(e0, q, hr_rows)]), w[hr_rows])
            phi, theta = coef[:p], _invertible(coef[p:])
    params = np.r_[phi, theta]

    def sse(par):
        e = _residuals(w, par[:p], par[p:], start)
        r = e[rows]
        return float(r @ r), e

    best, e = sse(params)
    if q > 0:
        for _ in range(iterations):
            base = e[rows]
            jac = np.empty((len(rows), k))
            for i in range(k):
                h = 1e-6 * max(1.0, abs(params[i]))
                bumped = params.copy()
                bumped[i] += h
                jac[:, i] = (_residuals(w, bumped[:p], bumped[p:], start)[rows] - base) / h
            try:
                delta, *_ = np.linalg.lstsq(jac, -base, rcond=None)
            except np.linalg.LinAlgError:
                break
            improved = False
            for scale in (1.0, 0.5, 0.25, 0.1):
                cand = params + scale * delta
                cand[p:] = _invertible(cand[p:])
                val, ce = sse(cand)
                if np.isfinite(val) and val < best - 1e-12 * max(1.0, best):
                    params, best, e, improved = cand, val, ce, True
                    break
            if not improved:
                break
    n_eff = len(rows)
    sigma2 = best / n_eff if n_eff else float("nan")
    aic = n_eff * math.log(max(sigma2, 1e-300)) + 2 * (k + 1)
    return {
        "order": order,
        "ar": params[:p].tolist(),
        "ma": params[p:].tolist(),
        "sigma2": sigma2,
        "aic": aic,
        "n_obs": len(y),
        "w_tail": w[-max(p, 1):].tolist() if p else [],
        "e_tail": e[-q:].tolist() if q else [],
        "y_last": float(y[-1]) if len(y) else float("nan"),
    }


def search_order(y: np.ndarray, orders=ORDERS) -> tuple[tuple[int, int, int], list[dict]]:
    """Lowest-AIC order among the candidates (first wins on ties); fallback (1,1,1)."""
    fits = []
    for order in orders:
        try:
            fit = fit_css(y, order)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            fit = None
        if fit is not None and np.isfinite(fit["aic"]):
            fits.append(fit)
    if not fits:
        return FALLBACK_ORDER, []
    best = min(fits, key=lambda f: f["aic"])
    return best["order"], fits


def forecast(fit: dict, steps: int) -> np.ndarray:
    """Point forecasts for 1..steps ahead (future shocks zero), integrated back over d."""
    p, d, q = fit["order"]
    phi, theta = np.asarray(fit["ar"]), np.asarray(fit["ma"])
    w_hist = list(fit["w_tail"])
    e_hist = list(fit["e_tail"])
    out = []
    for _ in range(steps):
        v = sum(phi[i] * w_hist[-1 - i] for i in range(p)) + sum(theta[j] * e_hist[-1 - j] for j in range(q))
        out.append(v)
        w_hist.append(v)
        e_hist.append(0.0)
    w_fc = np.asarray(out)
    if d == 1:
        return fit["y_last"] + np.cumsum(w_fc)
    return w_fc
