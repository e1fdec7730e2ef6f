"""Piecewise-linear trend with Fourier seasonality, fitted by penalised least squares.

A small NumPy helper run once per series (or series and fold) inside a
grouped pandas job. Time is scaled to [0, 1] over the training span and y by
its largest magnitude. The trend has up to 25 potential changepoints over the
first 80% of rows with an L1 penalty on slope changes (Laplace prior, scale
0.05); weekly (order 3, span >= 14 days and spacing < 7 days) and yearly
(order 10, span >= 730 days) Fourier terms carry an L2 penalty (normal prior,
scale 10). The L1 part is solved by iteratively reweighted ridge, alternating
with the noise variance. Intervals are normal with the residual scale plus
trend uncertainty growing with the horizon. This follows the published
trend-and-seasonality model but is a MAP-style approximation, not its
sampler.
"""

from __future__ import annotations

import numpy as np

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
WEEKLY_ORDER, YEARLY_ORDER = 3, 10
Z_95 = 1.959963984540054


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2.0 * np.pi * days[:, None] * np.arange(1, order + 1)[None, :] / period
    return np.hstack([np.cos(x), np.sin(x)])


def fit(days: np.ndarray, y: np.ndarray, weekly="auto", yearly="auto", changepoint_prior=CHANGEPOINT_PRIOR,
        seasonality_prior=SEASONALITY_PRIOR, n_changepoints=N_CHANGEPOINTS) -> dict | None:
    """Fit on day numbers (days since epoch) and values; None with fewer than 2 rows."""
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    if len(y) < 2:
        return None
    t0, t1 = days.min(), days.max()
    span = max(t1 - t0, 1.0)
    scale = float(np.max(np.abs(y))) or 1.0
    t = (days - t0) / span
    ys = y / scale
    spacing = float(np.min(np.diff(np.sort(days)))) if len(days) > 1 else 1.0
    use_weekly = (span >= 14 and spacing < 7) if weekly == "auto" else bool(weekly)
    use_yearly = (span >= 730) if yearly == "auto" else bool(yearly)
    n_cp = min(n_changepoints, max(0, int(np.floor(len(y) * CHANGEPOINT_RANGE)) - 1))
    if n_cp > 0:
        idx = np.linspace(0, np.floor(len(y) * CHANGEPOINT_RANGE), n_cp + 1).round().astype(int)[1:]
        cps = np.sort(t)[np.minimum(idx, len(y) - 1)]
        cps = np.unique(cps)
    else:
        cps = np.zeros(0)
    x, kinds = _design(t, days, cps, use_weekly, use_yearly)
    sigma2 = 1.0
    beta = np.full(x.shape[1], 1e-2)
    for _ in range(12):
        pen = np.zeros(x.shape[1])
        pen[kinds == 2] = sigma2 / seasonality_prior ** 2
        # |d| / tau approximated by d^2 / (2 tau |d_prev|): the adaptive-ridge form of the Laplace prior.
        pen[kinds == 1] = sigma2 / (changepoint_prior * np.maximum(np.abs(beta[kinds == 1]), 1e-6))
        a = x.T @ x + np.diag(pen)
        beta = np.linalg.solve(a + 1e-10 * np.eye(len(pen)), x.T @ ys)
        resid = ys - x @ beta
        sigma2 = max(float(resid @ resid) / max(len(ys) - 1, 1), 1e-12)
    resid = ys - x @ beta
    deltas = beta[kinds == 1]
    return {
        "t0": float(t0), "span": float(span), "scale": scale, "beta": beta.tolist(), "changepoints": cps.tolist(),
        "weekly": bool(use_weekly), "yearly": bool(use_yearly), "sigma": float(np.std(resid)),
        "delta_scale": float(np.mean(np.abs(deltas))) if len(deltas) else 0.0, "n_obs": int(len(y)),
    }


def _design(t, days, cps, weekly, yearly):
    cols = [np.ones_like(t), t]
    kinds = [0, 0]
    for c in cps:
        cols.append(np.maximum(t - c, 0.0))
        kinds.append(1)
    mats = [np.column_stack(cols)]
    if weekly:
        mats.append(_fourier(days, 7.0, WEEKLY_ORDER))
        kinds += [2] * (2 * WEEKLY_ORDER)
    if yearly:
        mats.append(_fourier(days, 365.25, YEARLY_ORDER))
        kinds += [2] * (2 * YEARLY_ORDER)
    return np.hstack(mats), np.asarray(kinds)


def predict(model: dict, days: np.ndarray, interval_width: float = 0.95) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """yhat, lower and upper bounds at the given day numbers."""
    days = np.asarray(days, dtype=float)
    t = (days - model["t0"]) / model["span"]
    x, _ = _design(t, days, np.asarray(model["changepoints"]), model["weekly"], model["yearly"])
    yhat = (x @ np.asarray(model["beta"])) * model["scale"]
    z = Z_95 if abs(interval_width - 0.95) < 1e-12 else _z(interval_width)
    ahead = np.maximum(t - 1.0, 0.0)
    spread = model["scale"] * np.sqrt(model["sigma"] ** 2 + (model["delta_scale"] * ahead) ** 2)
    return yhat, yhat - z * spread, yhat + z * spread


def _z(width: float) -> float:
    """Two-sided normal quantile by bisection on erf."""
    from math import erf, sqrt
    lo, hi = 0.0, 10.0
    for _ in range(80):
        mid = (lo + hi) / 2
        if erf(mid / sqrt(2)) < width:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
