"""Logistic regression on grouped counts: a small fit over distinct feature rows."""

from __future__ import annotations

import numpy as np

MAX_STEPS = 100
MAX_LOG_ODDS = 30.0


def _log_likelihood(log_odds: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> float:
    return float(positives @ log_odds - totals @ np.logaddexp(0, log_odds))


def fit(features: np.ndarray, totals: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Intercept and coefficients at the unpenalised maximum of the likelihood, by Newton's method.

    Each row of ``features`` stands for ``totals`` observations, ``positives`` of
    them with label 1. Raises ValueError where no finite maximum exists, as
    when the features separate the labels.
    """
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        log_odds = design @ weights
        if not len(design) or np.abs(log_odds).max() > MAX_LOG_ODDS:
            break
        p = 1 / (1 + np.exp(-log_odds))
        curvature = design.T @ (design * (totals * p * (1 - p))[:, None])
        step = np.linalg.lstsq(curvature, design.T @ (positives - totals * p), rcond=None)[0]
        if np.abs(design @ step).max() < 1e-10:
            return weights + step
        now = _log_likelihood(log_odds, positives, totals)
        while _log_likelihood(design @ (weights + step), positives, totals) < now - 1e-9 * abs(now):
            step = step / 2
        weights = weights + step
    raise ValueError("the likelihood has no finite maximum: the features separate the labels, or one label is missing")
