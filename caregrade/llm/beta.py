"""Beta distribution functions, vectorized over arrays of parameters."""

from __future__ import annotations

import itertools
import math

import numpy as np

_TOLERANCE = 1e-10
_BISECTIONS = 30
_TINY = 1e-300


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute each distribution's ``probability`` quantile by bisection, to about nine decimals."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_norm = log_gamma(alpha) + log_gamma(beta) - log_gamma(alpha + beta)
    quantile = np.full(len(alpha), 0.5)
    for step in range(2, _BISECTIONS + 2):
        too_low = _beta_cdf(quantile, alpha, beta, log_norm) < probability
        quantile += np.where(too_low, 1, -1) * 0.5**step
    return quantile


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_norm: np.ndarray
) -> np.ndarray:
    # The continued fraction converges quickly below the mean; use symmetry above it.
    reflected = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(reflected, (1 - x, b, a), (x, a, b))
    tail = np.exp(a * np.log(x) + b * np.log1p(-x) - log_norm) / (
        a * _continued_fraction(x, a, b)
    )
    return np.where(reflected, 1 - tail, tail)


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate 1 + d1 / (1 + d2 / (1 + ...)) from DLMF 8.17.22 using Lentz's method."""
    result, active = np.ones(len(x)), np.arange(len(x))
    c, d = np.ones(len(x)), np.zeros(len(x))
    for m in itertools.count():
        if not len(active):
            return result
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        delta = 1.0
        for term in (odd, even):
            c, d = 1 + term / c + _TINY, 1 / (1 + term * d + _TINY)
            delta = delta * c * d
        result[active] *= delta
        unconverged = np.abs(delta - 1) > _TOLERANCE
        active, x, a, b, c, d = (v[unconverged] for v in (active, x, a, b, c, d))
