"""Augmented Dickey-Fuller unit-root test with a constant.

``dy[t]`` is regressed on a constant, ``y[t-1]`` and ``k`` lagged differences;
the statistic is the t-ratio of ``y[t-1]``. The lag is chosen by AIC from 0
to ``min(ceil(12 (n/100)^(1/4)), n div 2 - 2)`` on the sample usable at the
largest lag, then the regression is refitted on all ``n - k - 1`` usable rows.
P-values follow MacKinnon's (1994) approximation and critical values
MacKinnon's (2010) response surfaces.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (2010) response-surface coefficients for the constant-only case:
# critical value = b0 + b1/N + b2/N^2 + b3/N^3, for the 1%, 5% and 10% levels.
CRIT_1 = (-3.43035, -6.5393, -16.786, -79.433)
CRIT_5 = (-2.86154, -2.8903, -4.234, -40.040)
CRIT_10 = (-2.56677, -1.5384, -2.809, 0.0)

# MacKinnon (1994) p-value approximation, constant only, one variable:
# p = 0 below TAU_MIN, 1 above TAU_MAX, Phi(small polynomial) up to TAU_STAR,
# Phi(large polynomial) beyond. Polynomial coefficients in ascending powers.
TAU_MIN = -18.83
TAU_MAX = 2.74
TAU_STAR = -1.61
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def _phi(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(stat: float) -> float:
    if stat > TAU_MAX:
        return 1.0
    if stat < TAU_MIN:
        return 0.0
    coef = SMALL_P if stat <= TAU_STAR else LARGE_P
    return _phi(sum(c * stat**i for i, c in enumerate(coef)))


def critical_values(nobs: int) -> tuple[float, float, float]:
    inv = 1.0 / nobs
    return tuple(sum(b * inv**i for i, b in enumerate(coef)) for coef in (CRIT_1, CRIT_5, CRIT_10))


def _design(y: np.ndarray, lags: int) -> tuple[np.ndarray, np.ndarray]:
    dy = np.diff(y)
    rows = len(dy) - lags
    x = np.empty((rows, lags + 2))
    x[:, 0] = y[lags : lags + rows]
    for j in range(1, lags + 1):
        x[:, j] = dy[lags - j : lags - j + rows]
    x[:, -1] = 1.0
    return x, dy[lags:]


def _ols(x: np.ndarray, z: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, z, rcond=None)
    resid = z - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr, rank


def max_lag(n: int) -> int:
    return int(min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2))


def _ssr_by_lags(x: np.ndarray, z: np.ndarray) -> list[float]:
    """Residual sums of squares with 0, 1, ... lagged differences of a design.

    One triangular factor holds them all, because each regression adds one
    column to the one before it. Where columns depend on each other, or one
    regression fits almost perfectly, each is solved on its own.
    """
    lags = x.shape[1] - 2
    r = np.linalg.qr(np.column_stack([x[:, -1], x[:, :-1], z]), mode="r")
    left = np.cumsum(r[::-1, -1] ** 2)[::-1]
    own = np.abs(np.diag(r))[:-1]
    if np.all(own > 1e-9 * np.linalg.norm(r[:, :-1], axis=0)) and left[-1] > 1e-18 * left[0]:
        return left[2:].tolist()
    return [_ols(x[:, [*range(k + 1), lags + 1]], z)[1] for k in range(lags + 1)]


def adf_test(y) -> dict | None:
    """Statistic, p-value, used lag, observations and critical values; None if undefined."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    m = max_lag(n)
    if m < 0 or n < 4:
        return None
    xfull, zfull = _design(y, m)
    nobs = len(zfull)
    best_k, best_aic = 0, math.inf
    for k, ssr in enumerate(_ssr_by_lags(xfull, zfull)):
        if ssr <= 0:
            aic = -math.inf
        else:
            llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0)
            aic = -2.0 * llf + 2.0 * (k + 2)
        if aic < best_aic:
            best_k, best_aic = k, aic
    x, z = _design(y, best_k)
    beta, ssr, rank = _ols(x, z)
    dof = len(z) - x.shape[1]
    if dof <= 0 or rank < x.shape[1] or ssr <= 0:
        return None
    try:
        cov = np.linalg.inv(x.T @ x) * (ssr / dof)
    except np.linalg.LinAlgError:
        return None
    if not np.isfinite(cov[0, 0]) or cov[0, 0] <= 0:
        return None
    stat = float(beta[0] / math.sqrt(cov[0, 0]))
    crit = critical_values(len(z))
    return {
        "statistic": stat,
        "p_value": mackinnon_p(stat),
        "used_lag": best_k,
        "n_obs": len(z),
        "crit_1": crit[0],
        "crit_5": crit[1],
        "crit_10": crit[2],
    }
