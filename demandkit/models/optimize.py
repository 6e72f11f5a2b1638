"""Batched Levenberg-Marquardt least squares.

Every objective used here is a sum of squared residuals: ETS likelihoods
(with the multiplicative terms folded into a common scale), conditional sums
of squares for ARIMA, and exact ARIMA likelihoods through standardised
Kalman innovations. One solver therefore serves them all, and it minimises
many independent problems in lock-step so each NumPy operation covers every
problem of a batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _sse(r: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        s = np.sum(np.where(np.isnan(r), 0.0, r) ** 2, axis=1)
    bad = ~np.isfinite(s) | np.any(np.isinf(r), axis=1)
    s[bad] = np.inf
    return s


def least_squares(
    residuals: Callable[[np.ndarray, np.ndarray], np.ndarray],
    x0: np.ndarray,
    max_iter: int = 60,
    step: float = 1e-6,
    tol: float = 1e-10,
    valid: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    free: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``sum(residuals(x, rows)**2)`` for every problem independently.

    ``residuals(X, rows)`` returns an array of shape ``(len(rows), T)`` for
    parameter rows ``X`` of the problems ``rows``; NaN entries are ignored and
    an infinite entry marks the parameters as infeasible. ``valid(X, rows)``
    may reject parameters outside a feasible region. The Jacobian is taken by
    forward differences, all of its columns in one batched call. ``free``
    (problems x parameters, boolean) marks the parameters a problem actually
    uses; only those are perturbed, the others keep a zero Jacobian column.
    Returns the parameters and the minimised sums of squares.
    """
    x = np.array(x0, dtype=float, copy=True)
    p, k = x.shape
    rows_all = np.arange(p)
    r = residuals(x, rows_all)
    sse = _sse(r)
    if k == 0:
        return x, sse
    lam = np.full(p, 1e-3)
    active = np.isfinite(sse)
    for _ in range(max_iter):
        idx = np.nonzero(active)[0]
        if idx.size == 0:
            break
        xa, ra, sa = x[idx], r[idx], sse[idx]
        h = step * np.maximum(1.0, np.abs(xa))
        ra0 = np.where(np.isnan(ra), 0.0, ra)
        if free is None:
            pi, pj = np.repeat(np.arange(idx.size), k), np.tile(np.arange(k), idx.size)
        else:
            pi, pj = np.nonzero(free[idx])
        pert = xa[pi].copy()
        pert[np.arange(pi.size), pj] += h[pi, pj]
        rp = residuals(pert, idx[pi])
        jac = np.zeros((idx.size, k, ra.shape[1]))
        with np.errstate(invalid="ignore", over="ignore"):
            jac[pi, pj] = (np.where(np.isnan(rp), 0.0, rp) - ra0[pi]) / h[pi, pj][:, None]
        jac = np.where(np.isfinite(jac), jac, 0.0)
        a = jac @ np.swapaxes(jac, 1, 2)
        g = np.einsum("pkt,pt->pk", jac, ra0)
        diag = np.maximum(np.einsum("pkk->pk", a), 1e-12)
        lam_a = lam[idx]
        system = a + (lam_a[:, None] * diag)[:, :, None] * np.eye(k)[None]
        try:
            delta = -np.linalg.solve(system, g[:, :, None])[:, :, 0]
        except np.linalg.LinAlgError:
            delta = -np.stack([np.linalg.lstsq(system[i], g[i], rcond=None)[0] for i in range(idx.size)])
        xn = xa + delta
        rn = residuals(xn, idx)
        sn = _sse(rn)
        if valid is not None:
            sn[~valid(xn, idx)] = np.inf
        better = sn < sa
        gain = np.where(better, (sa - sn) / np.maximum(sa, 1e-300), 0.0)
        bi = idx[better]
        x[bi], r[bi], sse[bi] = xn[better], rn[better], sn[better]
        lam[bi] = np.maximum(lam[bi] / 10.0, 1e-12)
        lam[idx[~better]] *= 10.0
        small_step = np.max(np.abs(delta), axis=1) <= 1e-9 * (1.0 + np.max(np.abs(xa), axis=1))
        done = (better & (gain < tol)) | (lam[idx] > 1e12) | (better & small_step)
        active[idx[done]] = False
    return x, sse
