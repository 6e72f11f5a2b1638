"""Seasonal ARIMA: polynomials, likelihoods, estimation and forecasts.

A model (p, d, q) x (P, D, Q)_m is fitted to ``w``, the series differenced d
times and seasonally D times, as an ARMA process

    phi(B) Phi(B^m) (w_t - mu) = theta(B) Theta(B^m) e_t

with sign conventions ``phi(B) = 1 - phi_1 B - ...`` and ``theta(B) = 1 +
theta_1 B + ...``. Two estimators are offered, both vectorised across many
series and candidate orders:

* exact Gaussian maximum likelihood through a Kalman filter in Harvey's
  state-space form, initialised at the stationary covariance (or with a
  large diffuse variance when the AR part is not stationary);
* conditional sum of squares, conditioning every candidate of a series on a
  common number of first values, so that their criteria compare.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from demandkit.models.optimize import least_squares


@dataclass(frozen=True)
class Order:
    p: int = 0
    d: int = 0
    q: int = 0
    P: int = 0
    D: int = 0
    Q: int = 0
    m: int = 1
    constant: bool = False

    @property
    def n_coef(self) -> int:
        return self.p + self.q + self.P + self.Q + int(self.constant)

    def names(self) -> list[str]:
        out = [f"ar.L{i + 1}" for i in range(self.p)] + [f"ma.L{i + 1}" for i in range(self.q)]
        out += [f"ar.S.L{self.m * (i + 1)}" for i in range(self.P)] + [f"ma.S.L{self.m * (i + 1)}" for i in range(self.Q)]
        if self.constant:
            out.append("constant")
        return out


def difference(y: np.ndarray, d: int, D: int, m: int) -> np.ndarray:
    w = np.asarray(y, dtype=float)
    for _ in range(D):
        w = w[m:] - w[:-m]
    for _ in range(d):
        w = np.diff(w)
    return w


def difference_poly(d: int, D: int, m: int) -> np.ndarray:
    """Coefficients of (1 - B)^d (1 - B^m)^D, lowest power first."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(D):
        s = np.zeros(m + 1)
        s[0], s[m] = 1.0, -1.0
        poly = np.convolve(poly, s)
    return poly


def expand(coef: np.ndarray, order: Order) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense AR and MA lag coefficients and the mean, for rows of parameters.

    Returns ``a`` with ``w_t - mu = sum a_i (w_{t-i} - mu) + ...`` and ``c``
    with ``... + e_t + sum c_j e_{t-j}``.
    """
    k = 0
    phi = coef[:, k : k + order.p]
    k += order.p
    theta = coef[:, k : k + order.q]
    k += order.q
    sphi = coef[:, k : k + order.P]
    k += order.P
    stheta = coef[:, k : k + order.Q]
    k += order.Q
    mu = coef[:, k] if order.constant else np.zeros(coef.shape[0])
    m = order.m
    rows = coef.shape[0]
    ar_len = order.p + m * order.P
    ma_len = order.q + m * order.Q
    # AR polynomial 1 - sum a_i B^i as a product of the two factors.
    ar = np.zeros((rows, ar_len + 1))
    ar[:, 0] = 1.0
    ar[:, 1 : order.p + 1] = -phi
    if order.P:
        # (1 - phi(B)) times (1 - sum Phi_i B^(m i)): shifted copies of the short factor.
        full = np.zeros((rows, ar_len + 1))
        base = ar[:, : order.p + 1]
        full[:, : order.p + 1] = base
        for i in range(order.P):
            j = m * (i + 1)
            full[:, j : j + order.p + 1] -= base * sphi[:, i : i + 1]
        ar = full
    ma = np.zeros((rows, ma_len + 1))
    ma[:, 0] = 1.0
    ma[:, 1 : order.q + 1] = theta
    if order.Q:
        full = np.zeros((rows, ma_len + 1))
        base = ma[:, : order.q + 1]
        full[:, : order.q + 1] = base
        for i in range(order.Q):
            j = m * (i + 1)
            full[:, j : j + order.q + 1] += base * stheta[:, i : i + 1]
        ma = full
    return -ar[:, 1:], ma[:, 1:], mu


def admissible(coef: np.ndarray, order: Order) -> np.ndarray:
    """Stationary and invertible factors, checked on each factor's roots."""
    ok = np.ones(coef.shape[0], dtype=bool)
    k = 0
    for size, sign in ((order.p, -1.0), (order.q, 1.0), (order.P, -1.0), (order.Q, 1.0)):
        if size:
            part = coef[:, k : k + size]
            for i in range(coef.shape[0]):
                if not ok[i]:
                    continue
                poly = np.concatenate([[1.0], sign * part[i]])
                roots = np.roots(poly[::-1])
                if roots.size and np.any(np.abs(roots) <= 1.0 + 1e-6):
                    ok[i] = False
        k += size
    return ok


# Conditional sum of squares -------------------------------------------------


def css_residuals(w: np.ndarray, n: np.ndarray, a: np.ndarray, c: np.ndarray, mu: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Residuals ``e_t`` for ``t >= start``; NaN elsewhere. Zero before ``start`` in the recursion.

    The AR part involves observed values only, so it is applied to all time
    steps at once; only the MA part needs the step-by-step recursion. Arrays
    are time-major, so each step reads and writes contiguous memory.
    """
    rows, t_max = w.shape
    ar_lags = np.nonzero(np.any(a != 0, axis=0))[0] + 1
    ma_lags = np.nonzero(np.any(c != 0, axis=0))[0] + 1
    pad = int(max(a.shape[1], c.shape[1], 1))
    x = np.zeros((pad + t_max, rows))
    x[pad:] = (np.where(np.isnan(w), 0.0, w) - mu[:, None]).T
    v = x[pad:].copy()
    for lag in ar_lags:
        v -= a[:, lag - 1] * x[pad - lag : pad - lag + t_max]
    steps = np.arange(t_max)[:, None]
    use = (steps >= start[None, :]) & (steps < n[None, :])
    if ma_lags.size == 0:
        return np.where(use, v, np.nan).T
    e = np.zeros((pad + t_max, rows))
    # Seasonal MA lags reach back at least a block, so within a block their
    # terms are known in advance and applied to the whole block at once; only
    # the short lags recur step by step.
    lags = [int(lag) for lag in ma_lags]
    long_lags = [lag for lag in lags if lag >= 4]
    block = min(long_lags) if long_lags else t_max
    short = [(lag, c[:, lag - 1].copy()) for lag in lags if lag < block]
    far = [(lag, c[:, lag - 1].copy()) for lag in long_lags]
    buf = np.empty(rows)
    for b in range(int(start.min(initial=0)), t_max, block):
        hi = min(b + block, t_max)
        seg = v[b:hi].copy()
        for lag, coef in far:
            seg -= coef * e[pad + b - lag : pad + hi - lag]
        if not short:
            np.copyto(e[pad + b : pad + hi], seg, where=use[b:hi])
            continue
        # e starts at zero, so copying only where used leaves zeros elsewhere.
        for t in range(b, hi):
            pos = pad + t
            val = seg[t - b]
            for lag, coef in short:
                np.multiply(coef, e[pos - lag], out=buf)
                val -= buf
            np.copyto(e[pos], val, where=use[t])
    return np.where(use, e[pad:], np.nan).T


# Exact likelihood -----------------------------------------------------------


def _stationary_cov(a: np.ndarray, rr: np.ndarray, iters: int = 48) -> tuple[np.ndarray, np.ndarray]:
    rows, r = a.shape
    t = np.zeros((rows, r, r))
    t[:, :, 0] = a
    if r > 1:
        t[:, np.arange(r - 1), np.arange(1, r)] = 1.0
    p = rr.copy()
    tk = t
    done = np.zeros(rows, dtype=bool)
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(iters):
            p = p + tk @ p @ np.swapaxes(tk, 1, 2)
            tk = tk @ tk
            size = np.max(np.abs(tk), axis=(1, 2))
            done = np.isfinite(size) & (size < 1e-13)
            if done.all() or not np.all(np.isfinite(size) | ~np.isfinite(size)):
                break
            tk = np.where(np.isfinite(tk), tk, 0.0)
    ok = done & np.all(np.isfinite(p), axis=(1, 2))
    return p, ok


@dataclass
class FilterResult:
    v: np.ndarray  # innovations (rows, T), NaN where unused
    f: np.ndarray  # innovation variances (rows, T)
    state: np.ndarray  # predicted state after the last used observation
    a: np.ndarray  # dense AR coefficients padded to the state size
    c: np.ndarray  # dense MA coefficients


def _filter_any_start(w: np.ndarray, n: np.ndarray, a: np.ndarray, c: np.ndarray, mu: np.ndarray, scale: np.ndarray) -> tuple[FilterResult, np.ndarray]:
    """The filter with its whole state covariance, and that covariance at the end; for any start and for gaps.

    ``scale`` is the size of the variance of starts that aren't stationary.
    """
    rows, t_max = w.shape
    r = max(a.shape[1], c.shape[1] + 1, 1)
    av = np.zeros((rows, r))
    av[:, : a.shape[1]] = a
    rv = np.zeros((rows, r))
    rv[:, 0] = 1.0
    rv[:, 1 : c.shape[1] + 1] = c
    rr = rv[:, :, None] * rv[:, None, :]
    p0, ok = _stationary_cov(av, rr)
    if not ok.all():
        diffuse = 1e6 * scale[:, None, None] * np.eye(r)[None]
        p0 = np.where(ok[:, None, None], p0, diffuse)
    x = np.zeros((rows, r))
    pm = np.array(p0, dtype=float, copy=True)
    # Covariance work arrays are allocated once and reused at every step.
    pn, pf, tp, tmp = (np.empty_like(pm) for _ in range(4))
    vs = np.full((rows, t_max), np.nan)
    fs = np.full((rows, t_max), np.nan)
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        for t in range(t_max):
            obs = w[:, t] - mu
            valid = (t < n) & ~np.isnan(obs)
            f = pm[:, 0, 0]
            v = np.where(valid, obs - x[:, 0], 0.0)
            k = pm[:, :, 0] / f[:, None]
            xf = x + k * v[:, None]
            vs[:, t] = np.where(valid, v, np.nan)
            fs[:, t] = np.where(valid, f, np.nan)
            xn = av * xf[:, :1]
            xn[:, :-1] += xf[:, 1:]
            x = np.where(valid[:, None], xn, x)
            np.multiply(k[:, :, None], pm[:, None, 0, :], out=tmp)
            np.subtract(pm, tmp, out=pf)
            np.multiply(av[:, :, None], pf[:, None, 0, :], out=tp)
            tp[:, :-1, :] += pf[:, 1:, :]
            np.multiply(tp[:, :, :1], av[:, None, :], out=pn)
            pn[:, :, :-1] += tp[:, :, 1:]
            pn += rr
            if not valid.all():
                np.copyto(pn, pm, where=~valid[:, None, None])
            pm, pn = pn, pm
    return FilterResult(vs, fs, x, av, rv[:, 1:]), pm


# State variances, relative to the innovations', beyond which adding up their changes loses too many digits.
LARGE_START = 1e6
# Series filtered at once, so that their states stay in the processor's cache.
FILTER_BLOCK = 2048


def _is_stationary(a: np.ndarray) -> np.ndarray:
    """Whether all partial autocorrelations of the AR part are inside (-1, 1)."""
    x = a.copy()
    ok = np.all(np.isfinite(x), axis=1)
    x[~ok] = 0.0
    for k in range(a.shape[1] - 1, -1, -1):
        last = x[:, k : k + 1].copy()
        ok &= np.abs(last[:, 0]) < 1
        last[~ok] = 0.0
        x = (x[:, :k] + last * x[:, :k][:, ::-1]) / (1 - last**2)
        x[~ok] = 0.0
    return ok


def _start_covariances(av: np.ndarray, rv: np.ndarray) -> np.ndarray:
    """Stationary covariances of every state component with the observed one (rows x state)."""
    rows, r = av.shape
    psi = np.zeros((rows, r))
    for j in range(r):
        psi[:, j] = rv[:, j] + np.sum(av[:, :j] * psi[:, :j][:, ::-1], axis=1)
    # Autocovariances of lags 0 to r solve the Yule-Walker equations with moving-average terms.
    lags = np.arange(r + 1)
    system = np.zeros((rows, r + 1, r + 1))
    system[:, lags, lags] = 1.0
    for i in np.nonzero(np.any(av != 0, axis=0))[0] + 1:
        system[:, lags, np.abs(lags - i)] -= av[:, i - 1 : i]
    right = np.zeros((rows, r + 1, 1))
    for k in range(r):
        right[:, k, 0] = np.sum(rv[:, k:] * psi[:, : r - k], axis=1)
    gamma = np.linalg.solve(system, right)[:, :, 0]
    return np.stack([np.sum(av[:, j:] * gamma[:, 1 : r - j + 1] + rv[:, j:] * psi[:, : r - j], axis=1) for j in range(r)], axis=1)


def _filter_by_changes(obs, n, av, x, f, gain, moves, sizes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Innovations, their variances and the last state, without the state's covariance.

    The covariance changes at each step by ``moves' sizes moves``, a matrix of
    rank one or two (Chandrasekhar recursions), so a step costs as much as the
    state is long, not its square. Of the covariance itself only the observed
    component's variance ``f`` and the ``gain`` are kept. The series are the
    last axis of all arrays but ``obs`` and ``av`` (series x time or state).
    """
    rows, t_max = obs.shape
    rank = len(moves)
    at = np.ascontiguousarray(av.T)
    used = [int(i) for i in np.nonzero(np.any(at != 0, axis=1))[0]]
    obs = np.ascontiguousarray(obs.T)
    both = np.concatenate([x[None], moves])
    after = np.zeros_like(both)
    work = np.empty_like(both)
    by = np.empty((rank + 1, 1, rows))
    vs = np.full((t_max, rows), np.nan)
    fs = np.full((t_max, rows), np.nan)
    always = int(n.min(initial=0))
    for t in range(min(int(n.max(initial=0)), t_max)):
        top = both[:, 0].copy()
        vs[t] = obs[t] - top[0]
        fs[t] = f
        np.divide(vs[t], f, out=by[0, 0])
        np.divide(top[1:], -f, out=by[1:, 0])
        after[:, :-1] = both[:, 1:]
        after[:, -1] = 0.0
        for i in used:
            after[:, i] += at[i] * top
        np.multiply(gain, by, out=work)
        work += after
        if rank == 1:
            step = sizes[0] * top[1:]
        else:
            step = np.sum(sizes * top[1:], axis=1)
        f = f + np.sum(step * top[1:], axis=0)
        for j in range(rank):
            after[j + 1] *= step[j]
            gain += after[j + 1]
        sizes = sizes - step[:, None] * step / f
        if t >= always:
            np.copyto(work[0], both[0], where=t >= n)
        both, work = work, both
        if t % 8 == 7:
            # The changes die out; numbers too small for full precision would slow every step.
            both[1:][np.abs(both[1:]) < 1e-100] = 0.0
    over = np.arange(t_max)[:, None] >= n
    vs[over] = np.nan
    fs[over] = np.nan
    return vs.T, fs.T, both[0].T


def _next_gain(av: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Covariances of the next state with the present observed component (state x rows)."""
    gain = av.T * first[:, 0]
    gain[:-1] += first.T[1:]
    return gain


def _next_covariance(p: np.ndarray, av: np.ndarray, rv: np.ndarray) -> np.ndarray:
    """The state covariance one step later."""
    part = av[:, :, None] * p[:, None, 0, :]
    part[:, :-1] += p[:, 1:]
    out = part[:, :, :1] * av[:, None, :]
    out[:, :, :-1] += part[:, :, 1:]
    gain = part[:, :, 0]
    return out - gain[:, :, None] * gain[:, None, :] / p[:, :1, :1] + rv[:, :, None] * rv[:, None, :]


def kalman_filter(w: np.ndarray, n: np.ndarray, a: np.ndarray, c: np.ndarray, mu: np.ndarray) -> FilterResult:
    """Innovations and their variances for the first ``n`` values of every row of ``w``.

    Where the start is stationary, the covariance changes by one direction at
    a time from then on. Elsewhere the whole covariance is followed until
    every start value has been observed, and its changes from there.
    """
    rows, t_max = w.shape
    r = max(a.shape[1], c.shape[1] + 1, 1)
    av = np.zeros((rows, r))
    av[:, : a.shape[1]] = a
    rv = np.zeros((rows, r))
    rv[:, 0] = 1.0
    rv[:, 1 : c.shape[1] + 1] = c
    out = FilterResult(np.full((rows, t_max), np.nan), np.full((rows, t_max), np.nan), np.zeros((rows, r)), av, rv[:, 1:])
    gaps = np.any(np.isnan(w) & (np.arange(t_max) < n[:, None]), axis=1)
    whole = gaps | ~np.all(np.isfinite(av), axis=1) | ~np.all(np.isfinite(rv), axis=1) | ~np.isfinite(mu)
    quick = ~whole & _is_stationary(a)
    with np.errstate(invalid="ignore", divide="ignore", over="ignore", under="ignore"):
        idx = np.nonzero(quick)[0]
        for s in range(0, idx.size, FILTER_BLOCK):
            now = idx[s : s + FILTER_BLOCK]
            try:
                first = _start_covariances(av[now], rv[now])
            except np.linalg.LinAlgError:
                quick[now] = False
                continue
            good = (first[:, 0] >= 1 - 1e-9) & (first[:, 0] < LARGE_START) & np.all(np.isfinite(first), axis=1)
            quick[now[~good]] = False
            now, first = now[good], first[good]
            if now.size:
                gain = _next_gain(av[now], first)
                f = first[:, 0]
                out.v[now], out.f[now], out.state[now] = _filter_by_changes(
                    w[now] - mu[now, None], n[now], av[now], np.zeros_like(gain), f, gain, gain[None].copy(), -1.0 / f[None, None]
                )
        scale = np.nanvar(w, axis=1) + 1.0
        # After as many steps as the state is long, nothing of a large start variance is left.
        head = r + 1
        whole |= ~quick & (n <= head)
        late = np.nonzero(~quick & ~whole)[0]
        if late.size:
            begun, p = _filter_any_start(w[late, :head], np.full(late.size, head), a[late], c[late], mu[late], scale[late])
            change = _next_covariance(p, av[late], rv[late]) - p
            good = np.all(np.isfinite(change), axis=(1, 2)) & (np.max(np.abs(p), axis=(1, 2)) < LARGE_START * p[:, 0, 0])
            whole[late[~good]] = True
            late, p, change = late[good], p[good], change[good]
        if late.size:
            # The change has rank two at most.
            sizes, moves = np.linalg.eigh(change)
            top = np.argsort(-np.abs(sizes), axis=1)[:, :2]
            sizes = np.take_along_axis(sizes, top, axis=1).T[:, None] * np.eye(2)[:, :, None]
            moves = np.take_along_axis(moves, top[:, None], axis=2).transpose(2, 1, 0)
            v, f, state = _filter_by_changes(
                w[late, head:] - mu[late, None], n[late] - head, av[late], begun.state[good].T, p[:, 0, 0], _next_gain(av[late], p[:, :, 0]), moves, sizes
            )
            out.v[late] = np.concatenate([begun.v[good], v], axis=1)
            out.f[late] = np.concatenate([begun.f[good], f], axis=1)
            out.state[late] = state
    rest = np.nonzero(whole)[0]
    if rest.size:
        other = _filter_any_start(w[rest], n[rest], a[rest], c[rest], mu[rest], np.nanvar(w[rest], axis=1) + 1.0)[0]
        out.v[rest], out.f[rest], out.state[rest] = other.v, other.f, other.state
    return out


def exact_residuals(w, n, a, c, mu) -> np.ndarray:
    """Standardised innovations scaled so their sum of squares is the concentrated -2 log-likelihood's core."""
    res = kalman_filter(w, n, a, c, mu)
    with np.errstate(invalid="ignore", divide="ignore"):
        logf = np.nanmean(np.log(res.f), axis=1)
        out = res.v / np.sqrt(res.f) * np.exp(0.5 * logf)[:, None]
    bad = ~np.isfinite(logf) | np.any(res.f <= 0, axis=1)
    out[bad] = np.inf
    return out


def _loglik(res: FilterResult, sigma2=None) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(invalid="ignore", divide="ignore"):
        s = np.nansum(res.v**2 / res.f, axis=1)
        nn = np.sum(~np.isnan(res.v), axis=1).astype(float)
        sig = s / nn if sigma2 is None else sigma2
        ll = -0.5 * (nn * np.log(2 * np.pi * sig) + np.nansum(np.log(res.f), axis=1) + s / sig)
    return ll, sig


def exact_loglik(w, n, a, c, mu, sigma2=None) -> tuple[np.ndarray, np.ndarray]:
    """Gaussian log-likelihood and the ML innovation variance."""
    return _loglik(kalman_filter(w, n, a, c, mu), sigma2)


# Forecasting ----------------------------------------------------------------


def psi_weights(a_full: np.ndarray, c: np.ndarray, horizon: int) -> np.ndarray:
    rows = a_full.shape[0]
    psi = np.zeros((rows, horizon))
    psi[:, 0] = 1.0
    for j in range(1, horizon):
        val = c[:, j - 1].copy() if j - 1 < c.shape[1] else np.zeros(rows)
        for i in range(1, min(j, a_full.shape[1]) + 1):
            val += a_full[:, i - 1] * psi[:, j - i]
        psi[:, j] = val
    return psi


def integrated_ar(a: np.ndarray, order: Order) -> np.ndarray:
    """AR coefficients of the model for the undifferenced series."""
    delta = difference_poly(order.d, order.D, order.m)
    rows = a.shape[0]
    poly = np.concatenate([np.ones((rows, 1)), -a], axis=1)
    full = np.stack([np.convolve(poly[i], delta) for i in range(rows)]) if rows else np.zeros((0, len(delta) + a.shape[1]))
    return -full[:, 1:]


def integrate(w_future: np.ndarray, y_hist: list[np.ndarray], order: Order) -> np.ndarray:
    """Undo the differencing of forecasts ``w_future`` given each series' history."""
    delta = difference_poly(order.d, order.D, order.m)
    lag = len(delta) - 1
    steps = w_future.shape[1]
    y = np.zeros((lag + steps, w_future.shape[0]))
    for i in range(w_future.shape[0] if lag else 0):
        y[:lag, i] = np.asarray(y_hist[i], dtype=float)[-lag:]
    for h in range(lag, lag + steps):
        y[h] = w_future[:, h - lag] - sum(delta[j] * y[h - j] for j in range(1, lag + 1))
    return y[lag:].T


def forecast_from_state(fr: FilterResult, mu: np.ndarray, horizon: int) -> np.ndarray:
    """Mean forecasts of the differenced series from the filter's final predicted state."""
    x = fr.state.copy()
    out = np.zeros((x.shape[0], horizon))
    for h in range(horizon):
        out[:, h] = mu + x[:, 0]
        xn = fr.a * x[:, :1]
        xn[:, :-1] += x[:, 1:]
        x = xn
    return out


def forecast_css(w_hist: list[np.ndarray], e_hist: list[np.ndarray], a, c, mu, horizon: int) -> np.ndarray:
    """Mean forecasts of the differenced series by the ARMA recursion, future errors zero."""
    rows = len(w_hist)
    out = np.zeros((rows, horizon))
    for i in range(rows):
        x = list(np.asarray(w_hist[i], dtype=float) - mu[i])
        e = list(np.asarray(e_hist[i], dtype=float))
        for h in range(horizon):
            val = 0.0
            for j in range(a.shape[1]):
                if a[i, j] != 0 and len(x) - 1 - j >= 0:
                    val += a[i, j] * x[len(x) - 1 - j]
            for j in range(c.shape[1]):
                if c[i, j] != 0 and len(e) - 1 - j >= 0:
                    val += c[i, j] * e[len(e) - 1 - j]
            x.append(val)
            e.append(0.0)
            out[i, h] = val + mu[i]
    return out


# Estimation -----------------------------------------------------------------


def _pad(series):
    n = np.array([len(s) for s in series], dtype=int)
    w = np.full((len(series), max(1, n.max(initial=1))), np.nan)
    for i, s in enumerate(series):
        w[i, : len(s)] = s
    return w, n


def _start_values(order: Order, w: np.ndarray) -> np.ndarray:
    x0 = np.zeros((w.shape[0], order.n_coef))
    k = order.p + order.q + order.P + order.Q
    x0[:, :k] = 0.1
    if order.constant:
        x0[:, k] = np.nanmean(w, axis=1)
    return x0


def fit_exact(y_list: list[np.ndarray], order: Order, start: np.ndarray | None = None) -> dict:
    """Exact maximum likelihood for one order over many series.

    Returns arrays over series: coefficients, sigma2, log-likelihood, AIC,
    BIC, observations used and the filter output.
    """
    ws = [difference(y, order.d, order.D, order.m) for y in y_list]
    w, n = _pad(ws)

    def resid(x, rows):
        a, c, mu = expand(x, order)
        return exact_residuals(w[rows], n[rows], a, c, mu)

    if start is None:
        start = fit_css(y_list, order)["coef"]
        start = np.where(np.isfinite(start), start, _start_values(order, w))
    coef, _ = least_squares(resid, start, max_iter=80)
    a, c, mu = expand(coef, order)
    fr = kalman_filter(w, n, a, c, mu)
    ll, sig = _loglik(fr)
    k = order.n_coef + 1
    aic = -2 * ll + 2 * k
    bic = -2 * ll + k * np.log(np.maximum(n, 1))
    return {"coef": coef, "sigma2": sig, "loglik": ll, "aic": aic, "bic": bic, "n_obs": n, "w": ws, "filter": fr, "mu": mu, "a": a, "c": c}


def fit_css(y_list: list[np.ndarray], order: Order, condition: int | None = None, enforce: bool = False) -> dict:
    """Conditional-sum-of-squares fit of one order over many series.

    ``condition`` fixes how many leading differenced values every fit
    conditions on (default ``p + m P``), so that candidates can share a sample.
    """
    ws = [difference(y, order.d, order.D, order.m) for y in y_list]
    w, n = _pad(ws)
    cond = order.p + order.m * order.P if condition is None else condition
    start = np.full(len(ws), cond)

    def resid(x, rows):
        a, c, mu = expand(x, order)
        return css_residuals(w[rows], n[rows], a, c, mu, start[rows])

    valid = (lambda x, rows: admissible(x, order)) if enforce else None
    coef, sse = least_squares(resid, _start_values(order, w), valid=valid, max_iter=60)
    a, c, mu = expand(coef, order)
    e = css_residuals(w, n, a, c, mu, start)
    n_eff = np.sum(~np.isnan(e), axis=1).astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        sig = sse / n_eff
        ll = -0.5 * n_eff * (np.log(2 * np.pi * sig) + 1.0)
    k = order.n_coef + 1
    aic = -2 * ll + 2 * k
    with np.errstate(divide="ignore", invalid="ignore"):
        aicc = np.where(n_eff - k - 1 > 0, aic + 2 * k * (k + 1) / (n_eff - k - 1), np.inf)
    bic = -2 * ll + k * np.log(np.maximum(n_eff, 1))
    ok = np.isfinite(ll) & (n_eff > k)
    return {"coef": coef, "sigma2": sig, "loglik": ll, "aic": aic, "aicc": aicc, "bic": bic, "n_obs": n_eff, "w": ws, "e": e, "a": a, "c": c, "mu": mu, "ok": ok}


def forecast_interval_sd(a: np.ndarray, c: np.ndarray, sigma2: np.ndarray, order: Order, horizon: int) -> np.ndarray:
    """Forecast standard deviations from the psi weights of the integrated model."""
    psi = psi_weights(integrated_ar(a, order), c, horizon)
    return np.sqrt(sigma2[:, None] * np.cumsum(psi**2, axis=1))


# Order selection -----------------------------------------------------------


def kpss_stat(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with the short Newey-West bandwidth."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.trunc(4 * (n / 100.0) ** 0.25))
    gamma0 = np.dot(e, e) / n
    lr = gamma0
    for j in range(1, lags + 1):
        lr += 2 * (1 - j / (lags + 1)) * np.dot(e[j:], e[:-j]) / n
    if lr <= 0:
        return 0.0
    return float(np.dot(s, s) / (n * n) / lr)


# 5% critical value of the KPSS level-stationarity test.
KPSS_CRIT_5 = 0.463


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    """Differences needed until KPSS no longer rejects level stationarity at 5%."""
    x = np.asarray(y, dtype=float)
    d = 0
    while d < max_d:
        if len(x) < 4 or np.ptp(x) == 0:
            break
        if kpss_stat(x) <= KPSS_CRIT_5:
            break
        x = np.diff(x)
        d += 1
    return d


def seasonal_strength(y: np.ndarray, m: int) -> float:
    """``max(0, 1 - var(remainder) / var(seasonal + remainder))`` of a classical decomposition."""
    x = np.asarray(y, dtype=float)
    n = len(x)
    if n < 2 * m:
        return 0.0
    half = m // 2
    c = np.concatenate([[0.0], np.cumsum(x)])
    idx = np.arange(half, n - half)
    if m % 2 == 0:
        trend = (c[idx + half] - c[idx - half + 1] + 0.5 * x[idx - half] + 0.5 * x[idx + half]) / m
    else:
        trend = (c[idx + half + 1] - c[idx - half]) / m
    det = x[idx] - trend
    phase = idx % m
    means = np.bincount(phase, det, m) / np.maximum(np.bincount(phase, minlength=m), 1)
    means -= means.mean()
    seas = means[phase]
    rem = det - seas
    v = np.var(det)
    if v <= 0:
        return 0.0
    return float(max(0.0, 1.0 - np.var(rem) / v))


# Seasonal strength above which one seasonal difference is taken.
SEASONAL_STRENGTH_LIMIT = 0.64


# Many candidate orders at once ---------------------------------------------


def _union_order(orders: list[Order]) -> Order:
    m = orders[0].m
    return Order(
        p=max(o.p for o in orders),
        q=max(o.q for o in orders),
        P=max(o.P for o in orders),
        Q=max(o.Q for o in orders),
        m=m,
        constant=any(o.constant for o in orders),
    )


def _mask(order: Order, union: Order) -> np.ndarray:
    parts = []
    for size, used in ((union.p, order.p), (union.q, order.q), (union.P, order.P), (union.Q, order.Q)):
        parts += [1.0 if i < used else 0.0 for i in range(size)]
    if union.constant:
        parts.append(1.0 if order.constant else 0.0)
    return np.array(parts)


def admissible_low_order(coef: np.ndarray, order: Order) -> np.ndarray:
    """Stationarity and invertibility for factors of order at most two, in closed form."""
    if order.p > 2 or order.q > 2 or order.P > 1 or order.Q > 1:
        return admissible(coef, order)
    margin = 1e-4
    ok = np.ones(coef.shape[0], dtype=bool)
    k = 0
    for size, sign in ((order.p, 1.0), (order.q, -1.0)):
        if size:
            a1 = sign * coef[:, k]
            a2 = sign * coef[:, k + 1] if size == 2 else np.zeros(coef.shape[0])
            ok &= (a2 + a1 < 1 - margin) & (a2 - a1 < 1 - margin) & (np.abs(a2) < 1 - margin)
        k += size
    for size in (order.P, order.Q):
        if size:
            ok &= np.abs(coef[:, k]) < 1 - margin
        k += size
    return ok


def seasonal_innovations(coef: np.ndarray, order: Order, w: np.ndarray, n: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Innovations from ``start`` on, and their variances relative to sigma2, both rows x time.

    The factors without a season are applied first, given the values before
    ``start``. What remains is, for each place in the season, a short
    ARMA(P, Q) series with P, Q <= 1 from one season to the next. Its exact
    prediction needs no earlier season, so seasonal orders lose no values.
    """
    k = order.p + order.q
    short = Order(p=order.p, q=order.q, constant=order.constant)
    a, c, mu = expand(np.concatenate([coef[:, :k], coef[:, k + order.P + order.Q :]], axis=1), short)
    z = css_residuals(w, n, a, c, mu, np.full(len(w), start))
    none = np.zeros((len(w), 1))
    phi = coef[:, k : k + 1] if order.P else none
    theta = coef[:, k + order.P : k + order.P + 1] if order.Q else none
    v, f = z.copy(), np.where(np.isnan(z), np.nan, 1.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        var = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
        for b in range(start, w.shape[1], order.m):
            hi = min(b + order.m, w.shape[1])
            f[:, b:hi] *= var
            if hi < w.shape[1]:
                to = min(hi + order.m, w.shape[1])
                last = slice(b, b + to - hi)
                v[:, hi:to] -= phi * z[:, last] + theta / var * v[:, last]
                var = 1 + theta**2 - theta**2 / var
    return v, f


def _log_scale(f: np.ndarray) -> np.ndarray:
    """Mean logarithm of the relative variances; 0 for a series without any."""
    return np.nansum(np.log(f), axis=1) / np.maximum(np.sum(~np.isnan(f), axis=1), 1)


def fit_css_many(w_list: list[np.ndarray], orders: list[Order], condition: int | np.ndarray, exact_seasons: bool = False) -> dict:
    """Fit problem ``i``'s differenced series ``w_list[i]`` with order ``orders[i]`` by CSS.

    All problems run in one batched solve over the union of their
    parameters; unused parameters are held at zero. Every fit conditions on
    its ``condition`` leading values (one number, or one per fit) and keeps stationary, invertible
    factors. With ``exact_seasons``, ``condition`` is one number that needs to
    cover the lags without a season only (see ``seasonal_innovations``).
    """
    union = _union_order(orders)
    masks = np.stack([_mask(o, union) for o in orders]) if orders else np.zeros((0, union.n_coef))
    w, n = _pad(w_list)
    start = np.full(len(w_list), condition)
    x0 = np.zeros((len(w_list), union.n_coef)) + 0.1
    if union.constant:
        x0[:, -1] = np.nanmean(w, axis=1)
    x0 *= masks

    def resid(x, rows):
        if exact_seasons:
            v, f = seasonal_innovations(x * masks[rows], union, w[rows], n[rows], condition)
            with np.errstate(divide="ignore", invalid="ignore"):
                return v / np.sqrt(f) * np.exp(0.5 * _log_scale(f))[:, None]
        a, c, mu = expand(x * masks[rows], union)
        return css_residuals(w[rows], n[rows], a, c, mu, start[rows])

    def valid(x, rows):
        return admissible_low_order(x * masks[rows], union)

    coef, sse = least_squares(resid, x0, valid=valid, max_iter=50, free=masks > 0)
    coef = coef * masks
    a, c, mu = expand(coef, union)
    scale = 1.0
    if exact_seasons:
        v, f = seasonal_innovations(coef, union, w, n, condition)
        # Forecasts weigh the latest errors as they are, and those of a season ago by their variance.
        e = np.where(np.arange(w.shape[1]) >= n[:, None] - union.q, v, v / f)
        scale = np.exp(_log_scale(f))
    else:
        e = css_residuals(w, n, a, c, mu, start)
    n_eff = np.sum(~np.isnan(e), axis=1).astype(float)
    k = masks.sum(axis=1) + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        sig = sse / n_eff
        ll = -0.5 * n_eff * (np.log(2 * np.pi * sig) + 1.0)
        aic = -2 * ll + 2 * k
        aicc = np.where(n_eff - k - 1 > 0, aic + 2 * k * (k + 1) / (n_eff - k - 1), np.inf)
    bic = -2 * ll + k * np.log(np.maximum(n_eff, 1))
    ok = np.isfinite(ll) & (n_eff > k) & (sse > 0)
    return {"coef": coef, "union": union, "sigma2": sig / scale, "loglik": ll, "aic": aic, "aicc": aicc, "bic": bic, "n_obs": n_eff, "e": e, "a": a, "c": c, "mu": mu, "ok": ok}


def candidate_orders(d: int, D: int, m: int, max_p: int, max_q: int, max_P: int, max_Q: int, max_order: int, allow_constant: bool) -> list[Order]:
    out = []
    for p in range(max_p + 1):
        for q in range(max_q + 1):
            for P in range(max_P + 1):
                for Q in range(max_Q + 1):
                    if p + q + P + Q > max_order:
                        continue
                    for const in ([False, True] if allow_constant and d + D <= 1 else [False]):
                        out.append(Order(p, d, q, P, D, Q, m, const))
    return out


def auto_arima(
    y_list: list[np.ndarray],
    m: int,
    max_p: int = 2,
    max_q: int = 2,
    max_P: int = 1,
    max_Q: int = 1,
    max_order: int = 5,
    d: int | None = None,
    D: int | None = None,
    max_d: int = 2,
    max_D: int = 1,
    allow_constant: bool = True,
) -> list[dict | None]:
    """Choose differences by tests and orders by AICc over every candidate.

    ``D`` is 1 when the seasonal strength of a classical decomposition
    exceeds 0.64 (and two full seasons exist), ``d`` is the number of
    differences KPSS needs. Every order within the bounds is then fitted on
    the same values, all but the first ``max_p``, and the lowest AICc wins; the
    search is exhaustive, not stepwise. Seasonal orders (``max_P``, ``max_Q``
    of at most 1) are left out only where fewer values have one a season
    earlier than the order has parameters to estimate.
    """
    if max(max_P, max_Q) > 1:
        raise ValueError("at most one seasonal AR and one seasonal MA term")
    problems_w, problems_o, owner = [], [], []
    chosen = []
    for i, y in enumerate(y_list):
        y = np.asarray(y, dtype=float)
        if D is None:
            dd = 1 if (max_D >= 1 and len(y) >= 2 * m + 2 and seasonal_strength(y, m) > SEASONAL_STRENGTH_LIMIT) else 0
        else:
            dd = D
        ds = difference(y, 0, dd, m)
        d_i = choose_d(ds, max_d) if d is None else d
        chosen.append((d_i, dd))
        w = difference(y, d_i, dd, m)
        for o in candidate_orders(d_i, dd, m, max_p, max_q, max_P, max_Q, max_order, allow_constant):
            if o.P + o.Q and len(w) - max_p - m <= o.n_coef + 1:
                continue
            problems_w.append(w)
            problems_o.append(o)
            owner.append(i)
    results: list[dict | None] = [None] * len(y_list)
    if not problems_w:
        return results
    fit = fit_css_many(problems_w, problems_o, max_p, exact_seasons=True)
    owner = np.array(owner)
    crit = np.where(fit["ok"], fit["aicc"], np.inf)
    union = fit["union"]
    for i in range(len(y_list)):
        mine = np.nonzero(owner == i)[0]
        if mine.size == 0:
            continue
        best = mine[np.argmin(crit[mine])]
        if not np.isfinite(crit[best]):
            continue
        o = problems_o[best]
        full = fit["coef"][best]
        names = union.names()
        coefs = {nm: float(v) for nm, v in zip(names, full) if _mask(o, union)[names.index(nm)] > 0}
        results[i] = {
            "order": o,
            "coefficients": coefs,
            "a": fit["a"][best],
            "c": fit["c"][best],
            "mu": float(fit["mu"][best]),
            "sigma2": float(fit["sigma2"][best]),
            "loglik": float(fit["loglik"][best]),
            "aic": float(fit["aic"][best]),
            "aicc": float(fit["aicc"][best]),
            "bic": float(fit["bic"][best]),
            "n_obs": int(fit["n_obs"][best]),
            "w": problems_w[best],
            "e": fit["e"][best],
        }
    return results


# Standard errors -------------------------------------------------------------


def observed_information_se(w_list: list[np.ndarray], coef: np.ndarray, sigma2: np.ndarray, order: Order) -> np.ndarray:
    """Standard errors of (coefficients..., sigma2) from the numerical Hessian of the exact log-likelihood."""
    w, n = _pad(w_list)
    theta = np.concatenate([coef, sigma2[:, None]], axis=1)
    rows, k = theta.shape
    h = 1e-4 * np.maximum(1.0, np.abs(theta))
    h[:, -1] = 1e-4 * np.maximum(sigma2, 1e-12)
    points, tags = [], []
    points.append(theta)
    tags.append(("0",))
    for i in range(k):
        for s in (1, -1):
            t = theta.copy()
            t[:, i] += s * h[:, i]
            points.append(t)
            tags.append(("d", i, s))
    for i in range(k):
        for j in range(i + 1, k):
            for si in (1, -1):
                for sj in (1, -1):
                    t = theta.copy()
                    t[:, i] += si * h[:, i]
                    t[:, j] += sj * h[:, j]
                    points.append(t)
                    tags.append(("o", i, j, si, sj))
    # One point at a time, so that memory doesn't grow with their number.
    ll = np.stack([exact_loglik(w, n, *expand(point[:, :-1], order), sigma2=point[:, -1])[0] for point in points])
    f0 = ll[0]
    hess = np.zeros((rows, k, k))
    pos = {tag: r for r, tag in enumerate(tags)}
    for i in range(k):
        hess[:, i, i] = (ll[pos[("d", i, 1)]] - 2 * f0 + ll[pos[("d", i, -1)]]) / h[:, i] ** 2
        for j in range(i + 1, k):
            v = (ll[pos[("o", i, j, 1, 1)]] - ll[pos[("o", i, j, 1, -1)]] - ll[pos[("o", i, j, -1, 1)]] + ll[pos[("o", i, j, -1, -1)]]) / (4 * h[:, i] * h[:, j])
            hess[:, i, j] = hess[:, j, i] = v
    se = np.full((rows, k), np.nan)
    for r in range(rows):
        try:
            cov = np.linalg.inv(-hess[r])
            d = np.diag(cov)
            se[r] = np.where(d > 0, np.sqrt(np.abs(d)), np.nan)
        except np.linalg.LinAlgError:
            pass
    return se


# Regression with ARMA errors --------------------------------------------------
