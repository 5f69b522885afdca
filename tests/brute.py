"""Brute-force solvers of the model objectives, in NumPy, for checking the Spark fits."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray, y: np.ndarray, reg: float, iters: int = 100) -> tuple[np.ndarray, float]:
    """Newton's method on mean log loss + (reg/2) * sum (s_j b_j)^2, s_j sample std."""
    n, p = x.shape
    s = x.std(axis=0, ddof=1)
    keep = s > 0
    xs = x[:, keep]
    pen = reg * s[keep] ** 2
    w = np.zeros(xs.shape[1] + 1)
    a = np.hstack([np.ones((n, 1)), xs])
    for _ in range(iters):
        z = a @ w
        pr = 1 / (1 + np.exp(-z))
        grad = a.T @ (pr - y) / n
        grad[1:] += pen * w[1:]
        h = (a * (pr * (1 - pr))[:, None]).T @ a / n
        h[1:, 1:] += np.diag(pen)
        step = np.linalg.solve(h, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    beta = np.zeros(p)
    beta[keep] = w[1:]
    return beta, float(w[0])


def elastic_net(
    x: np.ndarray, y: np.ndarray, reg: float, mix: float, sweeps: int = 20000, tol: float = 1e-14
) -> tuple[np.ndarray, float]:
    """Coordinate descent on (1/2n) sum r^2 + reg*mix*sum s_j|b_j| + reg*(1-mix)/(2 sy) sum s_j^2 b_j^2,
    s_j and sy population standard deviations; the intercept is profiled out."""
    n, p = x.shape
    s = x.std(axis=0)
    sy = y.std()
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    beta = np.zeros(p)
    keep = np.where(s > 0)[0]
    col_sq = (xc**2).sum(axis=0) / n
    r = yc.copy()
    for _ in range(sweeps):
        delta = 0.0
        for j in keep:
            old = beta[j]
            rho = xc[:, j] @ r / n + col_sq[j] * old
            l1 = reg * mix * s[j]
            l2 = reg * (1 - mix) * s[j] ** 2 / sy
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (col_sq[j] + l2)
            if new != old:
                r -= xc[:, j] * (new - old)
                beta[j] = new
                delta = max(delta, abs(new - old))
        if delta < tol:
            break
    intercept = float(y.mean() - x.mean(axis=0) @ beta)
    return beta, intercept


def ridge(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[np.ndarray, float]:
    """Closed form of the mix = 0 objective above."""
    n, p = x.shape
    s = x.std(axis=0)
    keep = s > 0
    xc = (x - x.mean(axis=0))[:, keep]
    yc = y - y.mean()
    a = xc.T @ xc / n + np.diag(reg * s[keep] ** 2 / y.std())
    b = np.linalg.solve(a, xc.T @ yc / n)
    beta = np.zeros(p)
    beta[keep] = b
    return beta, float(y.mean() - x.mean(axis=0) @ beta)
