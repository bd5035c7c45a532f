"""A point-by-point STL, written as plainly as possible, to check the
vectorized kernel of ``tidemark.operators.stl`` against."""

import numpy as np

PERIOD, SEASONAL_SPAN, TREND_SPAN, INNER_PASSES = 12, 7, 37, 5


def _loess_at(y: np.ndarray, xs: float, left: int, right: int, span: int, degree: int) -> float | None:
    """LOESS estimate at position ``xs`` (1-based) from points left..right (1-based)."""
    n = len(y)
    h = max(xs - left, right - xs)
    if span > n:
        h += (span - n) // 2
    idx = np.arange(left, right + 1, dtype="float64")
    r = np.abs(idx - xs)
    w = np.zeros_like(r)
    inner = r <= 0.999 * h
    w[inner] = np.where(r[inner] <= 0.001 * h, 1.0, (1 - (r[inner] / h) ** 3) ** 3) if h > 0 else 1.0
    total = w.sum()
    if total <= 0:
        return None
    w = w / total
    if h > 0 and degree > 0:
        a = (w * idx).sum()
        c = (w * (idx - a) ** 2).sum()
        if np.sqrt(c) > 0.001 * (n - 1):
            b = (xs - a) / c
            w = w * (b * (idx - a) + 1)
    return float((w * y[left - 1:right]).sum())


def _loess(y: np.ndarray, span: int, degree: int = 1) -> np.ndarray:
    n = len(y)
    if n < 2:
        return y.copy()
    out = np.empty(n)
    if span >= n:
        for i in range(1, n + 1):
            v = _loess_at(y, i, 1, n, span, degree)
            out[i - 1] = y[i - 1] if v is None else v
        return out
    half = (span + 1) // 2
    left, right = 1, span
    for i in range(1, n + 1):
        if i > half and right != n:
            left += 1
            right += 1
        v = _loess_at(y, i, left, right, span, degree)
        out[i - 1] = y[i - 1] if v is None else v
    return out


def _cycle_smooth(y: np.ndarray, period: int, span: int) -> np.ndarray:
    n = len(y)
    out = np.empty(n + 2 * period)
    for j in range(period):
        sub = y[j::period]
        k = len(sub)
        sm = np.empty(k + 2)
        sm[1:k + 1] = _loess(sub, span)
        v = _loess_at(sub, 0, 1, min(span, k), span, 1)
        sm[0] = sm[1] if v is None else v
        v = _loess_at(sub, k + 1, max(1, k - span + 1), k, span, 1)
        sm[k + 1] = sm[k] if v is None else v
        out[j::period][:k + 2] = sm
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.insert(x, 0, 0.0))
    return (c[length:] - c[:-length]) / length


def decompose(y: np.ndarray, period: int = PERIOD, seasonal: int = SEASONAL_SPAN,
              trend: int = TREND_SPAN, passes: int = INNER_PASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, seasonal and residual parts of ``y`` (consecutive periods)."""
    y = np.asarray(y, dtype="float64")
    n = len(y)
    low_pass = period + 1 if period % 2 == 0 else period + 2
    t = np.zeros(n)
    s = np.zeros(n)
    for _ in range(passes):
        c = _cycle_smooth(y - t, period, seasonal)
        lp = _moving_average(_moving_average(_moving_average(c, period), period), 3)
        lp = _loess(lp, low_pass)
        s = c[period:period + n] - lp
        t = _loess(y - s, trend)
    return t, s, y - t - s
