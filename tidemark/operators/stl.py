"""Seasonal-trend decomposition by LOESS (Cleveland et al. 1990), per reservoir.

The decomposition needs the whole (short) monthly series of one reservoir at
a time, so it runs in ``groupBy('fid').applyInPandas`` with a NumPy kernel.
A monthly series has at most twelve rows a year, which bounds every group.

The kernel follows the published algorithm: an inner loop of cycle-subseries
smoothing (extended one period at each end), a low-pass filter of moving
averages of lengths period, period and 3 followed by LOESS, seasonal =
smoothed cycle - low-pass, and trend smoothing of the deseasonalised series.
LOESS uses tricube weights over the ``span`` nearest points and a locally
linear fit; the non-robust variant runs five inner passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_functions, spread_by

PERIOD = 12
SEASONAL_SPAN = 7
TREND_SPAN = 37
INNER_PASSES = 5


def _loess_many(y: np.ndarray, xs: np.ndarray, lefts: np.ndarray, span: int,
                width: int, degree: int = 1) -> np.ndarray:
    """LOESS estimates of ``y`` at positions ``xs`` (1-based), each from the
    ``width`` points starting at ``lefts`` (1-based). NaN where no point has
    weight. All positions are evaluated together as a matrix."""
    n = len(y)
    xs = np.asarray(xs, dtype="float64")[:, None]
    lefts = np.asarray(lefts, dtype="int64")[:, None]
    idx = lefts + np.arange(width)[None, :]
    pos = idx.astype("float64")
    h = np.maximum(xs - lefts, lefts + (width - 1) - xs)
    if span > n:
        h = h + (span - n) // 2
    r = np.abs(pos - xs)
    safe_h = np.where(h > 0, h, 1.0)
    w = np.where(r <= 0.999 * h, np.where(r <= 0.001 * h, 1.0, (1 - (r / safe_h) ** 3) ** 3), 0.0)
    total = w.sum(axis=1, keepdims=True)
    w = w / np.where(total > 0, total, 1.0)
    if degree > 0:
        a = (w * pos).sum(axis=1, keepdims=True)
        c = (w * (pos - a) ** 2).sum(axis=1, keepdims=True)
        adjust = (h > 0) & (np.sqrt(c) > 0.001 * (n - 1))
        b = np.where(adjust, (xs - a) / np.where(c > 0, c, 1.0), 0.0)
        w = np.where(adjust, w * (b * (pos - a) + 1), w)
    out = (w * y[idx - 1]).sum(axis=1)
    return np.where(total[:, 0] > 0, out, np.nan)


def _loess(y: np.ndarray, span: int, degree: int = 1) -> np.ndarray:
    """LOESS smooth of ``y`` at every position: a window of ``span`` points
    centred where possible, the whole series when it is shorter."""
    n = len(y)
    if n < 2:
        return y.copy()
    i = np.arange(1, n + 1)
    if span >= n:
        v = _loess_many(y, i, np.ones(n, dtype="int64"), span, n, degree)
    else:
        half = (span + 1) // 2
        lefts = 1 + np.minimum(np.maximum(i - half, 0), n - span)
        v = _loess_many(y, i, lefts, span, span, degree)
    return np.where(np.isnan(v), y, v)


def _cycle_smooth(y: np.ndarray, period: int, span: int) -> np.ndarray:
    n = len(y)
    out = np.empty(n + 2 * period)
    for j in range(period):
        sub = y[j::period]
        k = len(sub)
        sm = np.empty(k + 2)
        sm[1:k + 1] = _loess(sub, span)
        width = min(span, k)
        ends = _loess_many(sub, np.array([0, k + 1]), np.array([1, max(1, k - span + 1)]), span, width)
        sm[0] = sm[1] if np.isnan(ends[0]) else ends[0]
        sm[k + 1] = sm[k] if np.isnan(ends[1]) else ends[1]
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


def variability(monthly: DataFrame, period: int = PERIOD, seasonal: int = SEASONAL_SPAN,
                trend: int = TREND_SPAN) -> DataFrame:
    """Per reservoir: mean, median, sd_intra and sd_inter (sample deviations of
    the seasonal and trend parts) and rsd_intra, rsd_inter (divided by the
    mean, only when the median is non-zero). Series shorter than two periods
    get null deviations. Input rows: fid, time, area (one per month)."""
    ship_functions()

    def per_reservoir(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time")
        y = pdf["area"].to_numpy(dtype="float64")
        mean, median = float(np.mean(y)), float(np.median(y))
        sd_intra = sd_inter = rsd_intra = rsd_inter = None
        if len(y) >= 2 * period:
            t, s, _ = decompose(y, period, seasonal, trend)
            sd_intra, sd_inter = float(np.std(s, ddof=1)), float(np.std(t, ddof=1))
            if median != 0 and mean != 0:
                rsd_intra, rsd_inter = sd_intra / mean, sd_inter / mean
        return pd.DataFrame([{"fid": int(pdf["fid"].iloc[0]), "n_months": len(y), "mean": mean,
                              "median": median, "sd_intra": sd_intra, "sd_inter": sd_inter,
                              "rsd_intra": rsd_intra, "rsd_inter": rsd_inter}])

    schema = ("fid long, n_months long, mean double, median double, sd_intra double, "
              "sd_inter double, rsd_intra double, rsd_inter double")
    rows = monthly.filter(F.col("area").isNotNull()).select("fid", "time", "area")
    return spread_by(rows, "fid").groupBy("fid").applyInPandas(per_reservoir, schema)


def components(monthly: DataFrame, period: int = PERIOD, seasonal: int = SEASONAL_SPAN,
               trend: int = TREND_SPAN) -> DataFrame:
    """Row-level trend, seasonal and residual of each reservoir's series
    (null parts for series shorter than two periods)."""
    ship_functions()

    def per_reservoir(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time").reset_index(drop=True)
        y = pdf["area"].to_numpy(dtype="float64")
        if len(y) >= 2 * period:
            t, s, r = decompose(y, period, seasonal, trend)
        else:
            t = s = r = np.full(len(y), np.nan)
        return pdf.assign(trend=t, seasonal=s, residual=r)

    schema = "fid long, time timestamp, area double, trend double, seasonal double, residual double"
    rows = monthly.filter(F.col("area").isNotNull()).select("fid", "time", "area")
    return spread_by(rows, "fid").groupBy("fid").applyInPandas(per_reservoir, schema)
