"""Distribution fits per group and standard-normal scores.

A fit needs all values of one group at once, so they are collected into an
array. Groups are (reservoir, calendar month): one value a year, which bounds
them. A task gets many groups at a time and fits those of one size together. The
kernel is NumPy only:

* shape and scale of a gamma distribution by maximum likelihood for a fixed
  location (Newton on log k - digamma(k) = log(mean) - mean(log));
* its location by the profile likelihood, among shapes of 1 and more. Below 1
  the likelihood has no bound, as the density is infinite at the location. Where
  the best shape is 1, that is an exponential distribution. Samples that aren't
  skewed to the right have no best gamma: the likelihood keeps rising towards the
  normal distribution, which is then the fit;
* the regularized lower incomplete gamma by its series (x < k + 1) or
  continued fraction (Lentz), for the CDF.

With ``include_zero`` the zero share p0 = count(x == 0) / n (n counts nulls
too) is split off and the fit uses finite non-zero values; the score is
ppf(p0 + (1 - p0) cdf(x)), and zeros map to ppf(p0).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.functions.distributions import normal_ppf_np
from tidemark.session import ship_functions, spread_by

# Shapes from which a gamma distribution can't be told from a normal one.
NORMAL_SHAPE = 1e5
# Gamma fits that are the best of their family, an exponential or a normal distribution.
FITTED = ("ok", "exponential", "normal")
# Locations tried first, as logarithms of their distance: this far to either side of the moments', in these steps.
REACH, STEP = 12, 0.25
# Values of all samples that are fitted at once.
VALUES = 1 << 16
# Shape, location, scale and status.
Fit = tuple[float, float, float, str]


def _log_less_digamma(k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log(k) - digamma(k) and its derivative, by their series; shapes under 6 are moved up by 6 first."""
    x, low = np.where(k < 6, k + 6, k), np.flatnonzero(k < 6)
    f = 1 / (x * x)
    value = 0.5 / x + f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))
    slope = -f * (0.5 + (1 / 6 - f * (1 / 30 - f * (1 / 42 - f * (1 / 30 - f * 5 / 66)))) / x)
    if len(low):
        steps = 1 / (k[low, None] + np.arange(6))
        value[low] += np.log(k[low] / x[low]) + steps.sum(axis=1)
        slope[low] += 1 / k[low] - 1 / x[low] - (steps * steps).sum(axis=1)
    return value, slope


def _best_shapes(s: np.ndarray) -> np.ndarray:
    """The gamma shapes of samples with these log(mean) - mean(log), infinite where there is none."""
    found = np.full(s.shape, np.inf)
    live = np.flatnonzero(~(s <= 0))
    s = s[live]
    k = (3 - s + np.sqrt((s - 3) ** 2 + 24 * s)) / (12 * s)
    for _ in range(50):
        if not len(live):
            break
        value, slope = _log_less_digamma(k)
        new = k - (value - s) / slope
        new = np.where(new <= 0, k / 2, new)
        found[live] = new
        going = ~(np.abs(new - k) < 1e-12 * k)
        live, k, s = live[going], new[going], s[going]
    return found


def _shape_for(z: np.ndarray) -> np.ndarray:
    """The gamma shape of each row of ``z``, infinite where there is none."""
    found = _best_shapes(np.atleast_1d(np.log(z.mean(axis=-1)) - np.log(z).mean(axis=-1)))
    return found if z.ndim > 1 else found[0]


def _lgamma(k: np.ndarray) -> np.ndarray:
    return np.asarray(np.frompyfunc(math.lgamma, 1, 1)(k), dtype="float64")


def _loglik(z: np.ndarray, k: np.ndarray, scale: np.ndarray) -> np.ndarray:
    k, scale = np.asarray(k, dtype="float64"), np.asarray(scale, dtype="float64")
    each = (k - 1) * np.log(z).mean(axis=-1) - z.mean(axis=-1) / scale
    return z.shape[-1] * (each - _lgamma(k) - k * np.log(scale))


def fit_gammas(x: np.ndarray) -> list[Fit]:
    """Three-parameter gamma fits of samples of one size, a row each.

    With status ``exponential`` the shape is 1, and loc and scale are the unbiased ones, so the least value keeps a
    probability. With ``normal`` the shape is infinite, and loc and scale are the mean and deviation.
    """
    least, mean, deviation = x.min(axis=1), x.mean(axis=1), x.std(axis=1)
    found: list[Fit] = [(math.inf, float(m), float(d), "normal") for m, d in zip(mean, deviation)]
    skew = (((x - mean[:, None]) / deviation[:, None]) ** 3).mean(axis=1)
    skewed = np.flatnonzero(skew > 0)
    if not len(skewed):
        return found
    x, least, mean, deviation, skew = x[skewed], least[skewed], mean[skewed], deviation[skewed], skew[skewed]

    size = x.shape[1]

    def profile(which: np.ndarray, log_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Likelihood, shape and scale with each location that far under the least value."""
        z = x[which] - least[which, None] + np.exp(log_gap)[:, None]
        centre, logs = z.mean(axis=1), np.log(z).mean(axis=1)
        k = _best_shapes(np.log(centre) - logs)
        likelihood, scale = np.full(len(k), -np.inf), np.full(len(k), np.nan)
        ok = (k >= 1) & (k < NORMAL_SHAPE)
        scale[ok] = centre[ok] / k[ok]
        likelihood[ok] = size * ((k[ok] - 1) * logs[ok] - k[ok] * (1 + np.log(scale[ok])) - _lgamma(k[ok]))
        return likelihood, k, scale

    def rises(which: np.ndarray, log_gap: np.ndarray) -> np.ndarray:
        """Whether the likelihood grows with the distance of the location there, or the shape is still under 1."""
        z = x[which] - least[which, None] + np.exp(log_gap)[:, None]
        centre, inverse = z.mean(axis=1), (1 / z).mean(axis=1)
        k = _best_shapes(np.log(centre) - np.log(z).mean(axis=1))
        return (k < 1) | (k < NORMAL_SHAPE) & ((k - 1) * inverse > k / centre)

    # The moments' location lies between the two ends: shapes fall under 1 towards one, and reach the normal at the other.
    every = np.arange(len(x))
    around = np.log(np.maximum(least - mean + 2 * deviation / skew, 1e-3 * deviation))
    best, best_at, last = np.full(len(x), -np.inf), np.zeros(len(x), int), np.zeros(len(x), int)
    live, at = every, 0
    while len(live):
        likelihood, k, _ = profile(live, around[live] + (STEP * at - REACH))
        better = likelihood > best[live]
        best[live[better]], best_at[live[better]], last[live] = likelihood[better], at, at
        live = live[(k < NORMAL_SHAPE) | (STEP * at < 2 * REACH)]
        at += 1
    a = around + (STEP * np.maximum(best_at - 1, 0) - REACH)
    b = around + (STEP * np.minimum(best_at + 1, last) - REACH)
    while len(live := np.flatnonzero(b - a > 1e-9)):
        middle = (a[live] + b[live]) / 2
        up = rises(live, middle)
        a[live], b[live] = np.where(up, middle, a[live]), np.where(up, b[live], middle)
    # At the end of the range of shapes only one side has a fit.
    best_gap = np.where(profile(every, a)[0] > profile(every, b)[0], a, b)
    likelihood, k, scale = profile(every, best_gap)
    exponential = -size * (np.log(mean - least) + 1)
    normal = -size * (np.log(2 * math.pi * deviation ** 2) + 1) / 2
    for i, at in enumerate(skewed):
        if likelihood[i] > exponential[i]:
            found[at] = float(k[i]), float(least[i] - np.exp(best_gap[i])), float(scale[i]), "ok"
        elif exponential[i] > normal[i]:
            wide = float((mean[i] - least[i]) * size / (size - 1))
            found[at] = 1.0, float(least[i]) - wide / size, wide, "exponential"
    return found


def gamma_cdf(x: np.ndarray, k: np.ndarray, loc: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """CDF of the three-parameter gamma distribution; normal for an infinite shape.

    Parameters are of all values or of each. A value leaves the iteration when its own sum has converged.
    """
    x, k, loc, scale = np.broadcast_arrays(*(np.asarray(v, dtype="float64") for v in (x, k, loc, scale)))
    z, k = np.atleast_1d((x - loc) / scale).ravel(), np.atleast_1d(k).ravel()
    found = np.where(np.isnan(z), np.nan, 0.0)
    normal = np.flatnonzero(np.isinf(k))
    found[normal] = [math.erfc(-v / math.sqrt(2)) / 2 for v in z[normal]]

    inside = np.isfinite(k) & (z > 0)
    factor = np.zeros(len(z))
    factor[inside] = np.exp(-z[inside] + k[inside] * np.log(z[inside]) - _lgamma(k[inside]))
    live = np.flatnonzero(inside & (z < k + 1))
    v, a = z[live], k[live]
    term = 1 / a
    total = term.copy()
    while len(live):
        a = a + 1
        term = term * v / a
        total = total + term
        found[live] = total * factor[live]
        going = term > total * 1e-16
        live, v, a, term, total = (held[going] for held in (live, v, a, term, total))

    live = np.flatnonzero(inside & (z >= k + 1))
    b, shape = z[live] + 1 - k[live], k[live]
    c, d = np.full(len(live), 1e300), 1 / b
    fraction, n = d, 0
    while len(live) and n < 10 * NORMAL_SHAPE:
        n += 1
        b = b + 2
        d = 1 / (b - n * (n - shape) * d)
        c = b - n * (n - shape) / c
        fraction = fraction * c * d
        found[live] = 1 - factor[live] * fraction
        going = np.abs(c * d - 1) > 1e-15
        live, b, shape, c, d, fraction = (held[going] for held in (live, b, shape, c, d, fraction))
    return found.reshape(x.shape)


def _nelder_mead(f: Callable[[np.ndarray, np.ndarray], np.ndarray], x0: np.ndarray, step: np.ndarray,
                 iters: int = 600, tol: float = 1e-10) -> np.ndarray:
    """Minimise many functions at once by the Nelder-Mead simplex method, each from its row of ``x0``.

    ``f(which, points)`` gives the value of function ``which[i]`` at ``points[i]``. Every function takes the steps that it
    would take alone, and leaves when it has converged.
    """
    size = x0.shape[1]
    points = np.repeat(x0[:, None], size + 1, axis=1)
    points[:, 1:] += np.eye(size) * step[:, None]
    live, found = np.arange(len(x0)), x0.copy()
    values = np.stack([f(live, points[:, k]) for k in range(size + 1)], axis=1)
    for _ in range(iters):
        order = np.argsort(values, axis=1, kind="stable")
        points, values = np.take_along_axis(points, order[:, :, None], 1), np.take_along_axis(values, order, 1)
        least, most = values[:, 0], values[:, -1]
        with np.errstate(invalid="ignore"):
            done = np.abs(most - least) <= tol * (np.abs(least) + tol)
        found[live[done]] = points[done, 0]
        live, points, values = live[~done], points[~done], values[~done]
        if not len(live):
            return found
        worst, centre = points[:, -1].copy(), points[:, :-1].mean(axis=1)
        moved = centre + (centre - worst)
        value = f(live, moved)
        further, back = np.flatnonzero(value < values[:, 0]), np.flatnonzero(~(value < values[:, -2]))
        if len(further):
            expanded = centre[further] + 2 * (centre[further] - worst[further])
            reached = f(live[further], expanded)
            better = reached < value[further]
            moved[further[better]], value[further[better]] = expanded[better], reached[better]
        shrunk = back[:0]
        if len(back):
            moved[back] = centre[back] + 0.5 * (worst[back] - centre[back])
            value[back] = f(live[back], moved[back])
            shrunk = back[~(value[back] < values[back, -1])]
        kept = np.setdiff1d(np.arange(len(live)), shrunk)
        points[kept, -1], values[kept, -1] = moved[kept], value[kept]
        if len(shrunk):
            points[shrunk, 1:] = points[shrunk, :1] + 0.5 * (points[shrunk, 1:] - points[shrunk, :1])
            for k in range(1, size + 1):
                values[shrunk, k] = f(live[shrunk], points[shrunk, k])
    found[live] = points[np.arange(len(live)), np.argmin(values, axis=1)]
    return found


def gev_logpdf(x: np.ndarray, c: float, loc: float, scale: float) -> np.ndarray:
    """Log density of the generalized extreme value distribution with shape
    ``c`` in the sign convention F(x) = exp(-(1 - c z)^(1/c)), z = (x - loc)/scale."""
    z = (np.asarray(x, dtype="float64") - loc) / scale
    if abs(c) < 1e-12:
        return -math.log(scale) - z - np.exp(-z)
    t = 1 - c * z
    with np.errstate(divide="ignore", invalid="ignore"):
        out = -math.log(scale) + (1 / c - 1) * np.log(t) - np.power(t, 1 / c)
    return np.where(t > 0, out, -np.inf)


def gev_cdf(x: np.ndarray, c: np.ndarray, loc: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """CDF of the generalized extreme value distribution (same convention); parameters are of all values or of each."""
    z = (np.asarray(x, dtype="float64") - loc) / scale
    gumbel = np.abs(c) < 1e-12
    shape = np.where(gumbel, 1.0, c)
    t = 1 - shape * z
    with np.errstate(all="ignore"):
        inside = np.exp(-np.power(np.where(t > 0, t, 1.0), 1 / shape))
        limit = np.exp(-np.exp(-z))
    beyond = np.where(shape > 0, 1.0, 0.0)
    return np.where(np.isnan(z), np.nan, np.where(gumbel, limit, np.where(t > 0, inside, beyond)))


def fit_gevs(x: np.ndarray) -> list[Fit]:
    """Maximum-likelihood GEV fits of samples of one size, a row each, started from the moment estimates of the Gumbel case."""
    scale0 = math.sqrt(6) * x.std(axis=1) / math.pi
    loc0 = x.mean(axis=1) - 0.5772156649 * scale0

    def nll(which: np.ndarray, p: np.ndarray) -> np.ndarray:
        c, loc, log_scale = p.T[:, :, None]
        scale = np.exp(log_scale)
        with np.errstate(all="ignore"):
            z = (x[which] - loc) / scale
            t = 1 - c * z
            gumbel = np.abs(c) < 1e-12
            shape = np.where(gumbel, 1.0, c)
            ll = -log_scale + np.where(gumbel, -z - np.exp(-z), (1 / shape - 1) * np.log(t) - np.power(t, 1 / shape))
            return np.where(np.isfinite(ll).all(axis=1), -ll.sum(axis=1), np.inf)

    start = np.stack([np.full(len(x), 0.1), loc0, np.log(scale0)], axis=1)
    best = _nelder_mead(nll, start, np.stack([np.full(len(x), 0.1), 0.1 * scale0, np.full(len(x), 0.1)], axis=1))
    fitted = np.isfinite(nll(np.arange(len(x)), best))
    return [(float(c), float(loc), math.exp(log_scale), "ok" if ok else "failed") for (c, loc, log_scale), ok in zip(best, fitted)]


def fit_all(samples: Sequence[np.ndarray], fits: Callable[[np.ndarray], list[Fit]]) -> list[Fit]:
    """The fit of every sample. Samples of one size are fitted together, about ``VALUES`` values at a time."""
    found: list[Fit] = [(math.nan, math.nan, math.nan, "too_few_distinct")] * len(samples)
    sizes: dict[int, list[int]] = {}
    for at, sample in enumerate(samples):
        if len(sample) >= 3 and np.ptp(sample) > 0:
            sizes.setdefault(len(sample), []).append(at)
    for size, members in sizes.items():
        many = max(1, VALUES // size)
        for first in range(0, len(members), many):
            some = members[first:first + many]
            for at, fit in zip(some, fits(np.stack([samples[i] for i in some]))):
                found[at] = fit
    return found


def fit_gamma(x: np.ndarray) -> Fit:
    """(shape, loc, scale, status) of a three-parameter gamma fit; see ``fit_gammas``."""
    return fit_all([np.asarray(x, dtype="float64")], fit_gammas)[0]


def fit_gev(x: np.ndarray) -> Fit:
    """(shape, loc, scale, status) of a maximum-likelihood GEV fit."""
    return fit_all([np.asarray(x, dtype="float64")], fit_gevs)[0]


FITS = {"gamma": (fit_gammas, gamma_cdf), "genextreme": (fit_gevs, gev_cdf)}


def distribution_index(series: DataFrame, dist: str = "gamma", key: str = "fid", value: str = "area",
                       include_zero: bool = True) -> DataFrame:
    """Per key and calendar month: a fit of the named distribution
    ('gamma' or 'genextreme'), the zero share and, per row, the standard-normal
    score ppf(p0 + (1 - p0) cdf(x)). The normal family runs without Python in
    ``operators.stats``. Input rows: key, time, value."""
    if dist not in FITS:
        raise ValueError(f"unknown distribution {dist!r}; expected one of {sorted(FITS)}")
    fits, cdf = FITS[dist]
    ship_functions()

    def scores(values: pd.Series) -> pd.DataFrame:
        """One row per sample: its fit, its zero share and the scores of its values."""
        areas = [np.asarray(v, dtype="float64") for v in values]
        shares = [float(np.sum(v == 0)) / len(v) if include_zero else 0.0 for v in areas]
        found = fit_all([v[np.isfinite(v) & (v != 0)] if include_zero else v[np.isfinite(v)] for v in areas], fits)
        fitted = pd.DataFrame(found, columns=["shape", "loc", "scale", "status"]).assign(p_zero=shares)
        # All values together, each with its sample's fit.
        sizes = [len(v) for v in areas]
        each = fitted.loc[np.repeat(np.arange(len(areas)), sizes)]
        area, p0 = np.concatenate([np.empty(0), *areas]), each["p_zero"].to_numpy()
        scored = np.isfinite(area) & each["status"].isin(FITTED).to_numpy()
        shape, loc, scale = (each[name].to_numpy()[scored] for name in ("shape", "loc", "scale"))
        prob = np.full(len(area), np.nan)
        prob[scored] = p0[scored] + (1 - p0[scored]) * cdf(area[scored], shape, loc, scale)
        if include_zero:
            prob = np.where(scored & (area == 0), p0, prob)
        indexes = np.split(normal_ppf_np(prob), np.cumsum(sizes)[:-1]) if sizes else []
        return fitted.assign(index=indexes)[["shape", "loc", "scale", "p_zero", "status", "index"]]

    score = F.pandas_udf(scores, "shape double, loc double, scale double, p_zero double, status string, index array<double>")
    rows = series.select(F.col(key).cast("long").alias(key), "time", F.col(value).cast("double").alias("value"),
                         timefn.month_of_year("time").alias("month_of_year"))
    samples = spread_by(rows, key, "month_of_year").groupBy(key, "month_of_year").agg(
        F.collect_list(F.struct("time", "value")).alias("months"))
    fitted = samples.withColumn("fit", score(F.transform("months", lambda month: month["value"])))
    each = fitted.select(key, "month_of_year", "fit", F.inline(F.arrays_zip("months", F.col("fit.index").alias("index"))))
    blank = F.lit(None).cast("double")
    return each.select(key, "month_of_year", "months.time", F.nanvl("months.value", blank).alias(value), "fit.shape", "fit.loc",
                       "fit.scale", "fit.p_zero", "fit.status", F.nanvl("index", blank).alias("index"))


def gamma_index(series: DataFrame, key: str = "fid", value: str = "area",
                include_zero: bool = True) -> DataFrame:
    """``distribution_index`` with the three-parameter gamma distribution."""
    return distribution_index(series, "gamma", key, value, include_zero)
