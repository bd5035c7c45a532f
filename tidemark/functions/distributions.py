"""Normal distribution functions as column expressions and as SQL text.

Spark has no ``erf``. The standard normal CDF here is the double-precision
rational approximation of Hart (1968) in the form published by West (2005),
"Better approximations to cumulative normal functions"; its error is at the
level of double rounding. The same coefficients generate a Spark column
expression, an SQL expression (so DuckDB checks use the identical formula)
and a NumPy function for Python-side fits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart/West coefficients: numerator and denominator polynomials in |x|,
# highest degree first; 1/sqrt(2 pi) scaling is folded in.
_NUMERATOR = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
              112.079291497871, 221.213596169931, 220.206867912376)
_DENOMINATOR = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
                296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)
_SWITCH = 7.07106781186547
_CUTOFF = 37.0
_SQRT_2PI = 2.506628274631


def _horner(coeffs, a):
    acc = coeffs[0] * a + coeffs[1]
    for c in coeffs[2:]:
        acc = acc * a + c
    return acc


def normal_cdf(x) -> Column:
    """Standard normal CDF of a column (null stays null)."""
    x = F.col(x) if isinstance(x, str) else x
    a = F.abs(x)
    e = F.exp(-a * a / 2)
    near = e * _horner(_NUMERATOR, a) / _horner(_DENOMINATOR, a)
    tail = e / (a + 1 / (a + 2 / (a + 3 / (a + 4 / (a + 0.65))))) / _SQRT_2PI
    lower = F.when(a > _CUTOFF, F.lit(0.0)).when(a < _SWITCH, near).otherwise(tail)
    return F.when(x > 0, 1 - lower).otherwise(lower)


def _horner_sql(coeffs, a: str) -> str:
    acc = f"({coeffs[0]!r} * {a} + {coeffs[1]!r})"
    for c in coeffs[2:]:
        acc = f"({acc} * {a} + {c!r})"
    return acc


def normal_cdf_sql(x: str) -> str:
    """The same CDF as SQL text over the expression ``x``."""
    a = f"abs({x})"
    e = f"exp(-{a} * {a} / 2)"
    near = f"{e} * {_horner_sql(_NUMERATOR, a)} / {_horner_sql(_DENOMINATOR, a)}"
    tail = f"{e} / ({a} + 1 / ({a} + 2 / ({a} + 3 / ({a} + 4 / ({a} + 0.65))))) / {_SQRT_2PI!r}"
    lower = f"(CASE WHEN {a} > {_CUTOFF!r} THEN 0.0 WHEN {a} < {_SWITCH!r} THEN {near} ELSE {tail} END)"
    return f"(CASE WHEN ({x}) > 0 THEN 1 - {lower} ELSE {lower} END)"


def normal_cdf_np(x: np.ndarray) -> np.ndarray:
    """The same CDF in NumPy."""
    x = np.asarray(x, dtype="float64")
    a = np.abs(x)
    e = np.exp(-a * a / 2)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        near = e * _horner(_NUMERATOR, a) / _horner(_DENOMINATOR, a)
        tail = e / (a + 1 / (a + 2 / (a + 3 / (a + 4 / (a + 0.65))))) / _SQRT_2PI
    lower = np.where(a > _CUTOFF, 0.0, np.where(a < _SWITCH, near, tail))
    return np.where(x > 0, 1 - lower, lower)


def normal_ppf_np(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF by bracketed Newton steps on ``normal_cdf_np``.

    p of 0 or 1 gives -inf or inf; outside [0, 1] or NaN gives NaN.
    """
    p = np.asarray(p, dtype="float64")
    out = np.full(p.shape, np.nan)
    ok = (p > 0) & (p < 1)
    out[p == 0] = -np.inf
    out[p == 1] = np.inf
    if not ok.any():
        return out
    q = p[ok]
    lo, hi = np.full(q.shape, -40.0), np.full(q.shape, 40.0)
    z = np.zeros(q.shape)
    for _ in range(200):
        f = normal_cdf_np(z) - q
        lo = np.where(f < 0, z, lo)
        hi = np.where(f > 0, z, hi)
        dens = np.exp(-z * z / 2) / _SQRT_2PI
        with np.errstate(divide="ignore", invalid="ignore"):
            step = z - f / dens
        bad = ~np.isfinite(step) | (step <= lo) | (step >= hi)
        new = np.where(bad, (lo + hi) / 2, step)
        if np.all(np.abs(new - z) <= 1e-15 * np.maximum(1, np.abs(z))):
            z = new
            break
        z = new
    out[ok] = z
    return out
