"""Distribution fits: recovery on samples drawn from known parameters, the
likelihood at the fit, held-out calibration, and naming."""

import datetime as dt

import numpy as np
import pytest

from tidemark.operators import distfit


def _gev_sample(rng, c, loc, scale, n):
    u = rng.uniform(size=n)
    return loc - scale * np.log(-np.log(u)) if c == 0 else loc + scale * (1 - (-np.log(u)) ** c) / c


@pytest.mark.parametrize("c,loc,scale", [(0.2, 100.0, 10.0), (-0.1, 5e5, 2e4), (0.0, 50.0, 5.0)])
def test_gev_fit_recovers_parameters(c, loc, scale):
    rng = np.random.default_rng(11)
    fit_on, held_out = _gev_sample(rng, c, loc, scale, 600), _gev_sample(rng, c, loc, scale, 600)
    k, l, s, status = distfit.fit_gev(fit_on)
    assert status == "ok"
    assert distfit.gev_logpdf(fit_on, k, l, s).sum() >= distfit.gev_logpdf(fit_on, c, loc, scale).sum() - 1e-6
    assert abs(k - c) < 0.1 and abs(l - loc) < 0.1 * scale and abs(s - scale) < 0.15 * scale
    probs = np.sort(distfit.gev_cdf(held_out, k, l, s))
    ecdf = np.arange(1, len(probs) + 1) / len(probs)
    assert np.max(np.abs(probs - ecdf)) < 0.08


@pytest.mark.parametrize("shape", [1.5, 4, 30])
def test_gamma_fit_recovers_parameters(shape):
    sample = 5e6 + 2e4 * np.random.default_rng(7).gamma(shape, size=5000)
    k, loc, scale, status = distfit.fit_gamma(sample)
    assert status == "ok" and abs(k / shape - 1) < 0.25
    assert abs(loc + k * scale - sample.mean()) < 1 and abs(scale * k ** 0.5 / sample.std() - 1) < 0.05
    probability = distfit.gamma_cdf(np.sort(sample), k, loc, scale)
    assert np.abs(probability - np.arange(1, 5001) / 5000).max() < 0.02
    # No other location does better, however far away.
    best = distfit._loglik(sample - loc, k, scale)
    for other in sample.min() - np.geomspace(1e2, 1e10, 40):
        z = sample - other
        if 1 <= distfit._shape_for(z) < distfit.NORMAL_SHAPE:
            assert distfit._loglik(z, distfit._shape_for(z), z.mean() / distfit._shape_for(z)) <= best + 1e-6


def test_samples_without_a_best_gamma():
    drawn = np.random.default_rng(2).exponential(size=40)
    k, loc, scale, status = distfit.fit_gamma(10 - drawn)  # skewed to the left
    assert (k, status) == (np.inf, "normal")
    assert np.allclose(distfit.gamma_cdf(np.array([loc, loc - 1.959964 * scale]), k, loc, scale), [0.5, 0.025], atol=1e-6)
    k, loc, scale, status = distfit.fit_gamma(10 + drawn ** 3)
    assert (k, status) == (1, "exponential") and loc < 10 + drawn.min() ** 3
    assert 0 < distfit.gamma_cdf(10 + drawn ** 3, k, loc, scale).min()
    assert distfit.fit_gamma(np.ones(9))[3] == "too_few_distinct"


@pytest.mark.parametrize("fits,one", [("fit_gevs", "fit_gev"), ("fit_gammas", "fit_gamma")])
def test_samples_fitted_together_are_fitted_as_alone(fits, one):
    rng = np.random.default_rng(3)
    samples = [1e6 + 1e4 * rng.gamma(3, size=size) for size in (1, 5, 5, 20, 20, 20, 5)] + [np.ones(5)]
    together = distfit.fit_all(samples, getattr(distfit, fits))
    for sample, fit in zip(samples, together):
        assert fit[3] == getattr(distfit, one)(sample)[3]
        assert np.allclose(fit[:3], getattr(distfit, one)(sample)[:3], rtol=1e-6, equal_nan=True)


def test_values_of_many_fits_are_scored_together():
    rng = np.random.default_rng(4)
    fits = [(1.0, 0.0, 2.0), (40.0, -5.0, 0.5), (9e4, -9e4, 1.0), (np.inf, 3.0, 2.0)]
    values = rng.uniform(-1, 30, size=(4, 50))
    together = distfit.gamma_cdf(values, *(np.array(p)[:, None] for p in zip(*fits)))
    assert np.array_equal(together, [distfit.gamma_cdf(v, *fit) for v, fit in zip(values, fits)])
    assert np.allclose(together[0], np.where(values[0] > 0, 1 - np.exp(-values[0] / 2), 0), atol=1e-14)


def test_unknown_distribution_raises(spark):
    df = spark.createDataFrame([(1, dt.datetime(2000, 1, 1), 1.0)], "fid long, time timestamp, area double")
    with pytest.raises(ValueError):
        distfit.distribution_index(df, "weibull")


def test_gev_index_per_calendar_month(spark):
    rng = np.random.default_rng(5)
    rows = [(fid, dt.datetime(1990 + y, m, 1), float(v))
            for fid in (1, 2) for m in (1, 7)
            for y, v in enumerate(_gev_sample(rng, 0.1, 1e6 * fid, 1e5, 30))]
    rows.append((1, dt.datetime(2025, 1, 1), 0.0))  # a month with no water
    df = spark.createDataFrame(rows, "fid long, time timestamp, area double")
    out = distfit.distribution_index(df, "genextreme").toPandas()
    assert len(out) == len(rows)
    assert set(out["status"]) == {"ok"}
    jan = out[(out.fid == 1) & (out.month_of_year == 1)]
    assert np.isclose(jan["p_zero"].iloc[0], 1 / 31)
    scores = out[out.area > 0]["index"]
    assert scores.notna().all() and abs(scores.mean()) < 0.3
