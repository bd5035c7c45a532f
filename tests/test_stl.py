"""STL: the vectorized kernel against a point-by-point version, and the job."""

import os

import numpy as np
import pytest

from tests import stl_pointwise
from tidemark.operators import stl
from tidemark.plans import variability


@pytest.mark.parametrize("n", [24, 25, 37, 40, 97, 288, 468])
def test_vectorized_kernel_matches_pointwise_version(n):
    rng = np.random.default_rng(n)
    y = rng.normal(1e6, 1e5, n) + 5e4 * np.sin(np.arange(n) * 2 * np.pi / 12)
    y[::5] = y[0]  # repeated values
    for got, want in zip(stl.decompose(y), stl_pointwise.decompose(y)):
        np.testing.assert_allclose(got, want, rtol=1e-12, atol=1e-6)


def test_components_add_up(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    parts = variability.stl_components_job(spark, tables).toPandas()
    assert len(parts) > 0
    full = parts.dropna(subset=["trend"])
    assert len(full) > 0
    np.testing.assert_allclose(full["trend"] + full["seasonal"] + full["residual"], full["area"],
                               rtol=1e-9, atol=1e-6)
    short = parts.groupby("fid")["area"].transform("size") < 24
    assert parts.loc[short, "trend"].isna().all()
