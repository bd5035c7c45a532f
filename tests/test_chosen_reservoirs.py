"""Jobs for chosen reservoirs, and residuals with the rows of a month in many chunks."""

import os

import pytest

from tests.compare import assert_same, run_sql
from tidemark.operators import quality, sequence
from tidemark.plans import monthly


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_residuals_do_not_depend_on_chunks(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(sequence, "CHUNK_ROWS", 5)
    tables = os.path.join(data_root, folder)
    assert_same(monthly.interpolation_residuals_job(spark, tables).toPandas(), run_sql(monthly.INTERPOLATION_RESIDUALS_SQL, tables))


def test_monthly_series_of_chosen_reservoirs(spark, sf0001):
    every = monthly.daily_to_monthly_job(spark, sf0001).toPandas()
    fids = sorted(every["fid"].unique())[:3]
    some = monthly.daily_to_monthly_job(spark, sf0001, fids=[int(fid) for fid in fids])
    assert_same(some.toPandas(), every[every["fid"].isin(fids)].reset_index(drop=True))


def test_the_scan_skips_other_reservoirs(spark, sf0001):
    rows = quality.filter_ids(spark.read.parquet(os.path.join(sf0001, "observations.parquet")), [10001, 10002])
    assert "In(fid, [10001,10002])" in rows._jdf.queryExecution().executedPlan().toString()
