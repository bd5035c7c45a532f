"""The one-pass monthly fill against the step-by-step chain."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.operators import merge, sequence, timeseries
from tidemark.plans import monthly
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_daily_to_monthly_matches_stepwise(spark, data_root, folder):
    obs = read_table(spark, os.path.join(data_root, folder), "observations")
    fused = timeseries.daily_to_monthly(obs).toPandas()
    stepwise = timeseries.daily_to_monthly_stepwise(obs).toPandas()
    assert len(fused) > 0
    assert_same(fused, stepwise, rtol=1e-12, atol=1e-6)


def _months(start_year, n):
    return [dt.datetime(start_year + (i // 12), i % 12 + 1, 1) for i in range(n)]


def test_fill_monthly_edge_cases(spark):
    m = _months(2000, 40)
    rows = []
    # fid 1: leading empties, a short gap, a 12-month gap, trailing empties (short).
    vals = {2: 5.0, 3: 7.0, 6: 4.0, 7: 9.0, 20: 3.0, 21: 6.0, 22: 2.0}
    rows += [(1, m[i], vals.get(i)) for i in range(0, 26)]
    # fid 2: two knots only (a line), with a trailing run of 12 empty months.
    rows += [(2, m[0], 1.0), (2, m[3], 4.0)] + [(2, m[i], None) for i in range(4, 16)]
    # fid 3: one knot; fid 4: no knot at all.
    rows += [(3, m[5], 2.0), (3, m[6], None), (4, m[1], None)]
    df = spark.createDataFrame(rows, "fid long, time timestamp, area double")
    fused = timeseries.fill_monthly(df).toPandas()
    dense = timeseries.mark_gaps(timeseries.densify_months(df))
    step = timeseries.pchip_fill(dense, out="_f")
    want = (step.select("fid", "time", F.when(~F.col("long_gap"), F.col("_f")).alias("area"))
            .filter(F.col("area").isNotNull()).toPandas())
    assert_same(fused, want, rtol=1e-12, atol=1e-9)
    got = {(r.fid, r.time) for r in fused.itertuples()}
    assert (2, m[1]) in got and (2, m[5]) not in got and (4, m[1]) not in got and (3, m[5]) in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_to_monthly_does_not_depend_on_chunk_size(spark, data_root, folder, monkeypatch):
    obs = read_table(spark, os.path.join(data_root, folder), "observations")
    whole = timeseries.daily_to_monthly(obs).toPandas()
    # Tiny chunks: every reservoir is cut into many pieces.
    monkeypatch.setattr(sequence, "CHUNK_ROWS", 7)
    chunked = timeseries.daily_to_monthly(obs).toPandas()
    assert_same(chunked, whole, rtol=1e-12, atol=1e-6)


def test_merge_then_clean_rebuilds_touched_reservoirs(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = monthly.merge_then_clean_job(spark, tables)
    history = read_table(spark, tables, "observations")
    update = read_table(spark, tables, "observation_updates")
    full = timeseries.daily_to_monthly(merge.merge_update(history, update))
    want = full.join(update.select("fid").distinct(), on="fid", how="left_semi")
    assert_same(got.toPandas(), want.toPandas(), rtol=1e-12, atol=1e-6)
