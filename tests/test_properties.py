"""Properties that hold for any input: order independence, shape preservation,
standardization, and consistency between levels."""

import datetime as dt
import os

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import regions, timeseries
from tidemark.plans import regional, stats, water
from tidemark.schemas import OBSERVATIONS
from tidemark.sources.tables import read_table

DAY_MS = 86_400_000
START_MS = int(dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _observation(fid, day, area, score):
    # Made-up observation rows that pass the quality filter.
    return (fid, "L8", 0.1, score, area, 0.1, 0.5, START_MS + day * DAY_MS + 3_600_000, area, "2021-Q3")


series_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 900), st.floats(1e3, 1e6, allow_nan=False).map(lambda v: float(round(v))),
              st.sampled_from([0.05, 0.1, 0.2])),
    min_size=5, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series_rows, seed=st.integers(0, 1000))
def test_monthly_series_ignores_row_order_and_partitioning(spark, rows, seed):
    data = [_observation(*r) for r in rows]
    rng = np.random.default_rng(seed)
    shuffled = [data[i] for i in rng.permutation(len(data))]
    a = timeseries.daily_to_monthly(spark.createDataFrame(data, OBSERVATIONS)).orderBy("fid", "time").collect()
    b = timeseries.daily_to_monthly(spark.createDataFrame(shuffled, OBSERVATIONS).repartition(3)) \
        .orderBy("fid", "time").collect()
    assert a == b


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.floats(0, 1e6, allow_nan=False)), min_size=3, max_size=40))
def test_pchip_stays_between_neighbouring_knots(spark, values):
    months = [dt.datetime(2000 + i // 12, i % 12 + 1, 1) for i in range(len(values))]
    df = spark.createDataFrame([(1, m, v) for m, v in zip(months, values)], "fid long, time timestamp, area double")
    filled = {r.time: r.area for r in timeseries.fill_monthly(df, min_long=10_000).collect()}
    knots = [(m, v) for m, v in zip(months, values) if v is not None]
    for (m0, v0), (m1, v1) in zip(knots, knots[1:]):
        lo, hi = min(v0, v1), max(v0, v1)
        for m, v in filled.items():
            if m0 < m < m1:
                assert lo - 1e-6 * (1 + abs(lo)) <= v <= hi + 1e-6 * (1 + abs(hi))


def test_normal_index_is_standardized(spark, data_root):
    idx = stats.drought_index_by_reservoir_job(spark, os.path.join(data_root, "sf0.01"))
    per = (idx.filter(F.col("index").isNotNull())
           .groupBy("fid", F.month("time").alias("m"))
           .agg(F.avg("index").alias("mean"), F.stddev_pop("index").alias("sd"), F.count("*").alias("n"))
           .filter(F.col("n") >= 2).toPandas())
    assert len(per) > 0
    np.testing.assert_allclose(per["mean"], 0.0, atol=1e-9)
    np.testing.assert_allclose(per["sd"], 1.0, rtol=1e-9)


def test_detected_area_never_exceeds_filled_area(spark, data_root):
    area = water.scene_water_area_job(spark, os.path.join(data_root, "sf0.01"))
    assert area.count() > 0
    assert area.filter(F.col("area") > F.col("area_filled")).count() == 0


def test_admin_levels_have_equal_totals_without_null_ids(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    units = read_table(spark, tables, "admin_units").filter(
        F.col("gid_1").isNotNull() & F.col("gid_2").isNotNull())
    members = regions.explode_levels(units, [(c, F.col(c)) for c in regional.ADMIN_LEVELS])
    monthly = timeseries.monthly_mean(read_table(spark, tables, "observations"))
    totals = regions.total_by_region(monthly, members)
    per_level = (totals.groupBy("level", "time").agg(F.sum("area").alias("area"))
                 .groupBy("time").agg(F.min("area").alias("lo"), F.max("area").alias("hi"),
                                      F.count("*").alias("levels")).toPandas())
    assert (per_level["levels"] == 3).all()
    np.testing.assert_allclose(per_level["lo"], per_level["hi"], rtol=1e-9)


def test_cleaned_region_totals_sum_the_cleaned_series(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = regional.cleaned_region_totals_job(spark, tables).toPandas()
    cleaned = timeseries.daily_to_monthly(read_table(spark, tables, "observations")).toPandas()
    members = regional.country_basin_membership(spark, tables).toPandas()
    joined = cleaned.merge(members, on="fid")
    want = (joined.groupby(["level", "region_id", "time"])
            .agg(area=("area", "sum"), reservoir_count=("area", "size")).reset_index())
    got = got.sort_values(["level", "region_id", "time"]).reset_index(drop=True)
    want = want.sort_values(["level", "region_id", "time"]).reset_index(drop=True)
    assert len(got) == len(want) > 0
    assert (got[["level", "region_id"]].values == want[["level", "region_id"]].values).all()
    np.testing.assert_allclose(got["area"], want["area"], rtol=1e-9)
    assert (got["reservoir_count"].values == want["reservoir_count"].values).all()


def test_cleaned_index_is_standardized(spark, data_root):
    idx = stats.cleaned_drought_index_job(spark, os.path.join(data_root, "sf0.001"))
    per = (idx.filter(F.col("index").isNotNull())
           .groupBy("fid", F.month("time").alias("m"))
           .agg(F.avg("index").alias("mean"), F.stddev_pop("index").alias("sd"), F.count("*").alias("n"))
           .filter(F.col("n") >= 2).toPandas())
    assert len(per) > 0
    np.testing.assert_allclose(per["mean"], 0.0, atol=1e-9)
    np.testing.assert_allclose(per["sd"], 1.0, rtol=1e-9)


def test_optical_and_class_map_areas_side_by_side(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    got = water.optical_vs_class_maps_job(spark, tables).toPandas()
    series = water.scene_water_area_series_job(spark, tables).toPandas()
    series["time"] = np.asarray(series["water_area_time"], dtype="datetime64[ms]").astype("datetime64[M]")
    optical = series.groupby(["fid", "time"])["water_area_filled"].mean()
    both = got.dropna(subset=["optical_area"]).copy()
    both["time"] = np.asarray(both["time"], dtype="datetime64[M]")
    expect = optical.loc[list(zip(both["fid"], both["time"]))].to_numpy()
    np.testing.assert_allclose(both["optical_area"].to_numpy(), expect, rtol=1e-9)
    assert len(both) == len(optical)
    full = got.dropna(subset=["optical_area", "class_map_area"])
    np.testing.assert_allclose(full["difference"], full["optical_area"] - full["class_map_area"], rtol=1e-9)
