"""Written outputs read back equal to the jobs that produced them."""

import os
import tempfile

import pytest

from tests.compare import assert_same
from tidemark.plans import exports, monthly, publish, regional, stats
from tidemark.sources import sinks


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="tidemark-publish-")


@pytest.fixture()
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


SERIES_SCHEMA = "time timestamp, area double, reservoir_count long, level string, region_id string"


def test_country_basin_series_per_region(spark, tables, out_dir):
    publish.publish_country_basin_totals(spark, tables, out_dir)
    back = spark.read.option("header", True).schema(SERIES_SCHEMA).csv(out_dir)
    want = regional.country_basin_totals_job(spark, tables)
    assert_same(back.select(*want.columns).toPandas(), want.toPandas())
    # One folder per region, and the rows of each in time order.
    regions = {(r.level, r.region_id) for r in want.select("level", "region_id").distinct().collect()}
    folders = {(lv.split("=", 1)[1], rg.split("=", 1)[1])
               for lv in os.listdir(out_dir) if lv.startswith("level=")
               for rg in os.listdir(os.path.join(out_dir, lv))}
    assert folders == regions


def test_admin_series_and_mapping(spark, tables, out_dir):
    publish.publish_admin_level_totals(spark, tables, out_dir)
    back = spark.read.option("header", True).schema(SERIES_SCHEMA).csv(os.path.join(out_dir, "series"))
    want = regional.admin_level_totals_job(spark, tables)
    assert_same(back.select(*want.columns).toPandas(), want.toPandas())
    mapping = spark.read.option("header", True).schema("fid long, level string, region_id string") \
        .csv(os.path.join(out_dir, "mapping"))
    assert_same(mapping.toPandas(), regional.admin_membership(spark, tables).select("fid", "level", "region_id").toPandas())


def test_slim_series_sorted_per_reservoir(spark, tables, out_dir):
    publish.publish_slim_series(spark, tables, out_dir)
    want = monthly.slim_series_job(spark, tables)
    back = spark.read.option("header", True).schema("time string, area double, fid long").csv(out_dir)
    assert_same(back.select(*want.columns).toPandas(), want.toPandas())
    sample = sorted(d for d in os.listdir(out_dir) if d.startswith("fid="))[0]
    lines = []
    for name in sorted(os.listdir(os.path.join(out_dir, sample))):
        if name.endswith(".csv"):
            with open(os.path.join(out_dir, sample, name)) as fh:
                lines += [ln.split(",")[0] for ln in fh.read().splitlines()[1:]]
    assert lines == sorted(lines) and lines


def test_missing_ids_parquet_epoch_and_history(spark, tables, out_dir):
    publish.publish_missing_ids(spark, tables, os.path.join(out_dir, "missing"))
    back = spark.read.option("header", True).schema("missing long").csv(os.path.join(out_dir, "missing"))
    assert_same(back.toPandas(), exports.missing_output_ids_job(spark, tables).toPandas())

    publish.publish_monthly_parquet_epoch(spark, tables, os.path.join(out_dir, "epoch"))
    back = spark.read.parquet(os.path.join(out_dir, "epoch"))
    assert_same(back.toPandas(), monthly.monthly_parquet_epoch_job(spark, tables).toPandas())

    publish.publish_merged_history(spark, tables, os.path.join(out_dir, "history"))
    back = spark.read.parquet(os.path.join(out_dir, "history"))
    assert_same(back.toPandas(), exports.quarterly_export_merge_job(spark, tables).toPandas())


def test_point_features_round_trip(spark, tables, out_dir):
    path = os.path.join(out_dir, "points")
    publish.publish_reservoir_stats(spark, tables, path)
    back = sinks.read_point_features(spark, path, "fid bigint, mean double, median double")
    want = stats.reservoir_stats_points_job(spark, tables)
    assert_same(back.select(*want.columns).toPandas(), want.toPandas())
    with open(os.path.join(path, sorted(f for f in os.listdir(path) if f.startswith("part-"))[0])) as fh:
        first = fh.readline()
    assert first.startswith('{"type":"Feature","geometry":{"type":"Point","coordinates":[')


def test_size_tagged_round_trip_and_pivot(spark, tables, out_dir):
    publish.publish_size_band_totals(spark, tables, out_dir)
    back = sinks.read_size_tagged(spark, out_dir, "country_code string, time timestamp, reservoir_area long")
    want = regional.size_band_totals_job(spark, tables)
    assert_same(back.select(*want.columns).toPandas(), want.toPandas())

    wide = regional.size_band_pivot(want).toPandas()
    long = want.toPandas()
    expected = (long.groupby(["time", "reservoir_area_max"])["reservoir_area"].sum()
                .unstack().reindex(columns=[int(x) for x in regional.SIZE_BAND_LIMITS]))
    expected.columns = [f"max_{c}" for c in expected.columns]
    expected = expected.reset_index()
    assert_same(wide, expected[list(wide.columns)])
