"""Jobs that write their results: the files other tools and people read.

Each function runs a job of this package and writes its output under the
given path with the writers of ``sources.sinks``; the path is replaced as a
whole, so a rerun leaves one complete copy.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tidemark.plans import exports, monthly, regional, stats
from tidemark.sources import sinks


def publish_country_basin_totals(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One CSV series (time, area, reservoir_count) per country and per basin,
    under ``level=<country|basin>/region_id=<id>/``."""
    totals = regional.country_basin_totals_job(spark, tables_dir)
    sinks.write_series_per_key(totals, out_dir, ["level", "region_id"], ["time"])


def publish_admin_level_totals(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One CSV series per administrative unit under ``series/``, and the
    reservoir-to-unit mapping (fid, level, region_id) under ``mapping/``."""
    totals = regional.admin_level_totals_job(spark, tables_dir)
    sinks.write_series_per_key(totals, os.path.join(out_dir, "series"), ["level", "region_id"], ["time"])
    mapping = regional.admin_membership(spark, tables_dir).select("fid", "level", "region_id")
    sinks.write_table(mapping, os.path.join(out_dir, "mapping"), fmt="csv", sort_by=["fid"])


def publish_missing_ids(spark: SparkSession, tables_dir: str, path: str) -> None:
    """The catalogue ids with no observation, as a headed CSV list to rerun."""
    sinks.write_table(exports.missing_output_ids_job(spark, tables_dir), path, fmt="csv", sort_by=["missing"])


def publish_monthly_parquet_epoch(spark: SparkSession, tables_dir: str, path: str) -> None:
    """The monthly series with epoch-second times as Parquet, sorted by reservoir."""
    sinks.write_table(monthly.monthly_parquet_epoch_job(spark, tables_dir), path, sort_by=["fid", "time_s"])


def publish_slim_series(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One CSV series (time, area) per reservoir under ``fid=<id>/``, by time."""
    sinks.write_series_per_key(monthly.slim_series_job(spark, tables_dir), out_dir, ["fid"], ["time"])


def publish_reservoir_stats(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Every reservoir location as a GeoJSON point feature with fid, mean and
    median, one feature per line."""
    points = stats.reservoir_stats_points_job(spark, tables_dir)
    sinks.write_point_features(points, path, properties=["fid", "mean", "median"])


def publish_merged_history(spark: SparkSession, tables_dir: str, path: str) -> None:
    """The history with the quarterly update appended, as Parquet sorted by
    reservoir and time so a reader of a few reservoirs skips most files."""
    merged = exports.quarterly_export_merge_job(spark, tables_dir)
    sinks.write_table(merged, path, sort_by=["fid", "water_area_time"])


def publish_size_band_totals(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Country totals per size limit as CSV, one folder per limit
    (``reservoir_area_max=<limit>/``), read back by ``sinks.read_size_tagged``."""
    totals = regional.size_band_totals_job(spark, tables_dir)
    sinks.write_series_per_key(totals, out_dir, ["reservoir_area_max"], ["country_code", "time"])
