"""Named Parquet tables in a folder: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "reservoirs", "observations", "observation_updates", "reservoir_regions",
    "admin_units", "gauge_validation", "scenes", "scene_pixels", "grid_layers",
    "monthly_water_classes",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table. Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
