"""Dam catalogues: one table of all dams, and the reservoirs they touch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import spatial
from tidemark.session import scratch_path
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

DAM_COLUMNS = ("source", "dam_id", "name", "alt_name", "path")


def merged_dams(register: DataFrame, mapped: DataFrame) -> DataFrame:
    """The dams of both catalogues, each row a dam of its own: source, dam_id, name, alt_name and path.

    A dam of the register is a path of one point.
    """
    point = F.array(F.struct("lon", "lat"))
    return register.select(F.lit("dam_register").alias("source"), F.col("register_id").alias("dam_id"),
                           F.col("dam_name").alias("name"), "alt_name", point.alias("path")).unionByName(
        mapped.select(F.lit("dam_map").alias("source"), F.col("feature_id").alias("dam_id"), "name",
                      F.lit(None).cast("string").alias("alt_name"), "path"))


def dams_with_reservoirs(dams: DataFrame, reservoirs: DataFrame) -> DataFrame:
    """Every dam once for each reservoir it touches; dams that touch none have a null fid."""
    key = ["source", "dam_id"]
    touched = spatial.lines_in_shapes(dams.select(*key, "path"), reservoirs, "path", "fid")
    return dams.drop("path").join(touched, on=key, how="left")


def merge_dam_catalogues_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merges the dam catalogues with the reservoirs each dam touches, and writes them as one table.

    The table goes to ``path``, by default a new folder below the shared checkpoint folder, and is read back from there.
    """
    path = path or scratch_path(spark, f"dams-{uuid.uuid4().hex}")
    dams = merged_dams(read_table(spark, tables_dir, "dam_register"), read_table(spark, tables_dir, "dam_map"))
    found = dams_with_reservoirs(dams, read_table(spark, tables_dir, "reservoirs"))
    sinks.write_table(found.select("source", "dam_id", "name", "alt_name", "fid"), path)
    return spark.read.parquet(path)
