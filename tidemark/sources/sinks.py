"""Writers for job outputs, all through Spark's own data sources.

* ``write_series_per_key``: one series per key (reservoir, region, unit) as a
  ``key=value`` folder, rows in series order. Rows are range-partitioned by
  key and order, so a key with many rows is written by several tasks whose
  part files follow each other in order, and no task holds a whole key.
* ``write_table``: a whole table as Parquet or headed CSV.
* ``write_point_features``: one GeoJSON point feature per line.

Every writer replaces its target folder, so a rerun or a retried job leaves
one complete copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_series_per_key(df: DataFrame, folder: str, keys: Sequence[str], order: Sequence[str],
                         fmt: str = "csv", files_in_order: bool = True) -> None:
    """Write each key's rows under ``folder/<key>=<value>/``, sorted by ``order``.

    Even ranges take a first pass over ``df``. Without ``files_in_order`` there is none: each file is sorted, but
    those of a key with many rows may overlap.
    """
    keys, order = list(keys), list(order)
    dealt = df.repartitionByRange(*keys, *order) if files_in_order else df.hint("rebalance", *map(F.col, keys))
    writer = dealt.sortWithinPartitions(*keys, *order).write.mode("overwrite").partitionBy(*keys)
    if fmt == "csv":
        writer.option("header", True).csv(folder)
    else:
        writer.format(fmt).save(folder)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` as one table (Parquet by default, CSV with a header).

    ``sort_by`` range-partitions and sorts the rows first, so each file holds
    a narrow key range and readers filtering on the first column skip the
    other files by their statistics, without a folder per key.
    """
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def point_feature(lon: str, lat: str, properties: Sequence[str]) -> F.Column:
    """A GeoJSON point feature as JSON text."""
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates"))
        .alias("geometry"),
        F.struct(*[F.col(p) for p in properties]).alias("properties")))


def write_point_features(df: DataFrame, path: str, lon: str = "lon", lat: str = "lat",
                         properties: Sequence[str] | None = None) -> None:
    """Write one GeoJSON point feature per line (newline-delimited GeoJSON)."""
    props = list(properties) if properties is not None else [c for c in df.columns if c not in (lon, lat)]
    df.select(point_feature(lon, lat, props).alias("value")).write.mode("overwrite").text(path)


def read_point_features(spark, path: str, properties: str) -> DataFrame:
    """Read newline-delimited point features back as lon, lat and the
    properties named in ``properties``, a list like ``"fid bigint, mean double"``."""
    fields = ", ".join(f"{name}: {typ}" for name, typ in (f.strip().split() for f in properties.split(",")))
    ddl = (f"struct<type: string, geometry: struct<type: string, coordinates: array<double>>, "
           f"properties: struct<{fields}>>")
    rows = spark.read.text(path).select(F.from_json("value", ddl).alias("f"))
    return rows.select(F.col("f.geometry.coordinates")[0].alias("lon"),
                       F.col("f.geometry.coordinates")[1].alias("lat"), "f.properties.*")


def read_size_tagged(spark, path: str, schema: str,
                     tag_pattern: str = r"reservoir_area_max=(\d+)") -> DataFrame:
    """Read CSV tables written per size limit and tag each row with the limit
    found in its file path (``reservoir_area_max``)."""
    rows = spark.read.option("header", True).option("recursiveFileLookup", True).schema(schema).csv(path)
    tag = F.regexp_extract(F.col("_metadata.file_path"), tag_pattern, 1)
    return rows.select("*", F.when(tag != "", tag).cast("long").alias("reservoir_area_max"))
