"""Series stored as parallel arrays in one feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest_array_series(features: DataFrame, key: str = "fid", time: str = "water_area_time",
                        value: str = "water_area_filled") -> DataFrame:
    """One row per array position: key, time, area. Arrays of unequal length
    are zipped to the longer one with nulls, as ``arrays_zip`` does."""
    return features.select(key, F.inline(F.arrays_zip(F.col(time).alias("time"), F.col(value).alias("area"))))


def read_geojson_array_series(spark, path: str, key: str = "fid") -> DataFrame:
    """Read GeoJSON features whose properties hold parallel arrays
    ``water_area_time`` and ``water_area_filled`` (one feature a line, or a
    FeatureCollection per file) and unnest them."""
    props = ("struct<" + key + ":bigint,water_area_time:array<bigint>,"
             "water_area_filled:array<double>>")
    raw = spark.read.option("multiLine", False).text(path)
    parsed = raw.select(F.from_json("value", f"struct<type:string,properties:{props},"
                                             f"features:array<struct<properties:{props}>>>").alias("j"))
    single = parsed.filter(F.col("j.type") == "Feature").select("j.properties.*")
    coll = (parsed.filter(F.col("j.type") == "FeatureCollection")
            .select(F.explode("j.features").alias("f")).select("f.properties.*"))
    return unnest_array_series(single.unionByName(coll), key)
