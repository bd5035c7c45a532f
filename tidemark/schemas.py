"""Explicit schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])
# parts -> rings (first outer, others holes) -> vertices
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

OBSERVATION_FIELDS = [
    ("fid", T.LongType()),
    ("mission", T.StringType()),
    ("ndwi_threshold", T.DoubleType()),
    ("quality_score", T.DoubleType()),
    ("water_area_filled", T.DoubleType()),
    ("water_area_filled_fraction", T.DoubleType()),
    ("water_area_p", T.DoubleType()),
    ("water_area_time", T.LongType()),
    ("water_area_value", T.DoubleType()),
    ("batch", T.StringType()),
]
OBSERVATIONS = T.StructType([T.StructField(n, t) for n, t in OBSERVATION_FIELDS])
OBSERVATION_COLUMNS = [n for n, _ in OBSERVATION_FIELDS]
# Columns of one per-reservoir export file: everything but the id, which the
# file name carries.
OBSERVATION_FILE_COLUMNS = [n for n in OBSERVATION_COLUMNS if n != "fid"]

RESERVOIRS = T.StructType([
    T.StructField("fid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("name_en", T.StringType()),
    T.StructField("cloud_frequency", T.DoubleType()),
    T.StructField("geometry", GEOMETRY),
])

RESERVOIR_REGIONS = T.StructType([
    T.StructField("fid", T.LongType()),
    T.StructField("country_co", T.StringType()),
    T.StructField("country_na", T.StringType()),
    T.StructField("basin_id", T.LongType()),
    T.StructField("basin_name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

ADMIN_UNITS = T.StructType([
    T.StructField("fid", T.LongType()),
    T.StructField("gid_0", T.StringType()),
    T.StructField("gid_1", T.StringType()),
    T.StructField("gid_2", T.StringType()),
])

SERIES = T.StructType([
    T.StructField("fid", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("area", T.DoubleType()),
])

REGIONAL_SERIES = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("reservoir_count", T.LongType()),
])

# Missions the exporter produces: Landsat 4, 5, 7, 8, 9 and Sentinel-2.
MISSIONS = ["L4", "L5", "L7", "L8", "L9", "S2"]
