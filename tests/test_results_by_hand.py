"""Results that can be worked out by hand: nearest reservoirs, hillshade, and variability by size class."""

import datetime as dt
import math

import numpy as np

from tidemark.operators import raster, stats, stl
from tidemark.plans import spatial, variability


def test_nearest_reservoir_of_made_up_points(spark):
    metre = 1 / 111_195
    ring = [(0.0, 0.0), (0.01, 0.0), (0.01, 0.01), (0.0, 0.01), (0.0, 0.0)]
    shapes = spark.createDataFrame([(1, [[ring]]), (2, [[[(x + 0.014, y) for x, y in ring]]])],
                                   "fid long, geometry array<array<array<struct<lon: double, lat: double>>>>")
    places = spark.createDataFrame([(1, 0.001, 0.001), (1, 0.009, 0.009), (2, 0.02, 0.005), (2, None, 1.0)],
                                   "fid long, lon double, lat double")
    points = spark.createDataFrame([("inside", 0.008, 0.008), ("near", 0.01 + 100 * metre, 0.005), ("between", 0.014 - 50 * metre, 0.005),
                                    ("far", 0.005, 0.01 + 400 * metre)], "name string, lon double, lat double")
    found = {row.name: row for row in spatial.nearest_reservoir(points, shapes, places).collect()}
    assert {name: (row.fid, row.match) for name, row in found.items()} == {
        "inside": (1, "inside"), "near": (1, "near"), "between": (2, "near"), "far": (None, None)}
    assert found["inside"].distance_m == 0 and abs(found["near"].distance_m - 100) < 1 and abs(found["between"].distance_m - 50) < 1
    assert (found["inside"].loc_lon, found["near"].loc_lon, found["between"].loc_lon) == (0.009, 0.009, 0.02)


def test_hillshade_of_a_plane(spark):
    # Rises 3 m a cell to the east and 4 m to the north; cells are 10 m wide.
    cells = spark.createDataFrame([(1, x, y, 3.0 * x + 4.0 * y, 10.0) for x in range(4) for y in range(4)],
                                  "fid long, x int, y int, z double, cell double")
    slope, aspect, shade = raster.hillshade()
    found = raster.horn_gradient(cells, ["fid"], "z", "cell").select("x", "y", slope.alias("slope"), aspect.alias("aspect"), shade.alias("shade"))
    inner = [row for row in found.collect() if row.slope is not None]
    assert {(row.x, row.y) for row in inner} == {(1, 1), (1, 2), (2, 1), (2, 2)}
    steep, faces = math.atan(0.5), math.degrees(math.atan2(-3, -4)) % 360  # downhill, to the south-west
    light = math.cos(math.pi / 4) * math.cos(steep) + math.sin(math.pi / 4) * math.sin(steep) * math.cos(math.radians(315 - faces))
    for row in inner:
        assert np.allclose((row.slope, row.aspect, row.shade), (math.degrees(steep), faces, light))


def test_variability_of_a_plain_season(spark):
    months = [dt.datetime(2001 + at // 12, at % 12 + 1, 1) for at in range(120)]
    rows = [(1, month, 1000 + 100 * math.sin(2 * math.pi * month.month / 12)) for month in months]
    rows += [(2, month, 500.0 + 2 * at) for at, month in enumerate(months)]
    found = {row.fid: row for row in stl.variability(spark.createDataFrame(rows, "fid long, time timestamp, area double")).collect()}
    assert abs(found[1].sd_intra - 100 / math.sqrt(2)) < 1 and found[1].sd_inter < 1
    assert abs(found[1].rsd_intra - found[1].sd_intra / found[1].mean) < 1e-9
    assert found[2].sd_intra < 1 and abs(found[2].sd_inter - np.std([2 * at for at in range(120)], ddof=1)) < 1


def test_variability_by_size_class(spark, sf0001):
    found = {(row.size_class, row.component): row for row in variability.size_class_variability_job(spark, sf0001).collect()}
    series = stl.variability(variability.cleaned_since_2000(spark, sf0001)).withColumn("size_class", stats.size_class("mean")).toPandas()
    means = {}
    for name, part in series.dropna(subset=["size_class"]).groupby("size_class"):
        for component, column in (("seasonal", "rsd_intra"), ("trend", "rsd_inter")):
            means[name, component] = part[column].mean()
            assert found[name, component].n == part[column].notna().sum()
            assert np.isclose(found[name, component].mean_rsd, part[column].mean())
    assert found.keys() == means.keys()
    for (name, component), row in found.items():
        if (stats.SIZE_CLASS_SMALL, component) in means and (stats.SIZE_CLASS_LARGE, component) in means:
            assert np.isclose(row.class_ratio, means[stats.SIZE_CLASS_SMALL, component] / means[stats.SIZE_CLASS_LARGE, component])
