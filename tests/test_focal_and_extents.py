"""Circular erosion and dilation against brute force, and nested extents of made-up reservoirs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import focal, raster
from tidemark.plans import water


@pytest.mark.parametrize("radius", [0, 1, 1.5, 2, 3.7, 40])
def test_circles_against_brute_force(spark, radius):
    draw = random.Random(int(radius * 10))
    cells = {(key, x, y): draw.random() < 0.8 for key in "ab" for x in range(-3, 12) for y in range(9) if draw.random() < 0.97}
    rows = spark.createDataFrame([(*cell, flag or None) for cell, flag in cells.items()], "k string, x int, y int, wet boolean")
    found = focal.focal_circle(rows, ["k"], "wet", radius).collect()
    assert len(found) == len(cells)
    reach = range(-20, 21)
    near = [(dx, dy) for dx in reach for dy in reach if dx * dx + dy * dy <= radius * radius]
    for row in found:
        around = [cells.get((row.k, row.x + dx, row.y + dy), False) for dx, dy in near]
        assert (row.eroded, row.dilated) == (all(around), any(around)), row


def test_extents_of_a_made_up_scene(spark):
    occurrence = {(x, y): x / 4 for x in range(5) for y in range(3)} | {(4, 1): None}
    cells = spark.createDataFrame([(7, x, y, value) for (x, y), value in occurrence.items()],
                                  "fid long, x int, y int, occurrence double").withColumn("t", F.array(F.lit(0.0), F.lit(0.3), F.lit(0.9)))
    found = raster.nested_extents(cells, ["fid"], "occurrence", "t").collect()
    extents = [{(row.x, row.y) for row in found if row.level == level} for level in range(3)]
    assert extents[0] == {(x, y) for x, y in occurrence if x > 0} - {(4, 1)}
    assert extents[1] == {(x, y) for x, y in occurrence if x > 1} - {(4, 1)}
    assert extents[2] == {(4, 0), (4, 2)}
    assert {(row.level, row.x, row.y) for row in found if not row.outline} == {(0, 2, 1)}


def test_each_decile_contains_the_next(spark, data_root):
    found = water.shoreline_deciles_job(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert set(found["decile"]) <= set(range(0, 101, 10)) and len(found) > 0
    for _, reservoir in found.groupby("fid"):
        by_decile = {decile: set(zip(part["x"], part["y"])) for decile, part in reservoir.groupby("decile")}
        thresholds = reservoir.groupby("decile")["threshold"].first()
        assert thresholds.is_monotonic_increasing
        for low, high in zip(sorted(by_decile), sorted(by_decile)[1:]):
            assert by_decile[high] <= by_decile[low]
