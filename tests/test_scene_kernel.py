"""The array form of the scene measurements against the relational form, and scenes with missing cells."""

import os

import pytest
from pyspark.sql import functions as F

from tests import scene_relational
from tests.compare import assert_same
from tidemark.operators import scene_kernel


def tables(spark, data_root, folder):
    pixels, scenes, layers = (spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))
                              for name in ("scene_pixels", "scenes", "grid_layers"))
    # Some cells of every scene have no pixel row.
    return pixels.filter((F.col("x") * 7 + F.col("y") * 3 + F.col("scene_id")) % 11 != 0), scenes, layers


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_both_forms_agree(spark, data_root, folder):
    pixels, scenes, layers = tables(spark, data_root, folder)
    cells = scene_relational.prepare_cells(pixels, scenes, layers)
    wanted = scene_kernel.scenes_with_pixels(pixels, scenes)
    arrays = scene_kernel.scene_water_area(pixels, wanted, layers).drop("hand_limit").toPandas()
    relational = scene_relational.scene_water_area(cells).toPandas()
    assert len(arrays) > 0
    assert_same(arrays, relational[list(arrays.columns)], rtol=1e-9, atol=1e-6)

    edges = scene_relational.canny_edges(cells)
    found = scene_kernel.canny_edges(pixels, wanted, layers).toPandas()
    assert found["edge"].any()
    assert_same(found, edges.select(*found.columns).toPandas())
    for name in ("otsu_threshold", "shoreline_occurrence"):
        found = getattr(scene_kernel, name)(pixels, wanted, layers).toPandas()
        assert_same(found, getattr(scene_relational, name)(edges).select(*found.columns).toPandas())


def made_up_scene(spark, dropped=()):
    """A 12 by 12 reservoir, water on the left half, with a 2-cell buffer outside; made up for the test."""
    cells = [(1, x, y, 1 <= x < 11 and 1 <= y < 11, True, 100.0, 1 - x / 12, 5.0) for x in range(12) for y in range(12)]
    layers = spark.createDataFrame(cells, "fid long, x int, y int, inside boolean, in_buffer boolean, pixel_area double, "
                                          "occurrence double, hand double")
    pixels = [(1, 9, x, y, *((0.3, 0.05, 0.04) if x < 6 else (0.1, 0.4, 0.3))) for x in range(12) for y in range(12)
              if (x, y) not in dropped]
    return spark.createDataFrame(pixels, "fid long, scene_id long, x int, y int, green double, nir double, swir double"), layers


@pytest.mark.parametrize("dropped", [(), [(2, 5)], [(2, 5), (2, 6), (9, 3)]])
def test_cells_without_a_pixel_row_are_filled(spark, dropped):
    pixels, layers = made_up_scene(spark, dropped)
    wanted = spark.createDataFrame([(1, 9, "L8", [50.0, 3.0])],
                                   "fid long, scene_id long, mission string, hand_limits array<double>")
    low, usual = scene_kernel.scene_water_area(pixels, wanted, layers).orderBy("hand_limit").collect()
    wet_gaps = sum(x < 6 for x, _ in dropped)
    # 50 cells inside the outline are water; the gaps among them are filled, the one on land isn't.
    assert (usual.area, usual.area_filled) == (5000.0 - 100 * wet_gaps, 5000.0)
    assert 0.4 < usual.p < 0.6
    assert (low.area, low.p) == (0.0, 101.0)  # all land is higher than 3 m
