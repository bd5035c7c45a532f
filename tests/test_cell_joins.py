"""Tables with a row per cell are broadcast only if they have few rows, however small their files are."""

import datetime as dt

import pytest

from tidemark.operators import quantiles
from tidemark.operators.raster import attach_layers, erode_dilate
from tidemark.plans import raster

MONTH = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
CELLS = [(1, x, y) for x in range(3) for y in range(3)]


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    """One reservoir of nine cells, the last outside; any table counts as large."""
    monkeypatch.setattr(quantiles, "BROADCAST_PICKS", 0)
    layers = spark.createDataFrame([(*cell, cell != CELLS[-1], True, 100.0, 0.5, 1.0) for cell in CELLS],
                                   "fid long, x int, y int, inside boolean, in_buffer boolean, pixel_area double, occurrence double, hand double")
    classes = spark.createDataFrame([(*cell, MONTH, 2 if cell[1] else 0) for cell in CELLS],
                                    "fid long, x int, y int, time timestamp, water_class int")
    pixels = spark.createDataFrame([(fid, 7, x, y, 0.1 * x, 0.2, 0.3) for fid, x, y in CELLS],
                                   "fid long, scene_id long, x int, y int, green double, nir double, swir double")
    for name, rows in {"grid_layers": layers, "monthly_water_classes": classes, "scene_pixels": pixels}.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_class_maps_meet_layers_without_broadcast(spark, tables, capsys):
    history = raster.monthly_history_area_job(spark, tables)
    history.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(r["area"], r["no_data_cells"]) for r in history.collect()] == [(500.0, 3)]


def test_pixels_meet_layers_without_broadcast(spark, tables, capsys):
    pixels, layers = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("scene_pixels", "grid_layers"))
    joined = attach_layers(pixels, layers)
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert joined.where("inside").count() == 8


def test_masks_are_eroded_without_copies_of_cells(spark, capsys):
    rows = [(1, x, y, (x, y) != (0, 0)) for x in range(4) for y in range(4)] + [(2, 0, 0, None)]
    found = erode_dilate(spark.createDataFrame(rows, "fid long, x int, y int, valid boolean"), ["fid"])
    found.explain()
    assert "Generate" not in capsys.readouterr().out
    cells = {(r["fid"], r["x"], r["y"]): (r["eroded"], r["dilated"]) for r in found.collect()}
    assert {cell for cell, (eroded, _) in cells.items() if eroded} == {(1, 1, 2), (1, 2, 1), (1, 2, 2)}
    assert {cell for cell, (_, dilated) in cells.items() if not dilated} == {(2, 0, 0)}
