"""Measuring on order: matching of scenes, the areas by their definition, and the written series."""

import datetime as dt
import os

import numpy as np
import pandas as pd

from tidemark.plans import water


def test_orders_against_their_definition(spark, data_root, tmp_path):
    folder, path = os.path.join(data_root, "sf0.1"), str(tmp_path / "out")
    found = water.measure_ordered_reservoirs_job(spark, folder, path).toPandas()
    orders, reservoirs, scenes, pixels, layers = (pd.read_parquet(os.path.join(folder, f"{name}.parquet")) for name in (
        "measurement_orders", "reservoirs", "scenes", "scene_pixels", "grid_layers"))

    cells = pixels.merge(scenes[["scene_id", "mission", "time"]], on="scene_id")
    for band in ("green", "nir", "swir"):
        cells[band] = np.where(cells["mission"] == "S2", cells[band] / 10000, cells[band])
    cells = cells.merge(layers, on=["fid", "x", "y"])
    scores = cells[cells["in_buffer"]].groupby(["fid", "scene_id"])["green"].quantile(0.75).dropna().reset_index(name="score")
    scores = scores.merge(reservoirs[["fid", "cloud_frequency"]].dropna(), on="fid")
    q = (1.05 - scores["cloud_frequency"].clip(upper=0.9)).clip(upper=1)
    cut = {fid: np.quantile(part["score"], q[part.index[0]]) for fid, part in scores.groupby("fid")}
    clean = scores[scores["score"] < scores["fid"].map(cut)].merge(scenes, on="scene_id")

    expected = {}
    for order in orders.itertuples():
        for scene in clean[clean["fid"] == order.fid].itertuples():
            if order.start_time <= scene.time < order.stop_time and (order.missions is None or scene.mission in order.missions):
                expected[order.order_id, scene.scene_id] = (order, scene)
    assert len(expected) > 50
    assert sorted(expected) == sorted(zip(found["order_id"], found["scene_id"]))

    by_scene = {key: part for key, part in cells.groupby(["fid", "scene_id"])}
    inside_cells = {fid: part[part["inside"]] for fid, part in layers.groupby("fid")}
    for row in found.itertuples():
        order, scene = expected[row.order_id, row.scene_id]
        grid = inside_cells[row.fid].merge(by_scene[row.fid, row.scene_id][["x", "y", "green", "nir", "swir"]], on=["x", "y"], how="left")
        usable = grid["in_buffer"] & (grid[["nir", "swir"]].min(axis=1, skipna=False) > 0.001)
        index = ((grid["green"] - grid["nir"]) / (grid["green"] + grid["nir"])).where(usable)
        wet = (index > row.ndwi_threshold) & (grid["hand"] < (50 if np.isnan(order.hand_limit) else order.hand_limit))
        fill = ~wet & (grid["occurrence"] > row.water_area_p) & ~(index < -0.15)
        value, filled = (grid["pixel_area"][part].sum() for part in (wet, wet | fill))
        assert np.isclose(row.water_area_value, value) and np.isclose(row.water_area_filled, filled)
        assert np.isclose(row.quality_score, scene.score) and row.mission == scene.mission
        assert row.water_area_time == scene.time.value // 1_000_000
        limit = 0.6 if np.isnan(order.filled_limit) else order.filled_limit
        assert row.accepted == bool(value > 0 and row.water_area_p != 101 and -0.15 < row.ndwi_threshold < 0.5
                                    and (filled - value) / filled < limit)

    series = spark.read.option("header", True).csv(os.path.join(path, "series")).toPandas()
    accepted = found[found["accepted"]].drop_duplicates(["fid", "scene_id", "water_area_filled"])
    assert 0 < len(series) == len(accepted)
    assert sorted(series["fid"].astype(int).unique()) == sorted(accepted["fid"].unique())


def test_matching_of_made_up_orders(spark):
    day = [dt.datetime(2020, 1, at, tzinfo=dt.timezone.utc) for at in range(1, 9)]
    scenes = spark.createDataFrame([(at, "L8" if at % 2 else "S2", day[at]) for at in range(6)], "scene_id long, mission string, time timestamp")
    pixels = spark.createDataFrame([(1, at, 0, 0, (0.1 + at / 100) * (1 if at % 2 else 10000), 0.5, 0.5) for at in range(6)],
                                   "fid long, scene_id long, x int, y int, green double, nir double, swir double")
    layers = spark.createDataFrame([(1, 0, 0, True, True, 1.0, None, 1.0)],
                                   "fid long, x int, y int, inside boolean, in_buffer boolean, pixel_area double, occurrence double, hand double")
    reservoirs = spark.createDataFrame([(1, 0.05)], "fid long, cloud_frequency double")
    orders = spark.createDataFrame([
        (1, 1, day[1], day[3], None, None, None),         # the end is excluded
        (2, 1, day[0], day[7], ["L8", None], 20.0, 0.1),  # exact names only
        (3, 1, day[0], day[7], ["l8"], None, None),
        (4, 2, day[0], day[7], None, None, None),         # no such reservoir
    ], "order_id long, fid long, start_time timestamp, stop_time timestamp, missions array<string>, hand_limit double, filled_limit double")
    found = water.measure_orders(orders, reservoirs, scenes, pixels, layers).collect()
    # The brightest scene, 5, is not clean.
    assert sorted((row.order_id, row.scene_id) for row in found) == [(1, 1), (1, 2), (2, 1), (2, 3)]
    assert not any(row.accepted for row in found)
