"""Edges, threshold, shoreline and water area of every reservoir in every scene.

A scene's cells on one reservoir are bounded by the analysis pixel size (about
200 cells across the outline), so a scene is measured as a few small arrays. The
grid is that of the reservoir's layers: a cell for which a scene holds no pixel
row is a gap like a clouded one, and may be filled.

The scenes of a reservoir are dealt into small batches. A task gets one batch
and the reservoir's layers, so pixels are shuffled once, layers once a batch,
and a reservoir with thousands of scenes is spread over many tasks.

Definitions of the edge detector and the threshold (from Canny 1986 and Otsu
1979, with the threshold taken around edges):

* Canny: 3x3 Gaussian smoothing (sigma 0.7) over valid cells, unnormalised
  Sobel gradients where all nine cells are smoothed, non-maximum suppression
  along the gradient direction quantised to 0/45/90/135 degrees (ties kept,
  missing neighbours count as 0), and magnitude > threshold.
* Otsu: edge cells with NDWI > -0.2, dilated by one cell; NDWI of those cells
  inside the outline bucketed at width 0.01; the split with the greatest
  between-class variance (lowest split on ties); the threshold is midway
  between the two occupied buckets at the split, or 0 with fewer than two.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import raster
from tidemark.operators.quantiles import join_per_key
from tidemark.session import ship_functions

KEYS = ["fid", "scene_id"]
CANNY_THRESHOLD = 0.5
CANNY_SIGMA = 0.7
OTSU_NDWI_FLOOR = -0.2
OTSU_BUCKET = 0.01
HAND_LIMIT = 50.0
SHORELINE_PERCENTILE = 0.5
NO_SHORELINE = 101.0
NON_WATER_NDWI = -0.15
# Scenes of a reservoir that one task measures together.
BATCH = 16

OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
SOBEL_X = {(-1, -1): -1, (-1, 0): -2, (-1, 1): -1, (1, -1): 1, (1, 0): 2, (1, 1): 1}
SOBEL_Y = {(-1, -1): -1, (0, -1): -2, (1, -1): -1, (-1, 1): 1, (0, 1): 2, (1, 1): 1}
# Neighbours compared in non-maximum suppression, per quantised direction.
ALONG = {0: [(1, 0), (-1, 0)], 1: [(1, 1), (-1, -1)], 2: [(0, 1), (0, -1)], 3: [(-1, 1), (1, -1)]}


def _at(a: np.ndarray, dx: int, dy: int, fill) -> np.ndarray:
    """``out[i, j] = a[i + dx, j + dy]``, ``fill`` outside the grid."""
    out = np.full_like(a, fill)
    w, h = a.shape
    out[max(-dx, 0):w + min(-dx, 0), max(-dy, 0):h + min(-dy, 0)] = \
        a[max(dx, 0):w + min(dx, 0), max(dy, 0):h + min(dy, 0)]
    return out


def _round_half_up(v: np.ndarray) -> np.ndarray:
    a = np.abs(v)
    r = np.floor(a)
    r = r + (a - r >= 0.5)
    return np.sign(v) * r


def _linear_percentile(values: np.ndarray, q: float) -> float | None:
    if len(values) == 0:
        return None
    v = np.sort(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi:
        return float(v[lo])
    return float((hi - pos) * v[lo] + (pos - lo) * v[hi])


def edge_maps(ndwi: np.ndarray, present: np.ndarray, threshold: float = CANNY_THRESHOLD,
              sigma: float = CANNY_SIGMA) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smoothed index, gradient magnitude (NaN where missing) and Canny edge
    flags on a padded grid (``ndwi`` NaN where the index is missing)."""
    has = present & ~np.isnan(ndwi)
    num = np.zeros_like(ndwi)
    den = np.zeros_like(ndwi)
    for dx, dy in OFFSETS:
        w = math.exp(-(dx * dx + dy * dy) / (2 * sigma * sigma))
        m = _at(has, dx, dy, False)
        num += np.where(m, w * np.nan_to_num(_at(ndwi, dx, dy, np.nan)), 0.0)
        den += np.where(m, w, 0.0)
    smoothed = np.where(present & (den > 0), num / np.where(den > 0, den, 1.0), np.nan)

    sm_has = ~np.isnan(smoothed)
    full = np.ones_like(sm_has)
    gx = np.zeros_like(ndwi)
    gy = np.zeros_like(ndwi)
    for dx, dy in OFFSETS:
        full &= _at(sm_has, dx, dy, False)
        v = np.nan_to_num(_at(smoothed, dx, dy, np.nan))
        gx += SOBEL_X.get((dx, dy), 0) * v
        gy += SOBEL_Y.get((dx, dy), 0) * v
    magnitude = np.where(full, np.sqrt(gx ** 2 + gy ** 2), np.nan)
    direction = np.mod(_round_half_up(np.degrees(np.arctan2(gy, gx)) / 45), 4).astype(int)

    has_mag = ~np.isnan(magnitude)
    mag0 = np.nan_to_num(magnitude)
    local_max = np.zeros_like(has_mag)
    for d, ((ax, ay), (bx, by)) in ALONG.items():
        local_max |= ((direction == d) & (mag0 >= _at(mag0, ax, ay, 0.0))
                      & (mag0 >= _at(mag0, bx, by, 0.0)))
    return smoothed, magnitude, has_mag & local_max & (mag0 > threshold)


def otsu(ndwi: np.ndarray, inside: np.ndarray, edge: np.ndarray,
         floor: float = OTSU_NDWI_FLOOR, bucket: float = OTSU_BUCKET) -> tuple[float, int]:
    """Edge-guided Otsu threshold and the number of cells sampled from ``inside``;
    the threshold is 0 when fewer than two buckets are occupied."""
    seeds = edge & (np.nan_to_num(ndwi, nan=-np.inf) > floor)
    near = np.zeros_like(seeds)
    for dx, dy in OFFSETS:
        near |= _at(seeds, dx, dy, False)
    samples = ndwi[near & inside & ~np.isnan(ndwi)]
    if len(samples) == 0:
        return 0.0, 0
    b, c = np.unique(np.floor(samples / bucket).astype(np.int64), return_counts=True)
    if len(b) < 2:
        return 0.0, len(samples)
    centre = (b + 0.5) * bucket
    n0 = np.cumsum(c)
    s0 = np.cumsum(c * centre)
    n, s = n0[-1], s0[-1]
    n1 = n - n0
    with np.errstate(divide="ignore", invalid="ignore"):
        mu0 = s0 / n0
        mu1 = (s - s0) / n1
        between = n0 * n1 * (mu0 - mu1) * (mu0 - mu1) / (n * n)
    split = int(np.argmax(between[:-1]))
    return float((centre[split] + centre[split + 1]) / 2), len(samples)


class Layers:
    """A reservoir's static layers as padded arrays, NaN or False where a cell has none."""

    def __init__(self, rows: pd.DataFrame):
        x, y = rows["x"].to_numpy("int64"), rows["y"].to_numpy("int64")
        self.corner = x.min() - 1, y.min() - 1
        self.shape = int(x.max() - x.min() + 3), int(y.max() - y.min() + 3)
        self.at = x - self.corner[0], y - self.corner[1]
        self.present = self.flags(pd.Series(True, index=rows.index))
        self.inside, self.in_buffer = self.flags(rows["inside"]), self.flags(rows["in_buffer"])
        self.pixel_area, self.occurrence, self.hand = (
            self.values(rows[name], self.at) for name in ("pixel_area", "occurrence", "hand"))

    def flags(self, column: pd.Series) -> np.ndarray:
        grid = np.zeros(self.shape, dtype=bool)
        grid[self.at] = column.eq(True).to_numpy(bool)
        return grid

    def values(self, column: pd.Series, at: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        grid = np.full(self.shape, np.nan)
        grid[at] = column.to_numpy("float64", na_value=np.nan)
        return grid


class Scene:
    """One scene on a reservoir's layers: which cells are valid, and their water index."""

    def __init__(self, layers: Layers, pixels: pd.DataFrame):
        x, y = (pixels[name].to_numpy("int64") - corner for name, corner in zip("xy", layers.corner))
        on_grid = (x >= 0) & (y >= 0) & (x < layers.shape[0]) & (y < layers.shape[1])
        green, nir, swir = (layers.values(pixels[name][on_grid], (x[on_grid], y[on_grid])) for name in raster.BANDS)
        self.layers = layers
        self.valid = layers.in_buffer & (np.fmin(nir, swir) > raster.DARK_LIMIT) & ~np.isnan(nir + swir)
        with np.errstate(divide="ignore", invalid="ignore"):
            index = (green - nir) / (green + nir)
        self.ndwi = np.where(self.valid & np.isfinite(index), index, np.nan)
        self.smoothed, self.magnitude, self.edge = edge_maps(self.ndwi, layers.present)
        self.threshold, self.sampled = otsu(self.ndwi, layers.inside, self.edge)

    def shoreline(self, hand_limit: float = HAND_LIMIT) -> np.ndarray:
        """Edge cells inside the outline, below the terrain limit and not at the rim of a data gap."""
        eroded = np.ones_like(self.valid)
        for dx, dy in OFFSETS:
            eroded &= _at(self.valid, dx, dy, False)
        return self.edge & eroded & self.layers.inside & (self.layers.hand < hand_limit)

    def shoreline_occurrence(self, hand_limit: float = HAND_LIMIT) -> float:
        occurrence = self.layers.occurrence[self.shoreline(hand_limit)]
        median = _linear_percentile(occurrence[~np.isnan(occurrence)], SHORELINE_PERCENTILE)
        return NO_SHORELINE if median is None else median

    def measure(self, hand_limit: float = HAND_LIMIT) -> dict:
        """Detected and gap-filled area inside the outline. Cells without data can be filled, whatever their height."""
        layers, p = self.layers, self.shoreline_occurrence(hand_limit)
        water = (self.ndwi > self.threshold) & (layers.hand < hand_limit)
        fill = (layers.occurrence > p) & ~water & ~(self.ndwi < NON_WATER_NDWI)
        area = float(np.nansum(layers.pixel_area[layers.inside & water]))
        total = area + float(np.nansum(layers.pixel_area[layers.inside & fill]))
        return {"hand_limit": hand_limit, "area": area, "area_filled": total,
                "filled_fraction": (total - area) / total if total > 0 else None, "p": p, "ndwi_threshold": self.threshold}


def per_scene(pixels: DataFrame, wanted: DataFrame, layers: DataFrame, measure: Callable[[Scene, list[float]], pd.DataFrame],
              schema: str) -> DataFrame:
    """``measure`` of every ``wanted`` scene on the complete grid of its reservoir, with fid and scene_id before ``schema``.

    ``wanted`` has a row per (fid, scene_id) with ``mission`` and ``hand_limits``, the terrain limits to measure with;
    all limits of a batch of scenes are passed for each of them. Scenes without pixels on the reservoir and
    reservoirs without layers give no rows.
    """
    ship_functions()
    order = Window.partitionBy("fid").orderBy("scene_id")
    dealt = wanted.withColumn("batch", F.floor((F.row_number().over(order) - 1) / BATCH))
    batches = dealt.groupBy("fid", F.col("batch").alias("batch")).agg(F.array_distinct(F.flatten(F.collect_set("hand_limits"))).alias("hand_limits"))
    bands = join_per_key(pixels, dealt.select(*KEYS, "mission", "batch"), KEYS).select(
        *KEYS, "batch", "x", "y", *(raster.s2_divide(band).alias(band) for band in raster.BANDS))
    grids = layers.select("fid", "x", "y", "inside", "in_buffer", "pixel_area", "occurrence", "hand").join(batches, on="fid")

    def measure_batch(scenes: pd.DataFrame, grid: pd.DataFrame) -> pd.DataFrame:
        if scenes.empty or grid.empty:
            return pd.DataFrame()
        static, limits, found = Layers(grid), sorted(grid["hand_limits"].iloc[0]), []
        for scene_id, rows in scenes.groupby("scene_id"):
            measured = measure(Scene(static, rows), limits)
            measured.insert(0, "scene_id", scene_id)
            measured.insert(0, "fid", rows["fid"].iloc[0])
            found.append(measured)
        return pd.concat(found)

    return bands.groupBy("fid", "batch").cogroup(grids.groupBy("fid", "batch")).applyInPandas(
        measure_batch, f"fid long, scene_id long, {schema}")


def scenes_with_pixels(pixels: DataFrame, scenes: DataFrame, hand_limit: float = HAND_LIMIT) -> DataFrame:
    """Every (fid, scene_id) that has pixels, with mission and time, to be measured with one terrain limit."""
    return pixels.select(*KEYS).distinct().join(scenes.select("scene_id", "mission", "time"), on="scene_id").select(
        *KEYS, "mission", "time", F.array(F.lit(hand_limit)).alias("hand_limits"))


def canny_edges(pixels: DataFrame, wanted: DataFrame, layers: DataFrame) -> DataFrame:
    """Every cell of every scene: fid, scene_id, x, y, ndwi, smoothed, magnitude, edge."""

    def cells(scene: Scene, _: list[float]) -> pd.DataFrame:
        grid = scene.layers
        return pd.DataFrame({"x": grid.at[0] + grid.corner[0], "y": grid.at[1] + grid.corner[1], **{
            name: getattr(scene, name)[grid.at] for name in ("ndwi", "smoothed", "magnitude", "edge")}})

    found = per_scene(pixels, wanted, layers, cells,
                      "x int, y int, ndwi double, smoothed double, magnitude double, edge boolean")
    return found.withColumns({name: F.nanvl(name, F.lit(None)) for name in ("ndwi", "smoothed", "magnitude")})


def otsu_threshold(pixels: DataFrame, wanted: DataFrame, layers: DataFrame) -> DataFrame:
    """Per scene: fid, scene_id, threshold, n_samples."""
    return per_scene(pixels, wanted, layers, lambda scene, _: pd.DataFrame(
        {"threshold": [scene.threshold], "n_samples": [scene.sampled]}), "threshold double, n_samples long")


def shoreline_occurrence(pixels: DataFrame, wanted: DataFrame, layers: DataFrame) -> DataFrame:
    """Per scene and terrain limit: fid, scene_id, p, shoreline_cells."""
    return per_scene(pixels, wanted, layers, lambda scene, limits: pd.DataFrame(
        [(scene.shoreline_occurrence(limit), int(scene.shoreline(limit).sum())) for limit in limits],
        columns=["p", "shoreline_cells"]), "p double, shoreline_cells long")


def scene_water_area(pixels: DataFrame, wanted: DataFrame, layers: DataFrame) -> DataFrame:
    """Per scene and terrain limit: fid, scene_id, hand_limit, area, area_filled, filled_fraction, p, ndwi_threshold."""
    return per_scene(pixels, wanted, layers, lambda scene, limits: pd.DataFrame([scene.measure(limit) for limit in limits]),
                     "hand_limit double, area double, area_filled double, filled_fraction double, p double, ndwi_threshold double")


def shoreline_cells(pixels: DataFrame, wanted: DataFrame, layers: DataFrame) -> DataFrame:
    """The cells of each scene's visible shoreline: fid, scene_id, x, y."""

    def cells(scene: Scene, limits: list[float]) -> pd.DataFrame:
        x, y = np.nonzero(scene.shoreline(max(limits)))
        return pd.DataFrame({"x": x + scene.layers.corner[0], "y": y + scene.layers.corner[1]})

    return per_scene(pixels, wanted, layers, cells, "x int, y int")
