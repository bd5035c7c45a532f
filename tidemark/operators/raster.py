"""Raster operators on pixel tables.

A raster is a table with key columns (a reservoir, and a scene for imagery),
integer cell coordinates ``x`` and ``y`` and band columns. A neighbourhood
operation explodes each cell into the cells it influences (``spread``) and
aggregates by target cell: an ordinary shuffle-free step once the table is
partitioned by its key columns, because grouping or joining by
(keys, x, y) is satisfied by a hash partitioning on the keys. Tables with a row
per cell are joined by merging: their files are far smaller than their rows, so
Spark would take them for small enough to broadcast.

The work per key is bounded by the analysis pixel size, which grows with the
reservoir (about 200 cells across its outline), so a key never outgrows a task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.quantiles import join_per_key
from tidemark.session import ship_functions

# Sentinel-2 reflectance is stored as integers scaled by 10,000.
S2_SCALE = 10000.0
BANDS = ("green", "nir", "swir")
# Cells darker than this in nir or swir are noise and masked.
DARK_LIMIT = 0.001

SQUARE_3X3 = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
CROSS_4 = [(1, 0), (-1, 0), (0, 1), (0, -1)]


def harmonize(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Pixel bands under common names in 0-1 reflectance, with mission and time.

    The scene table has a row per scene; Spark broadcasts it when its size is
    under the broadcast threshold and shuffles otherwise.
    """
    s = scenes.select("scene_id", "mission", "time")
    j = pixels.join(s, on="scene_id")
    return j.select("fid", "scene_id", "x", "y", "mission", "time",
                    *[s2_divide(b).alias(b) for b in BANDS])


def s2_divide(col: str) -> Column:
    return F.when(F.col("mission") == "S2", F.col(col) / S2_SCALE).otherwise(F.col(col))


def attach_layers(pix: DataFrame, layers: DataFrame,
                  columns: Sequence[str] = ("inside", "in_buffer", "pixel_area", "occurrence", "hand")) -> DataFrame:
    """Left join of pixel rows to their static cell layers on (fid, x, y)."""
    return join_per_key(pix, layers.select("fid", "x", "y", *columns), ["fid", "x", "y"], how="left")


def valid_mask() -> Column:
    """In the 150 m buffer, nir and swir present, and min(nir, swir) > 0.001."""
    return (F.coalesce(F.col("in_buffer"), F.lit(False))
            & F.col("nir").isNotNull() & F.col("swir").isNotNull()
            & (F.least("nir", "swir") > DARK_LIMIT))


def ndwi(valid: Column | None = None) -> Column:
    """(green - nir) / (green + nir) for valid cells; null otherwise or when 0/0."""
    v = valid if valid is not None else F.col("valid")
    denom = F.col("green") + F.col("nir")
    return F.when(v & F.col("green").isNotNull() & (denom != 0),
                  (F.col("green") - F.col("nir")) / denom)


def spread(cells: DataFrame, keys: Sequence[str], offsets: Sequence[tuple[int, int]],
           columns: Sequence[str], weights: Sequence[float] | None = None) -> DataFrame:
    """Each cell sent to the cells at ``(x - dx, y - dy)`` that see it at offset (dx, dy).

    Output: keys, x, y (the receiving cell), dx, dy, w and ``columns`` of the
    sending cell. Aggregating by (keys, x, y) gives neighbourhood statistics.
    """
    ws = weights if weights is not None else [1.0] * len(offsets)
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(float(w)).alias("w"))
                     for (dx, dy), w in zip(offsets, ws)])
    ex = cells.select(*keys, "x", "y", *columns, F.inline(offs))
    return ex.select(*keys, (F.col("x") - F.col("dx")).alias("x"), (F.col("y") - F.col("dy")).alias("y"),
                     "dx", "dy", "w", *columns)


def erode_dilate(cells: DataFrame, keys: Sequence[str], flag: str = "valid") -> DataFrame:
    """3x3 erosion and dilation of a boolean mask over the cells present.

    eroded: the cell and all eight neighbours are present and true (a missing
    neighbour counts as false); dilated: any present cell of the 3x3 block is true.
    A key's cells are moved once, and look at their neighbours within one task.
    """
    keys = list(keys)
    ship_functions()

    def look_around(grid: pd.DataFrame) -> pd.DataFrame:
        x, y = (grid[name].to_numpy("int64") - grid[name].min() + 1 for name in "xy")
        width = y.max() + 2
        place = x * width + y
        true = np.unique(place[grid[flag].eq(True).to_numpy(bool)])
        seen = sum(np.isin(place + dx * width + dy, true).astype(int) for dx, dy in SQUARE_3X3)
        return grid.assign(eroded=seen == len(SQUARE_3X3), dilated=seen > 0)

    types = ", ".join(f"`{name}` {kind}" for name, kind in cells.drop("eroded", "dilated").dtypes)
    return cells.drop("eroded", "dilated").groupBy(*keys).applyInPandas(look_around, f"{types}, eroded boolean, dilated boolean")


def focal_mean(cells: DataFrame, keys: Sequence[str], value: str, out: str,
               radius: float = 1.5, sigma: float | None = None) -> DataFrame:
    """Mean of non-null ``value`` over cells within ``radius`` (Euclidean, in
    cells), or a Gaussian-weighted mean when ``sigma`` is given; null when no
    neighbour has a value. Missing cells are ignored."""
    keys = list(keys)
    r = int(math.floor(radius))
    offsets = [(dx, dy) for dx in range(-r, r + 1) for dy in range(-r, r + 1) if dx * dx + dy * dy <= radius * radius]
    weights = ([math.exp(-(dx * dx + dy * dy) / (2 * sigma * sigma)) for dx, dy in offsets]
               if sigma else None)
    sp = spread(cells.select(*keys, "x", "y", value).filter(F.col(value).isNotNull()),
                keys, offsets, [value], weights)
    agg = sp.groupBy(*keys, "x", "y").agg(
        (F.sum(F.col("w") * F.col(value)) / F.sum("w")).alias(out))
    return cells.join(agg.hint("merge"), on=keys + ["x", "y"], how="left")


def bilinear_corners(cells: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Bilinear value at the corner point between cells (x, y), (x+1, y),
    (x, y+1) and (x+1, y+1): their mean, where all four have a value."""
    keys = list(keys)
    sp = spread(cells.select(*keys, "x", "y", value).filter(F.col(value).isNotNull()),
                keys, [(0, 0), (1, 0), (0, 1), (1, 1)], [value])
    agg = sp.groupBy(*keys, "x", "y").agg(F.count_distinct(F.struct("dx", "dy")).alias("_n"),
                                          F.avg(value).alias(value))
    return agg.filter(F.col("_n") == 4).drop("_n")


def threshold_outlines(cells: DataFrame, keys: Sequence[str], value: str,
                       thresholds: Sequence[float]) -> DataFrame:
    """Cells with value >= t for each threshold t, flagged ``outline`` when one of
    the four edge neighbours is missing, null or below t."""
    keys = list(keys)
    th = F.array(*[F.lit(float(t)) for t in thresholds])
    above = (cells.select(*keys, "x", "y", value, F.explode(th).alias("threshold"))
             .filter(F.col(value) >= F.col("threshold")))
    sp = spread(above.select(*keys, "threshold", "x", "y"), keys + ["threshold"], CROSS_4, [])
    agg = sp.groupBy(*keys, "threshold", "x", "y").agg(F.count_distinct(F.struct("dx", "dy")).alias("_n"))
    out = above.join(agg.hint("merge"), on=keys + ["threshold", "x", "y"], how="left")
    return out.select(*keys, "threshold", "x", "y",
                      (F.coalesce(F.col("_n"), F.lit(0)) < 4).alias("outline"))


def nested_extents(cells: DataFrame, keys: Sequence[str], value: str, thresholds: str) -> DataFrame:
    """The cells with value > t, for every t in the array column ``thresholds`` of their own row.

    Returns keys, level (position of t, from 0), threshold, x, y and ``outline``: whether one of the four edge
    neighbours is missing, null or not above t. The least neighbour decides that for all thresholds, so cells look at
    their neighbours once, however many thresholds there are.
    """
    keys = list(keys)
    around = spread(cells.select(*keys, "x", "y", value).filter(F.col(value).isNotNull()), keys, CROSS_4, [value]).groupBy(
        *keys, "x", "y").agg(F.min(value).alias("_least"), F.count_distinct(F.struct("dx", "dy")).alias("_n"))
    surrounded = F.when(F.col("_n") == 4, F.col("_least"))
    levels = cells.join(around.hint("merge"), on=keys + ["x", "y"], how="left").select(
        *keys, "x", "y", value, surrounded.alias("_least"), F.posexplode(thresholds).alias("level", "threshold"))
    return levels.filter(F.col(value) > F.col("threshold")).select(
        *keys, "level", "threshold", "x", "y", (~F.coalesce(F.col("_least") > F.col("threshold"), F.lit(False))).alias("outline"))


def horn_gradient(cells: DataFrame, keys: Sequence[str], value: str, cell_size: str) -> DataFrame:
    """Horn's 3x3 finite differences of ``value``: adds dzdx (east) and dzdy
    (north, y up), null unless all nine cells have a value."""
    keys = list(keys)
    kx = {(-1, -1): -1, (-1, 0): -2, (-1, 1): -1, (1, -1): 1, (1, 0): 2, (1, 1): 1}
    ky = {(-1, -1): -1, (0, -1): -2, (1, -1): -1, (-1, 1): 1, (0, 1): 2, (1, 1): 1}
    sp = spread(cells.select(*keys, "x", "y", value).filter(F.col(value).isNotNull()),
                keys, SQUARE_3X3, [value])
    wx = F.lit(0)
    wy = F.lit(0)
    for (dx, dy), k in kx.items():
        wx = F.when((F.col("dx") == dx) & (F.col("dy") == dy), F.lit(k)).otherwise(wx)
    for (dx, dy), k in ky.items():
        wy = F.when((F.col("dx") == dx) & (F.col("dy") == dy), F.lit(k)).otherwise(wy)
    agg = sp.groupBy(*keys, "x", "y").agg(
        F.count_distinct(F.struct("dx", "dy")).alias("_n"),
        F.sum(wx * F.col(value)).alias("_gx"), F.sum(wy * F.col(value)).alias("_gy"))
    out = cells.join(agg.hint("merge"), on=keys + ["x", "y"], how="left")
    full = F.col("_n") == 9
    return (out.withColumn("dzdx", F.when(full, F.col("_gx") / (8 * F.col(cell_size))))
            .withColumn("dzdy", F.when(full, F.col("_gy") / (8 * F.col(cell_size))))
            .drop("_n", "_gx", "_gy"))


def hillshade(dzdx: str = "dzdx", dzdy: str = "dzdy", azimuth_deg: float = 315.0,
              elevation_deg: float = 45.0) -> tuple[Column, Column, Column]:
    """Slope and aspect in degrees and hillshade in 0-1 from gradients.

    Aspect is the compass direction the slope faces. Hillshade is
    cos(zenith)cos(slope) + sin(zenith)sin(slope)cos(azimuth - aspect), at least 0.
    """
    gx, gy = F.col(dzdx), F.col(dzdy)
    slope = F.atan(F.sqrt(gx * gx + gy * gy))
    aspect = F.pmod(F.degrees(F.atan2(-gx, -gy)), F.lit(360.0))
    zenith = math.radians(90.0 - elevation_deg)
    shade = (math.cos(zenith) * F.cos(slope)
             + math.sin(zenith) * F.sin(slope) * F.cos(F.radians(F.lit(azimuth_deg) - aspect)))
    return F.degrees(slope), aspect, F.greatest(shade, F.lit(0.0))
