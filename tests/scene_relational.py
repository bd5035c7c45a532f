"""Water detection in one scene, stated as Spark aggregates over cells.

A second, independent statement of what ``tidemark.operators.scene_kernel``
computes with arrays. Every 3x3 step here multiplies the rows by nine.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import raster
from tidemark.operators.scene_kernel import (CANNY_SIGMA, CANNY_THRESHOLD, HAND_LIMIT, KEYS, NO_SHORELINE, NON_WATER_NDWI,
                                             OTSU_BUCKET, OTSU_NDWI_FLOOR, SHORELINE_PERCENTILE)
from tidemark.session import materialize

_SOBEL_X = {(-1, -1): -1, (-1, 0): -2, (-1, 1): -1, (1, -1): 1, (1, 0): 2, (1, 1): 1}
_SOBEL_Y = {(-1, -1): -1, (0, -1): -2, (1, -1): -1, (-1, 1): 1, (0, 1): 2, (1, 1): 1}


def prepare_cells(pixels: DataFrame, scenes: DataFrame, layers: DataFrame) -> DataFrame:
    """The complete grid of every scene with bands, layers, ``valid`` and ``ndwi``."""
    grid = pixels.select(*KEYS).distinct().join(layers.select("fid", "x", "y"), on="fid")
    bands = raster.harmonize(pixels, scenes).select(*KEYS, "x", "y", *raster.BANDS)
    cells = raster.attach_layers(grid.join(bands, on=KEYS + ["x", "y"], how="left"), layers)
    cells = cells.withColumn("valid", raster.valid_mask()).withColumn("ndwi", raster.ndwi(F.col("valid")))
    return materialize(cells.repartition(*KEYS))


def _weighted(kernel: dict) -> F.Column:
    w = F.lit(0)
    for (dx, dy), k in kernel.items():
        w = F.when((F.col("dx") == dx) & (F.col("dy") == dy), F.lit(k)).otherwise(w)
    return w


def canny_edges(cells: DataFrame, threshold: float = CANNY_THRESHOLD,
                sigma: float = CANNY_SIGMA) -> DataFrame:
    """Adds ``smoothed``, ``magnitude`` and ``edge`` (boolean, never null)."""
    sm = raster.focal_mean(cells.select(*KEYS, "x", "y", "ndwi"), KEYS, "ndwi", "smoothed",
                           radius=math.sqrt(2), sigma=sigma)
    sp = raster.spread(sm.filter(F.col("smoothed").isNotNull()).select(*KEYS, "x", "y", "smoothed"),
                       KEYS, raster.SQUARE_3X3, ["smoothed"])
    grad = sp.groupBy(*KEYS, "x", "y").agg(
        F.count_distinct(F.struct("dx", "dy")).alias("_n"),
        F.sum(_weighted(_SOBEL_X) * F.col("smoothed")).alias("_gx"),
        F.sum(_weighted(_SOBEL_Y) * F.col("smoothed")).alias("_gy"))
    grad = grad.filter(F.col("_n") == 9).select(
        *KEYS, "x", "y", F.sqrt(F.col("_gx") ** 2 + F.col("_gy") ** 2).alias("magnitude"),
        F.pmod(F.round(F.degrees(F.atan2("_gy", "_gx")) / 45), F.lit(4)).cast("int").alias("_dir"))
    # Non-maximum suppression in one neighbourhood aggregate: every cell sends
    # its magnitude to the eight cells around it and to itself; each receiving
    # cell compares itself with the two senders along its own direction
    # (missing neighbours count as 0, ties are kept).
    sent = raster.spread(grad, KEYS, raster.SQUARE_3X3, ["magnitude", "_dir"])
    code = (F.col("dx") + 1) * 3 + (F.col("dy") + 1)
    own = (F.col("dx") == 0) & (F.col("dy") == 0)
    recv = sent.groupBy(*KEYS, "x", "y").agg(
        F.map_from_entries(F.collect_list(F.struct(code, F.col("magnitude")))).alias("_m"),
        F.max(F.when(own, F.col("_dir"))).alias("_dir"),
        F.max(F.when(own, F.col("magnitude"))).alias("magnitude"))
    recv = recv.filter(F.col("magnitude").isNotNull())
    along = {0: [(1, 0), (-1, 0)], 1: [(1, 1), (-1, -1)], 2: [(0, 1), (0, -1)], 3: [(-1, 1), (1, -1)]}

    def mag_at(dx, dy):
        # ``spread`` files the cell at (x + dx, y + dy) under offset (dx, dy).
        return F.coalesce(F.col("_m")[F.lit((dx + 1) * 3 + (dy + 1))], F.lit(0.0))

    local_max = F.lit(False)
    for d, ((ax, ay), (bx, by)) in along.items():
        local_max = local_max | ((F.col("_dir") == d) & (F.col("magnitude") >= mag_at(ax, ay))
                                 & (F.col("magnitude") >= mag_at(bx, by)))
    edges = recv.select(*KEYS, "x", "y", "magnitude",
                        (local_max & (F.col("magnitude") > threshold)).alias("edge"))
    out = cells.join(sm.select(*KEYS, "x", "y", "smoothed"), on=KEYS + ["x", "y"], how="left")
    out = out.join(edges, on=KEYS + ["x", "y"], how="left")
    return out.withColumn("edge", F.coalesce("edge", F.lit(False)))


def otsu_threshold(cells: DataFrame, floor: float = OTSU_NDWI_FLOOR,
                   bucket: float = OTSU_BUCKET) -> DataFrame:
    """(fid, scene_id, threshold, n_samples) from cells with ``edge`` and ``ndwi``.

    Every scene of ``cells`` gets a row (threshold 0 when fewer than two
    buckets are occupied).
    """
    seeds = cells.select(*KEYS, "x", "y", (F.col("edge") & (F.col("ndwi") > floor)).alias("_seed"))
    near = raster.spread(seeds.filter("_seed"), KEYS, raster.SQUARE_3X3, []).select(*KEYS, "x", "y").distinct()
    samples = (cells.join(near, on=KEYS + ["x", "y"], how="left_semi")
               .filter(F.col("ndwi").isNotNull() & F.col("inside"))
               .select(*KEYS, F.floor(F.col("ndwi") / bucket).cast("long").alias("_b")))
    hist = samples.groupBy(*KEYS, "_b").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*KEYS).orderBy("_b")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*KEYS)
    centre = (F.col("_b") + 0.5) * bucket
    h = (hist.withColumn("_centre", centre)
         .withColumn("_n0", F.sum("_c").over(cum))
         .withColumn("_s0", F.sum(F.col("_c") * F.col("_centre")).over(cum))
         .withColumn("_n", F.sum("_c").over(whole))
         .withColumn("_s", F.sum(F.col("_c") * F.col("_centre")).over(whole))
         .withColumn("_next", F.lead("_centre").over(w)))
    n1 = F.col("_n") - F.col("_n0")
    mu0 = F.col("_s0") / F.col("_n0")
    mu1 = (F.col("_s") - F.col("_s0")) / n1
    between = F.col("_n0") * n1 * (mu0 - mu1) * (mu0 - mu1) / (F.col("_n") * F.col("_n"))
    splits = h.filter(F.col("_next").isNotNull()).select(
        *KEYS, "_b", between.alias("_var"), ((F.col("_centre") + F.col("_next")) / 2).alias("_th"))
    best = splits.groupBy(*KEYS).agg(
        F.max_by("_th", F.struct(F.col("_var"), -F.col("_b"))).alias("threshold"))
    counts = samples.groupBy(*KEYS).agg(F.count("*").alias("n_samples"))
    scenes = cells.select(*KEYS).distinct()
    return (scenes.join(best, on=KEYS, how="left").join(counts, on=KEYS, how="left")
            .select(*KEYS, F.coalesce("threshold", F.lit(0.0)).alias("threshold"),
                    F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples")))


def shoreline_occurrence(cells: DataFrame, hand_limit: float = HAND_LIMIT,
                         percentile: float = SHORELINE_PERCENTILE) -> DataFrame:
    """(fid, scene_id, p, shoreline_cells): median occurrence over edge cells
    with HAND under the limit inside the 3x3-eroded valid mask; 101 if none."""
    er = raster.erode_dilate(cells.select(*KEYS, "x", "y", "valid"), KEYS, "valid")
    shore = (cells.join(er.select(*KEYS, "x", "y", "eroded"), on=KEYS + ["x", "y"], how="left")
             .withColumn("_shore", F.col("edge") & F.col("inside") & (F.col("hand") < hand_limit)
                         & F.coalesce(F.col("eroded"), F.lit(False))))
    agg = shore.groupBy(*KEYS).agg(
        F.percentile(F.when(F.col("_shore"), F.col("occurrence")), percentile).alias("_p"),
        F.count_if(F.coalesce(F.col("_shore"), F.lit(False))).alias("shoreline_cells"))
    return agg.select(*KEYS, F.coalesce("_p", F.lit(NO_SHORELINE)).alias("p"), "shoreline_cells")


def scene_water_area(cells: DataFrame, hand_limit: float = HAND_LIMIT) -> DataFrame:
    """Per (fid, scene_id): area (detected water inside the outline),
    area_filled, filled_fraction, p, ndwi_threshold.

    ``cells`` are prepared cells (``prepare_cells``); edges are computed here.
    Fill: occurrence > p, not detected water, not clearly land (NDWI < -0.15);
    masked cells can be filled and HAND does not limit the fill.
    """
    ed = materialize(canny_edges(cells))
    th = otsu_threshold(ed)
    sh = shoreline_occurrence(ed, hand_limit)
    c = ed.join(th.select(*KEYS, "threshold"), on=KEYS).join(sh, on=KEYS)
    water = (F.col("ndwi") > F.col("threshold")) & (F.col("hand") < hand_limit)
    water = F.coalesce(water, F.lit(False))
    land = F.coalesce(F.col("ndwi") < NON_WATER_NDWI, F.lit(False))
    fill = F.coalesce(F.col("occurrence") > F.col("p"), F.lit(False)) & ~water & ~land
    inside = F.coalesce(F.col("inside"), F.lit(False))
    agg = c.groupBy(*KEYS).agg(
        F.first("threshold").alias("ndwi_threshold"), F.first("p").alias("p"),
        F.sum(F.when(inside & water, F.col("pixel_area")).otherwise(0.0)).alias("area"),
        F.sum(F.when(inside & fill, F.col("pixel_area")).otherwise(0.0)).alias("_fill"))
    return agg.select(*KEYS, "area",
                      (F.col("area") + F.col("_fill")).alias("area_filled"),
                      F.when(F.col("area") + F.col("_fill") > 0,
                             F.col("_fill") / (F.col("area") + F.col("_fill"))).alias("filled_fraction"),
                      "p", "ndwi_threshold")
