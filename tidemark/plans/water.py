"""Water area from scene pixels: edges, thresholds, shoreline, gap fill, and measuring on order."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.operators import quality, scene_kernel
from tidemark.operators.quantiles import join_per_key
from tidemark.operators.raster import S2_SCALE, nested_extents
from tidemark.plans.raster import clean_scenes, monthly_history_area_job
from tidemark.session import materialize, scratch_path
from tidemark.sources import sinks
from tidemark.sources.tables import read_table

KEYS = scene_kernel.KEYS
# Share of a reservoir's cells that are darker than a scene's quality score.
SCORE_PERCENTILE = 0.75
# Largest accepted filled share where an order names none.
FILLED_LIMIT = 0.6


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pixels, every scene with pixels, and layers."""
    pixels = read_table(spark, tables_dir, "scene_pixels")
    return (pixels, scene_kernel.scenes_with_pixels(pixels, read_table(spark, tables_dir, "scenes")),
            read_table(spark, tables_dir, "grid_layers"))


def canny_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge cells of the water index per scene (all cells of the grid, with flags)."""
    return scene_kernel.canny_edges(*_tables(spark, tables_dir))


def edge_threshold_otsu_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge-guided Otsu water-index threshold per scene and reservoir."""
    return scene_kernel.otsu_threshold(*_tables(spark, tables_dir))


def shoreline_occurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median occurrence along each scene's visible shoreline (101 if none)."""
    return scene_kernel.shoreline_occurrence(*_tables(spark, tables_dir))


def scene_water_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected and gap-filled area, filled fraction, p and threshold per scene."""
    pixels, wanted, layers = _tables(spark, tables_dir)
    measured = scene_kernel.scene_water_area(pixels, wanted, layers)
    return measured.join(wanted.select(*KEYS, "mission", "time"), on=KEYS).select(
        *KEYS, "mission", "time", "area", "area_filled", "filled_fraction", "p", "ndwi_threshold")


def shoreline_deciles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested water extents of every reservoir: its cells above each decile of occurrence along its visible shoreline.

    The shoreline is that of all scenes together, so a cell counts as often as the waterline was seen there. Decile 0 is
    the lowest occurrence on it, 100 the highest; each extent lies within the one before. Reservoirs whose shoreline was
    never seen give no rows.
    """
    pixels, wanted, layers = _tables(spark, tables_dir)
    seen = scene_kernel.shoreline_cells(pixels, wanted, layers).groupBy("fid", "x", "y").agg(F.count("*").alias("times"))
    deciles = seen.join(layers.hint("merge"), on=["fid", "x", "y"]).groupBy("fid").agg(
        F.percentile("occurrence", [at / 10 for at in range(11)], F.col("times")).alias("deciles"))
    cells = layers.select("fid", "x", "y", "occurrence").join(deciles.filter(F.col("deciles").isNotNull()), on="fid")
    return nested_extents(cells, ["fid"], "occurrence", "deciles").select(
        "fid", (F.col("level") * 10).alias("decile"), "threshold", "x", "y", "outline")


def score_scenes(pixels: DataFrame, scenes: DataFrame, layers: DataFrame) -> DataFrame:
    """Brightness of every scene over each reservoir and its buffer: fid, scene_id, mission, time, score.

    Written once, since choosing the clean scenes and measuring them both need it. Scenes without a pixel in the
    buffer have a null score.
    """
    buffer = layers.select("fid", "x", "y", "in_buffer")
    scores = join_per_key(pixels, buffer, ["fid", "x", "y"], how="left").groupBy(*KEYS).agg(
        F.percentile(F.when(F.col("in_buffer"), F.col("green")), SCORE_PERCENTILE).alias("score"))
    scored = scores.join(scenes.select("scene_id", "mission", "time"), on="scene_id")
    scale = F.when(F.col("mission") == "S2", S2_SCALE).otherwise(1.0)
    return materialize(scored.select(*KEYS, "mission", "time", (F.col("score") / scale).alias("score")))


def _observations(measured: DataFrame) -> dict[str, F.Column]:
    """The columns of an observation, from those of a measured scene."""
    return {
        "mission": F.col("mission"), "water_area_time": F.unix_millis("time"), "quality_score": F.col("score"),
        "ndwi_threshold": F.col("ndwi_threshold"), "water_area_p": F.col("p"), "water_area_value": F.col("area"),
        "water_area_filled": F.col("area_filled"), "water_area_filled_fraction": F.col("filled_fraction")}


def water_area_series(pixels: DataFrame, scenes: DataFrame, layers: DataFrame,
                      reservoirs: DataFrame | None = None, batch: str | None = None) -> DataFrame:
    """All scenes of all reservoirs to observation rows.

    Scenes are screened first by the cloud-adaptive score cutoff (reservoirs
    without a cloud frequency keep all scenes), then measured, and only
    valid retrievals are kept. Columns follow the observation table.
    """
    wanted = scored = score_scenes(pixels, scenes, layers)
    if reservoirs is not None:
        unrated = reservoirs.filter(F.col("cloud_frequency").isNull()).select("fid")
        clean = clean_scenes(scored, reservoirs).select(*KEYS).unionByName(
            scored.join(unrated, on="fid", how="left_semi").select(*KEYS))
        wanted = materialize(scored.join(clean, on=KEYS, how="left_semi"))
    wanted = wanted.withColumn("hand_limits", F.array(F.lit(scene_kernel.HAND_LIMIT)))
    measured = scene_kernel.scene_water_area(pixels, wanted, layers).join(scored, on=KEYS)
    columns = {"fid": F.col("fid"), **_observations(measured), "batch": F.lit(batch).cast("string")}
    return quality.filter_valid_retrievals(measured.select(*(column.alias(name) for name, column in columns.items()))).select(
        "fid", "mission", "ndwi_threshold", "quality_score", "water_area_filled", "water_area_filled_fraction",
        "water_area_p", "water_area_time", "water_area_value", "batch")


def scene_water_area_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows measured from every reservoir's scene pixels."""
    return water_area_series(read_table(spark, tables_dir, "scene_pixels"),
                             read_table(spark, tables_dir, "scenes"),
                             read_table(spark, tables_dir, "grid_layers"),
                             read_table(spark, tables_dir, "reservoirs"))


def measure_orders(orders: DataFrame, reservoirs: DataFrame, scenes: DataFrame, pixels: DataFrame,
                   layers: DataFrame) -> DataFrame:
    """Every clean scene that an order asks for, measured and judged by the order's limits.

    An order takes the scenes of its reservoir from ``start_time`` up to ``stop_time``, of its ``missions`` or, where
    that is null, of all. Which scenes are clean depends on all scenes of the reservoir. Only ordered reservoirs are
    read, and a scene is measured once, whatever the number of orders and terrain limits.
    """
    orders = orders.select("order_id", "fid", "start_time", "stop_time", "missions", "filled_limit",
                           F.coalesce("hand_limit", F.lit(scene_kernel.HAND_LIMIT)).alias("hand_limit"))
    ordered = orders.select("fid").distinct()
    pixels, layers = (table.join(ordered, on="fid", how="left_semi") for table in (pixels, layers))
    scored = score_scenes(pixels, scenes, layers)
    clean = clean_scenes(scored, reservoirs).select(*KEYS)
    of_mission = F.col("missions").isNull() | F.array_contains("missions", F.col("mission"))
    matched = materialize(scored.join(clean, on=KEYS, how="left_semi").join(orders, on="fid").filter(
        (F.col("time") >= F.col("start_time")) & (F.col("time") < F.col("stop_time")) & of_mission))
    wanted = matched.groupBy(*KEYS, "mission").agg(F.collect_set("hand_limit").alias("hand_limits"))
    measured = matched.join(scene_kernel.scene_water_area(pixels, wanted, layers), on=[*KEYS, "hand_limit"])
    accepted = quality.valid_retrieval(F.coalesce("filled_limit", F.lit(FILLED_LIMIT)))
    columns = _observations(measured)
    return measured.select("order_id", *KEYS, *(column.alias(name) for name, column in columns.items()), "filled_limit").withColumn(
        "accepted", F.coalesce(accepted, F.lit(False))).drop("filled_limit")


def measure_ordered_reservoirs_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Measures the ordered reservoirs, and writes the accepted rows as one observation series per reservoir.

    All measurements go to ``path/measured`` and the series to ``path/series/fid=<id>``; ``path`` is by default a new
    folder below the shared checkpoint folder. An observation that several orders accept is written once.
    """
    path = path or scratch_path(spark, f"measured-{uuid.uuid4().hex}")
    names = ("measurement_orders", "reservoirs", "scenes", "scene_pixels", "grid_layers")
    sinks.write_table(measure_orders(*(read_table(spark, tables_dir, name) for name in names)), os.path.join(path, "measured"))
    measured = spark.read.parquet(os.path.join(path, "measured"))
    series = measured.filter("accepted").drop("order_id", "accepted").distinct()
    sinks.write_series_per_key(series, os.path.join(path, "series"), ["fid"], ["water_area_time", "scene_id"])
    return measured


def optical_vs_class_maps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gridded reservoir and month: the mean gap-filled optical area of
    the month's valid scenes beside the area from the monthly class maps,
    their difference and ratio; an independent check of the optical series.
    Months present in only one source keep a blank on the other side."""
    series = scene_water_area_series_job(spark, tables_dir)
    optical = (series.groupBy("fid", timefn.month_start("water_area_time").alias("time"))
               .agg(F.avg("water_area_filled").alias("optical_area"), F.count("*").alias("scenes")))
    history = monthly_history_area_job(spark, tables_dir).select(
        "fid", "time", F.col("area").alias("class_map_area"), "no_data_cells")
    both = optical.join(history, on=["fid", "time"], how="full")
    return both.select("fid", "time", "optical_area", "scenes", "class_map_area", "no_data_cells",
                       (F.col("optical_area") - F.col("class_map_area")).alias("difference"),
                       F.try_divide(F.col("optical_area"), F.col("class_map_area")).alias("ratio"))
