"""Jobs on scene pixels and static grid layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.operators import focal, raster, regrid
from tidemark.operators.quantiles import grouped_quantile, join_per_key
from tidemark.plans.exports import cloud_quantile_level
from tidemark.sources.tables import read_table

KEYS = ["fid", "scene_id"]

# Harmonized bands and the valid mask, shared by the SQL checks below.
HARMONIZED_CTE_SQL = """
h AS (
    SELECT p.fid, p.scene_id, p.x, p.y, s.mission, s.time,
           CASE WHEN s.mission = 'S2' THEN p.green / 10000 ELSE p.green END AS green,
           CASE WHEN s.mission = 'S2' THEN p.nir / 10000 ELSE p.nir END AS nir,
           CASE WHEN s.mission = 'S2' THEN p.swir / 10000 ELSE p.swir END AS swir
    FROM scene_pixels p JOIN scenes s USING (scene_id)
)"""

VALID_CTE_SQL = HARMONIZED_CTE_SQL + """,
v AS (
    SELECT h.*, g.inside, g.in_buffer, g.pixel_area, g.occurrence, g.hand,
           coalesce(g.in_buffer, false) AND h.nir IS NOT NULL AND h.swir IS NOT NULL
               AND least(h.nir, h.swir) > 0.001 AS valid
    FROM h LEFT JOIN grid_layers g USING (fid, x, y)
)"""


def harmonized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raster.harmonize(read_table(spark, tables_dir, "scene_pixels"),
                            read_table(spark, tables_dir, "scenes"))


def with_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = raster.attach_layers(harmonized(spark, tables_dir), read_table(spark, tables_dir, "grid_layers"))
    return cells.withColumn("valid", raster.valid_mask())


def harmonize_sensors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pixel row with common band names in 0-1 reflectance."""
    return harmonized(spark, tables_dir).select("fid", "scene_id", "x", "y", "mission", "green", "nir", "swir")


HARMONIZE_SENSORS_SQL = "WITH" + HARMONIZED_CTE_SQL + """
SELECT fid, scene_id, x, y, mission, green, nir, swir FROM h
"""


def masked_ndwi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-pixel flag and water index of every harmonized pixel row."""
    c = with_valid(spark, tables_dir)
    return c.select("fid", "scene_id", "x", "y", "valid", raster.ndwi(F.col("valid")).alias("ndwi"))


MASKED_NDWI_SQL = "WITH" + VALID_CTE_SQL + """
SELECT fid, scene_id, x, y, valid,
       CASE WHEN valid AND green IS NOT NULL AND green + nir <> 0 THEN (green - nir) / (green + nir) END AS ndwi
FROM v
"""


def erode_dilate_valid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3x3 erosion and dilation of each scene's valid-pixel mask."""
    c = with_valid(spark, tables_dir).select(*KEYS, "x", "y", "valid").repartition(*KEYS)
    return raster.erode_dilate(c, KEYS, "valid").select(*KEYS, "x", "y", "eroded", "dilated")


ERODE_DILATE_VALID_SQL = "WITH" + VALID_CTE_SQL + """,
nb AS (
    SELECT a.fid, a.scene_id, a.x, a.y,
           count(DISTINCT CASE WHEN b.valid THEN (b.x - a.x) * 10 + (b.y - a.y) END) AS n_true,
           bool_or(coalesce(b.valid, false)) AS any_true
    FROM v a LEFT JOIN v b ON a.fid = b.fid AND a.scene_id = b.scene_id
        AND b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
    GROUP BY a.fid, a.scene_id, a.x, a.y
)
SELECT fid, scene_id, x, y, n_true = 9 AS eroded, coalesce(any_true, false) AS dilated FROM nb
"""


def smooth_occurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean occurrence over each cell's 3x3 block (missing cells ignored)."""
    layers = read_table(spark, tables_dir, "grid_layers").select("fid", "x", "y", "occurrence")
    return raster.focal_mean(layers, ["fid"], "occurrence", "smoothed").select("fid", "x", "y", "smoothed")


SMOOTH_OCCURRENCE_SQL = """
SELECT a.fid, a.x, a.y, avg(b.occurrence) AS smoothed
FROM grid_layers a LEFT JOIN grid_layers b ON a.fid = b.fid
    AND b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
GROUP BY a.fid, a.x, a.y
"""


def resample_elevation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bilinear elevation at the corner point between each block of four cells."""
    layers = read_table(spark, tables_dir, "grid_layers").select("fid", "x", "y", "elevation")
    return raster.bilinear_corners(layers, ["fid"], "elevation").select("fid", "x", "y", "elevation")


RESAMPLE_ELEVATION_SQL = """
SELECT a.fid, a.x, a.y, (a.elevation + b.elevation + c.elevation + d.elevation) / 4 AS elevation
FROM grid_layers a
JOIN grid_layers b ON b.fid = a.fid AND b.x = a.x + 1 AND b.y = a.y
JOIN grid_layers c ON c.fid = a.fid AND c.x = a.x AND c.y = a.y + 1
JOIN grid_layers d ON d.fid = a.fid AND d.x = a.x + 1 AND d.y = a.y + 1
WHERE a.elevation IS NOT NULL AND b.elevation IS NOT NULL AND c.elevation IS NOT NULL AND d.elevation IS NOT NULL
"""


def prepare_occurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence with blanks as 0; cells at 0 masked for gap filling."""
    layers = read_table(spark, tables_dir, "grid_layers")
    occ = F.coalesce("occurrence", F.lit(0.0))
    return layers.select("fid", "x", "y", F.when(occ != 0, occ).alias("prepared"), (occ == 0).alias("masked"))


PREPARE_OCCURRENCE_SQL = """
SELECT fid, x, y, CASE WHEN coalesce(occurrence, 0) <> 0 THEN coalesce(occurrence, 0) END AS prepared,
       coalesce(occurrence, 0) = 0 AS masked
FROM grid_layers
"""

# Occurrence levels outlined: 1, 50 and 80 percent.
CONTOUR_LEVELS = (0.01, 0.5, 0.8)


def occurrence_contours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells at or above each occurrence level and whether they outline it."""
    layers = read_table(spark, tables_dir, "grid_layers").select("fid", "x", "y", "occurrence")
    return raster.threshold_outlines(layers, ["fid"], "occurrence", CONTOUR_LEVELS).select(
        "fid", "threshold", "x", "y", "outline")


OCCURRENCE_CONTOURS_SQL = """
WITH t AS (SELECT unnest([0.01, 0.5, 0.8]) AS threshold),
a AS (SELECT g.fid, g.x, g.y, t.threshold FROM grid_layers g, t WHERE g.occurrence >= t.threshold)
SELECT a.fid, a.threshold, a.x, a.y,
       count(DISTINCT (b.x - a.x) * 10 + (b.y - a.y)) < 4 AS outline
FROM a LEFT JOIN grid_layers b ON b.fid = a.fid AND b.occurrence >= a.threshold
    AND ((b.x = a.x AND abs(b.y - a.y) = 1) OR (b.y = a.y AND abs(b.x - a.x) = 1))
GROUP BY a.fid, a.threshold, a.x, a.y
"""


def terrain_hillshade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope, aspect (degrees) and hillshade (sun at 315 degrees, 45 up) of the
    elevation layer; cell size from pixel area; edge cells get nulls."""
    layers = read_table(spark, tables_dir, "grid_layers").select(
        "fid", "x", "y", "elevation", F.sqrt("pixel_area").alias("_cell"))
    g = raster.horn_gradient(layers, ["fid"], "elevation", "_cell")
    slope, aspect, shade = raster.hillshade()
    return g.select("fid", "x", "y", slope.alias("slope"), aspect.alias("aspect"), shade.alias("hillshade"))


# Two summer months of the composite, end excluded.
COMPOSITE_START = "2020-06-01"
COMPOSITE_STOP = "2020-08-01"
COMPOSITE_PERCENTILE = 0.25


def percentile_composite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pixel 25th percentile of each band over June-July 2020 scenes."""
    h = harmonized(spark, tables_dir)
    t0 = timefn.date_to_ts(F.lit(COMPOSITE_START).cast("date"))
    t1 = timefn.date_to_ts(F.lit(COMPOSITE_STOP).cast("date"))
    h = h.filter((F.col("time") >= t0) & (F.col("time") < t1))
    return h.groupBy("fid", "x", "y").agg(
        *[F.percentile(b, COMPOSITE_PERCENTILE).alias(b) for b in raster.BANDS])


PERCENTILE_COMPOSITE_SQL = "WITH" + HARMONIZED_CTE_SQL + """
SELECT fid, x, y, quantile_cont(green, 0.25) AS green, quantile_cont(nir, 0.25) AS nir,
       quantile_cont(swir, 0.25) AS swir
FROM h WHERE time >= TIMESTAMPTZ '2020-06-01 00:00:00+00' AND time < TIMESTAMPTZ '2020-08-01 00:00:00+00'
GROUP BY fid, x, y
"""


def latest_valid_mosaic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pixel, the bands of the latest scene where it is not masked."""
    h = harmonized(spark, tables_dir).filter(
        F.col("green").isNotNull() & F.col("nir").isNotNull() & F.col("swir").isNotNull())
    best = h.groupBy("fid", "x", "y").agg(
        F.max_by(F.struct("scene_id", *raster.BANDS), F.struct("time", "scene_id")).alias("_m"))
    return best.select("fid", "x", "y", *[F.col(f"_m.{c}").alias(c) for c in ("scene_id",) + raster.BANDS])


LATEST_VALID_MOSAIC_SQL = "WITH" + HARMONIZED_CTE_SQL + """
SELECT fid, x, y, scene_id, green, nir, swir FROM (
    SELECT *, row_number() OVER (PARTITION BY fid, x, y ORDER BY time DESC, scene_id DESC) AS rn
    FROM h WHERE green IS NOT NULL AND nir IS NOT NULL AND swir IS NOT NULL
) WHERE rn = 1
"""

BAND_PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.98)


def scene_band_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles 1, 25, 50, 75 and 98 of green over each scene's valid pixels."""
    c = with_valid(spark, tables_dir)
    p = c.groupBy(*KEYS).agg(
        F.percentile(F.when(F.col("valid"), F.col("green")), list(BAND_PERCENTILES)).alias("_p"))
    names = ["p01", "p25", "p50", "p75", "p98"]
    return p.select(*KEYS, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


SCENE_BAND_PERCENTILES_SQL = "WITH" + VALID_CTE_SQL + """
SELECT fid, scene_id,
       quantile_cont(green, 0.01) FILTER (WHERE valid) AS p01,
       quantile_cont(green, 0.25) FILTER (WHERE valid) AS p25,
       quantile_cont(green, 0.5) FILTER (WHERE valid) AS p50,
       quantile_cont(green, 0.75) FILTER (WHERE valid) AS p75,
       quantile_cont(green, 0.98) FILTER (WHERE valid) AS p98
FROM v GROUP BY fid, scene_id
"""

QUALITY_PERCENTILE = 0.75


def scene_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brightness score per (fid, scene_id): 75th percentile of green over the
    buffer's pixels; lower is clearer."""
    c = with_valid(spark, tables_dir)
    return c.groupBy(*KEYS).agg(
        F.percentile(F.when(F.coalesce("in_buffer", F.lit(False)), F.col("green")),
                     QUALITY_PERCENTILE).alias("score"))


def scene_quality_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brightness score of each scene over each reservoir and its buffer."""
    return scene_scores(spark, tables_dir)


SCENE_QUALITY_SCORE_SQL = "WITH" + VALID_CTE_SQL + """
SELECT fid, scene_id, quantile_cont(green, 0.75) FILTER (WHERE in_buffer) AS score
FROM v GROUP BY fid, scene_id
"""


def clean_scenes(scores: DataFrame, reservoirs: DataFrame) -> DataFrame:
    """Scenes scoring under the reservoir's cloud-adaptive quantile of scores."""
    levels = (reservoirs.filter(F.col("cloud_frequency").isNotNull())
              .select("fid", cloud_quantile_level("cloud_frequency").alias("_q")))
    scored = join_per_key(scores.filter(F.col("score").isNotNull()), levels, ["fid"])
    cut = grouped_quantile(scored, ["fid"], "score", "_q", name="_cut")
    return (join_per_key(scored, cut.select("fid", "_cut"), ["fid"])
            .filter(F.col("score") < F.col("_cut")).select(*KEYS, "score"))


def clean_scene_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reservoir's mostly clear scenes by a cloud-adaptive score cutoff."""
    return clean_scenes(scene_scores(spark, tables_dir), read_table(spark, tables_dir, "reservoirs"))


CLEAN_SCENE_SELECTION_SQL = "WITH" + VALID_CTE_SQL + """,
sc AS (SELECT fid, scene_id, quantile_cont(green, 0.75) FILTER (WHERE in_buffer) AS score FROM v GROUP BY fid, scene_id),
lv AS (SELECT fid, least(1.0, 1 - (least(cloud_frequency, 0.9) - 0.05)) AS q FROM reservoirs WHERE cloud_frequency IS NOT NULL),
r AS (
    SELECT sc.fid, sc.scene_id, sc.score, lv.q,
           row_number() OVER (PARTITION BY sc.fid ORDER BY sc.score) - 1 AS k,
           count(*) OVER (PARTITION BY sc.fid) AS n
    FROM sc JOIN lv USING (fid) WHERE sc.score IS NOT NULL
),
t AS (
    SELECT fid,
        max(CASE WHEN k = floor(q * (n - 1)) THEN score END)
        + (max(q * (n - 1)) - max(floor(q * (n - 1))))
          * (max(CASE WHEN k = ceil(q * (n - 1)) THEN score END) - max(CASE WHEN k = floor(q * (n - 1)) THEN score END)) AS cut
    FROM r GROUP BY fid
)
SELECT r.fid, r.scene_id, r.score FROM r JOIN t USING (fid) WHERE r.score < t.cut
"""

STRETCH_LOW = 0.01
STRETCH_HIGH = 0.98


def percentile_stretch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each band of each scene rescaled between its 1st and 98th percentile."""
    h = harmonized(spark, tables_dir).repartition(*KEYS)
    bounds = h.groupBy(*KEYS).agg(
        *[F.percentile(b, [STRETCH_LOW, STRETCH_HIGH]).alias(f"_{b}") for b in raster.BANDS])
    j = h.join(bounds, on=KEYS)

    def stretched(b):
        lo, hi = F.col(f"_{b}")[0], F.col(f"_{b}")[1]
        return F.when(F.col(b).isNotNull() & (hi != lo),
                      F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col(b) - lo) / (hi - lo))))

    return j.select(*KEYS, "x", "y", *[stretched(b).alias(f"{b}_s") for b in raster.BANDS])


def _stretch_sql(b: str) -> str:
    return (f"CASE WHEN h.{b} IS NOT NULL AND q.{b}_hi <> q.{b}_lo THEN "
            f"least(1.0, greatest(0.0, (h.{b} - q.{b}_lo) / (q.{b}_hi - q.{b}_lo))) END AS {b}_s")


PERCENTILE_STRETCH_SQL = "WITH" + HARMONIZED_CTE_SQL + """,
q AS (
    SELECT fid, scene_id,
           quantile_cont(green, 0.01) AS green_lo, quantile_cont(green, 0.98) AS green_hi,
           quantile_cont(nir, 0.01) AS nir_lo, quantile_cont(nir, 0.98) AS nir_hi,
           quantile_cont(swir, 0.01) AS swir_lo, quantile_cont(swir, 0.98) AS swir_hi
    FROM h GROUP BY fid, scene_id
)
SELECT h.fid, h.scene_id, h.x, h.y, """ + ", ".join(_stretch_sql(b) for b in ("green", "nir", "swir")) + """
FROM h JOIN q USING (fid, scene_id)
"""

WATER_CLASS = 2
NO_DATA_CLASS = 0


def monthly_history_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Water area per reservoir and month from the monthly class maps."""
    classes = read_table(spark, tables_dir, "monthly_water_classes")
    layers = (read_table(spark, tables_dir, "grid_layers").filter(F.col("inside"))
              .select("fid", "x", "y", "pixel_area"))
    j = join_per_key(classes, layers, ["fid", "x", "y"])
    return j.groupBy("fid", "time").agg(
        F.coalesce(F.sum(F.when(F.col("water_class") == WATER_CLASS, F.col("pixel_area"))), F.lit(0.0)).alias("area"),
        F.count_if(F.coalesce(F.col("water_class") == NO_DATA_CLASS, F.lit(True))).alias("no_data_cells"))


MONTHLY_HISTORY_AREA_SQL = """
SELECT c.fid, c.time, coalesce(sum(g.pixel_area) FILTER (WHERE c.water_class = 2), 0.0) AS area,
       count(*) FILTER (WHERE c.water_class = 0 OR c.water_class IS NULL) AS no_data_cells
FROM monthly_water_classes c JOIN grid_layers g ON g.fid = c.fid AND g.x = c.x AND g.y = c.y AND g.inside
GROUP BY c.fid, c.time
"""

SCREEN_NDWI = 0.0
SCREEN_HAND = 50.0


def scene_wet_area_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening water area per scene with NDWI > 0 and HAND < 50."""
    c = with_valid(spark, tables_dir)
    water = F.coalesce(F.col("valid") & (raster.ndwi() > SCREEN_NDWI) & (F.col("hand") < SCREEN_HAND), F.lit(False))
    inside = F.coalesce(F.col("inside"), F.lit(False))
    agg = c.groupBy(*KEYS).agg(
        F.coalesce(F.sum(F.when(water & inside, F.col("pixel_area"))), F.lit(0.0)).alias("water_area"),
        F.count_if(inside).alias("inside_cells"),
        F.count_if(inside & F.col("valid")).alias("_valid_inside"))
    return agg.select(*KEYS, "water_area", "inside_cells",
                      F.when(F.col("inside_cells") > 0, F.col("_valid_inside") / F.col("inside_cells"))
                      .alias("valid_fraction"))


SCENE_WET_AREA_FIXED_SQL = "WITH" + VALID_CTE_SQL + """
SELECT fid, scene_id,
       coalesce(sum(pixel_area) FILTER (WHERE coalesce(valid AND (green - nir) / (green + nir) > 0 AND hand < 50, false)
                                         AND coalesce(inside, false)), 0.0) AS water_area,
       count(*) FILTER (WHERE coalesce(inside, false)) AS inside_cells,
       CASE WHEN count(*) FILTER (WHERE coalesce(inside, false)) > 0
            THEN (count(*) FILTER (WHERE coalesce(inside, false) AND valid)) / (count(*) FILTER (WHERE coalesce(inside, false))) END AS valid_fraction
FROM v GROUP BY fid, scene_id
"""


def regrid_source_layers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical occurrence and terrain height on the analysis grid of every reservoir that has no layers yet."""
    return regrid.regrid_layers(read_table(spark, tables_dir, "analysis_grids"), read_table(spark, tables_dir, "layer_tiles"))


# Occurrence of cells that nearly always hold water, and how far from their rim cells are told apart.
PERMANENT_OCCURRENCE = 0.8
ZONE_METRES = 60.0


def permanent_water_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each reservoir is surely water and where its permanent shore lies, to check water thresholds on.

    ``core`` cells lie over 60 m inside the permanent water, so no pixel there is mixed with land; ``reach`` cells are in it
    or within 60 m of it. ``metres_to_water`` is 0 in the permanent water and null where a reservoir has none.
    """
    layers = read_table(spark, tables_dir, "grid_layers").select("fid", "x", "y", "pixel_area", "occurrence")
    cells = layers.withColumn("permanent", F.col("occurrence") >= PERMANENT_OCCURRENCE)
    found = focal.focal_circle(cells, ["fid"], "permanent", ZONE_METRES / F.sqrt("pixel_area"))
    metres = F.when(F.col("to_true") < float("inf"), F.col("to_true") * F.sqrt("pixel_area"))
    return found.select("fid", "x", "y", metres.alias("metres_to_water"), F.col("eroded").alias("core"),
                        F.col("dilated").alias("reach"))


def water_occurrence_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each cell held water in the monthly class maps that saw it: the prior for filling gaps."""
    maps = read_table(spark, tables_dir, "monthly_water_classes").groupBy("fid", "x", "y").agg(
        F.count_if(F.col("water_class").isin(1, WATER_CLASS)).alias("valid_months"),
        F.count_if(F.col("water_class") == WATER_CLASS).alias("water_months"))
    cells = read_table(spark, tables_dir, "grid_layers").select("fid", "x", "y").join(maps.hint("merge"), on=["fid", "x", "y"], how="left")
    counts = cells.fillna(0, ["valid_months", "water_months"])
    return counts.withColumn("occurrence", F.try_divide("water_months", "valid_months"))


WATER_OCCURRENCE_MAP_SQL = """
SELECT g.fid, g.x, g.y, count(*) FILTER (WHERE water_class IN (1, 2)) AS valid_months,
       count(*) FILTER (WHERE water_class = 2) AS water_months,
       CASE WHEN count(*) FILTER (WHERE water_class IN (1, 2)) > 0
            THEN count(*) FILTER (WHERE water_class = 2) / count(*) FILTER (WHERE water_class IN (1, 2)) END AS occurrence
FROM grid_layers g LEFT JOIN monthly_water_classes c ON g.fid = c.fid AND g.x = c.x AND g.y = c.y
GROUP BY g.fid, g.x, g.y
"""
