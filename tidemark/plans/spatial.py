"""Spatial jobs: outline measures, point lookups, footprints, basin codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import geometry as geo
from tidemark.functions import timefn
from tidemark.operators import rasterize, spatial
from tidemark.sources.tables import read_table


def geometry_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds, part/ring/vertex counts, area and analysis pixel size per outline."""
    res = read_table(spark, tables_dir, "reservoirs").select("fid", "geometry")
    n_parts, n_rings, n_vertices = geo.counts("geometry")
    b = spatial.with_bounds(res).filter(F.col("xmin").isNotNull())
    area = geo.area_m2("geometry", (F.col("ymin") + F.col("ymax")) / 2)
    return (b.select("fid", n_parts.alias("n_parts"), n_rings.alias("n_rings"),
                     n_vertices.alias("n_vertices"), "xmin", "xmax", "ymin", "ymax", area.alias("area_m2"))
            .withColumn("analysis_scale", geo.analysis_scale("area_m2")))


GEOMETRY_MEASURES_SQL = """
WITH parts AS (SELECT fid, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pi FROM reservoirs),
rings AS (SELECT fid, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
verts AS (SELECT fid, pi, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM rings),
b AS (
    SELECT fid, min(v.lon) AS xmin, max(v.lon) AS xmax, min(v.lat) AS ymin, max(v.lat) AS ymax,
           count(*) AS n_vertices
    FROM verts GROUP BY fid
),
e AS (
    SELECT fid, pi, ri, v.lon * lead(v.lat) OVER w - lead(v.lon) OVER w * v.lat AS cross_term
    FROM verts WINDOW w AS (PARTITION BY fid, pi, ri ORDER BY vi)
),
ra AS (SELECT fid, pi, ri, abs(coalesce(sum(cross_term), 0)) AS twice FROM e GROUP BY fid, pi, ri),
pa AS (SELECT fid, pi, sum(CASE WHEN ri = 1 THEN twice ELSE -twice END) AS twice FROM ra GROUP BY fid, pi),
ga AS (SELECT fid, sum(twice) AS twice FROM pa GROUP BY fid),
c AS (SELECT fid, CAST(len(geometry) AS INTEGER) AS n_parts,
             CAST(len(flatten(geometry)) AS INTEGER) AS n_rings FROM reservoirs)
SELECT b.fid, c.n_parts, c.n_rings, CAST(b.n_vertices AS INTEGER) AS n_vertices, b.xmin, b.xmax, b.ymin, b.ymax,
       ga.twice / 2 * pow(6371008.8 * pi() / 180, 2) * cos(radians((b.ymin + b.ymax) / 2)) AS area_m2,
       greatest(sqrt(ga.twice / 2 * pow(6371008.8 * pi() / 180, 2) * cos(radians((b.ymin + b.ymax) / 2))) / 200, 10) AS analysis_scale
FROM b JOIN c USING (fid) JOIN ga USING (fid)
"""


def point_in_reservoir_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (gauge, reservoir outline holding the gauge point) pair."""
    gauges = read_table(spark, tables_dir, "gauge_validation").select("filename", "lon", "lat")
    res = read_table(spark, tables_dir, "reservoirs").select("fid", "geometry")
    cand = spatial.points_in_shapes(gauges, res, "lon", "lat", "fid")
    return cand.filter(geo.contains("geometry", "lon", "lat")).select("filename", "lon", "lat", "fid")


POINT_IN_RESERVOIR_SQL = """
WITH parts AS (SELECT fid, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pi FROM reservoirs),
rings AS (SELECT fid, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
verts AS (SELECT fid, pi, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi, len(ring) AS n FROM rings),
edges AS (
    SELECT a.fid, a.v.lon AS ax, a.v.lat AS ay, b.v.lon AS bx, b.v.lat AS by
    FROM verts a JOIN verts b ON a.fid = b.fid AND a.pi = b.pi AND a.ri = b.ri
                             AND b.vi = CASE WHEN a.vi = a.n THEN 1 ELSE a.vi + 1 END
),
g AS (SELECT row_number() OVER () AS gid, filename, lon, lat FROM gauge_validation),
hits AS (
    SELECT g.gid, e.fid, count(*) AS crossings
    FROM g JOIN edges e ON (e.ay > g.lat) <> (e.by > g.lat)
        AND g.lon < (e.bx - e.ax) * (g.lat - e.ay) / (e.by - e.ay) + e.ax
    GROUP BY g.gid, e.fid
)
SELECT g.filename, g.lon, g.lat, hits.fid FROM hits JOIN g USING (gid) WHERE crossings % 2 = 1
"""

# Query points farther than this from every outline stay unresolved.
NEAREST_MAX_M = 300.0


def nearest_reservoir(points: DataFrame, reservoirs: DataFrame, locations: DataFrame,
                      x: str = "lon", y: str = "lat", max_m: float = NEAREST_MAX_M) -> DataFrame:
    """Resolve each point to the reservoir holding it, else the nearest outline
    within ``max_m`` metres, then to that reservoir's nearest location point.

    Adds fid, match ('inside' or 'near'), distance_m (0 inside), loc_lon,
    loc_lat and loc_distance_m. Points resolved to nothing get null fid.
    """
    pts = points.withColumn("_pid", F.monotonically_increasing_id())
    cand = spatial.points_in_shapes(pts.select("_pid", x, y), reservoirs.select("fid", "geometry"),
                                    x, y, "fid", margin_m=max_m)
    inside = geo.contains("geometry", x, y)
    dist = F.when(inside, F.lit(0.0)).otherwise(geo.boundary_distance_m("geometry", x, y))
    scored = cand.select("_pid", "fid", inside.alias("_inside"), dist.alias("distance_m"))
    scored = scored.filter(F.col("distance_m") <= max_m)
    best = (scored.groupBy("_pid")
            .agg(F.min_by(F.struct("fid", "_inside", "distance_m"),
                          F.struct(F.col("distance_m"), F.col("fid"))).alias("_b"))
            .select("_pid", F.col("_b.fid").alias("fid"),
                    F.when(F.col("_b._inside"), "inside").otherwise("near").alias("match"),
                    F.col("_b.distance_m").alias("distance_m")))
    resolved = pts.join(best, on="_pid", how="left")
    locs = locations.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "fid", F.col("lon").alias("loc_lon"), F.col("lat").alias("loc_lat")).distinct()
    with_loc = resolved.join(locs, on="fid", how="left").withColumn(
        "loc_distance_m", geo.haversine_m(x, y, "loc_lon", "loc_lat"))
    nearest_loc = (with_loc.groupBy("_pid")
                   .agg(F.min_by(F.struct("loc_lon", "loc_lat", "loc_distance_m"),
                                 F.struct("loc_distance_m", "loc_lon", "loc_lat")).alias("_l")))
    out = resolved.join(nearest_loc, on="_pid", how="left")
    return out.select(*[c for c in points.columns], "fid", "match", "distance_m",
                      F.col("_l.loc_lon").alias("loc_lon"), F.col("_l.loc_lat").alias("loc_lat"),
                      F.col("_l.loc_distance_m").alias("loc_distance_m"))


def nearest_reservoir_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gauge point resolved to a reservoir (inside, else within 300 m)
    and to that reservoir's nearest location point."""
    gauges = read_table(spark, tables_dir, "gauge_validation").select("filename", "lon", "lat")
    return nearest_reservoir(gauges, read_table(spark, tables_dir, "reservoirs"),
                             read_table(spark, tables_dir, "reservoir_regions"))


# Date range of the scene catalogue searched for footprints (end excluded).
FOOTPRINT_START = "2019-01-01"
FOOTPRINT_STOP = "2023-01-01"


def scene_footprint_pairs_job(spark: SparkSession, tables_dir: str,
                              start: str = FOOTPRINT_START, stop: str = FOOTPRINT_STOP) -> DataFrame:
    """Reservoir and scene pairs whose boxes meet, for scenes in [start, stop)."""
    res = spatial.with_bounds(read_table(spark, tables_dir, "reservoirs").select("fid", "geometry")).drop("geometry")
    t0 = timefn.date_to_ts(F.lit(start).cast("date"))
    t1 = timefn.date_to_ts(F.lit(stop).cast("date"))
    scenes = (read_table(spark, tables_dir, "scenes")
              .filter((F.col("time") >= t0) & (F.col("time") < t1))
              .select("scene_id", "xmin", "xmax", "ymin", "ymax"))
    return spatial.boxes_overlapping(res, scenes, "fid", "scene_id", cell_deg=1.0)


SCENE_FOOTPRINT_PAIRS_SQL = """
WITH v AS (SELECT fid, unnest(flatten(flatten(geometry))) AS p FROM reservoirs),
b AS (SELECT fid, min(p.lon) AS xmin, max(p.lon) AS xmax, min(p.lat) AS ymin, max(p.lat) AS ymax FROM v GROUP BY fid)
SELECT DISTINCT b.fid, s.scene_id FROM b JOIN scenes s
  ON s.xmin <= b.xmax AND b.xmin <= s.xmax AND s.ymin <= b.ymax AND b.ymin <= s.ymax
WHERE s.time >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND s.time < TIMESTAMPTZ '2023-01-01 00:00:00+00'
"""


def basin_at_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ancestor basin code of every 12-digit basin code at levels 1 to 12."""
    codes = read_table(spark, tables_dir, "grid_layers").select("pfaf12").filter(
        F.col("pfaf12").isNotNull()).distinct()
    powers = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(10 ** (12 - level)).cast("long").alias("p"))
                       for level in range(1, 13)])
    lv = codes.select("pfaf12", F.inline(powers))
    ancestor = ((F.col("pfaf12") - F.pmod("pfaf12", "p")) / F.col("p")).cast("long")
    return lv.select("pfaf12", F.col("level").cast("int").alias("level"), ancestor.alias("ancestor"))


BASIN_AT_LEVEL_SQL = """
SELECT pfaf12, CAST(level AS INTEGER) AS level, CAST(floor(pfaf12 / pow(10, 12 - level)) AS BIGINT) AS ancestor
FROM (SELECT DISTINCT pfaf12 FROM grid_layers WHERE pfaf12 IS NOT NULL), range(1, 13) t(level)
"""

# Cell whose basin code selects a reservoir's catchment (the grid's centre).
CATCHMENT_CELL = (15, 15)


def select_catchment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of each reservoir sharing the basin code of its centre cell."""
    layers = read_table(spark, tables_dir, "grid_layers").select("fid", "x", "y", "pfaf12")
    cx, cy = CATCHMENT_CELL
    code = (layers.filter((F.col("x") == cx) & (F.col("y") == cy) & F.col("pfaf12").isNotNull())
            .select("fid", F.col("pfaf12").alias("_code")).distinct())
    return (layers.join(code, on="fid")
            .filter(F.col("pfaf12") == F.col("_code")).select("fid", "x", "y", "pfaf12"))


SELECT_CATCHMENT_SQL = """
WITH code AS (SELECT DISTINCT fid, pfaf12 AS code FROM grid_layers WHERE x = 15 AND y = 15 AND pfaf12 IS NOT NULL)
SELECT g.fid, g.x, g.y, g.pfaf12 FROM grid_layers g JOIN code c ON g.fid = c.fid AND g.pfaf12 = c.code
"""

# Query months and window of the scene lookup.
TOP_SCENES_FIRST_MONTH = "2019-01-01"
TOP_SCENES_LAST_MONTH = "2022-12-01"
TOP_SCENES_DAYS = 10
TOP_SCENES_K = 3


def top_scenes_after_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each gridded reservoir and month start t, the first three scenes
    with t <= time < t + 10 days.

    Month starts are at least 28 days apart, so a scene can only follow the
    start of its own month: the interval join becomes an equi-key (fid, month)
    and a top-3 window per key.
    """
    pairs = read_table(spark, tables_dir, "scene_pixels").select("fid", "scene_id").distinct()
    scenes = read_table(spark, tables_dir, "scenes").select("scene_id", "time")
    s = pairs.join(scenes, on="scene_id")
    t = timefn.month_start_of_ts(F.col("time"))
    first = timefn.date_to_ts(F.lit(TOP_SCENES_FIRST_MONTH).cast("date"))
    last = timefn.date_to_ts(F.lit(TOP_SCENES_LAST_MONTH).cast("date"))
    s = s.withColumn("t", t).filter(
        (F.unix_micros("time") < F.unix_micros("t") + TOP_SCENES_DAYS * 86_400_000_000)
        & (F.col("t") >= first) & (F.col("t") <= last))
    w = Window.partitionBy("fid", "t").orderBy("time", "scene_id")
    return (s.withColumn("scene_rank", F.row_number().over(w))
            .filter(F.col("scene_rank") <= TOP_SCENES_K)
            .select("fid", "t", F.col("scene_rank").cast("int").alias("scene_rank"), "scene_id", "time"))


TOP_SCENES_AFTER_SQL = """
WITH pairs AS (SELECT DISTINCT p.fid, p.scene_id, s.time FROM scene_pixels p JOIN scenes s USING (scene_id)),
months AS (SELECT unnest(generate_series(TIMESTAMPTZ '2019-01-01 00:00:00+00', TIMESTAMPTZ '2022-12-01 00:00:00+00', INTERVAL 1 MONTH)) AS t),
q AS (SELECT DISTINCT fid FROM pairs),
r AS (
    SELECT q.fid, m.t, p.scene_id, p.time,
           row_number() OVER (PARTITION BY q.fid, m.t ORDER BY p.time, p.scene_id) AS scene_rank
    FROM q CROSS JOIN months m JOIN pairs p ON p.fid = q.fid AND p.time >= m.t AND p.time < m.t + INTERVAL 10 DAYS
)
SELECT fid, t, CAST(scene_rank AS INTEGER) AS scene_rank, scene_id, time FROM r WHERE scene_rank <= 3
"""


def rasterize_reservoirs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis cell grid of every reservoir outline: the cells inside the
    outline or within 150 m of it, with cell area and centre."""
    return rasterize.rasterize(read_table(spark, tables_dir, "reservoirs"))
