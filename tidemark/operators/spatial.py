"""Spatial joins without Cartesian products.

Both sides are mapped to cells of a regular lon/lat grid: a box to every
cell it covers, a point to its cell. Candidates meet in an equi-join on the
cell, exact predicates run on those candidates only, and each pair is kept in
a single reference cell (the cell of the lower-left corner of the boxes'
intersection), so no de-duplicating shuffle is needed. ``cell_deg`` trades
join fan-out (large boxes cover many cells) against candidate count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import geometry as geo

DEFAULT_CELL_DEG = 0.25


def with_bounds(shapes: DataFrame, geom: str = "geometry") -> DataFrame:
    xmin, xmax, ymin, ymax = geo.bounds(geom)
    return shapes.select("*", xmin.alias("xmin"), xmax.alias("xmax"), ymin.alias("ymin"), ymax.alias("ymax"))


def boxes_overlapping(left: DataFrame, right: DataFrame, lkey: str, rkey: str,
                      cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Distinct (lkey, rkey) pairs whose closed boxes xmin..xmax, ymin..ymax meet.

    Both inputs carry their key and the four box columns.
    """
    def cells(df, key, p):
        return df.select(F.col(key), *[F.col(c).alias(p + c) for c in ("xmin", "xmax", "ymin", "ymax")],
                         F.inline(geo.grid_cells("xmin", "xmax", "ymin", "ymax", cell_deg)))

    lc = cells(left.filter(F.col("xmin").isNotNull()), lkey, "l_")
    rc = cells(right.filter(F.col("xmin").isNotNull()), rkey, "r_")
    pairs = lc.join(rc, on=["cx", "cy"])
    meet = ((F.col("l_xmin") <= F.col("r_xmax")) & (F.col("r_xmin") <= F.col("l_xmax"))
            & (F.col("l_ymin") <= F.col("r_ymax")) & (F.col("r_ymin") <= F.col("l_ymax")))
    ref = geo.point_cell(F.greatest("l_xmin", "r_xmin"), F.greatest("l_ymin", "r_ymin"), cell_deg)
    return (pairs.filter(meet)
            .filter((F.col("cx") == ref["cx"]) & (F.col("cy") == ref["cy"]))
            .select(lkey, rkey))


def points_in_shapes(points: DataFrame, shapes: DataFrame, x: str, y: str, key: str,
                     geom: str = "geometry", cell_deg: float = DEFAULT_CELL_DEG,
                     margin_m: float = 0.0) -> DataFrame:
    """Candidate (point row, shape) pairs: the point lies in the shape's box
    widened by ``margin_m`` metres. Returns the point columns plus ``key``,
    ``geom`` and the widened box. Exact tests are up to the caller."""
    b = with_bounds(shapes.select(key, geom), geom).filter(F.col("xmin").isNotNull())
    dlat = margin_m / geo.METRES_PER_DEGREE
    coslat = F.greatest(F.cos(F.radians(F.greatest(F.abs("ymin"), F.abs("ymax")))), F.lit(1e-6))
    dlon = F.lit(margin_m / geo.METRES_PER_DEGREE) / coslat
    b = b.select(key, geom, (F.col("xmin") - dlon).alias("_bx0"), (F.col("xmax") + dlon).alias("_bx1"),
                 (F.col("ymin") - dlat).alias("_by0"), (F.col("ymax") + dlat).alias("_by1"))
    bc = b.select("*", F.inline(geo.grid_cells("_bx0", "_bx1", "_by0", "_by1", cell_deg)))
    pc = points.select("*", F.inline(F.array(geo.point_cell(x, y, cell_deg))))
    return (pc.join(bc, on=["cx", "cy"])
            .filter((F.col(x) >= F.col("_bx0")) & (F.col(x) <= F.col("_bx1"))
                    & (F.col(y) >= F.col("_by0")) & (F.col(y) <= F.col("_by1")))
            .drop("cx", "cy"))


def lines_in_shapes(lines: DataFrame, shapes: DataFrame, path: str, key: str, geom: str = "geometry",
                    cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Distinct (line, shape) pairs of which any point of the line lies in the shape.

    ``path`` holds the line's vertices; a single one is a point, and vertices without a coordinate are skipped. Returns
    the other columns of ``lines`` plus ``key``. Candidates meet by the box of each straight segment, so a long line
    isn't compared with everything in its own box, and outlines join only the pairs that are left.
    """
    others = [name for name in lines.columns if name != path]
    vertices = F.filter(path, lambda v: v["lon"].isNotNull() & v["lat"].isNotNull())
    placed = lines.select(F.struct(*others).alias("line"), vertices.alias("path")).filter(F.size("path") > 0)
    ends = placed.select("line", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("path") - 2, F.lit(0))),
        lambda i: F.struct(F.get("path", i).alias("a"), F.coalesce(F.get("path", i + 1), F.get("path", i)).alias("b")))).alias("s"))
    a, b = F.col("s.a"), F.col("s.b")
    segments = ends.select(
        F.struct("line", a.lon.alias("ax"), a.lat.alias("ay"), b.lon.alias("bx"), b.lat.alias("by")).alias("segment"),
        F.least(a.lon, b.lon).alias("xmin"), F.greatest(a.lon, b.lon).alias("xmax"),
        F.least(a.lat, b.lat).alias("ymin"), F.greatest(a.lat, b.lat).alias("ymax"))
    outlines = shapes.select(key, geom)
    pairs = boxes_overlapping(segments, with_bounds(outlines, geom).drop(geom), "segment", key, cell_deg)
    end_points = [F.col(f"segment.{name}") for name in ("ax", "ay", "bx", "by")]
    is_point = (F.col("segment.ax") == F.col("segment.bx")) & (F.col("segment.ay") == F.col("segment.by"))
    met = F.when(is_point, geo.contains(geom, *end_points[:2])).otherwise(geo.segment_meets(geom, *end_points))
    return pairs.join(outlines, on=key).filter(met).select("segment.line.*", key).distinct()
