"""Geometry on nested arrays of lon/lat points, as column expressions.

Shapes are ``array<array<array<struct<lon,lat>>>>``: parts, rings (first
outer, others holes), vertices. Everything is computed with Spark's
higher-order functions, so it runs inside the JVM with no Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def all_points(geom) -> Column:
    return F.flatten(F.flatten(_c(geom)))


def all_rings(geom) -> Column:
    return F.flatten(_c(geom))


def bounds(geom) -> list[Column]:
    """xmin, xmax, ymin, ymax over every vertex (null if none)."""
    pts = all_points(geom)
    lons = F.transform(pts, lambda p: p["lon"])
    lats = F.transform(pts, lambda p: p["lat"])
    return [F.array_min(lons), F.array_max(lons), F.array_min(lats), F.array_max(lats)]


def counts(geom) -> list[Column]:
    """Parts, rings and vertices (closing vertex included)."""
    g = _c(geom)
    rings = all_rings(g)
    return [F.size(g), F.size(rings),
            F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r))]


def _ring_twice_area(ring) -> Column:
    """Twice the signed shoelace sum of a ring in degrees (closed or not)."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)
    return F.when(n >= 3, F.aggregate(
        idx, F.lit(0.0),
        lambda acc, i: acc + (ring[i]["lon"] * ring[F.pmod(i + 1, n)]["lat"]
                              - ring[F.pmod(i + 1, n)]["lon"] * ring[i]["lat"]))).otherwise(F.lit(0.0))


def area_m2(geom, phi0_deg) -> Column:
    """Area in m2 in a local equirectangular projection about latitude
    ``phi0_deg``: per part the outer ring minus its holes, summed over parts."""
    g = _c(geom)
    scale = METRES_PER_DEGREE * METRES_PER_DEGREE * F.cos(F.radians(_c(phi0_deg))) / 2

    def part_area(part):
        outer = F.abs(_ring_twice_area(part[0]))
        holes = F.aggregate(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, r: acc + F.abs(_ring_twice_area(r)))
        return F.when(F.size(part) >= 1, outer - holes).otherwise(F.lit(0.0))

    return F.aggregate(g, F.lit(0.0), lambda acc, p: acc + part_area(p)) * scale


def analysis_scale(area) -> Column:
    """Pixel size in metres for a reservoir of ``area`` m2: max(sqrt(area)/200, 10)."""
    return F.greatest(F.sqrt(_c(area)) / 200, F.lit(10.0))


def contains(geom, x, y) -> Column:
    """Even-odd rule over every edge of every ring of every part."""
    px, py = _c(x), _c(y)

    def ring_crossings(ring):
        n = F.size(ring)

        def edge(acc, i):
            a, b = ring[i], ring[F.pmod(i + 1, n)]
            straddles = (a["lat"] > py) != (b["lat"] > py)
            x_cross = (b["lon"] - a["lon"]) * (py - a["lat"]) / (b["lat"] - a["lat"]) + a["lon"]
            return acc + F.when(straddles & (px < x_cross), 1).otherwise(0)

        return F.when(n >= 2, F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), edge)).otherwise(0)

    total = F.aggregate(all_rings(geom), F.lit(0), lambda acc, r: acc + ring_crossings(r))
    return F.pmod(total, F.lit(2)) == 1


def segment_meets(geom, ax, ay, bx, by, contact: float = 1e-9) -> Column:
    """Whether any stretch of the segment a-b lies in the shape, even if both ends are outside.

    The segment's line is cut at every edge it crosses. Between two cuts all points are inside or all are outside, by
    the even-odd rule with the line itself as the ray. Stretches under ``contact`` of the segment's length are
    rounding, or mere contact with an edge. For a segment of no length use ``contains``.
    """
    ax, ay, bx, by = map(_c, (ax, ay, bx, by))
    dx, dy = bx - ax, by - ay

    def ring_cuts(ring):
        n = F.size(ring)

        def cut(i):
            p, q = ring[i], ring[F.pmod(i + 1, n)]
            p_side = dx * (p["lat"] - ay) - dy * (p["lon"] - ax)
            q_side = dx * (q["lat"] - ay) - dy * (q["lon"] - ax)
            part = p_side / (p_side - q_side)
            x, y = p["lon"] + part * (q["lon"] - p["lon"]), p["lat"] + part * (q["lat"] - p["lat"])
            return F.when((p_side > 0) != (q_side > 0), ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy))

        return F.when(n >= 2, F.transform(F.sequence(F.lit(0), n - 1), cut)).otherwise(F.array().cast("array<double>"))

    cuts = F.sort_array(F.array_compact(F.flatten(F.transform(all_rings(geom), ring_cuts))), asc=False)
    start = F.struct(F.lit(float("inf")).alias("above"), F.lit(False).alias("inside"), F.lit(False).alias("met"))
    return F.aggregate(
        cuts, start,
        lambda acc, at: F.struct(
            at.alias("above"), (~acc["inside"]).alias("inside"),
            (acc["met"] | (acc["inside"] & (F.least(acc["above"], F.lit(1.0)) - F.greatest(at, F.lit(0.0)) > contact)))
            .alias("met")),
        lambda acc: acc["met"])


def boundary_distance_m(geom, x, y) -> Column:
    """Shortest distance in metres from a point to any edge, in a local
    equirectangular projection about the point's latitude."""
    px, py = _c(x), _c(y)
    kx = METRES_PER_DEGREE * F.cos(F.radians(py))
    ky = F.lit(METRES_PER_DEGREE)

    def ring_min(ring):
        n = F.size(ring)

        def edge(acc, i):
            a, b = ring[i], ring[F.pmod(i + 1, n)]
            ax, ay = (a["lon"] - px) * kx, (a["lat"] - py) * ky
            bx, by = (b["lon"] - px) * kx, (b["lat"] - py) * ky
            dx, dy = bx - ax, by - ay
            len2 = dx * dx + dy * dy
            t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(ax * dx + ay * dy) / len2))).otherwise(0.0)
            cx, cy = ax + t * dx, ay + t * dy
            return F.least(acc, F.sqrt(cx * cx + cy * cy))

        return F.when(n >= 1, F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(float("inf")), edge)) \
            .otherwise(F.lit(float("inf")))

    return F.aggregate(all_rings(geom), F.lit(float("inf")), lambda acc, r: F.least(acc, ring_min(r)))


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dl = F.radians(_c(lon2) - _c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def grid_cells(xmin, xmax, ymin, ymax, cell_deg: float) -> Column:
    """Array of (cx, cy) cell indices a box covers on a ``cell_deg`` grid."""
    x0, x1 = F.floor(_c(xmin) / cell_deg), F.floor(_c(xmax) / cell_deg)
    y0, y1 = F.floor(_c(ymin) / cell_deg), F.floor(_c(ymax) / cell_deg)
    return F.flatten(F.transform(
        F.sequence(x0, x1),
        lambda cx: F.transform(F.sequence(y0, y1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def point_cell(x, y, cell_deg: float) -> Column:
    return F.struct(F.floor(_c(x) / cell_deg).alias("cx"), F.floor(_c(y) / cell_deg).alias("cy"))
