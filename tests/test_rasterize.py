"""Outline rasterization against a cell-by-cell brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import rasterize

GEOMETRY = "array<array<array<struct<lon:double,lat:double>>>>"


def _ring(points):
    pts = [{"lon": x, "lat": y} for x, y in points]
    return pts + [pts[0]]


def _brute_force(frame, rings, buffer_m):
    """Every cell of the grid: even-odd ray test and distance to every edge."""
    edges = []
    for ring in rings:
        pts = [((p["lon"] - frame.lon0) * frame.kx / frame.scale,
                (p["lat"] - frame.lat0) * frame.ky / frame.scale) for p in ring]
        edges += [(pts[i], pts[(i + 1) % len(pts)]) for i in range(len(pts))]
    d = buffer_m / frame.scale
    out = {}
    for x in range(frame.nx):
        for y in range(frame.ny):
            cx, cy = x + 0.5, y + 0.5
            crossings = 0
            best = math.inf
            for (ax, ay), (bx, by) in edges:
                if (ay > cy) != (by > cy) and cx < (bx - ax) * (cy - ay) / (by - ay) + ax:
                    crossings += 1
                dx, dy = bx - ax, by - ay
                len2 = dx * dx + dy * dy
                t = 0.0 if len2 == 0 else min(1.0, max(0.0, ((cx - ax) * dx + (cy - ay) * dy) / len2))
                best = min(best, math.hypot(cx - ax - t * dx, cy - ay - t * dy))
            inside = crossings % 2 == 1
            if inside or best <= d:
                out[(x, y)] = inside
    return out


def test_rasterize_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    # Outlines made up for the test: a concave shape, a square with a hole,
    # and two separate parts, all near 30 degrees latitude.
    concave = [(10.0, 30.0), (10.02, 30.001), (10.013, 30.008), (10.021, 30.019), (10.002, 30.015)]
    square = [(20.0, -30.0), (20.015, -30.0), (20.015, -29.987), (20.0, -29.987)]
    hole = [(20.005, -29.995), (20.009, -29.995), (20.009, -29.991), (20.005, -29.991)]
    part_a = [(5.0, 45.0), (5.006, 45.0), (5.006, 45.004)]
    part_b = [(5.01, 45.006), (5.016, 45.006), (5.013, 45.011)]

    def jitter(points):
        return [(x + rng.uniform(-1e-5, 1e-5), y + rng.uniform(-1e-5, 1e-5)) for x, y in points]

    shapes = {1: [[_ring(jitter(concave))]],
              2: [[_ring(jitter(square)), _ring(jitter(hole))]],
              3: [[_ring(jitter(part_a))], [_ring(jitter(part_b))]]}
    df = spark.createDataFrame([(fid, g) for fid, g in shapes.items()], f"fid long, geometry {GEOMETRY}")
    cells = rasterize.rasterize(df).collect()
    frames = {r.fid: r for r in rasterize.grid_frames(df).drop("geometry").collect()}
    assert len(cells) > 0
    for fid, parts in shapes.items():
        want = _brute_force(frames[fid], [ring for part in parts for ring in part], rasterize.BUFFER_M)
        got = {(r.x, r.y): r.inside for r in cells if r.fid == fid}
        assert got == want, fid
        assert any(want.values()) and not all(want.values())
    hole_cells = [r for r in cells if r.fid == 2 and not r.inside]
    assert hole_cells
    areas = {r.fid: r.pixel_area for r in cells}
    assert all(math.isclose(areas[f], frames[f].scale ** 2) for f in shapes)


def test_area_and_scale(spark):
    df = spark.createDataFrame([(1, [[_ring([(0.0, 0.0), (0.1, 0.0), (0.1, 0.1), (0.0, 0.1)])]])],
                               f"fid long, geometry {GEOMETRY}")
    frame = rasterize.grid_frames(df).collect()[0]
    side = 0.1 * 6371008.8 * math.pi / 180
    assert math.isclose(frame.area, side * side * math.cos(math.radians(0.05)), rel_tol=1e-9)
    assert math.isclose(frame.scale, max(math.sqrt(frame.area) / 200, 10.0))
    inside = rasterize.rasterize(df).filter(F.col("inside")).count()
    assert abs(inside * frame.scale ** 2 - frame.area) / frame.area < 0.02


def test_spans_are_shuffled_instead_of_cells(spark, capsys):
    outline = [[_ring([(0.0, 0.0), (0.1, 0.0), (0.1, 0.1), (0.0, 0.1)])]]
    rasterize.rasterize(spark.createDataFrame([(1, outline)], f"fid long, geometry {GEOMETRY}")).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(" in line]
    assert shuffles and not any(" x#" in line for line in shuffles)
