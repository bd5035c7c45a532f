"""Dams and the reservoirs they touch, against hand-made cases and points sampled along each line."""

import random

from tidemark.operators import spatial
from tidemark.plans import dams

GEOMETRY = "fid long, geometry array<array<array<struct<lon: double, lat: double>>>>"
PATH = "id long, path array<struct<lon: double, lat: double>>"


def box(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]


def touched(spark, shapes, paths):
    lines = spark.createDataFrame(list(enumerate(paths)), PATH)
    found = spatial.lines_in_shapes(lines, spark.createDataFrame(shapes, GEOMETRY), "path", "fid", cell_deg=0.5)
    return sorted(map(tuple, found.collect()))


def test_lines_that_cross_without_a_vertex_inside(spark):
    ring = [[box(0, 0, 3, 3), box(1, 1, 2, 2)]]  # with an island
    shapes = [(1, ring), (2, [[box(5, 0, 6, 1)], [box(5, 2, 6, 3)]]), (3, [[]]), (4, [[box(5, 0, 6, 1)]] * 2)]
    paths = [
        [(-1.0, 0.5), (4.0, 0.5)],               # through the outline, both ends outside
        [(1.2, 1.2), (1.8, 1.8)],                # on the island
        [(1.5, 1.5), (1.5, 2.5)],                # from the island into the water
        [(5.5, 0.5)], [(1.5, 1.5)],              # points: in a part, on the island
        [(5.5, 1.2), (5.5, 1.8)],                # between two parts
        [(-1.0, 3.5), (None, 9.0), (-1.0, 4.0)],  # a vertex without coordinate
        [], [(None, None)],
        [(-1.0, -0.2), (4.0, -0.2), (4.0, 0.2), (2.9, 0.2)],
    ]
    assert touched(spark, shapes, paths) == [(0, 1), (2, 1), (3, 2), (9, 1)]


def test_lines_against_sampled_points(spark):
    draw = random.Random(3)
    shapes, paths = [], []
    for fid in range(12):
        x, y = draw.uniform(0, 4), draw.uniform(0, 4)
        spikes = [(x + draw.uniform(-1, 1), y + draw.uniform(-1, 1)) for _ in range(9)]
        shapes.append((fid, [[[*spikes, spikes[0]]]]))
    for _ in range(40):
        paths.append([(draw.uniform(-1, 5), draw.uniform(-1, 5)) for _ in range(draw.randint(1, 3))])

    def inside(ring, x, y):
        return sum((ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax
                   for (ax, ay), (bx, by) in zip(ring, ring[1:])) % 2 == 1

    found = set(touched(spark, shapes, paths))
    missed = clear = 0
    for at, path in enumerate(paths):
        points = [(ax + (bx - ax) * k / 2000, ay + (by - ay) * k / 2000)
                  for (ax, ay), (bx, by) in zip(path, path[1:] or path) for k in range(2001)]
        for fid, [[ring]] in shapes:
            hits = sum(inside(ring, *point) for point in points)
            missed += hits > 0 and (at, fid) not in found
            clear += hits == 0 and (at, fid) in found
    assert missed == 0
    assert clear <= 2  # stretches shorter than the distance between samples
    assert len(found) > 30


def test_catalogues_are_merged_and_written(spark, sf001, tmp_path):
    path = str(tmp_path / "dams")
    merged = dams.merge_dam_catalogues_job(spark, sf001, path)
    rows = spark.read.parquet(path).collect()
    assert merged.columns == ["source", "dam_id", "name", "alt_name", "fid"]
    for source, key in (("dam_register", "register_id"), ("dam_map", "feature_id")):
        ids = {row[key] for row in spark.read.parquet(f"{sf001}/{source}.parquet").collect()}
        assert {row.dam_id for row in rows if row.source == source} == ids
    assert len({(row.source, row.dam_id, row.fid) for row in rows}) == len(rows)
    assert any(row.fid is None for row in rows) and any(row.fid is not None for row in rows)
