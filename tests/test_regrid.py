"""Regridding against a cell-by-cell version written from the definitions of the interpolations."""

import math

import numpy as np
import pytest

from tidemark.operators import regrid

GRIDS = "fid long, x0 double, y0 double, cell_size double, nx int, ny int"
TILES = "fid long, tile_x int, tile_y int, occurrence array<int>, hand array<double>"


def by_definition(grid, source, x, y):
    """Occurrence and height of one cell; ``source`` maps (column, row) to the two source values."""
    _, x0, y0, size, _, _ = grid
    u, v = (x0 + x * size) / 30 - 0.5, (y0 + y * size) / 30 - 0.5

    def weight(d):
        d = abs(d)
        return 1.5 * d ** 3 - 2.5 * d ** 2 + 1 if d <= 1 else -0.5 * d ** 3 + 2.5 * d ** 2 - 4 * d + 2 if d < 2 else 0

    occurrence = hand = 0
    for c in range(math.floor(u) - 1, math.floor(u) + 3):
        for r in range(math.floor(v) - 1, math.floor(v) + 3):
            percent, height = source.get((c, r), (None, None))
            occurrence += (percent or 0) * weight(u - c) * weight(v - r) / 100
            near = max(0, 1 - abs(u - c)) * max(0, 1 - abs(v - r))
            if near > 1e-9:
                hand = None if hand is None or height is None else hand + near * height
    return (None if occurrence < 1e-9 else occurrence), hand


@pytest.mark.parametrize("block", [7, 128])
def test_cells_equal_the_definition(spark, block):
    draw = np.random.default_rng(4)
    grids = [(1, 15.0, 47.3, 10.0, 140, 90), (2, -40.0, 900.0, 44.5, 30, 25), (3, 0.0, 0.0, 30.0, 4, 3), (4, 1000.0, 960.0, 3.7, 20, 9)]
    tiles, sources = [], {}
    for fid in (1, 2, 4):
        for tile_x in range(3):
            for tile_y in range(3):
                if (tile_x, tile_y) == (1, 1) and fid == 1:
                    continue  # an absent tile
                occurrence = [int(value) if value >= 0 else None for value in draw.integers(-5, 101, 1024)]
                hand = [None if draw.random() < 0.02 else float(value) for value in draw.random(1024) * 50]
                tiles.append((fid, tile_x, tile_y, occurrence, hand))
                for at, values in enumerate(zip(occurrence, hand)):
                    sources.setdefault(fid, {})[32 * tile_x + at % 32, 32 * tile_y + at // 32] = values
    found = regrid.regrid_layers(spark.createDataFrame(grids, GRIDS), spark.createDataFrame(tiles, TILES), block).collect()
    by_cell = {(row.fid, row.x, row.y): row for row in found}
    assert len(by_cell) == len(found) == sum(grid[4] * grid[5] for grid in grids)
    for grid in grids:
        for x in range(grid[4]):
            for y in range(grid[5]):
                row = by_cell[grid[0], x, y]
                occurrence, hand = by_definition(grid, sources.get(grid[0], {}), x, y)
                assert row.pixel_area == grid[3] ** 2
                assert row.occurrence == (occurrence and pytest.approx(occurrence, abs=1e-9)), (grid, x, y)
                assert row.hand == (None if hand is None else pytest.approx(hand, abs=1e-9)), (grid, x, y)


def test_constant_source_stays_constant(spark):
    tiles = [(1, tile_x, 0, [40] * 1024, [7.0] * 1024) for tile_x in range(2)]
    grid = spark.createDataFrame([(1, 100.0, 100.0, 11.3, 120, 60)], GRIDS)
    found = regrid.regrid_layers(grid, spark.createDataFrame(tiles, TILES)).toPandas()
    assert len(found) == 7200
    assert np.allclose(found["occurrence"], 0.4) and np.allclose(found["hand"], 7)
