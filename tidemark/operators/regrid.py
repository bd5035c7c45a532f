"""Source layers from array tiles onto other cell grids.

The cells of a target grid are dealt into blocks, and every source tile goes to
the few blocks that its cells can influence. A block then has all it needs,
across tile borders, and is interpolated at once: both interpolations are
separable, so they are a product of a weight matrix per axis with the source
cells between. Only tiles are shuffled, never cells, and no task holds more than
one block, whatever the size of the grid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_functions

#: Source cells along a tile's side, and their size in metres.
TILE, SOURCE_CELL = 32, 30.0
#: Most target cells along a block's side, and most tiles that a block spans.
BLOCK, SPAN = 128, 16
#: Parameter of the cubic convolution.
CUBIC_A = -0.5
#: Interpolated occurrence under this share is none.
LEAST_OCCURRENCE = 1e-9
#: Target cells this near to a source cell's centre, in source cells, lie on it; the rest is rounding.
ON_CENTRE = 1e-9

CELLS = "fid long, x int, y int, pixel_area double, occurrence double, hand double"


def cubic(distance: np.ndarray) -> np.ndarray:
    """Weights of the cubic convolution by distance in cells, 0 from two cells on."""
    d, a = np.abs(distance), CUBIC_A
    near = ((a + 2) * d - (a + 3)) * d * d + 1
    far = ((a * d - 5 * a) * d + 8 * a) * d - 4 * a
    return np.where(d < 1, near, np.where(d < 2, far, 0.0))


def linear(distance: np.ndarray) -> np.ndarray:
    return np.maximum(1 - np.abs(distance), 0.0)


def _positions(origin: float, cell_size: float, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Target cells along one axis in source cells, and the source cells that any of them uses, rising."""
    at = (origin + np.arange(first, first + count) * cell_size) / SOURCE_CELL - 0.5
    at = np.where(np.abs(at - np.round(at)) < ON_CENTRE, np.round(at), at)
    return at, np.unique(np.floor(at).astype(int)[:, None] + np.arange(-1, 3))


def interpolate_block(block: dict, tiles: pa.Table) -> pa.Table:
    """All cells of one block from the tiles around it; a source value that no tile has is missing."""
    side = block["side"]
    first_x, first_y = block["block_x"] * side, block["block_y"] * side
    nx, ny = min(side, block["nx"] - first_x), min(side, block["ny"] - first_y)
    x, columns = _positions(block["x0"], block["cell_size"], first_x, nx)
    y, rows = _positions(block["y0"], block["cell_size"], first_y, ny)
    occurrence, hand = (np.full((len(rows), len(columns)), np.nan) for _ in range(2))
    for tile in range(tiles.num_rows):
        left, top = (TILE * tiles[name][tile].as_py() for name in ("tile_x", "tile_y"))
        i, j = (np.flatnonzero((cells >= start) & (cells < start + TILE)) for cells, start in ((columns, left), (rows, top)))
        for layer, name in ((occurrence, "occurrence"), (hand, "hand")):
            values = tiles[name][tile].values.to_numpy(zero_copy_only=False).astype(float).reshape(TILE, TILE)
            layer[np.ix_(j, i)] = values[np.ix_(rows[j] - top, columns[i] - left)]

    share = cubic(y[:, None] - rows) @ np.nan_to_num(occurrence) @ cubic(x[:, None] - columns).T / 100
    down, across = linear(y[:, None] - rows), linear(x[:, None] - columns)
    height = down @ np.nan_to_num(hand) @ across.T
    lacking = (down > 0).astype(float) @ np.isnan(hand) @ (across > 0).T > 0
    xs, ys = np.meshgrid(np.arange(first_x, first_x + nx, dtype=np.int32), np.arange(first_y, first_y + ny, dtype=np.int32))
    return pa.table({
        "fid": pa.array(np.full(nx * ny, block["fid"])), "x": xs.ravel(), "y": ys.ravel(),
        "pixel_area": np.full(nx * ny, float(block["cell_size"]) ** 2),
        "occurrence": pa.array(share.ravel(), mask=share.ravel() < LEAST_OCCURRENCE),
        "hand": pa.array(height.ravel(), mask=lacking.ravel())})


def _blocks_reached(tile: str, origin: str, count: str) -> Column:
    """The blocks along one axis with cells that a tile's source cells can influence; null if there are none."""
    first = ((F.col(tile) * TILE - 2) * SOURCE_CELL - F.col(origin)) / F.col("cell_size")
    last = ((F.col(tile) * TILE + TILE + 2) * SOURCE_CELL - F.col(origin)) / F.col("cell_size")
    first, last = F.greatest(F.floor(first), F.lit(0)), F.least(F.ceil(last), F.col(count) - 1)
    return F.when(first <= last, F.sequence(F.floor(first / F.col("side")), F.floor(last / F.col("side"))))


def regrid_layers(grids: DataFrame, tiles: DataFrame, block: int = BLOCK) -> DataFrame:
    """Historical water occurrence (0 to 1) and terrain height at every cell of every grid.

    ``grids`` has ``fid``, the first cell's centre ``x0, y0`` in metres from the corner of the tiles, ``cell_size`` and
    the cell counts ``nx, ny``. Occurrence is interpolated bicubically with missing source values as 0, and null where
    there is none; height bilinearly, and null where a value that counts is missing. Grids without tiles keep their cells.
    """
    ship_functions()
    side = F.greatest(F.lit(1), F.least(F.lit(block), F.floor(SPAN * TILE * SOURCE_CELL / F.col("cell_size")))).cast("int")
    grids = grids.select("fid", "x0", "y0", "cell_size", "nx", "ny", side.alias("side")).where("nx > 0 AND ny > 0")

    def along(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count) - 1) / F.col("side"))))

    blocks = grids.withColumn("block_x", along("nx")).withColumn("block_y", along("ny"))
    reached = (tiles.join(grids, on="fid")
               .withColumn("block_x", F.explode(_blocks_reached("tile_x", "x0", "nx")))
               .withColumn("block_y", F.explode(_blocks_reached("tile_y", "y0", "ny")))
               .select("fid", "block_x", "block_y", "tile_x", "tile_y", "occurrence", "hand"))

    def cells(target: pa.Table, sources: pa.Table) -> pa.Table:
        return interpolate_block(target.to_pylist()[0], sources)

    key = ["fid", "block_x", "block_y"]
    return blocks.groupBy(*key).cogroup(reached.groupBy(*key)).applyInArrow(cells, CELLS)
