"""Erosion and dilation of cell masks by a circle of any radius.

A cell is dilated if the nearest true cell is within the radius, and eroded if
the nearest cell that is not true is beyond it. One distance transform answers
both, so the work doesn't depend on the radius. A key's grid is bounded by the
analysis pixel size and fits one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_functions


def squared_distance(targets: np.ndarray) -> np.ndarray:
    """From every cell to the nearest true cell, in cells, squared; infinite where there is none."""
    rows, columns = targets.shape
    along = np.where(targets, 0.0, np.inf)
    for at in range(1, rows):
        along[at] = np.minimum(along[at], along[at - 1] + 1)
    for at in range(rows - 2, -1, -1):
        along[at] = np.minimum(along[at], along[at + 1] + 1)
    along **= 2
    nearest = np.full(targets.shape, np.inf)
    across = np.arange(columns)
    for at in range(columns):
        nearest = np.minimum(nearest, along[:, at:at + 1] + (across - at) ** 2)
    return nearest


def mask_distances(cells: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """``cells`` with ``to_true`` and ``to_false``: how many cells away the nearest cell of each kind is, 0 for its own.

    Cells that are missing count as false, and so does a null. Where no cell is true, ``to_true`` is infinite. ``keys`` name
    the grids; a cell that stands in several rows is true if all of them are.
    """
    ship_functions()
    keys = list(keys)

    def measure(grid: pd.DataFrame) -> pd.DataFrame:
        x, y = (grid[name].to_numpy("int64") - grid[name].min() + 1 for name in "xy")
        mask = np.zeros((x.max() + 2, y.max() + 2), dtype=bool)
        mask[x, y] = grid["flag"]
        return grid.assign(to_true=np.sqrt(squared_distance(mask)[x, y]), to_false=np.sqrt(squared_distance(~mask)[x, y]))

    masks = cells.groupBy(*keys, "x", "y").agg(F.min(F.coalesce(F.col(flag), F.lit(False))).alias("flag"))
    types = ", ".join(f"`{name}` {kind}" for name, kind in masks.dtypes)
    found = masks.groupBy(*keys).applyInPandas(measure, f"{types}, to_true double, to_false double").drop("flag")
    return cells.drop("to_true", "to_false").join(found.hint("merge"), on=[*keys, "x", "y"])


def focal_circle(cells: DataFrame, keys: Sequence[str], flag: str, radius: float | Column) -> DataFrame:
    """``cells`` with ``eroded`` and ``dilated``: the mask ``flag`` after each, by a circle of ``radius`` cells."""
    found = mask_distances(cells, keys, flag)
    return found.withColumns({"eroded": F.col("to_false") > radius, "dilated": F.col("to_true") <= radius})
