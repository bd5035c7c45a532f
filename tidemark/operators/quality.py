"""Row filters on observations.

A null in any tested column fails the test: Spark's three-valued logic makes a
comparison with null unknown, and ``filter`` keeps only rows where the
predicate is true, which is exactly that rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thresholds of the monthly cleaning's quality filter.
QUALITY_MAX_FILLED_FRACTION = 0.3
QUALITY_MAX_SCORE = 0.3
QUALITY_MAX_P = 0.99

# Thresholds of a valid scene retrieval: water found, a shoreline seen,
# a plausible water-index threshold and limited filling.
RETRIEVAL_NDWI_LOW = -0.15
RETRIEVAL_NDWI_HIGH = 0.5
RETRIEVAL_MAX_FILLED_FRACTION = 0.6
NO_SHORELINE_P = 101.0


def quality_predicate(max_filled_fraction: float = QUALITY_MAX_FILLED_FRACTION,
                      max_score: float = QUALITY_MAX_SCORE,
                      max_p: float | None = QUALITY_MAX_P) -> Column:
    cond = ((F.col("water_area_filled_fraction") < max_filled_fraction)
            & (F.col("quality_score") < max_score))
    if max_p is not None:
        cond = cond & (F.col("water_area_p") < max_p)
    return cond


def filter_quality(obs: DataFrame, **kwargs) -> DataFrame:
    """Clear, mostly measured observations (the monthly cleaning's input)."""
    return obs.filter(quality_predicate(**kwargs))


def valid_retrieval(max_filled_fraction: float | Column = RETRIEVAL_MAX_FILLED_FRACTION) -> Column:
    """Whether a scene retrieval found water and a shoreline with a plausible threshold and limited filling."""
    return ((F.col("water_area_value") != 0)
            & (F.col("water_area_p") != NO_SHORELINE_P)
            & (F.col("ndwi_threshold") > RETRIEVAL_NDWI_LOW)
            & (F.col("ndwi_threshold") < RETRIEVAL_NDWI_HIGH)
            & (F.col("water_area_filled_fraction") < max_filled_fraction))


def filter_valid_retrievals(obs: DataFrame,
                            max_filled_fraction: float = RETRIEVAL_MAX_FILLED_FRACTION) -> DataFrame:
    """The rows with a valid retrieval."""
    return obs.filter(valid_retrieval(max_filled_fraction))


def filter_ids(rows: DataFrame, fids: Iterable[int] | None, key: str = "fid") -> DataFrame:
    """The rows of the named reservoirs, all if ``fids`` is null; the scan skips the rest where files are sorted by id."""
    return rows if fids is None else rows.filter(F.col(key).isin(list(fids)))


def clamp_area(series: DataFrame, col: str = "area") -> DataFrame:
    """Drop null areas and set negative ones to zero."""
    return series.filter(F.col(col).isNotNull()).withColumn(col, F.greatest(F.col(col), F.lit(0.0)))
