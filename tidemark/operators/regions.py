"""Totals of monthly series over regions and selections.

Membership tables have a row per reservoir (or a few), so they are far
smaller than the series; Spark broadcasts them when the planner's size
estimate (and adaptive execution's runtime size) is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
beyond it. One aggregation by (level, region, month) then serves every level:
each membership row is exploded into one (level, region_id) per level, so
the series is shuffled once whatever the number of levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_TEXT = "-9999"
MISSING_NUMBER = -9999.0


def clean_membership(regions: DataFrame) -> DataFrame:
    """Drop rows with no basin; mark other blanks with -9999 (text or number)."""
    return (regions.filter(F.col("basin_id").isNotNull())
            .select("fid",
                    F.coalesce("country_co", F.lit(MISSING_TEXT)).alias("country_co"),
                    F.coalesce("country_na", F.lit(MISSING_TEXT)).alias("country_na"),
                    "basin_id",
                    F.coalesce("basin_name", F.lit(MISSING_TEXT)).alias("basin_name"),
                    F.coalesce("lon", F.lit(MISSING_NUMBER)).alias("lon"),
                    F.coalesce("lat", F.lit(MISSING_NUMBER)).alias("lat")))


def explode_levels(members: DataFrame, levels: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per membership row and level: fid, level, region_id.

    A null region id at a level yields no row for that level.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("level"), col.cast("string").alias("region_id"))
                        for name, col in levels])
    return (members.select("fid", F.inline(entries))
            .filter(F.col("region_id").isNotNull()))


def total_by_region(series: DataFrame, membership: DataFrame,
                    value: str = "area") -> DataFrame:
    """Sum a monthly series over regions.

    ``membership`` has fid, level, region_id; a repeated row counts again.
    A (level, region, month) appears when at least one member has a value;
    ``reservoir_count`` is the number of contributing membership rows.
    """
    joined = series.filter(F.col(value).isNotNull()).join(membership, on="fid")
    return (joined.groupBy("level", "region_id", "time")
            .agg(F.sum(value).alias(value), F.count("*").alias("reservoir_count")))
