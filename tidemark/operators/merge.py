"""Merging quarterly exports into the observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.operators.sequence import forward_fill, with_time_chunks
from tidemark.schemas import MISSIONS, OBSERVATION_COLUMNS

# Columns whose blanks are carried from the last earlier value of the reservoir.
FILLED_COLUMNS = ["mission", "ndwi_threshold", "quality_score", "water_area_filled",
                  "water_area_filled_fraction", "water_area_p", "water_area_value"]


def merge_update(history: DataFrame, update: DataFrame) -> DataFrame:
    """History rows then update rows per reservoir; nothing removed; blanks
    filled forward within the reservoir. ``source`` tells where a row came from.

    Order inside a reservoir: history before update, then batch, time and the
    other columns (nulls first). The fill is chunked by (source, batch, time
    chunk), which follows that order, so a large reservoir is spread over its
    chunks.
    """
    both = (history.select(*OBSERVATION_COLUMNS).withColumn("source", F.lit("history"))
            .unionByName(update.select(*OBSERVATION_COLUMNS).withColumn("source", F.lit("update"))))
    both = with_time_chunks(both.withColumn("_src", F.when(F.col("source") == "history", 0).otherwise(1)),
                            ["fid"], "water_area_time")
    order = ["_src", "batch", "water_area_time"] + FILLED_COLUMNS
    filled = forward_fill(both, ["fid"], ["_src", "batch", "_chunk"], order, FILLED_COLUMNS)
    return filled.select(*OBSERVATION_COLUMNS, "source")


def last_known(history: DataFrame) -> DataFrame:
    """One row per reservoir with the last value of each filled column, in the order of ``merge_update``.

    Updates merged after these rows are filled as after the whole history.
    """
    order = F.struct("batch", "water_area_time", *FILLED_COLUMNS)
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in FILLED_COLUMNS]
    found = history.groupBy("fid").agg(F.max("batch").alias("batch"), F.max("water_area_time").alias("water_area_time"), *last)
    return found.select(*OBSERVATION_COLUMNS)


def newest_per_time(rows: DataFrame) -> DataFrame:
    """One row per (fid, water_area_time): greatest batch, then lowest
    quality_score (nulls last), lowest water_area_filled, smallest mission.
    The window is per (fid, time), a handful of repeats at most."""
    w = Window.partitionBy("fid", "water_area_time").orderBy(
        F.col("batch").desc_nulls_last(), F.col("quality_score").asc_nulls_last(),
        F.col("water_area_filled").asc_nulls_last(), F.col("mission").asc_nulls_last())
    return (rows.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def export_check_reason():
    """First failing export-schema test of an observation row, or null."""
    area_bad = (F.col("water_area_value").isNull() | F.col("water_area_filled").isNull()
                | (F.col("water_area_value") < 0) | (F.col("water_area_filled") < 0)
                | (F.col("water_area_value") > F.col("water_area_filled")))
    frac = F.col("water_area_filled_fraction")
    p = F.col("water_area_p")
    return (F.when(F.col("water_area_time").isNull(), "no_time")
            .when(F.col("mission").isNull() | ~F.col("mission").isin(*MISSIONS), "bad_mission")
            .when(area_bad, "bad_area")
            .when(frac.isNull() | (frac < 0) | (frac > 1), "bad_fraction")
            .when(p.isNull() | ~((p == 101) | ((p >= 0) & (p <= 1))), "bad_p"))


def inventory(obs: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows, reservoirs and time span.

    Distinct rows are counted in two aggregations (rows, then batches), both
    partial, so no batch is gathered in one place.
    """
    distinct_rows = obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count("*").alias("_n"))
    return (distinct_rows.groupBy("batch")
            .agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_distinct"),
                 F.count_distinct("fid").alias("n_fids"),
                 timefn.ms_to_ts(F.min("water_area_time")).alias("min_time"),
                 timefn.ms_to_ts(F.max("water_area_time")).alias("max_time")))
