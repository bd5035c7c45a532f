"""Shared SQL fragments and readers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import read_table

# Observation rows that pass the quality filter of the monthly cleaning.
PASSING_ROWS_SQL = """
passing AS (
    SELECT * FROM observations
    WHERE water_area_filled_fraction < 0.3 AND quality_score < 0.3 AND water_area_p < 0.99
)"""

# Mean quality-filtered area per reservoir and UTC month (month start).
MONTHLY_MEAN_CTE_SQL = PASSING_ROWS_SQL + """,
monthly AS (
    SELECT fid, date_trunc('month', epoch_ms(water_area_time)) AS time,
           avg(water_area_filled) AS area, count(*) AS n
    FROM passing GROUP BY fid, date_trunc('month', epoch_ms(water_area_time))
)"""

# Per-reservoir mean and exact median of monthly means after 2000-01.
SERIES_STATS_CTE_SQL = MONTHLY_MEAN_CTE_SQL + """,
stats AS (
    SELECT fid, avg(area) AS mean, median(area) AS median, count(*) AS n_months
    FROM monthly WHERE time > TIMESTAMP '2000-01-01' GROUP BY fid
)"""

OBSERVATION_ORDER_SQL = ("water_area_time, batch NULLS FIRST, mission NULLS FIRST, "
                         "ndwi_threshold NULLS FIRST, quality_score NULLS FIRST, "
                         "water_area_filled NULLS FIRST, water_area_filled_fraction NULLS FIRST, "
                         "water_area_p NULLS FIRST, water_area_value NULLS FIRST")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")
