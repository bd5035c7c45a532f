"""Jobs on the observation history and its monthly series."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.operators import merge, quality, timeseries
from tidemark.operators.quantiles import join_per_key
from tidemark.operators.sequence import with_rank, with_time_chunks
from tidemark.plans.common import (MONTHLY_MEAN_CTE_SQL, OBSERVATION_ORDER_SQL,
                                   PASSING_ROWS_SQL, observations)
from tidemark.sources.tables import read_table


def filter_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear, mostly measured observations, unchanged and with repeats."""
    return quality.filter_quality(observations(spark, tables_dir))


FILTER_QUALITY_SQL = """
SELECT * FROM observations
WHERE water_area_filled_fraction < 0.3 AND quality_score < 0.3 AND water_area_p < 0.99
"""


def filter_valid_retrievals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrievals with water, a shoreline, a plausible threshold and <60% fill."""
    return quality.filter_valid_retrievals(observations(spark, tables_dir))


FILTER_VALID_RETRIEVALS_SQL = """
SELECT * FROM observations
WHERE water_area_value <> 0 AND water_area_p <> 101
  AND ndwi_threshold > -0.15 AND ndwi_threshold < 0.5
  AND water_area_filled_fraction < 0.6
"""


def round_to_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest UTC day of every observation (exact noon to the even day)."""
    obs = observations(spark, tables_dir)
    return obs.select("fid", "water_area_time",
                      timefn.round_to_day("water_area_time").alias("day"))


ROUND_TO_DAY_SQL = """
SELECT fid, water_area_time,
       DATE '1970-01-01' + CAST(round_even(water_area_time / 86400000.0, 0) AS INTEGER) AS day
FROM observations
"""


def remove_large_gradients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-filtered rows whose step from the previous row is below the
    reservoir's 99th percentile of absolute steps."""
    rows = timeseries.passing_rows(observations(spark, tables_dir))
    kept = timeseries.remove_large_gradients(rows)
    return kept.select("fid", "water_area_time", "area", "diff")


REMOVE_LARGE_GRADIENTS_SQL = "WITH" + PASSING_ROWS_SQL + f""",
stepped AS (
    SELECT fid, water_area_time, water_area_filled AS area,
           water_area_filled - lag(water_area_filled) OVER (PARTITION BY fid ORDER BY {OBSERVATION_ORDER_SQL}) AS diff
    FROM passing
),
d AS (SELECT * FROM stepped WHERE diff IS NOT NULL),
cut AS (SELECT fid, quantile_cont(abs(diff), 0.99) AS cutoff FROM d GROUP BY fid)
SELECT d.fid, d.water_area_time, d.area, d.diff FROM d JOIN cut USING (fid)
WHERE abs(d.diff) < cut.cutoff
"""


def rolling_median_3_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred three-observation median of the quality-filtered area."""
    rows = timeseries.passing_rows(observations(spark, tables_dir))
    return timeseries.rolling_median3(rows).select("fid", "water_area_time", "area", "median")


ROLLING_MEDIAN_3_SQL = "WITH" + PASSING_ROWS_SQL + f""",
nb AS (
    SELECT fid, water_area_time, water_area_filled AS area,
           lag(water_area_filled) OVER w AS a, lead(water_area_filled) OVER w AS c
    FROM passing WINDOW w AS (PARTITION BY fid ORDER BY {OBSERVATION_ORDER_SQL})
)
SELECT fid, water_area_time, area,
       CASE WHEN a IS NOT NULL AND c IS NOT NULL
            THEN greatest(least(a, area), least(greatest(a, area), c)) END AS median
FROM nb
"""


def monthly_mean_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quality-filtered area per reservoir and UTC month, with row count."""
    return timeseries.monthly_mean(observations(spark, tables_dir))


MONTHLY_MEAN_SERIES_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """
SELECT fid, time, area, n FROM monthly
"""


def densify_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month from each reservoir's first to last monthly mean."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir)).drop("n")
    return timeseries.densify_months(monthly)


DENSE_MONTHS_CTE_SQL = MONTHLY_MEAN_CTE_SQL + """,
span AS (SELECT fid, min(time) AS lo, max(time) AS hi FROM monthly GROUP BY fid),
grid AS (SELECT fid, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS time FROM span),
dense AS (SELECT grid.fid, grid.time, monthly.area FROM grid LEFT JOIN monthly USING (fid, time))"""

DENSIFY_MONTHS_SQL = "WITH" + DENSE_MONTHS_CTE_SQL + """
SELECT fid, time, area FROM dense
"""


def mask_long_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense monthly series with the length of the empty run holding each month."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir)).drop("n")
    return timeseries.mark_gaps(timeseries.densify_months(monthly))


MASK_LONG_GAPS_SQL = "WITH" + DENSE_MONTHS_CTE_SQL + """,
runs AS (
    SELECT *, count(area) OVER (PARTITION BY fid ORDER BY time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM dense
),
gaps AS (
    SELECT fid, time, area,
           CAST(CASE WHEN area IS NULL
                     THEN count(*) FILTER (WHERE area IS NULL) OVER (PARTITION BY fid, run)
                     ELSE 0 END AS INTEGER) AS gap_length
    FROM runs
)
SELECT fid, time, area, gap_length, gap_length >= 12 AS long_gap FROM gaps
"""


def pchip_gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense monthly means with empty months filled by PCHIP over real time.

    Columns fid, time, area (the monthly mean, null when empty), filled (the
    interpolated series) and long_gap (the month is in a run of 12+ empty
    months, which the cleaning blanks afterwards).
    """
    monthly = timeseries.monthly_mean(observations(spark, tables_dir)).drop("n")
    dense = timeseries.mark_gaps(timeseries.densify_months(monthly))
    return timeseries.pchip_fill(dense).select("fid", "time", "area", "filled", "long_gap")


def daily_to_monthly_job(spark: SparkSession, tables_dir: str, fids: Iterable[int] | None = None) -> DataFrame:
    """The full monthly cleaning chain of every reservoir, or of ``fids``: fid, time, area."""
    return timeseries.daily_to_monthly(quality.filter_ids(observations(spark, tables_dir), fids))


def slim_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-filtered, unsmoothed series at minute precision (UTC text)."""
    obs = quality.filter_quality(observations(spark, tables_dir))
    return obs.select("fid", timefn.format_minute("water_area_time").alias("time"),
                      F.col("water_area_filled").alias("area"))


SLIM_SERIES_SQL = "WITH" + PASSING_ROWS_SQL + """
SELECT fid, strftime(epoch_ms(water_area_time), '%Y-%m-%d %H:%M') AS time,
       water_area_filled AS area
FROM passing
"""


def union_raw_and_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and monthly areas of each reservoir in km2, one chart table."""
    obs = observations(spark, tables_dir)
    raw = quality.filter_quality(obs).select(
        "fid", F.lit("raw").alias("kind"), timefn.ms_to_ts("water_area_time").alias("time"),
        (F.col("water_area_filled") / 1e6).alias("raw_km2"))
    monthly = timeseries.monthly_mean(obs).select(
        "fid", F.lit("monthly").alias("kind"), "time", (F.col("area") / 1e6).alias("monthly_km2"))
    return (raw.unionByName(monthly, allowMissingColumns=True)
            .select("fid", "kind", "time", "raw_km2", "monthly_km2"))


UNION_RAW_AND_MONTHLY_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """
SELECT fid, 'raw' AS kind, epoch_ms(water_area_time) AS time,
       water_area_filled / 1e6 AS raw_km2, CAST(NULL AS DOUBLE) AS monthly_km2
FROM passing
UNION ALL
SELECT fid, 'monthly' AS kind, time, CAST(NULL AS DOUBLE) AS raw_km2, area / 1e6 AS monthly_km2
FROM monthly
"""


def monthly_parquet_epoch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means with epoch-second month starts, for Parquet export."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir))
    return monthly.select("fid", timefn.ts_seconds("time").alias("time_s"), "area")


MONTHLY_PARQUET_EPOCH_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """
SELECT fid, CAST(epoch(time) AS BIGINT) AS time_s, area FROM monthly
"""


def interpolation_residuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual of each passing observation against the monthly series
    interpolated at its position.

    Merging passing rows with month-start rows and sorting by time puts a
    month's rows right after its own month-start row; the next month-start row
    is that of the next month with data. So position-based interpolation is
    ``A + (B - A) * r / (n + 1)`` with ``r`` the row's rank in its month
    (time, then value), ``n`` the month's row count, ``A`` this month's mean and
    ``B`` the next month's. Ranks are carried across time chunks, so the rows of
    a month with very many are spread over tasks.
    """
    obs = observations(spark, tables_dir)
    rows = quality.filter_quality(obs).select(
        "fid", "water_area_time", F.col("water_area_filled").alias("area"),
        timefn.month_start("water_area_time").alias("time"))
    monthly = timeseries.monthly_mean(obs)
    mw = Window.partitionBy("fid").orderBy("time")
    monthly = monthly.select("fid", "time", F.col("area").alias("_a"), F.col("n").alias("_n"),
                             F.lead("area").over(mw).alias("_b"))
    ranked = with_rank(with_time_chunks(rows, ["fid"], "water_area_time"), ["fid", "time"], "_chunk",
                       ["water_area_time", "area"], "_r")
    joined = ranked.join(monthly, on=["fid", "time"])
    interp = F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_r") / (F.col("_n") + 1)
    return joined.select("fid", "water_area_time", "area", interp.alias("interpolated"),
                         (F.col("area") - interp).alias("residual"))


INTERPOLATION_RESIDUALS_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
merged AS (
    SELECT fid, time, area AS value, 0 AS is_row, NULL::BIGINT AS water_area_time FROM monthly
    UNION ALL
    SELECT fid, epoch_ms(water_area_time), water_area_filled, 1, water_area_time FROM passing
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY fid ORDER BY time, is_row, value) AS p FROM merged
),
ctx AS (
    SELECT *,
        max(CASE WHEN is_row = 0 THEN p END) OVER (PARTITION BY fid ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
        min(CASE WHEN is_row = 0 THEN p END) OVER (PARTITION BY fid ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pb
    FROM pos
),
vals AS (
    SELECT c.*, a.value AS va, b.value AS vb
    FROM ctx c LEFT JOIN pos a ON a.fid = c.fid AND a.p = c.pa
               LEFT JOIN pos b ON b.fid = c.fid AND b.p = c.pb
)
SELECT fid, water_area_time, value AS area,
       va + (vb - va) * (p - pa) / (pb - pa) AS interpolated,
       value - (va + (vb - va) * (p - pa) / (pb - pa)) AS residual
FROM vals WHERE is_row = 1
"""


def merge_then_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarterly update as one batch: merge the update batch into the
    history of the reservoirs it touches and rebuild their cleaned monthly
    series; untouched reservoirs are not read past the semi-join."""
    update = read_table(spark, tables_dir, "observation_updates")
    touched = update.select("fid").distinct()
    history = join_per_key(observations(spark, tables_dir), touched, ["fid"], how="left_semi")
    return timeseries.daily_to_monthly(merge.merge_update(history, update))
