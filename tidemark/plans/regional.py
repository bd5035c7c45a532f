"""Regional totals of the monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality, regions, timeseries
from tidemark.plans.common import MONTHLY_MEAN_CTE_SQL, observations
from tidemark.sources.tables import read_table

ADMIN_LEVELS = ("gid_0", "gid_1", "gid_2")


def membership_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservoir-to-country-and-basin rows with a basin; blanks as -9999."""
    return regions.clean_membership(read_table(spark, tables_dir, "reservoir_regions"))


MEMBERSHIP_CLEANING_SQL = """
SELECT fid, coalesce(country_co, '-9999') AS country_co, coalesce(country_na, '-9999') AS country_na,
       basin_id, coalesce(basin_name, '-9999') AS basin_name,
       coalesce(lon, -9999) AS lon, coalesce(lat, -9999) AS lat
FROM reservoir_regions WHERE basin_id IS NOT NULL
"""


def country_basin_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fid, level ('country' or 'basin'), region_id; rows without basin dropped,
    also from the country level, as the cleaned membership table has none."""
    members = read_table(spark, tables_dir, "reservoir_regions").filter(F.col("basin_id").isNotNull())
    return regions.explode_levels(members, [("country", F.col("country_co")),
                                            ("basin", F.col("basin_id"))])


def country_basin_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total area of every country and every river basin."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir))
    return regions.total_by_region(monthly, country_basin_membership(spark, tables_dir))


COUNTRY_BASIN_TOTALS_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
members AS (
    SELECT fid, 'country' AS level, country_co AS region_id FROM reservoir_regions
    WHERE basin_id IS NOT NULL AND country_co IS NOT NULL
    UNION ALL
    SELECT fid, 'basin', CAST(basin_id AS VARCHAR) FROM reservoir_regions WHERE basin_id IS NOT NULL
)
SELECT level, region_id, time, sum(area) AS area, count(*) AS reservoir_count
FROM monthly JOIN members USING (fid)
GROUP BY level, region_id, time
"""


def cleaned_region_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total area of every country and river basin over the cleaned,
    gap-filled monthly series (``daily_to_monthly``), so totals do not jump
    when a reservoir misses a month that the cleaning fills."""
    cleaned = timeseries.daily_to_monthly(observations(spark, tables_dir))
    return regions.total_by_region(cleaned, country_basin_membership(spark, tables_dir))


def admin_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fid, level (the id column name), region_id for levels 0, 1 and 2."""
    units = read_table(spark, tables_dir, "admin_units")
    return regions.explode_levels(units, [(c, F.col(c)) for c in ADMIN_LEVELS])


def admin_level_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total area of every administrative unit at levels 0, 1 and 2."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir))
    return regions.total_by_region(monthly, admin_membership(spark, tables_dir))


ADMIN_LEVEL_TOTALS_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
members AS (
    SELECT fid, 'gid_0' AS level, gid_0 AS region_id FROM admin_units WHERE gid_0 IS NOT NULL
    UNION ALL SELECT fid, 'gid_1', gid_1 FROM admin_units WHERE gid_1 IS NOT NULL
    UNION ALL SELECT fid, 'gid_2', gid_2 FROM admin_units WHERE gid_2 IS NOT NULL
)
SELECT level, region_id, time, sum(area) AS area, count(*) AS reservoir_count
FROM monthly JOIN members USING (fid)
GROUP BY level, region_id, time
"""


def total_by_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of named, overlapping reservoir sets: 'all' catalogue
    reservoirs and the 'large' ones whose largest monthly mean exceeds 1e6."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir))
    catalogue = read_table(spark, tables_dir, "reservoirs").select("fid").distinct()
    peak = monthly.groupBy("fid").agg(F.max("area").alias("_peak"))
    selections = (catalogue.join(peak, on="fid", how="left")
                  .select("fid", F.inline(F.array(
                      F.struct(F.lit("all").alias("selection"), F.lit(True).alias("_in")),
                      F.struct(F.lit("large").alias("selection"),
                               F.coalesce(F.col("_peak") > 1e6, F.lit(False)).alias("_in")))))
                  .filter("_in").drop("_in"))
    return (monthly.join(selections, on="fid")
            .groupBy("selection", "time")
            .agg(F.sum("area").alias("area"), F.count("*").alias("reservoir_count")))


TOTAL_BY_SELECTION_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
cat AS (SELECT DISTINCT fid FROM reservoirs),
peak AS (SELECT fid, max(area) AS peak FROM monthly GROUP BY fid),
sel AS (
    SELECT 'all' AS selection, fid FROM cat
    UNION ALL
    SELECT 'large', cat.fid FROM cat JOIN peak USING (fid) WHERE peak > 1e6
)
SELECT selection, time, sum(area) AS area, count(*) AS reservoir_count
FROM monthly JOIN sel USING (fid) GROUP BY selection, time
"""

# Upper limits of mean reservoir size for the size-band totals, in m2.
SIZE_BAND_LIMITS = (1e6, 1e7, 1e8, 1e9)


def size_band_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly country totals of the reservoirs whose largest monthly mean is at
    most each limit, as integer m2 tagged with the limit."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir))
    members = (read_table(spark, tables_dir, "reservoir_regions")
               .filter(F.col("basin_id").isNotNull() & F.col("country_co").isNotNull())
               .select("fid", "country_co"))
    peak = monthly.groupBy("fid").agg(F.max("area").alias("_peak"))
    limits = F.array(*[F.lit(int(x)).cast("long") for x in SIZE_BAND_LIMITS])
    banded = (members.join(peak, on="fid")
              .select("fid", "country_co", "_peak", F.explode(limits).alias("reservoir_area_max"))
              .filter(F.col("_peak") <= F.col("reservoir_area_max"))
              .drop("_peak"))
    # Summed as decimals (each mean taken at its shortest decimal form): exact
    # and independent of the order partial sums arrive in, so rounding half
    # to even gives the same integer every run.
    totals = (monthly.join(banded, on="fid")
              .groupBy("country_co", "reservoir_area_max", "time")
              .agg(F.sum(F.col("area").cast("decimal(38,9)")).alias("_sum")))
    return totals.select(F.col("country_co").alias("country_code"), "reservoir_area_max", "time",
                         F.bround("_sum", 0).cast("long").alias("reservoir_area"))


def size_band_pivot(totals: DataFrame) -> DataFrame:
    """Per month: the total over countries for each size limit, one column
    per limit (``max_<limit>``), from size-band totals. The limits are the
    known list, so the pivot needs no pass to find its columns."""
    wide = (totals.groupBy("time")
            .pivot("reservoir_area_max", [int(x) for x in SIZE_BAND_LIMITS])
            .agg(F.sum("reservoir_area")))
    return wide.select("time", *[F.col(str(int(x))).alias(f"max_{int(x)}") for x in SIZE_BAND_LIMITS])


def size_band_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total area of reservoirs under each size limit, side by side."""
    return size_band_pivot(size_band_totals_job(spark, tables_dir))


SIZE_BAND_TOTALS_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
members AS (SELECT fid, country_co FROM reservoir_regions WHERE basin_id IS NOT NULL AND country_co IS NOT NULL),
peak AS (SELECT fid, max(area) AS peak FROM monthly GROUP BY fid),
limits AS (SELECT unnest([1000000, 10000000, 100000000, 1000000000]::BIGINT[]) AS lim),
banded AS (SELECT m.fid, m.country_co, l.lim FROM members m JOIN peak p USING (fid), limits l WHERE p.peak <= l.lim)
SELECT country_co AS country_code, lim AS reservoir_area_max, time,
       CAST(round_even(sum(CAST(CAST(area AS VARCHAR) AS DECIMAL(38, 9))), 0) AS BIGINT) AS reservoir_area
FROM monthly JOIN banded USING (fid)
GROUP BY country_co, lim, time
"""

# Size of the side-by-side selection.
ALIGN_WIDTH = 5


def align_series_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series of the five smallest reservoir ids side by side.

    The ids are found first, so only their rows are averaged; the pivot then has
    five known columns and aggregates by month.
    """
    obs = observations(spark, tables_dir)
    with_series = quality.filter_quality(obs).filter(F.col("water_area_filled").isNotNull())
    ids = [row.fid for row in with_series.select("fid").distinct().orderBy("fid").limit(ALIGN_WIDTH).collect()]
    monthly = timeseries.monthly_mean(quality.filter_ids(obs, ids))
    slots = range(ALIGN_WIDTH)
    areas = [F.max(F.when(F.col("fid") == ids[at], F.col("area"))) if at < len(ids) else F.lit(None).cast("double") for at in slots]
    return monthly.groupBy("time").agg(*(area.alias(f"a{at + 1}") for at, area in zip(slots, areas)))


ALIGN_SERIES_WIDE_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
ids AS (SELECT fid, row_number() OVER (ORDER BY fid) AS slot FROM (SELECT DISTINCT fid FROM monthly) ORDER BY fid LIMIT 5)
SELECT time,
       max(CASE WHEN slot = 1 THEN area END) AS a1, max(CASE WHEN slot = 2 THEN area END) AS a2,
       max(CASE WHEN slot = 3 THEN area END) AS a3, max(CASE WHEN slot = 4 THEN area END) AS a4,
       max(CASE WHEN slot = 5 THEN area END) AS a5
FROM monthly JOIN ids USING (fid) GROUP BY time
"""
