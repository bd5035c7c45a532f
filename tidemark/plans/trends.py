"""How reservoirs change: trends over decades, droughts, and whether the missions agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.operators import quality, timeseries
from tidemark.operators.quantiles import grouped_quantile
from tidemark.plans.common import MONTHLY_MEAN_CTE_SQL, PASSING_ROWS_SQL, observations
from tidemark.session import materialize


def area_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly change of every reservoir's area: the median slope between equal months of different years.

    Comparing equal months leaves seasons out, and the median ignores gaps and single outliers. A reservoir's pairs are
    bounded by its months, so they are formed within one row.
    """
    monthly = timeseries.monthly_mean(observations(spark, tables_dir)).filter(F.col("area").isNotNull())
    day = timefn.ts_to_date("time")
    years = monthly.groupBy("fid", F.month(day).alias("month")).agg(
        F.collect_list(F.struct(F.year(day).alias("year"), "area")).alias("years"), F.sum("area").alias("total"))
    slopes = F.flatten(F.transform("years", lambda a: F.transform(
        F.filter("years", lambda b: b.year > a.year), lambda b: (b.area - a.area) / (b.year - a.year))))
    found = years.select("fid", F.size("years").alias("held"), "total", slopes.alias("slopes")).groupBy("fid").agg(
        F.sum("held").alias("n_months"), F.sum("total").alias("total"),
        F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"))
    found = found.withColumn("n_pairs", F.size("slopes").cast("long"))
    low, high = (F.get("slopes", F.floor((F.col("n_pairs") - lack) / 2).cast("int")) for lack in (1, 0))
    mean = F.col("total") / F.col("n_months")
    return found.withColumn("trend", (low + high) / 2).select(
        "fid", "n_months", "n_pairs", "trend", F.when(mean != 0, F.col("trend") / mean).alias("relative_trend"))


AREA_TRENDS_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
pairs AS (
    SELECT a.fid, (b.area - a.area) / (year(b.time) - year(a.time)) AS slope
    FROM monthly a JOIN monthly b ON a.fid = b.fid AND month(a.time) = month(b.time) AND year(b.time) > year(a.time)
),
s AS (SELECT fid, count(*) AS n_pairs, median(slope) AS trend FROM pairs GROUP BY fid),
m AS (SELECT fid, count(*) AS n_months, avg(area) AS mean FROM monthly GROUP BY fid)
SELECT fid, n_months, coalesce(n_pairs, 0) AS n_pairs, trend,
       CASE WHEN mean <> 0 THEN trend / mean END AS relative_trend
FROM m LEFT JOIN s USING (fid)
"""

# A month is in drought if its index is at most this.
DROUGHT_INDEX = -1.0


def drought_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of consecutive drought months of a reservoir, with its length, lowest index and severity.

    A month's index says how many standard deviations its area lies from that of the same month in all years.
    """
    monthly = timeseries.monthly_mean(observations(spark, tables_dir)).select(
        "fid", "time", "area", timefn.month_index("time").alias("month"))
    peers = Window.partitionBy("fid", F.pmod("month", F.lit(12)))
    varies = F.min("area").over(peers) < F.max("area").over(peers)
    index = F.round((F.col("area") - F.avg("area").over(peers)) / F.stddev_pop("area").over(peers), 6)
    dry = monthly.withColumn("index", F.when(varies, index)).filter(F.col("index") <= DROUGHT_INDEX)
    # Consecutive months keep the same distance from their rank.
    run = F.col("month") - F.row_number().over(Window.partitionBy("fid").orderBy("month"))
    return dry.withColumn("run", run).groupBy("fid", "run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").cast("int").alias("months"),
        F.min("index").alias("lowest_index"), (-F.sum("index")).alias("severity")).drop("run")


DROUGHT_EVENTS_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
i AS (
    SELECT fid, time, CASE WHEN min(area) OVER w < max(area) OVER w
                           THEN round((area - avg(area) OVER w) / stddev_pop(area) OVER w, 6) END AS idx
    FROM monthly WINDOW w AS (PARTITION BY fid, month(time))
),
r AS (
    SELECT *, time - to_months(CAST(row_number() OVER (PARTITION BY fid ORDER BY time) AS INTEGER)) AS run
    FROM i WHERE idx <= -1
)
SELECT fid, min(time) AS start_time, max(time) AS end_time, CAST(count(*) AS INTEGER) AS months,
       min(idx) AS lowest_index, -sum(idx) AS severity
FROM r GROUP BY fid, run
"""


def mission_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the areas of every two missions compare over the reservoir months that both measured.

    Each such month gives one ratio, so a reservoir with many observations weighs no more. The quartiles are exact and
    gather no pair's ratios in one task.
    """
    passing = quality.filter_quality(observations(spark, tables_dir))
    areas = passing.groupBy("fid", timefn.month_start("water_area_time").alias("time"), "mission").agg(
        F.avg("water_area_filled").alias("area")).filter("area > 0 AND mission IS NOT NULL")
    months = areas.groupBy("fid", "time").agg(F.collect_list(F.struct("mission", "area")).alias("m"))
    pairs = F.flatten(F.transform("m", lambda a: F.transform(
        F.filter("m", lambda b: b.mission > a.mission),
        lambda b: F.struct(a.mission.alias("mission_a"), b.mission.alias("mission_b"), (b.area / a.area).alias("ratio")))))
    ratios = materialize(months.select("fid", F.inline(pairs)))
    key = ["mission_a", "mission_b"]
    found = ratios.groupBy(*key, "fid").agg(F.count("*").alias("months")).groupBy(*key).agg(
        F.count("*").alias("n_reservoirs"), F.sum("months").alias("n_months"))
    for name, level in (("median_ratio", 0.5), ("low_ratio", 0.25), ("high_ratio", 0.75)):
        found = found.join(grouped_quantile(ratios, key, "ratio", level, name).drop("n"), on=key)
    return found


MISSION_AGREEMENT_SQL = "WITH" + PASSING_ROWS_SQL + """,
x AS (
    SELECT fid, date_trunc('month', epoch_ms(water_area_time)) AS time, mission, avg(water_area_filled) AS area
    FROM passing GROUP BY ALL
),
r AS (
    SELECT a.mission AS mission_a, b.mission AS mission_b, a.fid, b.area / a.area AS ratio
    FROM x a JOIN x b ON a.fid = b.fid AND a.time = b.time AND a.mission < b.mission AND a.area > 0 AND b.area > 0
)
SELECT mission_a, mission_b, count(DISTINCT fid) AS n_reservoirs, count(*) AS n_months, median(ratio) AS median_ratio,
       quantile_cont(ratio, 0.25) AS low_ratio, quantile_cont(ratio, 0.75) AS high_ratio
FROM r GROUP BY mission_a, mission_b
"""
