"""Statistics of the monthly series: sizes, distributions, drought indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.functions.distributions import normal_cdf_sql
from tidemark.operators import stats, timeseries
from tidemark.plans.common import MONTHLY_MEAN_CTE_SQL, SERIES_STATS_CTE_SQL, observations
from tidemark.sources.tables import read_table


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_mean(observations(spark, tables_dir))


def series_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact median monthly area of each reservoir since 2000."""
    return stats.series_stats(_monthly(spark, tables_dir))


SERIES_SUMMARY_SQL = "WITH" + SERIES_STATS_CTE_SQL + """
SELECT fid, mean, median, n_months FROM stats
"""


def classify_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size class of each reservoir by its mean monthly area since 2000."""
    s = stats.series_stats(_monthly(spark, tables_dir))
    return s.select("fid", "mean", stats.size_class("mean").alias("size_class"))


SIZE_CLASS_SQL = """CASE WHEN mean > 1e4 AND mean <= 1e6 THEN '(1e4, 1e6]'
                         WHEN mean > 1e6 AND mean <= 1e8 THEN '(1e6, 1e8]' END"""

CLASSIFY_SIZE_SQL = "WITH" + SERIES_STATS_CTE_SQL + f"""
SELECT fid, mean, {SIZE_CLASS_SQL} AS size_class FROM stats
"""


def quartile_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and 1.5-IQR whiskers of reservoir mean area per size class."""
    s = stats.series_stats(_monthly(spark, tables_dir))
    classed = s.select("mean", stats.size_class("mean").alias("size_class")).filter(
        F.col("size_class").isNotNull())
    q = stats.quartile_summary(classed, "size_class", "mean")
    return q.select("size_class", "n", "q1", "median", "q3", "whisker_low", "whisker_high")


QUARTILE_SUMMARY_SQL = "WITH" + SERIES_STATS_CTE_SQL + f""",
classed AS (SELECT mean, {SIZE_CLASS_SQL} AS size_class FROM stats),
q AS (
    SELECT size_class, count(*) AS n, quantile_cont(mean, 0.25) AS q1,
           quantile_cont(mean, 0.5) AS median, quantile_cont(mean, 0.75) AS q3
    FROM classed WHERE size_class IS NOT NULL GROUP BY size_class
)
SELECT q.size_class, q.n, q.q1, q.median, q.q3,
       min(c.mean) FILTER (WHERE c.mean >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(c.mean) FILTER (WHERE c.mean <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN classed c USING (size_class)
GROUP BY q.size_class, q.n, q.q1, q.median, q.q3
"""

HISTOGRAM_BINS = 20


def _log_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = stats.series_stats(_monthly(spark, tables_dir))
    return s.filter(F.col("mean") > 0).select(F.log10("mean").alias("x"))


def histogram_log_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bin equal-width histogram of log10 mean area since 2000."""
    return stats.histogram(_log_means(spark, tables_dir), "x", HISTOGRAM_BINS)


HISTOGRAM_LOG_SIZE_SQL = "WITH" + SERIES_STATS_CTE_SQL + """,
x AS (SELECT log10(mean) AS x FROM stats WHERE mean > 0),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
b AS (
    SELECT CASE WHEN r.hi = r.lo THEN 1
                ELSE least(CAST(floor(20 * (x.x - r.lo) / (r.hi - r.lo)) AS BIGINT) + 1, 20) END AS bin
    FROM x, r
),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT unnest(range(1, 21)) AS bin)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * (r.hi - r.lo) / 20 AS lower,
       r.lo + g.bin * (r.hi - r.lo) / 20 AS upper, coalesce(c.n, 0) AS n_values
FROM g CROSS JOIN r LEFT JOIN c USING (bin)
"""

KDE_POINTS = 200


def kernel_density_log_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of log10 mean area on a 200-point grid."""
    return stats.gaussian_kde(_log_means(spark, tables_dir), "x", KDE_POINTS)


KERNEL_DENSITY_LOG_SIZE_SQL = "WITH" + SERIES_STATS_CTE_SQL + """,
x AS (SELECT log10(mean) AS x FROM stats WHERE mean > 0),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM x),
p AS (SELECT n, lo, hi, s * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND s > 0),
g AS (SELECT unnest(range(0, 200)) AS k)
SELECT CAST(g.k AS INTEGER) AS k, p.lo + g.k * (p.hi - p.lo) / 199 AS x,
       sum(exp(-pow(((p.lo + g.k * (p.hi - p.lo) / 199) - x.x) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN p CROSS JOIN x
GROUP BY g.k, p.lo, p.hi, p.n, p.h
"""


def size_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservoirs whose mean monthly area since 2000 is under 1e4 or over 1e8 m2."""
    s = stats.series_stats(_monthly(spark, tables_dir))
    side = F.when(F.col("mean") < 1e4, "small").when(F.col("mean") > 1e8, "large")
    return s.select("fid", "mean", side.alias("side")).filter(F.col("side").isNotNull())


SIZE_EXTREMES_SQL = "WITH" + SERIES_STATS_CTE_SQL + """
SELECT fid, mean, CASE WHEN mean < 1e4 THEN 'small' ELSE 'large' END AS side
FROM stats WHERE mean < 1e4 OR mean > 1e8
"""


def fit_distribution_normal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal fit of each reservoir's monthly means per calendar month."""
    fit = stats.calendar_month_fit(_monthly(spark, tables_dir), "fid")
    return fit.select("fid", "month_of_year", "n", "loc", "scale", F.lit(0.0).alias("p_zero"))


FIT_DISTRIBUTION_NORMAL_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """
SELECT fid, CAST(month(time) AS INTEGER) AS month_of_year, count(*) AS n, avg(area) AS loc,
       stddev_pop(area) AS scale, 0.0::DOUBLE AS p_zero
FROM monthly GROUP BY fid, month(time)
"""


def fit_diagnostics_qq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empirical against fitted normal probability per reservoir and calendar month."""
    return stats.qq_positions(_monthly(spark, tables_dir), "fid")


FIT_DIAGNOSTICS_QQ_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + f""",
w AS (
    SELECT fid, CAST(month(time) AS INTEGER) AS month_of_year, area AS value,
           row_number() OVER (PARTITION BY fid, month(time) ORDER BY area) AS r,
           count(*) OVER (PARTITION BY fid, month(time)) AS n,
           avg(area) OVER (PARTITION BY fid, month(time)) AS mu,
           stddev_pop(area) OVER (PARTITION BY fid, month(time)) AS sd
    FROM monthly
)
SELECT fid, month_of_year, value, (r - 1) / (n + 1) AS empirical,
       CASE WHEN sd <> 0 THEN {normal_cdf_sql("(value - mu) / sd")} END AS fitted
FROM w
"""


def drought_index_by_reservoir_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized monthly area per reservoir against the same calendar month."""
    monthly = _monthly(spark, tables_dir).drop("n")
    return stats.standardized_index(monthly, "fid").select("fid", "time", "area", "index")


DROUGHT_INDEX_CTE_SQL = MONTHLY_MEAN_CTE_SQL + """,
idx AS (
    SELECT fid, time, area,
           CASE WHEN stddev_pop(area) OVER (PARTITION BY fid, month(time)) <> 0
                THEN (area - avg(area) OVER (PARTITION BY fid, month(time)))
                     / stddev_pop(area) OVER (PARTITION BY fid, month(time)) END AS index
    FROM monthly
)"""

DROUGHT_INDEX_BY_RESERVOIR_SQL = "WITH" + DROUGHT_INDEX_CTE_SQL + """
SELECT fid, time, area, index FROM idx
"""


def regional_drought_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country totals of monthly area, standardized per calendar month."""
    monthly = _monthly(spark, tables_dir)
    members = (read_table(spark, tables_dir, "reservoir_regions")
               .filter(F.col("country_co").isNotNull()).select("fid", "country_co"))
    totals = (monthly.join(members, on="fid")
              .groupBy("country_co", "time").agg(F.sum("area").alias("total")))
    idx = stats.standardized_index(totals, "country_co", value="total")
    return idx.select("country_co", "time", (F.col("total") / 1e6).alias("area_km2"), "index")


REGIONAL_DROUGHT_INDEX_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
tot AS (
    SELECT r.country_co, m.time, sum(m.area) AS total
    FROM monthly m JOIN reservoir_regions r USING (fid)
    WHERE r.country_co IS NOT NULL GROUP BY r.country_co, m.time
)
SELECT country_co, time, total / 1e6 AS area_km2,
       CASE WHEN stddev_pop(total) OVER (PARTITION BY country_co, month(time)) <> 0
            THEN (total - avg(total) OVER (PARTITION BY country_co, month(time)))
                 / stddev_pop(total) OVER (PARTITION BY country_co, month(time)) END AS index
FROM tot
"""

# Month shown on the drought map.
MAP_MONTH = "2022-01-01"


def drought_map_month_job(spark: SparkSession, tables_dir: str, month: str = MAP_MONTH) -> DataFrame:
    """One month's reservoir drought index attached to every location by fid."""
    monthly = _monthly(spark, tables_dir).drop("n")
    idx = stats.standardized_index(monthly, "fid")
    target = timefn.date_to_ts(F.lit(month).cast("date"))
    one = idx.filter(F.col("time") == target).select("fid", "index")
    points = read_table(spark, tables_dir, "reservoir_regions").select("fid", "lon", "lat").distinct()
    return points.join(one, on="fid", how="left").select("fid", "lon", "lat", "index")


DROUGHT_MAP_MONTH_SQL = "WITH" + DROUGHT_INDEX_CTE_SQL + """,
pts AS (SELECT DISTINCT fid, lon, lat FROM reservoir_regions)
SELECT p.fid, p.lon, p.lat, i.index
FROM pts p LEFT JOIN (SELECT fid, index FROM idx WHERE time = TIMESTAMP '2022-01-01') i USING (fid)
"""

# Fit quality at or above which a gauge-validated reservoir passes.
PASS_R2 = 0.7


def validation_pass_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of validated reservoirs with R2 >= 0.7, overall and per country."""
    v = read_table(spark, tables_dir, "gauge_validation").filter(F.col("r2_fit").isNotNull())
    scoped = v.select(F.inline(F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("country"),
                 F.lit(True).alias("_use"), "r2_fit"),
        F.struct(F.lit("country").alias("scope"), F.col("country"),
                 F.col("country").isNotNull().alias("_use"), "r2_fit"))))
    agg = (scoped.filter("_use").groupBy("scope", "country")
           .agg(F.count("*").alias("n"), F.count_if(F.col("r2_fit") >= PASS_R2).alias("n_pass")))
    return agg.withColumn("pass_rate", F.col("n_pass") / F.col("n"))


VALIDATION_PASS_RATE_SQL = """
WITH v AS (SELECT * FROM gauge_validation WHERE r2_fit IS NOT NULL)
SELECT 'all' AS scope, NULL::VARCHAR AS country, count(*) AS n,
       count(*) FILTER (WHERE r2_fit >= 0.7) AS n_pass,
       (count(*) FILTER (WHERE r2_fit >= 0.7)) / count(*) AS pass_rate
FROM v
UNION ALL
SELECT 'country', country, count(*), count(*) FILTER (WHERE r2_fit >= 0.7),
       (count(*) FILTER (WHERE r2_fit >= 0.7)) / count(*)
FROM v WHERE country IS NOT NULL GROUP BY country
"""


def reservoir_stats_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reservoir location with its mean and median area since 2000 (0 when absent)."""
    s = stats.series_stats(_monthly(spark, tables_dir))
    pts = (read_table(spark, tables_dir, "reservoir_regions")
           .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
           .select("fid", "lon", "lat").distinct())
    return (pts.join(s, on="fid", how="left")
            .select("fid", "lon", "lat", F.coalesce("mean", F.lit(0.0)).alias("mean"),
                    F.coalesce("median", F.lit(0.0)).alias("median")))


RESERVOIR_STATS_POINTS_SQL = "WITH" + SERIES_STATS_CTE_SQL + """,
pts AS (SELECT DISTINCT fid, lon, lat FROM reservoir_regions WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT p.fid, p.lon, p.lat, coalesce(s.mean, 0.0) AS mean, coalesce(s.median, 0.0) AS median
FROM pts p LEFT JOIN stats s USING (fid)
"""

# Drought-study selection: a lon/lat box (strict bounds), countries and a
# minimum mean area of one square kilometre.
STUDY_BOX = (15.0, 35.0, -35.0, -20.0)
STUDY_COUNTRIES = ("MDL", "KVR")
STUDY_MIN_MEAN = 1e6


def study_area_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservoirs inside the study box, in the study countries, larger than 1 km2
    on average over all months."""
    xmin, xmax, ymin, ymax = STUDY_BOX
    mean = _monthly(spark, tables_dir).groupBy("fid").agg(F.avg("area").alias("mean"))
    inside = (read_table(spark, tables_dir, "reservoir_regions")
              .filter((F.col("lon") > xmin) & (F.col("lon") < xmax)
                      & (F.col("lat") > ymin) & (F.col("lat") < ymax)
                      & F.col("country_co").isin(*STUDY_COUNTRIES))
              .select("fid").distinct())
    return mean.join(inside, on="fid", how="left_semi").filter(F.col("mean") > STUDY_MIN_MEAN)


STUDY_AREA_SELECTION_SQL = "WITH" + MONTHLY_MEAN_CTE_SQL + """,
m AS (SELECT fid, avg(area) AS mean FROM monthly GROUP BY fid)
SELECT fid, mean FROM m
WHERE mean > 1e6 AND fid IN (
    SELECT fid FROM reservoir_regions
    WHERE lon > 15 AND lon < 35 AND lat > -35 AND lat < -20 AND country_co IN ('MDL', 'KVR'))
"""


def cleaned_drought_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized water-area index per reservoir and month computed on the
    cleaned, gap-filled series, against the same calendar month in other years."""
    cleaned = timeseries.daily_to_monthly(observations(spark, tables_dir))
    return stats.standardized_index(cleaned, "fid").select("fid", "time", "area", "index")
