"""Seasonal and trend variability of the cleaned monthly series, and gamma indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.operators import distfit, stats, stl, timeseries
from tidemark.plans.common import observations
from tidemark.sources.tables import read_table


def cleaned_since_2000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned monthly series after 2000-01 (the month itself excluded)."""
    monthly = timeseries.daily_to_monthly(observations(spark, tables_dir))
    start = timefn.date_to_ts(F.lit(stats.SINCE_2000).cast("date"))
    return monthly.filter(F.col("time") > start)


def reservoir_variability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reservoir location with mean, median and the absolute and
    relative deviations of the seasonal and trend parts (STL, period 12,
    seasonal span 7, trend span 37) of its cleaned series since 2000.
    Statistics are 0 for locations without a usable series."""
    var = stl.variability(cleaned_since_2000(spark, tables_dir))
    pts = (read_table(spark, tables_dir, "reservoir_regions")
           .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
           .select("fid", "lon", "lat").distinct())
    cols = ["mean", "median", "sd_intra", "sd_inter", "rsd_intra", "rsd_inter"]
    return (pts.join(var, on="fid", how="left")
            .select("fid", "lon", "lat", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in cols]))


def stl_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, seasonal and residual part of every month of each reservoir's
    cleaned series since 2000 (STL, period 12); null parts for series shorter
    than two years. The parts of a month add up to its area."""
    return stl.components(cleaned_since_2000(spark, tables_dir))


def size_class_variability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per size class and component ('seasonal', 'trend'): reservoirs counted,
    mean relative deviation, and the ratio of the small class's mean to the
    large class's for the same component. One long table, ready for plots."""
    var = stl.variability(cleaned_since_2000(spark, tables_dir))
    classed = var.withColumn("size_class", stats.size_class("mean")).filter(
        F.col("size_class").isNotNull())
    stacked = classed.unpivot(["fid", "size_class"], ["rsd_intra", "rsd_inter"], "_c", "value")
    stacked = stacked.withColumn("component", F.when(F.col("_c") == "rsd_intra", "seasonal").otherwise("trend"))
    per = (stacked.groupBy("size_class", "component")
           .agg(F.count("value").alias("n"), F.avg("value").alias("mean_rsd")))
    ratio = per.groupBy("component").agg(
        (F.max(F.when(F.col("size_class") == stats.SIZE_CLASS_SMALL, F.col("mean_rsd")))
         / F.max(F.when(F.col("size_class") == stats.SIZE_CLASS_LARGE, F.col("mean_rsd")))).alias("class_ratio"))
    return per.join(ratio, on="component").select("size_class", "component", "n", "mean_rsd", "class_ratio")


def fit_distribution_gamma_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-parameter gamma fit and zero share per reservoir and calendar
    month of the monthly means, with each month's standard-normal score."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir)).select("fid", "time", "area")
    return distfit.gamma_index(monthly, "fid", "area", include_zero=True)


def fit_distribution_gev_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generalized extreme value fit and zero share per reservoir and calendar
    month of the monthly means, with each month's standard-normal score."""
    monthly = timeseries.monthly_mean(observations(spark, tables_dir)).select("fid", "time", "area")
    return distfit.distribution_index(monthly, "genextreme", "fid", "area", include_zero=True)
