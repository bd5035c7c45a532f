"""Per-reservoir statistics, size classes, distributions and indices.

Groups here are bounded: a reservoir's monthly series has at most twelve
values a year, a calendar month of it one value a year, and a size class
holds at most one mean per catalogue reservoir. Exact aggregates
(``median``, ``percentile``) are therefore safe per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.functions.distributions import normal_cdf

# Months after this month start count as "since 2000" (the month itself is out).
SINCE_2000 = "2000-01-01"
# Size classes of mean area, m2: (1e4, 1e6] and (1e6, 1e8].
SIZE_CLASS_SMALL = "(1e4, 1e6]"
SIZE_CLASS_LARGE = "(1e6, 1e8]"


def series_stats(monthly: DataFrame, since: str | None = SINCE_2000) -> DataFrame:
    """fid, mean, median (exact), n_months over months after ``since``."""
    rows = monthly.filter(F.col("area").isNotNull())
    if since is not None:
        start = timefn.date_to_ts(F.lit(since).cast("date"))
        rows = rows.filter(F.col("time") > start)
    return rows.groupBy("fid").agg(F.avg("area").alias("mean"), F.median("area").alias("median"),
                                   F.count("*").alias("n_months"))


def size_class(mean_col="mean"):
    m = F.col(mean_col) if isinstance(mean_col, str) else mean_col
    return (F.when((m > 1e4) & (m <= 1e6), F.lit(SIZE_CLASS_SMALL))
            .when((m > 1e6) & (m <= 1e8), F.lit(SIZE_CLASS_LARGE)))


def quartile_summary(values: DataFrame, by: str, value: str) -> DataFrame:
    """n, q1, median, q3 (linear) and 1.5-IQR whiskers of ``value`` per ``by``."""
    q = (values.groupBy(by)
         .agg(F.count(value).alias("n"),
              F.percentile(value, [0.25, 0.5, 0.75]).alias("_q")))
    q = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    w = (values.join(q.select(by, "q1", "q3"), on=by)
         .groupBy(by)
         .agg(F.min(F.when(F.col(value) >= F.col("q1") - 1.5 * iqr, F.col(value))).alias("whisker_low"),
              F.max(F.when(F.col(value) <= F.col("q3") + 1.5 * iqr, F.col(value))).alias("whisker_high")))
    return q.join(w, on=by)


def histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram between min and max; the maximum goes in the last
    bin; every bin is reported. If min = max all values are in bin 1 and every
    edge is min. Range statistics enter as scalar subqueries, not joins."""
    v = values.filter(F.col(value).isNotNull()).select(F.col(value).alias("_x"))
    rng = v.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    r = rng.select(F.struct("lo", "hi")).scalar()
    lo, hi = r["lo"], r["hi"]
    span = hi - lo
    b = (F.when(span == 0, F.lit(1))
         .otherwise(F.least(F.floor(F.lit(bins) * (F.col("_x") - lo) / span) + 1, F.lit(bins)))
         .cast("int"))
    counts = v.groupBy(b.alias("bin")).agg(F.count("*").alias("n_values"))
    grid = (rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper")))
    return (grid.join(counts, on="bin", how="left")
            .select("bin", "lower", "upper", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values")))


def gaussian_kde(values: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max with
    Scott's bandwidth ``s n^(-1/5)``. Each value adds its kernel to every grid
    point through an array of contributions, so the work is a generate plus a
    partial aggregate by grid index; no pairs are joined. No rows if n < 2 or s = 0.
    """
    v = values.filter(F.col(value).isNotNull()).select(F.col(value).alias("_x"))
    st = v.agg(F.count("*").alias("n"), F.stddev_samp("_x").alias("s"),
               F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    r = st.select(F.struct("n", "h", "lo", "hi")).scalar()
    n, h, lo, hi = r["n"], r["h"], r["lo"], r["hi"]
    ok = (n >= 2) & (h > 0)
    k = F.sequence(F.lit(0), F.lit(points - 1))

    def grid_x(i, lo_c, hi_c):
        return lo_c + i * (hi_c - lo_c) / (points - 1)

    framed = v.filter(ok).select("_x", lo.alias("_lo"), hi.alias("_hi"), h.alias("_h"))
    contrib = framed.select(F.posexplode(F.transform(
        k, lambda i: F.exp(-F.pow((grid_x(i, F.col("_lo"), F.col("_hi")) - F.col("_x")) / F.col("_h"), 2) / 2)
    )).alias("k", "_c"))
    sums = contrib.groupBy("k").agg(F.sum("_c").alias("_s"))
    norm = n * h * math.sqrt(2 * math.pi)
    return sums.select(F.col("k").cast("int").alias("k"), grid_x(F.col("k"), lo, hi).alias("x"),
                       (F.col("_s") / norm).alias("density"))


def calendar_month_fit(series: DataFrame, key: str, value: str = "area") -> DataFrame:
    """Normal fit per key and calendar month: n, loc (mean), scale (population sd)."""
    return (series.filter(F.col(value).isNotNull())
            .groupBy(key, timefn.month_of_year("time").alias("month_of_year"))
            .agg(F.count("*").alias("n"), F.avg(value).alias("loc"),
                 F.stddev_pop(value).alias("scale")))


def standardized_index(series: DataFrame, key: str, value: str = "area",
                       out: str = "index") -> DataFrame:
    """(value - mean) / population sd over the same key and calendar month;
    null when the deviation is 0. A window per (key, calendar month)."""
    w = Window.partitionBy(key, timefn.month_of_year("time"))
    mu = F.avg(value).over(w)
    sd = F.stddev_pop(value).over(w)
    return series.withColumn(out, F.when(sd != 0, (F.col(value) - mu) / sd))


def qq_positions(series: DataFrame, key: str, value: str = "area") -> DataFrame:
    """Empirical (r - 1)/(n + 1) against fitted normal probability per key and
    calendar month; fitted null when the deviation is 0."""
    moy = timefn.month_of_year("time")
    part = Window.partitionBy(key, moy)
    ordered = part.orderBy(value)
    rows = series.filter(F.col(value).isNotNull())
    n = F.count("*").over(part)
    mu = F.avg(value).over(part)
    sd = F.stddev_pop(value).over(part)
    return rows.select(
        key, moy.alias("month_of_year"), F.col(value).alias("value"),
        ((F.row_number().over(ordered) - 1) / (n + 1)).alias("empirical"),
        F.when(sd != 0, normal_cdf((F.col(value) - mu) / sd)).alias("fitted"))
