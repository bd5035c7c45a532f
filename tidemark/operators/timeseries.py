"""Cleaning irregular observations into monthly series.

Observation-level steps (differences, the gradient cutoff, the centred
median) are partitioned by reservoir *and* a time chunk sized by the
reservoir's row count (``operators.sequence``), so one reservoir with a very
long record does not become a single task. Monthly-level steps (densifying, gap runs, PCHIP) work
per reservoir: a monthly series has at most twelve rows a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.operators.quality import filter_quality
from tidemark.operators.quantiles import attach_per_key, grouped_quantile
from tidemark.operators.sequence import with_neighbors, with_time_chunks
from tidemark.session import materialize

# Total order of observation rows inside a reservoir: time, then batch, mission
# and the remaining columns; rows equal on all of them are exact repeats.
OBSERVATION_ORDER = [
    "water_area_time", "batch", "mission", "ndwi_threshold", "quality_score",
    "water_area_filled", "water_area_filled_fraction", "water_area_p", "water_area_value",
]
# Percentile of absolute steps at and above which a step counts as an outlier.
GRADIENT_PERCENTILE = 99.0
# Runs of this many or more empty months stay empty after gap filling.
MIN_LONG_GAP_MONTHS = 12


def passing_rows(obs: DataFrame) -> DataFrame:
    """Quality-filtered observations with ``area`` and a time-chunk column
    sized by each reservoir's row count (``sequence.with_time_chunks``)."""
    rows = filter_quality(obs).withColumn("area", F.col("water_area_filled"))
    return with_time_chunks(rows, ["fid"], "water_area_time")


def monthly_mean(obs: DataFrame) -> DataFrame:
    """Mean quality-filtered area per reservoir and UTC calendar month.

    Columns fid, time (month start), area, n. A partial aggregate per
    (fid, month), so a large reservoir is spread over its months.
    """
    return (filter_quality(obs)
            .groupBy("fid", timefn.month_start("water_area_time").alias("time"))
            .agg(F.avg("water_area_filled").alias("area"), F.count("*").alias("n")))


def series_diff(rows: DataFrame, value: str = "area") -> DataFrame:
    """Add ``diff``: value minus that of the previous row of the reservoir."""
    out = with_neighbors(rows, ["fid"], ["_chunk"], OBSERVATION_ORDER, [value], nxt=False)
    return out.withColumn("diff", F.col(value) - F.col(f"prev_{value}")).drop(f"prev_{value}")


def remove_large_gradients(rows: DataFrame, percentile: float = GRADIENT_PERCENTILE,
                           value: str = "area") -> DataFrame:
    """Drop the first row of each reservoir and every row whose step from the
    previous row reaches the reservoir's linear ``percentile`` of absolute
    steps. Steps are not recomputed after dropping.

    The stepped rows feed both the quantile and the filter, so they are
    written once to the checkpoint folder, partitioned by reservoir and chunk.
    The per-reservoir cutoff comes back through the (reservoir, month) index,
    so a reservoir holding a large share of the rows is never one task.
    """
    stepped = series_diff(rows, value).filter(F.col("diff").isNotNull())
    stepped = materialize(stepped.withColumn("_absdiff", F.abs("diff")))
    cutoff = grouped_quantile(stepped, ["fid"], "_absdiff", percentile / 100.0, name="_cutoff")
    return (attach_per_key(stepped, cutoff.select("fid", "_cutoff"), ["fid"], ["_chunk"])
            .filter(F.col("_absdiff") < F.col("_cutoff"))
            .drop("_absdiff", "_cutoff"))


def rolling_median3(rows: DataFrame, value: str = "area", out: str = "median") -> DataFrame:
    """Centred median of the previous, this and the next row; null unless all
    three exist and are non-null."""
    nb = with_neighbors(rows, ["fid"], ["_chunk"], OBSERVATION_ORDER, [value])
    a, b, c = F.col(f"prev_{value}"), F.col(value), F.col(f"next_{value}")
    med = F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
    full = a.isNotNull() & b.isNotNull() & c.isNotNull()
    return nb.withColumn(out, F.when(full, med)).drop(f"prev_{value}", f"next_{value}")


def densify_months(monthly: DataFrame, value: str = "area") -> DataFrame:
    """One row per calendar month from each reservoir's first to last month;
    months with no row get a null value. Explodes each month up to the next
    one, so no join is needed."""
    w = Window.partitionBy("fid").orderBy("time")
    d = timefn.ts_to_date(F.col("time"))
    nxt = timefn.ts_to_date(F.lead("time").over(w))
    months = F.when(nxt.isNull(), F.array(d)).otherwise(
        F.sequence(d, F.add_months(nxt, -1), F.expr("INTERVAL 1 MONTH")))
    return (monthly.select("fid", F.col("time"), F.col(value), months.alias("_months"))
            .select("fid", F.col("time").alias("_t0"), value, F.explode("_months").alias("_m"))
            .select("fid", timefn.date_to_ts(F.col("_m")).alias("time"),
                    F.when(F.col("_m") == timefn.ts_to_date(F.col("_t0")), F.col(value))
                    .alias(value)))


def mark_gaps(dense: DataFrame, value: str = "area",
              min_long: int = MIN_LONG_GAP_MONTHS) -> DataFrame:
    """Add ``gap_length`` (length of the run of empty months holding the row, 0
    for months with a value) and ``long_gap`` (gap_length >= min_long)."""
    w = (Window.partitionBy("fid").orderBy("time")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = dense.withColumn("_run", F.sum(F.when(F.col(value).isNotNull(), 1).otherwise(0)).over(w))
    rw = Window.partitionBy("fid", "_run")
    out = out.withColumn(
        "gap_length",
        F.when(F.col(value).isNull(),
               F.sum(F.when(F.col(value).isNull(), 1).otherwise(0)).over(rw)).otherwise(0)
        .cast("int"))
    return out.withColumn("long_gap", F.col("gap_length") >= min_long).drop("_run")


def _edge_slope(h0, h1, m0, m1):
    d = ((2 * h0 + h1) * m0 - h0 * m1) / (h0 + h1)
    return (F.when(F.signum(d) != F.signum(m0), F.lit(0.0))
            .when((F.signum(m0) != F.signum(m1)) & (F.abs(d) > 3 * F.abs(m0)), 3 * m0)
            .otherwise(d))


def pchip_fill(dense: DataFrame, value: str = "area", out: str = "filled") -> DataFrame:
    """Shape-preserving piecewise cubic (Fritsch-Butland) interpolation of the
    empty months of each reservoir over real time.

    Knots are the months with a value. Months before the first knot stay
    null; months after the last knot extend the last cubic. Series with fewer
    than two knots are left as they are. All steps are windows over the same
    per-reservoir ordering, so Spark runs them without another shuffle.
    """
    w = Window.partitionBy("fid").orderBy("time")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # "Rows after" as a frame growing from the end: Spark evaluates a frame
    # that runs to the partition end anew for every row, but one that starts
    # at the partition start incrementally.
    after = (Window.partitionBy("fid").orderBy(F.col("time").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    every = Window.partitionBy("fid")
    knot = F.col(value).isNotNull()
    x = F.unix_date(timefn.ts_to_date(F.col("time"))).cast("double")
    xy = F.struct(x.alias("x"), F.col(value).alias("y"))

    s = (dense.withColumn("_x", x)
         .withColumn("_p1", F.last(F.when(knot, xy), ignorenulls=True).over(before))
         .withColumn("_n1", F.last(F.when(knot, xy), ignorenulls=True).over(after))
         .withColumn("_nk", F.count(F.when(knot, 1)).over(every)))
    s = (s.withColumn("_p2", F.last(F.when(knot, F.col("_p1")), ignorenulls=True).over(before))
         .withColumn("_n2", F.last(F.when(knot, F.col("_n1")), ignorenulls=True).over(after)))

    y = F.col(value)
    xk = F.col("_x")
    hp = xk - F.col("_p1.x")
    hn = F.col("_n1.x") - xk
    sp = (y - F.col("_p1.y")) / hp
    sn = (F.col("_n1.y") - y) / hn
    w1 = 2 * hn + hp
    w2 = hn + 2 * hp
    interior = F.when(sp * sn <= 0, F.lit(0.0)).otherwise((w1 + w2) / (w1 / sp + w2 / sn))
    # First knot: the next two knots set the slope; last knot: the previous two.
    h0f, h1f = hn, F.col("_n2.x") - F.col("_n1.x")
    m0f, m1f = sn, (F.col("_n2.y") - F.col("_n1.y")) / h1f
    h0l, h1l = hp, F.col("_p1.x") - F.col("_p2.x")
    m0l, m1l = sp, (F.col("_p1.y") - F.col("_p2.y")) / h1l
    slope = (F.when(F.col("_nk") == 2, F.when(F.col("_p1").isNull(), sn).otherwise(sp))
             .when(F.col("_p1").isNull(), _edge_slope(h0f, h1f, m0f, m1f))
             .when(F.col("_n1").isNull(), _edge_slope(h0l, h1l, m0l, m1l))
             .otherwise(interior))
    knot_info = F.struct(xk.alias("x"), y.alias("y"), slope.alias("d"))
    s = s.withColumn("_k", F.when(knot & (F.col("_nk") >= 2), knot_info))
    s = (s.withColumn("_left", F.last("_k", ignorenulls=True).over(upto))
         .withColumn("_right", F.last("_k", ignorenulls=True).over(after))
         .withColumn("_before_left", F.last("_k", ignorenulls=True).over(before)))
    # Past the last knot, extend the cubic of the last interval.
    s = s.withColumn("_prevk", F.last(F.when(F.col("_k").isNotNull(), F.col("_before_left")),
                                      ignorenulls=True).over(upto))
    # Interval ends and the position in the interval become columns first, so
    # the cubic below refers to them instead of repeating their expressions.
    s = s.select("*",
                 F.when(F.col("_right").isNull(), F.col("_prevk")).otherwise(F.col("_left")).alias("_L"),
                 F.when(F.col("_right").isNull(), F.col("_left")).otherwise(F.col("_right")).alias("_R"))
    s = s.select("*", (F.col("_R.x") - F.col("_L.x")).alias("_hw"))
    s = s.select("*", ((xk - F.col("_L.x")) / F.col("_hw")).alias("_t"))
    t, h = F.col("_t"), F.col("_hw")
    t2, t3 = t * t, t * t * t
    cubic = ((2 * t3 - 3 * t2 + 1) * F.col("_L.y") + (t3 - 2 * t2 + t) * h * F.col("_L.d")
             + (-2 * t3 + 3 * t2) * F.col("_R.y") + (t3 - t2) * h * F.col("_R.d"))
    filled = F.when(knot, y).when(F.col("_left").isNull(), F.lit(None)).otherwise(cubic)
    return s.withColumn(out, filled.cast("double")).drop(
        "_x", "_p1", "_n1", "_nk", "_p2", "_n2", "_k", "_left", "_right", "_before_left", "_prevk",
        "_L", "_R", "_hw", "_t")


def fill_monthly(monthly: DataFrame, value: str = "area",
                 min_long: int = MIN_LONG_GAP_MONTHS) -> DataFrame:
    """Densify, blank long gaps and PCHIP-fill in one pass over the knots.

    The same result as ``mark_gaps(densify_months(monthly))`` followed by
    ``pchip_fill`` and dropping empty months, computed from the months with a
    value only: their slopes come from neighbouring knots (``lag``/``lead``
    over one ordering), and each knot expands into the months up to the next
    knot, or up to the reservoir's last month after the last knot, where the
    Hermite cubic of the interval is evaluated. Runs of ``min_long`` or more
    empty months stay empty. Columns fid, time, area (nulls dropped, negative
    values kept).
    """
    ends = monthly.withColumn("_end", F.max("time").over(Window.partitionBy("fid")))
    knots = ends.filter(F.col(value).isNotNull()).select(
        "fid", "time", "_end", F.col(value).alias("_y"),
        F.unix_date(timefn.ts_to_date(F.col("time"))).cast("double").alias("_x"))
    w = Window.partitionBy("fid").orderBy("time")
    k = knots.select(
        "*", F.count("*").over(Window.partitionBy("fid")).alias("_nk"),
        F.lag("_x").over(w).alias("_px"), F.lag("_y").over(w).alias("_py"),
        F.lag("_x", 2).over(w).alias("_ppx"), F.lag("_y", 2).over(w).alias("_ppy"),
        F.lead("_x").over(w).alias("_nx"), F.lead("_y").over(w).alias("_ny"),
        F.lead("_x", 2).over(w).alias("_nnx"), F.lead("_y", 2).over(w).alias("_nny"))
    y, xk = F.col("_y"), F.col("_x")
    hp, hn = xk - F.col("_px"), F.col("_nx") - xk
    sp, sn = (y - F.col("_py")) / hp, (F.col("_ny") - y) / hn
    w1, w2 = 2 * hn + hp, hn + 2 * hp
    interior = F.when(sp * sn <= 0, F.lit(0.0)).otherwise((w1 + w2) / (w1 / sp + w2 / sn))
    h1f = F.col("_nnx") - F.col("_nx")
    h1l = F.col("_px") - F.col("_ppx")
    slope = (F.when(F.col("_nk") == 2, F.when(F.col("_px").isNull(), sn).otherwise(sp))
             .when(F.col("_px").isNull(), _edge_slope(hn, h1f, sn, (F.col("_nny") - F.col("_ny")) / h1f))
             .when(F.col("_nx").isNull(), _edge_slope(hp, h1l, sp, (F.col("_py") - F.col("_ppy")) / h1l))
             .otherwise(interior))
    k = k.select("fid", "time", "_end", "_nk", "_x", "_y", "_px", "_py", "_nx", "_ny",
                 F.when(F.col("_nk") >= 2, slope).alias("_d"))
    k = k.select("*", F.lead("_d").over(w).alias("_nd"), F.lag("_d").over(w).alias("_pd"),
                 F.lead("time").over(w).alias("_next"))
    # Months this knot covers: itself and the empty months up to the next knot,
    # or, for the last knot, up to the reservoir's last month.
    last_covered = F.coalesce(F.add_months(timefn.ts_to_date(F.col("_next")), -1),
                              timefn.ts_to_date(F.col("_end")))
    run = (timefn.month_index(F.coalesce(F.col("_next"), F.col("_end"))) - timefn.month_index(F.col("time"))
           - F.when(F.col("_next").isNotNull(), 1).otherwise(0))
    covered = k.select(
        "*", run.alias("_run"),
        F.explode(F.sequence(timefn.ts_to_date(F.col("time")), last_covered,
                             F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    # Interval used for a month after this knot: this knot to the next, or,
    # past the last knot, the last interval extended.
    trailing = F.col("_next").isNull()
    lx = F.when(trailing, F.col("_px")).otherwise(F.col("_x"))
    ly = F.when(trailing, F.col("_py")).otherwise(F.col("_y"))
    ld = F.when(trailing, F.col("_pd")).otherwise(F.col("_d"))
    rx = F.when(trailing, F.col("_x")).otherwise(F.col("_nx"))
    ry = F.when(trailing, F.col("_y")).otherwise(F.col("_ny"))
    rd = F.when(trailing, F.col("_d")).otherwise(F.col("_nd"))
    iv = covered.select(
        "fid", "_m", "_y", "_run", "_nk", (F.col("_m") == timefn.ts_to_date(F.col("time"))).alias("_own"),
        F.unix_date(F.col("_m")).cast("double").alias("_xm"),
        lx.alias("_lx"), ly.alias("_ly"), ld.alias("_ld"), rx.alias("_rx"), ry.alias("_ry"), rd.alias("_rd"))
    iv = iv.select("*", (F.col("_rx") - F.col("_lx")).alias("_h"))
    iv = iv.select("*", ((F.col("_xm") - F.col("_lx")) / F.col("_h")).alias("_t"))
    t, h = F.col("_t"), F.col("_h")
    t2, t3 = t * t, t * t * t
    cubic = ((2 * t3 - 3 * t2 + 1) * F.col("_ly") + (t3 - 2 * t2 + t) * h * F.col("_ld")
             + (-2 * t3 + 3 * t2) * F.col("_ry") + (t3 - t2) * h * F.col("_rd"))
    filled = (F.when(F.col("_own"), F.col("_y"))
              .when((F.col("_nk") < 2) | (F.col("_run") >= min_long), F.lit(None))
              .otherwise(cubic))
    out = iv.select("fid", timefn.date_to_ts(F.col("_m")).alias("time"), filled.cast("double").alias(value))
    return out.filter(F.col(value).isNotNull())


def daily_to_monthly(obs: DataFrame, gradient_percentile: float = GRADIENT_PERCENTILE,
                     min_long_gap: int = MIN_LONG_GAP_MONTHS) -> DataFrame:
    """The monthly cleaning chain; columns fid, time (month start), area.

    1. quality filter, area = water_area_filled, time rounded to the UTC day;
    2. drop steps at or above the reservoir's 99th percentile of steps;
    3. centred three-row median (null for the first and last row);
    4. monthly mean by the rounded day's month;
    5. PCHIP over months with values up to the last month with rows; runs of
       12+ empty months are blanked (``fill_monthly``);
    6. negative areas become 0 and empty months are dropped.
    """
    rows = passing_rows(obs).withColumn("_day", timefn.round_to_day("water_area_time"))
    kept = remove_large_gradients(rows, gradient_percentile).drop("diff")
    smoothed = rolling_median3(kept)
    monthly = (smoothed.groupBy("fid", timefn.date_to_ts(F.trunc("_day", "month")).alias("time"))
               .agg(F.avg("median").alias("area")))
    filled = fill_monthly(monthly, min_long=min_long_gap)
    return filled.withColumn("area", F.greatest(F.col("area"), F.lit(0.0)))


def daily_to_monthly_stepwise(obs: DataFrame, gradient_percentile: float = GRADIENT_PERCENTILE,
                              min_long_gap: int = MIN_LONG_GAP_MONTHS) -> DataFrame:
    """``daily_to_monthly`` through the separate steps: every month densified,
    gap runs marked, PCHIP over the dense rows. Slower; states each step."""
    rows = passing_rows(obs).withColumn("_day", timefn.round_to_day("water_area_time"))
    kept = remove_large_gradients(rows, gradient_percentile).drop("diff")
    smoothed = rolling_median3(kept)
    monthly = (smoothed.groupBy("fid", timefn.date_to_ts(F.trunc("_day", "month")).alias("time"))
               .agg(F.avg("median").alias("area")))
    dense = mark_gaps(densify_months(monthly), min_long=min_long_gap)
    filled = pchip_fill(dense, out="_filled")
    result = filled.select(
        "fid", "time", F.when(~F.col("long_gap"), F.col("_filled")).alias("area"))
    return (result.filter(F.col("area").isNotNull())
            .withColumn("area", F.greatest(F.col("area"), F.lit(0.0))))
