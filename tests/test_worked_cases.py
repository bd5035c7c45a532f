"""Worked cases of the cleaning, merging, index and geometry rules, on rows the tests build."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions import distributions, geometry, timefn
from tidemark.operators import merge, quantiles, regions, sequence, stats, timeseries
from tidemark.plans.exports import cloud_adaptive_filter
from tidemark.schemas import OBSERVATIONS

MS_DAY = 86_400_000


def obs_rows(spark, rows):
    """Observation rows from (fid, time_ms, filled, score, fraction, p, batch) tuples."""
    full = [(fid, "L8", 0.1, q, a, fr, p, t, a, b) for fid, t, a, q, fr, p, b in rows]
    return spark.createDataFrame(full, OBSERVATIONS)


def test_round_to_day(spark):
    times = [12 * 3_600_000, MS_DAY + 12 * 3_600_000,
             int(dt.datetime(2020, 1, 31, 12, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    days = [r[0] for r in df.select(timefn.round_to_day("t")).collect()]
    assert days == [dt.date(1970, 1, 1), dt.date(1970, 1, 3), dt.date(2020, 2, 1)]


def test_gradient_cutoff_keeps_small_steps(spark):
    rows = [(1, i * MS_DAY, a, 0.1, 0.1, 0.5, "2021-Q3") for i, a in enumerate([10.0, 11.0, 13.0, 16.0, 116.0])]
    kept = timeseries.remove_large_gradients(timeseries.passing_rows(obs_rows(spark, rows)))
    assert sorted(r.area for r in kept.collect()) == [11.0, 13.0, 16.0]


@pytest.mark.parametrize("areas", [[5.0, 5.0, 5.0, 5.0], [5.0], [5.0, 6.0]])
def test_gradient_cutoff_drops_constant_and_short_series(spark, areas):
    rows = [(1, i * MS_DAY, a, 0.1, 0.1, 0.5, "2021-Q3") for i, a in enumerate(areas)]
    kept = timeseries.remove_large_gradients(timeseries.passing_rows(obs_rows(spark, rows)))
    assert kept.count() == 0


def test_rolling_median(spark):
    rows = [(1, i * MS_DAY, a, 0.1, 0.1, 0.5, "2021-Q3") for i, a in enumerate([1.0, 9.0, 2.0, 8.0])]
    out = timeseries.rolling_median3(timeseries.passing_rows(obs_rows(spark, rows)))
    assert [r.median for r in out.orderBy("water_area_time").collect()] == [None, 2.0, 8.0, None]


def test_neighbours_cross_month_chunks(spark):
    # One row a week over two years: most neighbours sit in another month chunk.
    rows = [(7, i * 7 * MS_DAY, float(i * i % 17), 0.1, 0.1, 0.5, "2021-Q3") for i in range(110)]
    rows += [(8, i * 3 * MS_DAY, float(i), 0.1, 0.1, 0.5, "2021-Q3") for i in range(40)]
    base = timeseries.passing_rows(obs_rows(spark, rows))
    chunked = sequence.with_neighbors(base, ["fid"], ["_chunk"], timeseries.OBSERVATION_ORDER, ["area"])
    w = Window.partitionBy("fid").orderBy(*timeseries.OBSERVATION_ORDER)
    plain = base.select("fid", "water_area_time", F.lag("area").over(w).alias("p"), F.lead("area").over(w).alias("n"))
    got = {(r.fid, r.water_area_time): (r.prev_area, r.next_area) for r in chunked.collect()}
    want = {(r.fid, r.water_area_time): (r.p, r.n) for r in plain.collect()}
    assert got == want


def test_forward_fill_across_chunks(spark):
    df = spark.createDataFrame(
        [(1, 0, 1.0), (1, 1, None), (1, 2, None), (1, 3, 4.0), (1, 4, None), (2, 0, None), (2, 1, 5.0)],
        "fid long, t long, v double").withColumn("_chunk", F.col("t"))
    out = sequence.forward_fill(df, ["fid"], ["_chunk"], ["t"], ["v"])
    got = [(r.fid, r.t, r.v) for r in out.orderBy("fid", "t").collect()]
    assert got == [(1, 0, 1.0), (1, 1, 1.0), (1, 2, 1.0), (1, 3, 4.0), (1, 4, 4.0), (2, 0, None), (2, 1, 5.0)]


def test_grouped_quantile_matches_exact_percentile(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(v)) for g in range(4) for v in rng.normal(g, 1 + g, 50 + 30 * g).round(3)]
    rows += [(9, 1.0)] * 7 + [(10, None)]  # a constant group and an all-null group
    df = spark.createDataFrame(rows, "g long, v double")
    # Without partition coalescing the sort spreads each group over several
    # partitions, so ranks must carry across partition boundaries.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    saved = spark.conf.get(setting)
    try:
        for coalesce in ("false", "true"):
            spark.conf.set(setting, coalesce)
            for q in (0.0, 0.25, 0.5, 0.99, 1.0):
                got = {r.g: r.quantile for r in quantiles.grouped_quantile(df, ["g"], "v", q).collect()}
                want = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", q).alias("p")).collect()
                        if r.p is not None}
                assert got.keys() == want.keys()
                for g in want:
                    assert math.isclose(got[g], want[g], rel_tol=1e-12, abs_tol=1e-12)
    finally:
        spark.conf.set(setting, saved)


def test_per_key_joins_agree_above_and_below_the_broadcast_limit(spark, monkeypatch):
    big = spark.createDataFrame([(k % 3, k % 5, float(k)) for k in range(40)], "g long, c long, v double")
    per_key = spark.createDataFrame([(0, 10.0), (1, 11.0)], "g long, w double")
    want = sorted(big.join(per_key, "g").collect())
    for limit in (0, 500_000):
        monkeypatch.setattr(quantiles, "BROADCAST_PICKS", limit)
        assert sorted(quantiles.join_per_key(big, per_key, ["g"]).select(*want[0].__fields__).collect()) == want
        got = quantiles.attach_per_key(big, per_key, ["g"], ["c"]).select(*want[0].__fields__).collect()
        assert sorted(got) == want
        q = {r.g: r.quantile for r in quantiles.grouped_quantile(big, ["g"], "v", 0.5).collect()}
        assert q == {0: 19.5, 1: 19.0, 2: 20.0}


def test_gap_runs(spark):
    months = [dt.datetime(2000, 1, 1)] + [dt.datetime(2000 + (1 + i) // 12, (1 + i) % 12 + 1, 1) for i in range(11)]
    first_gap = [(1, m, None) for m in months[1:]]
    rows = [(1, dt.datetime(2000, 1, 1), 1.0)] + first_gap + [(1, dt.datetime(2000, 12, 1), 2.0)]
    rows += [(1, dt.datetime(2001 + (i + 1) // 12, (i + 1) % 12 + 1, 1), None) for i in range(11, 23)]
    rows += [(1, dt.datetime(2002, 12, 1), 3.0)]
    df = spark.createDataFrame(rows, "fid long, time timestamp, area double")
    out = timeseries.mark_gaps(df).collect()
    lengths = sorted({r.gap_length for r in out if r.area is None})
    assert lengths == [11, 12]
    assert all(r.long_gap == (r.gap_length >= 12) for r in out)


def test_pchip_fill(spark):
    rows = [(1, dt.datetime(2021, 1, 1), 10.0), (1, dt.datetime(2021, 2, 1), None),
            (1, dt.datetime(2021, 3, 1), 30.0), (1, dt.datetime(2021, 4, 1), 35.0),
            (1, dt.datetime(2021, 5, 1), None)]
    df = spark.createDataFrame(rows, "fid long, time timestamp, area double")
    got = [r.filled for r in timeseries.pchip_fill(df).orderBy("time").collect()]
    assert got[1] == pytest.approx(22.312521, abs=1e-6)
    assert got[4] == pytest.approx(35.558277, abs=1e-6)


def test_pchip_two_knots_is_a_line_and_leading_gap_stays(spark):
    rows = [(1, dt.datetime(2021, 1, 1), None), (1, dt.datetime(2021, 2, 1), 10.0),
            (1, dt.datetime(2021, 3, 1), None), (1, dt.datetime(2021, 4, 1), 20.0)]
    df = spark.createDataFrame(rows, "fid long, time timestamp, area double")
    got = [r.filled for r in timeseries.pchip_fill(df).orderBy("time").collect()]
    assert got[0] is None
    assert got[2] == pytest.approx(10 + 10 * 28 / 59)


def test_cloud_adaptive_cutoff(spark):
    rows = [(1, i * MS_DAY, 100.0, s, 0.1, 0.5, "2021-Q3") for i, s in enumerate([0.1, 0.2, 0.3, 0.4, 0.5])]
    res = spark.createDataFrame([(1, 0.5)], "fid long, cloud_frequency double")
    kept = cloud_adaptive_filter(obs_rows(spark, rows), res)
    assert sorted(r.quality_score for r in kept.collect()) == [0.1, 0.2, 0.3]


def test_merge_carries_last_score(spark):
    hist = obs_rows(spark, [(1, 0, 100.0, 0.2, 0.1, 0.5, "2023-Q4")])
    upd = obs_rows(spark, [(1, MS_DAY, 110.0, None, 0.1, 0.5, "2024-Q1"),
                           (2, MS_DAY, 50.0, None, 0.1, 0.5, "2024-Q1")])
    out = {(r.fid, r.source): r.quality_score for r in merge.merge_update(hist, upd).collect()}
    assert out == {(1, "history"): 0.2, (1, "update"): 0.2, (2, "update"): None}


def test_regional_total_follows_coverage(spark):
    series = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), 1.0), (1, dt.datetime(2020, 2, 1), 2.0),
         (2, dt.datetime(2020, 2, 1), 10.0), (2, dt.datetime(2020, 3, 1), 20.0)],
        "fid long, time timestamp, area double")
    members = spark.createDataFrame([(1, "r", "A"), (2, "r", "A")], "fid long, level string, region_id string")
    got = {r.time.month: (r.area, r.reservoir_count) for r in regions.total_by_region(series, members).collect()}
    assert got == {1: (1.0, 1), 2: (12.0, 2), 3: (20.0, 1)}


def test_standardized_index(spark):
    df = spark.createDataFrame([(1, dt.datetime(y, 1, 1), float(v)) for y, v in [(2001, 1), (2002, 2), (2003, 3)]],
                               "fid long, time timestamp, area double")
    got = [r["index"] for r in stats.standardized_index(df, "fid").orderBy("time").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_qq_positions(spark):
    df = spark.createDataFrame([(1, dt.datetime(y, 5, 1), float(v)) for y, v in [(2001, 3), (2002, 1), (2003, 2)]],
                               "fid long, time timestamp, area double")
    got = sorted(r.empirical for r in stats.qq_positions(df, "fid").collect())
    assert got == [0.0, 0.25, 0.5]


def test_normal_cdf_against_erf(spark):
    xs = [-40.0, -8.0, -3.3, -1.0, -0.1, 0.0, 0.7, 2.5, 7.5, 12.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(distributions.normal_cdf("x")).collect()]
    want = [0.5 * math.erfc(-x / math.sqrt(2)) for x in xs]
    assert got == pytest.approx(want, abs=1e-15)
    assert distributions.normal_ppf_np(np.array([0.975]))[0] == pytest.approx(1.959963985, abs=1e-9)


def test_analysis_scale_and_area(spark):
    df = spark.createDataFrame([(1e6,), (1e8,)], "a double")
    assert [r[0] for r in df.select(geometry.analysis_scale("a")).collect()] == [10.0, 50.0]
    # A 0.01-degree square at the equator with a 0.005-degree square hole.
    sq = [(0.0, 0.0), (0.01, 0.0), (0.01, 0.01), (0.0, 0.01), (0.0, 0.0)]
    hole = [(0.0025, 0.0025), (0.0075, 0.0025), (0.0075, 0.0075), (0.0025, 0.0075), (0.0025, 0.0025)]
    geo = [[[{"lon": x, "lat": y} for x, y in sq], [{"lon": x, "lat": y} for x, y in hole]]]
    shapes = spark.createDataFrame([(1, geo)], "fid long, geometry array<array<array<struct<lon:double,lat:double>>>>")
    area = shapes.select(geometry.area_m2("geometry", F.lit(0.005))).first()[0]
    side = geometry.METRES_PER_DEGREE * 0.01
    assert area == pytest.approx(side * side * 0.75 * math.cos(math.radians(0.005)), rel=1e-9)
    inside = shapes.select(geometry.contains("geometry", F.lit(0.001), F.lit(0.001)),
                           geometry.contains("geometry", F.lit(0.005), F.lit(0.005)),
                           geometry.contains("geometry", F.lit(0.02), F.lit(0.005))).first()
    assert tuple(inside) == (True, False, False)
