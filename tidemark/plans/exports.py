"""Jobs on export batches: merging, de-duplicating, checking and reporting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import timefn
from tidemark.operators import merge, quality
from tidemark.operators.quantiles import grouped_quantile, join_per_key
from tidemark.plans.common import observations
from tidemark.schemas import OBSERVATION_COLUMNS, OBSERVATION_FILE_COLUMNS, OBSERVATIONS
from tidemark.session import scratch_path
from tidemark.sources import keyed_files, sinks
from tidemark.sources.tables import read_table


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observation_updates")


def quarterly_export_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History plus the new quarterly batch, blanks carried forward per reservoir."""
    return merge.merge_update(observations(spark, tables_dir), updates(spark, tables_dir))


def _ffill_sql(c: str) -> str:
    return (f"coalesce({c}, last_value({c} IGNORE NULLS) OVER (PARTITION BY fid ORDER BY src, batch, "
            f"water_area_time, mission NULLS FIRST, ndwi_threshold NULLS FIRST, quality_score NULLS FIRST, "
            f"water_area_filled NULLS FIRST, water_area_filled_fraction NULLS FIRST, "
            f"water_area_p NULLS FIRST, water_area_value NULLS FIRST "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}")


QUARTERLY_EXPORT_MERGE_SQL = f"""
WITH u AS (
    SELECT *, 0 AS src, 'history' AS source FROM observations
    UNION ALL
    SELECT *, 1 AS src, 'update' AS source FROM observation_updates
)
SELECT fid, {_ffill_sql('mission')}, {_ffill_sql('ndwi_threshold')}, {_ffill_sql('quality_score')},
       {_ffill_sql('water_area_filled')}, {_ffill_sql('water_area_filled_fraction')},
       {_ffill_sql('water_area_p')}, water_area_time, {_ffill_sql('water_area_value')}, batch, source
FROM u
"""


def dedupe_overlapping_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per reservoir and time across batches, newest batch first."""
    rows = observations(spark, tables_dir).unionByName(updates(spark, tables_dir))
    return merge.newest_per_time(rows).select(*OBSERVATION_COLUMNS)


DEDUPE_OVERLAPPING_EXPORTS_SQL = """
SELECT fid, mission, ndwi_threshold, quality_score, water_area_filled, water_area_filled_fraction,
       water_area_p, water_area_time, water_area_value, batch
FROM (
    SELECT *, row_number() OVER (PARTITION BY fid, water_area_time
        ORDER BY batch DESC NULLS LAST, quality_score ASC NULLS LAST,
                 water_area_filled ASC NULLS LAST, mission ASC NULLS LAST) AS rn
    FROM (SELECT * FROM observations UNION ALL SELECT * FROM observation_updates)
) WHERE rn = 1
"""


def observation_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, reservoirs and time span of each export batch."""
    return merge.inventory(observations(spark, tables_dir))


OBSERVATION_INVENTORY_SQL = """
SELECT batch, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM observations o2 WHERE o2.batch IS NOT DISTINCT FROM o.batch)) AS n_distinct,
       count(DISTINCT fid) AS n_fids,
       epoch_ms(min(water_area_time)) AS min_time, epoch_ms(max(water_area_time)) AS max_time
FROM observations o GROUP BY batch
"""


def validate_observation_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history and update row with the first export-schema test it fails."""
    both = (observations(spark, tables_dir).withColumn("source", F.lit("history"))
            .unionByName(updates(spark, tables_dir).withColumn("source", F.lit("update"))))
    return both.select("source", "fid", "water_area_time", "batch",
                       merge.export_check_reason().alias("reason"))


VALIDATE_OBSERVATION_EXPORTS_SQL = """
WITH u AS (
    SELECT *, 'history' AS source FROM observations
    UNION ALL SELECT *, 'update' AS source FROM observation_updates
)
SELECT source, fid, water_area_time, batch,
    CASE WHEN water_area_time IS NULL THEN 'no_time'
         WHEN mission IS NULL OR mission NOT IN ('L4', 'L5', 'L7', 'L8', 'L9', 'S2') THEN 'bad_mission'
         WHEN water_area_value IS NULL OR water_area_filled IS NULL OR water_area_value < 0
              OR water_area_filled < 0 OR water_area_value > water_area_filled THEN 'bad_area'
         WHEN water_area_filled_fraction IS NULL OR water_area_filled_fraction < 0
              OR water_area_filled_fraction > 1 THEN 'bad_fraction'
         WHEN water_area_p IS NULL OR NOT (water_area_p = 101 OR (water_area_p >= 0 AND water_area_p <= 1)) THEN 'bad_p'
    END AS reason
FROM u
"""


def write_checked_exports(checked: DataFrame, rows: DataFrame, history_path: str,
                          quarantine_path: str) -> None:
    """Good rows to the history table, failing rows with their reason to quarantine.

    ``checked`` is ``rows`` with a ``reason`` column (see ``export_check_reason``).
    """
    del rows
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(history_path)
    checked.filter(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)


def check_exports(rows: DataFrame) -> DataFrame:
    """Observation rows with the first failing export-schema test as ``reason``."""
    return rows.withColumn("reason", merge.export_check_reason())


def coverage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every catalogue or observed reservoir: ok, empty, missing, orphan."""
    obs = observations(spark, tables_dir)
    per = obs.groupBy("fid").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.coalesce(quality.quality_predicate(), F.lit(False))).alias("n_valid"),
        timefn.ms_to_ts(F.min("water_area_time")).alias("first_time"),
        timefn.ms_to_ts(F.max("water_area_time")).alias("last_time"))
    cat = read_table(spark, tables_dir, "reservoirs").select("fid").distinct().withColumn("_cat", F.lit(True))
    both = cat.join(per, on="fid", how="full")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("long")
    n_valid = F.coalesce("n_valid", F.lit(0)).cast("long")
    status = (F.when(F.col("_cat").isNull(), "orphan").when(n_rows == 0, "missing")
              .when(n_valid == 0, "empty").otherwise("ok"))
    return both.select("fid", status.alias("status"), n_rows.alias("n_rows"), n_valid.alias("n_valid"),
                       "first_time", "last_time")


COVERAGE_REPORT_SQL = """
WITH per AS (
    SELECT fid, count(*) AS n_rows,
           count(*) FILTER (WHERE water_area_filled_fraction < 0.3 AND quality_score < 0.3 AND water_area_p < 0.99) AS n_valid,
           epoch_ms(min(water_area_time)) AS first_time, epoch_ms(max(water_area_time)) AS last_time
    FROM observations GROUP BY fid
),
cat AS (SELECT DISTINCT fid FROM reservoirs)
SELECT coalesce(cat.fid, per.fid) AS fid,
       CASE WHEN cat.fid IS NULL THEN 'orphan' WHEN coalesce(n_rows, 0) = 0 THEN 'missing'
            WHEN coalesce(n_valid, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_valid, 0) AS n_valid, first_time, last_time
FROM cat FULL OUTER JOIN per ON cat.fid = per.fid
"""


def missing_output_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue reservoirs with no observation at all, to be rerun."""
    cat = read_table(spark, tables_dir, "reservoirs").select("fid").distinct()
    seen = observations(spark, tables_dir).select("fid")
    return cat.join(seen, on="fid", how="left_anti").select(F.col("fid").alias("missing"))


MISSING_OUTPUT_IDS_SQL = """
SELECT DISTINCT fid AS missing FROM reservoirs WHERE fid NOT IN (SELECT fid FROM observations WHERE fid IS NOT NULL)
"""


# Cloud-adaptive quantile level: q = 1 - (min(cloud_frequency, 0.9) - 0.05), at most 1.
CLOUD_CAP = 0.9
CLOUD_OFFSET = 0.05
CLOUD_MAX_FILLED_FRACTION = 0.5


def cloud_quantile_level(cloud_frequency):
    c = F.col(cloud_frequency) if isinstance(cloud_frequency, str) else cloud_frequency
    return F.least(F.lit(1.0), 1 - (F.least(c, F.lit(CLOUD_CAP)) - CLOUD_OFFSET))


def cloud_adaptive_filter(obs: DataFrame, reservoirs: DataFrame) -> DataFrame:
    """Keep rows under the reservoir's quality-score cutoff, the linear
    q-quantile of all its scores, q set by its cloud frequency."""
    levels = (reservoirs.filter(F.col("cloud_frequency").isNotNull())
              .select("fid", cloud_quantile_level("cloud_frequency").alias("_q")))
    scored = join_per_key(obs, levels, ["fid"])
    cutoff = grouped_quantile(scored, ["fid"], "quality_score", "_q", name="_cutoff")
    return (join_per_key(scored, cutoff.select("fid", "_cutoff"), ["fid"])
            .filter((F.col("water_area_filled_fraction") < CLOUD_MAX_FILLED_FRACTION)
                    & (F.col("quality_score") < F.col("_cutoff")))
            .select(*OBSERVATION_COLUMNS))


def cloud_adaptive_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations under each reservoir's cloud-adaptive quality-score cutoff."""
    return cloud_adaptive_filter(observations(spark, tables_dir),
                                 read_table(spark, tables_dir, "reservoirs"))


CLOUD_ADAPTIVE_FILTER_SQL = """
WITH lv AS (
    SELECT fid, least(1.0, 1 - (least(cloud_frequency, 0.9) - 0.05)) AS q
    FROM reservoirs WHERE cloud_frequency IS NOT NULL
),
s AS (
    SELECT o.fid, o.quality_score AS v, lv.q,
           row_number() OVER (PARTITION BY o.fid ORDER BY o.quality_score) - 1 AS r,
           count(*) OVER (PARTITION BY o.fid) AS n
    FROM observations o JOIN lv USING (fid) WHERE o.quality_score IS NOT NULL
),
t AS (
    SELECT fid,
        max(CASE WHEN r = floor(q * (n - 1)) THEN v END)
        + (max(q * (n - 1)) - max(floor(q * (n - 1))))
          * (max(CASE WHEN r = ceil(q * (n - 1)) THEN v END) - max(CASE WHEN r = floor(q * (n - 1)) THEN v END)) AS cutoff
    FROM s GROUP BY fid
)
SELECT o.* FROM observations o JOIN t USING (fid)
WHERE o.water_area_filled_fraction < 0.5 AND o.quality_score < t.cutoff
"""


def observation_csv_roundtrip_job(spark: SparkSession, tables_dir: str,
                                  folder: str | None = None) -> DataFrame:
    """Write the history as one CSV per reservoir, then read the folder back
    with ids from the file names.

    ``folder`` defaults to a new folder under the session's checkpoint folder.
    """
    folder = folder or scratch_path(spark, f"observation-csv-{uuid.uuid4().hex}")
    export_observation_csv(observations(spark, tables_dir), folder)
    return read_observation_csv(spark, folder)


def export_observation_csv(obs: DataFrame, folder: str) -> None:
    """One ``<7-digit id>.csv`` per reservoir with rows, in time order."""
    order = ["water_area_time", "batch", "mission"]
    keyed_files.write_per_id_csv(obs, folder, "fid", OBSERVATION_FILE_COLUMNS, order)


def missing_from_folder(spark: SparkSession, reservoirs: DataFrame, folder: str) -> DataFrame:
    """Catalogue reservoirs with no usable file in a per-reservoir CSV folder.

    Only the folder listing is read (names and sizes). A zero-byte file
    counts as missing, since no exporter writes one on success (the listing
    leaves such files out); a file with a header and no rows is an empty
    series and counts as present.
    """
    present = keyed_files.list_id_files(spark, folder).select("fid")
    return (reservoirs.select("fid").distinct().join(present, on="fid", how="left_anti")
            .select(F.col("fid").alias("missing")))


def read_observation_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a per-reservoir CSV folder into the observation schema."""
    rows = keyed_files.read_per_id_csv(spark, folder, "fid", OBSERVATIONS)
    return rows.select(*OBSERVATION_COLUMNS)


OBSERVATION_CSV_ROUNDTRIP_SQL = "SELECT * FROM observations"


def reservoir_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label 'name, name_en country' of each reservoir, blanks as ''."""
    res = read_table(spark, tables_dir, "reservoirs").select("fid", "name", "name_en")
    countries = (read_table(spark, tables_dir, "reservoir_regions")
                 .select("fid", F.coalesce("country_na", F.lit("")).alias("_country")).distinct())
    joined = res.join(countries, on="fid", how="left")
    label = F.concat(F.coalesce("name", F.lit("")), F.lit(", "), F.coalesce("name_en", F.lit("")),
                     F.lit(" "), F.coalesce("_country", F.lit("")))
    return joined.select("fid", label.alias("label"))


RESERVOIR_LABELS_SQL = """
WITH c AS (SELECT DISTINCT fid, coalesce(country_na, '') AS country FROM reservoir_regions)
SELECT r.fid, coalesce(r.name, '') || ', ' || coalesce(r.name_en, '') || ' ' || coalesce(c.country, '') AS label
FROM reservoirs r LEFT JOIN c USING (fid)
"""

# Areas closer than this to the last release, in m2, are unchanged.
UNCHANGED_M2 = 1.0


def release_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reservoir month whose area the quarterly update adds or revises, to be checked before a release.

    Blanks are only ever filled from earlier rows, and the history comes before the update, so the merged rows of the
    history are those of the last release.
    """
    merged = merge.merge_update(observations(spark, tables_dir), updates(spark, tables_dir))
    before = F.avg(F.when(F.col("source") == "history", F.col("water_area_filled")))
    months = quality.filter_quality(merged).groupBy("fid", timefn.month_start("water_area_time").alias("time")).agg(
        before.alias("area_before"), F.avg("water_area_filled").alias("area_after"))
    change = F.when(F.col("area_before").isNull(), "new").when(
        F.abs(F.col("area_after") - F.col("area_before")) > UNCHANGED_M2, "revised")
    return months.withColumn("change", change).filter(F.col("change").isNotNull() & F.col("area_after").isNotNull())


RELEASE_CHANGES_SQL = "WITH m AS (" + QUARTERLY_EXPORT_MERGE_SQL + """),
p AS (
    SELECT *, date_trunc('month', epoch_ms(water_area_time)) AS time FROM m
    WHERE quality_score < 0.3 AND water_area_filled_fraction < 0.3 AND water_area_p < 0.99
),
a AS (
    SELECT fid, time, avg(water_area_filled) FILTER (WHERE source = 'history') AS area_before,
           avg(water_area_filled) AS area_after
    FROM p GROUP BY fid, time
)
SELECT *, CASE WHEN area_before IS NULL THEN 'new' ELSE 'revised' END AS change
FROM a WHERE area_before IS NULL OR abs(area_after - area_before) > 1
"""


def remeasurement_orders(reservoirs: DataFrame, rows: DataFrame) -> DataFrame:
    """Every longest run of months without an observation, per catalogue reservoir: fid, start_time, stop_time, months.

    The period is that of all ``rows``. Each reservoir gets a mark just outside either end of it, so a run is simply the
    distance between two neighbouring months that have rows.
    """
    months = rows.select("fid", timefn.month_key("water_area_time").alias("month")).distinct()
    first, last = months.agg(F.min("month"), F.max("month")).first()
    catalogue = reservoirs.select("fid").distinct()
    ends = catalogue.select("fid", F.explode(F.array(F.lit(first) - 1, F.lit(last) + 1)).alias("month"))
    marks = months.join(catalogue, on="fid", how="left_semi").unionByName(ends)
    following = F.lead("month").over(Window.partitionBy("fid").orderBy("month"))
    runs = marks.withColumn("months", (following - F.col("month") - 1).cast("int")).filter("months > 0")

    def start_of(month: F.Column) -> F.Column:
        return timefn.date_to_ts(F.add_months(F.lit("1970-01-01").cast("date"), month.cast("int")))

    return runs.select("fid", start_of(F.col("month") + 1).alias("start_time"),
                       start_of(F.col("month") + 1 + F.col("months")).alias("stop_time"), "months")


def remeasurement_orders_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Orders to measure every stretch of months that has no observation after the update, written as a table.

    The table goes to ``path``, by default a new folder below the shared checkpoint folder.
    """
    path = path or scratch_path(spark, f"orders-{uuid.uuid4().hex}")
    rows = observations(spark, tables_dir).unionByName(updates(spark, tables_dir))
    sinks.write_table(remeasurement_orders(read_table(spark, tables_dir, "reservoirs"), rows), path)
    return spark.read.parquet(path)


REMEASUREMENT_ORDERS_SQL = """
WITH m AS (
    SELECT DISTINCT fid, date_trunc('month', epoch_ms(water_area_time)) AS time
    FROM (SELECT fid, water_area_time FROM observations UNION ALL SELECT fid, water_area_time FROM observation_updates)
),
every AS (
    SELECT DISTINCT r.fid, CAST(t AS TIMESTAMP) AS time
    FROM reservoirs r, generate_series((SELECT min(time) FROM m), (SELECT max(time) FROM m), INTERVAL 1 MONTH) g(t)
),
gaps AS (
    SELECT fid, time, time - to_months(CAST(row_number() OVER (PARTITION BY fid ORDER BY time) AS INTEGER)) AS run
    FROM every ANTI JOIN m USING (fid, time)
)
SELECT fid, min(time) AS start_time, max(time) + INTERVAL 1 MONTH AS stop_time, CAST(count(*) AS INTEGER) AS months
FROM gaps GROUP BY fid, run
"""
