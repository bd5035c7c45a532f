"""Take in quarterly update files as they arrive and rebuild what they touch.

The state folder keeps the raw history, its last known values, the raw updates,
the merged rows and the monthly series, each dealt into buckets by reservoir. A file source
(``readStream``) watches the update folder, and every micro-batch runs in
``foreachBatch``:

1. it stores its raw rows;
2. in the buckets it touches, it merges the reservoirs it touches anew: every
   stored update row after the history's last known values, blanks carried
   forward (``operators.merge.merge_update``). Updates follow the history, so the
   merged rows of the history stay as they were written at the start;
3. it writes a new version of these buckets, in which the other reservoirs keep
   their rows.

So a batch reads and writes its own buckets only, and a reader takes one version
of each bucket, the newest, however many batches there were (of merged rows, also
those of the history). The gradient and
fill steps depend on a reservoir's whole history, so a touched reservoir is
always rebuilt in full, never patched.

Every attempt to write goes to a folder of its own and counts only when it is
complete, so a stop at any point, a retry or a replayed batch changes nothing.
Progress lives in the query's checkpoint folder; with
``trigger(availableNow=True)`` the refresh takes in everything present and stops.
Folders of older versions may be deleted at any time, except those of
``history`` and ``updates``.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import merge, timeseries
from tidemark.operators.quality import filter_ids
from tidemark.operators.quantiles import join_per_key
from tidemark.schemas import OBSERVATION_COLUMNS, OBSERVATIONS
from tidemark.session import materialize
from tidemark.sources import sinks

#: History rows of a bucket, and most buckets.
BUCKET_ROWS, MOST_BUCKETS = 1_000_000, 4096
#: The version that the history alone gives, before any batch.
BASE = -1
#: Order of the rows in the files of each table.
ORDER = {"history": "water_area_time", "known": "water_area_time", "updates": "water_area_time", "merged": "water_area_time", "monthly": "time"}


def _folders(path: str) -> list[str]:
    """Names of the folders in ``path``, none if it doesn't exist."""
    from pyarrow import fs
    filesystem, root = fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    found = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    return sorted(info.base_name for info in found if info.type == fs.FileType.Directory)


def _is_complete(path: str) -> bool:
    """Whether Spark finished writing ``path``."""
    from pyarrow import fs
    filesystem, root = fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    return filesystem.get_file_info(f"{root}/_SUCCESS").type == fs.FileType.File


class RefreshState:
    """The tables of a refresh, in versions of buckets: ``<table>/<batch>.<attempt>/bucket=<number>``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    @classmethod
    def open(cls, history: DataFrame, state_dir: str, buckets: int | None = None) -> RefreshState:
        """The state in ``state_dir``, begun from ``history`` if there is none.

        The number of buckets is part of the folder's name, and stays as it was when the state was begun.
        """
        spark = history.sparkSession
        for name in _folders(state_dir):
            if name.startswith("buckets="):
                state = cls(spark, os.path.join(state_dir, name), int(name.split("=")[1]))
                if state.versions("monthly"):
                    return state
        buckets = buckets or max(1, min(MOST_BUCKETS, math.ceil(history.count() / BUCKET_ROWS)))
        state = cls(spark, os.path.join(state_dir, f"buckets={buckets}"), buckets)
        state.write("history", BASE, history.select(*OBSERVATION_COLUMNS))
        kept = state.read("history")
        state.write("known", BASE, merge.last_known(kept))
        state.write("merged", BASE, merge.merge_update(kept, kept.limit(0)))
        state.write("monthly", BASE, timeseries.monthly_mean(state.read("merged")).select("fid", "time", "area"))
        return state

    def versions(self, table: str) -> dict[int, str]:
        """One complete folder for each batch that ``table`` has, oldest first."""
        found = {}
        for name in _folders(os.path.join(self.folder, table)):
            path = os.path.join(self.folder, table, name)
            if _is_complete(path):
                found.setdefault(int(name.split(".")[0]), path)
        return dict(sorted(found.items()))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("fid"), F.lit(self.buckets)).cast("int")

    def buckets_of(self, fids: Iterable[int]) -> set[str]:
        ids = self.spark.createDataFrame([(fid,) for fid in fids], "fid long")
        return {f"bucket={row.bucket}" for row in ids.select(self.bucket().alias("bucket")).distinct().collect()}

    def write(self, table: str, batch_id: int, rows: DataFrame) -> None:
        """Write a version. Its rows are computed once; Spark splits buckets that are too large for a task."""
        dealt = rows.withColumn("bucket", self.bucket())
        sinks.write_series_per_key(dealt, os.path.join(self.folder, table, f"{batch_id}.{uuid.uuid4().hex}"),
                                   ["bucket"], ["fid", ORDER[table]], fmt="parquet", files_in_order=False)

    def read(self, table: str, buckets: Iterable[str] | None = None, before: float = math.inf) -> DataFrame:
        """The rows of ``buckets`` (all by default) as they were before batch ``before``.

        The newest version of each bucket holds all its rows; of the updates, every version adds rows. Merged rows of
        the history are in the base version only, and the newest one adds those of the updates.
        """
        newest: dict[str, list[str]] = {}
        versions = self.versions(table)
        for batch_id, path in versions.items():
            for bucket in _folders(path) if batch_id < before else []:
                if buckets is None or bucket in buckets:
                    earlier = newest.get(bucket, []) if table in ("updates", "merged") else []
                    if table == "merged":
                        earlier = [kept for kept in earlier if kept.startswith(f"{versions[BASE]}/")]
                    newest[bucket] = [*earlier, os.path.join(path, bucket)]
        schema = self.spark.read.parquet(next(iter(versions.values()))).drop("bucket").schema
        paths = [path for paths in newest.values() for path in paths]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def process_batch(state: RefreshState, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch and rebuild the reservoirs it touches; a batch that was finished before is left alone."""
    if batch_id in state.versions("monthly"):
        return
    if batch_id not in state.versions("updates"):
        state.write("updates", batch_id, batch.select(*OBSERVATION_COLUMNS))
    stored = state.versions("updates")[batch_id]
    buckets = set(_folders(stored))
    if not buckets:
        return
    # One row per reservoir: broadcast when small, so that buckets are filtered where they lie.
    touched = materialize(state.spark.read.parquet(stored).select("fid").distinct())
    known, updates = (join_per_key(rows, touched, ["fid"], how="left_semi") for rows in (
        state.read("known", buckets), state.read("updates", buckets, before=batch_id + 1)))
    if batch_id not in state.versions("merged"):
        earlier = state.read("merged", buckets, before=batch_id).where("source = 'update'")
        merged = merge.merge_update(known, updates).where("source = 'update'")
        state.write("merged", batch_id, join_per_key(earlier, touched, ["fid"], how="left_anti").unionByName(merged))
    rebuilt = join_per_key(state.read("merged", buckets, before=batch_id + 1), touched, ["fid"], how="left_semi")
    others = join_per_key(state.read("monthly", buckets, before=batch_id), touched, ["fid"], how="left_anti")
    state.write("monthly", batch_id, others.unionByName(timeseries.monthly_mean(rebuilt).select("fid", "time", "area")))


def run_refresh(spark: SparkSession, history: DataFrame, updates_dir: str, state_dir: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the refresh of ``state_dir`` from files in ``updates_dir``.

    Returns the streaming query; with ``available_now`` it stops by itself
    once the files present at start are taken in.
    """
    state = RefreshState.open(history, state_dir)
    reader = spark.readStream.schema(OBSERVATIONS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(updates_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, batch_id: process_batch(state, batch, batch_id))
              .option("checkpointLocation", os.path.join(state_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _current(history: DataFrame, state_dir: str, table: str, fids: Iterable[int] | None) -> DataFrame:
    state = RefreshState.open(history, state_dir)
    fids = None if fids is None else list(fids)
    return filter_ids(state.read(table, None if fids is None else state.buckets_of(fids)), fids)


def current_merged(history: DataFrame, state_dir: str, fids: Iterable[int] | None = None) -> DataFrame:
    """The merged history now, of all reservoirs or of ``fids``, whose buckets alone are read.

    Column ``source`` tells rows of the history from updates.
    """
    return _current(history, state_dir, "merged", fids)


def current_monthly(history: DataFrame, state_dir: str, fids: Iterable[int] | None = None) -> DataFrame:
    """Monthly means of the merged history now, of all reservoirs or of ``fids``: fid, time, area."""
    return _current(history, state_dir, "monthly", fids)
