"""Incremental refresh: resume after a stop, replayed batches, merged table."""

import glob
import os
import shutil
import tempfile

from tests.compare import assert_same
from tidemark.operators import merge, timeseries
from tidemark.sources.tables import read_table
from tidemark.streaming import refresh


def test_refresh_resumes_and_ignores_replays(spark, data_root):
    tables = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="tidemark-refresh-")
    staging, updates_dir, state_dir = (os.path.join(work, d) for d in ("staging", "updates", "state"))
    history = read_table(spark, tables, "observations")
    updates = read_table(spark, tables, "observation_updates")
    updates.repartitionByRange(3, "water_area_time").write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    assert len(files) >= 2
    os.makedirs(updates_dir)

    # First run sees one file and stops; the second resumes from the checkpoint.
    shutil.copy(files[0], updates_dir)
    refresh.run_refresh(spark, history, updates_dir, state_dir, max_files_per_trigger=1).awaitTermination()
    for f in files[1:]:
        shutil.copy(f, updates_dir)
    refresh.run_refresh(spark, history, updates_dir, state_dir, max_files_per_trigger=1).awaitTermination()

    full_merge = merge.merge_update(history, updates)
    want_monthly = timeseries.monthly_mean(full_merge).select("fid", "time", "area").toPandas()
    assert_same(refresh.current_monthly(history, state_dir).toPandas(), want_monthly)
    assert_same(refresh.current_merged(history, state_dir).toPandas(), full_merge.toPandas())

    # Replaying the first batch leaves the result as it was.
    refresh.process_batch(refresh.RefreshState.open(history, state_dir), spark.read.parquet(files[0]), 0)
    assert_same(refresh.current_monthly(history, state_dir).toPandas(), want_monthly)


def test_a_batch_reads_and_writes_only_its_buckets(spark, data_root, tmp_path, monkeypatch):
    tables = os.path.join(data_root, "odd")
    history = read_table(spark, tables, "observations")
    updates = read_table(spark, tables, "observation_updates")
    state = refresh.RefreshState.open(history, str(tmp_path), buckets=7)
    one = updates.filter(updates.fid == updates.select("fid").first().fid)
    read = []
    plain = refresh.RefreshState.read

    def noted(self, table, buckets=None, before=float("inf")):
        rows = plain(self, table, buckets, before)
        read.extend(rows.inputFiles())
        return rows

    monkeypatch.setattr(refresh.RefreshState, "read", noted)
    refresh.process_batch(state, one, 0)
    assert len({os.path.basename(os.path.dirname(path)) for path in read}) == 1
    assert len(glob.glob(f"{state.versions('merged')[0]}/bucket=*")) == 1

    # A write that was cut off before its end doesn't count, and the batch can be done again.
    monkeypatch.undo()
    torn = os.path.join(state.folder, "monthly", "1.cut-off")
    shutil.copytree(state.versions("monthly")[0], torn, ignore=shutil.ignore_patterns("_SUCCESS"))
    refresh.process_batch(state, updates, 1)
    both = merge.merge_update(history, one.unionByName(updates))
    assert_same(refresh.current_merged(history, str(tmp_path)).toPandas(), both.toPandas())
    assert_same(refresh.current_monthly(history, str(tmp_path)).toPandas(),
                timeseries.monthly_mean(both).select("fid", "time", "area").toPandas())

    # Series of a few reservoirs come from their buckets only.
    fids = [row.fid for row in both.select("fid").distinct().orderBy("fid").limit(2).collect()]
    few = refresh.current_monthly(history, str(tmp_path), fids)
    assert {row.fid for row in few.select("fid").distinct().collect()} <= set(fids)
    assert len({os.path.dirname(path) for path in few.inputFiles()}) <= 2


def test_a_batch_writes_no_history_again(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    history, updates = (read_table(spark, tables, name) for name in ("observations", "observation_updates"))
    state = refresh.RefreshState.open(history, str(tmp_path), buckets=3)
    refresh.process_batch(state, updates, 0)
    written = spark.read.parquet(state.versions("merged")[0])
    assert {row.source for row in written.select("source").distinct().collect()} == {"update"}
    assert_same(refresh.current_merged(history, str(tmp_path)).toPandas(), merge.merge_update(history, updates).toPandas())


def test_rows_are_computed_once_when_written(spark, data_root, tmp_path):
    history = read_table(spark, os.path.join(data_root, "odd"), "observations")
    computed = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame

    state = refresh.RefreshState(spark, str(tmp_path), 3)
    state.write("history", refresh.BASE, history.mapInPandas(counted, history.schema))
    assert computed.value == history.count() == state.read("history").count()
    for path in tmp_path.rglob("part-*.parquet"):
        fids = [row.fid for row in spark.read.parquet(str(path)).select("fid").collect()]
        assert fids == sorted(fids, key=lambda fid: (fid is not None, fid))
