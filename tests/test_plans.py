"""Physical plans: the monthly chain stays in the JVM, spatial joins pair by key."""

import os

import pytest

from tidemark.plans import monthly, regional, spatial

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_chain_has_no_python(spark, data_root):
    plan = _plan(monthly.daily_to_monthly_job(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("job", [spatial.point_in_reservoir_job, spatial.nearest_reservoir_job,
                                 spatial.scene_footprint_pairs_job, spatial.top_scenes_after_job])
def test_spatial_joins_are_keyed(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [n for n in PAIRWISE_NODES if n in plan]


def test_regional_totals_push_filters_and_prune_columns(spark, data_root):
    plan = _plan(regional.country_basin_totals_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(basin_id)" in plan or "isnotnull(basin_id" in plan
    scan = [line for line in plan.splitlines() if "observations.parquet" in line][0]
    assert "ndwi_threshold" not in scan and "mission" not in scan
