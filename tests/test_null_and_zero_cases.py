"""Cells and rows with values that ordinary tables seldom hold."""

from pyspark.sql import functions as F

from tidemark.operators.sequence import forward_fill
from tidemark.plans.raster import scene_wet_area_fixed_job
from tidemark.plans.spatial import top_scenes_after_job


def test_forward_fill_with_null_chunks(spark):
    rows = spark.createDataFrame([(1, None, 1, 5.0), (1, "b", 2, None), (1, None, 0, None)],
                                 "fid int, batch string, t int, v double")
    found = {r["t"]: r["v"] for r in forward_fill(rows, ["fid"], ["batch"], ["t"], ["v"]).collect()}
    assert found == {0: None, 1: 5.0, 2: 5.0}


def test_wet_area_of_cells_whose_bands_cancel_out(spark, sf0001, tmp_path):
    for name in ("scenes", "grid_layers"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    pixels = spark.read.parquet(f"{sf0001}/scene_pixels.parquet")
    # Made-up reflectances that add up to zero.
    changed = pixels.withColumns({"green": F.lit(-0.2), "nir": F.lit(0.2), "swir": F.lit(0.2)})
    changed.write.parquet(str(tmp_path / "scene_pixels.parquet"))
    assert scene_wet_area_fixed_job(spark, str(tmp_path)).where("water_area != 0").count() == 0


def test_scene_window_is_the_same_in_every_time_zone(spark, sf0001):
    before = {tuple(r) for r in top_scenes_after_job(spark, sf0001).select("fid", "scene_rank", "scene_id").collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {tuple(r) for r in top_scenes_after_job(spark, sf0001).select("fid", "scene_rank", "scene_id").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
