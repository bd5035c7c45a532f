"""tidemark: reservoir surface-water monitoring as Spark DataFrame jobs.

The package measures lake and reservoir water area from pixel tables, merges
quarterly observation exports, cleans irregular observations into gap-filled
monthly series, totals them by country, basin and administrative unit, and
derives variability, drought-index and validation summaries.

Subpackages:
    sources    -- reading and writing tables, per-reservoir CSV folders, GeoJSON
    functions  -- column-level helpers (time, geometry, distributions, labels)
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- whole jobs: ``job(spark, tables_dir) -> DataFrame``
    streaming  -- incremental refresh of the monthly series from new files
"""

__version__ = "0.1.0"
