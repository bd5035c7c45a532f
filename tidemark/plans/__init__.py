"""Whole jobs over a folder of tables.

Each job is ``job(spark, tables_dir) -> DataFrame``: it reads the tables it
needs from ``tables_dir`` and returns the result lazily. Where a job's result
can be stated in SQL, the module keeps that SQL beside it as a constant; the
tests run it in DuckDB over the same Parquet files and compare.
"""
