"""Intermediate tables of the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidemark.session import scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet below the shared checkpoint folder and go on from there.

    What follows reads only the columns it needs, and a lost executor repeats nothing that came before.
    """
    path = scratch_path(rows.sparkSession, f"table-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
