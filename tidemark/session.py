"""Session settings the jobs rely on.

All calendar logic in the package is computed from epoch values and is
independent of the session time zone; ``UTC`` is still pinned so that
timestamps display as the UTC instants they stand for.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage and is read as is.
    Only when it is unset (a local session, as in tests) is a fresh folder made
    under the system temporary directory and registered on the session.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    folder = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for intermediate tables inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, name)


def ship_functions() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions of the package are pickled by value, so ``mapInPandas`` and
    ``applyInPandas`` work on executors that only have PySpark, pandas and
    NumPy. Installing the package on the executors (or ``--py-files``) works
    as well and makes this a no-op in effect.
    """
    import tidemark
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(tidemark)


def materialize(df, spark: SparkSession | None = None):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where one intermediate result feeds several branches of a plan, so
    its lineage is computed once and a lost executor does not replay it.
    """
    checkpoint_dir(spark or df.sparkSession)
    return df.checkpoint(eager=True)


def spread_by(df, *cols):
    """Hash-partition ``df`` by ``cols`` into ``spark.sql.shuffle.partitions``.

    For grouped Python stages whose cost is compute, not bytes: adaptive
    execution sizes partitions by bytes and would merge a few megabytes of
    series into one task, running every group's kernel serially. An explicit
    partition count is kept, and the grouping reuses this partitioning.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)
