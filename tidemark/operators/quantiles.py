"""Exact linear quantiles per group.

The linear q-quantile of sorted values v0..v(n-1) is
``v[floor h] + (h - floor h) * (v[ceil h] - v[floor h])`` with ``h = q (n - 1)``.

``bounded_percentile`` is Spark's exact ``percentile`` aggregate. It is right
for groups whose size has a known bound, such as the cells of one scene or the
months of one series; its buffer holds every distinct value of the group.

``grouped_quantile`` is for groups that may be huge (all observations of one
reservoir). It never gathers a group. The values are range-partitioned and
sorted by (group, value), which spreads a hot group over as many partitions as
its values need. Each row's global rank is its position in its partition plus
the row count of the partitions before it, a table with one row per
partition. A group's first rank and size give the ranks floor(h) and ceil(h)
to pick, at most two rows per group, which an equi-join on the rank fetches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def bounded_percentile(value, q) -> Column:
    """Exact linear percentile(s) of a bounded group; ``q`` a float or list."""
    return F.percentile(F.col(value) if isinstance(value, str) else value, q)


# Row limit for broadcasting a small per-key table (picked ranks, per-key
# cutoffs or levels); beyond it the join is a shuffle, where adaptive
# execution splits skewed keys.
BROADCAST_PICKS = 500_000


def join_per_key(big: DataFrame, per_key: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join a table of one row per key onto a large table.

    The per-key table is counted first; when it has at most
    ``BROADCAST_PICKS`` rows it is broadcast, so the large side is neither
    shuffled by key nor gathered into one task for a hot key. Otherwise both
    sides are shuffled, even if their files are small: columns of a grid
    compress a hundredfold, and Spark would broadcast them by file size.
    """
    per_key = F.broadcast(per_key) if per_key.count() <= BROADCAST_PICKS else per_key.hint("merge")
    return big.join(per_key, on=list(keys), how=how)


def attach_per_key(big: DataFrame, per_key: DataFrame, keys: Sequence[str],
                   chunks: Sequence[str] = ()) -> DataFrame:
    """Inner-join columns of ``per_key`` (one row per key) onto ``big``.

    A small per-key table is broadcast. A larger one goes through the
    distinct (keys, chunks) of ``big``: when ``big`` is partitioned by keys
    and chunks, only those small tables move and a hot key stays spread over
    its chunks.
    """
    keys, chunks = list(keys), list(chunks)
    if not chunks or per_key.count() <= BROADCAST_PICKS:
        return join_per_key(big, per_key, keys)
    index = big.select(*keys, *chunks).distinct()
    return big.join(index.join(per_key, on=keys), on=keys + chunks)


def grouped_quantile(df: DataFrame, keys: Sequence[str], value: str, q,
                     name: str = "quantile") -> DataFrame:
    """One row per group with a non-null value: ``keys``, ``n`` and ``name``.

    ``q`` is a float or the name of a column of ``df`` that is constant within
    a group (a per-group quantile level).
    """
    keys = list(keys)
    qcol = F.lit(float(q)) if not isinstance(q, str) else F.col(q)
    vals = df.filter(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_v"), qcol.alias("_q"))
    ordered = materialize(vals.orderBy(*keys, "_v").select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_pid").agg(F.count("*").alias("_c"))
               .select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off")))
    # One row per partition, so its size is bounded by the partition count.
    ranked = (ordered.join(F.broadcast(offsets), on="_pid")
              .select(*keys, "_v", "_q",
                      (F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
                      .alias("_g")))
    stats = materialize(
        ranked.groupBy(*keys).agg(F.count("*").alias("n"), F.min("_g").alias("_first"),
                                  F.max("_q").alias("_q"))
        .withColumn("_h", F.col("_q") * (F.col("n") - 1))
        .withColumn("_rlo", F.floor("_h"))
        .withColumn("_rhi", F.ceil("_h")))
    picks = stats.select(*keys, F.explode(F.array_distinct(F.array(
        F.col("_first") + F.col("_rlo"), F.col("_first") + F.col("_rhi")))).alias("_g"))
    values = (join_per_key(ranked.select("_g", "_v"), picks, ["_g"])
              .join(stats.select(*keys, "_first", "_rlo", "_rhi"), on=keys)
              .groupBy(*keys)
              .agg(F.max(F.when(F.col("_g") == F.col("_first") + F.col("_rlo"), F.col("_v"))).alias("_vlo"),
                   F.max(F.when(F.col("_g") == F.col("_first") + F.col("_rhi"), F.col("_v"))).alias("_vhi")))
    # The result has one row per group and usually feeds a filter of the same
    # large input, so it is written once rather than recomputed per use.
    return materialize(stats.join(values, on=keys)
                       .select(*keys, "n",
                               (F.col("_vlo") + (F.col("_h") - F.col("_rlo")) * (F.col("_vhi") - F.col("_vlo")))
                               .alias(name)))
