"""Ordered per-key operations that stay parallel for very large keys.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, and
one reservoir may hold a large share of all observations. These operators
partition by the key *and* a chunk column (for example the UTC month), which is
monotone in the row order. Inside a chunk a normal window does the work; the
values that cross a chunk boundary come from a per-chunk summary of one row
per key and chunk, which a small window over chunks orders and a join brings
back. Results are exact and independent of the chunking; ``with_time_chunks``
sizes the chunks of each key by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.quantiles import join_per_key

# Rows per chunk aimed at by ``with_time_chunks``.
CHUNK_ROWS = 1_000_000


def with_time_chunks(df: DataFrame, keys: Sequence[str], time: str, out: str = "_chunk",
                     rows_per_chunk: int | None = None) -> DataFrame:
    """Add ``out``: an equal-width slice of each key's time span, with as many
    slices as the key needs for about ``rows_per_chunk`` rows each.

    A key with few rows gets one chunk; a key with a large share of all rows
    gets many, so no chunk outgrows a task. Chunks grow with time, as the
    ordered operators below require. The per-key span and width come from
    one partial aggregation, a table of one row per key.
    """
    keys = list(keys)
    rows_per_chunk = rows_per_chunk or CHUNK_ROWS
    spans = df.groupBy(*keys).agg(F.count("*").alias("_n"), F.min(time).alias("_t0"),
                                  F.max(time).alias("_t1"))
    pieces = F.ceil(F.col("_n") / F.lit(rows_per_chunk))
    spans = spans.select(*keys, "_t0", (F.floor((F.col("_t1") - F.col("_t0")) / pieces) + 1).alias("_w"))
    chunked = join_per_key(df, spans, keys, how="left")
    return (chunked.withColumn(out, F.floor((F.col(time) - F.col("_t0")) / F.col("_w")))
            .drop("_t0", "_w"))


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def with_neighbors(df: DataFrame, keys: Sequence[str], chunks: Sequence[str],
                   order: Sequence, values: Sequence[str],
                   prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add ``prev_<v>`` and ``next_<v>`` holding ``v`` of the previous and next
    row of the same key in ``order`` (null at the ends).

    ``order`` must be a total order on the rows that matter (rows tied on it
    must be equal in ``values``), and ``chunks`` must not decrease along it.
    """
    keys, chunks = list(keys), list(chunks)
    order_cols = _cols(order)
    w = Window.partitionBy(*keys, *chunks).orderBy(*order_cols)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    out = df.withColumn("_rn", F.row_number().over(w))
    out = out.withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    for v in values:
        if prev:
            out = out.withColumn(f"_lag_{v}", F.lag(v).over(w))
        if nxt:
            out = out.withColumn(f"_lead_{v}", F.lead(v).over(w))
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    summary = (df.groupBy(*keys, *chunks)
               .agg(F.min_by(packed, order_struct).alias("_first"),
                    F.max_by(packed, order_struct).alias("_lastv")))
    cw = Window.partitionBy(*keys).orderBy(*chunks)
    summary = summary.select(
        *keys, *chunks,
        F.lag("_lastv").over(cw).alias("_chunk_prev"),
        F.lead("_first").over(cw).alias("_chunk_next"))
    out = out.join(summary, on=keys + chunks, how="left")
    for v in values:
        if prev:
            out = out.withColumn(f"prev_{v}", F.when(F.col("_rn") == 1, F.col("_chunk_prev")[v])
                                 .otherwise(F.col(f"_lag_{v}")))
        if nxt:
            out = out.withColumn(f"next_{v}", F.when(F.col("_last"), F.col("_chunk_next")[v])
                                 .otherwise(F.col(f"_lead_{v}")))
    helper = ["_rn", "_last", "_chunk_prev", "_chunk_next"]
    helper += [f"_lag_{v}" for v in values] + [f"_lead_{v}" for v in values]
    return out.drop(*[h for h in helper if h in out.columns])


def with_rank(df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence, out: str) -> DataFrame:
    """Add ``out``: the position of each row among those of its key, from 1.

    Rows are numbered within their chunk, and the rows of the key's earlier chunks are added.
    """
    keys = list(keys)
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    held = df.groupBy(*keys, chunk).agg(F.count("*").alias("_held"))
    earlier = held.select(*keys, chunk, F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy(*keys, chunk).orderBy(*_cols(order)))
    return df.withColumn(out, within).join(earlier, on=[*keys, chunk]).withColumn(
        out, F.col(out) + F.col("_earlier")).drop("_earlier")


def forward_fill(df: DataFrame, keys: Sequence[str], chunks: Sequence[str],
                 order: Sequence, columns: Sequence[str]) -> DataFrame:
    """Replace each null in ``columns`` by the last earlier non-null value of
    the same column and key in ``order``; a null with no earlier value stays."""
    keys, chunks = list(keys), list(chunks)
    order_cols = _cols(order)
    w = (Window.partitionBy(*keys, *chunks).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    summary = df.groupBy(*keys, *chunks).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_cl_{c}")
          for c in columns])
    cw = (Window.partitionBy(*keys).orderBy(*chunks)
          .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(
        *keys, *chunks,
        *[F.last(f"_cl_{c}", ignorenulls=True).over(cw).alias(f"_carry_{c}") for c in columns])
    out = df
    for c in columns:
        out = out.withColumn(f"_in_{c}", F.last(c, ignorenulls=True).over(w))
    # Keys and chunks may be null, as in rows without a batch.
    named = summary.select(*[F.col(c).alias(f"_k_{c}") for c in keys + chunks], *[f"_carry_{c}" for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys + chunks]
    out = out.join(named, on=same, how="left").drop(*[f"_k_{c}" for c in keys + chunks])
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_in_{c}"), F.col(f"_carry_{c}")))
    return out.select(*keys, *chunks, *[c for c in df.columns if c not in keys + chunks])
