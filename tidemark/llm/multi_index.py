"""Nearest vectors by cosine over an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves, each with a codebook of
its own; a vector lies in the cell of its two nearest centroids. A query visits
the cells in the order of their summed distances, which a heap gives without
looking at all of them, until these hold enough vectors, and what they hold is
ranked by the exact cosine.

Equal vectors are one entry of the index. Cells with many entries are cut into
blocks, and so are the queries that visit them, so no task grows with a cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import materialize
from tidemark.session import ship_functions

#: Centroids of a half, and vectors that the codebooks are fitted on (about so many, drawn by hash).
CENTROIDS, SAMPLE = 16, 20_000
#: Share of the index's entries that a query looks at, and the fewest. Vectors without clusters, whose
#: nearest neighbours are hardly nearer than others, need this much for a recall over 0.9.
REACH, LEAST = 0.6, 500
#: Entries and queries of a cell that one task compares at a time.
BLOCK = 4096


def fit_codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """Centroids of ``points`` by k-means; fewer where there are fewer points."""
    rng = np.random.default_rng(0)
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        near = distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by rising sum of their two distances until they hold ``enough`` entries; empty ones are left out."""
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, found, held = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(second) + int(columns[j])
        if sizes[cell]:
            found.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return found


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 5, reach: float = REACH) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank (from 1), vec_id and score (the cosine).

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on its rows.
    A row is no neighbour of itself; ties go to the smaller vec_id. Rows with a
    null vec_id or a vector that is null, empty, zero or not finite take no part,
    nor do those whose length isn't the most frequent one. Rows that repeat a
    vec_id and its vector count once. Other columns are ignored.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        queries.alias("asked"))
    size = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("embedding") == (size["n"] if size else 0)).withColumn("entry", F.xxhash64("embedding"))
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest k.
    order = Window.partitionBy("entry").orderBy("vec_id")
    ids = materialize(usable.select("entry", "vec_id").withColumn("place", F.dense_rank().over(order))
                      .where(F.col("place") <= k + 1).select("entry", "vec_id").distinct())
    entries = materialize(usable.groupBy("entry").agg(F.first("embedding").alias("embedding"),
                                                      F.max("asked").alias("asked")))
    asked = usable.where("asked").select("entry", F.col("vec_id").alias("query_id")).distinct()
    total = entries.count()
    if not total:
        return entries.selectExpr("entry query_id", "1 rank", "entry vec_id", "0D score").where("false")

    drawn = entries.where(F.pmod("entry", F.lit(1 << 30)) * total < SAMPLE * (1 << 30)).select("entry", "embedding")
    drawn = (drawn if total > SAMPLE else entries.select("entry", "embedding")).toPandas().sort_values("entry")
    points = _unit(drawn["embedding"])
    half = points.shape[1] // 2
    books = [fit_codebook(x, CENTROIDS) for x in (points[:, :half], points[:, half:])]

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in frames:
            if len(x):
                unit = _unit(x["embedding"])
                a, b = (distances(p, c).argmin(1) for p, c in zip((unit[:, :half], unit[:, half:]), books))
                yield x.assign(cell=a * len(books[1]) + b)

    ship_functions()
    placed = materialize(entries.select("entry", "embedding", "asked").mapInPandas(
        locate, "entry bigint, embedding array<double>, asked boolean, cell int"))
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():  # one row per pair of centroids
        sizes[cell] = n
    enough = max(LEAST, int(reach * total))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in frames:
            if len(x):
                unit = _unit(x["embedding"])
                a, b = (distances(p, c) for p, c in zip((unit[:, :half], unit[:, half:]), books))
                cells = [nearest_cells(p, q, sizes, enough) for p, q in zip(a, b)]
                yield pd.DataFrame({"entry": x["entry"], "embedding": x["embedding"], "cell": cells})

    visits = (placed.where("asked").select("entry", "embedding")
              .mapInPandas(visit, "entry bigint, embedding array<double>, cell array<int>")
              .withColumn("cell", F.explode("cell")))
    visits = materialize(visits)
    loads = (placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .join(visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("asking")), "cell"))
    loads = F.broadcast(loads)  # one row per pair of centroids

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("entry"), F.col(n))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    held = (placed.join(loads, "cell").withColumn("b", block("blocks")).withColumn("q", every("asking"))
            .select("cell", "b", "q", "entry", "embedding"))
    asking = (visits.join(loads, "cell").withColumn("q", block("asking")).withColumn("b", every("blocks"))
              .select("cell", "b", "q", "entry", "embedding"))

    def rank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            mine, others = _unit(left["embedding"]), _unit(right["embedding"])
            names, found = left["entry"].to_numpy(), right["entry"].to_numpy()
            for at in range(0, len(mine), 256):
                scores = mine[at:at + 256] @ others.T
                # Everything as near as the (k + 1)th stays, so ties are settled by vec_id later.
                last = np.partition(scores, -min(k + 1, len(found)), 1)[:, -min(k + 1, len(found))]
                i, j = np.nonzero(scores >= last[:, None] - 1e-12)
                exact = np.einsum("ij,ij->i", mine[at + i], others[j])
                out.append(pd.DataFrame({"entry": names[at + i], "found": found[j], "score": exact}))
        return pd.concat(out) if out else pd.DataFrame({"entry": [], "found": [], "score": []})

    pairs = (asking.groupBy("cell", "b", "q").cogroup(held.groupBy("cell", "b", "q"))
             .applyInPandas(rank, "entry bigint, found bigint, score double"))
    # The nearest k + 1 entries are enough for any query of an entry, itself included.
    best = Window.partitionBy("entry").orderBy(F.desc("score"))
    pairs = materialize(pairs.withColumn("r", F.rank().over(best)).where(F.col("r") <= k + 1).drop("r"))
    near = pairs.join(ids.withColumnRenamed("entry", "found"), "found")
    by_entry = Window.partitionBy("entry").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("r", F.row_number().over(by_entry)).where(F.col("r") <= k + 1).drop("r")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(near, "entry").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
