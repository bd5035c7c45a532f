"""A Merkle manifest of a table: one root digest for all rows, and a proof for each row.

The rows of each source, in the order of their ids, are the leaves of a tree
whose nodes hash up to 16 children; the roots of the sources, in the order of
their names, are the leaves of one more tree.

Digests travel through a tree by time-forward processing. Nodes are labelled so
that a parent comes right after its last child. A sweep in that order puts every
digest into a priority queue under the parent's label, so a node finds its
children's digests at the head of the queue when its turn comes. A second sweep
in the reverse order hands every child the siblings above it. Spark's sort by
label is the part of the queue outside memory: each task sweeps one stretch of
leaves, and the tops of the stretches are the leaves of the next round.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.llm.store import materialize
from tidemark.session import ship_functions

#: Children of a node.
WIDTH = 16
#: Levels that a sweep climbs, so it holds at most ``WIDTH ** HEIGHT`` leaves.
HEIGHT = 3

#: A node: its tree, its place among the tree's nodes of that level, their number, and its digest.
NODE = "tree string, place long, size long, digest string"
#: For each level on the way up, the siblings before and after.
PATH = ArrayType(StructType().add("before", "string").add("after", "string"))
#: What a node receives from above: its way up, and the roots of its source and of everything.
FROM_ABOVE = StructType().add("path", PATH).add("subroot", "string").add("root", "string")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(size: int, height: int) -> int:
    """Levels that a stretch of a tree with ``size`` leaves has above them; a lone leaf is its own root."""
    levels = 0
    while size > 1 and levels < height:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def climb(leaves: Iterable[str], levels: int) -> Iterator[tuple[int, int, list[str]]]:
    """The inner nodes above ``leaves`` as (level, place, digests of the children), each after all of its children.

    A node's label is the last leaf that it could have below it, then its level.
    """
    queue: list[tuple[int, int, int, str]] = []

    def send(level: int, place: int, value: str) -> None:
        if level < levels:
            reach = WIDTH ** (level + 1)
            label = (place // WIDTH + 1) * reach - 1
            heapq.heappush(queue, (label, level + 1, place, value))

    def due(before: float) -> Iterator[tuple[int, int, list[str]]]:
        while queue and queue[0][0] < before:
            label, level, place, value = heapq.heappop(queue)
            children = [value]
            while queue and queue[0][:2] == (label, level):
                children.append(heapq.heappop(queue)[3])
            yield level, place // WIDTH, children
            send(level, place // WIDTH, digest("".join(children)))

    for place, leaf in enumerate(leaves):
        yield from due(place)
        send(0, place, leaf)
    yield from due(float("inf"))


def descend(nodes: list[tuple[int, int, list[str]]], top: list[tuple[str, str]]) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """For every leaf, from the last to the first, the siblings on its way up; ``nodes`` are those of ``climb``.

    ``top`` is the way up from the last node. Parents come before their children, and what a parent sends to a child
    lies at the head of the queue when that child's turn comes.
    """
    queue = [(0, 0, 0, top)]

    def leaves() -> Iterator[tuple[int, list[tuple[str, str]]]]:
        while queue and queue[0][1] == 0:
            _, _, place, path = heapq.heappop(queue)
            yield -place, path

    if nodes:
        queue = [(0, -nodes[-1][0], 0, top)]
    for level, place, children in reversed(nodes):
        yield from leaves()
        path = heapq.heappop(queue)[3]
        for at in range(len(children)):
            child = place * WIDTH + at
            label = (child + 1) * WIDTH ** (level - 1) - 1
            siblings = ("".join(children[:at]), "".join(children[at + 1:]))
            heapq.heappush(queue, (-label, 1 - level, -child, [siblings, *path]))
    yield from leaves()


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def number_nodes(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree``, from 0, and the tree's ``size``.

    Ranges of the sorted nodes are counted, so a tree may span any number of tasks.
    """
    nodes = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("line", F.monotonically_increasing_id()))
    task = F.shiftright("line", 33).alias("task")
    runs = nodes.groupBy("tree", task).agg(F.min("line").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "task", (F.sum("held").over(tree.orderBy("task")) - F.col("held") - F.col("first")).alias("shift"),
                       F.sum("held").over(tree).alias("size"))
    return (nodes.withColumn("task", task).join(runs, ["tree", "task"])
            .withColumn("place", F.col("line") + F.col("shift")).drop("line", "task", "shift"))


def _sweep_up(nodes: pa.Table, height: int) -> tuple[pa.Table, list[tuple[int, int, list[str]]]]:
    """One stretch of a tree in order, and the inner nodes above it."""
    nodes = nodes.sort_by("place")
    return nodes, list(climb(nodes["digest"].to_pylist(), levels_above(nodes["size"][0].as_py(), height)))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every stretch of leaves."""
    stretch = WIDTH ** height

    def top(table: pa.Table) -> pa.Table:
        table, inner = _sweep_up(table, height)
        tree, place, size = (table[name][0].as_py() for name in ("tree", "place", "size"))
        value = digest("".join(inner[-1][2])) if inner else table["digest"][0].as_py()
        return pa.table({"tree": [tree], "place": [place // stretch], "size": [-(-size // stretch)], "digest": [value]})

    return nodes.select("tree", "place", "size", "digest").groupBy(
        "tree", F.floor(F.col("place") / stretch)).applyInArrow(top, NODE)


def _hand_down(nodes: DataFrame, tops: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the way up from each, given that of the tops of their stretches."""
    stretch = WIDTH ** height
    way_up = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def leaves(table: pa.Table, top: pa.Table) -> pa.Table:
        table, inner = _sweep_up(table, height)
        above = [(step["before"], step["after"]) for step in top["path"][0].as_py()]
        paths = [path for _, path in descend(inner, above)][::-1]
        table = table.append_column("path", pa.array(paths, way_up))
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array([top[name][0].as_py()] * len(paths), pa.string()))
        return table

    return nodes.groupBy("tree", F.floor(F.col("place") / stretch).alias("stretch")).cogroup(
        tops.select("tree", "place", *FROM_ABOVE.names).groupBy("tree", "place")).applyInArrow(
        leaves, StructType([*nodes.schema, *FROM_ABOVE]))


def _rounds(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the tops above them, round by round; in the last round every tree has only its root."""
    rounds = [nodes, materialize(_tops(nodes, height))]
    while not rounds[-1].where("size > 1").isEmpty():
        rounds.append(materialize(_tops(rounds[-1], height)))
    return rounds


def prove_rows(rows: DataFrame, source: str, key: str, leaf: str, height: int = HEIGHT) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings of each row's ``leaf`` digest level by level.

    Rows of a source are in the order of ``key``, null first, and rows with equal keys in that of their digests, so
    the root depends on no order of the input. A null source counts as one and comes first. Repeated rows are leaves of
    their own. An empty table gives no rows. Columns of ``rows`` with the names of the new ones are replaced.
    """
    ship_functions()
    kept = [name for name in rows.columns if name not in ("subroot", "root", "path")]
    tree = F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    leaves = number_nodes(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                                      F.struct(*kept).alias("row")), "key", "digest").drop("key")
    sources = _rounds(materialize(leaves), height)
    roots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    everything = _rounds(materialize(number_nodes(roots, "source")), height)
    nodes = everything[-1].select("*", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for below in reversed(everything[:-1]):
        nodes = _hand_down(below, nodes, height)
    nodes = nodes.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                         F.col("digest").alias("subroot"), "root")
    for below in reversed(sources[:-1]):
        nodes = _hand_down(below, nodes, height)
    return nodes.select("row.*", *FROM_ABOVE.names)


def proof_digest(path: Column) -> Column:
    """The digest of all siblings of a path, from the leaf's own on."""
    return F.sha2(F.concat_ws("", F.flatten(F.transform(path, lambda step: F.array(step.before, step.after)))), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``path``; it is the table's if the row is unchanged."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step.before, below, step.after), 256))
