"""Connected components of links between rows, and links inside hot groups.

Both are plain joins and aggregates, so a hub with millions of links is split
over tasks like any other skewed join, and nothing gathers on the driver: every
join shuffles both sides. Spark would broadcast tables that are small as files,
but those of nodes and components take many times that in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import materialize


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` for a join that shuffles both sides, however small ``rows`` seem."""
    return rows.hint("merge")


def _hook(edges: DataFrame) -> DataFrame:
    """One round of alternating stars over (a, b) with a > b.

    First every node's larger neighbours are linked to the smallest node around
    it, then its smaller ones. Components stay as they are and grow flatter.
    """
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    wide = both.join(shuffled(least), "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
    rest = wide.join(shuffled(lowest), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lowest.toDF("a", "b").union(rest).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every linked node but the smallest of each component.

    ``edges`` has two bigint columns; direction, repeats and self-links don't
    matter, links with a null end are ignored. ``component`` is the smallest
    node reachable. The rounds needed grow with the logarithm of the longest
    chain; each is written to the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before, now = None, _state(edges)
    while now[0] and now != before:
        edges = materialize(_hook(edges))
        before, now = now, _state(edges)
    return edges.toDF("node", "component")


def sharing_members(groups: DataFrame) -> DataFrame:
    """The distinct rows (key, node) of groups with several nodes.

    Rows made by a Python function have no known number: Spark takes them for as small as what they were made of, and
    would gather all of them on the driver to broadcast them. So this join always shuffles.
    """
    several = (groups.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
               .where("low < high").select("key"))
    return groups.join(shuffled(several), "key").distinct()


def shared_groups(groups: DataFrame) -> DataFrame:
    """(key, node, hub, size): members of groups with several nodes, and the node to compare each group with.

    ``groups`` has (key, node), both bigint; a node may be in many groups. The
    hub is the member that meets most others over all its groups: of an
    original and its many edited copies, that is the original.
    """
    members = materialize(sharing_members(groups))
    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    meets = members.join(shuffled(sizes), "key").groupBy("node").agg(F.sum("n").alias("met"))
    hubs = members.join(shuffled(meets), "node").groupBy("key").agg(
        F.max_by("node", "met").alias("hub"), F.count("*").alias("size"))
    return materialize(members.join(shuffled(hubs), "key"))


def _in_pairs(loose: DataFrame, others: DataFrame) -> DataFrame:
    return (loose.toDF("key", "size", "a", "part_a").join(shuffled(others.toDF("key", "size", "b", "part_b", "apart")), ["key", "size"])
            .where("part_a != part_b and (not apart or a < b)")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def link_members(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                 compare: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components of the nodes that share a group and are linked, as of ``connected_components``.

    ``members`` comes from ``shared_groups``. ``verify`` takes distinct
    candidate pairs (a, b) and returns those that are linked.

    Copies don't form all their pairs. The members of a group are first compared
    with its hub. What that leaves apart from the hub's component is compared
    with every member outside its own component, so each pair of a group is
    either compared or already connected: the components are those of all links
    within groups, at the cost of a star for a group of copies.

    ``compare(loose, others)`` may replace the second comparison where pairs
    are costly to form. It gets (key, size, node, part) and (key, size, node,
    part, apart) and returns links (a, b) between nodes of one key and
    different parts.
    """
    stars = materialize(verify(members.where("node != hub").select(
        F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()))
    found = connected_components(stars)
    parts = (members.join(shuffled(found), "node", "left")
             .withColumn("part", F.coalesce("component", "node")).drop("component"))
    # Only groups that lie in several components have anything left to compare.
    split = (parts.groupBy("key").agg(F.max(F.when(F.col("node") == F.col("hub"), F.col("part"))).alias("hub_part"),
                                      F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("key", "hub_part"))
    named = parts.join(shuffled(split), "key").withColumn("apart", F.col("part") != F.col("hub_part"))
    loose = named.where("apart").select("key", "size", "node", "part")
    others = named.where("node != hub").select("key", "size", "node", "part", "apart")
    more = compare(loose, others) if compare else verify(_in_pairs(loose, others))
    return connected_components(stars.union(more))
