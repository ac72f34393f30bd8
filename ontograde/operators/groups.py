"""Connected components of a graph held as a table of edges.

Each round moves every edge towards the smallest node it can see: first each node hands its larger
neighbours to its smallest neighbour, then each node hands its smaller neighbours to the smallest
of them. Paths shorten by a factor in every round, so long chains need few rounds, and the rounds
go on until no edge changes. Minimums are grouped before the shuffle, which keeps a node with very
many neighbours cheap, and no two neighbours of a node are ever paired with each other. Each
round's edges are checkpointed to the session's checkpoint folder, so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with the edges (node, link), both naming nodes of one type.

    Returns (node, group_id) for every node of a component of two or more nodes, where group_id is
    the component's smallest node. Edges from a node to itself, repeated edges and edges with a
    null end change nothing.
    """
    stars = (
        edges.where(F.col("node") != F.col("link"))
        .select(F.greatest("node", "link").alias("node"), F.least("node", "link").alias("link"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (state := _fingerprint(stars)) != before:
        before = state
        stars = _small_star(_large_star(stars)).checkpoint()
    return stars.withColumnRenamed("link", "group_id").unionByName(
        stars.select(F.col("link").alias("node"), F.col("link").alias("group_id")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "link"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("link").alias("node"), F.col("node").alias("link")))
    smallest = both.groupBy("node").agg(F.min("link").alias("low"))
    return (
        both.join(smallest, "node")
        .where(F.col("link") > F.col("node"))
        .select(F.col("link").alias("node"), F.least("low", "node").alias("link"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("link").alias("low"))
    others = (
        edges.join(smallest, "node")
        .where(F.col("link") != F.col("low"))
        .select(F.col("link").alias("node"), F.col("low").alias("link"))
    )
    return smallest.withColumnRenamed("low", "link").unionByName(others).distinct()


def link_through(members: DataFrame) -> DataFrame:
    """Edges (node, link) that connect all nodes of (node, via) rows with an equal `via`: each node
    is linked to the smallest node of its group."""
    centres = members.groupBy("via").agg(F.min("node").alias("link"))
    return members.join(centres, "via").select("node", "link")


def shared_phrase_groups(phrases: DataFrame) -> DataFrame:
    """Concepts in groups of at least two linked by identical phrase tokens:
    class_uri, group_id (smallest class_uri of the group), group_size."""
    members = phrases.select(F.col("class_uri").alias("node"), F.col("tokens_text").alias("via"))
    comps = connected_components(link_through(members))
    sizes = comps.groupBy("group_id").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return comps.join(sizes, "group_id").select(
        F.col("node").alias("class_uri"), "group_id", "group_size"
    )
