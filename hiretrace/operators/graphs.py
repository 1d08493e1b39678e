"""Chain traversal and connected components at any depth, using iterative joins.

Each iteration is materialized to scratch storage, which truncates lineage and lets a job survive
executor loss. Edges are DataFrames with ``source`` and ``target`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Find each chain's terminal node, given at most one outgoing edge per node.

    Returns each ``source`` with its terminal ``target`` and the distance in ``steps``; both are
    null if the chain enters a cycle. Pointer jumping doubles the distance covered per iteration.
    """
    non_terminals = edges.select(
        F.col("source").alias("target"), F.lit(True).alias("goes_on")
    )
    walks = skew_safe_join(edges, non_terminals, "target").withColumn(
        "steps", F.lit(1).cast("bigint")
    )
    active_count = None
    while True:
        walks = materialize(walks, "walks")
        # A chain has a node at every distance from its end, so if no walk terminates in an
        # iteration, all remaining walks lead into cycles.
        previous_count = active_count
        active_count = walks.filter("goes_on").count()
        if active_count in (0, previous_count):
            break
        successors = walks.select(
            F.col("source").alias("target"), F.struct("*").alias("ahead")
        )
        walks = skew_safe_join(walks, successors, "target").select(
            "source",
            F.coalesce("ahead.target", "target").alias("target"),
            "ahead.goes_on",
            (F.col("steps") + F.coalesce("ahead.steps", F.lit(0))).alias("steps"),
        )
    ended = F.isnull("goes_on")
    return walks.select(
        "source", *(F.when(ended, F.col(c)).alias(c) for c in ("target", "steps"))
    )


def find_chain_members(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``start``, with its minimum distance in ``steps``.

    Each node has at most one outgoing edge, and a chain ends before revisiting a node. Each
    iteration doubles the distance covered. ``edges`` is read repeatedly and should be materialized.
    """
    members = start_nodes.select(
        "start", F.col("start").alias("node"), F.lit(0).alias("steps")
    )
    jumps, jump_length = edges, 1
    while True:
        joined = skew_safe_join(
            members, jumps.withColumnRenamed("source", "node"), "node", "inner"
        )
        reached = joined.select("start", "target", F.col("steps") + jump_length)
        members = (
            members.union(reached)
            .groupBy("start", "node")
            .agg(F.min("steps").alias("steps"))
        )
        members = materialize(members, "members")
        jump_length *= 2
        if members.filter(F.col("steps") == jump_length - 1).count() == 0:
            return members
        first_hop = jumps.withColumnRenamed("target", "via")
        doubled = skew_safe_join(
            first_hop, jumps.withColumnRenamed("source", "via"), "via", "inner"
        )
        jumps = materialize(doubled.drop("via"), "leaps")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in a chain's length.
    """

    def orient_edges(pairs: DataFrame) -> DataFrame:
        a, b = pairs.columns
        oriented = pairs.select(
            F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
        )
        return oriented.filter("node != root").distinct()

    def find_min_neighbours(links: DataFrame, key_col: str) -> DataFrame:
        return links.groupBy(F.col("node").alias(key_col)).agg(
            F.min("root").alias("lowest")
        )

    links = materialize(orient_edges(edges.select("source", "target")), "links")
    while not _is_star_forest(links):
        large_star = skew_safe_join(links, find_min_neighbours(links, "root"), "root")
        links = orient_edges(
            large_star.select("node", F.coalesce("lowest", "root").alias("root"))
        )
        small_star = skew_safe_join(links, find_min_neighbours(links, "node"), "node")
        endpoints = F.explode(F.array("node", "root")).alias("end")
        links = materialize(
            orient_edges(small_star.select(endpoints, "lowest")), "links"
        )
    return links


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("is_upper", "end"))
    degrees = nodes.groupBy("end").agg(
        F.count("*").alias("links"), F.sum("is_upper").alias("down")
    )
    return degrees.filter("down > 0 and links > 1").count() == 0
