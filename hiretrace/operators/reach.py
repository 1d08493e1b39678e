"""Compute the reachable node count and the distance to the nearest goal for each start node.

Start nodes and edges belong to a ``zone``, and a path uses only edges in its start node's zone. All
zones are searched together with one join per BFS level, so zone size and path length are unbounded.
Nearest goals come from one backward multi-source search from all goals. Each zone's hub, such as a
job board's home page, is expanded once; a start node that reaches it only has to count the nodes
the hub cannot reach. Each level shuffles only the edges and visits of its own nodes, so a long path
does not reshuffle the whole graph at every step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.sieve import apply_bloom_filter
from hiretrace.sources.scratch import materialize, new_scratch_path

# Frontiers up to this size are broadcast directly; larger ones are broadcast as a Bloom filter.
MAX_BROADCAST_NODES = 500_000


def compute_reachability(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``start`` with its ``reached`` count, including itself, and ``nearest`` goal.

    ``starts`` has ``zone``, ``start`` and ``goal``; ``edges`` has ``zone``, ``source``, ``target``
    and the target's ``goal``. Nodes are numeric IDs, and ``goal`` is a label set on goal nodes.
    ``nearest`` is the minimum struct of ``steps`` and ``goal``, or null. Both inputs are read
    several times and should be materialized.
    """
    forward = edges.selectExpr("zone", "'forward' AS way", "source AS node", "target")
    backward = edges.selectExpr("zone", "'backward'", "target", "source")
    directions = "explode(array('forward', 'backward'))"
    hub_seeds = _find_hubs(edges).selectExpr(
        "zone", directions, "hub AS origin", "hub", "''"
    )
    goals = edges.select("zone", "target", "goal").union(
        starts.select("zone", "start", "goal")
    )
    goal_seeds = (
        goals.dropna()
        .distinct()
        .selectExpr("zone", "'backward'", "null", "target", "goal")
    )
    shared_visits = _breadth_first_search(
        hub_seeds.union(goal_seeds), forward.union(backward)
    )
    hub_reachable = shared_visits.filter("way = 'forward'").selectExpr(
        "zone", "node AS target"
    )
    backward_visits = shared_visits.filter("way = 'backward'").withColumnRenamed(
        "node", "start"
    )
    node_stats = backward_visits.groupBy("zone", "start").agg(
        F.expr("count(origin) > 0 AS reaches_hub"),
        F.expr("min(if(origin IS NULL, struct(steps, goal), null)) AS nearest"),
    )
    nearest = F.expr("if(goal IS NULL, nearest, struct(0 AS steps, goal))")
    starts = skew_safe_join(starts, node_stats, ["zone", "start"]).withColumn(
        "nearest", nearest
    )
    starts = materialize(starts, "starts")

    non_hub_edges = skew_safe_join(forward, hub_reachable, ["zone", "target"], "anti")
    search_mode = "if(reaches_hub, 'outside', 'forward')"
    start_visits = _breadth_first_search(
        starts.selectExpr("zone", search_mode, "start AS origin", "start", "''"),
        forward.unionByName(non_hub_edges.withColumn("way", F.lit("outside"))),
    )
    hub_visits = hub_reachable.selectExpr("zone", "'outside' AS way", "target AS node")
    start_counts = (
        skew_safe_join(start_visits, hub_visits, hub_visits.columns, "anti")
        .groupBy("origin")
        .count()
    )
    hub_counts = hub_reachable.groupBy("zone").agg(F.count("*").alias("behind_hub"))
    counts = skew_safe_join(
        skew_safe_join(starts, start_counts.toDF("start", "own"), "start"),
        hub_counts,
        "zone",
    )
    reached_expr = "coalesce(own, 0) + if(reaches_hub, behind_hub, 0) AS reached"
    return counts.selectExpr("start", reached_expr, "nearest")


def _find_hubs(edges: DataFrame) -> DataFrame:
    """Return each zone's ``hub``: the node with the highest product of in-degree and out-degree."""
    endpoints = edges.select(
        "zone", F.posexplode(F.array("source", "target")).alias("inward", "node")
    )
    path_counts = endpoints.groupBy("zone", "node").agg(
        F.expr("sum(inward) * sum(1d - inward) AS paths")
    )
    return path_counts.groupBy("zone").agg(F.expr("max((paths, node)).node AS hub"))


def _breadth_first_search(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Run many breadth-first searches at once, each along the edges of its ``zone`` and ``way``.

    ``seeds`` has the columns ``zone``, ``way``, ``origin``, ``node`` and ``goal`` in that order;
    seeds with the same origin form one search. Each visited node gets its distance in ``steps`` and
    the minimum goal among its nearest seeds. Each level is written once, as a new partition.
    """
    spark = seeds.sparkSession
    path = new_scratch_path(seeds.sparkSession, "levels")
    edges = materialize(edges, "edges")
    key_cols = ["zone", "way", "origin", "node"]
    key = F.struct(*key_cols).alias("visit")
    level = seeds.toDF(*key_cols, "goal")
    schema = level.withColumn("steps", F.lit(0)).schema
    for depth in count():
        frontier, size = _write_and_count(level, f"{path}/steps={depth}")
        visited = spark.read.schema(schema).parquet(path)
        if not size:
            return visited
        out_edges = _prefilter_by_frontier(edges, frontier, size)
        expanded = skew_safe_join(frontier, out_edges, ["zone", "way", "node"], "inner")
        neighbours = expanded.withColumn("node", F.col("target")).groupBy(*key_cols)
        neighbours = neighbours.agg(F.min("goal").alias("goal"))
        neighbours, size = _write_and_count(
            neighbours, new_scratch_path(spark, "arrivals")
        )
        visited_keys = _prefilter_by_frontier(visited, neighbours, size).select(key)
        level = (
            neighbours.select(key, "goal")
            .join(visited_keys, "visit", "anti")
            .select("visit.*", "goal")
        )


def _write_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to Parquet and return the materialized DataFrame and its row count."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get["rows"]


def _prefilter_by_frontier(df: DataFrame, level: DataFrame, size: int) -> DataFrame:
    """Filter to rows whose ``node`` is in ``level``, without a shuffle.

    ``size`` is the row count of ``level``. The result may include a few false positives.
    """
    nodes = level.select("node")
    if size > MAX_BROADCAST_NODES:
        return apply_bloom_filter(df, nodes, "node").hint("merge")
    return df.join(F.broadcast(nodes), "node", "semi").hint("merge")
