"""Tests for breadth-first search: shuffle volume, and correctness regardless of frontier size."""

from __future__ import annotations

from hiretrace.operators import reach
from hiretrace.sources.scratch import materialize
from tests.support.tables import settings, tuples


def run_chain_search(spark, length, other_edges):
    """Assert that a search reaches the goal at the end of a chain, ignoring disconnected edges."""
    sources_df = spark.range(length).union(spark.range(100, 100 + 2 * other_edges, 2))
    goal_expr = f"if(id + 1 = {length}, 'end', NULL) AS goal"
    edges_df = sources_df.selectExpr(
        "'site' AS zone", "id AS source", "id + 1 AS target", goal_expr
    )
    starts_df = spark.range(1).selectExpr(
        "'site' AS zone", "id AS start", "string(NULL) AS goal"
    )
    result_df = reach.compute_reachability(
        materialize(starts_df, "test"), materialize(edges_df, "test")
    )
    assert tuples(result_df) == [(0, length + 1, {"steps": length, "goal": "end"})]


def get_shuffle_write_bytes(spark):
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_longer_path_does_not_reshuffle_unrelated_edges(spark):
    shuffle_bytes = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for length in (2, 8):
            bytes_before = get_shuffle_write_bytes(spark)
            run_chain_search(spark, length, other_edges=30_000)
            shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert shuffle_bytes[1] < 1.1 * shuffle_bytes[0]


def test_finds_all_nodes_when_frontier_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(reach, "MAX_BROADCAST_NODES", 0)
    run_chain_search(spark, 3, other_edges=10)
