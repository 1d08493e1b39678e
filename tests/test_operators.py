"""Tests for operators that distribute skewed keys, long chains and large groups across tasks."""

from __future__ import annotations

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hiretrace.operators import graphs
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.link_rank import page_rank
from hiretrace.operators.pages import current_pages
from hiretrace.operators.reach import compute_reachability
from hiretrace.operators.sequences import (
    BlockedWindow,
    assign_range_buckets,
    number_rows,
)
from hiretrace.operators.similarity import find_nearest_sets, find_one_edit_pairs
from hiretrace.plans.inputs import read_page_fetches
from hiretrace.sources.scratch import materialize
from tests.brute_force.estimates import (
    sum_top_k_similarities,
    exact_page_rank,
    jaccard_similarity,
)
from tests.support.tables import assert_same_rows, settings, tuples

EDGE_SCHEMA = "source bigint, target bigint"


def create_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(list(rows), schema), "test")


def test_skew_safe_join_splits_hot_key_against_aggregated_table(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id))"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_conf):
        joined_df = skew_safe_join(skewed_df, counts_df, "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_current_pages_does_not_shuffle_html(spark, data_dir):
    pages_df = current_pages(read_page_fetches(spark, data_dir), "page_text")
    plan = pages_df._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") < plan.index("MapInArrow")


def test_range_buckets_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr(
        "'hot' AS key", "timestamp(0) AS time", "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sizes = tuples(
            assign_range_buckets(skewed_df, "block", *skewed_df.columns)
            .groupBy("block")
            .count()
        )
    assert max(size for _, size in sizes) < 1500


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_blocked_window_matches_native_window(spark, block_size):
    df = spark.range(300).selectExpr(
        "id",
        "nullif(least(pmod(hash(id), 6), 3), 0) AS key",
        "nullif(id % 5, 0) AS value",
    )
    blocked = BlockedWindow(("key",), ("id",), F.floor(F.col("id") / block_size))
    lag_lead_df = blocked.neighbours(df, {"before": "value"}, {"after": "value"})
    native = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        *(expr.over(native) for expr in (F.lag("value"), F.lead("value"), F.sum("id"))),
    )
    assert_same_rows(
        tuples(blocked.running_total(lag_lead_df, "total", F.col("id"))),
        tuples(expected_df),
    )

    sparse_df = df.withColumn("value", F.expr("if(id % 41 = 0, id, null)"))
    next_non_null = F.first("value", True).over(
        native.rowsBetween(0, Window.unboundedFollowing)
    )
    result_df = blocked.next_known(sparse_df, "ahead", "value")
    assert_same_rows(tuples(result_df), tuples(sparse_df.select("*", next_non_null)))


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = tuples(
            number_rows(spark.range(500).select(F.hash("id").alias("x")), "place", "x")
        )
    assert [row_number for _, row_number in sorted(numbered_rows)] == list(
        range(1, 501)
    )


def test_find_chain_ends_resolves_terminal_nodes_and_detects_cycles(spark):
    edges = [*pairwise(range(40)), *pairwise(range(100, 110)), (109, 105)]
    expected = [(node, 39, 39 - node) for node in range(39)]
    expected += [(node, None, None) for node in range(100, 110)]
    assert_same_rows(
        tuples(
            graphs.find_chain_ends(create_materialized_df(spark, edges, EDGE_SCHEMA))
        ),
        expected,
    )


def test_find_chain_members_stops_before_revisiting_a_node(spark):
    edges_df = create_materialized_df(
        spark, [*pairwise(range(20)), (19, 4)], EDGE_SCHEMA
    )
    members_df = graphs.find_chain_members(
        create_materialized_df(spark, [(0,), (10,), (77,)], "start bigint"), edges_df
    )
    paths = {0: range(20), 10: [*range(10, 20), *range(4, 10)], 77: [77]}
    expected = [
        (start, node, i) for start, path in paths.items() for i, node in enumerate(path)
    ]
    assert_same_rows(tuples(members_df), expected)


def test_connected_components_of_random_chains_and_star_graph(spark):
    nodes = random.Random(1).sample(range(1000), 150)
    groups = nodes[:80], nodes[80:100], nodes[100:]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *((max(groups[2]), n) for n in groups[2]),
    ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_same_rows(
        tuples(
            graphs.find_component_roots(
                create_materialized_df(spark, edges, EDGE_SCHEMA)
            )
        ),
        expected,
    )


def test_reachability_with_hub_and_multiple_zones(spark):
    hub_edges = [(0, 1), (0, 2), (0, 3), (1, 0), (2, 0), (3, 10)]
    peripheral_edges = [(4, 5), (5, 0), (5, 6), (7, 3), (7, 8)]
    goals = {2: "b", 3: "a", 6: "c", 11: "d", 20: "e"}
    links = [("big", *edge) for edge in hub_edges + peripheral_edges] + [
        ("small", 10, 11),
        ("small", 11, 0),
    ]
    edges = [(*link, goals.get(link[2])) for link in links]
    expected = {
        ("big", 1): (5, {"steps": 2, "goal": "a"}),
        ("big", 2): (5, {"steps": 0, "goal": "b"}),
        ("big", 4): (8, {"steps": 2, "goal": "c"}),
        ("big", 7): (4, {"steps": 1, "goal": "a"}),
        ("big", 9): (1, None),
        ("small", 10): (3, {"steps": 1, "goal": "d"}),
        (None, 20): (1, {"steps": 0, "goal": "e"}),
    }
    start_nodes = [(zone, start, goals.get(start)) for zone, start in expected]
    result_df = compute_reachability(
        create_materialized_df(
            spark, start_nodes, "zone string, start bigint, goal string"
        ),
        create_materialized_df(
            spark, edges, f"zone string, {EDGE_SCHEMA}, goal string"
        ),
    )
    assert sorted(tuples(result_df)) == [
        (start, *result) for (_, start), result in expected.items()
    ]


def test_page_rank_with_hub_cycle_and_long_dangling_chain(spark):
    edges = {*((node, 0) for node in range(1, 200)), (0, 1), (0, 300), (0, 400)}
    edges |= {*pairwise([300, 301, 302, 300]), *pairwise(range(400, 415))}
    ranks = tuples(page_rank(create_materialized_df(spark, edges, EDGE_SCHEMA)))
    assert {row[0]: row[3] for row in ranks} == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )
    assert (0, 199, 3) in [row[:3] for row in ranks]


def test_one_edit_pairs_match_brute_force_levenshtein(spark):
    def edit_distance(a, b):
        matrix = np.add.outer(np.arange(len(a) + 1), np.arange(len(b) + 1))
        for i, j in product(range(len(a)), range(len(b))):
            indel_cost = min(matrix[i, j + 1], matrix[i + 1, j]) + 1
            matrix[i + 1, j + 1] = min(indel_cost, matrix[i, j] + (a[i] != b[j]))
        return matrix[-1, -1]

    names = sorted(
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("aé🚀", repeat=length)
    )
    pairs_df = find_one_edit_pairs(
        create_materialized_df(spark, enumerate(names[::-1]), "id int, name string")
    )
    expected = [pair for pair in combinations(names, 2) if edit_distance(*pair) == 1]
    assert_same_rows(tuples(pairs_df.select("name_a", "name_b")), expected)


def test_find_one_edit_pairs_does_not_broadcast(spark):
    names_df = create_materialized_df(
        spark, enumerate(["millwork", "millworks", "mellwork"]), "id int, name string"
    )
    pairs_df = find_one_edit_pairs(names_df)
    assert sorted(pair[2:] for pair in pairs_df.collect()) == [(0, 1), (2, 0)]
    assert "Broadcast" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_find_nearest_sets_with_many_duplicate_sets(spark):
    rng = random.Random(2)
    sets = {
        n: set(range(8) if n % 3 == 0 else rng.sample(range(60), 10))
        for n in range(600)
    }
    sets_df = create_materialized_df(
        spark,
        ((n, list(items)) for n, items in sets.items()),
        "id int, items array<int>",
    )
    pairs = tuples(find_nearest_sets(sets_df, 5, 0.2))
    assert all(
        a != b and 0.2 <= score == jaccard_similarity(sets[a], sets[b])
        for a, b, score in pairs
    )
    assert len({pair[:2] for pair in pairs}) == len(pairs) <= 5 * len(sets)
    assert sum(score for _, _, score in pairs) >= 0.9 * sum_top_k_similarities(sets)
