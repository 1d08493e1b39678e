"""Tests for lookups against the persisted, bucketed page index."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hiretrace.operators.joins import lookup_page
from hiretrace.plans import inputs, reports
from hiretrace.sources.buckets import read_bucketed_table, write_bucketed_table
from tests.brute_force import search
from tests.brute_force.web import InMemoryTables
from tests.support.tables import (
    assert_same_rows,
    get_plan_paths,
    settings,
    fail_on_nth_call,
    tuples,
    capture_parquet_writes,
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_existing_index_is_reused_and_joined_without_shuffle(
    spark, shapes, tmp_path, monkeypatch
):
    data_dir = shapes.write(tmp_path)
    index_path = str(tmp_path / "it's an index")
    inputs.store_parsed_pages(spark, data_dir, index_path, buckets=6)
    fail_on_nth_call(monkeypatch, inputs, "current_pages", 1)
    written_dfs = capture_parquet_writes(monkeypatch)
    result_df = reports.indexed_hiring_status(spark, data_dir, index_path=index_path)
    index_lookups = [
        " ".join(node.nodeName() for node in plan_path).partition("Join")
        for df in (*written_dfs, result_df)
        for plan_path in get_plan_paths(df)
        if "hiretrace_" in plan_path[0].nodeName()
    ]
    assert len(index_lookups) == 4
    assert all(
        join and "Exchange" not in before_join for before_join, join, _ in index_lookups
    )
    assert_same_rows(
        tuples(result_df), search.indexed_hiring_status(InMemoryTables(data_dir))
    )
    assert not [
        table for table in spark.catalog.listTables() if "hiretrace_" in table.name
    ]


def test_bucketed_lookup_splits_hot_key_across_partitions(spark, tmp_path):
    pages_df = spark.range(50).selectExpr(
        "concat('https://a.example/', id) AS url_key", "id AS page"
    )
    write_bucketed_table(pages_df, str(tmp_path / "index"), "url_key", 4)
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "concat('https://a.example/', if(id % 10 = 0, id % 49, 7)) AS address"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_page(
            skewed_df,
            "address",
            read_bucketed_table(spark, str(tmp_path / "index"), "url_key"),
        )
        rows = tuples(joined_df.select("page", F.spark_partition_id()))
    assert (
        len(rows) == 40_000
        and len({partition for page, partition in rows if page == 7}) > 1
    )
