"""Tests for the Bloom filter and the jobs that use it to parse only the pages they need."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hiretrace.cli import get_hiring_jobs
from hiretrace.operators import pages
from hiretrace.operators.sieve import apply_bloom_filter, split_by_bloom_filter
from tests.brute_force import search
from tests.brute_force.web import InMemoryTables
from tests.support.tables import (
    assert_same_rows,
    listing,
    get_plan_paths,
    settings,
    tuples,
    capture_parquet_writes,
)

UNLINKED_PAGES = 500


@pytest.fixture
def readings(spark, monkeypatch):
    """Return one accumulator per page part, counting the calls to its parser."""

    def wrap_with_counter(parser, counter):
        def count_and_parse(html):
            counter.add(1)
            return parser(html)

        return count_and_parse

    counters = {part: spark.sparkContext.accumulator(0) for part in pages._PARTS}
    for part, (data_type, parser) in list(pages._PARTS.items()):
        monkeypatch.setitem(
            pages._PARTS, part, (data_type, wrap_with_counter(parser, counters[part]))
        )
    return counters


@pytest.fixture
def wide_crawl(shapes):
    """Extend the `shapes` fixture with many pages that are unreachable from any company."""
    for index in range(UNLINKED_PAGES):
        shapes.fetch(
            f"https://other.example/{index}", listing(("Data Engineer", "/jobs/1"))
        )
    return shapes


@pytest.mark.parametrize(("max_blocks", "most_others"), [(64, 0.01), (1, 0.3)])
def test_bloom_filter_has_no_false_negatives_at_any_load(
    spark, max_blocks, most_others
):
    df = spark.range(100_000).select(
        F.nullif(F.col("id") % 50_000, F.lit(0)).alias("key")
    )
    keys_df = df.filter("key IS NULL OR key % 5 = 0").distinct()
    match_counts = Counter(
        key for (key,) in tuples(apply_bloom_filter(df, keys_df, "key", max_blocks))
    )
    assert match_counts.keys() >= {None, *range(5, 50_000, 5)}
    assert set(match_counts.values()) == {2}
    assert len(match_counts) - 10_000 <= most_others * 40_000


def test_empty_bloom_filter_matches_no_rows(spark):
    assert apply_bloom_filter(spark.range(100), spark.range(0), "id").count() == 0


@pytest.mark.parametrize("wanted", [0, 10_000])
def test_bloom_filter_split_is_disjoint_and_complete(spark, wanted):
    matched, unmatched = map(
        tuples,
        split_by_bloom_filter(
            spark.range(50_000), spark.range(wanted), "id", max_blocks=1
        ),
    )
    assert sorted(matched + unmatched) == [(row_id,) for row_id in range(50_000)]
    assert min(unmatched) >= (wanted,)


def test_bloom_filter_preserves_partitioning(spark):
    df = spark.range(100, numPartitions=7).withColumn(
        "scanned_by", F.spark_partition_id()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = apply_bloom_filter(df, spark.range(100), "id").select(
            "scanned_by", F.spark_partition_id()
        )
        assert set(tuples(filtered_df)) == {
            (partition, partition) for partition in range(7)
        }


@pytest.mark.parametrize(
    ("job", "parts"),
    [
        ("long_job_list", ("links", "boxes")),
        ("detail_title_report", ("heading", "page_text")),
    ],
)
def test_unreachable_pages_are_not_parsed(
    spark, wide_crawl, readings, tmp_path, job, parts
):
    data_dir = wide_crawl.write(tmp_path)
    expected = getattr(search, job)(InMemoryTables(data_dir))
    assert_same_rows(tuples(get_hiring_jobs()[job](spark, data_dir)), expected)
    company_page_count = len(wide_crawl.tables["fetch_log"]) - UNLINKED_PAGES
    assert all(0 < readings[part].value < company_page_count for part in parts)


@pytest.mark.parametrize(
    "job",
    [
        "ranked_hiring_report",
        "run_summary",
        "long_job_list",
        "seven_slot_run_report",
        "network_presence_report",
        "report_suite_export",
    ],
)
def test_limit_reports_first_companies_and_parses_only_their_pages(
    spark, wide_crawl, readings, tmp_path, job
):
    roster = wide_crawl.tables["roster"]
    roster.reverse()
    result_df = get_hiring_jobs()[job](
        spark, wide_crawl.write(tmp_path / "all"), limit=10
    )
    del roster[:-10]
    expected = getattr(search, job)(
        InMemoryTables(wide_crawl.write(tmp_path / "first"))
    )
    assert_same_rows(tuples(result_df), expected)
    assert 0 < readings["links"].value < UNLINKED_PAGES / 5


def test_report_suite_does_not_parse_unreachable_pages(
    spark, wide_crawl, readings, tmp_path
):
    data_dir = wide_crawl.write(tmp_path)
    cells_df = get_hiring_jobs()["report_suite_export"](spark, data_dir)
    assert_same_rows(
        tuples(cells_df), search.report_suite_export(InMemoryTables(data_dir))
    )
    parts = ("links", "boxes", "heading", "page_text")
    assert all(0 < readings[part].value < UNLINKED_PAGES / 5 for part in parts)


def test_refresh_with_limit_passes_through_remaining_companies(spark, shapes, tmp_path):
    data_dir = shapes.write(tmp_path)
    refreshed_rows = list(search.dated_roster_refresh(InMemoryTables(data_dir)))
    unchanged_rows = [(*row[:3], *[None] * len(row[3:])) for row in refreshed_rows[6:]]
    result_df = get_hiring_jobs()["dated_roster_refresh"](spark, data_dir, limit=6)
    assert_same_rows(tuples(result_df), refreshed_rows[:6] + unchanged_rows)


@pytest.mark.parametrize(
    "job",
    [
        "listing_layout_postings",
        "placeholder_home_pages",
        "page_kind_classifier",
    ],
)
def test_html_column_is_never_shuffled(spark, shapes, tmp_path, monkeypatch, job):
    dfs = capture_parquet_writes(monkeypatch)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dfs.append(get_hiring_jobs()[job](spark, shapes.write(tmp_path)))
        nodes = [path[0] for df in dfs for path in get_plan_paths(df)]
    shuffle_schemas = [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert shuffle_schemas and not [
        schema for schema in shuffle_schemas if "html" in schema
    ]
