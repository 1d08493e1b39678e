"""Test mix targets against brute-force reallocation, and positions against their schedules."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from hiretrace.llm import jobs
from hiretrace.llm.curriculum import (
    MixBudget,
    assign_schedules_round_robin,
    plan_mix,
    training_order,
)
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_rows, read_generated_rows
from tests.support.tables import assert_same_rows, settings


def create_schedules_df(spark, **weights):
    rows = [(source, [float(w) for w in values]) for source, values in weights.items()]
    return spark.createDataFrame(rows, "source string, weights array<double>")


def lot(doc_id):
    """Reproduce Spark's ``xxhash64(0, doc_id)``, where 0 is the sampling seed."""
    digest = xxh64_digest(doc_id.to_bytes(8, "little"), xxh64_intdigest(bytes(4), 42))
    return int.from_bytes(digest, signed=True)


def compute_expected_targets(rows):
    word_counts = Counter()
    for text, source in rows:
        word_counts[source] += len(brute_force.words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    return word_counts, brute_force.targets(
        word_counts, dict(zip(sorted_sources, cycle((5, 2, 1))))
    )


def test_job_meets_targets_regardless_of_partitioning(spark, corpus_dir):
    word_counts, targets = compute_expected_targets(
        read_generated_rows(corpus_dir, "documents", "text", "source")
    )
    plan_rows = jobs.curriculum_mix(spark, corpus_dir).collect()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
        assert row.source_size == word_counts[row.source]
        assert row.target == pytest.approx(targets[row.source])
    for (source, rows), weights in zip(
        sorted(rows_by_source.items()), cycle(jobs.SCHEDULES)
    ):
        rows.sort(key=lambda row: lot(row.doc_id))
        expected = brute_force.compute_training_positions(
            [r.size for r in rows], targets[source], weights
        )
        assert [row.positions for row in rows] == [
            pytest.approx(p, abs=1e-5) for p in expected
        ]
        target_error = sum(row.taken for row in rows) - targets[source]
        assert abs(target_error) <= max(row.size for row in rows) / 2
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert jobs.curriculum_mix(spark, corpus_dir).collect() == plan_rows


def test_source_proportions_follow_schedules(spark):
    sources = ("fading", "late", "steady")
    docs_df = documents(
        spark, [(n, "a b c", "en", sources[n % 3]) for n in range(3000)]
    )
    schedules_df = create_schedules_df(
        spark, fading=(2, 0), late=(0, 0, 4), steady=(1,)
    )
    samples = training_order(
        plan_mix(docs_df, schedules_df, MixBudget(total=1.5))
    ).collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    for progress in (0.1, 0.5, 0.75, 1.0):
        cumulative_counts = Counter(
            sample.row.source for sample in samples if sample.position <= progress
        )
        expected_fractions = (
            2 * progress - progress**2,
            max(2 * progress - 1, 0) ** 2,
            progress,
        )
        assert [cumulative_counts[name] for name in sources] == pytest.approx(
            [1500 * f for f in expected_fractions], abs=1
        )


def test_plan_includes_all_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows, clashing=True)
    plan_rows = plan_mix(
        docs_df, assign_schedules_round_robin(docs_df, jobs.SCHEDULES)
    ).collect()
    _, targets = compute_expected_targets((row[1], row[3]) for row in rows)
    assert_same_rows([entry.row[:4] for entry in plan_rows], rows)
    assert {entry.row.source: entry.target for entry in plan_rows} == pytest.approx(
        targets
    )
    assert all(not entry.positions for entry in plan_rows if not entry.size)


def test_excess_budget_uses_only_scheduled_sources_up_to_max_epochs(spark):
    docs_df = documents(
        spark, [(1, "a b", "en", "listed"), (2, "c d e", "en", "unlisted")]
    )
    plan_rows = plan_mix(
        docs_df,
        create_schedules_df(spark, listed=(1,)),
        MixBudget(total=9, max_epochs=3),
    ).collect()
    assert [(entry.target, len(entry.positions)) for entry in sorted(plan_rows)] == [
        (6, 3),
        (0, 0),
    ]


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="not negative"):
        plan_mix(
            documents(spark, [(1, "a", "en", "web")]),
            create_schedules_df(spark, web=(1, -1)),
        )


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_get_distinct_positions_without_partition_skew(spark, doc_id):
    rows = [(key, "a b c", "en", "web") for key in [doc_id] * 3000 + list(range(1000))]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {"spark.sql.shuffle.partitions": "16", **no_coalesce_conf}):
        plan_df = plan_mix(documents(spark, rows), create_schedules_df(spark, web=(1,)))
        plan_rows = plan_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([tuple(entry.row) for entry in plan_rows], rows)
    positions = sorted(position for entry in plan_rows for position in entry.positions)
    assert positions == pytest.approx([(n + 0.5) / 6000 for n in range(6000)])
    assert max(Counter(entry.task for entry in plan_rows).values()) < len(rows) / 3
