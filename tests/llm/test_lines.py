"""Test shared-line removal against a dict-based reference, and its underlying perfect hash."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hiretrace.llm import jobs, lines, sql
from hiretrace.llm.lines import build_line_table, drop_lines, remove_shared_lines
from hiretrace.llm.perfect_hash import PerfectHash
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_rows, get_physical_plan
from tests.support.tables import assert_same_rows, run_sql, tuples

NOTICE = "All rights reserved by the owner."


def check(cleaned_df, rows, **options):
    expected = brute_force.without_shared_lines([row[:2] for row in rows], **options)
    assert_same_rows(
        [(*row[:2], tuple(row[2]), row[3]) for row in tuples(cleaned_df)], expected
    )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[::2, 0], keys[1::4, 1] = 7, 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) <= 3.5 * size + 512


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([[1, 2], [3, 4], [1, 2]], np.uint64))


def test_job_matches_sql(spark, corpus_dir):
    expected = tuples(run_sql(corpus_dir, sql.SHARED_LINES))
    assert any(row[2] for row in expected)
    assert_same_rows(tuples(jobs.shared_lines(spark, corpus_dir)), expected)


@pytest.mark.parametrize("resident_lines", [0, lines.RESIDENT_LINES])
def test_handles_edge_case_rows_and_line_keys(spark, resident_lines):
    shared_lines = [
        "é" * 19,
        "🚀" * 20,
        "École normale supérieure",
        "\N{NO-BREAK SPACE}" + NOTICE,
    ]
    rows = make_edge_case_rows() + [
        (200 + n, "\n".join(shared_lines)) for n in range(3)
    ]
    rows += [(210, f" \t{NOTICE.upper()}\r\n\n{NOTICE}"), (211, NOTICE), (None, NOTICE)]
    rows += [(212, f"{NOTICE}\nmine\n{NOTICE}"), (213, "école normale supérieure")]
    rows += [(0, "Only two documents say this.")] * 3 + [
        (-1, "Only two documents say this.")
    ]
    rows += [(-2, (NOTICE + "\n" + "long " * 40 + "\n") * 85_000)]
    docs_df = documents(spark, rows, clashing=True)
    check(remove_shared_lines(docs_df, resident_lines=resident_lines), rows)


def test_table_with_resident_and_remote_shards_is_reusable_across_thresholds(
    spark, monkeypatch
):
    monkeypatch.setattr(lines, "SHARD_LINES", 16)
    rng = random.Random(3)
    texts = (
        "\n".join(f"line {int(900 ** rng.random())}" for _ in range(12))
        for _ in range(300)
    )
    rows = list(enumerate(texts))
    line_table = build_line_table(
        documents(spark, rows), min_length=6, resident_lines=60
    )
    assert line_table.resident > 1 and line_table.remote > 1
    for min_documents in (2, 5):
        cleaned_df = drop_lines(documents(spark, rows), line_table, min_documents)
        check(cleaned_df, rows, min_documents=min_documents, min_length=6)


def test_plan_has_no_join_or_shuffle_when_all_shards_are_resident(spark, corpus_dir):
    plan = get_physical_plan(jobs.shared_lines(spark, corpus_dir))
    assert "Exchange" not in plan and "Join" not in plan


def test_handles_empty_input_and_no_shared_lines(spark):
    assert remove_shared_lines(documents(spark, [])).collect() == []
    check(remove_shared_lines(documents(spark, [(1, None)])), [(1, None)])
