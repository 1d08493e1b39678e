"""Test SimHash fingerprints, near-duplicate pairs and groups against an all-pairs reference."""

from __future__ import annotations

import random
import re
import tracemalloc
from itertools import combinations

import pytest

from hiretrace.llm import jobs, simhash
from hiretrace.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_rows, prose, read_generated_rows
from tests.support.tables import assert_same_rows, tuples


def test_job_matches_brute_force(spark, corpus_dir):
    rows = read_generated_rows(corpus_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.fingerprint(text) for doc_id, text in rows}
    component_ids = brute_force.find_connected_components(fingerprints)
    assert len(set(component_ids.values())) < len(rows)
    assert_same_rows(
        tuples(jobs.near_duplicates(spark, corpus_dir)),
        [
            (doc_id, f"{value:016x}", component_ids[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, distance):
    rng = random.Random(distance)
    bits = [1 << shift for shift in range(63)] + [-(1 << 63)]
    fingerprints = {sum(rng.sample(bits, rng.randrange(4))) for _ in range(400)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    assert (
        set(
            tuples(find_near_duplicate_pairs(fingerprints_df, distance, bucket_size=24))
        )
        == expected
    )


def test_edge_case_rows_are_fingerprinted_and_grouped(spark):
    rows = make_edge_case_rows()
    groups = near_duplicate_groups(documents(spark, rows, clashing=True)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64) for row in groups],
        [(row[0], brute_force.fingerprint(row[1])) for row in rows],
    )
    assert {row.doc_id for row in groups if row.component_id == 0} == {
        0,
        1,
        2,
        10,
        11,
        12,
    }
    assert {row.component_id for row in groups if row.doc_id is None} == {101, None}


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(1, 4000)
    duplicates = [
        (n, long_text.upper() if n % 2 else f"{long_text} extra{n}")
        for n in range(10, 40)
    ]
    other_rows = [
        (5, prose(2)),
        (5, prose(2)),
        (5, prose(3)),
        (None, prose(4)),
        (None, prose(2)),
    ]
    docs = documents(spark, duplicates + other_rows, clashing=True)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        tuples(deduped_df.select("doc_id", "text")), [duplicates[0], *other_rows[1:4]]
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_chunked_hashing_preserves_fingerprint(monkeypatch, size):
    monkeypatch.setattr(simhash, "_PORTION", re.compile(rb".{1,4}\S*", re.DOTALL))
    for text in (prose(1), "one        two", "a b c d", " " * 9):
        assert simhash._fingerprint(
            text.encode(), size
        ) % 2**64 == brute_force.fingerprint(text, size)


def test_fingerprinting_large_text_uses_bounded_memory():
    text = b"extraordinarily uncharacteristic counterrevolutionaries " * 360_000
    tracemalloc.start()
    simhash._fingerprint(text, 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 30 * 2**20
