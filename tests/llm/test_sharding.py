"""Test lookup table balance and stability, shard assignment and shard output."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from hiretrace.llm import jobs
from hiretrace.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    with_stored_positions,
)
from tests.llm.brute_force import build_shard_table
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    read_generated_rows,
)
from tests.support.tables import assert_same_rows, read_rows, tuples


def get_shard(key, table):
    return table[
        int.from_bytes(xxhash.xxh64_digest(key.encode(), 42), signed=True) % len(table)
    ]


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_slots_are_balanced_across_shards(shards):
    slot_counts = Counter(build_lookup_table(shards))
    assert sorted(slot_counts) == list(range(shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_adding_shard_reassigns_few_slots():
    num_reassigned = sum(
        a != b for a, b in zip(build_lookup_table(64), build_lookup_table(65))
    )
    assert TABLE_SIZE // 65 <= num_reassigned < 2 * TABLE_SIZE / 65


@pytest.mark.parametrize(("shards", "size"), [(0, 7), (8, 7), (4, 100)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_sharded_by_id_with_text_fallback(spark):
    rows = [*make_edge_case_rows(), (None, None)]
    table = build_shard_table(5, 101)
    docs = documents(spark, rows, clashing=True)
    sharded_df = assign_shards(docs, 5, 101)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert "BroadcastHashJoin" in get_physical_plan(sharded_df)
    keys = [(row[1] or "") if row[0] is None else str(row[0]) for row in rows]
    expected = [(row[0], get_shard(key, table)) for row, key in zip(rows, keys)]
    assert_same_rows(tuples(sharded_df.select("doc_id", "shard")), expected)


def test_stored_order_is_preserved_when_file_numbers_exceed_zero_padding(
    spark, tmp_path
):
    files = [(7, 999), (7, 1000), (10_001, 0), (99_999, 0), (100_000, 0)]
    for index, (task_id, file_number) in enumerate(files):
        rows = pa.table(
            {"doc_id": range(3 * index, 3 * index + 3), "text": ["c", "b", "a"]}
        )
        pq.write_table(
            rows, tmp_path / f"part-{task_id:05}-job-c{file_number:03}.parquet"
        )
    for docs in (spark.read.parquet(str(tmp_path)), spark.range(15).toDF("doc_id")):
        positions_df = with_stored_positions(docs).select("doc_id", "position")
        assert_same_rows(tuples(positions_df), [(n, n) for n in range(15)])


def test_job_writes_each_document_exactly_once(spark, corpus_dir, tmp_path):
    result_df = jobs.document_shards(
        spark, corpus_dir, shards=4, output=str(tmp_path / "shards")
    )
    rows = read_generated_rows(corpus_dir, "documents", "doc_id", "text")
    table = build_shard_table(4, TABLE_SIZE)
    expected = [(doc_id, get_shard(str(doc_id), table), text) for doc_id, text in rows]
    written_rows = [
        (row.doc_id, row.shard, row.text) for row in read_rows(tmp_path / "shards")
    ]
    assert_same_rows(written_rows, expected)
    assert_same_rows(
        tuples(result_df.select("doc_id", "shard")), [row[:2] for row in expected]
    )
