"""Test phrase and proximity matching against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from hiretrace.llm import jobs, phrase_index, sql
from hiretrace.llm.phrase_index import (
    build_index,
    drop_contaminated,
    open_index,
    search_index,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)
from tests.support.tables import assert_same_rows, run_sql, tuples


def benchmark(spark, items):
    return create_df(
        spark, items, {"item_id": pa.int64(), "text": pa.string()}, clashing=True
    )


def check(result_df, rows, items, **options):
    distinct_docs = list({(row[0], row[1] or "") for row in rows})
    expected = brute_force.contamination(
        [text for _, text in distinct_docs], items, **options
    )
    assert_same_rows(
        [(*row[:3], *row.item_ids) for row in result_df.collect()],
        [
            (row[0], n_words, n_matched, *item_ids)
            for row, (n_words, n_matched, item_ids) in zip(distinct_docs, expected)
        ],
    )


def test_job_matches_sql(spark, corpus_dir):
    expected = tuples(run_sql(corpus_dir, sql.BENCHMARK_CONTAMINATION))
    assert any(row[-1] for row in expected)
    assert_same_rows(tuples(jobs.benchmark_contamination(spark, corpus_dir)), expected)


def test_handles_edge_case_rows_and_benchmark_items(spark, tmp_path):
    rows = make_edge_case_rows()
    items = [
        *enumerate(EDGE_CASE_TEXTS, 5),
        (None, prose(104)),
        (9, prose(101)),
        (9, prose(101)),
    ]
    index = build_index(documents(spark, rows, clashing=True), str(tmp_path / "index"))
    check(search_index(index, benchmark(spark, items)), rows, items)
    check(
        search_index(open_index(spark, str(tmp_path / "index")), benchmark(spark, [])),
        rows,
        [],
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_small_vocabulary_across_many_segments_and_blocks(
    spark, tmp_path, monkeypatch, slop
):
    def generate_text(word_limit):
        return " ".join(
            rng.choices("abcde", (9, 5, 3, 2, 1), k=rng.randrange(2, word_limit))
        )

    monkeypatch.setattr(phrase_index, "CANDIDATES", 20)
    rng = random.Random(slop)
    rows = [(n, generate_text(30)) for n in range(80)]
    items = [(n, generate_text(9)) for n in range(14)]
    index = build_index(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=300
    )
    result_df = search_index(
        index, benchmark(spark, items), window=4, slop=slop, block_bytes=80
    )
    check(result_df, rows, items, window=4, slop=slop)


def test_benchmark_above_broadcast_threshold_uses_one_scan_and_no_broadcast(
    spark, tmp_path
):
    rows = [(n, prose(n)) for n in range(60)]
    items = [(n, prose(n, 15)) for n in range(0, 400, 3)]
    index = build_index(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=9000
    )
    result_df = search_index(
        index, benchmark(spark, items), block_bytes=1000, broadcast_bytes=0
    )
    assert get_physical_plan(result_df).count("FileScan parquet [documents") == 1
    assert "Broadcast" not in get_physical_plan(result_df)
    check(result_df, rows, items)


def test_match_word_offsets_are_relative_to_document_start(spark, tmp_path):
    docs_df = documents(spark, [(n, "x " * n + "alpha y beta") for n in range(4)])
    index = build_index(docs_df, str(tmp_path / "index"))
    results = sorted(
        search_index(index, benchmark(spark, [(7, "alpha beta")]), slop=1).collect()
    )
    assert [row.matches for row in results] == [[(n, n + 3, "7")] for n in range(4)]


def test_phrases_do_not_match_across_document_boundaries(spark):
    rows = [
        (1, "ends in alpha"),
        (2, "beta is first"),
        (3, "ALPHA, beta!"),
        (None, "alpha beta"),
    ]
    docs_df = (
        documents(spark, rows, clashing=True).coalesce(1).sortWithinPartitions("doc_id")
    )
    retained_df = drop_contaminated(docs_df, benchmark(spark, [(1, "alpha beta")]))
    assert retained_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in retained_df.collect()) == [1, 2]
