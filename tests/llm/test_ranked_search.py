"""Test ranked search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hiretrace.llm import impact_lists, jobs, ranked_search, sql
from hiretrace.llm.impact_lists import Bm25, ImpactLists, build_segment, term_counts
from hiretrace.llm.ranked_search import (
    build_impact_index,
    open_impact_index,
    rank_documents,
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


def queries(spark, query_rows):
    return create_df(
        spark, query_rows, {"item_id": pa.int64(), "text": pa.string()}, clashing=True
    )


def make_impact_lists(texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [t.encode() for t in texts]}
    )
    segment = build_segment(
        batch, Bm25(), len(texts), int(term_counts(batch["text"]).sum())
    )
    return ImpactLists(segment.to_struct_array()[0])


def test_job_matches_sql(spark, corpus_dir):
    expected = tuples(run_sql(corpus_dir, sql.BENCHMARK_NEIGHBOURS))
    result_df = jobs.benchmark_neighbours(spark, corpus_dir)
    assert (
        expected
        and get_physical_plan(result_df).count("FileScan parquet [doc_ids") == 1
    )
    assert_same_rows(tuples(result_df), expected)


def test_handles_edge_case_rows_and_queries(spark, tmp_path):
    rows = make_edge_case_rows()
    query_rows = [
        *enumerate(EDGE_CASE_TEXTS, 5),
        (None, prose(104)),
        (9, prose(101)),
        (9, prose(101)),
    ]
    index = build_impact_index(
        documents(spark, rows, clashing=True), str(tmp_path / "index")
    )
    expected = brute_force.rank_documents_bm25(
        [row[:2] for row in rows], query_rows, count=4
    )
    assert_same_rows(
        tuples(rank_documents(index, queries(spark, query_rows), count=4)), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, ranked_search.BROADCAST_BYTES])
def test_ties_across_many_segments_and_blocks(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    def generate_text(word_limit):
        return " ".join(
            rng.choices("abcdef", (9, 5, 3, 2, 1, 1), k=rng.randrange(word_limit))
        )

    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 500)
    rng = random.Random(broadcast_bytes)
    bm25_params = {"k1_tenths": 12, "b_percent": 75}
    rows = [(doc_id, generate_text(6)) for doc_id in rng.sample(range(10**6), 1500)]
    query_rows = [(n, generate_text(7)) for n in range(25)]
    build_impact_index(
        documents(spark, rows), str(tmp_path / "index"), Bm25(**bm25_params), 900
    )
    index = open_impact_index(spark, str(tmp_path / "index"))
    result_df = rank_documents(
        index, queries(spark, query_rows), broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(
        tuples(result_df),
        brute_force.rank_documents_bm25(rows, query_rows, **bm25_params),
    )


def test_empty_corpus_or_query_set_returns_no_results(spark, tmp_path):
    for name, rows, query_rows in (
        ("a", [], [(1, "word")]),
        ("b", [(1, "word"), (2, None)], []),
    ):
        index = build_impact_index(documents(spark, rows), str(tmp_path / name))
        assert rank_documents(index, queries(spark, query_rows)).collect() == []


@pytest.mark.parametrize("seed", range(30))
def test_early_termination_matches_full_scan(monkeypatch, seed):
    rng = random.Random(seed)
    segment = make_impact_lists(
        [prose(rng.randrange(60), rng.randrange(1, 30), 12) for _ in range(150)]
    )
    posting_lists = segment.find(
        pa.array({term.encode() for term in brute_force.terms(prose(seed, 4, 14))})
    )
    query_args = (
        posting_lists,
        np.array([rng.choice((1, 1, 900)) for _ in posting_lists]),
        rng.choice((1, 3, 200)),
    )
    monkeypatch.setattr(impact_lists, "FIRST_DEPTH", 150)
    full_scan_result = segment.best(*query_args)
    monkeypatch.setattr(impact_lists, "FIRST_DEPTH", 1)
    monkeypatch.setattr(impact_lists, "GROWTH", 1)
    np.testing.assert_equal(segment.best(*query_args)[:2], full_scan_result[:2])


def test_search_terminates_once_top_k_scores_are_final():
    segment = make_impact_lists(
        ["rare common common"] * 3 + ["common and some other words"] * 5000
    )
    top_k = segment.best(
        segment.find(pa.array([b"rare", b"common"])), np.array([7000, 10]), 3
    )
    assert top_k.documents.tolist() == [0, 1, 2] and top_k.entries_read < 100


def test_counting_terms_in_20mb_text_uses_bounded_memory():
    text = pa.array([b"one two  three, " * 1_250_000])
    tracemalloc.start()
    segment = build_segment(
        pa.record_batch({"doc_id": [1], "text": text}), Bm25(), 1, 3_750_000
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.frombuffer(segment["repeats"][0].as_py(), "<u4").tolist() == [1_250_000] * 3
    )
    assert peak_bytes < 100 * 2**20
