"""Tests that processing very long texts in chunks bounds memory without changing results."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiretrace.llm import language_model, phrase_index
from hiretrace.llm.excerpts import removed_ranges
from hiretrace.llm.maxent import BRANCHES, Architecture, ClassTree, MaxEnt

LONG_TEXT_SIZE = 20 * 2**20
SMALL_ARCHITECTURE = Architecture(token_bits=8, hash_bits=6)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_random_model():
    tree = ClassTree.build(
        np.arange(200), np.full(200, 3), 700, 2**SMALL_ARCHITECTURE.token_bits
    )
    weights = (
        np.random.default_rng(0)
        .normal(size=(SMALL_ARCHITECTURE.rows, BRANCHES))
        .astype(np.float32)
    )
    return MaxEnt(SMALL_ARCHITECTURE, tree, weights, np.zeros(SMALL_ARCHITECTURE.rows))


def compute_tokens_and_gains(texts, slice_bytes):
    model = make_random_model()
    tokens_by_doc = [[] for _ in texts]
    gains = []
    with patch.object(language_model, "SLICE_BYTES", slice_bytes):
        for tokens, offsets, model_input in language_model._iter_model_inputs(
            pa.array(texts), SMALL_ARCHITECTURE
        ):
            gains += model.log_gains(*model_input).tolist()
            for doc_tokens, start, end in zip(tokens_by_doc, offsets, offsets[1:]):
                doc_tokens += tokens[start:end].to_pylist()
    return tokens_by_doc, gains


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aB é\n", max_size=25), min_size=1, max_size=5), st.integers(1, 6)
)
def test_scores_are_independent_of_chunk_size(texts, slice_bytes):
    tokens, gains = compute_tokens_and_gains(texts, slice_bytes)
    assert tokens == [[*text.encode().lower().split(), b""] for text in texts]
    assert gains == pytest.approx(
        compute_tokens_and_gains(texts, LONG_TEXT_SIZE)[1], abs=1e-5
    )


def test_tokenizing_long_text_uses_bounded_memory():
    texts = pa.array([b"one two " * (LONG_TEXT_SIZE // 8)])
    chunks = language_model._iter_model_inputs(texts, SMALL_ARCHITECTURE)
    token_count, peak_bytes = measure_peak_memory(
        lambda: sum(len(tokens) for tokens, _, _ in chunks)
    )
    assert token_count == LONG_TEXT_SIZE // 4 + 1 and peak_bytes < 2 * LONG_TEXT_SIZE


def segments(texts, segment_bytes):
    batch = pa.record_batch(
        {"document": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    return list(phrase_index._build_segments(iter([batch]), segment_bytes))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aB é,", max_size=40), min_size=1, max_size=5), st.integers(1, 30)
)
def test_postings_are_independent_of_chunk_size(texts, segment_bytes):
    for segment in pa.Table.from_batches(segments(texts, segment_bytes)).to_pylist():
        words_by_doc = [
            texts[n].encode().lower().replace(b",", b" ").split()
            for n in segment["documents"]
        ]
        words = [word for doc_words in words_by_doc for word in doc_words]
        positions_by_term = [
            [i for i, word in enumerate(words) if word == term]
            for term in segment["terms"]
        ]
        assert sorted(segment["terms"]) == sorted(set(words))
        assert segment["word_counts"] == [len(doc_words) for doc_words in words_by_doc]
        assert segment["frequencies"] == [
            len(positions) for positions in positions_by_term
        ]
        assert np.frombuffer(segment["postings"], "<u4").tolist() == sum(
            positions_by_term, []
        )


def test_indexing_long_text_uses_bounded_memory():
    texts = [b"one two " * (LONG_TEXT_SIZE // 8)]
    (segment,), peak_bytes = measure_peak_memory(
        lambda: segments(texts, phrase_index.SEGMENT_BYTES)
    )
    assert (
        segment["frequencies"].to_pylist() == [[LONG_TEXT_SIZE // 8] * 2]
        and peak_bytes < 4 * LONG_TEXT_SIZE
    )


def test_computing_duplicate_ranges_in_long_text_uses_bounded_memory():
    half = LONG_TEXT_SIZE // 2
    # The first half is duplicate text except for its prefix; the second half copies the first.
    duplicate_runs = np.array([[1000, half], [half - 1049, half - 49], [0, -half]])
    spans, peak_bytes = measure_peak_memory(
        lambda: removed_ranges(LONG_TEXT_SIZE, duplicate_runs, 50)
    )
    assert (
        spans.T.tolist() == [[1000, half], [half + 1000, LONG_TEXT_SIZE]]
        and peak_bytes < 3 * LONG_TEXT_SIZE
    )
