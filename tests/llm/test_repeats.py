"""Test suffix sorting against ``sorted`` and repeat removal against a brute-force window index."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiretrace.llm import jobs, repeats
from hiretrace.llm.arrays import lengths_to_offsets
from hiretrace.llm.excerpts import Excerpts, removed_ranges
from hiretrace.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_rows, prose, read_generated_rows
from tests.support.tables import assert_same_rows, tuples

TEXT_FRAGMENTS = (
    "a" * 9,
    "ab",
    "\0" * 7,
    "the quick brown fox ",
    "jumps over ",
    "é",
    "z",
)
NO_ANCHORS = np.empty(0, np.int64)


def cut(texts, length):
    data = np.frombuffer(b"".join(texts), np.uint8)
    origins = np.array([(index // 2, index, 0) for index in range(len(texts))])
    return Excerpts.cut(
        data, lengths_to_offsets([len(text) for text in texts]), origins, length, (0, 1)
    )


def check(spark, rows, **options):
    result = repeats.remove_repeats(
        documents(spark, rows, clashing=True), **options
    ).collect()
    distinct = list({(row[0], row[1] or "") for row in rows})
    expected = brute_force.remove_repeated_spans(
        distinct, options.get("min_length", 50)
    )
    assert_same_rows(
        [
            (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed)))
            for row in result
        ],
        [
            (row[0], deduped, tuple(spans))
            for row, (deduped, spans) in zip(distinct, expected)
        ],
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=12, max_size=120), st.data())
def test_suffixes_are_sorted_within_each_segment(text, data):
    raw, count = text.encode(), len(text) - 11
    bounds = sorted({0, count, *data.draw(st.lists(st.integers(0, count), max_size=4))})
    array = np.frombuffer(raw, np.uint8)
    suffixes, lcp = sort_suffixes(array, np.arange(count), np.array(bounds), 12)
    for start, end in pairwise(bounds):
        expected = sorted(
            range(start, end), key=lambda offset: raw[offset : offset + 12]
        )
        prefixes = (
            os.path.commonprefix([raw[a : a + 12], raw[b:]])
            for a, b in pairwise(expected)
        )
        assert suffixes[start:end].tolist() == expected
        assert lcp[start:end].tolist() == [0, *map(len, prefixes)]


def test_sort_detects_hash_collision_and_retries():
    # With base 1, the hash is the sum of the bytes, so 'ba' collides with 'ab'.
    args = np.frombuffer(b"baxaabxz", np.uint8), np.array([0, 4]), np.array([0, 2]), 4
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(*args, bases=[1])
    assert sort_suffixes(*args, bases=[1, 257])[0].tolist() == [4, 0]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=7,
    ),
    st.sampled_from([16, 21, 50]),
    st.sampled_from([1, 2, 1000]),
)
def test_excerpts_find_all_repeats_regardless_of_hot_anchors(texts, length, hot_step):
    encoded = [text.encode() for text in texts]
    distinct, duplicate_marks = cut(encoded, length).collapse()
    hot_anchors = np.unique(distinct.keys(NO_ANCHORS))[hot_step - 1 :: hot_step]
    marks = np.hstack(
        [duplicate_marks, *distinct.split_hot(hot_anchors).repeats(hot_anchors)]
    )
    expected = brute_force.remove_repeated_spans(
        [(n // 2, text) for n, text in enumerate(texts)], length
    )
    for index, (_, spans) in enumerate(expected):
        actual = removed_ranges(
            len(encoded[index]), marks[2:, marks[1] == index], length
        )
        assert list(map(tuple, actual.T.tolist())) == spans


def test_hot_anchor_is_split_across_keys():
    boilerplate = "all rights are reserved by the publisher"
    texts = [f"{prose(n, 9)} {boilerplate} {prose(n + 500, 9)}" for n in range(500)]
    excerpts, _ = cut([text.encode() for text in texts], 50).collapse()
    keys, counts = np.unique(excerpts.keys(NO_ANCHORS), return_counts=True)
    hot_anchors = keys[counts > 20]
    rebalanced, _ = excerpts.split_hot(hot_anchors).collapse()
    assert (
        counts.max() > 200
        and np.unique_counts(rebalanced.keys(hot_anchors)).counts.max() <= 20
    )


def test_job_matches_brute_force(spark, corpus_dir):
    rows = read_generated_rows(corpus_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), (deduped, spans) in zip(
        rows, brute_force.remove_repeated_spans(rows)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append((doc_id, size, size - len(deduped), len(spans), digest))
    assert any(row[2] for row in expected)
    assert_same_rows(tuples(jobs.repeated_passages(spark, corpus_dir)), expected)


def test_edge_case_rows_match_brute_force(spark):
    check(spark, make_edge_case_rows())


def test_result_is_independent_of_partitioning_and_skew_thresholds(spark, monkeypatch):
    limits = {
        "SLICE_BYTES": 700,
        "GATHERED_EXCERPTS": 50,
        "SAMPLE_SHARE": 1.0,
        "HOT_EXCERPTS": 5,
    }
    for name, value in (limits | {"BUCKET_BYTES": 300, "FAN_OUT": 4}).items():
        monkeypatch.setattr(repeats, name, value)
    rng, shared_text = random.Random(0), prose(0, 900)
    rows = [
        (n, prose(n, 9) + shared_text[: rng.randrange(90)] + prose(n % 7, 30))
        for n in range(60)
    ]
    check(spark, [*rows, (30, shared_text), (99, shared_text)], min_length=32, passes=3)
