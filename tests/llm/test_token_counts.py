"""Test token counts against the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hiretrace.llm import jobs
from hiretrace.llm.arrays import flatten
from hiretrace.llm.token_counts import count_tokens, find_pre_token_offsets
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    read_generated_rows,
)
from tests.support.tables import assert_same_rows, tuples

TEXT_FRAGMENTS = (
    *" \n\t\r'.,1é日\0\x1c\x85\xa0\u2003\u3000²—",
    "  ",
    "'s",
    "'ll",
    "t",
    "word",
    "20",
)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library():
    return Tokenizer.from_file(get_tokenizer_path())


def encode(text):
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=3,
    )
)
def test_splitting_at_offsets_preserves_pre_tokens(texts):
    def pre_tokenize(parts):
        split = library().pre_tokenizer.pre_tokenize_str
        return [pre_token for part in parts for pre_token, _ in split(part)]

    data, offsets = flatten(pa.array(texts, pa.string()))
    segments = [
        data[a:b].tobytes().decode()
        for a, b in pairwise(find_pre_token_offsets(data, offsets))
    ]
    assert pre_tokenize(segments) == pre_tokenize(texts)


def test_job_matches_reference_tokenizer_without_shuffle(spark, corpus_dir):
    counts_df = jobs.document_token_counts(spark, corpus_dir)
    expected = []
    for doc_id, text in read_generated_rows(corpus_dir, "documents", "doc_id", "text"):
        expected.append(
            (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 1024)
        )
    assert_same_rows(tuples(counts_df), expected)
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("table_entries", [0, 50, 2**18])
def test_edge_case_counts_are_independent_of_lookup_table_size(spark, table_entries):
    special_texts = [
        "<|endoftext|>",
        "a <|endoftext|><|endoftext|>  b<|endoftext",
        "\0\0 \0",
    ]
    near_key_length = " ".join(
        "q" * size + suffix for size in range(19, 27) for suffix in "xe"
    )
    rows = [*make_edge_case_rows(), *enumerate([*special_texts, near_key_length], 200)]
    counts_df = count_tokens(
        documents(spark, rows, clashing=True), get_tokenizer_path(), table_entries
    )
    expected = [
        (row[0], len((row[1] or "").encode()), len(encode(row[1]))) for row in rows
    ]
    assert_same_rows(tuples(counts_df), expected)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))
