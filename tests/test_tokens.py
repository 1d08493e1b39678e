"""Test the number of sorts in the tokenization query plan."""

from __future__ import annotations

from hiretrace.operators.tokens import extract_token_features
from hiretrace.plans.inputs import load_place_index
from tests.support.tables import (
    DataFolder,
    get_plan_paths,
    tuples,
    capture_parquet_writes,
)


def test_text_and_part_windows_reuse_sorts(spark, tmp_path, monkeypatch):
    place_index = load_place_index(spark, DataFolder().write(tmp_path))
    row = b"1", "Night Baker - New South Wales", "title", "a.example", "a.example"
    texts_df = spark.createDataFrame(
        [row], ["digest", "text", "context", "first_host", "last_host"]
    )
    written_dfs = capture_parquet_writes(monkeypatch)
    tokens = tuples(
        extract_token_features(texts_df, place_index).select("at", "part", "word")
    )
    assert sorted(tokens) == [
        (0, 0, "Night"),
        (1, 0, "Baker"),
        (2, 1, "New South Wales"),
    ]
    assert [path[0].nodeName() for path in get_plan_paths(written_dfs[0])].count(
        "Sort"
    ) <= 3
