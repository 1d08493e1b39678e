"""Tests that pages are parsed in chunks to bound Python worker memory."""

from __future__ import annotations

import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest

from hiretrace.operators.pages import CHUNK_BYTES, parse_markup
from tests.support.tables import listing

FETCH_SCHEMA = "url_key string, fetch_id bigint, fetched_at timestamp_ntz, html string"
PAGE = "<h1>Jobs</h1>" + listing(("Night Baker " * 1000, "/jobs/1"))


@pytest.fixture
def read_batch(spark, monkeypatch):
    """Return a helper that lazily runs the mapInArrow function on one batch of fetches."""
    fetches_df = spark.createDataFrame([], FETCH_SCHEMA)
    monkeypatch.setattr(type(fetches_df), "mapInArrow", lambda _, func, schema: func)

    def parse_batch(rows, *parts):
        url_keys, fetch_ids, days, bodies = zip(*rows, strict=True)
        timestamps = [datetime(2025, 1, day) for day in days]
        columns = [
            list(url_keys),
            list(fetch_ids),
            timestamps,
            pa.array(bodies, pa.binary()),
        ]
        map_func = parse_markup(fetches_df, *parts, skip_replaced=["url_key"])
        return map_func(iter([pa.record_batch(columns, fetches_df.columns)]))

    return parse_batch


@pytest.mark.parametrize(
    "parts",
    [
        ("links", "heading", "page_text", "page_lines", "json_records"),
        ("boxes", "links"),
        ("page_text",),
        ("links",),
        ("heading", "links"),
    ],
)
def test_peak_memory_stays_well_below_batch_size(read_batch, parts):
    batches = read_batch([(str(n), n, 1, PAGE) for n in range(2000)], *parts)
    tracemalloc.start()
    try:
        page_count = sum(map(len, batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert page_count == 2000
    assert peak_bytes < 10 * CHUNK_BYTES < page_count * len(PAGE) / 4


def test_oversized_pages_are_parsed_individually_without_truncation(read_batch):
    text = "word " * CHUNK_BYTES + "Remote"
    batches = read_batch([(str(n), n, 1, text) for n in range(3)], "page_text")
    assert [batch["page_text"].to_pylist() for batch in batches] == [[text]] * 3


def test_fetches_are_deduplicated_across_chunks(read_batch):
    url_keys = [None, *map(str, range(99))]
    rows = [(url_keys[n % 100], n, 1 if n < 100 else 2, PAGE) for n in range(300)]
    batches = list(read_batch(rows, "links"))
    assert len(batches) > 1
    assert pa.Table.from_batches(batches)["fetch_id"].to_pylist() == list(
        range(100, 200)
    )


@pytest.mark.parametrize("headings", [2000, 8000])
def test_unclosed_headings_use_memory_linear_in_page_size(read_batch, headings):
    # Synthetic malformed HTML: each heading is nested inside all previous ones.
    html = "<h1>Job " * headings + '<a href="/jobs/1">Baker'
    batches = read_batch([("home", 1, 1, html)], "heading", "links")
    tracemalloc.start()
    try:
        (batch,) = batches
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert batch["heading"].to_pylist() == ["Job" * headings + "Baker"]
    assert [link["href"] for link in batch["links"][0].as_py()] == ["/jobs/1"]
    assert peak_bytes < 100 * len(html)
