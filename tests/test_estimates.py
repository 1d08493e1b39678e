"""Tests comparing approximate and randomized jobs with exact results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from hiretrace.plans import crawl, models, sql
from tests.brute_force import pages, search
from tests.brute_force.analysis import normalize_text
from tests.brute_force.estimates import (
    sum_top_k_similarities,
    exact_page_rank,
    jaccard_similarity,
)
from tests.brute_force.web import group_by, is_usable, url_key
from tests.support.tables import run_sql, tuples


def test_crawl_coverage_is_within_five_percent(spark, data_dir, tables):
    by_day = group_by(
        filter(is_usable, tables.fetches), lambda fetch: fetch.fetched_at.date()
    )
    estimates = tuples(crawl.approx_crawl_coverage(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(by_day)
    for day, *counts in estimates:
        exact_counts = []
        for window_days in (1, 28):
            fetches = [
                f
                for other in by_day
                if 0 <= (day - other).days < window_days
                for f in by_day[other]
            ]
            exact_counts += [
                len({url_key(f.url) for f in fetches}),
                len({f.hostname for f in fetches} - {None}),
            ]
        assert counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_latency_percentiles_are_within_rank_error_bounds(spark, data_dir, tables):
    timed_fetches = (
        f
        for f in tables.fetches
        if None not in (f.hostname, f.http_status, f.elapsed_ms)
    )
    by_host = group_by(timed_fetches, lambda fetch: fetch.hostname)
    estimates = tuples(crawl.approx_fetch_latency(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(by_host)
    for hostname, fetch_count, slow_count, *percentiles in estimates:
        latencies = [fetch.elapsed_ms for fetch in by_host[hostname]]
        assert (fetch_count, slow_count) == (
            len(latencies),
            sum(ms > 12_000 for ms in latencies),
        )
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in latencies
            assert sum(ms < value for ms in latencies) / fetch_count <= quantile + 0.005
            assert (
                sum(ms <= value for ms in latencies) / fetch_count >= quantile - 0.005
            )


def test_host_ranks_are_within_a_tenth_of_a_percent(spark, data_dir, tables):
    edges = pages.host_edges(tables)
    ranks = tuples(crawl.host_link_rank(spark, data_dir))
    out_degree, in_degree = map(Counter, zip(*edges, strict=True))
    assert all(row[1:3] == (in_degree[row[0]], out_degree[row[0]]) for row in ranks)
    assert {row[0]: row[3] for row in ranks} == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )
    assert sum(row[3] for row in ranks) == pytest.approx(1)


def test_hiring_peers_approximate_exact_top_k_similarity(spark, data_dir):
    title_words = defaultdict(set)
    for job in run_sql(data_dir, sql.ARCHIVE_JOB_ROWS).to_pylist():
        title_words[job["row_id"]].update(
            re.findall(r"[^\W\d_]{2,}", job["title_key"] or "")
        )
    word_sets = {
        row_id: words for row_id, words in title_words.items() if len(words) >= 5
    }
    peers = tuples(models.hiring_peers(spark, data_dir))
    assert all(
        a != b and 0.2 <= score == jaccard_similarity(word_sets[a], word_sets[b])
        for a, b, score in peers
    )
    assert max(Counter(row_id for row_id, _, _ in peers).values()) <= 5
    assert sum(score for _, _, score in set(peers)) >= 0.9 * sum_top_k_similarities(
        word_sets
    )
