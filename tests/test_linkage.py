"""Tests for record linkage between companies and network profiles. All test data is synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from hiretrace.operators.linkage import estimate_match_probabilities
from hiretrace.plans import roster, sql
from tests.brute_force.search import NETWORK, name_key, site_key
from tests.brute_force.web import InMemoryTables
from tests.support.tables import DataFolder, run_sql, tuples


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def test_slug_collisions_resolve_to_correct_profile_or_no_match(spark, tmp_path):
    folder = DataFolder()
    profile_names = {
        "app": "App Factory",
        "acme": "Acme Tools",
        "bolt": "Bolt Foods",
        "nova": "Nova Health",
        "nova-labs": "Nova Labs",
        "twin": "Twin Co",
        "zest": "Sign in",
        "zinc": "Sign in",
    }
    for slug, name in profile_names.items():
        folder.fetch(f"{NETWORK}/company/{slug}/jobs/", f"<h1>{name}</h1>")
    expected = {
        ("Acme Tools", "app.acme.example"): "acme",
        ("Acme Tool", "https://app.acme.example/"): "acme",
        ("Bolt Fods", "app.bolt.example"): "bolt",
        ("Cask", "app.cask.example"): None,
        ("Nova Health", "nova.example"): "nova",
        ("NH Holding", "nova.example"): "nova",
        ("Nova Labs", "nova.labs.example"): "nova-labs",
        ("Nova Bank", "nova.bank.example"): None,
        ("Twin Ca", "twin.a.example"): None,
        ("Twin Cb", "twin.b.example"): None,
        ("Lemon", "zest.example"): "zest",
        ("Sign in", None): None,
        (None, None): None,
    }
    for company in expected:
        folder.company(*company)
    result = sorted(
        roster.network_profile_matches(spark, folder.write(tmp_path)).collect()
    )
    assert [row.profile_key and row.profile_key.split("/")[4] for row in result] == [
        *expected.values()
    ]
    assert result[0].match_score > result[10].match_score


def test_matches_have_evidence_and_include_all_unambiguous_candidates(spark, test_data):
    tables = InMemoryTables(str(test_data / "sf0.01"))
    clusters = {
        row[0]: row[1] for row in tuples(run_sql(tables.data_dir, sql.COMPANY_CLUSTERS))
    }
    profiles = {
        key: (url_match[1].lower(), tables.page(key).heading.lower())
        for key in tables.snapshot
        if (url_match := re.fullmatch(f"{NETWORK}/company/([^/]+)/jobs/", key))
    }
    candidates = defaultdict(Counter)
    slug_clusters = defaultdict(set)
    for row, (key, (slug, name)) in product(tables.roster, profiles.items()):
        if slug in re.split("[./]", site_key(row) or ""):
            candidates[row.row_id][key] += 1
            slug_clusters[key].add(clusters[row.row_id])
        if name and name == name_key(row):
            candidates[row.row_id][key] += 1

    result = tuples(roster.network_profile_matches(spark, tables.data_dir))
    matches = {row_id: key for row_id, key, _ in result}
    assert len(result) == len(tables.roster)
    assert all(0 <= score <= 1 if key else score is None for _, key, score in result)
    assignments = {(key, clusters[row_id]) for row_id, key in matches.items() if key}
    assert len(assignments) == len(dict(assignments)) > 100
    for key, cluster in assignments:
        names = {
            name_key(row) or ""
            for row in tables.roster
            if clusters[row.row_id] == cluster
        }
        has_similar_name = any(
            edit_distance(name, profiles[key][1]) <= 2 for name in names
        )
        assert has_similar_name or slug_clusters[key] == {cluster}
    for row_id, evidence_counts in candidates.items():
        (key, count), *other_candidates = evidence_counts.items()
        competing_counts = (
            c[key]
            for other, c in candidates.items()
            if clusters[other] != clusters[row_id]
        )
        assert (
            other_candidates or max(competing_counts) >= count or matches[row_id] == key
        )


def test_expectation_maximization_recovers_known_mixture_probabilities():
    u_probs = (0.7, 0.2, 0.08, 0.02), (0.6, 0.3, 0.1), (0.8, 0.2)
    m_probs = (0.02, 0.03, 0.35, 0.6), (0.05, 0.35, 0.6), (0.25, 0.75)
    patterns = list(product(range(4), range(3), range(2)))
    non_match_counts, match_counts = (
        size
        * np.array(
            [np.prod([f[level] for f, level in zip(field_probs, p)]) for p in patterns]
        )
        for size, field_probs in ((700_000, u_probs), (300_000, m_probs))
    )
    counts = non_match_counts + match_counts
    assert estimate_match_probabilities(patterns, counts) == pytest.approx(
        match_counts / counts, abs=0.02
    )
