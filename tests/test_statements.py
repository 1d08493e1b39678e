"""Tests for the cheap prefilter that skips location and work mode matching for most sentences."""

from __future__ import annotations

from pyspark.sql import functions as F

from hiretrace.functions.text import may_contain
from hiretrace.functions.wording import WORK_MODE_STEMS, WORK_MODES
from hiretrace.plans.enrichment import _may_state_location
from tests.support.tables import evaluate_expression


def test_prefilter_matches_only_texts_containing_a_stem(spark):
    texts = [
        "We bake bread.",
        "Café © 2025",
        "",
        None,
        "REMOTE",
        "HYBRİD",
        "hybrıd",
        "on-ſite",
    ]
    result = evaluate_expression(spark, may_contain("a", WORK_MODE_STEMS), texts)
    assert result == [False, False, False, None, True, True, True, True]


def test_every_work_mode_pattern_contains_a_stem():
    patterns = f"{WORK_MODES['remote']}|{WORK_MODES['on-site']}".split("|")
    assert all(any(stem in pattern for stem in WORK_MODE_STEMS) for pattern in patterns)


def test_prefilter_matches_location_and_work_mode_statements_only(spark):
    positives = [
        "In Leeds.",
        "We are near 東京",
        "Leeds-based",
        "Our Leeds office",
        "TÉLÉTRAVAIL",
    ]
    positives += [
        "Two days from home",
        "3 days a week in the office",
        "Arbeit vor Ort",
        "HYBRİD",
    ]
    negatives = [
        "Berlin Bakers",
        "in bread",
        "plant-based",
        "Our home page",
        "A kind person",
        "",
    ]
    result = evaluate_expression(
        spark, _may_state_location(F.col("a")), positives + negatives
    )
    assert result == [True] * len(positives) + [False] * len(negatives)
