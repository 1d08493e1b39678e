"""Tests for the conditional random field against brute-force enumeration of tag sequences."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hiretrace.operators import crf
from hiretrace.operators.crf import PRESENCE, Labeller, following

TAGS = ("span", "left", "right")
FEATURES = "abcde"


@pytest.fixture(params=range(4))
def case(request):
    rng = random.Random(request.param)

    def make_token():
        features = rng.sample([*FEATURES, "unknown"], 2)
        return {
            "features": features,
            "possible": rng.randrange(2, 8),
            "joined": rng.random() < 0.6,
        }

    feature_names = (*FEATURES, PRESENCE, *map(following, TAGS))
    weights = {name: {tag: rng.gauss() for tag in TAGS} for name in feature_names}
    return weights, [
        [make_token() for _ in range(rng.randrange(1, 6))] for _ in range(12)
    ]


def score_all_tag_sequences(weights, sequence):
    for tags in product(TAGS, repeat=len(sequence)):
        prev_tags = [
            token["joined"] and prev for token, prev in zip(sequence, (None, *tags))
        ]
        span_count = sum(tag == "span" != prev for tag, prev in zip(tags, prev_tags))
        if span_count < 2 and all(
            t["possible"] >> TAGS.index(tag) & 1 for t, tag in zip(sequence, tags)
        ):
            active_features = [(PRESENCE, "span")] * span_count
            for token, tag, prev in zip(sequence, tags, prev_tags):
                active_features += [
                    (name, tag) for name in (*token["features"], following(prev))
                ]
            yield sum(
                weights[name][tag] for name, tag in active_features if name in weights
            ), list(tags)


def test_viterbi_finds_best_tag_sequence_with_at_most_one_span(case):
    weights, sequences = case
    decoded = Labeller.starting_from(TAGS, weights).decode(pa.array(sequences))
    assert decoded.to_pylist() == [
        max(score_all_tag_sequences(weights, seq))[1] for seq in sequences
    ]


def test_log_partition_function_and_gradient(case):
    weights, sequences = case
    model = Labeller.starting_from(TAGS, weights)
    counts = np.arange(len(sequences)) + 1
    lattice = crf._Lattice(pa.array(sequences), model.features, len(TAGS))
    log_z, gradient = lattice.log_total(model.weights, "possible", counts)
    expected_log_zs = [
        np.logaddexp.reduce([s for s, _ in score_all_tag_sequences(weights, seq)])
        for seq in sequences
    ]
    assert log_z == pytest.approx(counts @ expected_log_zs)
    delta = 1e-6 * np.random.default_rng(0).normal(size=gradient.shape)
    perturbed_log_z, _ = lattice.log_total(model.weights + delta, "possible", counts)
    assert perturbed_log_z - log_z == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_partial_labels_override_initial_weights_only_for_observed_features(spark):
    model = Labeller.starting_from(
        TAGS, {"a": {"span": 2}, "b": {"span": 2}, "c": {"right": 1}}
    )
    token = {"possible": 7, "joined": False, "fitting": model.bits("left", "right")}
    examples = pa.table({"sequence": [[token | {"features": ["a", "c"]}]] * 40})
    trained = model.trained(spark.createDataFrame(examples), max_examples=10)
    sequences = pa.array(
        [[token | {"features": ["a", "c"]}], [token | {"features": ["b"]}]]
    )
    assert model.decode(sequences).to_pylist() == [["span"], ["span"]]
    assert trained.decode(sequences).to_pylist() == [["right"], ["span"]]
