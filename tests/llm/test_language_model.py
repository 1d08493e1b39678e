"""Tests for the language model: exact counts, normalised probabilities and held-out scores."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hiretrace.llm import jobs, sql
from hiretrace.llm.frequent import collect_most_frequent
from hiretrace.llm.language_model import score_documents, train_language_model
from hiretrace.llm.maxent import BRANCHES, Architecture, ClassTree, Feature, MaxEnt
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support.tables import assert_same_rows, run_sql, tuples


def make_uniform_model(vocab_size, **architecture_kwargs):
    """Build an untrained model over ``vocab_size`` equally frequent tokens."""
    architecture = Architecture(hash_bits=12, **architecture_kwargs)
    tree = ClassTree.build(
        np.arange(vocab_size - 1), np.ones(vocab_size - 1), vocab_size, vocab_size
    )
    weights = np.zeros((architecture.rows, BRANCHES), np.float32)
    return MaxEnt(architecture, tree, weights, np.zeros(architecture.rows))


def test_job_counts_match_sql_and_model_beats_unigram_on_held_out_text(
    spark, test_data
):
    data_dir = str(test_data / "sf0.01")
    scores = sorted(jobs.language_model_scores(spark, data_dir).collect())
    expected = sorted(tuples(run_sql(data_dir, sql.UNIGRAM_SCORES)))
    assert [row[:5] for row in scores] == [row[:5] for row in expected]
    assert [row.base_score for row in scores] == pytest.approx(
        [row[5] for row in expected]
    )
    held_out = [row for row in scores if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2


def test_untrained_model_matches_unigram_including_uncached_tokens(spark):
    train_rows = make_edge_case_rows()
    eval_rows = [*train_rows, (7000, "never seen " + prose(7))]
    model = train_language_model(
        documents(spark, train_rows, clashing=True), cached_tokens=20, steps=0
    )
    scores = score_documents(
        documents(spark, eval_rows, clashing=True), model
    ).collect()
    expected = brute_force.compute_unigram_scores(
        [row[1] for row in train_rows], [row[1] for row in eval_rows]
    )
    assert_same_rows(
        [(*row[:3], round(row.base_score, 4)) for row in scores],
        [
            (row[0], n_tokens, n_known, round(base_score, 4))
            for row, (n_tokens, n_known, base_score) in zip(eval_rows, expected)
        ],
    )
    assert [r.score for r in scores] == pytest.approx(
        [r.base_score for r in scores], rel=1e-5
    )


def test_model_trained_on_empty_corpus_scores_text(spark):
    model = train_language_model(documents(spark, []))
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0, 1.0)


@pytest.mark.parametrize("size", [100, 5000])
def test_next_token_probabilities_sum_to_one(size):
    model = make_uniform_model(size)
    rng = np.random.default_rng(0)
    model.learn(rng.integers(0, 10, 20_000) ** 2, np.array([0, 20_000]))
    sequences = np.array([[4, 9, 16, token] for token in range(size)])
    probabilities = (
        np.exp(model.log_gains(sequences.ravel(), np.arange(size + 1) * 4)) / size
    )
    assert probabilities[3::4].sum() == pytest.approx(1, abs=1e-5)


def test_extreme_weights_give_finite_scores():
    base_model = make_uniform_model(700)
    weights = (
        np.random.default_rng(2)
        .choice([-500, 500], base_model.weights.shape)
        .astype(np.float32)
    )
    model = MaxEnt(base_model.architecture, base_model.tree, weights, base_model.visits)
    model_input = np.arange(700), np.array([0, 700])
    model.learn(*model_input)
    assert (
        np.isfinite(model.log_gains(*model_input)).all()
        and np.isfinite(model.weights).all()
    )


def test_scores_match_reference_class_tree_traversal():
    def compute_weight_index(feature_index, feature, history, group):
        context_hash = 0
        for token in (
            history[-distance] if distance <= len(history) else -1
            for distance in feature.distances
        ):
            is_class = feature.of_classes and token >= 0
            context_hash = (
                (
                    context_hash
                    + 1
                    + (int(tree.top_classes[token]) if is_class else token)
                )
                * hash_multiplier
                % 2**64
            )
            context_hash ^= context_hash >> 29
        table_index = int(tree.tiers[group]) * len(features) + feature_index
        return (table_index << 12) + (
            (context_hash ^ group * hash_multiplier % 2**64) >> 52
        )

    def compute_log_gain(history, token):
        total, slot = 0, int(tree.slots[token])
        while slot >= 0:
            group, branch = divmod(slot, BRANCHES)
            logits = sum(
                weights[compute_weight_index(*indexed_feature, history, group)]
                for indexed_feature in enumerate(features)
            )
            total += logits[branch] - np.log(np.exp(logits) @ tree.shares[group])
            slot = int(tree.parents[group])
        return total

    model = make_uniform_model(700)
    hash_multiplier = 0x9E3779B185EBCA87
    tree = model.tree
    features = model.architecture.features
    tokens = np.random.default_rng(1).integers(0, 26, 9000) ** 2
    model.learn(tokens, np.arange(0, 9001, 30))
    weights = model.weights
    sequences = tokens[:90].reshape(3, 30).tolist()
    expected = [
        compute_log_gain(sequence[:i], token)
        for sequence in sequences
        for i, token in enumerate(sequence)
    ]
    assert model.log_gains(tokens[:90], np.arange(0, 91, 30)) == pytest.approx(
        expected, abs=1e-4
    )


def test_context_distinguishes_long_words_among_250k_equally_frequent_tokens(spark):
    word_a = "государственный"
    word_b = "международный"
    rows = [(n, f"red {word_a} blue {word_b}") for n in range(200)]
    rows += [(n, " ".join(f"w{n // 2}x{k}" for k in range(1000))) for n in range(526)]
    model = train_language_model(documents(spark, rows))
    eval_texts = [
        f"red {word_a}",
        f"red {word_b}",
        f"red {word_a} blue {word_b}",
        f"red {word_a} blue {word_a}",
    ]
    scores = sorted(
        score_documents(documents(spark, list(enumerate(eval_texts))), model).collect()
    )
    assert (
        scores[0].score > scores[1].score + 0.5
        and scores[2].score > scores[3].score + 0.5
    )
    assert len(np.unique(ClassTree(*model.tree.value).slots)) > 250_000


def test_multi_partition_training_gain_is_close_to_single_partition(spark, test_data):
    docs_df = spark.read.parquet(str(test_data / "sf0.01/documents.parquet"))
    gains = []
    for num_partitions in (1, 32):
        train_df = docs_df.filter("doc_id % 7 != 2").repartition(num_partitions)
        model = train_language_model(train_df, topic=docs_df["lang"])
        scores = score_documents(docs_df.filter("doc_id % 7 = 2"), model).collect()
        gains.append(sum(row.score - row.base_score for row in scores))
    assert gains[1] == pytest.approx(gains[0], rel=0.1)


def test_only_skip_gram_feature_learns_non_adjacent_dependency():
    rng = random.Random(0)
    first_tokens = [rng.randrange(20) for _ in range(60_000)]
    tokens = np.array(
        [(first, 20 + rng.randrange(20), 40 + first) for first in first_tokens]
    ).ravel()
    offsets = np.arange(0, len(tokens) + 1, 3)
    probabilities = []
    for distance in (1, 2):
        model = make_uniform_model(60, features=(Feature((distance,)),))
        model.learn(tokens[:-300], offsets[:-100])
        probabilities.append(
            np.exp(model.log_gains(tokens[-300:], offsets[:101])[2::3].mean()) / 60
        )
    assert probabilities[0] < 0.06 and probabilities[1] > 0.6


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts_df = spark.range(100).selectExpr("greatest(id - 90, 1) AS count")
    sizes = [
        len(collect_most_frequent(counts_df, counts_df["count"], limit))
        for limit in (0, 3, 99, 100)
    ]
    assert sizes == [0, 3, 8, 100]


def test_known_tokens_have_unique_slots_and_frequent_tokens_are_near_root():
    frequencies = 10**6 // np.arange(1, 5001)
    tree = ClassTree.build(np.arange(5000), frequencies, frequencies.sum() + 9, 6000)
    assert len(set(tree.slots[:5000])) == 5000 and len(set(tree.slots[5000:])) == 1
    assert tree.tiers[tree.slots[[0, 9, 4999]] // BRANCHES].tolist() == [0, 1, 2]
