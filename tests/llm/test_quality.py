"""Test text statistics against brute force, and robust estimates against a known distribution."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hiretrace.llm import jobs, quality
from tests.llm import brute_force
from tests.llm.support import documents, make_edge_case_rows, prose, read_generated_rows
from tests.support.tables import assert_same_rows, tuples


def test_quality_matches_brute_force_for_edge_case_rows_and_stratum_sizes(spark):
    rows, expected_stats = make_edge_case_rows(), []
    rows += [
        (1000 + n, prose(n, 70 + 3 * n), "en", f"web{n % 7 // 6}") for n in range(140)
    ]
    # Add languages of varying size with one symbol-heavy text each, then sources that
    # contain only symbol-heavy texts.
    for size in (1, 2, 29, 30):
        rows += [(2000, prose(n, 90 + n), f"l{size}", "web") for n in range(1, size)]
        rows += [(3000, prose(0).replace(" ", "$$$ "), f"l{size}", "web")]
    rows += [
        (4000, prose(n).replace(" ", "| "), "en", f"t{n // 30}") for n in range(59)
    ]
    for doc_id, text, *_ in rows:
        counts = brute_force.statistics(text)
        expected_stats.append(
            (doc_id, *counts, counts[0] < 50 or 100 * counts[-1] > 50 * counts[0])
        )
    passing_rows = [
        (row, stats) for row, stats in zip(rows, expected_stats) if not stats[-1]
    ]
    expected_distances = brute_force.compute_quality_distances(
        [row[1:] for row, _ in passing_rows]
    )
    expected_results = [
        (*stats, distance**2 <= 38.2583)
        for (_, stats), distance in zip(passing_rows, expected_distances)
    ]

    results = quality.evaluate_quality(documents(spark, rows, clashing=True)).collect()
    assert_same_rows(
        [row[:8] for row in results],
        expected_results + [(*r, False) for r in expected_stats if r[-1]],
    )
    actual_distances = sorted(row.distance for row in results if not row.base_failed)
    assert actual_distances == pytest.approx(sorted(expected_distances), rel=1e-4)
    assert {(r.doc_id, r.kept) for r in results if r.doc_id in (2000, 3000, 4000)} == {
        (2000, True),
        (3000, False),
        (4000, True),
    }


def test_language_and_source_columns_are_optional(spark):
    docs_df = documents(spark, [(1, prose(1)), (2, "short")]).drop("lang", "source")
    assert tuples(quality.drop_low_quality(docs_df)) == [(1, prose(1))]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).selectExpr("md5(string(id)) AS word")
    words_by_hash_df = words_df.groupBy(F.expr("hash(word, 'b', 'c')")).agg(
        F.collect_list("word").alias("all")
    )
    word_a, word_b, *_ = words_by_hash_df.filter(F.size("all") > 1).first()["all"]
    texts = [
        f"{word_a} b c {word_b} b c",
        f"{word_a} b c x {word_b} b c y {word_a} b c",
    ]
    stats_df = quality.text_statistics(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        tuples(stats_df.select("document.doc_id", "n_repeat_words")), [(0, 0), (1, 6)]
    )


def test_job_agrees_with_quality_labels(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    results_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, data_dir).collect()
    }
    for doc_id, text in read_generated_rows(data_dir, "documents", "doc_id", "text"):
        assert results_by_id[doc_id][1:6] == brute_force.statistics(text)
    labels = read_generated_rows(data_dir, "labels", "doc_id", "quality")
    predictions = [
        (results_by_id[key].kept, is_good)
        for key, is_good in labels
        if not results_by_id[key].base_failed
    ]
    assert (
        np.mean([is_retained for is_retained, is_good in predictions if is_good])
        >= 0.99
    )
    assert (
        np.mean([is_retained for is_retained, is_good in predictions if not is_good])
        <= 0.05
    )


def test_outlier_detection_is_per_source_and_robust_to_one_third_contamination(spark):
    def generate_symbol_heavy_text(seed):
        return prose(seed, 80 + seed % 90).replace(" ", "| ")

    clean_rows = [(n, prose(n, 80 + n), "en", None) for n in range(80)]
    outlier_rows = [
        (n, generate_symbol_heavy_text(n), "en", None) for n in range(100, 140)
    ]
    table_source_rows = [
        (n, generate_symbol_heavy_text(n), "en", "tables") for n in range(200, 240)
    ]
    docs_df = documents(
        spark, clean_rows + outlier_rows + table_source_rows, clashing=True
    )
    retained_df = quality.drop_low_quality(docs_df)
    assert retained_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in retained_df.collect()) == [
        row[0] for row in clean_rows + table_source_rows
    ]


def test_robust_estimate_recovers_mean_and_covariance_under_contamination(spark):
    rng = np.random.default_rng(0)
    n_features = len(quality.FEATURES)
    covariance = 25 * (0.3 * np.eye(n_features) + 0.7)
    inliers = rng.multivariate_normal(np.arange(n_features), covariance, 4000)
    # These outliers look typical in each feature but violate the correlation between features.
    outliers = rng.normal(
        np.arange(n_features) + 9 * (-1) ** np.arange(n_features), 3, (600, n_features)
    )
    columns = {
        f"x{i}": values for i, values in enumerate(np.vstack([inliers, outliers]).T)
    }
    features_df = spark.createDataFrame(pa.table({"stratum": [1] * 4600, **columns}))
    (estimate,) = quality.robust_estimates(features_df).collect()

    precision = np.reshape(estimate.precision, (n_features, n_features))
    assert estimate.centre == pytest.approx(np.arange(n_features), abs=0.6)
    assert np.linalg.inv(precision) == pytest.approx(covariance, rel=0.35)
    deviations = outliers - estimate.centre
    assert np.median(np.einsum("ni,ij,nj->n", deviations, precision, deviations)) > 50


def test_chi_squared_quantiles_match_reference_values():
    assert quality.chi_squared_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)
    assert quality.chi_squared_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)
