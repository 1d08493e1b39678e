"""Jobs that train models on manual labels or earlier runs instead of using fixed keyword lists.

Each job saves its model to ``model_path``, which defaults to a scratch location. With
``train=False`` it loads the model from ``model_path`` and only scores. Labels from ``test_from``
onward are held out as a test set.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.dates import as_utc
from hiretrace.functions.features import link_tokens, page_tokens, title_tokens
from hiretrace.functions.text import find_all_matches
from hiretrace.functions.urls import url_key
from hiretrace.operators.archive import (
    company_run_window,
    deduplicate_reports,
    outcome,
    sightings,
)
from hiretrace.operators.classifier import TokenClassifier
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.pages import all_page_versions
from hiretrace.operators.sieve import apply_bloom_filter
from hiretrace.operators.similarity import find_nearest_sets
from hiretrace.plans.inputs import count_job_link_texts, read_pages
from hiretrace.rules import TEST_FROM
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import has_committed_version, resolve_output_path
from hiretrace.sources.tables import (
    FETCH_LOG,
    LINK_LABELS,
    PAGE_LABELS,
    RUN_ARCHIVE,
    Table,
)

# Minimum number of distinct title words a company needs for a meaningful similarity score.
MIN_TITLE_WORDS = 5


def job_link_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    train: bool = True,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a classifier to detect job posting links, and score every link on the current pages."""

    def load_examples() -> DataFrame:
        labels = _read_training_labels(
            spark, data_dir, LINK_LABELS, "is_job", test_from
        )
        return labels.withColumn("tokens", link_tokens("href", "link_text"))

    classifier = _train_or_load_classifier(spark, load_examples, model_path, train)
    pages = read_pages(spark, data_dir, "links")
    tokens = link_tokens("href", "text_spaced")
    links = pages.select("fetch_id", F.inline("links")).withColumn("tokens", tokens)
    return classifier.score(links, "true").selectExpr(
        "fetch_id",
        "link_pos",
        "href",
        "chance AS job_score",
        "chance >= 0.5 AS predicted_job",
    )


def page_kind_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    train: bool = True,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Classify every current page as home, careers, listing, posting, soft error or other."""
    parts = ("links", "heading", "page_text")
    extract = {"tokens": page_tokens()}

    def load_examples() -> DataFrame:
        # Labels also cover failed or superseded fetches; a Bloom filter drops most unlabelled ones.
        labels = _read_training_labels(
            spark, data_dir, PAGE_LABELS, "page_kind", test_from
        )
        fetches = FETCH_LOG.read(spark, data_dir).select(
            url_key("url").alias("url_key"),
            "fetch_id",
            "fetched_at",
            F.coalesce("html", F.lit("")).alias("html"),
        )
        labelled_ids = materialize(labels.select("fetch_id").distinct(), "reviewed")
        fetches = apply_bloom_filter(fetches, labelled_ids, "fetch_id")
        versions = materialize(
            all_page_versions(fetches, *parts, extract=extract), "versions"
        )
        return skew_safe_join(labels, versions, "fetch_id", "inner")

    pages = materialize(read_pages(spark, data_dir, *parts, extract=extract), "pages")
    predictions = _train_or_load_classifier(
        spark, load_examples, model_path, train
    ).predict(pages)
    return predictions.selectExpr(
        "fetch_id", "url_key", "label AS predicted_kind", "confidence"
    )


def role_family_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    train: bool = True,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a role family classifier on link text, and classify every job link text."""

    def load_examples() -> DataFrame:
        labels = _read_training_labels(
            spark, data_dir, LINK_LABELS, "role_family", test_from
        )
        return labels.filter(F.isnotnull("link_text")).withColumn(
            "tokens", title_tokens("link_text")
        )

    texts = count_job_link_texts(spark, data_dir).withColumn(
        "tokens", title_tokens("link_text")
    )
    predictions = _train_or_load_classifier(
        spark, load_examples, model_path, train
    ).predict(texts)
    return predictions.selectExpr("link_text", "links", "label AS predicted_family")


def hiring_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict which companies have jobs in the archive's latest run, using the earlier runs.

    The latest run is held out for evaluation. Earlier reports are the training examples: features
    describe the company as of that report, and the label is whether its next report had jobs.
    """
    archive = RUN_ARCHIVE.read(spark, data_dir)
    prior_runs = archive.filter(F.col("run_at") < archive.agg(F.max("run_at")).scalar())
    run_window = company_run_window()
    job_count = F.size("jobs")
    hiring_flag = F.least(job_count, F.lit(1))
    features = {
        "jobs": job_count,
        "hiring": hiring_flag,
        "outcome": outcome(),
        "last three": F.collect_list(hiring_flag).over(run_window.rowsBetween(-2, 0)),
        "fifths of runs hiring": F.round(5 * F.avg(hiring_flag).over(run_window)),
    }
    tokens = (
        F.concat(F.lit(f"{name} "), col.cast("string"))
        for name, col in features.items()
    )
    history = deduplicate_reports(prior_runs).select(
        "row_id",
        F.row_number().over(run_window).alias("runs_known"),
        F.array(*tokens).alias("tokens"),
        F.lead(job_count > 0).over(run_window).cast("string").alias("label"),
    )
    history = materialize(history, "history")
    classifier = _train_or_load_classifier(spark, history.dropna, model_path, train)
    forecast = classifier.score(history.filter(F.isnull("label")).drop("label"), "true")
    return forecast.selectExpr("row_id", "runs_known", "chance AS hiring_chance")


def hiring_peers(
    spark: SparkSession, data_dir: str, *, peers: int = 5, min_similarity: float = 0.2
) -> DataFrame:
    """Find each company's nearest neighbours by job title word overlap across all runs."""
    jobs = sightings(deduplicate_reports(RUN_ARCHIVE.read(spark, data_dir)))
    words = jobs.select(
        "row_id", F.explode(find_all_matches("title_key", r"\p{L}{2,}")).alias("word")
    )
    # The collected sets stay small: a company has at most one short job list per run.
    word_sets = (
        words.groupBy("row_id")
        .agg(F.collect_set(F.xxhash64("word")))
        .toDF("id", "items")
    )
    word_sets = materialize(
        word_sets.filter(F.size("items") >= MIN_TITLE_WORDS), "words"
    )
    return find_nearest_sets(word_sets, peers, min_similarity).toDF(
        "row_id", "peer_row_id", "similarity"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, table: Table, column: str, test_from: datetime
) -> DataFrame:
    labels = table.read(spark, data_dir).filter(
        F.col("labelled_at") < as_utc(test_from)
    )
    return labels.filter(F.isnotnull(column)).withColumn(
        "label", F.col(column).cast("string")
    )


def _train_or_load_classifier(
    spark: SparkSession,
    examples: Callable[[], DataFrame],
    model_path: str | None,
    train: bool,
) -> TokenClassifier:
    if train:
        classifier = TokenClassifier.train(examples())
        classifier.save(spark, resolve_output_path(spark, model_path))
        return classifier
    if model_path is None or not has_committed_version(spark, model_path):
        raise ValueError(
            "scoring without training needs the model_path of a stored model"
        )
    return TokenClassifier.load(spark, model_path)
