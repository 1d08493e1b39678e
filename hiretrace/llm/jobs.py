"""Jobs that run the corpus operators on full tables from a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.llm.chat import format_conversations
from hiretrace.llm.corpus import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    read_documents,
    word_count,
)
from hiretrace.llm.curriculum import assign_schedules_round_robin, plan_mix
from hiretrace.llm.language_model import score_documents, train_language_model
from hiretrace.llm.lines import remove_shared_lines
from hiretrace.llm.phrase_index import build_index, search_index
from hiretrace.llm.quality import evaluate_quality
from hiretrace.llm.ranked_search import build_impact_index, rank_documents
from hiretrace.llm.repair import repair_conversations
from hiretrace.llm.repeats import remove_repeats
from hiretrace.llm.sharding import assign_shards, write_shards
from hiretrace.llm.simhash import near_duplicate_groups
from hiretrace.llm.token_counts import count_tokens
from hiretrace.llm.url_filter import UrlRule, filter_urls
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import resolve_output_path
from hiretrace.sources.tables import PAGE_DUMP

# Decreasing, mid-peak and increasing schedules, with mean weights of 5, 2 and 1.
SCHEDULES = ((7, 5, 3), (1, 3, 1), (0, 1, 2))

SHARDS = 64

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def near_duplicates(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), max_distance=max_distance
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and flag outliers for their language and source."""
    return evaluate_quality(DOCUMENTS.read(spark, data_dir)).drop("document")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training mix with each document's sampled word count and training positions.

    ``SCHEDULES`` are assigned to sources round-robin. Documents are ordered by first use.
    """
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("words")
    )
    sizes = materialize(sizes, "sizes")
    plan = plan_mix(
        sizes, assign_schedules_round_robin(sizes, SCHEDULES), size=F.col("words")
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "positions",
    ).orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with 1/7 of the documents held out, then score all documents."""
    docs = DOCUMENTS.read(spark, data_dir)
    topic = F.col("lang") if "lang" in docs.columns else None
    model = train_language_model(docs.filter(~_is_held_out()), topic=topic)
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_length: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    return remove_repeats(DOCUMENTS.read(spark, data_dir), min_length).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = 10,
    slop: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Index the documents and count the words in each that overlap benchmark passages.

    The index is written to ``output`` so it can be reused for other benchmarks.
    """
    index = build_index(
        DOCUMENTS.read(spark, data_dir), resolve_output_path(spark, output)
    )
    return search_index(index, BENCHMARK.read(spark, data_dir), window, slop).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = SHARDS,
    output: str | None = None,
) -> DataFrame:
    """Write the documents as shards and return each document's shard assignment."""
    sharded_docs = assign_shards(DOCUMENTS.read(spark, data_dir), shards)
    written_docs = write_shards(sharded_docs, resolve_output_path(spark, output))
    return written_docs.select(
        "doc_id", "shard", F.sha2("text", 256).alias("text_sha256")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to similarity to rule-matched URLs."""
    return filter_urls(PAGE_DUMP.read(spark, data_dir), URL_RULES)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with the spans used to compute the loss."""
    return format_conversations(CONVERSATIONS.read(spark, data_dir))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply minimum-cost edits so each conversation alternates user and assistant turns."""
    return repair_conversations(CONVERSATIONS.read(spark, data_dir))


def shared_lines(
    spark: SparkSession, data_dir: str, *, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Count the shared lines dropped from each document, and hash the remaining text."""
    return remove_shared_lines(
        DOCUMENTS.read(spark, data_dir), min_documents, min_length
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_neighbours(
    spark: SparkSession, data_dir: str, *, count: int = 10, output: str | None = None
) -> DataFrame:
    """Find the top-ranked documents for each benchmark item, including paraphrases.

    The index is written to ``output`` so it can be reused for other queries.
    """
    index = build_impact_index(
        DOCUMENTS.read(spark, data_dir), resolve_output_path(spark, output)
    )
    return rank_documents(index, BENCHMARK.read(spark, data_dir), count)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
