"""Top-k BM25 document retrieval for large batches of queries.

The index is partitioned by document, so a frequent term's posting list is distributed across all
segments and building the index needs no shuffle. Impacts and weights use corpus-wide statistics, so
the global top-k documents are also in the top k of their segments. The executors pack the queries
into blocks, and a single scan of the index searches every segment for every block
(:mod:`~hiretrace.llm.impact_lists`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiretrace.llm.arrays import (
    TERM_SEPARATORS,
    lengths_to_offsets,
    rebatch_by_text_size,
    iter_word_chunks,
)
from hiretrace.llm.corpus import text_bytes
from hiretrace.llm.impact_lists import (
    SEGMENT_DOCUMENTS,
    SEGMENT_SCHEMA,
    Bm25,
    ImpactLists,
    build_segment,
    term_counts,
)
from hiretrace.llm.query_blocks import BROADCAST_BYTES, cross_join_query_blocks
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.sieve import apply_bloom_filter
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import replacing

SEGMENT_BYTES = 2**23

# Approximate size of a query block in bytes.
BLOCK_BYTES = 2**20

# Overhead in bytes per query term in a block, excluding the term's text.
_TERM_BYTES = 40


@dataclass(frozen=True)
class ImpactIndex:
    """A corpus's stored ``segments`` and its number of ``documents`` with at least one term."""

    segments: DataFrame
    documents: int


def build_impact_index(
    docs: DataFrame,
    path: str,
    ranking: Bm25 = Bm25(),
    segment_bytes: int = SEGMENT_BYTES,
) -> ImpactIndex:
    """Index every term of ``docs`` and write the index to ``path``.

    Terms are runs of ASCII alphanumerics and non-ASCII characters, with ASCII letters lowercased.
    Every row is a document, including duplicate rows and rows with a duplicate or null id. Null or
    blank texts have no terms and are not counted. Very long texts are processed in chunks. Other
    columns are ignored, and empty input yields an index that matches nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    stats = texts.select("text").mapInArrow(
        _compute_corpus_stats, "documents bigint, length bigint"
    )
    num_docs, total_length = (total or 0 for total in stats.groupBy().sum().first())
    build = partial(
        build_segment, ranking=ranking, documents=num_docs, total_length=total_length
    )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, segment_bytes):
            for start in range(0, len(batch), SEGMENT_DOCUMENTS):
                yield build(batch.slice(start, SEGMENT_DOCUMENTS))

    # By default Parquet would buffer 100 of these large rows before checking the row group size.
    parquet_options = {
        "parquet.block.size": 2**24,
        "parquet.page.size.row.check.min": 1,
    }
    with replacing(spark, path) as staging_path:
        writer = texts.mapInArrow(build_segments, SEGMENT_SCHEMA).write.options(
            **parquet_options
        )
        writer.parquet(f"{staging_path}/segments", compression="zstd")
        totals = spark.range(1, numPartitions=1).select(
            F.lit(num_docs).alias("documents")
        )
        totals.write.parquet(f"{staging_path}/totals")
    return open_impact_index(spark, path)


def open_impact_index(spark: SparkSession, path: str) -> ImpactIndex:
    """Load a stored index so it can be reused for other queries."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    return ImpactIndex(segments, spark.read.parquet(f"{path}/totals").first().documents)


def rank_documents(
    index: ImpactIndex,
    queries: DataFrame,
    count: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the top ``count`` documents scoring above 0 for the ``text`` of each ``item_id``.

    Each result has a 1-based ``rank``, a ``doc_id`` and an exact ``score`` that counts each
    distinct query term once. Ties are broken by ascending id, nulls last. Rows with the same item
    id, including null, are merged into one query; a query with no indexed terms returns no results.
    Other columns are ignored.

    Queries totalling up to ``broadcast_bytes`` are broadcast to the tasks that scan the index.
    Larger query sets use a shuffle join, with the same result.
    """
    if count < 1:
        raise ValueError("count must be positive")
    query_terms = materialize(_weighted_terms(index, queries), "query_terms")
    total_bytes = (
        query_terms.agg(F.sum(F.octet_length("term") + _TERM_BYTES)).first()[0] or 0
    )
    items = query_terms.groupBy("item_id").agg(
        F.expr("collect_list((term, weight)) AS terms")
    )
    block_id = F.pmod(
        F.xxhash64("item_id"), F.lit(total_bytes // BLOCK_BYTES + 1)
    ).alias("block")
    blocks = items.groupBy(block_id).agg(
        F.expr("sort_array(collect_list((item_id, terms))) queries")
    )

    segment_hash = F.hash("doc_ids", "norms")
    pairs = cross_join_query_blocks(
        index.segments, segment_hash, blocks, total_bytes, broadcast_bytes
    )
    schema = f"item_id {dict(queries.dtypes)['item_id']}, doc_id bigint, score bigint"
    hits = pairs.mapInArrow(partial(_search_segments, count=count), schema)

    rank_window = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("item_id", rank, "doc_id", "score").filter(
        F.col("rank") <= count
    )


def _weighted_terms(index: ImpactIndex, queries: DataFrame) -> DataFrame:
    """Return the terms of each ``item_id`` that can affect a score, with their IDF ``weight``."""
    items = queries.select("item_id", text_bytes())
    terms = items.mapInArrow(_extract_query_terms, items.toDF("item_id", "term").schema)
    terms = materialize(terms.distinct(), "terms")
    posting_counts = index.segments.select(
        F.inline(F.arrays_zip("terms", "lengths"))
    ).toDF("term", "length")
    doc_freqs = (
        apply_bloom_filter(posting_counts, terms, "term")
        .groupBy("term")
        .agg(F.sum("length").alias("holders"))
    )
    idf = F.ln(F.lit(2.0 * index.documents + 2) / (2 * F.col("holders") + 1))
    weights = doc_freqs.select("term", F.floor(1000 * idf).alias("weight")).filter(
        "weight > 0"
    )
    return skew_safe_join(terms, weights, "term", "inner")


def _compute_corpus_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = term_counts(batch["text"])
        yield pa.record_batch(
            {"documents": [np.count_nonzero(lengths)], "length": [lengths.sum()]}
        )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, offsets in iter_word_chunks(
            batch["text"], BLOCK_BYTES, TERM_SEPARATORS
        ):
            item_ids = batch["item_id"].take(
                np.repeat(np.arange(len(batch)), np.diff(offsets))
            )
            yield pa.record_batch(
                {"item_id": item_ids, "term": terms.cast(pa.binary())}
            )


def _search_segments(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=32)
    def get_top_scores(block_id: int, num_queries: int) -> list[list[int]]:
        """Return each query's top scores in this task, ascending, for pruning later segments."""
        return [[] for _ in range(num_queries)]

    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        segment = ImpactLists(pair)
        queries = pair["queries"].values
        terms, weights = queries.field("terms").flatten().flatten()
        offsets = lengths_to_offsets(queries.field("terms").value_lengths().to_numpy())[
            1:-1
        ]
        query_terms = zip(
            np.split(segment.find(terms), offsets),
            np.split(weights.to_numpy(), offsets),
        )
        results = []
        for scores, (list_ids, term_weights) in zip(
            get_top_scores(pair["block"].as_py(), len(queries)), query_terms
        ):
            top_hits = segment.best(
                list_ids,
                term_weights,
                count,
                floor=scores[0] if len(scores) == count else 1,
            )
            scores[:] = sorted(scores + top_hits.scores.tolist())[-count:]
            results.append(top_hits)
        doc_indices, scores, _ = zip(*results)
        query_indices = np.repeat(
            np.arange(len(queries)), [len(query_scores) for query_scores in scores]
        )
        yield pa.record_batch(
            {
                "item_id": queries.field("item_id").take(query_indices),
                "doc_id": segment.doc_ids.take(np.concatenate(doc_indices)),
                "score": np.concatenate(scores),
            }
        )
