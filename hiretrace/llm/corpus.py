"""Corpus table schemas, and the word and document definitions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.sieve import split_by_bloom_filter
from hiretrace.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    optional=("lang", "source", "n_chars"),
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

KEY_TYPE = "struct<doc_id:bigint, text_hash:bigint>"

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``, with null ``lang`` and ``source`` if missing."""
    return ensure_lang_and_source(DOCUMENTS.read(spark, data_dir))


def ensure_lang_and_source(docs: DataFrame) -> DataFrame:
    """Add ``lang`` and ``source`` as null columns if they are missing."""
    missing = (name for name in ("lang", "source") if name not in docs.columns)
    return docs.select(
        "*", *(F.lit(None).cast("string").alias(name) for name in missing)
    )


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary").alias(column)


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")


def document_key() -> Column:
    """Build the ``document`` key, which identifies documents even with null or duplicate ids.

    The key is a struct of ``doc_id`` and ``text_hash``, so rows with the same id and text count as
    one document. Null struct fields compare as equal in joins and aggregations.
    """
    doc_id = F.col("doc_id").cast("bigint")
    # Cast the key to the type it has in Parquet, so that joins can reuse an existing partitioning.
    key = F.struct(doc_id, F.xxhash64(text_or_empty()))
    return key.cast(KEY_TYPE).alias("document")


def drop_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``document`` is in ``excluded_keys``, keeping all columns.

    ``excluded_keys`` is read several times and should be materialized.
    """
    candidates, unmatched = _split_by_bloom_filter(docs, excluded_keys)
    return unmatched.union(_anti_join_documents(candidates, excluded_keys)).select(
        "row.*"
    )


def drop_duplicate_documents(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per ``document`` in ``duplicates``, or none if ``stays`` is false.

    ``duplicates`` must be materialized and list every document that has more than one row.
    """
    candidates, unmatched = _split_by_bloom_filter(docs, duplicates)
    deduped = _anti_join_documents(
        candidates, duplicates.filter("not stays")
    ).dropDuplicates(["document"])
    return unmatched.union(deduped).select("row.*")


def _split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for ``keys`` and definite non-matches.

    Both results have the columns ``document`` and ``row``. A Bloom filter on the ids is applied
    during the scan, so only the possible matches need a shuffle.
    """
    # Nest the caller's columns in a struct to avoid name collisions with intermediate columns.
    keyed = docs.select(
        F.col("doc_id").cast("bigint"), document_key(), F.struct("*").alias("row")
    )
    candidates, unmatched = split_by_bloom_filter(
        keyed, keys.select("document.doc_id"), "doc_id"
    )
    return candidates.drop("doc_id"), unmatched.drop("doc_id")


def _anti_join_documents(keyed: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    return skew_safe_join(keyed, excluded_keys.select("document"), "document", "anti")
