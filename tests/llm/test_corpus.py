"""Tests that dropping documents is exact for any ids and avoids shuffling retained rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from hiretrace.llm.corpus import document_key, drop_duplicate_documents, drop_documents
from tests.llm.support import documents
from tests.support.tables import assert_same_rows, settings, tuples

ROWS = [(1, "bad"), (1, "good"), (None, "bad"), (None, "good"), (2, None), (3, "good")]


def test_retains_rows_sharing_only_an_id_with_a_dropped_document(spark):
    docs_df = documents(spark, ROWS * 2, clashing=True)
    retained_df = drop_documents(
        docs_df, docs_df.filter("text = 'bad'").select(document_key())
    )
    assert retained_df.columns == docs_df.columns
    assert_same_rows(
        tuples(retained_df.select("doc_id", "text")),
        [r for r in ROWS * 2 if r[1] != "bad"],
    )


def test_deduplicates_retained_documents(spark):
    docs_df = documents(spark, [*ROWS * 3, (4, "single")], clashing=True)
    should_keep = ~F.col("text").eqNullSafe("bad")
    deduplicated_df = drop_duplicate_documents(
        docs_df,
        documents(spark, ROWS).select(document_key(), should_keep.alias("stays")),
    )
    expected = [(4, "single"), *(row for row in ROWS if row[1] != "bad")]
    assert_same_rows(tuples(deduplicated_df.select("doc_id", "text")), expected)


def test_nearly_all_retained_rows_stay_in_their_input_partition(spark):
    docs_df = spark.range(20_000, numPartitions=7).selectExpr(
        "id AS doc_id", "string(id) AS text", "spark_partition_id() AS scanned_by"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retained_df = drop_documents(
            docs_df, docs_df.filter("doc_id % 4 = 0").select(document_key())
        )
        partition_ids = tuples(retained_df.select("scanned_by", F.spark_partition_id()))
    assert len(partition_ids) == 15_000
    assert sum(before != after for before, after in partition_ids) < 150
