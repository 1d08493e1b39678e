"""Build training shards from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result is
materialized as Parquet before the next stage starts. All stages except the last preserve the input
columns, regardless of their names. Texts are never truncated, and empty input yields empty output.
The output is partitioned into ``shard=N`` directories, each sorted by ``position``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hiretrace.llm.corpus import BENCHMARK, read_documents
from hiretrace.llm.curriculum import (
    assign_schedules_round_robin,
    plan_mix,
    training_order,
)
from hiretrace.llm.jobs import SCHEDULES, SHARDS
from hiretrace.llm.phrase_index import drop_contaminated
from hiretrace.llm.quality import drop_low_quality
from hiretrace.llm.sharding import assign_shards, with_stored_positions, write_shards
from hiretrace.llm.simhash import drop_near_duplicates
from hiretrace.session import build_session
from hiretrace.sources.scratch import materialize, releasing_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts count as short. A null language or source forms its own group. Duplicate
    rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null and empty texts form a single group. Only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the curriculum, in training order.

    Null and empty texts are excluded, a null source forms its own group, and duplicate rows count
    as separate documents. Ties in the schedule are broken by source, then by id.
    """
    return training_order(
        plan_mix(docs, assign_schedules_round_robin(docs, SCHEDULES))
    ).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``position`` in the stored training order, and its ``shard``.

    Existing columns with these names are overwritten. Every row is kept and gets a unique position.
    """
    return assign_shards(with_stored_positions(docs), SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with releasing_shuffles(spark):
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument("output", help="where the sharded documents are stored")
    options = parser.parse_args(argv)
    sharded_df = run(build_session("corpus pipeline"), options.data_dir)
    write_shards(sharded_df, options.output, order="position")


if __name__ == "__main__":
    main()
