"""Test that each operator returns the same result when its input tasks fail and are retried."""

from __future__ import annotations

import os

import pytest
from pyspark import TaskContext

from hiretrace.llm.chat import format_conversations, compute_conversation_digests
from hiretrace.llm.curriculum import (
    assign_schedules_round_robin,
    plan_mix,
    training_order,
)
from hiretrace.llm.jobs import SCHEDULES, URL_RULES
from hiretrace.llm.language_model import score_documents, train_language_model
from hiretrace.llm.lines import remove_shared_lines
from hiretrace.llm.phrase_index import drop_contaminated
from hiretrace.llm.quality import drop_low_quality
from hiretrace.llm.ranked_search import build_impact_index, rank_documents
from hiretrace.llm.repair import repair_conversations, build_repair_report
from hiretrace.llm.repeats import remove_repeats
from hiretrace.llm.sharding import assign_shards, write_shards
from hiretrace.llm.simhash import drop_near_duplicates
from hiretrace.llm.token_counts import count_tokens
from hiretrace.llm.url_filter import filter_urls
from hiretrace.sources.scratch import materialize, new_scratch_path
from tests.llm.support import documents, prose
from tests.support.tables import assert_same_rows, tuples


def decontaminate(docs):
    benchmark_df = documents(docs.sparkSession, [(1, prose(7, 20))])
    return drop_contaminated(docs, benchmark_df.withColumnRenamed("doc_id", "item_id"))


def mix(docs):
    ordered_df = training_order(
        plan_mix(docs, assign_schedules_round_robin(docs, SCHEDULES))
    )
    return ordered_df.select("row.doc_id", "position")


def judge_urls(docs):
    url_expr = "concat('https://', source, '.example.net/', lang, '/', doc_id) AS url"
    return filter_urls(docs.selectExpr("doc_id AS page_id", url_expr), URL_RULES)


def docs_to_turns(docs):
    return docs.selectExpr(
        "doc_id % 9 AS conv_id", "doc_id AS turn", "source AS role", "text"
    )


def search(docs):
    index = build_impact_index(docs, new_scratch_path(docs.sparkSession, "index"))
    return rank_documents(index, docs.withColumnRenamed("doc_id", "item_id"))


OPERATORS = {
    "quality": drop_low_quality,
    "mix": mix,
    "repeats": lambda docs: remove_repeats(docs).drop("removed"),
    "near_duplicates": drop_near_duplicates,
    "language_model": lambda docs: score_documents(docs, train_language_model(docs)),
    "contamination": decontaminate,
    "urls": judge_urls,
    "chats": lambda docs: compute_conversation_digests(
        format_conversations(docs_to_turns(docs))
    ),
    "repairs": lambda docs: build_repair_report(
        repair_conversations(docs_to_turns(docs), part_turns=4)
    ),
    "lines": lambda docs: remove_shared_lines(docs, 2, resident_lines=0).drop(
        "dropped"
    ),
    "search": search,
    "tokens": lambda docs: count_tokens(
        docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ),
    "shards": lambda docs: write_shards(
        assign_shards(docs, 4), new_scratch_path(docs.sparkSession, "shards")
    ),
}


def fail_first_attempt(table, retry_counter):
    """Return the rows unchanged, failing each task's first attempt after it emits all batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the task is lost")
        retry_counter.add(1)

    return table.mapInArrow(inject_failure, table.schema)


@pytest.fixture(scope="module")
def results(spark, run_ahead):
    rows = [
        (n, prose(n % 70), "en" if n % 4 else "de", f"source{n % 3}") for n in range(90)
    ]
    docs = materialize(
        documents(spark, [*rows, (90, "too short", "en", "source0")]), "documents"
    )

    def run_with_and_without_failures(name):
        retry_counter = spark.sparkContext.accumulator(0)
        retried_rows = tuples(OPERATORS[name](fail_first_attempt(docs, retry_counter)))
        return retried_rows, tuples(OPERATORS[name](docs)), retry_counter

    return run_ahead(run_with_and_without_failures)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(results, name):
    retried_rows, baseline_rows, retry_counter = results[name].result()
    assert retry_counter.value > 0 and baseline_rows
    assert_same_rows(retried_rows, baseline_rows)
