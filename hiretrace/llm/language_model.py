"""Train a maximum-entropy language model on a corpus and score documents with it.

Tokens are ASCII-lowercased words, plus an end token after each text. The model
(:mod:`~hiretrace.llm.maxent`) has no vocabulary: both context and target tokens are identified by a
hash of their bytes. Colliding tokens split their hash's probability in proportion to count + 1.
Tokens seen at most once share a single bucket in the same way, which lets the model learn where
unseen tokens are likely. With zero weights, it reduces to a unigram model with add-one smoothing.

Broadcast size is bounded by the architecture. Exact counts stay in a table and are joined, except
for a cache of the most frequent tokens, which does not affect results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hiretrace.llm.arrays import (
    WHITE_SPACE,
    flatten,
    list_column,
    lengths_to_offsets,
    run_sums,
    split_words,
    rebatch_by_text_size,
    to_binary_array,
)
from hiretrace.llm.corpus import text_bytes
from hiretrace.llm.frequent import collect_most_frequent
from hiretrace.llm.maxent import (
    BRANCHES,
    Architecture,
    ClassTree,
    MaxEnt,
    weight_precision,
)
from hiretrace.llm.string_table import KEY_BYTES, build_table, look_up, string_hashes
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize, releasing_shuffles

# Batch sizes in bytes for token counting and for training or scoring, respectively. A text longer
# than twice the batch size is split at a word boundary.
TALLY_BYTES, SLICE_BYTES = 2**21, 2**19

# A task flushes its partial token counts once it has buffered more than this many rows.
TALLY_ROWS = 2**18

# Weight rows per block and tasks per group when aggregating task updates.
BLOCK_ROWS, TEAM_TASKS = 2**11, 1024

_UPDATES_SCHEMA = "block bigint, visits binary, change binary"
_WORD_END = re.compile(b"[%s]|\\Z" % re.escape(WHITE_SPACE))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the ``count`` of each ``token`` in the training data."""

    architecture: Architecture
    counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    cached_counts: Broadcast
    tree: Broadcast
    # The weight matrix and each row's visit count from training.
    weights: Broadcast


def train_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    cached_tokens: int = 2**18,
    steps: int = 3,
    topic: Column | None = None,
) -> LanguageModel:
    """Count the tokens in ``docs``, then train on them for one epoch.

    Documents are split across ``steps`` rounds. In each round, every task starts from the same
    weights and runs SGD on its own partition. The gradients are then summed and scaled by each
    row's total visit count, so parallel training approximates single-task training. The weights
    still depend on input partitioning; the counts do not.

    Tokens are assigned to classes by frequency within their most common ``topic``, such as the
    language. Null text is treated as empty, duplicate rows each count, and other columns are
    ignored. Empty input gives a model containing only the unknown token.
    """
    spark = docs.sparkSession
    sc = docs.sparkSession.sparkContext
    topic = F.lit(0) if topic is None else F.hash(topic)
    partials = docs.select(topic.alias("topic"), text_bytes()).mapInArrow(
        _count_tokens, "token binary, topic int, count bigint"
    )
    by_topic = (
        partials.repartition("token")
        .groupBy("token", "topic")
        .agg(F.sum("count").alias("n"))
    )
    counts = by_topic.groupBy("token").agg(
        F.sum("n").alias("count"),
        F.max_by("topic", F.struct("n", "topic")).alias("topic"),
    )
    metrics = Observation()
    counts = counts.observe(
        metrics, F.sum("count").alias("total"), F.count("*").alias("distinct")
    )
    with releasing_shuffles(spark):
        counts = materialize(counts, "token-counts")
    total = metrics.get["total"] or 0
    distinct = metrics.get["distinct"]
    tree = sc.broadcast(
        tuple(_build_class_tree(counts, total + distinct + 1, architecture))
    )

    n_rows = architecture.rows
    weights = sc.broadcast((np.zeros((n_rows, BRANCHES), np.float32), np.zeros(n_rows)))
    for step in range(steps):
        texts = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step).select(
            text_bytes()
        )
        train_fn = partial(
            _train_partition, architecture=architecture, tree=tree, weights=weights
        )
        deltas = _aggregate_updates(texts.mapInArrow(train_fn, _UPDATES_SCHEMA), n_rows)
        updated = tuple(old + delta for old, delta in zip(weights.value, deltas))
        weights.unpersist()
        weights = sc.broadcast(updated)

    counts = counts.drop("topic")
    cacheable = counts.filter(f"count > 1 AND length(token) <= {KEY_BYTES}")
    tokens, frequencies = collect_most_frequent(
        cacheable, F.col("count"), cached_tokens
    ).columns
    cache = sc.broadcast(build_table(tokens.combine_chunks(), frequencies.to_numpy()))
    return LanguageModel(architecture, counts, total, distinct, cache, tree, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for
    every input row. ``score`` is the text's log10 probability, ``base_score`` is the same under the
    add-one unigram model, and ``n_known`` is the number of its tokens seen in training. Null text
    is treated as empty and contains only the end token. Very long texts are scored in full, in
    chunks with the context carried over.
    """
    score_fn = partial(
        _score_partition,
        architecture=model.architecture,
        cached_counts=model.cached_counts,
        tree=model.tree,
        weights=model.weights,
    )
    scored = docs.select(F.col("doc_id").cast("bigint"), text_bytes()).mapInArrow(
        score_fn,
        "doc_id bigint, n_tokens bigint, log_counts double, gain double, rare array<binary>",
    )
    scored = scored.withColumns(
        {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
    )
    scored = materialize(scored, "scores")

    rare = scored.select("row", F.explode("rare").alias("token"))
    rare = skew_safe_join(rare, model.counts, "token", "inner").groupBy("row")
    rare = rare.agg(
        F.count("*").alias("n_seen"), F.expr("sum(log10(count + 1))").alias("log_seen")
    )
    joined = (
        scored.drop("rare").join(rare, "row", "left").fillna(0, ["n_seen", "log_seen"])
    )

    log_counts = F.col("log_counts") + F.col("log_seen")
    log_normalizer = math.log10(model.total_tokens + model.distinct_tokens + 1)
    base_score = log_counts - F.col("n_tokens") * log_normalizer
    score = base_score + F.col("gain")
    return joined.select(
        "doc_id",
        "n_tokens",
        F.expr("n_tokens - n_rare + n_seen").alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _build_class_tree(
    counts: DataFrame, total_mass: int, architecture: Architecture
) -> ClassTree:
    """Build the class tree over token hashes. ``total_mass`` is the sum of all smoothed counts."""
    hash_udf = F.arrow_udf(
        lambda tokens: pa.array(_hash_tokens(tokens, architecture), pa.int32()), "int"
    )
    by_hash = (
        counts.select("*", hash_udf("token").alias("hash"))
        .groupBy("hash")
        .agg(
            F.expr("sum(count + 1) AS mass"),
            F.expr("max((count, topic)).topic AS topic"),
        )
    )
    known = by_hash.filter("mass > 2").toArrow()
    known = known.sort_by(
        [("topic", "ascending"), ("mass", "descending"), ("hash", "ascending")]
    )
    hashes = known["hash"].to_numpy()
    masses = known["mass"].to_numpy()
    return ClassTree.build(hashes, masses, total_mass, 2**architecture.token_bits)


def _aggregate_updates(
    updates: DataFrame, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tree-aggregate weight deltas and visit counts, first per task group and then globally."""
    task_group = F.floor(F.spark_partition_id() / TEAM_TASKS)
    by_group = updates.withColumn("team", task_group).repartition("block", "team")
    by_block = by_group.mapInArrow(_combine, _UPDATES_SCHEMA).repartition("block")
    delta = np.zeros((n_rows, BRANCHES), np.float32)
    visits = np.zeros(n_rows)
    with releasing_shuffles(updates.sparkSession):
        for block, raw_visits, raw_delta in by_block.mapInArrow(
            _combine, _UPDATES_SCHEMA
        ).collect():
            visits[block * BLOCK_ROWS :][:BLOCK_ROWS] = np.frombuffer(raw_visits, "<f4")
            delta[block * BLOCK_ROWS :][:BLOCK_ROWS].flat = np.frombuffer(
                raw_delta, "<f2"
            )
    return delta, visits


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge updates into one per block, as if a single task had computed all the gradients."""
    gradients, visits = {}, {}
    for update in (row for batch in batches for row in batch.to_struct_array()):
        block = update["block"].as_py()
        update_visits = np.frombuffer(update["visits"].as_buffer(), "<f4").astype(
            float
        )[:, None]
        delta = np.frombuffer(update["change"].as_buffer(), "<f2").reshape(-1, BRANCHES)
        gradients[block] = (
            gradients.get(block, 0) + weight_precision(update_visits) * delta
        )
        visits[block] = visits.get(block, 0) + update_visits
    for block, gradient in gradients.items():
        yield _build_update_batch(
            block, visits[block], gradient / weight_precision(visits[block])
        )


def _build_update_batch(
    block: int, visits: np.ndarray, change: np.ndarray
) -> pa.RecordBatch:
    visits = visits.astype("<f4").tobytes()
    change = change.astype("<f2").tobytes()
    return pa.record_batch({"block": [block], "visits": [visits], "change": [change]})


def _tokens(texts: pa.Array, limit: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Tokenize texts in chunks, yielding each chunk's tokens and the offsets of all texts in it.

    The end token is the empty string. A chunk spans ``2 * limit`` bytes, extended to the next word
    boundary.
    """
    (data, text_bounds), start, n_done = flatten(texts), 0, 0
    while n_done < len(texts):
        end = min(start + 2 * limit, len(data))
        end = _WORD_END.search(
            data.data, end, text_bounds[np.searchsorted(text_bounds, end)]
        ).start()
        words, offsets = split_words(
            to_binary_array(data, np.clip(text_bounds, start, end))
        )
        ends = offsets[n_done + 1 : np.searchsorted(text_bounds, end, side="right")]
        word_data, bounds = flatten(words)
        ends_before = np.clip(np.arange(len(offsets)) - n_done, 0, len(ends))
        yield to_binary_array(
            word_data, np.insert(bounds, ends, bounds[ends])
        ), offsets + ends_before
        start, n_done = end, n_done + len(ends)


def _iter_model_inputs(
    texts: pa.Array, architecture: Architecture
) -> Iterator[tuple[pa.Array, np.ndarray, tuple[np.ndarray, np.ndarray, int]]]:
    """Yield each chunk from :func:`_tokens` with the corresponding model arguments.

    If a text continues from the previous chunk, its preceding tokens are prepended as context.
    """
    context = np.empty(0, np.int64)
    for tokens, offsets in _tokens(texts, SLICE_BYTES):
        if len(tokens):
            hashes = np.concatenate([context, _hash_tokens(tokens, architecture)])
            starts = np.append(0, np.unique(offsets)[1:] + len(context))
            yield tokens, offsets, (hashes, starts, len(context))
            text_continues = tokens[-1].as_buffer().size > 0
            context = hashes[starts[-2 if text_continues else -1] :][
                -architecture.reach :
            ]


def _hash_tokens(tokens: pa.Array, architecture: Architecture) -> np.ndarray:
    return (string_hashes(tokens) >> 64 - architecture.token_bits).view(np.int64)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partials: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(partials).group_by(
            ["token", "topic"], use_threads=False
        )
        sums = grouped.aggregate([("count", "sum")])
        return sums.rename_columns(["token", "topic", "count"]).to_batches()

    partials = []
    for batch in rebatch_by_text_size(batches, TALLY_BYTES):
        for topic in batch["topic"].unique():
            texts = batch["text"].filter(pc.equal(batch["topic"], topic))
            for tokens, _ in _tokens(texts, TALLY_BYTES):
                distinct, counts = pc.value_counts(tokens).flatten()
                distinct = distinct.cast(pa.binary())
                topics = pa.repeat(topic, len(counts))
                partials.append(
                    pa.table({"token": distinct, "topic": topics, "count": counts})
                )
                if sum(map(len, partials)) > TALLY_ROWS:
                    yield from merge_counts(partials)
                    partials = []
    if partials:
        yield from merge_counts(partials)


def _load_broadcast_model(
    architecture: Architecture, tree: Broadcast, weights: Broadcast
) -> MaxEnt:
    # A worker reused after token counting would otherwise hold unused Arrow memory plus the model.
    pa.default_memory_pool().release_unused()
    return MaxEnt(architecture, ClassTree(*tree.value), *weights.value)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    architecture: Architecture,
    tree: Broadcast,
    weights: Broadcast,
) -> Iterator[pa.RecordBatch]:
    model = _load_broadcast_model(architecture, tree, weights)
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        for _, _, model_args in _iter_model_inputs(batch["text"], architecture):
            model.learn(*model_args)
    delta, visits = model.weights, model.visits
    delta -= weights.value[0]
    for block in np.unique(np.flatnonzero(visits) // BLOCK_ROWS):
        rows = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
        yield _build_update_batch(block, visits[rows], delta[rows])


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    architecture: Architecture,
    cached_counts: Broadcast,
    tree: Broadcast,
    weights: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``gain`` over the unigram model and the inputs to its unigram score.

    ``log_counts`` sums log10(count + 1) over cached tokens; ``rare`` lists the cache misses.
    """
    model = _load_broadcast_model(architecture, tree, weights)
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        sums, rare_tokens = 0, []
        for tokens, offsets, model_args in _iter_model_inputs(
            batch["text"], architecture
        ):
            counts = look_up(cached_counts.value, tokens)
            rare_indices = np.flatnonzero(counts == 0)
            rare_tokens.append(tokens.take(rare_indices).cast(pa.binary()))
            log_terms = np.log10(counts + 1), model.log_gains(*model_args)
            sizes = np.diff([offsets, np.searchsorted(rare_indices, offsets)])
            sums = sums + np.stack(
                [*sizes, *(run_sums(values, offsets) for values in log_terms)]
            )
        n_tokens, n_rare = sums[:2].astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "log_counts": sums[2],
                "gain": sums[3] / math.log(10),
                "rare": list_column(
                    lengths_to_offsets(n_rare), pa.concat_arrays(rare_tokens)
                ),
            }
        )
