"""Exact token counts for a byte-level BPE tokenizer, using lookups to avoid most encoding.

The tokenizer first splits text into pre-tokens and never merges across them, so a text's token
count is the sum over its pre-tokens. Tasks split texts with vectorized operations and look up each
pre-token in two tiers: a broadcast hash table of frequent pre-tokens, then a per-worker cache that
encodes on a miss. Pre-tokens are never shuffled. Both tiers compare the full key bytes, so neither
can affect the counts.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hiretrace.llm.arrays import (
    flatten,
    run_sums,
    rebatch_by_text_size,
    to_binary_array,
)
from hiretrace.llm.corpus import text_bytes
from hiretrace.llm.string_table import KEY_BYTES, build_table, look_up

SLICE_BYTES = 2**20

# Per-worker cache limits: maximum number of entries and maximum pre-token size in bytes.
CACHE_ENTRIES, CACHED_BYTES = 2**18, 128

# Number of tasks that aggregate the sample. Each returns at most ``table_entries`` rows.
SAMPLE_TASKS = 4

# Byte classes. _FOREIGN is part of a non-ASCII character; _UNSURE may start non-ASCII whitespace.
_LETTER, _DIGIT, _MARK, _APOSTROPHE, _FOREIGN, _UNSURE, _SPACE, _BREAK = range(8)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 2**18,
    sample_documents: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the ``tokenizers`` library.

    ``tokenizer_path`` is a JSON file that only needs to exist on the driver. The lookup table holds
    the most frequent pre-tokens from about ``sample_documents`` random rows. The sample affects
    only performance, never the counts.

    No tokens are added and no text is truncated. A special token's string counts as that token,
    and null text is treated as empty. Every row produces a result regardless of its id. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    definition, special_tokens = _read_tokenizer(tokenizer_path)
    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast({"definition": definition, "specials": special_tokens})

    sample_df = texts_df.sample(
        min(1.0, sample_documents / max(docs.count(), 1)), seed=0
    )
    counts_df = sample_df.repartition(SAMPLE_TASKS).mapInArrow(
        partial(_find_frequent_pre_tokens, tokenizer=tokenizer, entries=table_entries),
        "pre_token binary, seen bigint, tokens int",
    )
    totals = (
        counts_df.toArrow()
        .group_by(["pre_token", "tokens"])
        .aggregate([("seen", "sum")])
    )
    frequent = totals.sort_by([("seen_sum", "descending")]).slice(0, table_entries)
    table = build_table(
        frequent["pre_token"].combine_chunks(), frequent["tokens"].to_numpy()
    )

    return texts_df.mapInArrow(
        partial(_count_batches, tokenizer=tokenizer, table=sc.broadcast(table)),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


def find_pre_token_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the pre-token offsets in flattened texts.

    Only boundaries that are valid in every Unicode version are returned. If a boundary depends on
    the class of a non-ASCII character, the pre-tokens are left for the tokenizer to split.
    """
    byte_classes = np.frombuffer(
        data.tobytes().translate(_build_byte_class_table()), np.uint8
    )
    current = byte_classes[:-1]
    following = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    precedes_word = (current >= _SPACE) & (following <= _FOREIGN) & ~is_boundary[1:-1]
    is_boundary[:-2] |= precedes_word
    is_boundary[1:-1] |= precedes_word & (current == _BREAK)
    # Split between letters, digits and punctuation, but an apostrophe can start a contraction.
    is_boundary[1:-1] |= (
        (current <= _DIGIT) & (following <= _APOSTROPHE) & (current != following)
    )
    is_boundary[1:-1] |= (current == _MARK) & (following <= _DIGIT)
    is_boundary[1:-1] |= (current <= _APOSTROPHE) & (following >= _SPACE)
    return np.flatnonzero(is_boundary)


def _build_byte_class_table() -> bytes:
    bytes_by_class = {
        _LETTER: string.ascii_letters.encode(),
        _DIGIT: string.digits.encode(),
        _APOSTROPHE: b"'",
        _SPACE: b" ",
        _BREAK: b"\t\n\x0b\x0c\r",
        _UNSURE: b"\xc2\xe1\xe2\xe3",
    }
    classes = {
        byte: byte_class
        for byte_class, values in bytes_by_class.items()
        for byte in values
    }
    return bytes(
        classes.get(byte, _MARK if byte < 128 else _FOREIGN) for byte in range(256)
    )


def _read_tokenizer(path: str) -> tuple[str, list[str]]:
    """Load a tokenizer's JSON definition and special tokens.

    Raises ``ValueError`` unless it is a plain byte-level tokenizer, whose counts are additive over
    pre-tokens.
    """
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or definition.get("normalizer")
        or definition["model"].get("dropout")
        or any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special_tokens = sorted(
        (token["content"] for token in added), key=len, reverse=True
    )
    return (
        json.dumps(definition | {"truncation": None, "padding": None}),
        special_tokens,
    )


def _get_worker_counter(tokenizer: Broadcast) -> Callable[[bytes], int]:
    """Return the worker's LRU-cached token counter (the second lookup tier).

    It is stored in the broadcast value, which the worker retains between tasks.
    """
    state = tokenizer.value
    if "counter" not in state:
        encoder = Tokenizer.from_str(state["definition"])

        def count(data: bytes) -> int:
            return len(
                encoder.encode(data.decode(errors="replace"), add_special_tokens=False)
            )

        cached_count = lru_cache(CACHE_ENTRIES)(count)
        state["counter"] = lambda data: (
            cached_count if len(data) <= CACHED_BYTES else count
        )(data)
    return state["counter"]


def _split_on_special_tokens(
    texts: pa.Array, special_tokens: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on special tokens, returning the flattened parts and each text's part offsets."""
    if not special_tokens:
        return texts, np.arange(len(texts) + 1)
    pattern = re.compile(
        b"|".join(re.escape(token.encode()) for token in special_tokens)
    )
    parts = pa.array(
        [pattern.split(text) for text in texts.to_pylist()], pa.list_(pa.binary())
    )
    return parts.values, parts.offsets.to_numpy()


def _find_frequent_pre_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, entries: int
) -> Iterator[pa.RecordBatch]:
    """Approximate a partition's ``entries`` most frequent pre-tokens in bounded memory."""

    def merge_top_k(count_tables: list[pa.Table]) -> pa.Table:
        totals = pa.concat_tables(count_tables).group_by("values", use_threads=False)
        totals = totals.aggregate([("counts", "sum")]).rename_columns(
            ["values", "counts"]
        )
        return totals.sort_by([("counts", "descending")]).slice(0, entries)

    partial_counts = []
    for batch in rebatch_by_text_size(batches, 4 * SLICE_BYTES):
        data, offsets = flatten(
            _split_on_special_tokens(batch["text"], tokenizer.value["specials"])[0]
        )
        boundaries = find_pre_token_offsets(data, offsets)
        candidates = to_binary_array(data, boundaries).filter(
            np.diff(boundaries) <= KEY_BYTES
        )
        partial_counts.append(pa.Table.from_struct_array(pc.value_counts(candidates)))
        if sum(map(len, partial_counts)) > 4 * entries:
            partial_counts = [merge_top_k(partial_counts)]
    if partial_counts:
        frequent = merge_top_k(partial_counts)
        pre_tokens = frequent["values"].cast(pa.binary())
        n_tokens = pa.array(
            map(_get_worker_counter(tokenizer), pre_tokens.to_pylist()), pa.int32()
        )
        columns = {
            "pre_token": pre_tokens,
            "seen": frequent["counts"],
            "tokens": n_tokens,
        }
        yield from pa.table(columns).to_batches()


def _count_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, table: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        parts, part_offsets = _split_on_special_tokens(
            batch["text"], tokenizer.value["specials"]
        )
        data, offsets = flatten(parts)
        boundaries = find_pre_token_offsets(data, offsets)
        pre_tokens = to_binary_array(data, boundaries)
        counts = look_up(table.value, pre_tokens)
        miss_indices = np.flatnonzero(counts == 0)
        misses = pre_tokens.take(miss_indices).to_pylist()
        counts[miss_indices] = np.fromiter(
            map(_get_worker_counter(tokenizer), misses), np.int64
        )
        non_special_counts = run_sums(
            counts, np.searchsorted(boundaries, offsets[part_offsets])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": non_special_counts + np.diff(part_offsets) - 1,
            }
        )
