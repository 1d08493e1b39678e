"""Format conversations as training text with a loss mask.

The template (:mod:`~hiretrace.llm.templates`) is compiled once and its closures are sent to tasks.
Spark numbers the turns of each conversation and splits long conversations into parts, so they are
rendered across tasks and never materialized in a single row, regardless of length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hiretrace.llm.arrays import rebatch_by_text_size
from hiretrace.llm.corpus import text_bytes
from hiretrace.llm.prefix_sums import (
    block,
    block_offsets,
    split_skewed_blocks,
    with_offsets,
)
from hiretrace.llm.templates import (
    Renderer,
    RenderBuffer,
    Turn,
    compile_template,
    unescape,
)

SLICE_BYTES, OUTPUT_ROWS = 2**22, 128

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PARTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_turns": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN),
    }
)
_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PARTS_OR_DIGESTS = _PARTS.append(pa.field("digest", pa.struct(_DIGESTS)))


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its reserved control strings, and a regex for a turn's role and text."""

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)


TAGGED_TURNS = ChatFormat(
    template=(
        "{{ opening }}{% for message in messages %}"
        "{{ '<turn>' + message.role + '<text>' }}"
        "{% if message.role in trained_roles %}"
        "{% generation %}{{ message.content }}{% endgeneration %}"
        "{% else %}{{ message.content }}{% endif %}"
        "</turn>\n{% endfor %}{{ closing }}"
    ),
    control_strings=("<chat>", "</chat>", "<turn>", "<text>", "</turn>"),
    turn_pattern="<turn>(.*?)<text>(.*?)</turn>",
    constants={
        "opening": "<chat>\n",
        "closing": "</chat>",
        "trained_roles": ("assistant",),
    },
)


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat = TAGGED_TURNS, part_turns: int = 512
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` in parts of ``part_turns`` turns.

    Each part has ``conv_id``, ``first_turn`` (the number of preceding turns), ``n_turns``, ``text``
    and ``loss_spans`` (the code point ranges to train on). Concatenating the parts in
    ``first_turn`` order gives the full conversation. Nearly all conversations fit in a single
    part, flagged by ``is_whole``.

    Every row is a turn; rows are not deduplicated. Turns are ordered by ``turn`` (nulls last), then
    by role and text. A null role or text is treated as empty, and rows with a null ID form one
    conversation. Even exact duplicates are distributed across tasks. Other columns are ignored, and
    empty input produces empty output.
    """
    render = compile_template(
        chat_format.template, chat_format.control_strings, chat_format.constants
    )
    block_key = block(
        F.col("conv_id").cast("bigint"), F.floor(F.col("turn") / part_turns)
    )
    keyed_df = turns_df.select(block_key, "turn", text_bytes("role"), text_bytes())
    row_weight = F.lit(1)
    sort_keys = (F.asc_nulls_last("turn"), "role", "text")
    keyed_df = split_skewed_blocks(keyed_df, *sort_keys)
    # The window already partitions by block and sorts by these keys, so this sort adds no cost.
    numbered_df = with_offsets(
        keyed_df, block_offsets(keyed_df, row_weight), row_weight, *sort_keys
    )
    numbered_df = numbered_df.sortWithinPartitions("block", *sort_keys).select(
        F.col("block.group").alias("conv_id"),
        (F.col("offset") - (F.col("offset") - F.col("earlier")) % part_turns).alias(
            "first_turn"
        ),
        "role",
        "text",
        "offset",
        "total",
    )
    return numbered_df.mapInArrow(
        partial(_render_parts, render=render), from_arrow_schema(_PARTS)
    )


def compute_conversation_digests(
    parts_df: DataFrame, chat_format: ChatFormat = TAGGED_TURNS
) -> DataFrame:
    """Compute digests of formatted conversations to verify that formatting is lossless.

    For each ``conv_id``, returns ``n_turns``; ``turns_sha256`` over each turn's newline-terminated
    role and text; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; and
    ``formatted_chars``. SHA-256 cannot be parallelized, so the parts of a long conversation stream
    through a single task, one at a time. Single-part conversations are hashed before the shuffle.
    """
    pattern = re.compile(chat_format.turn_pattern, re.DOTALL)
    parts_or_digests_df = parts_df.select(*_PARTS.names).mapInArrow(
        partial(_digest_complete_conversations, pattern=pattern),
        from_arrow_schema(_PARTS_OR_DIGESTS),
    )
    sorted_df = parts_or_digests_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(
        partial(_digest_parts, pattern=pattern), from_arrow_schema(_DIGESTS)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in rebatch_by_text_size(batches, SLICE_BYTES)
        for row in batch.to_pylist()
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), schema=schema)
        for chunk in batched(rows, OUTPUT_ROWS)
    )


def _render_parts(
    batches: Iterator[pa.RecordBatch], render: Renderer
) -> Iterator[pa.RecordBatch]:
    def render_part(
        conv_id: int | None, first_turn: int, rows: Iterable[dict]
    ) -> tuple:
        buffer = RenderBuffer()
        for n_turns, row in enumerate(rows, start=1):
            role, text = (
                row[name].decode(errors="replace") for name in ("role", "text")
            )
            render(Turn(role, text, row["offset"], row["total"]), buffer)
        return (
            conv_id,
            first_turn,
            n_turns,
            n_turns == row["total"],
            "".join(buffer.pieces),
            buffer.generated,
        )

    parts = groupby(_rows(batches), itemgetter("conv_id", "first_turn"))
    return _to_record_batches(
        (render_part(*part_key, rows) for part_key, rows in parts), _PARTS
    )


def _digest_complete_conversations(
    batches: Iterator[pa.RecordBatch], pattern: re.Pattern
) -> Iterator[pa.RecordBatch]:
    def digest_if_complete(part: dict) -> tuple:
        if not part["is_whole"]:
            return *part.values(), None
        without_payload = part | {"text": "", "loss_spans": []}
        return *without_payload.values(), _digest_conversation(
            part["conv_id"], [part], pattern
        )

    return _to_record_batches(
        map(digest_if_complete, _rows(batches)), _PARTS_OR_DIGESTS
    )


def _digest_parts(
    batches: Iterator[pa.RecordBatch], pattern: re.Pattern
) -> Iterator[pa.RecordBatch]:
    def finalize_digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        if (first := next(parts))["is_whole"]:
            return tuple(first["digest"].values())
        return _digest_conversation(conv_id, chain([first], parts), pattern)

    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        (finalize_digest(conv_id, parts) for conv_id, parts in conversations), _DIGESTS
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], pattern: re.Pattern
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in pattern.findall(part["text"]):
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
