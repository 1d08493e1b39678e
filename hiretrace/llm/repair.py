"""Repair conversations with blank, duplicate, truncated or out-of-order turns.

Spark numbers the turns, detects their faults and encodes each conversation as a symbol string, for
which :mod:`~hiretrace.llm.turn_edits` finds the minimum-cost edit script. The search never
processes the text itself.

Long conversations are split into parts. Their transfer matrices are multiplied in a tree reduction,
then a top-down pass assigns each part its start and end states. The edits are therefore optimal for
the whole conversation, even though no single task ever holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.llm.arrays import rebatch_by_text_size
from hiretrace.llm.corpus import text_or_empty
from hiretrace.llm.prefix_sums import (
    block,
    block_offsets,
    split_skewed_blocks,
    with_offsets,
)
from hiretrace.llm.turn_edits import (
    AUDIT_LETTERS,
    END,
    ROLE_LETTERS,
    UNUSABLE,
    EditCosts,
    EditPlanner,
    chained_matrices,
    chained_passages,
)
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
SENTENCE_ENDS = (".", "!", "?")
SLICE_BYTES = 2**22

_PART_KEYS = ["conversation", "part"]
_SMALLEST, _LARGEST = -(2**63), 2**63 - 1


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 512
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, in parts of ``part_turns`` rows.

    Each output row has ``conv_id``, its ``part`` index, ``n_parts`` (almost always one) and the
    repaired ``turns`` with their ``role`` and ``text``. ``audit`` lists the edits and ``cost`` is
    their total cost. Only a row's first matching fault is counted: ``blank``, ``duplicate`` of an
    earlier role and text, or ``truncated`` mid-sentence. Blank and duplicate rows are always
    deleted. ``gaps`` counts missing turn numbers, capped at the maximum bigint, and ``illegal``
    counts invalid role transitions between adjacent turns. Roles are matched by their first letter.

    Rows are ordered by ``turn`` (nulls first), then role and text, so a repeated row counts as a
    duplicate. A null role or text is treated as empty, and rows with a null id form one
    conversation. Texts of any length stay intact and never leave the JVM. Other columns are
    ignored, and empty input produces empty output.
    """
    if part_turns < 2:
        raise ValueError("a part must have room for two turns")
    numbered = materialize(_number_turns(turns, part_turns), "turns")
    parts = materialize(_encode_parts(numbered, part_turns), "parts")
    planner = EditPlanner(costs)

    transition = F.lit(0)
    if (max_parts := parts.agg(F.max("n_parts")).first()[0] or 0) > 1:
        matrix = F.arrow_udf(
            lambda symbols: planner.matrices(symbols), "array<bigint>"
        )("symbols")
        matrices = parts.filter("n_parts > 1").select(
            *_PART_KEYS, matrix.alias("matrix")
        )
        parts = parts.join(
            _compute_part_transitions(matrices, max_parts, part_turns),
            _PART_KEYS,
            "left",
        )
        transition = F.coalesce("passage", transition)
    plan_udf = F.arrow_udf(
        lambda *args: planner.scripts(*args), "struct<script:string, cost:bigint>"
    )
    planned = parts.select(
        *_PART_KEYS,
        "n_parts",
        *COUNTS[:-1],
        plan_udf("symbols", transition).alias("plan"),
    )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "role", "text"))
    ).alias("said")
    texts = numbered.groupBy(*_PART_KEYS, "n_parts").agg(sorted_turns)
    return texts.join(planned, [*_PART_KEYS, "n_parts"]).select(
        "conversation.conv_id",
        "part",
        "n_parts",
        *COUNTS[:-1],
        "plan.cost",
        F.translate("plan.script", *AUDIT_LETTERS).alias("audit"),
        _apply_edit_script("said", "plan.script").alias("turns"),
    )


def build_repair_report(
    parts: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return the counts, ``audit`` and ``repaired_sha256`` for each repaired ``conv_id``.

    The digest covers the repaired turns formatted as 'role:text' lines. Partial digests cannot be
    merged, so the parts of a long conversation are streamed sequentially through one task. An id
    found only in ``expected`` has lost all its rows, and gets zero counts, an empty audit and the
    digest of the empty string.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    rows = parts.withColumn("text", F.concat_ws("\n", lines))
    columns = ("conv_id", *COUNTS, "audit")
    digest = F.sha2("text", 256).alias("repaired_sha256")
    report = rows.filter("n_parts = 1").select(*columns, digest)
    multipart = rows.filter("n_parts > 1").select(
        *columns, "part", F.col("text").cast("binary")
    )
    multipart = multipart.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    report = report.union(multipart.mapInArrow(_digest_parts, report.schema))
    if expected is None:
        return report

    join_key = F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
        "conversation"
    )
    actual = report.select(join_key, *report.columns[1:])
    defaults = {"audit": "", "repaired_sha256": sha256().hexdigest()} | dict.fromkeys(
        COUNTS, 0
    )
    report = (
        expected.select(join_key)
        .distinct()
        .join(actual, "conversation", "full")
        .fillna(defaults)
    )
    return report.select("conversation.conv_id", *actual.columns[1:])


def _number_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``position`` and part, and add the columns used to detect faults."""
    block_index = F.coalesce(F.expr(f"turn div {part_turns}"), F.lit(_SMALLEST))
    rows = turns.select(
        block(F.col("conv_id").cast("bigint"), block_index),
        F.col("turn").cast("decimal(20)"),
        text_or_empty("role"),
        text_or_empty(),
    )
    sort_cols = ("turn", "role", "text")
    one = F.lit(1)
    rows = split_skewed_blocks(rows, *sort_cols)
    letter = F.substring("role", 1, 1)
    default_letter = ROLE_LETTERS[-1]
    return with_offsets(rows, block_offsets(rows, one), one, *sort_cols).select(
        F.struct(F.col("block.group").alias("conv_id")).alias("conversation"),
        F.expr(f"offset div {part_turns} AS part"),
        F.expr(f"(total - 1) div {part_turns} + 1 AS n_parts"),
        F.col("offset").alias("position"),
        *sort_cols,
        F.when(letter.isin(*ROLE_LETTERS), letter)
        .otherwise(default_letter)
        .alias("letter"),
        F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), one).alias("ending"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias(
            "content"
        ),
    )


def _encode_parts(numbered: DataFrame, part_turns: int) -> DataFrame:
    """Encode each part as a ``symbols`` string and compute every count except the cost."""
    duplicates = (
        numbered.groupBy("conversation", "content")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .filter("first < last")
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("position") > F.col("first"), "duplicate")
        .when(~F.col("ending").isin(*SENTENCE_ENDS), "truncated")
    )
    symbol = F.when(fault == "truncated", F.upper("letter")).when(
        fault.isNotNull(), UNUSABLE
    )
    # Replicate each part's last row to the next part to compare adjacent turns across the boundary.
    target_parts = F.expr(
        f"sequence(part, least((position + 1) div {part_turns}, n_parts - 1))"
    )
    rows = skew_safe_join(numbered, duplicates, ["conversation", "content"]).select(
        "*",
        fault.alias("fault"),
        symbol.otherwise(F.col("letter")).alias("symbol"),
        F.posexplode(target_parts).alias("is_guest", "receiver"),
    )
    row = F.struct(
        "position", "turn", "letter", F.expr("if(is_guest = 0, symbol, '') AS symbol")
    )
    parts = rows.groupBy(
        "conversation", F.col("receiver").alias("part"), "n_parts"
    ).agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        *(
            F.expr(f"count_if(is_guest = 0 AND fault = '{name}') AS {name}")
            for name in FAULTS
        ),
    )
    numbers = F.array_distinct(F.array_compact("rows.turn"))
    gaps = F.coalesce(
        F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)
    )
    illegal_count = F.regexp_count(
        F.concat_ws("", "rows.letter"), F.lit("(?!su|ua|au).(?=.)")
    )
    end_symbol = F.when(F.col("part") == F.col("n_parts") - 1, END)
    return parts.select(
        *_PART_KEYS,
        "n_parts",
        *FAULTS,
        F.least(gaps, F.lit(_LARGEST)).cast("bigint").alias("gaps"),
        illegal_count.cast("bigint").alias("illegal"),
        F.concat_ws("", "rows.symbol", end_symbol).alias("symbols"),
    )


def _compute_part_transitions(
    matrices: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Compute each part's state transition (``passage``) from the transfer ``matrix`` column.

    ``max_parts`` is the largest number of parts in any conversation.
    """
    chain = F.sort_array(F.collect_list(F.struct("part", "matrix")))["matrix"].alias(
        "chain"
    )
    runs = matrices.groupBy("conversation", F.expr(f"part div {fan_in} AS run")).agg(
        chain
    )
    runs = runs.withColumnRenamed("run", "part")
    transition = F.lit(0)
    if max_parts > fan_in:
        runs = materialize(runs, "runs")
        matrix = F.arrow_udf(chained_matrices, "array<bigint>")("chain").alias("matrix")
        parents = _compute_part_transitions(
            runs.select(*_PART_KEYS, matrix), -(-max_parts // fan_in), fan_in
        )
        runs = runs.join(parents, _PART_KEYS)
        transition = F.col("passage")
    child_transitions = F.arrow_udf(chained_passages, "array<int>")("chain", transition)
    children = runs.select(
        *_PART_KEYS, F.posexplode(child_transitions).alias("member", "passage")
    )
    return children.selectExpr(
        "conversation", f"part * {fan_in} + member AS part", "passage"
    )


def _apply_edit_script(turns_col: str, script_col: str) -> Column:
    """Apply an edit script, which has one uppercase letter per input turn, to an array of turns."""
    return F.expr(f"""
        flatten(zip_with({turns_col}, regexp_extract_all({script_col}, '[ua]*[A-Z](?:[ua]+$)?', 0),
            (row, edits) -> transform(regexp_extract_all(edits, '[^D]', 0), edit -> named_struct(
                'role', decode(lower(edit), 'u', 'user', 'a', 'assistant', row.role),
                'text', if(edit IN ('u', 'a'), '', row.text)))))
    """)


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = dict.fromkeys(("conv_id", *COUNTS), pa.int64())
    schema = pa.schema(
        schema | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
    )
    rows = (
        row
        for batch in rebatch_by_text_size(batches, SLICE_BYTES)
        for row in batch.to_pylist()
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals, audits, digest, separator = dict.fromkeys(COUNTS, 0), [], sha256(), b""
        for part in parts:
            totals = {
                name: min(total + part[name], _LARGEST)
                for name, total in totals.items()
            }
            audits.append(part["audit"])
            if part["text"]:
                digest.update(separator + part["text"])
                separator = b"\n"
        report = (conv_id, *totals.values(), "".join(audits), digest.hexdigest())
        yield pa.record_batch([[value] for value in report], schema=schema)
