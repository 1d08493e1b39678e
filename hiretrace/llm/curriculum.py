"""Mix data sources according to target weights that change during training.

Training runs from time 0 to time 1. Each source has a schedule: weights at evenly spaced times,
linearly interpolated. The integral of the schedule sets the source's token count, and its
cumulative integral sets how many of those tokens are consumed by each time. A source's documents
are shuffled and concatenated, for multiple epochs if needed. Inverting the cumulative integral at
a document's midpoint gives its position in training. Sorting by position interleaves the sources.

All logic uses Spark expressions, and no source is collected into a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.llm.corpus import word_count
from hiretrace.llm.prefix_sums import (
    block,
    block_offsets,
    split_skewed_blocks,
    with_offsets,
)
from hiretrace.sources.scratch import materialize

# Each source is split into this many blocks per shuffle partition to distribute it evenly.
BLOCKS_PER_PARTITION = 2


@dataclass(frozen=True)
class MixBudget:
    """Token budget for a data mix."""

    # The size of the mix, as a multiple of the total corpus size.
    total: float = 1.5
    # The maximum contribution of a source, as a multiple of its own size.
    max_epochs: float = 2.0
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: MixBudget = MixBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Compute the training ``positions`` of each ``row`` of ``docs``, one per time it is sampled.

    ``schedules`` has one row per ``source``, with an array of non-negative ``weights``. ``size``
    is a document's token count and defaults to its word count. The result also includes ``size``,
    ``source_size`` and the source's ``target``, which the sampled documents meet to within half a
    document. Documents are never split, and the plan does not depend on partitioning.

    A null source is treated like any other. Sources without a schedule and documents of size 0 or
    null get no positions. Duplicate rows count as separate documents, and ids may be null. Rows
    sharing an id are distributed across tasks regardless of skew, and ordered by ascending size.
    A very long document is either included in full or skipped. ``row`` holds all input columns,
    regardless of their names. Empty input produces empty output.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = math.ceil(math.log2(BLOCKS_PER_PARTITION * num_partitions))
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("bigint")
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"))
    rows = rows.withColumn("lot", F.xxhash64(F.lit(budget.seed), "row.doc_id"))
    rows = rows.select(
        "*", block(F.col("row.source"), F.shiftright("lot", 64 - block_bits))
    )
    sort_cols = ("lot", "row.doc_id", "size")
    rows = split_skewed_blocks(rows, *sort_cols)

    offsets = materialize(block_offsets(rows, F.col("size")), "offsets")
    sources = offsets.select("block.group", "total").toDF("source", "source_size")
    targets = add_source_targets(sources.distinct(), schedules, budget)
    offsets = offsets.join(targets, F.col("block.group").eqNullSafe(F.col("source")))

    offset_rows = with_offsets(rows, offsets, F.col("size"), *sort_cols)
    epochs = F.array(*(F.lit(epoch) for epoch in range(math.ceil(budget.max_epochs))))
    first_midpoint = F.col("offset") + F.col("size") / 2
    midpoints = F.transform(
        epochs, lambda epoch: first_midpoint + epoch * F.col("source_size")
    )
    sampled = F.filter(
        midpoints, lambda mid: (mid < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled, lambda mid: _time_at_fraction(mid / F.col("target"))
    )
    return offset_rows.select(
        "row", "size", "source_size", "target", positions.alias("positions")
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into ``row``, ``epoch`` and ``position``, globally sorted by position."""
    samples = plan.select("row", F.posexplode("positions").alias("epoch", "position"))
    return samples.orderBy("position", "row.source", "row.doc_id")


def add_source_targets(
    sources: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    """Add the schedule and ``target`` token count to each (``source``, ``source_size``) row.

    The budget is allocated in proportion to the schedule integrals. Tokens above a source's epoch
    cap are redistributed among the other sources in the same way, until none exceeds its cap.
    """
    curves = _integrate_schedules(schedules).withColumnRenamed("source", "scheduled")
    weighted = sources.join(
        curves, F.col("source").eqNullSafe(F.col("scheduled")), "left"
    )
    weighted = materialize(
        weighted.drop("scheduled").fillna({"weight": 0.0}), "sources"
    )
    cap = budget.max_epochs * F.col("source_size")

    # Tokens per unit of weight. Every iteration except the last caps at least one more source.
    scale = 0.0
    while True:
        is_capped = scale * F.col("weight") >= cap
        remaining = budget.total * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_scale,) = weighted.agg(F.try_divide(remaining, uncapped_weight)).first()
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return weighted.withColumn("target", F.least(cap, scale * F.col("weight")))
        scale = next_scale


def assign_schedules_round_robin(
    docs: DataFrame, schedules: tuple[tuple[float, ...], ...]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    names = (
        docs.select("source").distinct().repartitionByRange(F.asc_nulls_last("source"))
    )
    names = materialize(
        names.select("source", block(F.lit(0), F.spark_partition_id())), "names"
    )
    one = F.lit(1)
    ranked = with_offsets(
        names, block_offsets(names, one), one, F.asc_nulls_last("source")
    )
    choices = F.array(
        *(F.array(*(F.lit(float(w)) for w in weights)) for weights in schedules)
    )
    return ranked.select(
        "source", choices[F.col("offset") % len(schedules)].alias("weights")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate ``weights``, then add cumulative ``areas`` per knot and the total as ``weight``."""
    is_valid = F.forall("weights", lambda w: w.between(0, 1e300)) & (
        F.size("weights") > 0
    )
    error_msg = F.lit(
        "a source needs exactly one schedule, of weights that are not negative"
    )
    grouped = schedules.groupBy("source").agg(
        F.first("weights").cast("array<double>").alias("weights"),
        F.count("*").alias("rows"),
    )
    weights = F.expr("if(size(weights) = 1, concat(weights, weights), weights)")
    validated = F.when(is_valid & (F.col("rows") == 1), weights).otherwise(
        F.raise_error(error_msg)
    )
    areas = F.expr("""
        aggregate(sequence(1, size(weights) - 1), array(0d), (areas, knot) -> array_append(
            areas, areas[knot - 1] + (weights[knot - 1] + weights[knot]) / 2 / (size(weights) - 1)))
    """)
    curves = grouped.select("source", validated.alias("weights")).withColumn(
        "areas", areas
    )
    return curves.withColumn("weight", F.element_at("areas", -1))


def _time_at_fraction(share: Column) -> Column:
    """Return the training time at which a source reaches the fraction ``share`` of its target."""
    weights = F.col("weights")
    areas = F.col("areas")
    num_segments = F.size("weights") - 1
    target_area = share * F.col("weight")
    segment = F.size(
        F.filter(F.slice(areas, 2, num_segments - 1), lambda area: area < target_area)
    )
    residual = (target_area - areas[segment]) * num_segments
    # Solve start * t + slope * t^2 / 2 = residual, using the form that also holds for slope 0.
    start = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    end = F.sqrt(F.greatest(start * start + 2 * slope * residual, F.lit(0.0)))
    return (
        segment + F.coalesce(F.try_divide(2 * residual, start + end), F.lit(0.0))
    ) / num_segments
