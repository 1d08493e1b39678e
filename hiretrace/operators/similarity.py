"""Fuzzy name matching and set similarity search without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

# The number of MinHash orderings per search attempt, and the initial window size.
_ORDERINGS, _REACH = 10, 8
# A result must reach _REQUIRED_QUALITY of the optimal similarity, summed over all sets. Quality is
# estimated from a random sample of _AUDITED_SETS sets, and must still meet the threshold at
# _STANDARD_ERRORS standard errors below the estimate (99.9% confidence).
_REQUIRED_QUALITY = 0.9
_AUDITED_SETS = 200
_STANDARD_ERRORS = 3.09


def find_one_edit_pairs(names: DataFrame) -> DataFrame:
    """Return all pairs of names with a Levenshtein distance of 1.

    ``names`` has one ``id`` per distinct ``name``. It is read several times and should be
    materialized. The result has ``name_a``, ``name_b``, ``id_a`` and ``id_b``, with
    ``name_a < name_b``. Each name is indexed by its single-character deletions. Two names join only
    if they match after a deletion at the same position, or if one is a deletion variant of the
    other, so the joins produce no false candidates apart from hash collisions.
    """
    # Spark estimates the deletions at the size of the compressed names and would broadcast them.
    names = names.hint("merge")
    deletions = names.selectExpr(
        "id", "name", "explode(sequence(1, length(name))) AS at"
    ).selectExpr("id", "at", "xxhash64(overlay(name, '', at, 1)) AS rest")
    name_hashes = names.selectExpr("id AS other", "xxhash64(name) AS rest")
    substitutions = skew_safe_join(
        deletions, deletions.withColumnRenamed("id", "other"), ["at", "rest"], "inner"
    )
    pairs = substitutions.filter("id < other").unionByName(
        skew_safe_join(deletions, name_hashes, "rest", "inner")
    )
    candidates = pairs.selectExpr(
        "stack(2, id, other, other, id) AS (id_a, id_b)"
    ).distinct()
    for side in "ab":
        name_lookup = names.selectExpr(f"id AS id_{side}", f"name AS name_{side}")
        candidates = skew_safe_join(candidates, name_lookup, f"id_{side}", "inner")
    # Verify the edit distance to rule out hash collisions.
    verified = candidates.filter(
        "name_a < name_b AND levenshtein(name_a, name_b, 1) = 1"
    )
    return verified.select("name_a", "name_b", "id_a", "id_b")


def find_nearest_sets(sets: DataFrame, count: int, min_similarity: float) -> DataFrame:
    """Return up to ``count`` approximate nearest neighbours (``peer``) for each ``id``.

    ``similarity`` is the exact Jaccard index of ``items``; only neighbour selection is approximate.
    The sets are sorted by several MinHash signatures, which places similar sets close together, and
    compared within a sliding window. The cost is linear regardless of how frequent an item or a
    whole set is. A sample is checked against its exact nearest neighbours, and the search widens
    until the sample shows with 99.9% confidence that the total similarity is at least 90% of the
    optimum. ``sets`` is read several times and should be materialized.
    """
    sample = materialize(
        sets.orderBy(F.xxhash64("id"), "id").limit(_AUDITED_SETS), "sample"
    )
    exact_totals = _sum_similarity(
        _select_top_pairs(_generate_exact_pairs(sample, sets), count, min_similarity),
        "attainable",
    )
    baseline = materialize(
        sample.select("id").join(exact_totals, "id", "left"), "audit"
    )
    top_pairs, attempt = None, 0
    while True:
        seeds = range(attempt * _ORDERINGS, (attempt + 1) * _ORDERINGS)
        pairs = _generate_neighbour_pairs(sets, seeds, max(_REACH, count) * 2**attempt)
        pairs = pairs if top_pairs is None else pairs.unionByName(top_pairs)
        top_pairs = materialize(
            _select_top_pairs(pairs, count, min_similarity), "peers"
        )
        if _passes_quality_audit(
            baseline.join(_sum_similarity(top_pairs, "reached"), "id", "left").fillna(
                0.0
            )
        ):
            return top_pairs
        attempt += 1


def _generate_neighbour_pairs(
    sets: DataFrame, seeds: range, window_size: int
) -> DataFrame:
    """Pair each set symmetrically with the next ``window_size`` sets in each MinHash ordering."""
    hashes = F.transform("items", lambda item: F.hash("ordering", item))
    sort_cols = ("ordering", "signature", "tie_break")
    partitioned = (
        sets.withColumn("ordering", F.explode(F.lit(list(seeds))))
        .withColumns(
            {
                "signature": F.sort_array(hashes),
                "tie_break": F.xxhash64("ordering", "id"),
            }
        )
        .repartitionByRange(*sort_cols)
        .withColumn("range", F.spark_partition_id())
    )
    lookahead_window = (
        Window.partitionBy("range", "ordering")
        .orderBy(*sort_cols[1:])
        .rowsBetween(1, window_size)
    )
    neighbours = F.collect_list(F.struct("id", "items")).over(lookahead_window)
    pairs = partitioned.select("id", "items", neighbours.alias("others")).select(
        "id", "items", F.explode("others").alias("other")
    )
    overlaps = pairs.select(
        "id",
        F.col("other.id").alias("peer"),
        F.size(F.array_intersect("items", "other.items")).alias("shared"),
        (F.size("items") + F.size("other.items")).alias("sizes"),
    )
    symmetric_pairs = overlaps.selectExpr(
        "stack(2, id, peer, peer, id) AS (id, peer)", "shared", "sizes"
    )
    return symmetric_pairs.select("id", "peer", _jaccard())


def _generate_exact_pairs(sample: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair each sampled set with every other set that shares an item with it."""
    sample_items = sample.select(
        "id", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    peer_items = sets.select("id", F.size("items"), F.explode("items")).toDF(
        "peer", "peer_size", "item"
    )
    return (
        skew_safe_join(peer_items, sample_items, "item", "inner")
        .filter("id != peer")
        .groupBy("id", "peer")
        .agg(F.count("*").alias("shared"), F.expr("max(size + peer_size) AS sizes"))
        .select("id", "peer", _jaccard())
    )


def _select_top_pairs(pairs: DataFrame, count: int, min_similarity: float) -> DataFrame:
    """Return each set's top distinct pairs. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "peer")
    similar_pairs = pairs.filter(F.col("similarity") >= min_similarity)
    ranked = similar_pairs.withColumn("place", F.dense_rank().over(rank_window))
    return ranked.filter(F.col("place") <= count).drop("place").distinct()


def _jaccard() -> Column:
    return F.expr("shared / (sizes - shared) AS similarity")


def _sum_similarity(pairs: DataFrame, output_col: str) -> DataFrame:
    return pairs.groupBy("id").agg(F.sum("similarity").alias(output_col))


def _passes_quality_audit(sample_scores: DataFrame) -> bool:
    """Check that the lower confidence bound of the mean quality margin is non-negative."""
    margin = F.col("reached") - _REQUIRED_QUALITY * F.col("attainable")
    std_error = F.coalesce(
        F.try_divide(F.stddev(margin), F.sqrt(F.count("*"))), F.lit(0.0)
    )
    (lower_bound,) = sample_scores.agg(
        F.avg(margin) - _STANDARD_ERRORS * std_error
    ).first()
    return lower_bound is None or lower_bound >= 0
