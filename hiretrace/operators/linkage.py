"""Record linkage between companies and their professional network profiles.

Candidate pairs are blocked on a URL component or name, compared field by field, and assigned a
match probability by the Fellegi-Sunter model ("A Theory for Record Linkage", 1969). The model is
fitted without labels, by expectation maximization on the counts of the few agreement patterns.
Stable matching then assigns at most one profile per record and at most one company per profile.

A *record* is a distinct ``name_key`` and ``site_key`` with its ``cluster_id``. A *profile* has a
``profile_key``, and a lower-cased ``slug`` and ``name``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.text import empty_to_null
from hiretrace.functions.wording import phrase_key
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

# Maximum Levenshtein distance for a fuzzy name match.
MAX_EDITS = 2

# Prior u (non-match) and m (match) probabilities for each field, by increasing agreement level.
# The priors are weighted as PRIOR_PAIRS pseudo-observations.
#   name: different, same first word, fuzzy match, exact match
#   address: URL lacks the slug, contains it, starts with it
#   rivals: another company's URL contains the slug, or none does
INITIAL_M_U_PROBABILITIES = {
    "name": ((0.90, 0.08, 0.015, 0.005), (0.05, 0.10, 0.15, 0.70)),
    "address": ((0.45, 0.25, 0.30), (0.10, 0.15, 0.75)),
    "rivals": ((0.90, 0.10), (0.10, 0.90)),
}
PRIOR_PAIRS, EM_STEPS = 20, 200


def link_profiles(
    records: DataFrame, profiles: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return each matched ``record`` with its ``profile_key`` and ``match_score``.

    A match requires at least a fuzzy name match, or a slug found only in that company's URL.
    ``claims`` counts exact matches: one for the name and one for the slug in the URL. Pairs are
    ranked by ``claims``, then by score; those with no exact match must reach ``min_score``. A
    profile stays unmatched if its top two companies tie. An unmatched record falls back to its
    company's best match. Both inputs are read several times and should be materialized.
    """
    pairs = materialize(_compare_candidate_pairs(records, profiles), "pairs")
    pattern_counts = sorted(pairs.groupBy("levels").count().collect())
    patterns = [levels for levels, _ in pattern_counts]
    counts = [count for _, count in pattern_counts]
    scores = (
        F.when(F.col("levels") == F.lit(levels), round(probability, 6))
        for levels, probability in zip(
            patterns, estimate_match_probabilities(patterns, counts)
        )
    )
    pairs = pairs.withColumn("match_score", F.coalesce(*scores, F.lit(0.0)))
    meets_threshold = (F.col("claims") > 0) | (F.col("match_score") >= min_score)
    candidates = pairs.filter(F.col("has_grounds") & meets_threshold).select(
        "record",
        "cluster_id",
        "profile_key",
        F.struct("claims", "match_score").alias("strength"),
    )

    matches = _stable_matching(_drop_ties(candidates))
    match = F.struct("strength", "profile_key")
    cluster_matches = matches.groupBy("cluster_id").agg(F.max(match).alias("shared"))
    linked = skew_safe_join(records, cluster_matches, "cluster_id", "inner")
    linked = linked.join(matches.select("record", match.alias("own")), "record", "left")
    resolved = linked.withColumn("match", F.coalesce("own", "shared"))
    return resolved.select("record", "match.profile_key", "match.strength.match_score")


def estimate_match_probabilities(
    patterns: list[list[int]], counts: list[int]
) -> list[float]:
    """Estimate each agreement pattern's match probability from the pair counts using EM."""
    levels = np.array(patterns, int).reshape(-1, len(INITIAL_M_U_PROBABILITIES)).T
    priors = [
        np.array(level_probs) for level_probs in INITIAL_M_U_PROBABILITIES.values()
    ]
    level_probs, class_probs = priors, np.full(2, 0.5)
    for _ in range(EM_STEPS):
        joint_probs = class_probs[:, None] * np.prod(
            [probs[:, indices] for probs, indices in zip(level_probs, levels)], axis=0
        )
        posteriors = joint_probs / joint_probs.sum(axis=0)
        expected_counts = posteriors * counts
        totals = expected_counts.sum(axis=1) + PRIOR_PAIRS
        class_probs = totals / totals.sum()
        level_probs = [
            (expected_counts @ np.eye(prior.shape[1])[indices] + PRIOR_PAIRS * prior)
            / totals[:, None]
            for prior, indices in zip(priors, levels)
        ]
    return posteriors[1].tolist()


def _compare_candidate_pairs(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Generate candidate pairs with their agreement ``levels`` and exact-match count, ``claims``.

    Names shared by several profiles, such as a sign-in page's, are ambiguous and are not used as
    blocking keys. Each record therefore has few pairs, however common its name or URL components.
    """
    url_parts = F.coalesce(F.split("site_key", "[./]"), F.array())
    candidate_slugs = F.array_union(
        url_parts, F.array(_first_word("name_key"), phrase_key("name_key"))
    )
    by_slug = skew_safe_join(
        records.withColumn("slug", F.explode(candidate_slugs)),
        profiles,
        "slug",
        "inner",
    )

    def explode_name_keys(column: str) -> Column:
        exact = F.concat(F.lit("="), empty_to_null(column))
        normalized = empty_to_null(phrase_key(column))
        return F.explode(F.array_compact(F.array(exact, normalized)))

    unique_profile = F.when(
        F.count("*") == 1, F.max(F.struct(*profiles.columns))
    ).alias("only")
    name_lookup = (
        profiles.withColumn("key", explode_name_keys("name"))
        .groupBy("key")
        .agg(unique_profile)
        .dropna()
    )
    by_name = skew_safe_join(
        records.withColumn("key", explode_name_keys("name_key")),
        name_lookup,
        "key",
        "inner",
    )
    pairs = by_slug.unionByName(by_name.select(*records.columns, "only.*")).distinct()
    part_no = F.array_position(url_parts, F.col("slug"))
    pairs = materialize(pairs.withColumn("part_no", part_no), "pairs")

    slug_clusters = (
        pairs.filter("part_no > 0")
        .groupBy("profile_key")
        .agg(F.min("cluster_id").alias("first"), F.max("cluster_id").alias("last"))
    )
    name_level = (
        F.when(empty_to_null("name_key") == F.col("name"), 3)
        .when(F.levenshtein(empty_to_null("name_key"), "name", MAX_EDITS) >= 0, 2)
        .when(_first_word("name_key") == _first_word("name"), 1)
        .otherwise(0)
    )
    url_level = F.expr("CASE part_no WHEN 0 THEN 0 WHEN 1 THEN 2 ELSE 1 END")
    is_unambiguous = F.expr("first IS NULL OR first = cluster_id AND last = cluster_id")
    return skew_safe_join(pairs, slug_clusters, "profile_key").select(
        "record",
        "cluster_id",
        "profile_key",
        F.array(name_level, url_level, is_unambiguous.cast("int")).alias("levels"),
        ((name_level == 3).cast("int") + (url_level > 0).cast("int")).alias("claims"),
        ((name_level >= 2) | (url_level > 0) & is_unambiguous).alias("has_grounds"),
    )


def _drop_ties(candidates: DataFrame) -> DataFrame:
    """Drop candidates ranked at or below a tie between two companies for the same profile."""
    is_tie = (F.min("cluster_id") < F.max("cluster_id")).alias("is_draw")
    ties = candidates.groupBy("profile_key", "strength").agg(is_tie).filter("is_draw")
    ties = ties.groupBy("profile_key").agg(F.max("strength").alias("draw"))
    return (
        skew_safe_join(candidates, ties, "profile_key")
        .filter("draw IS NULL OR strength > draw")
        .drop("draw")
    )


def _stable_matching(candidates: DataFrame) -> DataFrame:
    """Compute the greedy matching by descending ``strength`` in a few parallel passes.

    Each pass accepts a record's best candidate if its company also has the profile's best. The
    strongest remaining candidate always qualifies, which guarantees termination.
    """
    candidate = F.struct("strength", "profile_key", "cluster_id").alias("bid")
    accepted = [candidates.limit(0)]
    while not (candidates := materialize(candidates, "bids")).isEmpty():
        best_by_record = (
            candidates.groupBy("record")
            .agg(F.max(candidate).alias("bid"))
            .select("record", "bid.*")
        )
        best_by_profile = candidates.groupBy("profile_key").agg(
            F.max(candidate)["cluster_id"].alias("cluster_id")
        )
        matches = materialize(
            skew_safe_join(
                best_by_record, best_by_profile, best_by_profile.columns, "semi"
            ),
            "matches",
        )
        accepted.append(matches)
        owners = matches.selectExpr("profile_key", "cluster_id AS owner").distinct()
        candidates = skew_safe_join(
            candidates.join(matches, "record", "anti"), owners, "profile_key"
        )
        candidates = candidates.filter("owner IS NULL OR owner = cluster_id").drop(
            "owner"
        )
    return reduce(DataFrame.unionByName, accepted)


def _first_word(column: str) -> Column:
    return F.regexp_substr(F.col(column), F.lit(r"[\p{L}\p{N}]+"))
