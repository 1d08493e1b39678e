"""Filter URLs with rules, falling back to character-level language models when none matches.

URLs labelled by the rules are the training data. Each class (accepted, rejected) gets a byte-level
Markov model with Witten-Bell smoothing, which interpolates the longest known context with shorter
ones. A URL's score is its mean log-likelihood ratio per symbol. Platt scaling, fitted on held-out
URLs, converts the score to an acceptance probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.llm.arrays import (
    flatten,
    chunk_ranges,
    run_bounds,
    run_sums,
    rebatch_by_text_size,
)
from hiretrace.llm.corpus import text_bytes, text_or_empty

SLICE_BYTES = 2**20

# Each n-gram is bit-packed into one integer. Byte values are offset by one so no symbol is zero.
SYMBOL_BITS, END, BEGIN = 9, 257, 258
MAX_ORDER = 63 // SYMBOL_BITS

# Labelled URLs are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 5

# Target sample size per model. A long URL counts as one example per EXAMPLE_BYTES bytes.
MAX_EXAMPLES, EXAMPLE_BYTES = 20_000, 128


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, scoped to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts for rejected and accepted URLs, with Platt scaling coefficients."""

    counts: Broadcast
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, url: str) -> Column:
        """Return the mean log-likelihood ratio per symbol (accepted over rejected), in nats."""
        counts, order = self.counts, self.order

        @F.arrow_udf("double")
        def log_ratio(urls: pa.Array) -> pa.Array:
            chunks = chunk_ranges(np.diff(flatten(urls)[1]) + 1, SLICE_BYTES)
            scores = [
                _compute_log_likelihood_ratios(urls[start:end], counts.value, order)
                for start, end in chunks
            ]
            return pa.array(np.concatenate([[], *scores]))

        return log_ratio(text_bytes(url))

    def acceptance(self, score: Column) -> Column:
        """Convert a score to a calibrated acceptance probability."""
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_acceptance: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``acceptance``
    for each input row.

    The longest matching rule sets the verdict, and block rules win ties. If none matches, ``rule``
    is null and the URL is blocked when ``acceptance`` is below ``min_acceptance``. If the rules do
    not label both classes, no model is trained: scores are null and unmatched URLs are allowed.
    ``max_examples`` limits the labelled rows used to fit each model.

    A URL that is null or has no ``://`` gets an empty host and path and falls back to the model.
    Duplicate rows are kept in both training and output. URLs are never truncated, extra columns
    are ignored, and empty input produces empty output.
    """
    url_pattern = "://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(text_or_empty("url"), url_pattern, 1)
    parsed = pages.select(
        "page_id",
        "url",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(text_or_empty("url"), url_pattern, 2).alias("path"),
    )
    with_rule = parsed.withColumn("fit", _match_longest_rule(rules))
    labelled = with_rule.select(
        "url", (F.col("fit.verdict") == "allow").alias("accepted")
    )
    if model := train_url_model(labelled, max_examples=max_examples):
        scored = with_rule.withColumn("score", model.score("url"))
        scored = scored.withColumn("acceptance", model.acceptance(F.col("score")))
    else:
        null_double = F.lit(None).cast("double")
        scored = with_rule.withColumns(
            {"score": null_double, "acceptance": null_double}
        )
    model_verdict = F.when(F.col("acceptance") < min_acceptance, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "score", "acceptance"
    )


def train_url_model(
    labelled: DataFrame, order: int = 6, max_examples: int = MAX_EXAMPLES
) -> UrlModel | None:
    """Train on each ``url`` with a non-null ``accepted`` label; return None if a class is missing.

    Each class's model counts all n-grams of up to ``order`` symbols. A class larger than
    ``max_examples`` is deterministically downsampled to about that size to bound the broadcast.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    examples = labelled.select(text_bytes("url").alias("text"), "accepted").dropna()
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0

    training = examples.filter(~is_held_out)
    weighted_count = F.sum(F.floor(F.length("text") / EXAMPLE_BYTES) + 1)
    class_sizes = dict(training.groupBy("accepted").agg(weighted_count).collect())
    if len(class_sizes) < 2:
        return None
    class_size = F.when(F.col("accepted"), class_sizes[True]).otherwise(
        class_sizes[False]
    )
    sample = training.filter(
        F.pmod(F.xxhash64("text", "accepted"), class_size) < max_examples
    )
    partials = sample.mapInArrow(
        partial(_count_ngrams, order=order),
        "gram bigint, rejected bigint, accepted bigint",
    )
    totals = partials.groupBy("gram").agg(
        *(F.sum(c).alias(c) for c in ("rejected", "accepted"))
    )
    ngrams, *counts = (
        column.to_numpy() for column in totals.toArrow().sort_by("gram").columns
    )
    if not all(count.any() for count in counts):
        return None
    models = [
        _build_markov_tables(ngrams[count > 0], count[count > 0]) for count in counts
    ]
    raw_model = UrlModel(labelled.sparkSession.sparkContext.broadcast(models), order)

    # Scores are means of bounded log ratios, so rounding yields a bounded number of bins.
    held_out = examples.filter(is_held_out).select(
        raw_model.score("text").alias("score"), "accepted"
    )
    bins = held_out.groupBy(F.round("score", 2)).agg(
        F.count("*"), F.count_if("accepted")
    )
    scores, bin_counts, accepted = (
        np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    if not 0 < accepted.sum() < bin_counts.sum():
        return raw_model
    return UrlModel(
        raw_model.counts, order, *fit_platt_scaling(scores, bin_counts, accepted)
    )


def fit_platt_scaling(
    scores: np.ndarray, counts: np.ndarray, accepted: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to a histogram of labelled scores and return its slope and intercept.

    Labels are smoothed as in Platt, "Probabilistic Outputs for Support Vector Machines" (1999),
    which keeps the slope finite when the classes are perfectly separable.
    """
    rejected = counts - accepted
    targets = (
        accepted - accepted / (accepted.sum() + 2) + rejected / (rejected.sum() + 2)
    )
    design = np.column_stack([scores, np.ones_like(scores)])

    def loss(coefs: np.ndarray) -> float:
        return counts @ np.logaddexp(0, design @ coefs) - targets @ design @ coefs

    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - counts * probs))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-8:
            break
    return float(coefs[0]), float(coefs[1])


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        result = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    ranked = sorted(rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block"))
    return F.coalesce(
        *map(match_rule, ranked),
        F.lit(None).cast("struct<rule:string, verdict:string>"),
    )


def _extract_ngrams(urls: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each symbol, one array per length, and per-URL offsets."""
    data, offsets = flatten(urls)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    ngrams = [symbols]
    for lag in range(1, order):
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = BEGIN
        ngrams.append(ngrams[-1] | symbols << lag * SYMBOL_BITS)
    return ngrams, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, SLICE_BYTES):
        ngrams_by_length, offsets = _extract_ngrams(batch["text"], order)
        is_accepted = np.repeat(
            batch["accepted"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        for ngrams in ngrams_by_length:
            distinct, inverse, counts = np.unique(
                ngrams, return_inverse=True, return_counts=True
            )
            accepted = np.bincount(inverse[is_accepted], minlength=len(distinct))
            rejected = counts - accepted
            yield pa.record_batch(
                {"gram": distinct, "rejected": rejected, "accepted": accepted}
            )


def _build_markov_tables(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted n-grams and counts, then contexts with total and distinct successor counts."""
    bounds = run_bounds(ngrams >> SYMBOL_BITS)
    contexts = ngrams[bounds[:-1]] >> SYMBOL_BITS
    return ngrams, counts, contexts, run_sums(counts, bounds), np.diff(bounds)


def _compute_log_likelihood_ratios(
    urls: pa.Array, models: list[tuple[np.ndarray, ...]], order: int
) -> np.ndarray:
    ngrams_by_length, offsets = _extract_ngrams(urls, order)
    distinct, inverse = np.unique(ngrams_by_length[-1], return_inverse=True)
    p_rejected, p_accepted = (
        _compute_witten_bell_probabilities(distinct, model, order) for model in models
    )
    return run_sums(np.log(p_accepted / p_rejected)[inverse], offsets) / np.diff(
        offsets
    )


def _compute_witten_bell_probabilities(
    ngrams: np.ndarray, model: tuple[np.ndarray, ...], order: int
) -> np.ndarray:
    """Return the Witten-Bell probability of each n-gram's last symbol given its context."""
    known_ngrams, counts, contexts, totals, type_counts = model

    def lookup(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
        return idx, keys[idx] == queries

    probs = np.full(len(ngrams), 1 / END)
    for length in range(1, order + 1):
        suffixes = ngrams & (1 << length * SYMBOL_BITS) - 1
        ngram_idx, has_ngram = lookup(known_ngrams, suffixes)
        ctx_idx, has_context = lookup(contexts, suffixes >> SYMBOL_BITS)
        smoothed = counts[ngram_idx] * has_ngram + type_counts[ctx_idx] * probs
        probs = np.where(
            has_context, smoothed / (totals[ctx_idx] + type_counts[ctx_idx]), probs
        )
    return probs
