"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source.

Each document is represented as a vector of transformed text statistics. A stratum's centre and
scatter are estimated from the subset of its documents with the smallest covariance determinant, so
that outliers cannot inflate the thresholds meant to catch them. That subset is found with the
concentration steps of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator" (1999). A document is rejected if its Mahalanobis distance is too large.

Everything is a Spark expression. Each step is one aggregation with a map-side combine, so a stratum
of any size is distributed across all tasks, and the estimates stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from hiretrace.llm.corpus import (
    WORD,
    document_key,
    drop_documents,
    text_or_empty,
    ensure_lang_and_source,
)
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature to its minimum standard deviation. The log and arcsine square root transforms
# stabilize the variance. Without a minimum, a feature that is 0 in most of a stratum would give a
# document with a single symbol or duplicate line an infinite distance.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.035,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}
_SIZE = len(FEATURES)
_AXES = range(_SIZE)
_AXIS_PAIRS = list(combinations_with_replacement(_AXES, 2))

# A stratum has converged when a step reduces its log-determinant by less than this.
CONVERGENCE_TOLERANCE = 0.01

# Bins per natural log unit for ranking squared distances. Rows in the same bin are treated as tied.
BINS_PER_LOG_UNIT = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Fraction of a stratum used to fit its estimate. The rest may be arbitrary outliers.
    support: float = 0.6
    # Probability of rejecting a document drawn from the stratum's normal distribution.
    false_rejection: float = 1e-6
    # Document count at which a stratum's estimate has the same weight as its parent stratum's.
    half_trust: float = 20.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each row's statistics, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    All rows that pass the fixed thresholds are used for fitting and get a distance. The
    source-level distance is shrunk towards the language-level one, and that towards the
    corpus-level one, with more shrinkage for smaller strata. A small source therefore cannot mask
    its own outliers, and the same method applies at any row count.

    Null or blank texts have no words and fail the fixed thresholds; very long ones are measured in
    full. A null or missing language or source forms its own stratum. Duplicate rows all count and
    get the same result, and rows tied at the support cutoff get equal fractional weights. Other
    columns are ignored, and empty input yields empty output.
    """
    stats = materialize(text_statistics(docs), "statistics")
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = too_short | too_repetitive
    features = {
        f"x{i}": F.when(~base_failed, F.expr(sql)) for i, sql in enumerate(FEATURES)
    }
    stats = stats.withColumns({"base_failed": base_failed, **features})

    strata = [
        _stratum(group_cols) for group_cols in ((), ("lang",), ("lang", "source"))
    ]
    points = stats.filter("not base_failed").select(
        F.explode(F.array(*strata)), *features
    )
    estimates = robust_estimates(points.withColumnRenamed("col", "stratum"), rules)

    # Blend distances in log space so that the larger one does not dominate.
    scored = stats.withColumn("squared", F.lit(None).cast("double"))
    log_distance = F.log1p(_squared_mahalanobis_distance())
    weight = 1 / (1 + (rules.half_trust / F.col("members")) ** 2)
    blended = F.coalesce(
        weight * F.col("own") + (1 - weight) * F.log1p("squared"), "own"
    )
    for stratum in strata:
        # Failed rows need no estimate, and a constant join key would force a nested loop join.
        scored = scored.withColumn("stratum", F.when(~F.col("base_failed"), stratum))
        scored = skew_safe_join(scored, estimates, "stratum")
        scored = scored.withColumn("own", log_distance).withColumn(
            "squared", F.expm1(blended)
        )
        scored = scored.drop(*estimates.columns)
    is_inlier = F.col("squared") <= chi_squared_quantile(
        1 - rules.false_rejection, _SIZE
    )
    return scored.select(
        "document.doc_id",
        *STATISTICS,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.sqrt("squared").alias("distance"),
        "document",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows of ``docs`` rejected by :func:`evaluate_quality`, preserving all columns."""
    rejected = (
        evaluate_quality(docs, rules).filter("not kept").select("document").distinct()
    )
    return drop_documents(docs, materialize(rejected, "rejected"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``document``, ``lang``, ``source`` and the counts the rules use, without a shuffle."""
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
    parsed = ensure_lang_and_source(docs).select(
        document_key(),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text_or_empty(), F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0).alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    parsed = parsed.withColumn("hashes", _window_hashes(F.col("words")))
    return parsed.withColumn(
        "windows", _candidate_repeat_windows(F.col("words"), F.col("hashes"))
    ).select(
        "document",
        "lang",
        "source",
        *(c.cast("bigint").alias(n) for n, c in counts.items()),
    )


def robust_estimates(
    points: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each stratum's ``centre``, ``precision`` (inverse scatter) and size (``members``).

    ``points`` has one column per feature: ``x0``, ``x1``, ... Estimates are initialized from the
    medians and quartiles. Each stratum is iterated only until its determinant stops decreasing,
    which is guaranteed because the minimum standard deviations bound it from below.
    """
    points = materialize(points, "points")
    active = materialize(_initial_estimates(points), "estimates")
    converged = []
    while True:
        progress = Observation()
        updated = _concentration_step(points, active, rules.support)
        updated = updated.observe(progress, F.count_if("improved").alias("strata"))
        updated = materialize(updated, "estimates")
        converged.append(updated.filter("not improved").drop("log_det", "improved"))
        if not progress.get["strata"]:
            return reduce(DataFrame.union, converged)
        active = updated.filter("improved").drop("improved")


def chi_squared_cdf(x: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    powers = (shape + n for n in range(int(x) + 100))
    return math.fsum(
        math.exp(a * math.log(half_x) - half_x - math.lgamma(a + 1)) for a in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = chi_squared_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _stratum(group_cols: tuple[str, ...]) -> Column:
    """Build the stratum key for ``group_cols``, a subset of ``lang`` and ``source``."""
    fields = (
        F.when(F.lit(name in group_cols), F.col(name)).alias(name)
        for name in ("lang", "source")
    )
    return F.struct(*fields, F.lit(len(group_cols)).alias("depth"))


def _window_hashes(words: Column) -> Column:
    """Pack each trigram's hash (high 32 bits) and position (low 32 bits), and sort the result."""

    def pack_trigram(word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("bigint"), 32)
            + pos
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, pack_trigram))


def _candidate_repeat_windows(words: Column, hashes: Column) -> Column:
    """Return the sorted text (``window``) and position (``at``) of trigrams with duplicate hashes.

    Integers sort much faster than strings, so only these few candidates are compared as text.
    """

    def unpack_trigram(packed: Column) -> Column:
        pos = F.pmod(packed, F.lit(2**32)).cast("int")
        window = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(window.alias("window"), pos.alias("at"))

    candidates = F.array_distinct(
        _adjacent_duplicates(hashes, lambda packed: F.shiftright(packed, 32))
    )
    return F.sort_array(F.transform(candidates, unpack_trigram))


def _count_repeated_words(windows: Column) -> Column:
    duplicates = _adjacent_duplicates(windows, lambda window: window["window"])
    positions = F.transform(
        duplicates, lambda window: F.array(*(window["at"] + n for n in range(3)))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _adjacent_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return both elements of every adjacent pair with equal keys."""
    indices = F.sequence(F.lit(1), F.size(items) - 1)
    duplicate_indices = F.filter(indices, lambda i: key(items[i]) == key(items[i - 1]))
    pairs = F.transform(duplicate_indices, lambda i: F.array(items[i - 1], items[i]))
    return F.when(F.size(items) > 1, F.flatten(pairs)).otherwise(F.array())


def _initial_estimates(points: DataFrame) -> DataFrame:
    # An exact percentile stores a count per distinct value, so round to keep cardinality low.
    quartiles = [
        F.expr(f"percentile(round(x{i}, 2), array(0.25, 0.5, 0.75)) q{i}")
        for i in _AXES
    ]
    strata = points.groupBy("stratum").agg(*quartiles)
    variances = [f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" for i in _AXES]
    scatter = _scatter_matrix_sql(
        {(i, j): variances[i] if i == j else "0d" for i, j in _AXIS_PAIRS}
    )
    return strata.select(
        "stratum",
        F.array(*(F.col(f"q{i}")[1] for i in _AXES)).alias("centre"),
        _invert_matrix(scatter)["precision"].alias("precision"),
        F.lit(math.inf).alias("log_det"),
    )


def _concentration_step(
    points: DataFrame, estimates: DataFrame, support: float
) -> DataFrame:
    """Refit each stratum on the ``support`` fraction of points nearest its current estimate."""
    moments = {f"m{i}": f"x{i}" for i in _AXES}
    moments |= {f"m{i}_{j}": f"x{i} * x{j}" for i, j in _AXIS_PAIRS}
    rank = F.floor(F.log1p(_squared_mahalanobis_distance()) * BINS_PER_LOG_UNIT).alias(
        "rank"
    )
    bins = skew_safe_join(points, estimates, "stratum", "inner").groupBy(
        "stratum", "log_det", rank
    )
    bins = bins.agg(
        F.count("*").alias("n"), *(F.expr(f"sum({x}) {m}") for m, x in moments.items())
    )

    stratum_window = Window.partitionBy("stratum")
    preceding_count = F.sum("n").over(stratum_window.orderBy("rank")) - F.col("n")
    bins = bins.withColumn("members", F.sum("n").over(stratum_window))
    bin_weight = (support * F.col("members") - preceding_count) / F.col("n")
    support_bins = bins.withColumn("share", F.least(bin_weight, F.lit(1.0))).filter(
        "share > 0"
    )
    means = support_bins.groupBy("stratum", "members").agg(
        F.max("log_det").alias("old_log_det"),
        *(F.expr(f"sum(share * {m}) / sum(share * n) {m}") for m in moments),
    )

    # Truncating a normal distribution shrinks its covariance by a known factor; correct for it.
    consistency_factor = support / chi_squared_cdf(
        chi_squared_quantile(support, _SIZE), _SIZE + 2
    )
    scatter = _scatter_matrix_sql(
        {
            (i, j): f"{consistency_factor}d * (m{i}_{j} - m{i} * m{j})"
            for i, j in _AXIS_PAIRS
        }
    )
    return means.withColumn("inverse", _invert_matrix(scatter)).select(
        "stratum",
        "members",
        F.array(*(f"m{i}" for i in _AXES)).alias("centre"),
        "inverse.*",
        (F.col("inverse.log_det") < F.col("old_log_det") - CONVERGENCE_TOLERANCE).alias(
            "improved"
        ),
    )


def _scatter_matrix_sql(covariances: dict[tuple[int, int], str]) -> str:
    """Build SQL for the row-major matrix from its upper triangle, adding the minimum variances."""
    min_stddevs = list(FEATURES.values())
    cells = (
        covariances[min(i, j), max(i, j)]
        + (f" + {min_stddevs[i] ** 2}d" if i == j else "")
        for i, j in product(_AXES, _AXES)
    )
    return f"array({', '.join(cells)})"


def _invert_matrix(matrix: str) -> Column:
    """Compute the inverse (``precision``) and ``log_det`` of a positive definite matrix.

    Uses in-place Gauss-Jordan elimination; the determinant is the product of the pivots.
    """
    pivot = f"done.precision[k * {_SIZE} + k]"
    pivot_row_cell = f"done.precision[k * {_SIZE} + at % {_SIZE}]"
    pivot_column_cell = f"done.precision[at - at % {_SIZE} + k]"
    return F.expr(f"""
        aggregate(
            sequence(0, {_SIZE - 1}),
            named_struct('precision', {matrix}, 'log_det', 0d),
            (done, k) -> named_struct(
                'precision', transform(done.precision, (cell, at) -> CASE
                    WHEN at = k * {_SIZE} + k THEN 1 / cell
                    WHEN at div {_SIZE} = k THEN cell / {pivot}
                    WHEN at % {_SIZE} = k THEN -cell / {pivot}
                    ELSE cell - {pivot_column_cell} * {pivot_row_cell} / {pivot} END),
                'log_det', done.log_det + ln({pivot})))
    """)


def _squared_mahalanobis_distance() -> Column:
    terms = (
        f"{1 if i == j else 2} * precision[{i * _SIZE + j}]"
        f" * (x{i} - centre[{i}]) * (x{j} - centre[{j}])"
        for i, j in _AXIS_PAIRS
    )
    return F.expr(" + ".join(terms))
