"""Tag the words of a posting as job, level, team, place, work mode or noise, in any order.

A conditional random field (:mod:`~hiretrace.operators.crf`) scores the token features from
:mod:`~hiretrace.operators.tokens`. It works with its initial weights alone and can be fine-tuned on
labels. Labels provide weak supervision: each annotates a whole link text, which only rules out some
tags for each of its words.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.text import text_key
from hiretrace.functions.wording import (
    SENIORITY_LEVELS,
    WORK_MODES,
    detokenize,
    first_matching_label,
)
from hiretrace.operators.crf import PRESENCE, Labeller, following
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.places import resolve_place
from hiretrace.operators.tokens import extract_token_features
from hiretrace.sources.scratch import materialize

TAGS = ("job", "level", "team", "place", "mode", "noise")

# Limits on the number of distinct training examples and the number of tokens per example.
MAX_EXAMPLES, MAX_EXAMPLE_TOKENS = 20_000, 40

# Initial weights, as log-odds. Within a key, '|' separates the alternatives for one word.
_INITIAL_WEIGHTS = {
    PRESENCE: {"job": 3},
    following("job"): {"team": -6, "place": -5, "noise": -1.5},
    following("level"): {"team": -6, "place": -5, "noise": -1},
    following("team"): {"job": -6, "level": -6, "place": -5, "noise": -1.5},
    following("place"): {"team": -3},
    following("mode"): {"team": -3, "place": -5},
    following("noise"): {"job": -1.5, "team": -1.5, "place": -5},
    # Job title words.
    "first part": {"job": 0.3},
    "occupation": {"job": 2.5, "place": -3},
    "site page": {"job": -8, "team": -8},
    "word main": {"job": 1},
    "word aside": {"job": -1},
    "word refuted": {"job": -1, "place": -8},
    "title word": {"place": -6, "noise": -1},
    "title word before|after filler": {"job": -4},
    "title word after cue": {"job": -4},
    "title filler|cue": {"noise": 4},
    "title connector": {"noise": 0.5},
    "title term|badge": {"noise": -1},
    "title term|badge before break|filler": {"noise": 4.5},
    "title term before title": {"noise": 4.5},
    # Seniority levels.
    "title level": {"level": 4},
    "title rank|lead|grade": {"level": -1, "team": -3, "noise": -3},
    "title rank before title|noun|word|bound": {"level": 5},
    "title lead before title|noun": {"level": 5},
    "title grade before break|filler": {"level": 5},
    "title rank|lead after word": {"level": -8},
    "title level|rank|lead after connector": {"level": -8},
    # Work modes.
    "title|field mode": {"mode": 5},
    "title mode before bound": {"mode": -8},
    "prose mode": {"mode": -3},
    "prose mode before break|filler": {"mode": 6},
    "mode of work": {"mode": 6},
    "negated": {"mode": -14, "place": -14},
    # Places. A name joined to the previous word must first offset the transition weight.
    "title name before break|filler|tail": {"place": 5},
    "title name before title": {"place": 3},
    "title name before noun": {"place": 1},
    "title name|town before word|bound": {"place": -4},
    "title town before break|filler": {"place": 2},
    "title town before title|noun": {"place": -3},
    "title name after word|other|filler": {"place": 5},
    "title town after word|other|filler": {"place": 1},
    "title name after connector": {"place": -2},
    "title|prose name|town after cue": {"place": 9},
    "title tail": {"noise": 4},
    "prose name before tail": {"place": 9},
    "city|country|region confirmed": {"place": 2},
    "town confirmed": {"place": 4},
    "word confirmed": {"place": 13},
    "city refuted": {"place": -3},
    "town refuted": {"place": -7},
    "city bound": {"place": -2},
    "country|region bound": {"place": -5},
    "title|prose code": {"place": -6},
    "code in its place": {"place": 12},
    "in one country": {"place": 12},
    "in an address": {"place": 6},
    "end of an address": {"place": 11.5},
    "field name|town": {"place": 9},
    "name in a field": {"place": 12},
    "field|prose word": {"place": -6},
    "prose name|town": {"place": -2},
    "prose name|town before break": {"place": 3},
}


def build_initial_model() -> Labeller:
    """Build the untrained tagger from the initial weights."""
    weights = {
        " ".join(words): tag_weights
        for pattern, tag_weights in _INITIAL_WEIGHTS.items()
        for words in product(*(word.split("|") for word in pattern.split()))
    }
    return Labeller.starting_from(TAGS, weights)


def tag_texts(
    texts: DataFrame,
    places: DataFrame,
    labels: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Tag each distinct (``text``, ``context``) pair and extract its entities.

    ``texts`` must also have a ``host`` column. In the result, ``words`` holds each ``word`` with
    its ``kind`` and ``tag``. ``job`` and ``team`` keep their original wording; ``level``, ``city``,
    ``country`` and ``work_mode`` are standardized. Each is null if absent from the text. The link
    texts in ``labels`` (rows of ``posting_labels``) are used for training and are also tagged. The
    result is materialized.
    """
    model = build_initial_model()
    occurrences = texts.select("text", "context", "host")
    if labels is not None:
        labels = labels.selectExpr("*", "link_text AS text", "'title' AS context")
        occurrences = occurrences.union(labels.selectExpr("text", "context", "NULL"))
    # Use a digest as the join key because the text may be very long.
    digest = F.unhex(F.md5(F.concat("context", "text"))).alias("digest")
    distinct_texts = occurrences.dropna(subset="text").groupBy(
        digest, "text", "context"
    )
    distinct_texts = distinct_texts.agg(
        F.min("host").alias("first_host"), F.max("host").alias("last_host")
    )
    distinct_texts = materialize(distinct_texts, "texts")

    sequences = _build_sequences(extract_token_features(distinct_texts, places), model)
    if labels is not None:
        sequences = materialize(sequences, "sequences")
        labelled = skew_safe_join(
            labels.withColumn("digest", digest), sequences, "digest", "inner"
        )
        model = model.trained(_build_training_examples(labelled, model), max_examples)
    words = F.zip_with(
        "words", model.best_tags("sequence"), lambda w, tag: w.withField("tag", tag)
    )
    tagged = distinct_texts.join(
        sequences.select("digest", words.alias("words")), "digest", "left"
    )
    return materialize(_extract_entities(tagged), "meanings")


def _build_sequences(tokens: DataFrame, model: Labeller) -> DataFrame:
    """Group tokens by ``digest`` into ordered ``words`` and the model's input ``sequence``."""
    allowed_tags = F.expr(f"""
        if(context = 'title' AND kind != 'notice', {model.bits("job", "team")}, 0) + CASE
            WHEN kind IN ('level', 'rank', 'lead', 'grade') AND context = 'title'
                THEN {model.bits("level", "noise")}
            WHEN kind = 'mode' THEN {model.bits("mode", "noise")}
            WHEN family IN ('word', 'name', 'town', 'code') THEN {model.bits("place", "noise")}
            ELSE {model.bits("noise")}
        END AS possible""")
    word = F.struct("word", "gap", "part", "kind", "cities", "areas").alias("word")
    token = F.struct("features", allowed_tags, "joined").alias("token")
    sorted_tokens = F.sort_array(F.collect_list(F.struct("at", word, token))).alias(
        "ordered"
    )
    grouped = tokens.groupBy("digest").agg(sorted_tokens)
    return grouped.selectExpr(
        "digest", "ordered.word AS words", "ordered.token AS sequence"
    )


def _build_training_examples(labelled: DataFrame, model: Labeller) -> DataFrame:
    """Build a training ``sequence`` per label, marking the tags consistent with that label.

    Labels whose title does not appear in the text are dropped as translations or labelling errors.
    Examples with a job are emitted a second time without phrase features, so that the model
    generalizes to unseen words. The job's position within a title is excluded from training.
    """
    padded_title = F.concat(F.lit(" "), text_key("standard_title"), F.lit(" "))

    def get_label_mask(word: Column) -> Column:
        def matches_label(patterns: dict[str, str], label_col: str) -> Column:
            return first_matching_label(word["word"], patterns) == F.col(label_col)

        in_title = padded_title.contains(
            F.concat(F.lit(" "), F.lower(word["word"]), F.lit(" "))
        )
        is_place = F.array_contains(word["cities"]["city"], F.col("city"))
        is_place |= F.array_contains(word["areas"], F.col("country"))
        is_place |= F.array_contains(F.split("city", " "), word["word"])
        optional_place_bit = F.expr(
            f"if(city IS NULL OR country IS NULL, {model.bits('place')}, 0)"
        )
        segment_words = F.filter("words", lambda other: other["part"] == word["part"])
        in_sentence = F.exists(
            segment_words, lambda other: other["kind"].isin("filler", "cue")
        )
        is_team = ~in_sentence & word["kind"].isin("word", "town")
        return (
            F.when(F.col("standard_title") == "", model.bits("noise", "place", "mode"))
            .when(
                in_title & matches_label(SENIORITY_LEVELS, "job_level"),
                model.bits("job", "level"),
            )
            .when(in_title, model.bits("job"))
            .when(matches_label(SENIORITY_LEVELS, "job_level"), model.bits("level"))
            .when(matches_label(WORK_MODES, "work_mode"), model.bits("mode"))
            .when(is_place, model.bits("place"))
            .when(is_team, model.bits("team") + optional_place_bit)
            .otherwise(
                model.bits("level", "team", "mode", "noise") + optional_place_bit
            )
        )

    def add_label_mask(token: Column, word: Column) -> Column:
        return token.withField(
            "fitting", get_label_mask(word).bitwiseAND(token["possible"])
        )

    def select_training_features(token: Column) -> Column:
        def is_trainable(feature: Column) -> Column:
            return (feature != "first part") & (
                F.col("with_phrases") | ~feature.startswith("=")
            )

        return token.withField("features", F.filter(token["features"], is_trainable))

    within_token_limit = F.size("sequence") <= MAX_EXAMPLE_TOKENS
    valid_labels = labelled.filter(
        within_token_limit & text_key("text").contains(text_key("standard_title"))
    )
    # Exploding a one-element array stops Spark from recomputing the masks in each later step.
    constrained_tokens = F.explode(
        F.array(F.zip_with("sequence", "words", add_label_mask))
    ).alias("hints")
    examples = valid_labels.select("standard_title", constrained_tokens).filter(
        "array_min(hints.fitting) > 0"
    )
    with_phrases = F.expr(
        "explode(if(standard_title = '', array(true), array(true, false)))"
    )
    sequence = F.transform("hints", select_training_features).alias("sequence")
    return examples.withColumn("with_phrases", with_phrases).select(sequence)


def _extract_entities(tagged: DataFrame) -> DataFrame:
    def filter_by_tag(tag: str) -> Column:
        return F.filter("words", lambda word: word["tag"] == tag)

    entities = tagged.select(
        "text",
        "context",
        F.expr("transform(words, w -> struct(w.word, w.gap, w.kind, w.tag)) AS words"),
        *(detokenize(filter_by_tag(tag)).alias(tag) for tag in ("job", "team")),
        *(
            F.concat_ws(",", filter_by_tag(tag)["word"]).alias(tag)
            for tag in ("level", "mode")
        ),
        resolve_place(filter_by_tag("place")).alias("place"),
    )
    return entities.select(
        "text",
        "context",
        F.col("words").cast(
            "array<struct<word:string, gap:string, kind:string, tag:string>>"
        ),
        "job",
        "team",
        first_matching_label("level", SENIORITY_LEVELS).alias("level"),
        "place.*",
        first_matching_label("mode", WORK_MODES).alias("work_mode"),
    )
