"""Tokenize short texts and derive features from local context and corpus-wide statistics.

A token is a word, a fixed phrase or the longest matching place name. A text's ``context`` is
'title' for a job title or link text, 'field' for a location field, and 'prose' for a sentence.
Punctuation splits the text into *parts*. Town names often match ordinary words, and team names
match job titles, so each phrase is disambiguated by its usage across all distinct texts: whether it
starts or ends a part, forms a title's main part, or appears in location fields or alongside another
city. An unlisted name is inferred to be a town if multiple hosts use it before one and the same
country, since a team name would appear with many countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiretrace.functions.wording import (
    OCCUPATIONS,
    OPEN_NEGATION,
    NON_JOB_LOCATION_CUES,
    LOCATION_SUFFIXES,
    QUESTION_WORDS,
    SITE_PAGES,
    GENERIC_LOCATION_WORDS,
    WORK_NOUNS,
    matches_whole_word,
    is_joining_separator,
    classify_token,
    phrase_key,
    tokenize,
)
from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

# Minimum share of a phrase's occurrences for a usage pattern to count.
MIN_SHARE = 0.05
# Reject a name as a place if more than this share of its texts mention another city after it.
MAX_RIVAL_SHARE = 0.15
# Treat an unknown word as a place if this many titles end in it and none has another location.
MIN_TITLES = 8

_PLACE_NAME_KINDS = "('city', 'country', 'region')"
_PLAIN_WORD_KINDS = "('word', 'town')"
_JOB_TITLE_KINDS = "('word', 'town', 'level', 'rank', 'lead')"

# Part numbers increase with position, so per-text and per-part windows can share one sort.
_READING_ORDER = ("part", "at")

_USAGE_AGGREGATES = {
    "uses": "count(*)",
    "can_open": f"avg(int(behind IN ('break', 'level') AND context = 'title')) >= {MIN_SHARE}",
    "can_close": f"avg(int(closes)) >= {MIN_SHARE}",
    "can_lead": f"avg(int(at = 0 AND context = 'title')) >= {MIN_SHARE}",
    "is_main": "avg(int(in_main_part)) >= 0.25",
    "fields": "count_if(context = 'field')",
    "rivals": "count_if(has_rival)",
    "is_suffix": f"every(is_sole_suffix) AND count(*) >= {MIN_TITLES}"
    " AND min(first_host) < max(last_host)",
    "in_several_fields": "min(first_host) FILTER (WHERE context = 'field')"
    " < max(last_host) FILTER (WHERE context = 'field')",
}
_EVIDENCE = f"""
    CASE
        WHEN kind = 'word' THEN CASE
            WHEN could_be_name AND (is_suffix OR in_several_fields AND NOT can_lead)
                THEN 'confirmed'
            WHEN is_main THEN 'main'
            WHEN rivals > 0 THEN 'refuted'
            WHEN uses > 1 THEN 'aside'
        END
        WHEN cities IS NULL THEN NULL
        WHEN rivals > greatest({MAX_RIVAL_SHARE} * uses, fields) THEN 'refuted'
        WHEN fields > 0 THEN 'confirmed'
        WHEN NOT can_close THEN 'bound'
    END"""
# Lookahead class for the preceding token: the start of a title, a single-word title, a word that
# never starts a title, or an unknown word.
_NEIGHBOUR_CLASS = f"""
    CASE
        WHEN NOT joined THEN 'break'
        WHEN kind IN ('level', 'rank', 'lead') THEN if(closes, 'noun', 'title')
        WHEN kind NOT IN {_PLAIN_WORD_KINDS} THEN if(kind IN ('filler', 'tail'), kind, 'break')
        WHEN can_open THEN if(closes, 'noun', 'title')
        ELSE if(uses > 2, 'bound', 'word')
    END"""
_FEATURES = f"""
    array_compact(array(
        concat(context, ' ', family),
        if(is_occupation, 'occupation', concat(context, ' ', family, ' before ', ahead)),
        concat(context, ' ', family, ' after ', CASE
            WHEN behind IN ('break', 'cue', 'connector', 'filler') THEN behind
            ELSE if(behind IN {_PLAIN_WORD_KINDS}, 'word', 'other')
        END),
        if(context = 'title', concat(kind, ' ', evidence), NULL),
        clue,
        if(is_town AND kind != 'word', 'code in its place', NULL),
        if(is_town AND kind = 'word' AND clue IS NULL AND NOT can_lead, 'in one country', NULL),
        if(is_negated, 'negated', NULL),
        if(names_site_page, 'site page', NULL),
        if(context = 'title' AND part = 0, 'first part', NULL),
        if(context = 'title' AND kind IN ('word', 'town', 'city'), concat('=', phrase), NULL)
    ))"""


def extract_token_features(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per token, including its text's ``digest``, position ``at`` and ``features``.

    ``texts`` has one row per ``digest``, with its ``text`` and ``context`` and the ``first_host``
    and ``last_host`` that use it. ``places`` comes from ``index_places``. A feature prefixed with
    '=' is the token's own phrase.
    """
    tokens = _with_addresses(
        _with_context_features(_with_location_suffixes(_tokens(texts, places)))
    )
    tokens = materialize(_with_site_page_flag(_with_negations(tokens)), "tokens")
    usage = tokens.filter("context != 'prose'").groupBy("phrase")
    usage = usage.agg(
        *(F.expr(sql).alias(name) for name, sql in _USAGE_AGGREGATES.items())
    )
    text_window = Window.partitionBy("digest").orderBy(*_READING_ORDER)
    enriched = skew_safe_join(
        skew_safe_join(tokens, usage, "phrase"), _infer_towns(tokens), "address"
    ).withColumns(
        {
            "evidence": F.expr(_EVIDENCE),
            "ahead": F.lead(F.expr(_NEIGHBOUR_CLASS), default="break").over(
                text_window
            ),
            "family": F.expr(
                f"if(kind IN {_PLACE_NAME_KINDS}, 'name', if(kind = 'state', 'code', kind))"
            ),
        }
    )
    return enriched.withColumn("features", F.expr(_FEATURES))


def _tokens(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Join word n-grams to the place index and keep the longest match at each position."""
    max_words = places.agg(F.max("length")).first()[0] or 1
    text_cols = ("digest", "context", "first_host", "last_host")
    text_window = Window.partitionBy("digest").orderBy("at")
    part_window = Window.partitionBy("digest", "part").orderBy("at")
    word_with_gap = F.concat("written.gap", "written.word")
    words = (
        texts.select(
            *text_cols, F.posexplode_outer(tokenize("text")).alias("at", "written")
        )
        .dropna(subset="at")
        .withColumn("joined", (F.col("at") > 0) & is_joining_separator("written.gap"))
        .withColumn("part", F.count_if(~F.col("joined")).over(text_window) - 1)
        .withColumn(
            "onward",
            F.collect_list(word_with_gap).over(
                part_window.rowsBetween(0, max_words - 1)
            ),
        )
    )
    # A location code starts a part, or ends one directly after a name, as in 'Austin TX'.
    follows_name = F.lag("written.word").over(part_window).rlike(r"^\p{Lu}\p{Ll}")
    ends_part = F.coalesce(
        F.lead("written.word").over(part_window).rlike(r"^\d+$"), F.lit(True)
    )
    is_code_position = F.expr("at > int(joined) OR context = 'field'")
    words = words.withColumn(
        "fits_code", is_code_position & (~F.col("joined") | follows_name & ends_part)
    )
    position_cols = ("at", "part", "joined", "fits_code", "written.gap")
    ngrams = words.withColumn("more", F.expr("explode(sequence(0, size(onward) - 1))"))
    ngram_text = F.expr("concat_ws('', written.word, slice(onward, 2, more)) AS word")
    ngrams = ngrams.select(*text_cols, *position_cols, "more", ngram_text)
    may_be_code = F.expr("fits_code AND word RLIKE '^[A-Z]+$'")
    join_keys = F.array_compact(
        F.array(phrase_key("word"), F.when(may_be_code, F.col("word")))
    )
    ngrams = ngrams.select("*", F.posexplode(join_keys).alias("as_code", "phrase"))

    # In prose, a place name must not start with a lowercase letter.
    is_name = F.isnotnull("kind") & F.expr(
        r"context != 'prose' OR word NOT RLIKE r'^\p{Ll}'"
    )
    is_plain_unigram = F.expr("more + as_code = 0")
    candidates = skew_safe_join(ngrams, places.drop("length"), "phrase").filter(
        is_name | is_plain_unigram
    )
    kinds = (
        F.when(is_plain_unigram, classify_token("word")),
        F.when(is_name, F.col("kind")),
        F.lit("word"),
    )
    longest_first = text_window.orderBy(
        *_READING_ORDER, F.desc("more"), F.desc("as_code")
    )
    preceding_window = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.max(F.expr("at + more")).over(preceding_window)
    non_overlapping = candidates.withColumn("taken", max_previous_end).filter(
        "taken IS NULL OR taken < at"
    )
    return non_overlapping.withColumn("kind", F.coalesce(*kinds)).drop(
        "taken", "more", "as_code", "fits_code"
    )


def _with_location_suffixes(tokens: DataFrame) -> DataFrame:
    """Make the last word of 'Leeds office' a 'tail', unless it goes on as 'Office Manager' does."""
    text_window = Window.partitionBy("digest").orderBy(*_READING_ORDER)
    follows_name = F.col("joined") & F.lag(F.expr(f"kind IN {_PLACE_NAME_KINDS}")).over(
        text_window
    )
    precedes_title_word = F.lead(
        F.expr(f"joined AND kind IN {_JOB_TITLE_KINDS}"), default=False
    ).over(text_window)
    ends_place = follows_name & (~precedes_title_word | (F.col("phrase") == "based"))
    is_suffix = ends_place & matches_whole_word("word", LOCATION_SUFFIXES)
    return tokens.withColumn("kind", F.when(is_suffix, "tail").otherwise(F.col("kind")))


def _with_context_features(tokens: DataFrame) -> DataFrame:
    """Add token features derived from the surrounding text."""
    text_window = Window.partitionBy("digest")
    ordered_window = text_window.orderBy(*_READING_ORDER)
    part_window = Window.partitionBy("digest", "part")
    neighbour = F.struct(
        "kind", "joined", "gap", F.col("cities.country").alias("countries")
    )
    word_part = F.expr("if(kind = 'word', part, NULL)")
    words_before_cue = F.concat_ws(
        " ", *(F.lag("word", offset).over(ordered_window) for offset in (4, 3, 2))
    )
    has_non_job_cue = words_before_cue.rlike(
        rf"(?iu)\b(?:{NON_JOB_LOCATION_CUES})(?: is| are)?\z"
    )
    with_context = tokens.withColumns(
        {
            "is_of_others": (F.col("context") == "prose") & has_non_job_cue,
            "previous": F.lag(neighbour).over(ordered_window),
            "next": F.lead(neighbour).over(ordered_window),
            "last_part": F.max("part").over(text_window),
            "last_city": F.max(F.expr("if(kind = 'city', at, -1)")).over(text_window),
            "is_located": F.bool_or(F.expr("kind = 'mode' OR areas IS NOT NULL")).over(
                text_window
            ),
            "has_one_part": F.min(word_part)
            .over(text_window)
            .eqNullSafe(F.max(word_part).over(text_window)),
        }
    ).withColumn(
        "ends_address",
        F.expr("next.kind IN ('state', 'region') AND next.gap LIKE ',%'"),
    )
    is_capitalised = F.col("word").rlike(r"^[\p{Lu}\p{Lo}]")
    previous_kind = F.expr("""
        CASE
            WHEN NOT joined THEN 'break'
            WHEN previous.kind = 'cue' AND is_of_others THEN 'other'
            ELSE previous.kind
        END""")
    enriched = with_context.withColumns(
        {
            "behind": previous_kind,
            "closes": F.expr(
                f"(next.joined AND next.kind IN {_PLAIN_WORD_KINDS}) IS NOT TRUE"
            ),
            "in_main_part": F.col("has_one_part")
            | F.bool_or(F.expr("kind = 'level'")).over(part_window),
            "in_address": F.bool_or("ends_address").over(part_window),
            "has_rival": F.expr("last_city > at"),
            "is_sole_suffix": F.expr(
                "part > 0 AND part = last_part AND NOT is_located"
            ),
            "could_be_name": is_capitalised
            & ~matches_whole_word("word", GENERIC_LOCATION_WORDS),
        }
    )
    clue = F.expr(f"""
        CASE
            WHEN kind IN ('state', 'code') THEN CASE
                WHEN context = 'field' OR closes AND (
                    arrays_overlap(previous.countries, areas) OR word = 'US'
                    OR previous.kind = 'mode' AND NOT joined OR kind = 'state' AND gap LIKE ',%'
                ) THEN 'code in its place'
            END
            WHEN kind = 'mode' AND word RLIKE '(?i)(?:{WORK_NOUNS}|ly|home)$| days? '
                THEN 'mode of work'
            WHEN kind != 'word' OR NOT could_be_name THEN NULL
            WHEN context = 'field' THEN 'name in a field'
            WHEN in_address THEN if(ends_address, 'end of an address', 'in an address')
        END""")
    is_occupation = F.expr("kind = 'word' AND closes") & matches_whole_word(
        "word", OCCUPATIONS
    )
    enriched = enriched.withColumns({"clue": clue, "is_occupation": is_occupation})
    return enriched.drop(
        *(set(with_context.columns) - set(tokens.columns)), "in_address"
    )


def _with_addresses(tokens: DataFrame) -> DataFrame:
    """Tag parts that consist of an unknown name followed by a country, region or region code.

    Their tokens get a hash of the name as ``address``, plus the ``address_country``. A name in a
    comma-separated list, as in 'Accountant, Payroll, Germany', only counts if a region follows.
    """
    text_window = Window.partitionBy("digest")
    part_window = Window.partitionBy("digest", "part")
    token_country = F.expr("""
        CASE
            WHEN kind = 'state' THEN get(array_except(areas, array(word)), 0)
            WHEN kind IN ('country', 'region') AND gap LIKE ',%' THEN get(areas, 0)
        END""")
    is_name = (
        "kind = 'word' AND could_be_name AND follows_job OR kind = 'state' AND joined"
    )
    is_delimited = "NOT joined AND at > 0 AND gap NOT LIKE ',%' OR kind = 'word' AND clue IS NOT NULL"
    occupation_part = F.min(F.expr("if(is_occupation, part, NULL)")).over(text_window)
    tagged = tokens.withColumns(
        {
            "address_country": F.lead(token_country).over(
                text_window.orderBy(*_READING_ORDER)
            ),
            "follows_job": F.coalesce(
                occupation_part < F.col("part"), F.expr("context = 'field'")
            ),
        }
    )
    first_country = F.min_by(
        "address_country", F.when(F.isnotnull("address_country"), F.col("at"))
    )
    is_address = F.every(F.expr(is_name)).over(part_window) & F.bool_or(
        F.expr(is_delimited)
    ).over(part_window)
    tagged = tagged.withColumn(
        "address_country", F.when(is_address, first_country.over(part_window))
    )
    name_hash = F.bit_xor(F.expr("if(kind = 'word', xxhash64(phrase), 0)")).over(
        part_window
    )
    return tagged.withColumn(
        "address", F.when(F.isnotnull("address_country"), name_hash)
    )


def _infer_towns(tokens: DataFrame) -> DataFrame:
    """Flag an ``address`` as ``is_town`` if multiple hosts use it, all with the same country."""
    is_town = "min(address_country) = max(address_country) AND min(first_host) < max(last_host)"
    return (
        tokens.dropna(subset="address")
        .groupBy("address")
        .agg(F.expr(is_town).alias("is_town"))
    )


def _with_negations(tokens: DataFrame) -> DataFrame:
    """Add ``is_negated`` to flag negated prose tokens, as in 'We do not support remote work'."""
    part_window = Window.partitionBy("digest", "part").orderBy("at")
    preceding_words = F.concat_ws(
        " ", *(F.lag("word", offset).over(part_window) for offset in (4, 3, 2, 1))
    )
    is_negated = (F.col("context") == "prose") & preceding_words.rlike(OPEN_NEGATION)
    return tokens.withColumn("is_negated", is_negated)


def _with_site_page_flag(tokens: DataFrame) -> DataFrame:
    """Set ``names_site_page`` on titles with a page or question word but no occupation or level."""
    text_window = Window.partitionBy("digest")
    first_part = F.min(F.expr("if(kind = 'word', part, NULL)")).over(text_window)
    is_question = (F.col("at") == 0) & matches_whole_word("word", QUESTION_WORDS)
    page_part = F.min(
        F.when(
            is_question | F.col("closes") & matches_whole_word("word", SITE_PAGES),
            F.col("part"),
        )
    )
    is_job_term = F.expr("is_occupation OR kind IN ('level', 'rank', 'lead')")
    is_site_page = (page_part.over(text_window) == first_part) & ~F.bool_or(
        is_job_term
    ).over(text_window)
    return tokens.withColumn(
        "names_site_page", is_site_page & (F.col("context") == "title")
    )
