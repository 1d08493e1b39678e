"""String expressions with Unicode-aware whitespace and case handling."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including the no-break space. Spark's trim only removes ASCII spaces.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD_CHAR = r"[\p{L}\p{N}_]"

# Up to this many phrases use individual substring checks; longer lists use a single regex.
_SMALL_PHRASE_LIMIT = 16

# Non-ASCII results of lowercasing 'İ', 'ı' and 'ſ', which a case-insensitive regex treats as 'i' and 's'.
_ASCII_CASE_VARIANTS = "\u0307ıſ"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.coalesce(strip(text), F.lit("")) == ""


def text_key(text: Column | str) -> Column:
    """Build a comparison key by lowercasing the text and normalizing its whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), f"{SPACE}+", " "))


def literal_alternation(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the phrases literally, or nothing if there are none."""
    return "|".join(re.escape(phrase) for phrase in phrases) or "(?!)"


def contains_any(text: Column, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases as a literal substring."""
    if not phrases:
        return F.lit(False)
    if len(phrases) > _SMALL_PHRASE_LIMIT:
        return text.rlike(literal_alternation(phrases))
    # The single-element array binds the text to a lambda variable, so it is evaluated only once.
    return F.exists(
        F.array(text), lambda value: reduce(or_, map(value.contains, phrases))
    )


def may_contain(text: Column | str, phrases: Sequence[str]) -> Column:
    """Prefilter for lowercase ASCII phrases, ignoring case, with no false negatives.

    This is much faster than a case-insensitive regex and lets most texts skip that regex.
    """
    return contains_any(F.lower(text), (*phrases, *_ASCII_CASE_VARIANTS))


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of the pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_ngrams(words: Column | str, max_n: int) -> Column:
    """Return n-grams of up to ``max_n`` words, with ``phrase``, start index ``at`` and ``size``."""
    ngrams_sql = f"""words -> flatten(transform(words, (word, at) -> transform(
        sequence(1, least({max_n}, size(words) - at)),
        size -> (array_join(slice(words, at + 1, size), ' ') AS phrase, at AS at, size AS size)
    )))"""
    return F.get(F.call_function("transform", F.array(words), F.expr(ngrams_sql)), 0)
