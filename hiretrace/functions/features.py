"""Token features for the link, page and job title classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiretrace.functions.links import job_link, filter_links
from hiretrace.functions.postings import extract_date_phrase
from hiretrace.functions.text import find_all_matches, word_ngrams
from hiretrace.rules import MAIN_LINK_FILTER


def link_tokens(href: Column | str, text: Column | str) -> Column:
    """Build tokens from the words and URL shape of a link's href and the words of its text."""
    return F.concat(_url_tokens(href), _prefix_tokens("text", _tokenize(text)))


def page_tokens() -> Column:
    """Build tokens from a page's path, ``heading``, ``links``, length and presence of a date."""
    path = F.regexp_replace("url_key", "^[^/]*//[^/]*", "")
    link_shapes = F.transform("links.href", _url_shape)
    stat_tokens = F.array(
        F.concat(F.lit("links "), _log2_bucket(F.size("links"))),
        F.concat(
            F.lit("job links "),
            _log2_bucket(F.size(filter_links(job_link(MAIN_LINK_FILTER)))),
        ),
        F.concat(F.lit("characters "), _log2_bucket(F.length("page_text"))),
        F.when(extract_date_phrase("page_text") != "", "dated").otherwise("undated"),
    )
    tokens = (
        _prefix_tokens("heading", _tokenize("heading")),
        _prefix_tokens("link", link_shapes),
        stat_tokens,
    )
    return F.array_distinct(F.concat(_url_tokens(path), *tokens))


def title_tokens(text: Column | str) -> Column:
    """Return the lowercased unigrams and bigrams of a title."""
    return word_ngrams(_tokenize(text), 2)["phrase"]


def _url_tokens(address: Column | str) -> Column:
    parts = find_all_matches(_mask_ids(address), r"[\p{L}0]+|[?#\[]")
    return _prefix_tokens("address", F.array_append(parts, _url_shape(address)))


def _url_shape(address: Column | str) -> Column:
    """Replace each word in a URL with 'a' and each id with '0', giving a shape like '/a/a-0'."""
    return F.regexp_replace(_mask_ids(address), r"\p{L}++(?:[-.]\p{L}++)*+", "a")


def _mask_ids(address: Column | str) -> Column:
    return F.regexp_replace(
        F.lower(address), r"(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+", "0"
    )


def _tokenize(text: Column | str) -> Column:
    return find_all_matches(
        F.lower(F.coalesce(text, F.lit(""))), r"\p{L}[\p{L}\p{M}+#&]*"
    )


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix} "), token))


def _log2_bucket(count: Column) -> Column:
    return F.ceil(F.log2(count + 1)).cast("string")
