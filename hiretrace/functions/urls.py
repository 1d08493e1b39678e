"""URL normalization, host extraction and link resolution using built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiretrace.functions.text import SPACE, empty_to_null

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_AUTHORITY = "//[^/?#]*+"
_ORIGIN = _SCHEME + _AUTHORITY
_UP_TO_AUTHORITY = f"^(?:{_SCHEME})?+"
_UP_TO_PATH = f"{_UP_TO_AUTHORITY}(?:{_AUTHORITY})?+"
_UNMATCHED_BRACKET = (
    rf"{_UP_TO_AUTHORITY}//[^/?#\[\]]*+(?:\[[^/?#\]]*+|\][^/?#\[]*+)(?![\[\]])"
)

# Steps for resolving `href` against `base` (RFC 3986, section 5.2), defined in reverse order.
_REMOVE_DOT_SEGMENTS_SQL = r"""
    aggregate(split({path}, '(?<=/)'), '', (kept, segment) -> CASE
        WHEN segment IN ('..', '../') THEN regexp_replace(kept, r'(?<=/)[^/]*+/\z', '')
        WHEN segment IN ('.', './') THEN kept
        ELSE kept || segment
    END)"""
_MERGED_PATH_SQL = f"""
    CASE
        WHEN startswith(href, '/') THEN regexp_extract(href, '^([^?#]*)')
        ELSE regexp_replace(CASE
            WHEN base RLIKE '{_UP_TO_AUTHORITY}{_AUTHORITY}(?!/)' THEN '/'
            ELSE regexp_extract(base, '{_UP_TO_PATH}([^?#]*/)')
        END || regexp_extract(href, '^([^?#]*)'), '//+', '/')
    END"""
_BASE_SCHEME_SQL = f"lower(regexp_extract(base, '^({_SCHEME})'))"
_TARGET_URL_SQL = rf"""
    CASE
        WHEN href RLIKE r'{_UNMATCHED_BRACKET}' OR base RLIKE r'{_UNMATCHED_BRACKET}' THEN NULL
        WHEN href RLIKE '^{_SCHEME}'
            THEN if(startswith(lower(href), {_BASE_SCHEME_SQL}), overlay(href, {_BASE_SCHEME_SQL}, 1), href)
        ELSE {_BASE_SCHEME_SQL} || CASE
            WHEN startswith(href, '//') THEN href
            WHEN startswith(href, '?')
                THEN regexp_extract(base, '{_UP_TO_AUTHORITY}([^?#]*)') || href
            WHEN startswith(href, '#') OR href = ''
                THEN regexp_extract(base, r'{_UP_TO_AUTHORITY}([^?#]*(?:\?[^#]+)?)') || href
            ELSE regexp_extract(base, '{_UP_TO_AUTHORITY}({_AUTHORITY})') || CASE
                WHEN startswith(href, '/') AND NOT contains(href, '/.') THEN href
                ELSE {_REMOVE_DOT_SEGMENTS_SQL.format(path=_MERGED_PATH_SQL)}
                    || regexp_extract(href, '(?s)([?#].*)')
            END
        END
    END"""
_STRIP_WHITESPACE_SQL = r"regexp_replace({}, r'^[ \t\r\n]+|[\t\r\n]', '')"
_REMOVE_EMPTY_PARTS_SQL = r"regexp_replace({}, r'(?s)^([^?#]*+)(?=.)(?:(\?[^#]++)|\?)?(?:(#.++)|#)?', '$1$2$3')"
# Fast path: most links are a plain path or a plain URL and need none of the steps above.
_PLAIN_ORIGIN = "https?://[a-z0-9.-]++(?![^/])"
_PLAIN_PATH = r"(?:/(?!/)[^.?#\t\r\n]*+(?:[?#][^#\t\r\n]++)?+)?+\z"
# Zipping single-element arrays binds each value to a lambda variable, so it is evaluated only once.
_RESOLVE_URL_SQL = f"""
    (raw_base, raw_href) -> CASE
        WHEN raw_href IS NULL OR raw_href = '' THEN raw_base || raw_href
        WHEN raw_href RLIKE r'^{_PLAIN_PATH}' AND raw_base RLIKE '^{_PLAIN_ORIGIN}'
            THEN substring_index(raw_base, '/', 3) || raw_href
        WHEN raw_href RLIKE r'^{_PLAIN_ORIGIN}{_PLAIN_PATH}' AND raw_base RLIKE '^{_PLAIN_ORIGIN}'
            THEN raw_href
        ELSE zip_with(
            array({_STRIP_WHITESPACE_SQL.format("raw_base")}),
            array({_REMOVE_EMPTY_PARTS_SQL.format(_STRIP_WHITESPACE_SQL.format("raw_href"))}),
            (base, href) -> {_TARGET_URL_SQL}
        )[0]
    END"""


def url_key(address: Column | str) -> Column:
    """Normalize a URL into a lookup key shared by equivalent URLs.

    Leading whitespace and the fragment are removed, scheme and authority are lowercased, and an
    empty path becomes '/'. Other differences, such as 'www.' or a trailing slash, are significant.
    """
    origin = F.regexp_extract(address, f"^{SPACE}*+({_ORIGIN})", 1)
    without_fragment = F.regexp_extract(address, f"^{SPACE}*+([^#]*+)", 1)
    key = F.concat(
        F.lower(origin), F.regexp_replace(without_fragment, f"^{_ORIGIN}/?", "/")
    )
    is_normalized = F.regexp_like(address, F.lit(rf"^{_PLAIN_ORIGIN}/[^#]*+\z"))
    return F.call_function("if", is_normalized, address, key)


def host_of(address: Column | str) -> Column:
    """Return the lowercased authority of a URL, or null if it has none."""
    return empty_to_null(
        F.lower(F.regexp_extract(address, f"^{SPACE}*+{_SCHEME}//([^/?#]*)", 1))
    )


def is_http_url(address: Column) -> Column:
    """Check whether the URL starts with 'http://' or 'https://'."""
    return address.rlike("^https?://")


def is_homepage(key: Column) -> Column:
    """Check whether a :func:`url_key` has the root path and no query."""
    return key.rlike(rf"^{_ORIGIN}/\z")


def has_identifier(key: Column) -> Column:
    """Check whether a :func:`url_key` has a digit after its host, ignoring pagination."""
    return F.regexp_replace(key, rf"(?i)^{_ORIGIN}|\bpage[=/]\d+", "").rlike(r"\d")


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL, following RFC 3986.

    An empty href returns the base unchanged. An href with its own scheme or host keeps its path as
    written, while repeated slashes are collapsed when a relative path is merged with the base path.
    The base scheme is lowercased, including when the href repeats it. The delimiter of an empty
    query or fragment is dropped, and nothing is percent-encoded. Returns null if an authority has
    an unmatched square bracket.
    """
    return F.get(
        F.call_function(
            "zip_with", F.array(base), F.array(href), F.expr(_RESOLVE_URL_SQL)
        ),
        0,
    )
