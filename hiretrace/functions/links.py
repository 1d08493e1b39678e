"""Column expressions for filtering and resolving page links.

A page's links are stored in a single array in document order, so filtering them is a per-row
operation that needs no shuffle. A *posting* is a job link with a resolved URL: a struct of
``job_url``, ``link_pos`` and ``link_text``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiretrace.functions.text import contains_any
from hiretrace.functions.urls import resolve_url, url_key
from hiretrace.rules import MAIN_LINK_FILTER, JobLinkFilter, DiscoveryStrategy

LinkPredicate = Callable[[Column], Column]


def any_link(_link: Column) -> Column:
    """Match every link."""
    return F.lit(True)


def keyword_predicate(keywords: Sequence[str], *fields: str) -> LinkPredicate:
    """Build a predicate matching any keyword in any field, ignoring case. Pass lowercase keywords."""
    return lambda link: reduce(
        or_, (contains_any(F.lower(link[name]), keywords) for name in fields)
    )


def careers_link_predicate(strategy: DiscoveryStrategy) -> LinkPredicate:
    """Build a predicate for links that likely point to a careers page."""
    return keyword_predicate(strategy.career_words, *strategy.career_words_in)


def call_to_action_predicate(strategy: DiscoveryStrategy) -> LinkPredicate:
    """Build a predicate for call-to-action links such as 'View jobs'."""
    return keyword_predicate(strategy.calls_to_action, "text_tight")


def job_board_predicate(markers: Sequence[str]) -> LinkPredicate:
    """Build a predicate for links to a hosted job board."""
    return keyword_predicate(markers, "href")


def job_link_checks(
    rule: JobLinkFilter, text: Column, href: Column
) -> dict[str, Column]:
    """Return the checks that a job link must pass, keyed by rejection reason."""
    normalized_href = href if rule.match_href_case else F.lower(href)
    checks = {
        "short_text": F.length(text) >= rule.min_length,
        "no_keyword": contains_any(normalized_href, rule.href_words),
    }
    if rule.denied_phrases:
        checks["denied_title"] = ~contains_any(F.lower(text), rule.denied_phrases)
    if rule.denied_href_words:
        checks["denied_href"] = ~contains_any(normalized_href, rule.denied_href_words)
    return checks


def is_job_link(rule: JobLinkFilter, text: Column, href: Column) -> Column:
    """Check whether the text and href identify a job link under ``rule``."""
    return reduce(and_, job_link_checks(rule, text, href).values())


def job_link(rule: JobLinkFilter) -> LinkPredicate:
    """Build a predicate for links whose text and raw href satisfy ``rule``."""
    return lambda link: is_job_link(rule, link[rule.text], link["href"])


def filter_links(*predicates: LinkPredicate) -> Column:
    """Return the ``links`` that match at least one predicate."""
    return F.filter(
        "links", lambda link: reduce(or_, (predicate(link) for predicate in predicates))
    )


def first_matching_href(predicate: LinkPredicate) -> Column:
    """Return the href of the first matching link in ``links``, or null if none match."""
    return F.get(filter_links(predicate), 0)["href"]


def resolve_distinct_urls(
    base_url: Column | str, hrefs: Column | str = "links.href"
) -> Column:
    """Resolve the hrefs against ``base_url`` and return the distinct non-null URLs."""
    urls = F.transform(
        F.array_distinct(hrefs), lambda href: resolve_url(base_url, href)
    )
    return F.array_distinct(F.array_compact(urls))


def links_to_postings(
    links: Column | str, base_url: Column | str, rule: JobLinkFilter
) -> Column:
    """Convert links to postings, dropping those that cannot be resolved against ``base_url``."""
    postings = F.transform(
        links,
        lambda link: F.struct(
            resolve_url(base_url, link["href"]).alias("job_url"),
            link["link_pos"].alias("link_pos"),
            link[rule.text].alias("link_text"),
        ),
    )
    return F.filter(postings, lambda posting: posting["job_url"].isNotNull())


def extract_page_postings(
    base_url: Column | str, rule: JobLinkFilter = MAIN_LINK_FILTER
) -> Column:
    """Extract postings from the ``links`` of the page at ``base_url``, keeping duplicates."""
    return links_to_postings(filter_links(job_link(rule)), base_url, rule)


def job_keys() -> Column:
    """Return the distinct URL keys of the job links on the page at ``url_key``."""
    return F.array_distinct(
        F.transform(extract_page_postings("url_key")["job_url"], url_key)
    )


def deduplicate_by_url(postings: Column, position_field: str = "link_pos") -> Column:
    """Keep the first element for each ``job_url``, ordered by ``position_field``.

    The first two struct fields must be ``job_url`` and the position field. Sorting makes duplicates
    adjacent, which keeps the cost near linear for pages with thousands of links.
    """

    def drop_adjacent_duplicates(sorted_postings: Column) -> Column:
        return F.filter(
            sorted_postings,
            lambda item, i: ~item["job_url"].eqNullSafe(
                F.get(sorted_postings, i - 1)["job_url"]
            ),
        )

    # A single-element array binds the sorted array to a lambda variable, so it is sorted only once.
    deduplicated = F.transform(
        F.array(F.sort_array(postings)), drop_adjacent_duplicates
    )[0]
    return F.array_sort(
        deduplicated, lambda left, right: left[position_field] - right[position_field]
    )


def size_or_zero(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))
