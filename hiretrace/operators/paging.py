"""Follow a listing's pagination links through to the last page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.links import first_matching_href
from hiretrace.functions.urls import resolve_url, url_key
from hiretrace.operators.graphs import find_chain_members
from hiretrace.operators.joins import skew_safe_join, lookup_page
from hiretrace.operators.search import Search
from hiretrace.operators.sequences import BlockedWindow
from hiretrace.sources.scratch import materialize

# Lower-cased link texts that identify a next-page link.
NEXT_PAGE_TEXTS = ("next", "next page")
_PAGES_PER_BLOCK = 1000


def is_next_page_link(link: Column) -> Column:
    """Check whether a link points to the next page. The search index must retain these links."""
    return F.lower(link["text_spaced"]).isin(*NEXT_PAGE_TEXTS)


def get_visited_pages(search: Search) -> DataFrame:
    """Return each listing page's index row, with its ``page_no`` and first-page key ``start``."""
    page_keys = search.pages.select("url_key")
    first_pages = (
        search.routes.select(url_key("listing_url").alias("start")).dropna().distinct()
    )
    next_page_key = url_key(
        resolve_url("url_key", first_matching_href(is_next_page_link))
    )
    edges = search.pages.select(
        F.col("url_key").alias("source"), next_page_key.alias("target")
    )
    edges = materialize(
        skew_safe_join(edges, page_keys.toDF("target"), "target", "semi"), "turns"
    )
    visited = find_chain_members(first_pages, edges).selectExpr(
        "start", "node AS url_key", "steps + 1 AS page_no"
    )
    return skew_safe_join(visited, search.pages, "url_key", "inner")


def assign_posting_slots(
    search: Search, postings: DataFrame, order: tuple[str, ...], *columns: Column | str
) -> DataFrame:
    """Join companies to postings on ``start``, returning ``row_id``, ``slot`` and ``columns``.

    Slots are ordered by ``page_no``, then by ``order``.
    """
    block = F.floor(F.col("page_no") / _PAGES_PER_BLOCK)
    numbered = BlockedWindow(("start",), ("page_no", *order), block).row_number(
        postings, "slot"
    )
    by_listing = numbered.select(
        F.col("start").alias("url_key"), F.col("slot").cast("int"), *columns
    )
    companies = search.companies("row_id").select("row_id", "listing_url")
    return lookup_page(companies, "listing_url", by_listing, "inner").drop(
        "listing_url"
    )
