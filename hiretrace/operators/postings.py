"""Extract job postings from listing pages and the professional network.

Postings are computed once per listing and stored in a single ``postings`` array, so a page shared
by thousands of companies costs no more to process than any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.companies import company_profile_url_prefix
from hiretrace.functions.links import (
    links_to_postings,
    deduplicate_by_url,
    job_link,
    filter_links,
    extract_page_postings,
)
from hiretrace.operators.joins import lookup_page
from hiretrace.rules import JobLinkFilter

# Optional page index columns extracted from a job's detail page.
PAGE_FIELDS = ("heading", "page_location", "page_date")


def get_listing_links(
    routes: DataFrame, pages: DataFrame, rule: JobLinkFilter
) -> DataFrame:
    """Return each distinct ``listing_url`` in ``pages`` with the ``links`` that match the rule."""
    listings = routes.select("listing_url").distinct()
    job_links = pages.withColumn("links", filter_links(job_link(rule)))
    return lookup_page(listings, "listing_url", job_links, "inner")


def get_listing_postings(
    routes: DataFrame, pages: DataFrame, rule: JobLinkFilter
) -> DataFrame:
    """Return each distinct ``listing_url`` in ``pages`` with its deduplicated ``postings``."""
    postings = deduplicate_by_url(links_to_postings("links", "listing_url", rule))
    return get_listing_links(routes, pages, rule).select(
        "listing_url", postings.alias("postings")
    )


def with_detail_pages(
    listings: DataFrame, pages: DataFrame, fields: Iterable[str] = PAGE_FIELDS
) -> DataFrame:
    """Keep postings with a usable detail page, and enrich them with that page's indexed fields.

    Listings with no remaining postings are dropped.
    """
    fields = [name for name in fields if name in pages.columns]
    candidates = listings.select("listing_url", F.inline_outer("postings"))
    matched = lookup_page(
        candidates, "job_url", pages.select("url_key", *fields), "inner"
    )
    posting = F.struct("link_pos", "job_url", "link_text", *fields)
    # Each collected list is a subset of one input array, so its size is bounded by one page.
    return matched.groupBy("listing_url").agg(
        F.sort_array(F.collect_list(posting)).alias("postings")
    )


def is_network_page(root_url: str) -> Column:
    """Check whether ``url_key`` identifies a company page on the network at ``root_url``."""
    return F.col("url_key").startswith(company_profile_url_prefix(root_url))


def get_network_page_postings(
    pages: DataFrame, rule: JobLinkFilter, root_url: str
) -> DataFrame:
    """Return ``url_key`` and ``postings`` for each network company page, including duplicates."""
    postings = extract_page_postings(F.lit(root_url), rule)
    return pages.filter(is_network_page(root_url)).select(
        "url_key", postings.alias("postings")
    )


def explode_to_slots(
    df: DataFrame, items: Column | str, *columns: Column | str
) -> DataFrame:
    """Explode ``items`` into rows of ``columns``, a 1-based ``slot`` and each struct's fields."""
    # A non-outer explode would make Spark evaluate the array again to check whether it is empty.
    exploded = df.select(*columns, F.posexplode_outer(items).alias("slot", "item"))
    non_empty = exploded.filter(F.isnotnull("slot")).withColumn(
        "slot", F.col("slot") + 1
    )
    return non_empty.select("*", "item.*").drop("item")
