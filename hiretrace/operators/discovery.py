"""Discover each site's careers page and job listing page, starting from its home page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.companies import start_url
from hiretrace.functions.links import (
    job_board_predicate,
    call_to_action_predicate,
    careers_link_predicate,
    first_matching_href,
)
from hiretrace.functions.urls import resolve_url
from hiretrace.operators.joins import lookup_page
from hiretrace.rules import DiscoveryStrategy


def distinct_sites(roster: DataFrame, strategy: DiscoveryStrategy) -> DataFrame:
    """Return the roster's distinct, non-null start URLs for ``strategy`` as ``site``."""
    return roster.select(start_url(strategy).alias("site")).dropna().distinct()


def build_probe_urls(site: Column | str, strategy: DiscoveryStrategy) -> list[Column]:
    """Build a site's candidate careers page URLs, in priority order."""
    base_url = F.rtrim(site, F.lit("/"))
    return [F.concat(base_url, F.lit(path)) for path in strategy.probe_paths]


def find_routes(
    sites: DataFrame,
    pages: DataFrame,
    strategy: DiscoveryStrategy,
    markers: Sequence[str],
) -> DataFrame:
    """Find the careers and listing URLs for each distinct ``site``.

    Adds ``has_home``, ``careers_url`` with ``found_by`` ('link' or 'probe'), and ``listing_url``
    with ``listing_by`` ('call', 'board' or 'same'). The last four are null without a careers page.
    """
    return find_listing(find_careers(sites, pages, strategy), pages, strategy, markers)


def find_careers(
    sites: DataFrame, pages: DataFrame, strategy: DiscoveryStrategy
) -> DataFrame:
    """Find the home page's first careers link, falling back to the first probe URL in ``pages``.

    The home page and all probes are looked up in one join. Sites without a home page get a null
    ``careers_url``.
    """
    urls = F.array("site", *build_probe_urls("site", strategy))
    attempts = sites.select("site", F.posexplode(urls).alias("attempt", "address"))
    page_links = pages.select(
        "url_key",
        F.lit(True).alias("has_page"),
        first_matching_href(careers_link_predicate(strategy)).alias("href"),
    )
    is_home = F.col("attempt") == 0
    has_page = F.isnotnull("has_page")
    site_matches = (
        lookup_page(attempts, "address", page_links)
        .groupBy("site")
        .agg(
            F.bool_or(is_home & has_page).alias("has_home"),
            F.max(F.when(is_home, F.col("href"))).alias("href"),
            F.min(F.when(~is_home & has_page, F.col("attempt"))).alias("attempt"),
        )
    )
    candidates = site_matches.select(
        "site",
        "has_home",
        resolve_url("site", "href").alias("link"),
        F.when(F.col("has_home"), F.get(urls, "attempt")).alias("probe"),
    )
    return _coalesce_with_source(
        candidates, ("link", "probe"), "careers_url", "found_by"
    )


def find_listing(
    careers: DataFrame,
    pages: DataFrame,
    strategy: DiscoveryStrategy,
    markers: Sequence[str],
) -> DataFrame:
    """Find the listing URL for each careers page.

    Prefers the first call-to-action link, then the first job board link, then the page itself.
    """
    predicates = (
        {"call": call_to_action_predicate(strategy)} if strategy.calls_to_action else {}
    )
    predicates["board"] = job_board_predicate(markers)
    page_links = pages.select(
        "url_key",
        *(first_matching_href(pred).alias(name) for name, pred in predicates.items()),
    )
    careers_url = F.col("careers_url")
    candidates = lookup_page(careers, careers_url, page_links).withColumns(
        {name: resolve_url(careers_url, name) for name in predicates}
        | {"same": careers_url}
    )
    return _coalesce_with_source(
        candidates, (*predicates, "same"), "listing_url", "listing_by"
    )


def _coalesce_with_source(
    df: DataFrame, columns: Sequence[str], value_col: str, source_col: str
) -> DataFrame:
    """Replace ``columns`` with their first non-null value and the name of its source column."""
    source_name = F.coalesce(*(F.when(F.isnotnull(name), name) for name in columns))
    return df.withColumns(
        {value_col: F.coalesce(*columns), source_col: source_name}
    ).drop(*columns)
