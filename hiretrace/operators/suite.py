"""Run several searches together, sharing one scan of the fetch log per crawl hop.

Each hop reads only the pages that some search requests and extracts only the fields it needs, so
home page text and job detail page links are skipped. There are four hops, and so four scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.links import (
    LinkPredicate,
    careers_link_predicate,
    job_link,
    filter_links,
)
from hiretrace.operators import long_list
from hiretrace.operators.discovery import distinct_sites, find_careers, find_listing
from hiretrace.operators.pages import Extract, current_pages, get_latest_fetches
from hiretrace.operators.postings import (
    explode_to_slots,
    get_listing_postings,
    with_detail_pages,
)
from hiretrace.operators.search import (
    Search,
    get_link_predicates,
    get_detail_page_fields,
    page_keys,
    get_route_urls,
)
from hiretrace.operators.sieve import apply_bloom_filter
from hiretrace.rules import JobLinkFilter, ReportProfile, DiscoveryStrategy
from hiretrace.session import map_concurrently
from hiretrace.sources.scratch import materialize


class _PostingSelection(NamedTuple):
    """Settings that determine which of a listing's postings have their detail pages read."""

    route: DiscoveryStrategy
    rule: JobLinkFilter
    limit: int | None

    @classmethod
    def of(cls, profile: ReportProfile) -> _PostingSelection:
        limit = profile.slots if profile.job_pages == "after_limit" else None
        return cls(profile.route, profile.job_links, limit)


@dataclass(frozen=True, eq=False)
class Suite:
    """Materialized intermediate results shared by report profiles and the long job list.

    ``pages`` holds the listing and network pages. ``live`` holds the postings with a usable detail
    page, with each profile's extracted fields suffixed by its index. ``careers`` and
    ``careers_pages`` belong to the long job list, which accepts only HTTP OK responses.
    """

    roster: DataFrame
    profiles: Sequence[ReportProfile]
    careers: DataFrame
    careers_pages: DataFrame
    routes: Mapping[DiscoveryStrategy, DataFrame]
    pages: DataFrame
    live: Mapping[_PostingSelection, DataFrame]

    @classmethod
    def run(
        cls,
        roster: DataFrame,
        fetches: DataFrame,
        markers: Sequence[str],
        profiles: Sequence[ReportProfile],
    ) -> Suite:
        """Run each distinct route over usable ``fetches``, which must include ``http_status``."""

        def get_hop_keys(
            by_route: Mapping[DiscoveryStrategy, DataFrame], hop: int
        ) -> list[DataFrame]:
            distinct_profiles = {
                (p.route, p.network_root): p for p in profiles
            }.values()
            return [
                by_route[p.route].select(page_keys(*get_route_urls(p)[hop]))
                for p in distinct_profiles
            ]

        spark = roster.sparkSession
        sites = {
            profile.route: distinct_sites(roster, profile.route) for profile in profiles
        }
        raw_website_keys = roster.select(page_keys(F.col("website")))
        _, extract = long_list.index_contents(
            [careers_link_predicate(route) for route in sites]
        )
        home_fetches = _prefilter_fetches(
            fetches, raw_website_keys, *get_hop_keys(sites, 0)
        )
        http_ok_pages, pages = _versions(
            home_fetches, {"links"}, {"links": extract["links"]}
        )
        careers = _materialize_tables(
            spark, "careers", sites, lambda r: find_careers(sites[r], pages, r)
        )
        careers_urls = long_list.find_careers_urls(roster, http_ok_pages)

        careers_keys = careers_urls.select(
            page_keys(F.col("careers_url"))
        ), *get_hop_keys(careers, 1)
        contents = long_list.index_contents(get_link_predicates(markers, *profiles))
        http_ok_pages, pages = _versions(
            _prefilter_fetches(fetches, *careers_keys), *contents
        )
        routes = _materialize_tables(
            spark,
            "routes",
            sites,
            lambda r: find_listing(careers[r], pages, r, markers),
        )

        if profiles:
            listing_fetches = _prefilter_fetches(fetches, *get_hop_keys(routes, 2))
            extract = {"links": filter_links(*_get_job_link_predicates(profiles))}
            pages = materialize(
                current_pages(listing_fetches, "links", extract=extract), "pages"
            )
        live_postings = _find_live_postings(fetches, routes, pages, profiles)
        return cls(
            roster, profiles, careers_urls, http_ok_pages, routes, pages, live_postings
        )

    def search(self, profile: ReportProfile) -> Search:
        """Build the search for one of the suite's profiles."""
        index, (_, detail_fields), live_postings = (
            self.profiles.index(profile),
            get_detail_page_fields(profile),
            None,
        )
        if profile.job_pages:
            fields = [
                "p.job_url",
                "p.link_text",
                *(f"p.{f}_{index} AS {f}" for f in detail_fields),
            ]
            profile_postings = F.expr(
                f"transform(postings, p -> struct({', '.join(fields)}))"
            )
            live_postings = self.live[_PostingSelection.of(profile)].withColumn(
                "postings", profile_postings
            )
        return Search(
            profile,
            self.roster,
            self.pages,
            self.routes[profile.route],
            accepted=live_postings,
        )

    def listed_jobs(self, markers: Sequence[str]) -> DataFrame:
        """Return the jobs for the long job list, using its own job board markers."""
        return long_list.find_listed_jobs(
            self.roster, self.careers_pages, markers, self.careers
        )


def _prefilter_fetches(fetches: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Filter fetches to the requested ``url_key`` values, allowing a few false positives."""
    return apply_bloom_filter(
        fetches,
        materialize(reduce(DataFrame.union, key_dfs).distinct(), "keys"),
        "url_key",
    )


def _get_job_link_predicates(profiles: Sequence[ReportProfile]) -> list[LinkPredicate]:
    rules = (rule for p in profiles for rule in (p.job_links, p.network_links) if rule)
    return [job_link(rule) for rule in dict.fromkeys(rules)]


def _versions(
    fetches: DataFrame, page_parts: set[str], extract: Extract
) -> tuple[DataFrame, DataFrame]:
    """Return each URL's latest HTTP OK fetch and latest usable fetch, from materialized tables."""
    fetches = fetches.withColumn("is_plain", long_list.is_http_ok()).drop("http_status")
    versions = current_pages(
        fetches, *sorted(page_parts), extract=extract, keys=("url_key", "is_plain")
    )
    versions = materialize(versions, "versions")
    pages = get_latest_fetches(versions.drop("cards", "is_plain"), "url_key")
    return versions.filter("is_plain"), materialize(pages, "pages")


def _find_live_postings(
    fetches: DataFrame,
    routes: Mapping[DiscoveryStrategy, DataFrame],
    pages: DataFrame,
    profiles: Sequence[ReportProfile],
) -> dict[_PostingSelection, DataFrame]:
    """Join postings to their detail pages, once per distinct posting selection across profiles."""

    def select_postings(selection: _PostingSelection) -> DataFrame:
        listings = candidates[selection.route, selection.rule]
        if selection.limit:
            listings = listings.withColumn(
                "postings", F.slice("postings", 1, selection.limit)
            )
        return listings

    spark = pages.sparkSession
    selections = {_PostingSelection.of(p) for p in profiles if p.job_pages}
    if not selections:
        return {}
    route_rule_pairs = {(selection.route, selection.rule) for selection in selections}
    candidates = _materialize_tables(
        spark,
        "candidates",
        route_rule_pairs,
        lambda pair: get_listing_postings(routes[pair[0]], pages, pair[1]),
    )
    page_parts, detail_fields = set(), {}
    for index, profile in enumerate(profiles):
        required_parts, profile_fields = get_detail_page_fields(profile)
        page_parts |= required_parts
        detail_fields |= {
            f"{name}_{index}": field for name, field in profile_fields.items()
        }
    postings = (
        explode_to_slots(listings, "postings") for listings in candidates.values()
    )
    fetches = _prefilter_fetches(
        fetches, *(df.select(page_keys(F.col("job_url"))) for df in postings)
    )
    job_pages = materialize(
        current_pages(fetches, *sorted(page_parts), extract=detail_fields), "job_pages"
    )
    return _materialize_tables(
        spark,
        "live",
        selections,
        lambda s: with_detail_pages(select_postings(s), job_pages, detail_fields),
    )


def _materialize_tables[K](
    spark: SparkSession, name: str, keys: Iterable[K], table: Callable[[K], DataFrame]
) -> dict[K, DataFrame]:
    """Materialize ``table(key)`` for each key concurrently."""
    return dict(
        map_concurrently(spark, lambda key: (key, materialize(table(key), name)), keys)
    )
