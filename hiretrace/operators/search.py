"""The search for each company's jobs: home page, careers page, listing, job pages, network.

The crawl is read once into a *page index* that holds only what the rules can use. Every step that
a person would take by opening a page is then a join against that index. The steps work on
distinct sites and listings; roster rows come in again only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.companies import network_slug, network_url, start_url
from hiretrace.functions.links import (
    LinkPredicate,
    job_board_predicate,
    call_to_action_predicate,
    careers_link_predicate,
    job_link,
    filter_links,
)
from hiretrace.functions.postings import (
    extract_date_token,
    first_location,
    remove_location,
)
from hiretrace.functions.urls import url_key
from hiretrace.operators.discovery import (
    distinct_sites,
    find_careers,
    find_listing,
    find_routes,
    build_probe_urls,
)
from hiretrace.operators.joins import skew_safe_join, lookup_page
from hiretrace.operators.pages import (
    Extract,
    PageLoader,
    current_pages,
    get_latest_fetches,
)
from hiretrace.operators.postings import (
    explode_to_slots,
    get_listing_postings,
    get_network_page_postings,
    with_detail_pages,
)
from hiretrace.rules import NETWORK_LINK_FILTER, NOT_SPECIFIED, ReportProfile
from hiretrace.sources.scratch import materialize


def get_link_predicates(
    markers: Sequence[str], *profiles: ReportProfile
) -> list[LinkPredicate]:
    """Tests that between them accept every link that a search by these profiles may use."""
    routes = dict.fromkeys(profile.route for profile in profiles)
    rules = dict.fromkeys(
        rule for p in profiles for rule in (p.job_links, p.network_links) if rule
    )
    return [
        *(job_link(rule) for rule in rules),
        *(careers_link_predicate(route) for route in routes),
        *(call_to_action_predicate(route) for route in routes if route.calls_to_action),
        job_board_predicate(markers),
    ]


@dataclass(frozen=True, eq=False)
class IndexExtras:
    """What a job needs in the page index beyond what its profile uses.

    ``links`` are tests for further links to keep. ``columns`` are computed from all of a page's
    links and from the further ``parts`` of the page that are named.
    """

    links: Sequence[LinkPredicate] = ()
    parts: Sequence[str] = ()
    columns: Extract = field(default_factory=dict)


NO_EXTRAS = IndexExtras()


def index_pages(
    fetches: DataFrame,
    markers: Sequence[str],
    profile: ReportProfile,
    keys: Sequence[str] = ("url_key",),
) -> DataFrame:
    """The current pages, cut down to the links and facts that the profile looks at."""
    parts, extract = index_contents(markers, profile)
    return current_pages(fetches, *parts, extract=extract, keys=keys)


def index_contents(
    markers: Sequence[str], profile: ReportProfile, extras: IndexExtras = NO_EXTRAS
) -> tuple[list[str], Extract]:
    """The parts of a page that a profile's index is made from, and what it keeps of them."""
    parts, facts = get_detail_page_fields(profile)
    links = filter_links(*extras.links, *get_link_predicates(markers, profile))
    return sorted({"links", *parts, *extras.parts}), {
        "links": links,
        **facts,
        **extras.columns,
    }


def get_detail_page_fields(
    profile: ReportProfile,
) -> tuple[set[str], dict[str, Column]]:
    """The parts of a job's own page that a profile reads, and the facts it takes from them."""
    parts, facts = set(), {}
    if profile.title_from == "heading":
        parts.add("heading")
        facts["heading"] = F.col("heading")
    if profile.location_from == "page":
        parts.add("page_text")
        facts["page_location"] = first_location("page_text", profile.location_words)
    if profile.date_from == "page":
        parts.add("page_text")
        facts["page_date"] = extract_date_token("page_text")
    return parts, facts


def get_route_urls(
    profile: ReportProfile,
) -> tuple[list[Column], list[Column], list[Column]]:
    """The addresses that a row of the routes opens: first, second and last."""
    return (
        [F.col("site"), *build_probe_urls("site", profile.route)],
        [F.col("careers_url")],
        [F.col("listing_url"), network_url(network_slug("site"), profile.network_root)],
    )


def page_keys(*addresses: Column) -> Column:
    """A row with the ``url_key`` of each of the addresses that is not null."""
    return F.explode(F.transform(F.array_compact(F.array(*addresses)), url_key)).alias(
        "url_key"
    )


@dataclass(frozen=True, eq=False)
class Search:
    """One profile applied to a roster and a page index, with each stage open to inspection.

    ``routes`` has a row for each distinct site, as :func:`find_routes` gives it. It does not depend
    on the rest of the profile, so profiles with the same route can share it. The jobs' own pages
    are looked up in ``job_pages`` if they were read separately, for the stored ``candidates``, and
    otherwise in the index. ``accepted`` holds the :meth:`listings` if they are known already.
    """

    profile: ReportProfile
    roster: DataFrame
    pages: DataFrame
    routes: DataFrame
    job_pages: DataFrame | None = None
    candidates: DataFrame | None = None
    accepted: DataFrame | None = None

    @classmethod
    def run(
        cls,
        roster: DataFrame,
        pages: DataFrame,
        markers: Sequence[str],
        profile: ReportProfile,
    ) -> Search:
        """Find the routes. ``pages`` is read several times and should be a stored table."""
        sites = distinct_sites(roster, profile.route)
        routes = materialize(
            find_routes(sites, pages, profile.route, markers), "routes"
        )
        return cls(profile, roster, pages, routes)

    @classmethod
    def hop_by_hop(
        cls,
        roster: DataFrame,
        pages_at: PageLoader,
        markers: Sequence[str],
        profile: ReportProfile,
    ) -> Search:
        """Search for a few companies, with an index of only the pages on their way.

        ``pages_at`` gives the index for a table of distinct ``url_key``, and is called for each
        hop.
        """

        def opened(rows: DataFrame, addresses: list[Column]) -> DataFrame:
            keys = materialize(rows.select(page_keys(*addresses)).distinct(), "keys")
            return materialize(pages_at(keys), "pages")

        route, (first, second, last) = profile.route, get_route_urls(profile)
        sites = distinct_sites(roster, route)
        careers = materialize(
            find_careers(sites, opened(sites, first), route), "careers"
        )
        routes = find_listing(careers, opened(careers, second), route, markers)
        routes = materialize(routes, "routes")
        pages = opened(routes, last)
        if profile.job_pages:
            postings = explode_to_slots(
                get_listing_postings(routes, pages, profile.job_links), "postings"
            )
            pages = get_latest_fetches(
                pages.unionByName(opened(postings, [F.col("job_url")])), "url_key"
            )
        return cls(profile, roster, pages, routes)

    def with_job_pages(self, pages_at: PageLoader) -> Search:
        """The search with the facts of only those pages that the listings' postings lead to."""
        candidates = materialize(self._candidates(), "candidates")
        addresses = candidates.select(F.explode("postings.job_url").alias("job_url"))
        keys = addresses.select(url_key("job_url").alias("url_key"))
        return replace(self, job_pages=pages_at(keys), candidates=candidates)

    def companies(
        self, *columns: Column | str, by_site: DataFrame | None = None
    ) -> DataFrame:
        """The roster's ``columns`` for every row, joined to its site's route or to ``by_site``."""
        rows = self.roster.select(*columns, start_url(self.profile.route).alias("site"))
        return skew_safe_join(rows, self.routes if by_site is None else by_site, "site")

    def listings(self) -> DataFrame:
        """``listing_url`` and all ``postings`` that the profile accepts there."""
        if self.accepted is not None:
            return self.accepted
        if not self.profile.job_pages:
            return self._candidates()
        own_pages = self.pages if self.job_pages is None else self.job_pages
        return with_detail_pages(self._candidates(), own_pages)

    def routes_with(self, summary: Column) -> DataFrame:
        """The routes with an expression over their listing's ``postings``; null without a page."""
        return skew_safe_join(
            self.routes, self.listings().select("listing_url", summary), "listing_url"
        )

    def postings(self) -> DataFrame:
        """A row for each posting of each listing: ``listing_url``, ``slot`` and its fields."""
        return explode_to_slots(self.listings(), "postings", "listing_url")

    def credit(self, by_listing: DataFrame, *columns: Column | str) -> DataFrame:
        """Repeat a listing's rows for each roster row that leads to it, after its ``columns``."""
        rows = self.companies(
            *columns, by_site=self.routes.select("site", "listing_url")
        )
        return skew_safe_join(rows, by_listing, "listing_url", "inner").drop(
            "site", "listing_url"
        )

    def network_pages(self) -> DataFrame:
        """``url_key`` and ``postings`` of the companies' pages on the professional network."""
        rule = self.profile.network_links or NETWORK_LINK_FILTER
        return get_network_page_postings(self.pages, rule, self.profile.network_root)

    def findings(self) -> DataFrame:
        """The routes with the ``jobs`` that the report shows, null or empty if there are none.

        A job is a struct of ``url``, ``title``, ``location`` and ``date``; the last two are null
        where unknown. ``site_jobs`` counts those from the listing, and is null if that has no page.
        If the profile looks at the network, ``on_network`` says whether the company is there.
        """
        profile = self.profile
        shown = F.slice("postings", 1, profile.slots)
        found = self.routes_with(F.transform(shown, self._site_job).alias("jobs"))
        found = found.withColumn("site_jobs", F.array_size("jobs"))
        if not (profile.network_links or profile.marks_network_presence):
            return found
        network = self.network_pages().select(
            "url_key", F.transform(shown, _network_job_struct).alias("network_jobs")
        )
        found = lookup_page(
            found, network_url(network_slug("site"), profile.network_root), network
        )
        changes = {"on_network": F.isnotnull("network_jobs")}
        if profile.network_links:
            changes["jobs"] = F.expr("if(site_jobs > 0, jobs, network_jobs)")
        return found.withColumns(changes).drop("network_jobs")

    def _candidates(self) -> DataFrame:
        """The listings' ``postings`` before their own pages are looked at."""
        if self.candidates is not None:
            return self.candidates
        listings = get_listing_postings(self.routes, self.pages, self.profile.job_links)
        if self.profile.job_pages == "after_limit":
            return listings.withColumn(
                "postings", F.slice("postings", 1, self.profile.slots)
            )
        return listings

    def _site_job(self, posting: Column) -> Column:
        profile = self.profile
        title = posting["link_text"]
        location = None
        date = None
        if profile.location_from == "link":
            location = first_location(title, profile.location_words)
            title = remove_location(title, location)
        elif profile.location_from == "page":
            location = posting["page_location"]
        if profile.title_from == "heading":
            title = F.coalesce(posting["heading"], F.lit(NOT_SPECIFIED))
        if profile.date_from == "page":
            date = posting["page_date"]
        return _job_struct(
            url=posting["job_url"], title=title, location=location, date=date
        )


def _network_job_struct(posting: Column) -> Column:
    return _job_struct(
        url=posting["job_url"], title=posting["link_text"], location=None, date=None
    )


def _job_struct(**fields: Column | None) -> Column:
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
    )
