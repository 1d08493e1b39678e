"""Run several profiles over one page index, computing shared stages only once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hiretrace.functions.links import size_or_zero
from hiretrace.operators.discovery import distinct_sites, find_routes
from hiretrace.operators.search import Search
from hiretrace.rules import ReportProfile, DiscoveryStrategy
from hiretrace.session import map_concurrently
from hiretrace.sources.scratch import materialize


def count_jobs_by_profile(
    roster: DataFrame,
    pages: DataFrame,
    markers: Sequence[str],
    profiles: Mapping[str, ReportProfile],
) -> list[DataFrame]:
    """Count jobs per ``row_id`` for each profile.

    Returns one DataFrame per group of equivalent profiles, with a count column named after each.
    """
    max_slots = max(profile.slots for profile in profiles.values())
    groups = defaultdict(list)
    for name, profile in profiles.items():
        groups[_normalize_profile_for_counting(profile, max_slots)].append(name)

    def discover_routes(
        strategy: DiscoveryStrategy,
    ) -> tuple[DiscoveryStrategy, DataFrame]:
        site_routes = find_routes(
            distinct_sites(roster, strategy), pages, strategy, markers
        )
        return strategy, materialize(site_routes, "routes")

    routes = dict(
        map_concurrently(
            roster.sparkSession, discover_routes, {p.route for p in groups}
        )
    )

    def count_jobs(profile: ReportProfile) -> DataFrame:
        search = Search(profile, roster, pages, routes[profile.route])
        site_counts = search.findings().select(
            "site", size_or_zero("jobs").alias("jobs")
        )
        capped = (
            f"least(coalesce(jobs, 0), {profiles[n].slots}) AS {n}"
            for n in groups[profile]
        )
        companies = search.companies("row_id", by_site=site_counts).selectExpr(
            "row_id", *capped
        )
        return materialize(companies, "counts")

    return map_concurrently(roster.sparkSession, count_jobs, groups)


def _normalize_profile_for_counting(
    profile: ReportProfile, max_slots: int
) -> ReportProfile:
    """Drop presentation settings, and use ``max_slots`` if the count can be capped afterwards."""
    return ReportProfile(
        route=profile.route,
        job_links=profile.job_links,
        slots=profile.slots if profile.job_pages == "after_limit" else max_slots,
        job_pages=profile.job_pages,
        network_links=profile.network_links,
    )
