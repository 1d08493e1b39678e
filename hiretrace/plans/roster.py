"""Roster cleaning and data quality jobs."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.companies import (
    name_key,
    company_profile_url_prefix,
    network_slug,
    network_url,
    site_key,
    site_stripped,
    site_tested,
)
from hiretrace.functions.links import size_or_zero
from hiretrace.functions.urls import host_of, is_homepage, is_http_url, url_key
from hiretrace.operators.graphs import find_chain_ends, find_component_roots
from hiretrace.operators.joins import skew_safe_join, lookup_page
from hiretrace.operators.linkage import link_profiles
from hiretrace.operators.pages import current_pages, get_latest_fetches, recency_key
from hiretrace.operators.report import column_as_string
from hiretrace.operators.search import IndexExtras, Search
from hiretrace.operators.similarity import find_one_edit_pairs
from hiretrace.plans.inputs import (
    read_latest_requests,
    network_pages,
    open_index,
    open_search,
    read_page_fetches,
)
from hiretrace.rules import NETWORK_ROOT, NOT_SPECIFIED, RANKED_HIRING
from hiretrace.sources.scratch import materialize
from hiretrace.sources.tables import ROSTER

# Shorter names that differ by one letter are too often different companies.
MIN_SIMILAR_NAME_LENGTH = 8

# Maps each issue to SQL expressions for its condition and the earlier row it duplicates, if any.
_ISSUES = {
    "missing_name": ("coalesce(name_key, '') = ''", "null"),
    "missing_website": ("site_stripped IS NULL", "null"),
    "not_an_address": (
        "site_stripped IS NOT NULL AND coalesce(site_key LIKE '%@%', true)",
        "null",
    ),
    "bad_scheme": ("regexp_count(site_stripped, '://') != 1", "null"),
    "stray_space": ("site_stripped != site_tested", "null"),
    "repeated_name": ("first_of_name_key < row_id", "first_of_name_key"),
    "repeated_site": ("first_of_site_key < row_id", "first_of_site_key"),
}


def company_sites(
    spark: SparkSession, data_dir: str, *, network_root: str = NETWORK_ROOT
) -> DataFrame:
    """Normalize each company's name and website, and derive its network URL and match keys."""
    slug = network_slug(site_tested())
    return ROSTER.read(spark, data_dir).select(
        "row_id",
        name_key().alias("name_key"),
        site_stripped().alias("site_stripped"),
        site_tested().alias("site_tested"),
        slug.alias("network_slug"),
        network_url(slug, network_root).alias("network_url"),
        site_key().alias("site_key"),
    )


def roster_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster rows whose name or website would cause a failed or duplicate search."""
    issues_sql = ", ".join(
        f"if({condition}, struct('{issue}' AS issue, bigint({first_row_id}) AS first_row_id), null)"
        for issue, (condition, first_row_id) in _ISSUES.items()
    )
    companies = _with_first_row_ids(company_sites(spark, data_dir))
    return companies.selectExpr("row_id", f"inline(array_compact(array({issues_sql})))")


def website_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a working URL for each company whose website, as entered, matches no crawled page.

    The suggestion is the site's latest usable URL, ignoring differences in scheme, case and 'www.'.
    URLs with a query string are a last resort, since they often point to a different page.
    Applying the suggestion to the roster lets the reports find the company without a new crawl.
    """
    pages = materialize(
        get_latest_fetches(read_page_fetches(spark, data_dir).drop("html"), "url_key"),
        "pages",
    )
    http_pages = pages.filter(is_http_url(F.col("url_key")))
    priority = F.struct(~F.col("url_key").contains("?"), recency_key())
    best_page = F.max_by(F.struct("url_key", "fetched_at"), priority).alias("best")
    best_by_site = http_pages.groupBy(site_key("url_key").alias("site_key")).agg(
        best_page
    )
    roster = ROSTER.read(spark, data_dir).select(
        "row_id", "website", site_key().alias("site_key")
    )
    unmatched = lookup_page(roster, site_tested(), pages, "anti")
    repairs = skew_safe_join(unmatched, best_by_site, "site_key", "inner")
    return repairs.selectExpr(
        "row_id", "website", "best.url_key AS suggested_website", "best.fetched_at"
    )


def unlisted_hiring_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crawled sites that are missing from the roster and would add new postings.

    Each host that has a homepage and is not in the roster (ignoring 'www.') is searched with the
    main report's rules. ``heading`` is the homepage heading, included as a hint of the company
    name. ``new_postings`` counts the job URLs that are not reachable from any roster company.
    """
    homepage_heading = F.when(is_homepage(F.col("url_key")), F.col("heading"))
    extras = IndexExtras(
        parts=("heading",), columns={"front_heading": homepage_heading}
    )
    pages, markers = open_index(spark, data_dir, RANKED_HIRING, extras)
    roster = ROSTER.read(spark, data_dir).select("website")

    homepages = pages.filter(is_homepage(F.col("url_key"))).drop("links")
    hosts = get_latest_fetches(
        homepages.withColumn("site_host", host_of("url_key")), "site_host"
    ).select(
        "site_host",
        F.col("url_key").alias("website"),
        F.coalesce("front_heading", F.lit(NOT_SPECIFIED)).alias("heading"),
        F.regexp_replace("site_host", r"^www\.", "").alias("bare_host"),
    )
    roster_hosts = roster.select(
        F.substring_index(site_key(), "/", 1).alias("bare_host")
    ).distinct()
    unlisted = materialize(
        hosts.dropna().join(roster_hosts, "bare_host", "anti"), "unlisted"
    )

    combined_search = Search.run(
        roster.union(unlisted.select("website")), pages, markers, RANKED_HIRING
    )
    jobs = (
        combined_search.postings()
        .select("listing_url", url_key("job_url").alias("job_key"))
        .distinct()
    )
    jobs = materialize(jobs, "jobs")
    roster_listings = (
        replace(combined_search, roster=roster)
        .companies()
        .select("listing_url")
        .distinct()
    )
    known_jobs = jobs.join(roster_listings, "listing_url", "semi").selectExpr(
        "job_key", "true AS is_known"
    )
    counts = (
        skew_safe_join(jobs, known_jobs.distinct(), "job_key")
        .groupBy("listing_url")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(F.isnull("is_known")).alias("new_postings"),
        )
    )
    sites = replace(combined_search, roster=unlisted).companies(
        "site_host", "website", "heading"
    )
    return skew_safe_join(
        sites, counts.filter("new_postings > 0"), "listing_url", "inner"
    ).select(
        "site_host",
        "website",
        "heading",
        "careers_url",
        "listing_url",
        "postings",
        "new_postings",
    )


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roster rows into companies using connected components over shared names and sites.

    Each name and each site is represented by its first row. A row adds an edge only if its two
    representatives differ, which keeps the graph much smaller than the roster.
    """
    edges = _with_first_row_ids(company_sites(spark, data_dir)).select(
        "row_id",
        F.coalesce("first_of_name_key", "first_of_site_key", "row_id").alias("source"),
        F.col("first_of_site_key").alias("target"),
    )
    edges = materialize(edges, "representatives")
    roots = find_component_roots(edges.filter("source != target")).withColumnRenamed(
        "node", "source"
    )
    members = skew_safe_join(edges, roots, "source").select(
        "row_id", F.coalesce("root", "source").alias("cluster_id")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_rows")
    )
    return skew_safe_join(members, cluster_sizes, "cluster_id").select(
        "row_id", "cluster_id", "cluster_rows"
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster name pairs at edit distance 1, to catch duplicates that exact matching misses."""
    names = (
        ROSTER.read(spark, data_dir)
        .groupBy(name_key().alias("name"))
        .agg(F.min("row_id").alias("id"))
        .filter(F.length("name") >= MIN_SIMILAR_NAME_LENGTH)
    )
    pairs = find_one_edit_pairs(materialize(names, "names"))
    return pairs.toDF("name_a", "name_b", "row_id_a", "row_id_b")


def network_slug_collisions(
    spark: SparkSession, data_dir: str, *, network_root: str = NETWORK_ROOT
) -> DataFrame:
    """Find distinct sites that share a network slug and would have their jobs misattributed."""
    collisions = (
        company_sites(spark, data_dir)
        .filter(F.isnotnull("site_key"))
        .groupBy("network_slug")
        .agg(
            F.count_distinct("site_key").alias("sites"),
            F.count("*").alias("roster_rows"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter("sites > 1")
    )
    pages = network_pages(spark, data_dir, network_root)
    joined = lookup_page(collisions, network_url("network_slug", network_root), pages)
    return joined.select(
        *collisions.columns,
        F.isnotnull("postings").alias("has_page"),
        size_or_zero("postings").cast("bigint").alias("postings"),
    )


def network_profile_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    network_root: str = NETWORK_ROOT,
    min_score: float = 0.5,
) -> DataFrame:
    """Match each company to at most one professional network profile.

    The reports infer the profile from the first label of the hostname, which attributes the same
    jobs to every company with an 'app.' host. This job scores names and URLs together and assigns
    each profile to the rows of at most one company. ``match_score`` is the match probability.
    """
    url_pattern = (
        rf"^{re.escape(company_profile_url_prefix(network_root))}([^/?]+)/jobs/\z"
    )
    slug = F.regexp_extract("url_key", url_pattern, 1)
    name = F.coalesce("heading", F.lit(NOT_SPECIFIED))
    pages = current_pages(
        read_page_fetches(spark, data_dir).filter(slug != ""), "heading"
    )
    profiles = pages.select("url_key", F.lower(slug), F.lower(name))
    profiles = profiles.toDF("profile_key", "slug", "name")

    key_columns = ("cluster_id", "name_key", "site_key")
    companies = company_sites(spark, data_dir).join(
        company_clusters(spark, data_dir), "row_id"
    )
    record_key = F.to_json(F.struct(*key_columns)).alias("record")
    companies = materialize(
        companies.select("row_id", record_key, *key_columns), "companies"
    )
    records = materialize(companies.drop("row_id").distinct(), "records")
    matches = link_profiles(records, materialize(profiles, "profiles"), min_score)
    return skew_safe_join(companies, matches, "record").select(
        "row_id", "profile_key", "match_score"
    )


def site_move_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company's current host by following cross-host redirect chains.

    A host has moved if the latest usable fetch of its homepage redirected to another host.
    """
    fetches = read_page_fetches(spark, data_dir, "final_url").filter(
        is_homepage(F.col("url_key"))
    )
    homepages = fetches.select(
        host_of("url_key").alias("source"),
        host_of("final_url").alias("target"),
        "fetch_id",
        "fetched_at",
    )
    redirects = (
        get_latest_fetches(homepages, "source")
        .filter("source != target")
        .select("source", "target")
    )
    chain_ends = find_chain_ends(materialize(redirects, "moves")).selectExpr(
        "source AS start_host", "target", "steps", "target IS NULL AS in_loop"
    )
    companies = ROSTER.read(spark, data_dir).select(
        "row_id", host_of(site_stripped()).alias("start_host")
    )
    return skew_safe_join(companies.dropna(), chain_ends, "start_host").selectExpr(
        "row_id",
        "start_host",
        "if(in_loop IS NULL, start_host, target) AS current_host",
        "if(in_loop IS NULL, 0, int(steps)) AS moves",
        "in_loop IS TRUE AS in_loop",
    )


def stale_roster_jobs(
    spark: SparkSession, data_dir: str, *, network_root: str = NETWORK_ROOT
) -> DataFrame:
    """Check job URLs written by earlier runs and flag those the next report would not overwrite.

    ``state`` is 'listed' if the URL is still on the company's listing, 'gone' if its latest request
    returned 404 or 410, 'unlisted' if only its detail page remains, and 'unknown' otherwise.
    """
    search = open_search(spark, data_dir, network_root=network_root)
    slots = range(1, search.profile.slots + 1)
    old_urls = F.array(
        *(column_as_string(search.roster, f"job{slot}_url") for slot in slots)
    )
    job_counts = search.findings().select(
        "site", "listing_url", size_or_zero("jobs").alias("jobs")
    )
    roster_jobs = (
        search.companies("row_id", old_urls.alias("old_urls"), by_site=job_counts)
        .select(
            "row_id",
            "listing_url",
            "jobs",
            F.posexplode("old_urls").alias("at", "job_url"),
        )
        .filter("job_url != ''")
        .withColumn("url_key", url_key("job_url"))
    )
    listed_jobs = (
        search.postings()
        .select("listing_url", url_key("job_url").alias("url_key"))
        .distinct()
    )
    url_statuses = (
        read_latest_requests(spark, data_dir)
        .select("url_key", "http_status")
        .join(
            search.pages.select("url_key", F.lit(True).alias("has_page")),
            "url_key",
            "left",
        )
    )
    joined = skew_safe_join(
        roster_jobs,
        listed_jobs.withColumn("is_listed", F.lit(True)),
        ["listing_url", "url_key"],
    )
    state = (
        F.when(F.col("is_listed"), "listed")
        .when(F.col("http_status").isin(404, 410), "gone")
        .when(F.col("has_page"), "unlisted")
        .otherwise("unknown")
    )
    return skew_safe_join(joined, url_statuses, "url_key").select(
        "row_id",
        F.expr("at + 1 AS slot"),
        "job_url",
        state.alias("state"),
        F.expr("at >= coalesce(jobs, 0) AS outlives_report"),
    )


def _with_first_row_ids(companies: DataFrame) -> DataFrame:
    """Add ``first_of_name_key`` and ``first_of_site_key``, the minimum ``row_id`` for each key."""
    result = companies
    for key in ("name_key", "site_key"):
        rows_with_key = companies.filter(F.col(key) != "")
        result = skew_safe_join(
            result,
            rows_with_key.groupBy(key).agg(F.min("row_id").alias(f"first_of_{key}")),
            key,
        )
    return result
