"""Tables derived only from the crawl: latest pages, page text, links and version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.links import resolve_distinct_urls, extract_page_postings
from hiretrace.functions.postings import extract_date_token, first_location
from hiretrace.functions.urls import host_of, is_http_url, resolve_url
from hiretrace.operators.history import build_page_versions, build_posting_intervals
from hiretrace.operators.joins import lookup_page
from hiretrace.operators.pages import (
    all_page_versions,
    cards,
    get_latest_fetches,
    parse_markup,
)
from hiretrace.operators.postings import explode_to_slots
from hiretrace.plans.inputs import (
    open_parsed_pages,
    read_page_fetches,
    read_pages,
    store_parsed_pages,
)
from hiretrace.rules import DATED_REFRESH, NOT_SPECIFIED
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import resolve_output_path, write_table
from hiretrace.sources.tables import PAGE_DUMP


def page_snapshot(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the fetch log to the latest usable fetch per URL and write it with its HTML.

    A later failed fetch does not remove a page. All searches resolve a URL to this page version.
    """
    pages = get_latest_fetches(
        read_page_fetches(spark, data_dir, "url", "http_status"), "url_key"
    )
    snapshot = write_table(
        pages.withColumn("html_chars", F.length("html")),
        resolve_output_path(spark, output),
    )
    return snapshot.select(
        "url_key", "fetch_id", "url", "fetched_at", "http_status", "html_chars"
    )


def parsed_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Parse the HTML of all current pages once and persist the result for downstream jobs.

    Jobs read current pages from ``output`` when ``spark.hiretrace.parsedPages`` points to it, and
    fail if any fetch log file has changed since. The table is bucketed by URL into ``buckets``
    buckets, so search joins do not shuffle it. Returns each page's link count and text length.
    """
    path = resolve_output_path(spark, output)
    store_parsed_pages(spark, data_dir, path, buckets)
    return open_parsed_pages(spark, data_dir, path).select(
        "url_key",
        "fetch_id",
        F.size("links").alias("links"),
        F.length("page_text").alias("text_chars"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each current page's first heading and full text, including menus and footer."""
    pages = read_pages(spark, data_dir, "heading", "page_text")
    return pages.select("fetch_id", "url_key", _heading(), "page_text")


def page_links(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the links of all current pages in document order, with both anchor text variants."""
    pages = read_pages(spark, data_dir, "links")
    return write_table(
        pages.select("fetch_id", F.inline("links")), resolve_output_path(spark, output)
    )


def link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawl's link graph by resolving each link to an absolute URL and target page."""
    extract = {"hrefs": F.col("links.href")}
    pages = read_pages(spark, data_dir, "links", extract=extract)
    pages = materialize(pages, "pages")
    links = pages.select(
        "fetch_id", "url_key", F.posexplode("hrefs").alias("at", "href")
    ).select(
        "fetch_id",
        (F.col("at") + 1).alias("link_pos"),
        resolve_url("url_key", "href").alias("target"),
    )
    page_ids = pages.select("url_key", F.col("fetch_id").alias("target_fetch_id"))
    return lookup_page(links, "target", page_ids).select(
        "fetch_id",
        "link_pos",
        "target",
        host_of("target").alias("target_host"),
        "target_fetch_id",
    )


def page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to three text cards per page, for pages that list jobs without links."""
    pages = read_pages(spark, data_dir, "boxes", extract={"cards": cards()})
    return explode_to_slots(pages, "cards", "fetch_id")


def plain_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run page extraction on a third-party dump that has no HTTP statuses or fetch timestamps."""
    dump = PAGE_DUMP.read(spark, data_dir).filter(F.isnotnull("html"))
    url = F.col("url")
    location = first_location("page_text", DATED_REFRESH.location_words)
    return parse_markup(dump, "heading", "page_text", "links").select(
        "page_id",
        _heading(),
        F.length("page_text").alias("text_chars"),
        F.size("links").alias("links"),
        F.when(is_http_url(url), F.size(resolve_distinct_urls(url))).alias(
            "distinct_targets"
        ),
        F.coalesce(location, F.lit("")).alias("location"),
        F.coalesce(extract_date_token("page_text"), F.lit("")).alias("post_date"),
    )


def page_version_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per page version, with its validity interval and HTML.

    Changes are detected by content hash, so the HTML is excluded from the sort and joined back last.
    """
    fetches = read_page_fetches(spark, data_dir)
    digests = (
        fetches.withColumn("digest", F.unhex(F.sha2("html", 256)))
        .drop("html")
        .distinct()
    )
    html_by_fetch = fetches.select(F.col("fetch_id").alias("first_fetch_id"), "html")
    versions = build_page_versions(digests)
    history = versions.join(
        html_by_fetch.dropDuplicates(["first_fetch_id"]), "first_fetch_id"
    )
    return write_table(history, resolve_output_path(spark, output)).select(
        *versions.columns
    )


def listing_posting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals during which each posting was listed on a page, across all fetches."""
    extract = {
        "job_urls": F.array_distinct(extract_page_postings("url_key")["job_url"])
    }
    fetches = all_page_versions(
        read_page_fetches(spark, data_dir), "links", extract=extract
    )
    return build_posting_intervals(fetches).withColumnRenamed("url_key", "page_key")


def _heading() -> Column:
    return F.coalesce("heading", F.lit(NOT_SPECIFIED)).alias("heading")
