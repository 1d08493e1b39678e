"""Input loading and setup helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.links import extract_page_postings
from hiretrace.functions.urls import url_key
from hiretrace.operators.pages import (
    Extract,
    current_pages,
    apply_extract,
    get_latest_fetches,
    get_usable_fetches,
)
from hiretrace.operators.places import index_places
from hiretrace.operators.postings import is_network_page, get_network_page_postings
from hiretrace.operators.report import roster_limit_filter
from hiretrace.operators.search import (
    NO_EXTRAS,
    IndexExtras,
    Search,
    index_contents,
    get_detail_page_fields,
)
from hiretrace.operators.sieve import apply_bloom_filter
from hiretrace.rules import NETWORK_LINK_FILTER, RANKED_HIRING, ReportProfile
from hiretrace.sources.buckets import (
    is_bucketed,
    read_bucketed_table,
    write_bucketed_table,
)
from hiretrace.sources.files import Folder
from hiretrace.sources.scratch import materialize, new_scratch_path
from hiretrace.sources.sinks import commit_pending_version, replacing, write_table
from hiretrace.sources.tables import FETCH_LOG, GAZETTEER, ROSTER, read_board_markers

# Spark config key for the path of a ``parsed_pages`` job output that other jobs can reuse.
PARSED_PAGES = "spark.hiretrace.parsedPages"


class StaleParseError(ValueError):
    """Raised when the configured parsed pages were not built from the job's current fetch log."""


def fingerprint_fetch_log(spark: SparkSession, data_dir: str) -> str:
    """Return a digest of the names, sizes and modification times of the fetch log's files."""
    files = spark.read.load(FETCH_LOG.path(data_dir), "binaryFile")
    name = F.substring_index("path", "/", -2)
    (digest,) = files.agg(
        F.hex(F.bit_xor(F.xxhash64(name, "length", "modificationTime")))
    ).first()
    return f"log-{digest}"


def read_page_fetches(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read the usable fetch log rows with their ``html`` and any additional ``columns``."""
    return get_usable_fetches(FETCH_LOG.read(spark, data_dir), *columns, "html")


def store_parsed_pages(
    spark: SparkSession, data_dir: str, path: str, buckets: int | None = None
) -> None:
    """Parse current pages and overwrite ``path``. Defaults to one bucket per shuffle partition."""
    fingerprint = fingerprint_fetch_log(spark, data_dir)
    parts = ("links", "heading", "page_text", "page_lines", "json_records")
    pages = current_pages(read_page_fetches(spark, data_dir), *parts)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with replacing(spark, path) as staging_path:
        write_bucketed_table(
            pages, f"{staging_path}/crawl={fingerprint}", "url_key", buckets
        )


def open_parsed_pages(
    spark: SparkSession, data_dir: str, path: str, rebuild: bool = False
) -> DataFrame:
    """Read the parsed pages. If stale or missing, rebuild them when requested, otherwise raise."""
    crawl_dir = Folder(spark, path) / f"crawl={fingerprint_fetch_log(spark, data_dir)}"
    if rebuild and not crawl_dir.exists():
        store_parsed_pages(spark, data_dir, path)
    if not crawl_dir.exists():
        raise StaleParseError(
            f"{path} was not made from {FETCH_LOG.path(data_dir)} as it is"
        )
    return read_bucketed_table(spark, str(crawl_dir), "url_key")


def read_pages(
    spark: SparkSession,
    data_dir: str,
    *parts: str,
    extract: Extract | None = None,
    at: DataFrame | None = None,
) -> DataFrame:
    """Read the current pages with the given ``parts``, or the columns derived by ``extract``.

    Pages are parsed from the fetch log's HTML unless :data:`PARSED_PAGES` points to a table that
    has those parts. A table built from a different version of the log is rejected. If ``at``, a
    materialized table of ``url_key`` values, is given, pages are pruned to those keys with a Bloom
    filter, so a few false positives may remain.
    """

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return df if at is None else apply_bloom_filter(df, at, "url_key")

    if parsed_path := spark.conf.get(PARSED_PAGES, None):
        pages = open_parsed_pages(spark, data_dir, parsed_path)
        if set(parts) <= set(pages.columns):
            pages = pages.select("url_key", "fetch_id", "fetched_at", *parts)
            return apply_extract(filter_by_keys(pages), parts, extract)
    return current_pages(
        filter_by_keys(read_page_fetches(spark, data_dir)), *parts, extract=extract
    )


def read_roster(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Read the roster in ``data_dir``, optionally restricted to the first ``limit`` companies."""
    roster = ROSTER.read(spark, data_dir)
    return (
        roster if limit is None else roster.filter(roster_limit_filter(roster, limit))
    )


def open_index(
    spark: SparkSession,
    data_dir: str,
    profile: ReportProfile,
    extras: IndexExtras = NO_EXTRAS,
) -> tuple[DataFrame, list[str]]:
    """Return the page index for a profile and the job board markers used to build it."""
    markers = list(read_board_markers(spark, data_dir))
    parts, extract = index_contents(markers, profile, extras)
    pages = read_pages(spark, data_dir, *parts, extract=extract)
    return (
        pages if is_bucketed(pages, "url_key") else materialize(pages, "pages")
    ), markers


def open_search(
    spark: SparkSession,
    data_dir: str,
    profile: ReportProfile = RANKED_HIRING,
    *,
    roster: DataFrame | None = None,
    extras: IndexExtras = NO_EXTRAS,
    network_root: str | None = None,
) -> Search:
    """Index the crawl and resolve the route of every site on ``roster``.

    The roster defaults to the one in ``data_dir``. The first pass extracts only links. If the
    profile needs text from job detail pages, a second pass reads the pages the listings link to.
    """
    roster = ROSTER.read(spark, data_dir) if roster is None else roster
    profile = profile.on_network(network_root or profile.network_root)
    pages, markers = open_index(spark, data_dir, profile.by_links_alone(), extras)
    search, (parts, detail_fields) = Search.run(
        roster, pages, markers, profile
    ), get_detail_page_fields(profile)
    if not detail_fields:
        return search
    return search.with_job_pages(
        lambda keys: read_pages(
            spark, data_dir, *sorted(parts), extract=detail_fields, at=keys
        )
    )


def open_targeted_search(
    spark: SparkSession, data_dir: str, profile: ReportProfile, roster: DataFrame
) -> Search:
    """Search a small roster, reading only the pages on its routes in one pass per hop."""
    markers = list(read_board_markers(spark, data_dir))
    parts, extract = index_contents(markers, profile)

    def read_pages_by_key(keys: DataFrame) -> DataFrame:
        return read_pages(spark, data_dir, *parts, extract=extract, at=keys)

    return Search.hop_by_hop(roster, read_pages_by_key, markers, profile)


def open_limited_search(
    spark: SparkSession, data_dir: str, profile: ReportProfile, limit: int | None
) -> Search:
    """Run the search for the roster's first ``limit`` companies, or for all if it is None."""
    if limit is None:
        return open_search(spark, data_dir, profile)
    return open_targeted_search(
        spark, data_dir, profile, read_roster(spark, data_dir, limit)
    )


def open_stored_roster(
    spark: SparkSession, data_dir: str, roster_path: str | None
) -> tuple[str, DataFrame]:
    """Return the path and DataFrame of the roster to update, defaulting to a scratch copy."""
    if roster_path is None:
        copy_path = new_scratch_path(spark, "roster")
        return copy_path, write_table(ROSTER.read(spark, data_dir), copy_path)
    commit_pending_version(spark, roster_path)
    return roster_path, ROSTER.read_at(spark, roster_path)


def network_pages(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Parse only the network's company pages and return their ``url_key`` and ``postings``."""
    fetches = read_page_fetches(spark, data_dir).filter(is_network_page(root))
    return get_network_page_postings(
        current_pages(fetches, "links"), NETWORK_LINK_FILTER, root
    )


def load_place_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the place index from the built-in regions and the optional gazetteer."""
    return index_places(GAZETTEER.read_if_present(spark, data_dir))


def read_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch per ``url_key``, including failures. The HTML is not read."""
    requests = FETCH_LOG.read(spark, data_dir).select(
        url_key("url").alias("url_key"),
        "fetch_id",
        "fetched_at",
        "http_status",
        "error_kind",
    )
    return get_latest_fetches(requests, "url_key")


def count_job_link_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the job ``links`` on current pages by ``link_text``."""
    extract = {"texts": extract_page_postings("url_key")["link_text"]}
    pages = read_pages(spark, data_dir, "links", extract=extract)
    texts = pages.select(F.explode_outer("texts").alias("link_text")).dropna()
    return texts.groupBy("link_text").agg(F.count("*").alias("links"))
