"""Standalone tables for each search stage: discovered pages, postings and posting details."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.companies import network_slug, network_url, site_tested
from hiretrace.functions.dates import as_utc
from hiretrace.functions.links import extract_page_postings
from hiretrace.functions.postings import (
    extract_date_phrase,
    parse_days_ago,
    extract_labelled_location,
    posted_on,
    parse_json_ld_postings,
    split_trailing_location,
    split_title_and_location,
)
from hiretrace.functions.text import empty_to_null, text_key
from hiretrace.functions.urls import has_identifier, url_key
from hiretrace.operators.joins import skew_safe_join, lookup_page
from hiretrace.operators.paging import (
    assign_posting_slots,
    is_next_page_link,
    get_visited_pages,
)
from hiretrace.operators.postings import explode_to_slots
from hiretrace.operators.search import IndexExtras
from hiretrace.operators.tagging import tag_texts
from hiretrace.plans.inputs import (
    load_place_index,
    network_pages,
    open_search,
    read_pages,
)
from hiretrace.rules import (
    BROAD_STRATEGY,
    DATED_REFRESH,
    DEFAULT_RUN_TIME,
    NETWORK_ROOT,
    STRICT_LINK_FILTER,
    TITLE_LOCATIONS,
    ReportProfile,
)
from hiretrace.sources.scratch import materialize
from hiretrace.sources.tables import ROSTER


def careers_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's careers and listing page by link text, two paths and job board links."""
    companies = open_search(spark, data_dir).companies("row_id")
    return companies.select("row_id", "careers_url", "found_by", "listing_url")


def broad_careers_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find careers and listing pages, also matching hrefs, a third path and calls to action."""
    companies = open_search(
        spark, data_dir, ReportProfile(BROAD_STRATEGY, STRICT_LINK_FILTER)
    ).companies("row_id")
    return companies.select(
        "row_id", "careers_url", "found_by", "listing_url", "listing_by"
    )


def open_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every posting on each company's listing page, with title and location separated."""
    search = open_search(spark, data_dir)
    postings = search.postings().select(
        "listing_url", "slot", "job_url", *split_title_and_location()
    )
    return search.credit(postings, "row_id")


def verified_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every posting whose detail page is usable, with that page's location and date token."""
    search = open_search(spark, data_dir, DATED_REFRESH)
    postings = search.postings().select(
        "listing_url",
        "slot",
        "job_url",
        F.col("link_text").alias("title"),
        F.coalesce("page_location", F.lit("")).alias("location"),
        F.coalesce("page_date", F.lit("")).alias("post_date"),
    )
    return search.credit(postings, "row_id")


def network_postings(
    spark: SparkSession, data_dir: str, *, network_root: str = NETWORK_ROOT
) -> DataFrame:
    """List every posting on each company's professional network profile."""
    roster = ROSTER.read(spark, data_dir).select("row_id", "website")
    postings = explode_to_slots(
        network_pages(spark, data_dir, network_root), "postings", "url_key"
    )
    profile_url = network_url(network_slug(site_tested()), network_root)
    matched = lookup_page(roster, profile_url, postings, "inner")
    return matched.select(
        "row_id", "slot", "job_url", F.col("link_text").alias("title")
    )


def paginated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's pagination links to the end and list the postings from all pages."""
    search = open_search(spark, data_dir, extras=IndexExtras(links=[is_next_page_link]))
    pages = get_visited_pages(search)
    occurrences = pages.select(
        "start", "page_no", F.inline(extract_page_postings("url_key"))
    )
    first_occurrence = F.min(F.struct("page_no", "link_pos", "link_text")).alias(
        "first"
    )
    postings = (
        occurrences.groupBy("start", "job_url")
        .agg(first_occurrence)
        .select("*", "first.*")
        .drop("first")
    )
    output_columns = ("page_no", "job_url", *split_title_and_location())
    return assign_posting_slots(search, postings, ("link_pos",), *output_columns)


def posting_dates(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Parse 'Posted' phrases on job pages into dates and compute their age at ``run_time``.

    Relative phrases such as '3 days ago' are resolved against the page's fetch date.
    """
    extract = {"phrase": extract_date_phrase("page_text")}
    pages = read_pages(spark, data_dir, "page_text", extract=extract)
    phrase = F.col("phrase")
    dated_pages = pages.filter(phrase != "").withColumn(
        "posted_on", posted_on(phrase, "fetched_at")
    )
    return dated_pages.select(
        "fetch_id",
        "url_key",
        "posted_on",
        F.datediff(F.lit(as_utc(run_time).date()), "posted_on").alias("age_days"),
        parse_days_ago(phrase).isNotNull().alias("is_relative"),
    )


def structured_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, employer, location and date from embedded JSON-LD posting records."""
    extract = {"records": parse_json_ld_postings("json_records")}
    pages = read_pages(spark, data_dir, "json_records", extract=extract)
    return explode_to_slots(pages, "records", "fetch_id").withColumnRenamed(
        "slot", "record_no"
    )


def posting_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed posting, with fields coalesced from its detail page and link.

    A job link is kept if its page has a JSON-LD posting record, a location field or a posting date,
    if its URL has an identifier, or if it names the same job as such a posting. This filters out
    navigation links that resemble jobs. Field precedence is JSON-LD record, page text, then link.
    ``row_id`` is the first company that lists the posting; ``fetched_at`` is null if it has no page.
    """
    detail_columns = {
        "records": parse_json_ld_postings("json_records"),
        # A heading that is not a prefix of the page title is often just the company name.
        "heading": F.when(
            F.startswith("page_lines", "heading"), empty_to_null("heading")
        ),
        "field": extract_labelled_location("page_lines"),
        "phrase": extract_date_phrase("page_lines"),
    }
    extras = IndexExtras(
        parts=("json_records", "heading", "page_lines"), columns=detail_columns
    )
    search = open_search(spark, data_dir, extras=extras)
    first_row_ids = (
        search.companies("row_id")
        .groupBy("listing_url")
        .agg(F.min("row_id").alias("row_id"))
    )
    first_links = (
        search.postings()
        .join(first_row_ids, "listing_url")
        .groupBy(url_key("job_url").alias("url_key"))
        .agg(F.min(F.struct("row_id", "slot", "link_text")).alias("link"))
    )
    link_text = F.col("link.link_text")
    link_title, link_location = split_trailing_location(link_text, TITLE_LOCATIONS)
    # A page may also embed records for related jobs, so prefer those that match the link text.
    matching_records = F.filter(
        "records",
        lambda record: F.contains(text_key(link_text), text_key(record["title"])),
    )
    record = F.get(F.concat(matching_records, "records"), 0)
    is_job_page = F.expr("size(records) > 0 OR field IS NOT NULL OR phrase != ''")
    heading = F.when(is_job_page, F.col("heading"))
    page_date = posted_on(F.col("phrase"), "fetched_at")
    candidates = first_links.join(search.pages, "url_key", "left").select(
        F.col("url_key").alias("job_key"),
        "link.row_id",
        F.coalesce(record["title"], heading, link_title).alias("title"),
        record["employer"].alias("employer"),
        F.coalesce(record["locality"], "field", link_location).alias("location"),
        F.coalesce(record["posted_on"], page_date).alias("posted_on"),
        "fetched_at",
        (is_job_page | has_identifier(F.col("url_key"))).alias("is_certain"),
        link_title.alias("wording"),
    )
    candidates = materialize(candidates, "candidates")
    titles = candidates.selectExpr(
        "wording AS text", "'title' AS context", "string(row_id) AS host"
    )
    tagged_titles = tag_texts(titles, load_place_index(spark, data_dir))
    job_by_title = tagged_titles.selectExpr("text AS wording", "lower(job) AS job")
    candidates = skew_safe_join(candidates, job_by_title, "wording")
    known_jobs = (
        candidates.filter("is_certain").selectExpr("job", "true AS is_known").distinct()
    )
    catalog = skew_safe_join(candidates, known_jobs, "job").filter(
        "is_certain OR is_known"
    )
    return catalog.drop("is_certain", "is_known", "wording", "job")
