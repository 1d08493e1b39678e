"""Enrichment jobs that learn from the crawl to extract posting attributes the static rules miss.

Labels and the gazetteer are optional. Labels from ``test_from`` onward are held out as a test set,
and each model is trained on at most ``max_examples`` distinct labelled examples.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.dates import as_utc
from hiretrace.functions.links import extract_page_postings
from hiretrace.functions.postings import (
    extract_date_phrase,
    extract_labelled_location,
    extract_location_fields,
    page_title,
    split_title_and_location,
)
from hiretrace.functions.text import empty_to_null, is_blank, may_contain, text_key
from hiretrace.functions.urls import has_identifier, host_of, url_key
from hiretrace.functions.wording import WORK_MODE_STEMS, WORK_MODES
from hiretrace.operators import layouts
from hiretrace.operators.archive import deduplicate_reports, sightings
from hiretrace.operators.joins import skew_safe_join, lookup_page
from hiretrace.operators.pages import current_pages
from hiretrace.operators.paging import (
    assign_posting_slots,
    is_next_page_link,
    get_visited_pages,
)
from hiretrace.operators.postings import explode_to_slots
from hiretrace.operators.search import IndexExtras
from hiretrace.operators.sieve import apply_bloom_filter
from hiretrace.operators.site_templates import page_signature, with_own_pieces
from hiretrace.operators.tagging import MAX_EXAMPLES, tag_texts
from hiretrace.operators.titles import standardize_titles
from hiretrace.plans.inputs import (
    load_place_index,
    open_search,
    read_page_fetches,
    read_pages,
)
from hiretrace.rules import TEST_FROM
from hiretrace.sources.scratch import materialize
from hiretrace.sources.tables import (
    LISTING_LABELS,
    POSTING_LABELS,
    RUN_ARCHIVE,
    TITLE_GLOSSARY,
    Table,
)

# Only tag sentences with a work mode, or a proper noun next to a cue such as 'in' or 'office'.
_NAME_AFTER_CUE = r" (?=[\p{Lu}\p{Lo}])(?<=\b(?:[Ii]n|within|near) )"
_OFFICE_OR_MODE = (
    r"\p{Lu}\p{Ll}++[- ](?:office|based)" + f"|(?iu:{'|'.join(WORK_MODES.values())})"
)


def canonical_job_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = TEST_FROM,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Map job title variants to a canonical title across levels, teams, locations and languages.

    Returns one row per distinct ``title`` in the listings and the archive, with the number of
    ``companies`` that use it. ``canonical_title`` is the role and ``level`` its seniority; each is
    null if absent. ``is_standard`` indicates whether that exact role appears in the labels. Titles
    that differ only in case or whitespace get the same result.

    Translations and abbreviations come from the optional ``title_glossary`` table, falling back to
    ``posting_labels``. Listing titles are parsed from the full link text, because the search strips
    location keywords even when they occur inside other words.
    """
    search = open_search(spark, data_dir)
    listed = search.postings().select(
        "listing_url", split_title_and_location()[0], "link_text"
    )
    archived = sightings(deduplicate_reports(RUN_ARCHIVE.read(spark, data_dir)))
    usage = search.credit(listed, "row_id").union(
        archived.select("row_id", "title", "title")
    )
    usage = usage.toDF("row_id", "title", "text").filter(~is_blank("title")).distinct()
    usage = materialize(usage.withColumn("key", text_key("title")), "titles")

    labels = _read_training_labels(spark, data_dir, POSTING_LABELS, test_from)
    texts = usage.selectExpr("text", "'title' AS context", "string(row_id) AS host")
    tagged_texts = tag_texts(
        texts, load_place_index(spark, data_dir), labels, max_examples
    )
    titles = standardize_titles(
        tagged_texts, labels, TITLE_GLOSSARY.read_if_present(spark, data_dir)
    )
    parsed_title = F.struct("canonical_title", "level", "is_standard").alias("reading")
    votes = skew_safe_join(usage, titles, "text").groupBy("key", parsed_title).count()
    most_frequent = votes.groupBy("key").agg(
        F.max(F.struct("count", "reading")).alias("best")
    )
    variants = usage.groupBy("title", "key").agg(
        F.count_distinct("row_id").alias("companies")
    )
    return variants.join(most_frequent, "key").select(
        "title", "best.reading.*", "companies"
    )


def job_link_words(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = TEST_FROM,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Tag each word of every job link's text as job, level, team, place, mode or noise.

    The output shows how titles and locations are parsed, and is the only table that includes teams.
    A ``word`` may be a fixed phrase or a multi-word name. ``word_no`` is 1-based.
    """
    extract = {"texts": F.array_distinct(extract_page_postings("url_key")["link_text"])}
    texts = read_pages(spark, data_dir, "links", extract=extract).select(
        F.explode_outer("texts").alias("text"),
        F.lit("title").alias("context"),
        host_of("url_key").alias("host"),
    )
    texts = materialize(texts.distinct(), "texts")
    labels = _read_training_labels(spark, data_dir, POSTING_LABELS, test_from)
    tagged_texts = tag_texts(
        texts, load_place_index(spark, data_dir), labels, max_examples
    )
    words = explode_to_slots(
        tagged_texts.join(texts.select("text").distinct(), "text"), "words", "text"
    )
    return words.selectExpr("text AS link_text", "slot AS word_no", "word", "tag")


def listing_layout_postings(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = TEST_FROM,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Extract the postings on each company's listing that have no link or only a generic one.

    Returns one row per roster row and posting, across all pages of the listing: ``slot`` in reading
    order, ``title``, ``location``, and the first link as ``job_url``. Title and location come from
    the listing, falling back to the job detail page; ``title_from`` is 'listing', 'page' or null.
    A classifier trained on ``listing_labels`` decides which records are postings.
    """
    search = open_search(spark, data_dir, extras=IndexExtras(links=[is_next_page_link]))
    visited = materialize(
        get_visited_pages(search).select("start", "page_no", "fetch_id"), "visited"
    )
    labels = _read_training_labels(spark, data_dir, LISTING_LABELS, test_from)
    fetch_ids = visited.select("fetch_id").union(labels.select("fetch_id"))
    fetches = apply_bloom_filter(
        read_page_fetches(spark, data_dir), fetch_ids, "fetch_id"
    )
    pages = current_pages(fetches, "record_groups", keys=("fetch_id",))
    pages = pages.join(fetch_ids.distinct(), "fetch_id", "semi")

    linked_postings = search.postings().filter(has_identifier(url_key("job_url")))
    known_titles = materialize(
        linked_postings.selectExpr("link_text AS text").distinct(), "titles"
    )
    cells = layouts.read_cells(pages, known_titles, load_place_index(spark, data_dir))
    records = materialize(layouts.extract_titled_records(cells), "records")
    links = materialize(layouts.find_generic_links(cells), "links")

    job_urls = (
        records.filter("NOT is_named").select("job_url").union(links.select("job_url"))
    )
    job_pages = _read_job_pages(
        spark, data_dir, job_urls.select(url_key("job_url").alias("url_key"))
    )
    links = layouts.with_link_features(lookup_page(links, "job_url", job_pages))
    candidates = lookup_page(records, "job_url", job_pages).unionByName(links, True)
    postings = layouts.classify_postings(
        materialize(candidates, "candidates"), labels, max_examples
    )
    postings = postings.selectExpr(
        "fetch_id",
        "position",
        "coalesce(title, page_title) AS title",
        "coalesce(location, page_location) AS location",
        "job_url",
        "nvl2(title, 'listing', nvl2(page_title, 'page', NULL)) AS title_from",
    )

    # Deduplicate linked postings across the pages of a listing, keeping the first occurrence.
    output_cols = ("title", "location", "job_url", "title_from")
    dedup_key = F.coalesce(url_key("job_url"), F.concat_ws(" ", "page_no", "position"))
    deduped = skew_safe_join(visited, postings, "fetch_id", "inner").groupBy(
        "start", dedup_key, *output_cols[:2]
    )
    deduped = deduped.agg(
        F.min(F.struct("page_no", "position", *output_cols)).alias("first")
    )
    deduped = deduped.select("start", "first.*")
    return assign_posting_slots(search, deduped, ("position", "job_url"), *output_cols)


def free_text_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = TEST_FROM,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Extract each posting's city, country and work mode, beyond the fixed location keywords.

    Returns one row per job URL, keyed by ``job_key``; ``country`` is a two-letter code. Each value
    comes from the first source that has it (link text, the detail page's location field, then its
    body text) and is null otherwise. Boilerplate repeated on most of a site's pages, such as a
    footer address, is ignored, as are customer and headquarters locations. ``found_in`` is 'link',
    'page', 'both' or null.

    Place names come from the ``gazetteer``, and from postings when several hosts agree on them.
    """
    extract = {
        "links": extract_page_postings("url_key"),
        "fields": extract_location_fields(F.array_join("pieces", "\n")),
        "signature": page_signature(),
        "pieces": F.array_union(_byline(), F.filter("pieces", _may_state_location)),
    }
    pages = read_pages(spark, data_dir, "links", "heading", "pieces", extract=extract)
    pages = materialize(pages, "pages")
    links = explode_to_slots(pages, "links").select(
        url_key("job_url"), "link_text", F.lit("title")
    )
    links = materialize(links.toDF("job_key", "text", "context").distinct(), "links")

    job_pages = with_own_pieces(pages).withColumnRenamed("url_key", "job_key")
    job_pages = job_pages.join(links.select("job_key").distinct(), "job_key", "semi")
    job_pages = skew_safe_join(
        job_pages.withColumn("site", host_of("job_key")),
        _get_site_location_fields(pages),
        "site",
    )
    # If a job is based at the company's own address, the site-wide location field appears twice.
    location_field = F.expr(
        "coalesce(get(filter(fields, f -> NOT f <=> site_field), 0), get(fields, 1))"
    )
    sentences = F.flatten(
        F.transform("own_pieces", lambda segment: F.split(segment, r"(?<=[.!?])\s+"))
    )
    sentences = F.filter(
        sentences, lambda s: _may_state_location(s) | ~s.rlike(r"[.!?]\z")
    )
    page_texts = job_pages.select(
        "job_key", F.posexplode(F.array_prepend(sentences, location_field))
    )
    page_texts = page_texts.selectExpr(
        "job_key", "col", "if(pos = 0, 'field', 'prose')"
    ).dropna()
    texts = materialize(
        links.union(page_texts).withColumn("host", host_of("job_key")), "texts"
    )

    labels = _read_training_labels(spark, data_dir, POSTING_LABELS, test_from)
    tagged_texts = tag_texts(
        texts, load_place_index(spark, data_dir), labels, max_examples
    )
    return _select_best_locations(
        skew_safe_join(texts, _impute_countries(tagged_texts), ["text", "context"])
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, labels: Table, test_from: datetime
) -> DataFrame:
    return labels.read_if_present(spark, data_dir).filter(
        F.col("labelled_at") < as_utc(test_from)
    )


def _read_job_pages(spark: SparkSession, data_dir: str, keys: DataFrame) -> DataFrame:
    """Read the title, location and ``is_posting`` flag of the pages with the given URL keys."""
    location = extract_labelled_location("page_lines")
    extract = {
        "page_title": empty_to_null(F.regexp_replace(page_title(), r"\s*#\d+\z", "")),
        "page_location": location,
        "is_posting": location.isNotNull() | (extract_date_phrase("page_lines") != ""),
    }
    pages = read_pages(
        spark, data_dir, "heading", "page_lines", extract=extract, at=keys
    )
    return materialize(pages.select("url_key", *extract), "job_pages")


def _get_site_location_fields(pages: DataFrame) -> DataFrame:
    """Return ``site_field`` for each ``site`` whose home page has exactly one location field."""
    is_home = F.col("url_key").rlike(r"^https?://[^/?]+/?\z")
    home_pages = pages.filter(is_home & (F.size("fields") == 1)).groupBy(
        host_of("url_key").alias("site")
    )
    return home_pages.agg(F.max(F.get("fields", 0)).alias("site_field"))


def _may_state_location(text: Column) -> Column:
    """Check for a possible location or work mode. A prefilter skips the slow regex on most rows."""
    has_stem = may_contain(text, ("based", "office", *WORK_MODE_STEMS))
    return text.rlike(_NAME_AFTER_CUE) | has_stem & text.rlike(_OFFICE_OR_MODE)


def _byline() -> Column:
    """Return up to two ``pieces`` after the page ``heading``, stopping at the first sentence."""
    heading_pos = F.nullifzero(F.array_position("pieces", F.col("heading"))).cast("int")
    next_segments = F.coalesce(F.slice("pieces", heading_pos + 1, 2), F.array())
    is_prose = F.get(next_segments, 0).rlike(r"[.!?]\z")
    return F.filter(
        next_segments, lambda segment: ~(is_prose | segment.rlike(r"[.!?]\z"))
    )


def _impute_countries(tagged_texts: DataFrame) -> DataFrame:
    """Fill in the country of a city missing from the gazetteer when other texts agree on it."""
    unlisted_cities = tagged_texts.filter("city IS NOT NULL AND NOT is_listed").groupBy(
        "city"
    )
    country_lookup = unlisted_cities.agg(
        F.expr("if(min(country) = max(country), min(country), NULL) AS usual")
    )
    return skew_safe_join(tagged_texts, country_lookup, "city").withColumn(
        "country", F.coalesce("country", "usual")
    )


def _select_best_locations(candidates: DataFrame) -> DataFrame:
    """Select each location attribute from the most reliable non-null source per ``job_key``."""
    columns = ("city", "country", "work_mode")
    source_rank = F.array_position(
        F.lit(["title", "field", "prose"]), F.col("context")
    ).alias("source")
    sort_keys = source_rank, F.isnull("city").alias("lacks_city"), "text"
    best = candidates.groupBy("job_key").agg(
        F.bool_or(F.col("context") == "field").alias("has_field"),
        *(
            F.min(F.when(F.isnotnull(name), F.struct(*sort_keys, name))).alias(name)
            for name in columns
        ),
    )
    # If a page has a location field, places in its body text do not refer to the job's location.
    best = best.withColumns(
        {
            name: F.expr(f"if(has_field AND {name}.source = 3, NULL, {name})")
            for name in columns[:2]
        }
    )
    sources = ", ".join(f"{name}.source" for name in columns)
    found_in = f"""CASE
        WHEN greatest({sources}) = 1 THEN 'link'
        WHEN least({sources}) = 1 THEN 'both'
        WHEN least({sources}) > 1 THEN 'page'
    END AS found_in"""
    return best.selectExpr("job_key", *(f"{name}.{name}" for name in columns), found_in)
