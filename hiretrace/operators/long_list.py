"""Single-hop search that builds the long job list.

Uses website URLs as entered, follows one careers link, and extracts jobs from a hosted job board's
links or from the text cards of any other page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.links import (
    LinkPredicate,
    links_to_postings,
    size_or_zero,
    first_matching_href,
    job_link,
    filter_links,
    keyword_predicate,
)
from hiretrace.functions.text import contains_any
from hiretrace.functions.urls import resolve_url, url_key
from hiretrace.operators.joins import skew_safe_join, lookup_page
from hiretrace.operators.pages import CARD_SLOTS, cards, current_pages
from hiretrace.operators.postings import explode_to_slots
from hiretrace.operators.sieve import apply_bloom_filter
from hiretrace.rules import EARLY_LINK_FILTER, LONG_LIST_CAREER_WORDS, NOT_SPECIFIED
from hiretrace.sources.scratch import materialize

# Output values for job rows, and for the placeholder row of a company without jobs.
JOB_SOURCE = "Career Page"
PLACEHOLDER_TITLE = "Jobs on Indeed"
PLACEHOLDER_LOCATION = "Check link"
PLACEHOLDER_LINK = "https://www.indeed.com/jobs?q="
PLACEHOLDER_SOURCE = "Indeed"

_CAREERS_LINK = keyword_predicate(LONG_LIST_CAREER_WORDS, "href")


def is_http_ok() -> Column:
    """Check whether a fetch returned HTTP 200, the only status this search accepts."""
    return F.col("http_status") == 200


def index_contents(
    extra_link_predicates: Sequence[LinkPredicate] = (),
) -> tuple[set[str], dict[str, Column]]:
    """Return the page parts to parse, and the ``links`` and ``cards`` expressions to index."""
    return {"links", "boxes"}, {
        "links": filter_links(
            _CAREERS_LINK, job_link(EARLY_LINK_FILTER), *extra_link_predicates
        ),
        "cards": cards()["card_text"],
    }


def index_pages_with_cards(
    fetches: DataFrame,
    extra_link_predicates: Sequence[LinkPredicate] = (),
    keys: Sequence[str] = ("url_key",),
) -> DataFrame:
    """Return the current pages, projected to the columns from :func:`index_contents`."""
    parts, extract = index_contents(extra_link_predicates)
    return current_pages(fetches, *sorted(parts), extract=extract, keys=keys)


def find_listed_jobs(
    roster: DataFrame,
    pages: DataFrame,
    board_markers: Sequence[str],
    careers_urls: DataFrame | None = None,
) -> DataFrame:
    """Return ``row_id``, ``company`` and ``jobs`` for every roster row that has a website.

    ``jobs`` holds structs of ``title`` and ``job_link``, and is null or empty if there are none.
    If ``careers_urls`` from :func:`find_careers_urls` is passed, ``pages`` can omit the home pages.
    """
    careers_urls = (
        find_careers_urls(roster, pages) if careers_urls is None else careers_urls
    )
    return _with_jobs(roster, careers_urls, pages, board_markers)


def find_careers_urls(roster: DataFrame, pages: DataFrame) -> DataFrame:
    """Materialize the ``careers_url`` linked from each ``website`` found in ``pages``."""
    return _materialize_careers_urls(
        roster,
        pages.select("url_key", first_matching_href(_CAREERS_LINK).alias("href")),
    )


def read_listed_jobs(
    roster: DataFrame, fetches: DataFrame, board_markers: Sequence[str]
) -> DataFrame:
    """Like :func:`find_listed_jobs`, but read usable fetches without indexing every page.

    The first pass parses home page links, and the second parses the careers pages they point to.
    """

    def prefilter_fetches(df: DataFrame, url_column: str) -> DataFrame:
        return apply_bloom_filter(
            fetches, df.select(url_key(url_column).alias("url_key")), "url_key"
        )

    extract = {"href": first_matching_href(_CAREERS_LINK)}
    home_pages = current_pages(
        prefilter_fetches(roster, "website"), "links", extract=extract
    )
    careers_urls = _materialize_careers_urls(roster, home_pages)
    pages = index_pages_with_cards(prefilter_fetches(careers_urls, "careers_url"))
    return _with_jobs(roster, careers_urls, pages, board_markers)


def build_job_rows(companies: DataFrame) -> DataFrame:
    """Return one row per job, or a placeholder with a search link for companies without jobs."""
    search_link = F.concat_ws("", F.lit(PLACEHOLDER_LINK), "company")
    placeholder = _job_row_struct(
        PLACEHOLDER_TITLE, PLACEHOLDER_LOCATION, search_link, PLACEHOLDER_SOURCE
    )
    jobs = F.transform(
        "jobs",
        lambda job: _job_row_struct(
            job["title"], NOT_SPECIFIED, job["job_link"], JOB_SOURCE
        ),
    )
    rows = F.when(size_or_zero("jobs") > 0, jobs).otherwise(F.array(placeholder))
    return explode_to_slots(companies, rows, "row_id", "company").select(
        "row_id", "slot", "company", "title", "location", "job_link", "source"
    )


def _materialize_careers_urls(roster: DataFrame, careers_links: DataFrame) -> DataFrame:
    home_pages = lookup_page(
        roster.select("website").distinct(), "website", careers_links, "inner"
    )
    careers_urls = home_pages.select(
        "website", resolve_url("website", "href").alias("careers_url")
    )
    return materialize(careers_urls, "careers")


def _with_jobs(
    roster: DataFrame,
    careers_urls: DataFrame,
    pages: DataFrame,
    board_markers: Sequence[str],
) -> DataFrame:
    companies = roster.filter(F.isnotnull("website")).select(
        "row_id", "company", "website"
    )
    jobs = _lookup_jobs(
        careers_urls.select("careers_url").distinct(), pages, board_markers
    )
    jobs_by_website = skew_safe_join(careers_urls, jobs, "careers_url", "inner")
    return skew_safe_join(companies, jobs_by_website, "website").select(
        "row_id", "company", "jobs"
    )


def _lookup_jobs(
    careers_urls: DataFrame, pages: DataFrame, board_markers: Sequence[str]
) -> DataFrame:
    careers_url = F.col("careers_url")
    content = pages.select(
        "url_key", filter_links(job_link(EARLY_LINK_FILTER)).alias("links"), "cards"
    )
    board_jobs = F.transform(
        F.slice(
            links_to_postings("links", careers_url, EARLY_LINK_FILTER), 1, CARD_SLOTS
        ),
        lambda posting: _job_struct(posting["link_text"], posting["job_url"]),
    )
    card_jobs = F.transform("cards", lambda text: _job_struct(text, careers_url))
    jobs = F.when(contains_any(careers_url, board_markers), board_jobs).otherwise(
        card_jobs
    )
    return lookup_page(careers_urls, careers_url, content, "inner").select(
        "careers_url", jobs.alias("jobs")
    )


def _job_struct(title: Column, job_link: Column) -> Column:
    return F.struct(title.alias("title"), job_link.alias("job_link"))


def _job_row_struct(
    title: Column | str, location: str, job_link: Column, source: str
) -> Column:
    return F.struct(
        F.lit(title).alias("title"),
        F.lit(location).alias("location"),
        job_link.alias("job_link"),
        F.lit(source).alias("source"),
    )
