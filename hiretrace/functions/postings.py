"""Extract a posting's title, location and date from its link text or page text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiretrace.functions.dates import utc_date
from hiretrace.functions.text import (
    SPACE,
    WORD_CHAR,
    literal_alternation,
    empty_to_null,
    strip,
)
from hiretrace.rules import NOT_MENTIONED, TITLE_LOCATIONS

# Characters trimmed from a title after removing its location: space, hyphen, en dash and comma.
_TITLE_SEPARATORS = " -–,"
_LOCATION_LABELS = (
    "Location",
    "Locations",
    "Job location",
    "Standort",
    "Lieu",
    "Ubicación",
    "勤務地",
)
# Standalone years that count as a date token.
_TOKEN_YEARS = ("2024", "2025")
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATE_PHRASE = (
    rf"(?iu)Posted(?<!{WORD_CHAR}Posted):?{SPACE}+(?:on )?"
    r"(today|yesterday|\d{1,3}\+? (?:day|week)s? ago"
    rf"|\d{{4}}-\d\d-\d\d|\d\d? (?:{_MONTHS}) \d{{4}})(?!{WORD_CHAR})"
)


def first_location(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return the first location keyword as written, using a case-insensitive substring match."""
    return F.regexp_substr(text, F.lit(f"(?iu){literal_alternation(keywords)}"))


def first_whole_location(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return the first location keyword that is not adjacent to a letter or digit."""
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{literal_alternation(keywords)})(?![\p{{L}}\p{{N}}])"
    return F.regexp_substr(text, F.lit(pattern))


def is_inside_word(text: Column | str, location: Column | str) -> Column:
    """Check whether the first occurrence of ``location`` is adjacent to a letter or digit."""
    start = F.position(location, text)
    prev_char = F.when(start > 1, F.substr(text, start - 1, F.lit(1)))
    next_char = F.substr(text, start + F.length(location), F.lit(1))
    return F.concat_ws("", prev_char, next_char).rlike(r"[\p{L}\p{N}]")


def remove_location(text: Column, location: Column) -> Column:
    """Remove all exact matches of ``location``. A null location leaves the text unchanged."""
    return F.coalesce(
        F.btrim(F.replace(text, location), F.lit(_TITLE_SEPARATORS)), text
    )


def split_trailing_location(
    text: Column, keywords: Sequence[str]
) -> tuple[Column, Column]:
    """Split text into its leading part and a trailing location, such as 'Pune, India'."""
    keyword_pattern = f"(?:{literal_alternation(keywords)})"
    suffix_pattern = rf"(?iu)(?<=[^ (,–-])[ (,–-]++({keyword_pattern}(?:[ ,–-]++{keyword_pattern})*+)\)?\z"
    return F.regexp_replace(text, suffix_pattern, ""), empty_to_null(
        F.regexp_extract(text, suffix_pattern, 1)
    )


def split_title_and_location(link_text: str = "link_text") -> tuple[Column, Column]:
    """Split link text into the ``title`` and ``location`` columns used by the main search."""
    location = first_location(link_text, TITLE_LOCATIONS)
    return (
        remove_location(F.col(link_text), location).alias("title"),
        F.coalesce(location, F.lit(NOT_MENTIONED)).alias("location"),
    )


def extract_labelled_location(page_lines: Column | str) -> Column:
    """Extract the field value after a page's first location label, such as 'Location:'."""
    pattern = rf"(?imu)^(?:{literal_alternation(_LOCATION_LABELS)}){SPACE}*[:：]{SPACE}*([^\n·•|]+)"
    return empty_to_null(strip(F.regexp_extract(page_lines, pattern, 1)))


def extract_location_fields(page_lines: Column | str) -> Column:
    """Extract all location field values from a page known to be a job posting.

    Unlike :func:`extract_labelled_location`, this also matches city fields and labels on their own
    line without a colon. On other pages, such a line is usually a column header.
    """
    labels = literal_alternation(
        (*_LOCATION_LABELS, "City", "Work location", "Place of work", "Arbeitsort")
    )
    label_pattern = rf"(?:{labels}){SPACE}*[:：]{SPACE}*|(?:(?:job |work )?location|city)\n(?![:：])"
    values = F.regexp_extract_all(
        page_lines, F.lit(rf"(?imu)^(?:{label_pattern})([^\n·•|]+)")
    )
    return F.array_remove(F.transform(values, lambda value: strip(value)), "")


def page_title() -> Column:
    """Extract the job title from a page's ``heading`` and ``page_lines``.

    The first line is the HTML title, which ends in the site name. If the heading is missing or
    equals that site name, fall back to the rest of the line; otherwise use the heading.
    """
    title_pattern = r"^([^\n]+) (?:[|–-]|at) ([^\n]+)"
    job_title, site_name = (
        F.regexp_extract("page_lines", title_pattern, group) for group in (1, 2)
    )
    return F.coalesce(
        F.nullif(empty_to_null("heading"), site_name), empty_to_null(job_title)
    )


def extract_date_token(text: Column | str) -> Column:
    """Extract the first 'Posted <word>' or standalone recent year, as written."""
    year_pattern = rf"(?:{literal_alternation(_TOKEN_YEARS)})(?<!{WORD_CHAR}\d{{4}})(?!{WORD_CHAR})"
    return F.regexp_substr(
        text, F.lit(f"(?iu)Posted{SPACE}*+{WORD_CHAR}++|{year_pattern}")
    )


def extract_date_phrase(text: Column | str) -> Column:
    """Extract and lowercase the first date phrase that follows 'Posted', such as '3 days ago'."""
    return F.lower(F.regexp_extract(text, _DATE_PHRASE, 1))


def parse_days_ago(phrase: Column) -> Column:
    """Parse a relative :func:`extract_date_phrase` result as days ago; null for absolute dates."""
    amount = F.regexp_extract(phrase, r"^\d+", 0).try_cast("int")
    return (
        F.when(phrase == "today", 0)
        .when(phrase == "yesterday", 1)
        .when(phrase.rlike(" days? ago"), amount)
        .when(phrase.rlike(" weeks? ago"), amount * 7)
    )


def parse_calendar_date(phrase: Column) -> Column:
    """Parse a date such as '2025-09-20' or '20 september 2025', returning null if invalid."""
    parts = F.split(phrase, " ")
    month = F.find_in_set(F.get(parts, 1), F.lit(_MONTHS.lower().replace("|", ",")))
    date_str = F.when(phrase.rlike(r"^\d{4}-\d\d-\d\d\z"), phrase).when(
        phrase.rlike(r"^\d\d? \p{L}+ \d{4}\z"),
        F.concat_ws("-", parts[2], month, parts[0]),
    )
    return F.when(~date_str.startswith("0000"), date_str.try_cast("date"))


def posted_on(phrase: Column, fetched_at: Column | str) -> Column:
    """Resolve an :func:`extract_date_phrase` result to a date, relative to ``fetched_at``."""
    return F.coalesce(
        F.date_sub(utc_date(fetched_at), parse_days_ago(phrase)),
        parse_calendar_date(phrase),
    )


def parse_json_ld_postings(json_records: Column | str) -> Column:
    """Extract ``title``, ``employer``, ``locality`` and ``posted_on`` from JSON-LD job postings."""

    def extract_fields(record: Column) -> Column:
        employer_paths = ("$.hiringOrganization", "$.hiringOrganization.name")
        locality_paths = (
            f"$.jobLocation{index}.address.addressLocality" for index in ("", "[0]")
        )
        date_str = F.regexp_extract(
            _json_string(record, "$.datePosted"), r"^\d{4}-\d\d-\d\d", 0
        )
        return F.struct(
            _json_string(record, "$.title").alias("title"),
            _json_string(record, *employer_paths).alias("employer"),
            _json_string(record, *locality_paths).alias("locality"),
            parse_calendar_date(date_str).alias("posted_on"),
        )

    records = F.transform(json_records, F.try_parse_json)
    postings = F.filter(
        records, lambda record: _json_string(record, "$['@type']") == "JobPosting"
    )
    return F.transform(postings, extract_fields)


def _json_string(record: Column, *paths: str) -> Column:
    """Return the first string value found at the given JSON paths."""
    values = (F.try_variant_get(record, path, "variant") for path in paths)
    strings = (
        F.when(F.schema_of_variant(value) == "STRING", value) for value in values
    )
    return F.coalesce(*strings).cast("string")
