"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import functions as F

from hiretrace.functions import companies, csv, dates, postings, text, urls
from hiretrace.rules import TITLE_LOCATIONS
from tests.brute_force import web
from tests.support.tables import evaluate_expression


def check(spark, expression, cases):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, expression, list(cases)), strict=True)
        )
        == cases
    )


def test_url_key(spark):
    cases = {
        " \tHTTPS://WWW.A.example": "https://www.a.example/",
        "https://a.example?Q=1#top#more": "https://a.example/?Q=1",
        "https://a.example//Jobs/ ": "https://a.example//Jobs/ ",
        "https://a.example ": "https://a.example /",
        "Mailto:Jobs@a.example": "Mailto:Jobs@a.example",
        "A.example/?next=HTTP://B": "A.example/?next=HTTP://B",
        "#": "",
        None: None,
    }
    check(spark, urls.url_key("a"), cases)


def test_host(spark):
    cases = {
        "HTTP://Me@A.example:80?x": "me@a.example:80",
        "file:///a": None,
        "a.example": None,
    }
    check(spark, urls.host_of("a"), cases)


def test_resolve_url_matches_urljoin(spark):
    bases = (
        "https://a.example",
        "HTTP://A.example/b/c/d;p?q#f",
        " https://a.example/b/?",
        "http://[a",
    )
    paths = (
        "",
        "g",
        "./g/",
        "/g",
        "/./g/..",
        ".",
        "..",
        "../..",
        "../../../g",
        "g/../h.",
        "..g",
        "a\tb",
    )
    suffixes = ("", "?y/../x", "#s/./x", "?", "#", "?#", "?y#", "?#s", "#s?")
    standalone_hrefs = (
        "//b.example/../j",
        "https://B.example/./j",
        "mailto:jobs@a.example",
        " /g",
        "\n",
        "//a]",
    )
    hrefs = (
        *map("".join, product(paths, suffixes)),
        *standalone_hrefs,
        "http://[job",
        "http://[::1]/j",
        "/[j",
        "/a//b",
    )
    pairs = list(product(bases, hrefs))
    resolved = evaluate_expression(
        spark, urls.resolve_url("a", "b"), *zip(*pairs, strict=True)
    )
    assert dict(zip(pairs, resolved, strict=True)) == {
        pair: web.resolve(*pair) for pair in pairs
    }


def test_resolve_url_normalizes_only_merged_paths_and_base_scheme(spark):
    cases = {
        "x//y//../z?a//b": "https://a.example/b/x/z?a//b",
        "/x//y/./": "https://a.example/x//y/",
        "HTTPS://B.example/x//../?": "https://B.example/x//../",
        "HTTP://B.example/": "HTTP://B.example/",
        None: None,
    }
    check(spark, urls.resolve_url(F.lit("Https://a.example//b/"), "a"), cases)


def test_website_normalization_with_and_without_stripping(spark):
    cases = {
        " \N{NO-BREAK SPACE}": [None, None],
        " a.example ": ["https://a.example", "https://a.example"],
        "http://a.example ": ["http://a.example", "http://a.example "],
        " https://a.example": ["https://a.example", "https://https://a.example"],
        "httpbin.example": ["httpbin.example", "httpbin.example"],
        "HTTP://a.example": ["https://HTTP://a.example", "https://HTTP://a.example"],
    }
    check(
        spark, F.array(companies.site_stripped("a"), companies.site_tested("a")), cases
    )


def test_site_key(spark):
    cases = {
        " HTTP://WWW.A.example/En//?x": "a.example/en",
        "www.www.a": "www.a",
        "N/A#a.b": None,
    }
    check(spark, companies.site_key("a"), cases)


def test_network_slug(spark):
    cases = {
        "https://www.acme.example/x": "acme",
        "https://app.acme.example": "app",
        "https://WWW.acme.example": "WWW",
        "https://https://a.example": "https:",
        "httpbin.example": "",
    }
    check(spark, companies.network_slug("a"), cases)


def test_split_title_and_location(spark):
    cases = {
        "QA Lead – Pune": ["QA Lead", "Pune"],
        "Analyst (Remote)": ["Analyst ()", "Remote"],
        "Analyst, Pune, India": ["Analyst, , India", "Pune"],
        "Remote Tester - Remote": ["Tester", "Remote"],
        "REMOTE Tester - Remote": ["Tester - Remote", "REMOTE"],
        "Usability Lead": ["bility Lead", "Usa"],
        "Remote": ["", "Remote"],
        "Engineer -": ["Engineer -", "Not Mentioned"],
    }
    check(spark, F.array(*postings.split_title_and_location("a")), cases)


def test_whole_word_location(spark):
    cases = {"Usability Lead - Pune": "Pune", "Duke2UK": None, "_uk_": "uk"}
    check(spark, postings.first_whole_location("a", TITLE_LOCATIONS), cases)


def test_extract_date_token(spark):
    cases = {
        "Posted 3 days ago": "Posted 3",
        "Posted: 2025-01-02": "2025",
        "© 2024 Posted today": "2024",
        "composted été": "posted été",
        "Since 2026 or é2025": None,
    }
    check(spark, postings.extract_date_token("a"), cases)


def test_parse_calendar_date(spark):
    cases = {
        "Posted on 7 March 2025": date(2025, 3, 7),
        "posted: 2024-02-29.": date(2024, 2, 29),
        "Posted 2025-02-29": None,
        "Posted today": None,
    }
    check(spark, postings.parse_calendar_date(postings.extract_date_phrase("a")), cases)


def test_contains_any_matches_literal_substrings(spark):
    cases = {"clever.com": True, "leverxco": False, "a+b (c)": True, None: None}
    check(spark, text.contains_any(F.col("a"), ["lever.co", "a+b (c"]), cases)


def test_strip_and_text_key_use_the_same_whitespace_characters(spark):
    padded = f"{text.WHITE_SPACE}A{text.WHITE_SPACE}B{text.WHITE_SPACE}"
    check(
        spark,
        F.array(text.strip("a"), text.text_key("a")),
        {padded: [padded.strip(), "a b"]},
    )


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamp = F.col("a").cast("timestamp")
    parts = (
        dates.utc_date(timestamp),
        dates.week_start(timestamp),
        dates.format_path_timestamp(timestamp),
    )
    cases = {
        "2025-11-02T23:59:59.5Z": "2025-11-02 2025-10-27 2025-11-02_23-59-59.5",
        "1969-12-31T23:00:00Z": "1969-12-31 1969-12-29 1969-12-31_23-00-00",
    }
    check(spark, F.concat_ws(" ", *parts), cases)


def test_large_csv_does_not_cause_regex_stack_overflow(spark):
    csv_text = '"' + 'say ""x"",\n' * 50_000 + '",b\r\n' + "c,d\n" * 50_000
    record_count = F.when(
        csv.is_parseable(F.col("a")), F.size(csv.split_records(F.col("a")))
    )
    assert evaluate_expression(spark, record_count, [csv_text, csv_text + '"']) == [
        50_001,
        None,
    ]
