"""Tests for site and posting jobs on small synthetic crawls with hand-computed results."""

from __future__ import annotations

import json
from datetime import date

import pytest

from hiretrace.operators import pages
from hiretrace.plans import crawl, exports, models, postings, refresh, reports, roster
from tests.support.odd_rows import CAREERS_LINK
from tests.support.tables import DataFolder, assert_same_rows, at, listing, tuples


def add_site(folder, host, *jobs):
    folder.fetch(f"https://{host}/", f"<h1>{host}</h1>{CAREERS_LINK}")
    folder.fetch(f"https://{host}/careers", listing(*jobs))


def script(*records):
    content = json.dumps([{"@type": "JobPosting", **record} for record in records])
    return f'<script type="application/ld+json">{content}</script>'


@pytest.fixture
def pages_read(spark, monkeypatch):
    """Return an accumulator that counts calls to the link parser."""
    counter, (data_type, parser) = (
        spark.sparkContext.accumulator(0),
        pages._PARTS["links"],
    )
    instrumented_part = (data_type, lambda html: counter.add(1) or parser(html))
    monkeypatch.setitem(pages._PARTS, "links", instrumented_part)
    return counter


def test_catalog_includes_unfetched_postings_and_excludes_navigation_links(
    spark, tmp_path
):
    folder, site = DataFolder(), "https://a.example"
    folder.company("A", site)
    add_site(
        folder,
        "a.example",
        ("Night Baker", "/jobs/1"),
        ("Growth Marketer (Pune, India)", "/jobs/2"),
        ("Sr. Night Baker - Remote", "/jobs/night-baker"),
        ("Head Miller, Mumbai", "/jobs/miller"),
        ("Create a job alert", "/jobs/alerts"),
        ("Older positions", "/jobs?page=2"),
    )
    main_posting = {
        "title": "Night Baker",
        "hiringOrganization": "A Ltd",
        "datePosted": "2025-10-01",
    }
    folder.fetch(f"{site}/jobs/1", script({"title": "Related Job"}, main_posting))
    folder.fetch(f"{site}/jobs/miller", "<h1>Head Miller II</h1>Posted yesterday")
    folder.fetch(f"{site}/jobs/alerts", "<h1>Alerts</h1>")
    assert_same_rows(
        tuples(postings.posting_catalog(spark, folder.write(tmp_path)).drop("row_id")),
        [
            (f"{site}/jobs/1", "Night Baker", "A Ltd", None, date(2025, 10, 1), at()),
            (f"{site}/jobs/2", "Growth Marketer", None, "Pune, India", None, None),
            (f"{site}/jobs/night-baker", "Sr. Night Baker", None, "Remote", None, None),
            (
                f"{site}/jobs/miller",
                "Head Miller II",
                None,
                "Mumbai",
                date(2025, 11, 2),
                at(),
            ),
        ],
    )


def test_structured_postings_accept_huge_numbers_but_reject_nan(spark, tmp_path):
    folder = DataFolder()
    for number in ("1e999", "9" * 5000, "NaN"):
        html = script({"title": "Baker", "pay": 0}).replace(": 0", f": {number}")
        folder.fetch(f"https://a.example/{len(number)}", html)
    result_df = postings.structured_postings(spark, folder.write(tmp_path))
    assert sorted(tuples(result_df.select("fetch_id", "title"))) == [
        (0, "Baker"),
        (1, "Baker"),
    ]


def test_placeholders_are_dead_end_pages_shared_by_distinct_companies(spark, tmp_path):
    folder = DataFolder()
    for n in range(3):
        folder.company(f"Parked {n}", f"www.parked{n}.example")
        folder.fetch(
            f"https://www.parked{n}.example", f"<a href=/buy>Buy parked{n}.example"
        )
    for n in range(3):
        folder.company("One company", f"own{n}.example")
        folder.fetch(f"https://own{n}.example", "Welcome to our only page")
        folder.company(f"Franchise {n}", f"shop{n}.example")
        folder.fetch(f"https://shop{n}.example", CAREERS_LINK)
        folder.fetch(f"https://shop{n}.example/careers")
    result_df = crawl.placeholder_home_pages(spark, folder.write(tmp_path))
    assert sorted(tuples(result_df)) == [(n, n, 3, 0) for n in range(3)]


def test_website_repair_prefers_home_page_over_newer_url_with_query_string(
    spark, tmp_path
):
    folder = DataFolder()
    folder.company("A", "a.example")
    folder.company("B", "b.example")
    folder.fetch("https://www.a.example/")
    folder.fetch("https://www.a.example/?job=9", when=at(days=1))
    folder.fetch("http://b.example/?lang=en")
    result_df = roster.website_repairs(spark, folder.write(tmp_path)).select(
        "suggested_website"
    )
    assert_same_rows(
        tuples(result_df), [("https://www.a.example/",), ("http://b.example/?lang=en",)]
    )


def test_unlisted_sites_count_only_postings_unreachable_from_roster(spark, tmp_path):
    folder = DataFolder()
    known_job = ("Night Baker", "https://a.example/jobs/1")
    folder.company("A", "https://a.example")
    add_site(folder, "a.example", known_job)
    add_site(folder, "www.a.example", ("Pastry Chef", "/jobs/2"))
    add_site(
        folder,
        "eu.a.example",
        known_job,
        ("Miller", "/jobs/3"),
        ("Miller", "/jobs/3#apply"),
    )
    add_site(folder, "mirror.example", known_job)
    careers_url = "https://eu.a.example/careers"
    assert tuples(roster.unlisted_hiring_sites(spark, folder.write(tmp_path))) == [
        (
            "eu.a.example",
            "https://eu.a.example/",
            "eu.a.example",
            careers_url,
            careers_url,
            2,
            1,
        )
    ]


def test_click_depth_on_shared_host_and_link_chain(spark, tmp_path):
    folder = DataFolder()
    jobs_html = listing(("Night Baker", "/jobs/1"), ("Pastry Chef", "/jobs/2"))
    for n in range(200):
        folder.company(None, f"https://hub.example/{n}")
        folder.fetch(
            f"https://hub.example/{n}", listing(("Up", "/")) + jobs_html * (n == 0)
        )
    folder.fetch(
        "https://hub.example/", listing(*(("Down", f"/{n}") for n in range(200)))
    )
    folder.company(None, "https://chain.example/0")
    for n in range(13):
        folder.fetch(
            f"https://chain.example/{n}",
            listing(("On", f"/{n + 1}")) if n < 12 else jobs_html,
        )
    expected = [(n, 2 * bool(n), "https://hub.example/0", 201) for n in range(200)]
    result = tuples(crawl.careers_click_depth(spark, folder.write(tmp_path)))
    assert sorted(result) == [*expected, (200, 12, "https://chain.example/12", 13)]


def test_trial_refresh_parses_only_visited_pages(spark, tmp_path, pages_read):
    folder = DataFolder()
    for n in range(20):
        folder.company(None, f"https://s{n}.example")
        add_site(folder, f"s{n}.example", ("Night Baker", "/jobs/1"))
        folder.fetch(f"https://s{n}.example/jobs/1", "Remote")
    result_df = refresh.trial_roster_refresh(spark, folder.write(tmp_path), limit=2)
    assert result_df.filter("job1_location = 'Remote'").count() == 2
    # Per company: the home page, the job page, and the careers page once for each of three hops.
    assert pages_read.value == 2 * 5


def test_classifier_parses_only_current_and_labelled_pages(spark, tmp_path, pages_read):
    folder = DataFolder()
    for day in range(5):
        home_fetch = folder.fetch("https://a.example", CAREERS_LINK, when=at(days=day))
        error_fetch = folder.fetch(f"https://a.example/{day}", "Not found", status=404)
    for fetch, label in ((home_fetch, "home"), (error_fetch, "error")):
        folder.add(
            "page_labels", fetch_id=fetch["fetch_id"], page_kind=label, labelled_at=at()
        )
    assert models.page_kind_classifier(spark, folder.write(tmp_path)).count() == 1
    assert pages_read.value == 1 + 2


def test_fallback_search_uses_custom_network_root(spark, tmp_path):
    folder = DataFolder()
    root_url = "https://people.example"
    folder.company("A", "https://a.example")
    folder.fetch(
        f"{root_url}/company/a/jobs/", listing(("Night Baker", "/jobs/view/1"))
    )
    data_dir = folder.write(tmp_path)
    assert reports.run_summary(spark, data_dir).first().jobs == 0
    assert reports.run_summary(spark, data_dir, network_root=root_url).first().jobs == 1

    report_names = ["network_fallback_report", "detail_title_report"]
    output = tmp_path / "out"
    cells_df = exports.report_suite_export(
        spark, data_dir, output=str(output), reports=report_names, network_root=root_url
    )
    assert (
        report_names[0],
        1,
        5,
        "job post1 URL",
        f"{root_url}/jobs/view/1",
    ) in tuples(cells_df)
    (methodology_file,) = output.glob("detail_title_report_Methodology/part-*")
    assert methodology_file.read_bytes().startswith(b'"Methodology"\r\n"Every company')
    assert not (output / "ranked_hiring_report").exists()
