"""Reference implementations of the jobs that read only crawl data."""

from __future__ import annotations

import json
import re
from collections import Counter
from contextlib import suppress
from datetime import date, datetime, timedelta
from itertools import groupby

from tests.brute_force.search import (
    DATE_TOKEN,
    WIDE_PLACES,
    deduplicate_by_key,
    job_links,
    find_first_match,
    split,
)
from tests.brute_force.web import host, is_usable, parse_html, resolve, url_key

MONTHS = "|".join(f"{date(2025, month, 1):%B}" for month in range(1, 13))
DATE_PHRASE = re.compile(
    r"\bposted:?\s+(?:on )?(today|yesterday|([0-9]{1,3})\+? (day|week)s? ago"
    rf"|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}} (?:{MONTHS}) [0-9]{{4}})\b",
    re.IGNORECASE,
)


def parsed_pages(tables):
    return [
        (key, f.fetch_id, len(page.links), len(page.text))
        for key, f, page in tables.pages()
    ]


def page_texts(tables):
    return [
        (fetch.fetch_id, key, page.heading, page.text)
        for key, fetch, page in tables.pages()
    ]


def page_links(tables):
    for _, fetch, page in tables.pages():
        yield from (
            (fetch.fetch_id, pos, *link) for pos, link in enumerate(page.links, 1)
        )


def link_targets(tables):
    for key, fetch, page in tables.pages():
        for pos, link in enumerate(page.links, 1):
            target = resolve(key, link.href)
            target_fetch = tables.snapshot.get(url_key(target))
            yield fetch.fetch_id, pos, target, host(
                target
            ), target_fetch and target_fetch.fetch_id


def page_cards(tables):
    for _, fetch, page in tables.pages():
        yield from (
            (fetch.fetch_id, slot, *card) for slot, card in enumerate(page.cards, 1)
        )


def plain_page_extract(tables):
    for row in (row for row in tables.rows("pages") if row.html is not None):
        page, target_count = parse_html(row.html), None
        if (row.url or "").startswith(("http://", "https://")):
            target_count = len(
                {resolve(row.url, link.href) for link in page.links} - {None}
            )
        matches = find_first_match(WIDE_PLACES, page.text), find_first_match(
            DATE_TOKEN, page.text
        )
        yield (
            row.page_id,
            page.heading,
            len(page.text),
            len(page.links),
            target_count,
            *matches,
        )


def _parse_date(text, *formats):
    for fmt in formats:
        with suppress(ValueError):
            return datetime.strptime(text, fmt).date()
    return None


def posting_dates(tables):
    for key, fetch, page in tables.pages():
        if match := DATE_PHRASE.search(page.text):
            days_ago = {"today": 0, "yesterday": 1}.get(match[1].lower())
            if match[2]:
                days_ago = int(match[2]) * (7 if match[3].lower() == "week" else 1)
            posted_date = _parse_date(match[1], "%Y-%m-%d", "%d %B %Y")
            if days_ago is not None:
                posted_date = fetch.fetched_at.date() - timedelta(days_ago)
            age_days = posted_date and (date(2025, 12, 15) - posted_date).days
            yield fetch.fetch_id, key, posted_date, age_days, days_ago is not None


def _get_string_at_path(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def structured_postings(tables):
    for _, fetch, page in tables.pages():
        records = []
        for script in page.root.find("script"):
            if script.attributes.get("type") == "application/ld+json":
                with suppress(ValueError):
                    content = json.loads("".join(script.children))
                    records += content if isinstance(content, list) else [content]
        postings = (
            record
            for record in records
            if _get_string_at_path(record, "@type") == "JobPosting"
        )
        for number, record in enumerate(postings, 1):
            employer = record.get("hiringOrganization")
            location = record.get("jobLocation")
            location = (
                location[0] if isinstance(location, list) and location else location
            )
            date_match = re.match(
                r"\d{4}-\d\d-\d\d", _get_string_at_path(record, "datePosted") or ""
            )
            yield (
                fetch.fetch_id,
                number,
                _get_string_at_path(record, "title"),
                (
                    employer
                    if isinstance(employer, str)
                    else _get_string_at_path(employer, "name")
                ),
                _get_string_at_path(location, "address", "addressLocality"),
                date_match and _parse_date(date_match[0], "%Y-%m-%d"),
            )


def listing_posting_spells(tables):
    for key, fetches in tables.versions.items():
        links_per_fetch = [
            dict(job_links(parse_html(fetch.html).links, key)) for fetch in fetches
        ]
        times = [fetch.fetched_at for fetch in fetches] + [None]
        for url in set().union(*links_per_fetch):
            presence = [url in urls for urls in links_per_fetch]
            runs = (
                list(run)
                for is_listed, run in groupby(
                    range(len(presence)), presence.__getitem__
                )
                if is_listed
            )
            for number, run in enumerate(runs, 1):
                yield key, url, number, times[run[0]], times[run[-1]], len(run), times[
                    run[-1] + 1
                ]


def _iter_sightings(tables):
    for fetch in filter(is_usable, tables.fetches):
        for url, text in job_links(parse_html(fetch.html).links, url_key(fetch.url)):
            yield url, (fetch, text)


def stream_new_postings(tables):
    for url, (fetch, text) in deduplicate_by_key(_iter_sightings(tables)):
        yield (url, fetch.fetched_at, fetch.fetch_id, *split(text))


def stream_posting_followups(tables):
    links = {
        (fetch.fetch_id, url_key(url)): fetch
        for url, (fetch, _) in _iter_sightings(tables)
    }
    for (fetch_id, key), fetch in links.items():
        follow_ups = (
            (request.fetch_id, request.http_status)
            for request in tables.requests.get(key, [])
            if request is not fetch
            and timedelta()
            <= request.fetched_at - fetch.fetched_at
            <= timedelta(hours=1)
        )
        yield (fetch_id, key, *next(follow_ups, (None, None)))


def job_link_texts(tables):
    return Counter(
        text
        for key, _, page in tables.pages()
        for _, text in job_links(page.links, key)
    )


def host_edges(tables):
    url_edges = (
        (key, resolve(key, link.href))
        for key, _, page in tables.pages()
        for link in page.links
    )
    edges = {(host(source), host(target)) for source, target in url_edges}
    return {
        (source, target)
        for source, target in edges
        if source and target and source != target
    }
