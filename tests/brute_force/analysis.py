"""Reference implementations of the jobs that aggregate, audit and extend main search results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from tests.brute_force import pages
from tests.brute_force.search import (
    FOUR_WORDS,
    TITLE_PLACES,
    deduplicate_by_key,
    has,
    has_denied_phrase,
    job_links,
    find_first_match,
    listed,
    main_search,
    discover_main_listing,
    network_url,
    on_network,
    site_key,
    site_tested,
    slug,
    split,
)
from tests.brute_force.web import group_by, host, is_usable, latest, resolve, url_key


def normalize_text(text):
    return " ".join(text.lower().split())


def stale_roster_jobs(tables):
    for row in tables.roster:
        for slot in (1, 2, 3):
            if url := getattr(row, f"job{slot}_url"):
                last_fetch = latest(tables.requests.get(url_key(url), []))
                states = {
                    "listed": url_key(url)
                    in {url_key(job_url) for job_url, _ in listed(tables, row)},
                    "gone": last_fetch and last_fetch.http_status in (404, 410),
                    "unlisted": tables.page(url),
                    "unknown": True,
                }
                is_retained = slot > len(main_search(tables, row)[1])
                yield row.row_id, slot, url, next(
                    filter(states.get, states)
                ), is_retained


def _find_cross_site_groups(rows, key):
    for value, group in group_by(filter(site_key, rows), key).items():
        if (
            value is not None
            and (site_count := len({site_key(row) for row in group})) > 1
        ):
            yield group, (value, site_count, len(group), group[0].row_id)


def network_slug_collisions(tables):
    for (row, *_), summary in _find_cross_site_groups(tables.roster, slug):
        yield (
            *summary,
            bool(tables.page(network_url(row))),
            len(on_network(tables, row)),
        )


def shared_listing_pages(tables):
    for rows, summary in _find_cross_site_groups(
        tables.roster, lambda r: url_key(discover_main_listing(tables, r).listing_url)
    ):
        posting_count = sum(len(listed(tables, row)[:3]) for row in rows)
        yield (*summary, summary[0] in tables.snapshot, posting_count)


def discovery_funnel(tables):
    totals = defaultdict(lambda: [0] * 7, {("all", None, None): [0] * 7})
    for row in tables.roster:
        discovery = discover_main_listing(tables, row)
        site_jobs = listed(tables, row)
        stages = (
            True,
            discovery.site,
            tables.page(discovery.site),
            discovery.found_by,
            tables.page(discovery.listing_url),
        )
        groups = [("all", None, None), ("sector", row.sector, None)]
        for group in (*groups, ("sector_country", row.sector, row.country)):
            for i, reached in enumerate(
                (*stages, site_jobs, not site_jobs and on_network(tables, row))
            ):
                totals[group][i] += bool(reached)
    return [(*group, *counts) for group, counts in totals.items()]


def job_board_share(tables):
    def detect_board(row):
        url = discover_main_listing(tables, row).listing_url.lower()
        markers = sorted(
            (-len(marker), marker) for marker in tables.boards if marker in url
        )
        return tables.boards[markers[0][1]] if markers else "(none)"

    rows = [
        row
        for row in tables.roster
        if discover_main_listing(tables, row).listing_url is not None
    ]
    for name, group in group_by(rows, detect_board).items():
        counts = [len(listed(tables, row)) for row in group]
        yield name, len(group), sum(map(bool, counts)), sum(counts), len(group) / len(
            rows
        )


def unlisted_job_boards(tables):
    edges = set()
    for discovery in (discover_main_listing(tables, row) for row in tables.roster):
        for page_url in (discovery.site, discovery.careers_url):
            edges |= {
                (host(discovery.site), resolve(page_url, a.href))
                for a in tables.links(page_url)
            }
    candidates = (
        (site, target)
        for site, target in edges
        if host(target) not in (None, site)
        and not any(marker in target.lower() for marker in tables.boards)
        and job_links(tables.links(target), url_key(target))
    )
    for board, links in group_by(candidates, lambda edge: host(edge[1])).items():
        sites = {site for site, _ in links} - {None}
        keys = {url_key(url) for _, url in links}
        if len(sites) > 1 and len(keys) > 1:
            yield board, len(sites), len(keys), min(keys)


def job_link_rejections(tables):
    for row in tables.roster:
        listing_url = discover_main_listing(tables, row).listing_url
        counts, seen = [0] * 7, set()
        for link in tables.links(listing_url):
            url = resolve(listing_url, link.href)
            violations = [
                len(link.spaced) < 6,
                has_denied_phrase(link.spaced),
                not has(FOUR_WORDS, link.href),
            ]
            reason = [
                *violations,
                url is None,
                url in seen,
                len(seen) >= 3,
                True,
            ].index(True)
            counts[reason] += 1
            seen |= {url} if reason > 4 else set()
        if tables.page(listing_url):
            yield (row.row_id, sum(counts), *counts)


def _iter_postings(tables):
    for row in tables.roster:
        yield from (
            (row, slot, *job) for slot, job in enumerate(listed(tables, row), 1)
        )


def location_match_audit(tables):
    for row, slot, _, text in _iter_postings(tables):
        if match := re.search(TITLE_PLACES, text, re.IGNORECASE):
            if any(
                map(str.isalnum, text[: match.start()][-1:] + text[match.end() :][:1])
            ):
                whole_word_match = find_first_match(
                    rf"(?<![^\W_])(?:{TITLE_PLACES})(?![^\W_])", text, None
                )
                yield (row.row_id, slot, text, *split(text), whole_word_match)


def dead_posting_links(tables):
    for row, slot, url, _ in _iter_postings(tables):
        last_fetch = latest(tables.requests.get(url_key(url), []))
        page = tables.snapshot.get(url_key(url))
        if last_fetch and not is_usable(last_fetch):
            failure = (
                last_fetch.fetched_at,
                last_fetch.http_status,
                last_fetch.error_kind,
            )
            yield (row.row_id, slot, url, *failure, page and page.fetched_at)


def _count_by_sector(tables, label_fn):
    for sector, postings in group_by(
        _iter_postings(tables), lambda posting: posting[0].sector
    ).items():
        yield sector, [
            (
                value,
                len({site_key(p[0]) for p in group} - {None}),
                len({p[2] for p in group}),
            )
            for value, group in group_by(
                postings, lambda posting: label_fn(posting[3])
            ).items()
        ]


def hiring_by_location(tables):
    def extract_location(text):
        return (
            split(text)[1]
            .lower()
            .replace("on site", "on-site")
            .replace("bangalore", "bengaluru")
        )

    for sector, locations in _count_by_sector(tables, extract_location):
        total = sum(postings for _, _, postings in locations)
        yield from (
            (name, sector, jobs, sites, jobs / total) for name, sites, jobs in locations
        )


def top_titles_by_sector(tables):
    for sector, titles in _count_by_sector(
        tables, lambda text: normalize_text(split(text)[0])
    ):
        top_titles = sorted(
            (t for t in titles if t[0]), key=lambda t: (-t[1], -t[2], t[0])
        )[:10]
        yield from ((sector, rank, *title) for rank, title in enumerate(top_titles, 1))


def site_network_overlap(tables):
    for row in tables.roster:
        site_counts, network_counts = (
            Counter(
                title
                for title, _ in {
                    (normalize_text(split(text)[0]), url) for url, text in jobs
                }
            )
            for jobs in (listed(tables, row), on_network(tables, row))
        )
        for title in filter(None, site_counts + network_counts):
            seen_on = (
                "network"
                if not site_counts[title]
                else "both" if network_counts[title] else "site"
            )
            yield row.row_id, title, site_counts[title], network_counts[title], seen_on


def crawl_frontier(tables):
    stages = ("home", "probe", "careers", "listing", "network")
    candidates = []
    for row in tables.roster:
        discovery = discover_main_listing(tables, row)
        should_probe = tables.page(discovery.site) and discovery.careers_url is None
        probes = [
            discovery.site.rstrip("/") + path
            for path in ("/careers", "/jobs")
            if should_probe
        ]
        network_urls = [] if listed(tables, row) else [network_url(row)]
        urls_by_stage = (
            [discovery.site],
            probes,
            [discovery.careers_url],
            [discovery.listing_url],
            network_urls,
        )
        for stage, urls in enumerate(urls_by_stage):
            candidates += [(url_key(url), stage, row.row_id) for url in urls if url]
    for key, group in group_by(candidates, lambda candidate: candidate[0]).items():
        if key.startswith(("http://", "https://")) and key not in tables.requests:
            row_ids = {row_id for _, _, row_id in group}
            yield key, stages[min(group)[1]], len(row_ids), min(row_ids)


def recrawl_schedule(tables):
    start, used_keys = datetime(2025, 12, 15, tzinfo=UTC), set()
    for row in tables.roster:
        discovery = discover_main_listing(tables, row)
        used_keys |= set(
            map(
                url_key,
                (
                    discovery.site,
                    network_url(row),
                    discovery.careers_url,
                    discovery.listing_url,
                ),
            )
        )
    pages = sorted(
        (tables.snapshot[key].fetched_at, key)
        for key in used_keys & tables.snapshot.keys()
    )
    stale_pages = (page for page in pages if start - page[0] > timedelta(days=14))
    for page_host, queue in group_by(stale_pages, lambda page: host(page[1])).items():
        for i, (fetched_at, key) in enumerate(queue):
            yield key, page_host, fetched_at, i + 1, start + i * timedelta(seconds=1.5)


def careers_click_depth(tables):
    def is_listing(key):
        return len({url_key(url) for url, _ in job_links(tables.links(key), key)}) > 1

    for row in (row for row in tables.roster if tables.page(site_tested(row))):
        home_key = url_key(site_tested(row))
        depths, queue = {home_key: 0}, [home_key]
        for key in queue:
            for link in (
                tables.links(key) if host(key) and host(key) == host(home_key) else []
            ):
                target = url_key(resolve(key, link.href))
                if target in tables.snapshot and target not in depths:
                    depths[target] = depths[key] + 1
                    queue.append(target)
        nearest = min(
            ((depths[key], key) for key in depths if is_listing(key)),
            default=(None, None),
        )
        yield (row.row_id, *nearest, len(depths))


def paginated_postings(tables):
    for row in tables.roster:
        key, visited, postings = (
            url_key(discover_main_listing(tables, row).listing_url),
            [],
            [],
        )
        while key in tables.snapshot and key not in visited:
            visited.append(key)
            postings += [
                (url, (len(visited), text))
                for url, text in job_links(tables.links(key), key)
            ]
            next_links = [
                a
                for a in tables.links(key)
                if a.spaced.lower() in ("next", "next page")
            ]
            key = url_key(resolve(key, next_links[0].href)) if next_links else None
        for slot, (url, (page_no, text)) in enumerate(deduplicate_by_key(postings), 1):
            yield (row.row_id, slot, page_no, url, *split(text))


def unlisted_hiring_sites(tables):
    roster_hosts = {
        (site_key(row) or "/").split("/")[0] or None for row in tables.roster
    }
    known_jobs = {
        url_key(url) for row in tables.roster for url, _ in listed(tables, row)
    }
    home_pages = (
        f
        for key, f in tables.snapshot.items()
        if re.fullmatch(r"[a-z]+://[^/?]+/", key)
    )
    for hostname, fetches in group_by(
        home_pages, lambda fetch: host(fetch.url)
    ).items():
        row = SimpleNamespace(website=url_key(latest(fetches).url))
        discovery = discover_main_listing(tables, row)
        jobs = {url_key(url) for url, _ in listed(tables, row)}
        if hostname.removeprefix("www.") not in roster_hosts and jobs - known_jobs:
            headings = (h1.tight() for h1 in tables.page(row.website).root.find("h1"))
            site = hostname, row.website, next(headings, "Not specified")
            yield (
                *site,
                discovery.careers_url,
                discovery.listing_url,
                len(jobs),
                len(jobs - known_jobs),
            )
