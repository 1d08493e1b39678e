"""The search for one company at a time, and the reports made from it."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from typing import NamedTuple

from tests.brute_force.web import InMemoryTables, resolve

NETWORK = "https://www.worknet.example"
PAGE_PLACES = "Remote|Hybrid|On-site|On site|India|USA|UK"
TITLE_PLACES = f"{PAGE_PLACES}|Bengaluru|Bangalore|Mumbai|Delhi|Pune|Hyderabad|Chennai|Singapore|Australia"
WIDE_PLACES = f"{PAGE_PLACES}|Sydney|Melbourne"
DATE_TOKEN = r"Posted\s*\w+|\b202[45]\b"
DATED = ("url", "title", "location", "date")
UNDATED = ("title", "url", "location")


class DiscoveryResult(NamedTuple):
    site: str | None
    careers_url: str | None = None
    found_by: str | None = None
    listing_url: str | None = None
    listing_by: str | None = None


def has(pattern, text):
    return bool(re.search(pattern, text.lower()))


def find_first_match(pattern, text, default=""):
    return next(iter(re.findall(pattern, text, re.IGNORECASE)), default)


def name_key(row):
    return None if row.company is None else row.company.strip().lower()


def site_stripped(row):
    bare = (row.website or "").strip()
    return (bare if bare[:4] == "http" else f"https://{bare}") if bare else None


def site_tested(row):
    if site_stripped(row) is None or row.website[:4] == "http":
        return site_stripped(row) and row.website
    return f"https://{row.website.strip()}"


def site_key(row):
    bare = re.sub("^https?://", "", (row.website or "").strip().lower()).removeprefix(
        "www."
    )
    key = re.split("[?#]", bare)[0].rstrip("/")
    return key if "." in key else None


def slug(row):
    authority = re.split("[/?#]", site_tested(row).partition("://")[2])[0]
    return authority.replace("www.", "").partition(".")[0]


def network_url(row):
    return site_tested(row) and f"{NETWORK}/company/{slug(row)}/jobs/"


def discover_listing(tables, site, looks_at, paths, calls):
    def first(address, test):
        return next(
            (resolve(address, a.href) for a in tables.links(address) if test(a)), None
        )

    def best(options):
        return next(((url, by) for by, url in options if url is not None), (None, None))

    if not tables.page(site):
        return DiscoveryResult(site)
    linked = first(
        site, lambda a: any(has("career|jobs|join|hiring", t) for t in looks_at(a))
    )
    probes = [site.rstrip("/") + path for path in paths]
    careers, found_by = best(
        [("link", linked), *(("probe", p) for p in probes if tables.page(p))]
    )
    call = first(careers, lambda a: has(calls, a.tight))
    board = first(
        careers, lambda a: any(marker in a.href.lower() for marker in tables.boards)
    )
    return DiscoveryResult(
        site,
        careers,
        found_by,
        *best([("call", call), ("board", board), ("same", careers)]),
    )


def discover_main_listing(tables, row):
    return discover_listing(
        tables, site_tested(row), lambda a: [a.tight], ["/careers", "/jobs"], "(?!)"
    )


def discover_broad_listing(tables, site, calls="open positions|view jobs|see openings"):
    paths = ["/careers", "/jobs", "/join-us"]
    return discover_listing(tables, site, lambda a: [a.tight, a.href], paths, calls)


def has_denied_phrase(text):
    phrases = (
        "our open positions|job openings|job opportunities|frequently asked questions"
    )
    return has(f"{phrases}|privacy|terms|about", text)


def job_links(links, base):
    """Address and spaced text of the main search's job links, repeats included."""
    titled = (
        a for a in links if len(a.spaced) >= 6 and not has_denied_phrase(a.spaced)
    )
    found = (
        (resolve(base, a.href), a.spaced) for a in titled if has(FOUR_WORDS, a.href)
    )
    return [(url, text) for url, text in found if url is not None]


THREE_WORDS = "job|opening|position"
FOUR_WORDS = "job|opening|position|req"


def deduplicate_by_key(pairs):
    kept = {}
    for key, value in pairs:
        kept.setdefault(key, value)
    kept.pop(None, None)
    return list(kept.items())


def split(text):
    place = find_first_match(TITLE_PLACES, text)
    return (
        ("".join(text.split(place)).strip(" -–,"), place)
        if place
        else (text, "Not Mentioned")
    )


def listed(tables, row):
    listing = discover_main_listing(tables, row).listing_url
    return deduplicate_by_key(job_links(tables.links(listing), listing))


def candidates(tables, way, shortest, wanted=THREE_WORDS, unwanted="(?!)"):
    links = (a for a in tables.links(way.listing_url) if len(a.tight) >= shortest)
    kept = (a for a in links if has(wanted, a.href) and not has(unwanted, a.href))
    return deduplicate_by_key((resolve(way.listing_url, a.href), a.tight) for a in kept)


def get_strict_candidates(tables, way):
    return candidates(tables, way, 9, unwanted="privacy|blog|about")


def live(tables, found, places=WIDE_PLACES, unknown=""):
    pages = ((url, title, tables.page(url)) for url, title in found)
    return [
        (
            url,
            title,
            find_first_match(places, page.text, unknown),
            find_first_match(DATE_TOKEN, page.text),
        )
        for url, title, page in pages
        if page
    ]


def on_network(
    tables, row, is_title=lambda text: len(text) >= 6 and not has_denied_phrase(text)
):
    links = (a for a in tables.links(network_url(row)) if "/jobs/view/" in a.href)
    found = ((resolve(NETWORK, a.href), a.tight) for a in links if is_title(a.tight))
    return [(url, title) for url, title in found if url is not None]


def cells(row, way, jobs, fields=DATED, slots=3):
    """A report row: the run's values over the roster's."""
    new = {"careers_url": way.careers_url, "listing_url": way.listing_url}
    for slot in range(1, slots + 1):
        job = dict(zip(DATED, jobs[slot - 1], strict=True)) if slot <= len(jobs) else {}
        new |= {f"job{slot}_{name}": job.get(name) for name in fields}
    merged = (
        getattr(row, name, None) if value is None else value
        for name, value in new.items()
    )
    return (row.row_id, row.company, row.website, *merged)


def stage(way, jobs):
    """0 without a site, 1 without a careers page, 2 without jobs, 3 with them."""
    return sum((way.site is not None, way.careers_url is not None, bool(jobs)))


def apply_pinned_outcome(tables, row, jobs, status, rank):
    pin = tables.pins.get(name_key(row))
    if pin and (jobs or not pin.needs_jobs):
        return (
            status if pin.forced_status is None else pin.forced_status
        ), pin.pin_rank
    return status, rank


def main_search(tables, row):
    own = [(url, *split(text)) for url, text in listed(tables, row)]
    jobs = own or [
        (url, title, "Not Mentioned") for url, title in on_network(tables, row)
    ]
    return discover_main_listing(tables, row), [
        (*job, "December 2025") for job in jobs[:3]
    ]


def get_main_outcome(tables, row, way, jobs):
    located = all(job[2] != "Not Mentioned" for job in jobs)
    ranks = {0: 7 if way.careers_url is not None else 8}
    ranks |= {3: 2, 2: 3, 1: 4} if located else {3: 5, 2: 6, 1: 6}
    return apply_pinned_outcome(tables, row, [], None, ranks[len(jobs)])[1], (
        "Found" if jobs else "Not Found"
    )


def detail_search(tables, row):
    way = discover_broad_listing(tables, site_stripped(row))
    jobs = live(
        tables, get_strict_candidates(tables, way)[:3], PAGE_PLACES, "Not specified"
    )
    return way, [(url, tables.page(url).heading, *rest) for url, _, *rest in jobs]


def seven_search(tables, row):
    way = discover_broad_listing(tables, site_stripped(row))
    places = f"{PAGE_PLACES}|Sydney"
    return (
        way,
        live(tables, get_strict_candidates(tables, way), places, "Not specified")[:7],
    )


def dated_search(tables, row):
    way = discover_broad_listing(tables, site_stripped(row))
    return way, live(tables, get_strict_candidates(tables, way))[:3]


def staged_search(tables, row, places=PAGE_PLACES):
    way = discover_broad_listing(tables, site_tested(row), "open positions|view jobs")
    jobs = live(tables, candidates(tables, way, 9), places, "Not Defined")
    return way, [(*job[:3], "Not Defined") for job in jobs[:3]]


def pinned_search(tables, row):
    return staged_search(tables, row, f"{PAGE_PLACES}|Sydney")


def presence_search(tables, row):
    way = discover_broad_listing(tables, site_tested(row))
    jobs = candidates(tables, way, 6, FOUR_WORDS, "privacy|terms|about|blog|login")
    return way, [(*job, "Not Defined", "Not Defined") for job in jobs[:3]]


def fallback_search(tables, row):
    way = discover_broad_listing(tables, site_tested(row))
    jobs = candidates(tables, way, 7, FOUR_WORDS) or on_network(tables, row, bool)
    return way, [(*job, "Not Defined", "Not Defined") for job in jobs[:3]]


def search_roster(tables, search):
    return [(row, *search(tables, row)) for row in tables.roster]


def ranked_hiring_report(tables):
    for row, way, jobs in search_roster(tables, main_search):
        rank, status = get_main_outcome(tables, row, way, jobs)
        yield (*cells(row, way, jobs), status, rank)


def stream_hiring_status(tables):
    for row, way, jobs in search_roster(tables, main_search):
        rank, status = get_main_outcome(tables, row, way, jobs)
        yield row.row_id, way.careers_url, way.listing_url, len(jobs), status, rank


indexed_hiring_status = stream_hiring_status


def run_summary(tables):
    counts = [len(jobs) for _, _, jobs in search_roster(tables, main_search)]
    yield len(counts), len(counts) - counts.count(0), counts.count(0), sum(counts)


def spreadsheet_report_export(tables):
    report = sorted(ranked_hiring_report(tables), key=lambda row: (row[-1], row[0]))
    for line_no, (_, company, website, *pages_and_jobs, status, _) in enumerate(
        report, 1
    ):
        yield (
            line_no,
            *(cell or None for cell in (company, website, status, *pages_and_jobs)),
        )


def hiring_rank_backfill(tables):
    ranks = {}
    for month in (10, 11, 12):
        cut_off = datetime(2025, month, 15, tzinfo=UTC)
        then = InMemoryTables(
            tables.data_dir, lambda fetch, end=cut_off: fetch.fetched_at < end
        )
        for row_id, _, _, jobs, status, rank in stream_hiring_status(then):
            change = rank - ranks[row_id] if row_id in ranks else None
            ranks[row_id] = rank
            yield row_id, cut_off.date(), status, jobs, rank, change


def long_job_list(tables):
    plain = InMemoryTables(tables.data_dir, lambda fetch: fetch.http_status == 200)
    markers = [
        board.marker for board in tables.rows("job_boards") if board.in_early_list
    ]
    for row in (row for row in tables.roster if row.website is not None):
        hrefs = (a.href for a in plain.links(row.website))
        leads = [
            href
            for href in hrefs
            if has("career|jobs|join-us|work-with-us|openings", href)
        ]
        careers = resolve(row.website, leads[0]) if leads else None
        page, jobs = plain.page(careers), []
        if page and any(marker in careers for marker in markers):
            links = (a for a in page.links if len(a.tight) > 5 and has("job", a.href))
            jobs = [
                (a.tight, url)
                for a in links
                if (url := resolve(careers, a.href)) is not None
            ]
        elif page:
            jobs = [(text, careers) for _, text in page.cards]
        search_link = f"https://www.indeed.com/jobs?q={row.company or ''}"
        lines = [
            (title, "Not specified", url, "Career Page") for title, url in jobs[:3]
        ]
        lines = lines or [("Jobs on Indeed", "Check link", search_link, "Indeed")]
        yield from (
            (row.row_id, slot, row.company, *line) for slot, line in enumerate(lines, 1)
        )


def _build_undated_report(tables, search, slots, *run_id):
    labels = ("Invalid website", "No careers page", "No jobs found", "Success")
    for row, way, jobs in search_roster(tables, search):
        yield (
            *run_id,
            *cells(row, way, jobs, UNDATED, slots),
            labels[stage(way, jobs)],
        )


def detail_title_report(tables):
    return _build_undated_report(tables, detail_search, 3)


def seven_slot_run_report(tables):
    return _build_undated_report(tables, seven_search, 7, "2025-12-15_00-00-00")


def three_slot_run_report(tables):
    return _build_undated_report(tables, dated_search, 3, "20251215_000000")


def dated_roster_refresh(tables):
    labels = (
        "Invalid Website",
        "No Career Page",
        "Career page but no jobs",
        "Jobs Found",
    )
    for row, way, jobs in search_roster(tables, dated_search):
        yield (
            *cells(row, way, jobs),
            labels[stage(way, jobs)],
            (5, 4, 3, 1)[stage(way, jobs)],
        )


_STAGED_LABELS = ("Invalid", "No Career Page", "Career page but no jobs", "Job Found")


def staged_roster_refresh(tables):
    for row, way, jobs in search_roster(tables, staged_search):
        yield (*cells(row, way, jobs), _STAGED_LABELS[stage(way, jobs)])


def _refresh_due_rows(tables, refreshed, is_due):
    for row, new in zip(tables.roster, refreshed, strict=True):
        old = (*cells(row, DiscoveryResult(None), []), row.scraping_status)
        yield (*new[: len(old)], True) if is_due(row) else (*old, False)


def trial_roster_refresh(tables):
    first_ids = {row.row_id for row in tables.roster[:50]}
    return _refresh_due_rows(
        tables, dated_roster_refresh(tables), lambda r: r.row_id in first_ids
    )


def resumed_roster_refresh(tables):
    refreshed = staged_roster_refresh(tables)
    return _refresh_due_rows(
        tables, refreshed, lambda row: not (row.scraping_status or "").strip()
    )


def pinned_outcome_report(tables):
    for row, way, jobs in search_roster(tables, pinned_search):
        reached = stage(way, jobs)
        verdict = apply_pinned_outcome(
            tables, row, jobs, _STAGED_LABELS[reached], 6 - reached
        )
        yield (*cells(row, way, jobs), *verdict)


def _build_network_report(tables, search, marks_presence):
    for row, way, jobs in search_roster(tables, search):
        is_present = marks_presence and tables.page(network_url(row))
        rank = 3 if jobs else 4 if is_present else 5
        status = {3: "Job Found", 4: "Jobs on LinkedIn", 5: "No Jobs Found"}[rank]
        found = "Found" if rank < 5 else "Not Found"
        yield (
            *cells(row, way, jobs),
            found,
            *apply_pinned_outcome(tables, row, jobs, status, rank),
        )


def network_presence_report(tables):
    return _build_network_report(tables, presence_search, True)


def network_fallback_report(tables):
    return _build_network_report(tables, fallback_search, False)


def report_suite_export(tables):
    def wide(pages, job, *statuses, slots=3):
        jobs = [
            name.replace("#", str(slot + 1)) for slot in range(slots) for name in job
        ]
        return ["Startup", "Website URL", *pages, *jobs, *statuses]

    pages = ["Careers Page URL", "Job listings page URL"]
    status = "Scraping Status"
    job = ["job post# URL", "job post# title", "Job # Location", "Job # Post Date"]
    undated = (
        ["Careers Page", "Job Listings Page"],
        ["Job # Title", "Job # URL", job[2]],
        status,
    )
    dated = [pages[0], "Job Listings Page URL"], [
        "Job Post # URL",
        "Job Post # Title",
        *job[2:],
    ]
    # Each report's headers, its first written column, and whether it ends in a rank to sort by.
    layouts = {
        spreadsheet_report_export: (wide(["Job Status", *pages], job), 1, False),
        long_job_list: (
            ["Company", "Job Title", "Location", "Job Link", "Source"],
            2,
            False,
        ),
        detail_title_report: (wide(*undated), 1, False),
        seven_slot_run_report: (wide(*undated, slots=7), 2, False),
        three_slot_run_report: (wide(*undated), 2, False),
        dated_roster_refresh: (wide(*dated, status), 1, True),
        staged_roster_refresh: (wide(pages, job, status), 1, False),
        pinned_outcome_report: (wide(pages, job, status), 1, True),
        network_presence_report: (wide(pages, job, "Job Status", status), 1, True),
        network_fallback_report: (wide(pages, job, "Job Status", status), 1, True),
    }
    for report, (headers, first, is_ranked) in layouts.items():
        name = report.__name__.replace(
            "spreadsheet_report_export", "ranked_hiring_report"
        )
        rows = sorted(
            report(tables), key=lambda row: (is_ranked and row[-1], row[:first])
        )
        for line_no, row in enumerate(rows, 1):
            cells = enumerate(zip(headers, row[first:]), 1)
            yield from (
                (name, line_no, at, header, cell)
                for at, (header, cell) in cells
                if cell
            )


def report_yield_comparison(tables):
    searches = {
        "ranked_hiring_report": main_search,
        "detail_title_report": detail_search,
        "seven_slot_run_report": seven_search,
        "three_slot_run_report": dated_search,
        "dated_roster_refresh": dated_search,
        "staged_roster_refresh": staged_search,
        "pinned_outcome_report": pinned_search,
        "network_presence_report": presence_search,
        "network_fallback_report": fallback_search,
    }
    owners = {
        report: [
            row.row_id for row, _, jobs in search_roster(tables, search) for _ in jobs
        ]
        for report, search in searches.items()
    }
    owners["long_job_list"] = [
        job[0] for job in long_job_list(tables) if job[-1] != "Indeed"
    ]
    main = set(owners["ranked_hiring_report"])
    for report, ids in owners.items():
        yield report, len(set(ids)), len(ids), len(set(ids) - main), len(
            main - set(ids)
        )


def careers_discovery(tables):
    return [
        (row.row_id, *discover_main_listing(tables, row)[1:4]) for row in tables.roster
    ]


def broad_careers_discovery(tables):
    return [
        (row.row_id, *discover_broad_listing(tables, site_stripped(row))[1:])
        for row in tables.roster
    ]


def _assign_slots(tables, postings_of):
    for row in tables.roster:
        yield from (
            (row.row_id, slot, *job) for slot, job in enumerate(postings_of(row), 1)
        )


def open_postings(tables):
    return _assign_slots(
        tables, lambda row: [(url, *split(text)) for url, text in listed(tables, row)]
    )


def verified_postings(tables):
    def postings_of(row):
        return live(
            tables,
            get_strict_candidates(
                tables, discover_broad_listing(tables, site_stripped(row))
            ),
        )

    return _assign_slots(tables, postings_of)


def network_postings(tables):
    return _assign_slots(tables, lambda row: on_network(tables, row))
