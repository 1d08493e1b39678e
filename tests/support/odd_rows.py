"""Edge-case rows for every table. All data, including the malformed HTML, is synthetic."""

from __future__ import annotations

import json

from tests.support.tables import DataFolder, at, listing
from tests.support.tangle import add_random_sites

BOARD_URL = "https://jobs.quillhire.example"
NETWORK_BASE_URL = "https://www.worknet.example/company"
CAREERS_LINK = listing(("Careers", "/careers"))
PLAIN_HOME = listing(("Pricing", "/pricing"))
JOB_PAGE = "<h1>The role</h1><p>Hybrid role. Posted today</p>"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def build_edge_case_folder(seed):
    folder = DataFolder(first_id=1_000_000)
    add_site_variants(folder)
    add_random_sites(folder, seed)
    for add_cases in (
        _add_company_cases,
        _add_markup_cases,
        _add_date_cases,
        _add_fetch_history_cases,
        _add_link_graph_cases,
        _add_archive_cases,
        _add_sheet_cases,
    ):
        add_cases(folder)
    for table in ("fetch_log", "run_archive", "roster_sheets"):
        folder.tables[table] += folder.tables[table][::5]
    return folder


def add_site_variants(folder):
    """Add one company for each job discovery scenario, covering successes and failures."""

    def site(name, home_html=CAREERS_LINK, status=200, website="https://{}"):
        folder.company(name, website.format(f"www.{name}.example"))
        folder.fetch(f"https://www.{name}.example/", home_html, status)
        return f"https://www.{name}.example"

    def jobs(base_url, path, *links, dead=()):
        folder.fetch(base_url + path, listing(*links))
        for href in sorted({href for _, href in links} - set(dead)):
            folder.fetch(href if "//" in href else base_url + href, JOB_PAGE)

    folder.company("no-website", None)
    jobs(site("dead-home", status=404), "/careers", ("Data Engineer", "/jobs/1"))
    jobs(
        site("no-scheme", website="{}"),
        "/careers",
        ("Data Engineer - Remote", "/jobs/1"),
        ("Data Engineer again", "/jobs/1"),
        ("Product Manager, Mumbai", "/jobs/2"),
        ("QA Lead – Pune", "/jobs/3"),
        ("Designer Hybrid", "/jobs/4"),
    )
    base_url = site(
        "board", listing(("Join us", "/team"), ("Board", f"{BOARD_URL}/board"))
    )
    folder.fetch(f"{base_url}/team", listing(("Apply", f"{BOARD_URL}/board")))
    nested_markup = "<b>Backend Developer</b><i>Singapore</i>"
    jobs(
        BOARD_URL,
        "/board",
        (nested_markup, f"{BOARD_URL}/board/a"),
        ("Analyst (Remote)", f"{BOARD_URL}/board/b"),
    )
    base_url = site("second-probe", PLAIN_HOME)
    folder.fetch(f"{base_url}/careers", status=404)
    jobs(base_url, "/jobs", ("Sales Lead - Delhi", "/openings/1"))
    jobs(
        site("short-titles"),
        "/careers",
        ("Job Openings", "/jobs"),
        ("Engineer", "/jobs/1"),
        ("Writer", "/jobs/2"),
        ("Chef", "/jobs/3"),
        ("Support Agent - India", "/req/4"),
        dead=["/jobs"],
    )
    jobs(site("no-location"), "/careers", ("Office Manager", "/positions/1"))
    jobs(site("denied-href"), "/careers", ("Privacy policy", "/jobs/privacy"))
    site("dead-careers")
    site("networked", PLAIN_HOME)
    repeated_link = ("Growth Lead - Remote", "/jobs/view/1")
    other_links = ("Recruiter", "/jobs/view/2"), ("Accountant", "/jobs/view/3")
    folder.fetch(
        f"{NETWORK_BASE_URL}/networked/jobs/",
        listing(repeated_link, repeated_link, *other_links),
    )
    base_url = site("href-only", listing(("Team", "/careers-at-co")))
    jobs(base_url, "/careers-at-co", ("Platform Engineer - Remote", "/jobs/1"))
    base_url = site("call")
    folder.fetch(
        f"{base_url}/careers",
        listing(("Apply", f"{BOARD_URL}/call"), ("View jobs", "/all")),
    )
    jobs(base_url, "/all", ("Field Technician", "/jobs/1"))
    jobs(BOARD_URL, "/call", ("Usability Lead", f"{BOARD_URL}/call/a"))
    jobs(site("third-probe", PLAIN_HOME), "/join-us", ("Research Intern", "/jobs/1"))
    base_url = site("leading-space", website=" https://{}")
    jobs(base_url, "/careers", ("Data Analyst - Chennai", "/jobs/1"))
    job_links = ((f"Software Engineer {n}", f"/jobs/{n}") for n in range(1, 9))
    jobs(site("dead-link", status=203), "/careers", *job_links, dead=["/jobs/2"])


def _add_company_cases(folder):
    stale_fields = {
        "job1_url": "https://WWW.no-location.example/positions/1#top",
        "job2_url": "",
    }
    stale_fields |= {
        "job3_url": "https://www.second-probe.example/careers",
        "job3_title": ' a,"b"\r\nc\\ ',
    }
    folder.company(
        "Quendle",
        "https://www.no-location.example",
        scraping_status="\t",
        **stale_fields,
    )
    folder.company(
        f" QUENDLE{NO_BREAK_SPACE}",
        NO_BREAK_SPACE,
        scraping_status="old",
        job1_title="",
    )
    folder.company("\tVoltarbix", "N/A", sector="", row_id=-7)
    websites = (
        "HTTP://a.example",
        "httpbin.example",
        "https://WWW.No-Scheme.example/#home",
        "me@a.example",
        "http://www.a.example ",
        "https://networked.other.example//",
        "https://[half.example",
        ".",
    )
    names = (
        None,
        "",
        "Éclair Works",
        "Eclair Works",
        "clair Works",
        "Rocket 🚀 Co",
        "Rocket 🛸 Co",
        "#",
    )
    for name, website in zip(names, websites, strict=True):
        folder.company(name, website, sector="Odd")
    folder.fetch("httpbin.example", listing(("Jobs", "careers")))
    folder.fetch("https://[half.example", CAREERS_LINK)
    for name in ("parked", "www.parked", "lapsed", "unsold"):
        folder.company(name, f"{name}.example")
        folder.fetch(f"https://{name}.example", "<h1>Buy this name</h1>")
    # Transitive matches: each row shares its name with one neighbour and its site with the other.
    for index in (5, 2, 9, 0, 7, 4, 11, 1, 8, 3, 10, 6):
        folder.company(f"Chain {index // 2}", f"chain{(index + 1) // 2}.example")

    base_url = "https://broken-links.example"
    folder.company("Broken links", base_url)
    folder.fetch(
        base_url, listing(("Careers", "http://[careers"), ("Jobs", "/elsewhere"))
    )
    folder.fetch(
        f"{base_url}/jobs",
        listing(
            ("View jobs", "//[x"),
            ("About the role", "/jobs/1"),
            ("Remote", "../jobs/./1"),
            ("REMOTE Tester - Remote", "/jobs/1#apply"),
            ("Duke of Sales, UK_", " \tjobs/2?"),
            ("Any position", "http://job]"),
            ("Read this job", ""),
            ("Same position", "#positions"),
        ),
    )
    for name in ("one", "two"):
        folder.company(name, f"https://{name}.example")
        folder.fetch(
            f"https://{name}.example", listing(("Hiring", f"//Hire.example/{name}"))
        )
        links = (
            ("See openings", f"{base_url}/jobs"),
            ("Board", BOARD_URL),
            ("Night Baker", "/job/1"),
        )
        folder.fetch(f"https://hire.example/{name}", listing(*links))


def _add_markup_cases(folder):
    bodies = (
        "",
        "just text & a bare < sign",
        "<H1></H1><h1>second</h1><A HREF=/job/1 href='/other'>One<a href>Two</b> still</A>",
        "<ul><li><a href='/jobs/1'>First opening<li>Second item here<ul><li>Nested item</ul></ul>",
        "<p><a title='a > b' href=\"/jobs?a=1&amp;b=2\">Cut<!-- <a href=x> --> &amp; paste</p> out",
        "<script>'<a href=\"/jobs\">no</a>'</script><style>a>b{}</style><template>no</template>yes",
        "<div>x</div>" * 10
        + "<div>The eleventh box is never seen</div><a href='/jobs/9",
        "<title>T</title><h1>Split <b>head</b>ing&nbsp;</h1>Milwaukee, composted 2024 <a name=top>",
    )
    for index, body in enumerate(bodies):
        folder.fetch(f"https://markup.example/{index}", body)
        url = (None, "ftp://markup.example", "http://markup.example/a/b?c#d")[index % 3]
        folder.add("pages", url=url, html=body)
    folder.add("pages", url="https://markup.example", html=None)


def _add_date_cases(folder):
    date_phrases = (
        "Posted: 2025-02-30",
        "POSTED&nbsp;on 7 March 2025",
        "posted 30+ days ago, Posted today",
        "Reposted today",
        "Posted 1 week agone. Posted Yesterday",
        "Posted 1234 days ago",
        "Posted 31 june 2025",
        "Posted été",
        "x2024 2025_ (2025)",
        "Posted 0000-01-01",
    )
    posting = {
        "@type": "JobPosting",
        "title": " T ",
        "datePosted": "2025-01-02T09:30:00Z",
    }
    locations = [
        {"address": {"addressLocality": "Pune"}},
        {"address": {"addressLocality": "Delhi"}},
    ]
    json_ld_payloads = (
        json.dumps(
            [
                1,
                {"@type": "WebSite"},
                posting | {"jobLocation": locations, "title": 5},
                posting,
            ]
        ),
        json.dumps(
            posting
            | {"hiringOrganization": "", "jobLocation": [], "datePosted": "2025-1-2"}
        ),
        json.dumps(
            posting
            | {"hiringOrganization": {"name": ["x"]}, "jobLocation": locations[1]}
        ),
        json.dumps(posting | {"@type": ["JobPosting"]}),
        json.dumps(posting) + " trailing",
        '{"@type": "JobPosting", "title": "first", "title": "last \\u00e9"}',
    )
    scripts = [
        f'<script type="application/ld+json">{payload}</script>'
        for payload in json_ld_payloads
    ]
    ignored_scripts = f"<!-- {scripts[0]} -->{scripts[0].replace('ld+json', 'json')}"
    for index, body in enumerate(
        (*date_phrases, *scripts, "".join(scripts), ignored_scripts)
    ):
        folder.fetch(
            f"https://dates.example/{index}", body, when=at(hours=23, minutes=30)
        )


def _add_fetch_history_cases(folder):
    base_url = "https://flaky.example"
    folder.company("Flaky", base_url)
    first_link, second_link = ("Night Baker", "/jobs/1"), (
        "Day Baker - Remote",
        "/jobs/2#x",
    )
    versions = {
        "a": listing(first_link),
        "b": listing(first_link, second_link, ("Open position", "#job")),
        "c": "",
    }
    # Offsets cover tied timestamps, fetches in the same window, and window, day and week boundaries.
    minute_offsets = (
        -1,
        0,
        0,
        0.02,
        5,
        9.99,
        10,
        40,
        70.01,
        71,
        1439.99,
        1440,
        1441,
        1500,
        2880,
        9000,
    )
    for offset, state in zip(minute_offsets, "a-abb--cb-!-baa-", strict=True):
        url_variant = base_url.upper() if offset % 2 else f" {base_url}/#top"
        status = {"-": 503, "!": None}.get(state, 200)
        fetched_at = at(minutes=offset)
        folder.fetch(
            url_variant,
            versions.get(state),
            status,
            fetched_at,
            logged_at=at(minutes=offset * 2.5),
        )
    for offset, status in (
        (60, 200),
        (60.01, 429),
        (1441, 404),
        (1441, 200),
        (2879, 410),
    ):
        folder.fetch(
            f"{base_url}/jobs/1",
            None if status > 404 else JOB_PAGE,
            status,
            at(minutes=offset),
        )
    folder.fetch(
        f"{base_url}/jobs/2", None, 200, at(minutes=1), hostname=None, elapsed_ms=None
    )
    folder.fetch("mailto:jobs@flaky.example", None, None, error_kind="invalid_url")


def _add_link_graph_cases(folder):
    redirects = {f"m{n}": f"m{n + 1}" for n in range(6)} | {
        "tail": "x",
        "x": "y",
        "y": "x",
        "s": "S",
    }
    for source, target in redirects.items():
        folder.company(f"Moved {source}", f"{source}.example")
        folder.fetch(
            f"http://{source}.example",
            final_url="https://outdated.example",
            when=at(days=-30),
        )
        folder.fetch(
            f"https://{source}.example/", final_url=f"https://{target}.example/home"
        )
    base_url = "https://paged.example"
    folder.company("Paged", base_url)
    folder.fetch(base_url, listing(("Careers", "/list?page=0")))
    for page in range(6):
        links = (f"Baker {page}, Pune", f"/jobs/{page}"), (
            "Head Baker",
            f"/jobs/{page // 4}",
        )
        folder.fetch(
            f"{base_url}/list?page={page}",
            listing(*links, ("Next", f"?page={page % 5 + 1}")),
        )


def _add_archive_cases(folder):
    row_id = folder.tables["roster"][2]["row_id"]
    original_job = ("/1", f" Night{NO_BREAK_SPACE} Baker", "Pune")
    reposted_job = ("/2", "NIGHT BAKER", "PUNE")
    folder.report(
        row_id,
        at(days=-400),
        None,
        (None, "No address"),
        original_job,
        ("/1", "Repeat"),
    )
    folder.report(
        row_id, at(days=-390), ("/0", *original_job[1:]), ("/1", "Not specified", "")
    )
    folder.report(row_id, at(days=-380), status="CAREER PAGE BUT NO JOBS")
    folder.report(
        row_id, at(days=-300), reposted_job, ("/3", "Cook"), status="Jobs Found"
    )
    folder.report(
        row_id, at(days=-300, microseconds=1), ("/4", *reposted_job[1:]), ("/3", "Chef")
    )
    folder.add(
        "run_archive", row_id=-99, run_at=at(days=-390), run_status="Found ", jobs=None
    )
    folder.report(-99, at(days=-300), ("", "Not Defined", "Not Mentioned", " May "))


def _add_sheet_cases(folder):
    csv_texts = (
        None,
        "",
        "\r\n\n",
        'Company,Website\n"never closed,a.example\n',
        "Startup\nAlone\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}Company,Company Name,Website,Website\r\nA,,one.example,x\r\n",
        'Firm,Link\n\n"Two, ""Ltd""\r\nEast",HTTP://WWW.two.example/?a\n',
        'Company,Link\n5" disk,new.example\n""\n,\n',
        "Website URL,Startup,My Scraping Status\nnew.example,007\nnull,NA,\nlong.example,1,2,3\n ",
        '"Website URL"',
        'Startup,Website\n"Half" and "half",half.example',
        'Startup,Website URL\nQuoted,"last.example"',
    )
    for csv_text in csv_texts:
        folder.add(
            "roster_sheets",
            file_name="made-up.csv",
            uploaded_at=at(days=60),
            csv_text=csv_text,
        )
