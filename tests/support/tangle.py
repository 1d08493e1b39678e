"""Generate random low-cardinality test data with frequent ties, cycles and key collisions."""

from __future__ import annotations

import random

from tests.support.tables import at

HOSTS = (
    *(f"{prefix}t{index}.example" for prefix in ("", "www.") for index in range(4)),
    "tangle.quillhire.example",
    "hire.t0.example",
)
PATHS = (
    "",
    "/",
    "/careers",
    "/jobs",
    "/join-us",
    "/jobs/1",
    "/jobs/2",
    "/jobs/3",
    "/jobs?page=2",
)
RELATIVE_HREFS = (
    "1",
    "../jobs/2",
    "#job",
    "?page=2",
    "/jobs/1#apply",
    "/jobs/view/1",
    "//[job",
    "/blog/job",
)
LINK_TEXTS = (
    "Careers",
    "Join",
    "View jobs",
    "See openings",
    "Next",
    "next <b>page</b>",
    "About the job",
    "",
    "Baker",
    "Miller",
    "Brewer - UK",
    "Duke's Cook",
    "Night  BAKER, On site",
    "<i>Night</i>Baker",
)
BODY_SNIPPETS = (
    "",
    "<h1>Baker</h1>",
    "Posted 2 days ago",
    "Sydney",
    "in Melbourne, 2025",
    "<div>Cards galore",
)
STATUSES = (200, 200, 200, 200, 200, 203, 404, 429, 500, None)


def add_random_sites(folder, seed):
    rng = random.Random(seed)
    choice = rng.choice

    def random_origin():
        apply_case = choice((str, str, str, str.upper))
        scheme = choice(("https", "https", "http"))
        return apply_case(f"{scheme}://{choice(HOSTS)}")

    def random_website():
        scheme = choice(("https://", "https://", "http://", "", " https://"))
        return scheme + choice(HOSTS) + choice(PATHS[:3])

    def random_link():
        href = choice(
            (
                choice(PATHS),
                choice(RELATIVE_HREFS),
                f"https://{choice((str, str.title))(choice(HOSTS))}/jobs",
            )
        )
        prefix = choice(("", "<li>"))
        suffix = choice(("</a>", "</a>", "</li>"))
        return f'{prefix}<a href="{href}">{choice(LINK_TEXTS)}{suffix}'

    def random_name():
        return choice(
            (
                None,
                "Quendle",
                f"Tangle {rng.randrange(40)}",
                f"tangle {rng.randrange(40)} ",
            )
        )

    network_urls = [
        f"https://www.worknet.example/company/t{index}/jobs/" for index in range(3)
    ]
    bodies = [
        choice(BODY_SNIPPETS) + "".join(random_link() for _ in range(rng.randrange(14)))
        for _ in range(120)
    ]
    for url in [random_origin() + choice(PATHS) for _ in range(500)] + network_urls:
        fetched_at = at(
            days=choice((-25, 0, 1, 35)),
            minutes=choice((0, 0.02, 10, 30, 60, 61, 1439)),
        )
        folder.fetch(
            url,
            choice(bodies),
            choice(STATUSES),
            fetched_at,
            final_url=choice((None, random_origin())),
        )
    for _ in range(70):
        existing_urls = {
            f"job{slot}_url": choice((None, random_origin() + choice(PATHS)))
            for slot in (1, 2, 3)
        }
        row_id = folder.company(
            random_name(),
            random_website(),
            sector=choice((None, "A", "B")),
            **existing_urls,
        )["row_id"]
        for day in rng.sample(range(-700, -500, 30), 4):
            jobs = (
                (
                    choice(PATHS),
                    choice((None, *LINK_TEXTS[-3:])),
                    choice((None, "uk", "UK")),
                )
                for _ in "abc"
            )
            folder.report(row_id, at(days=day), *list(jobs)[: rng.randrange(4)])
    for _ in range(40):
        csv_fragments = (
            choice((",", ",", "\n", "\r\n", '"', '""', "x", random_website()))
            for _ in range(12)
        )
        text = choice(("Startup,Website\n", "Website\n", "")) + "".join(csv_fragments)
        folder.add(
            "roster_sheets", uploaded_at=at(days=choice((50, 70))), csv_text=text
        )
