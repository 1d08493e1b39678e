"""Tests for title, layout and location enrichment on small synthetic crawls and held-out labels."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from operator import itemgetter
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hiretrace.plans import enrichment
from hiretrace.rules import TEST_FROM
from tests.brute_force.search import job_links, discover_main_listing, split
from tests.brute_force.web import InMemoryTables, group_by, resolve, url_key
from tests.support.odd_rows import CAREERS_LINK
from tests.support.tables import DataFolder, assert_same_rows, at, listing, tuples

CITIES = [
    ("Atlanta", "US", 500_000),
    ("Berlin", "DE", 3_600_000),
    ("Center", "US", 5_000),
    ("Fleet", "GB", 40_000),
    ("Leeds", "GB", 800_000),
    ("London", "CA", 400_000),
    ("London", "GB", 9_000_000),
    ("Mobile", "US", 190_000),
    ("Munich/München", "DE", 1_500_000),
    ("Ripon", "GB", 17_000),
    ("Santa Cruz de la Sierra", "BO", 1_800_000),
    ("Tokyo/東京", "JP", 14_000_000),
]
COUNTRIES = {"Deutschland": "DE", "UK": "GB"}


@pytest.fixture
def folder():
    data_folder = DataFolder()
    for names, country, population in CITIES:
        name, *aliases = names.split("/")
        place = {"place_name": name, "other_names": aliases, "population": population}
        data_folder.add("gazetteer", place_kind="city", country=country, **place)
    for name, country in COUNTRIES.items():
        data_folder.add(
            "gazetteer", place_kind="country", place_name=name, country=country
        )
    return data_folder


@pytest.fixture(scope="module")
def generated(test_data):
    return InMemoryTables(str(test_data / "sf0.01"))


def held_out(generated, table):
    return [label for label in generated.rows(table) if label.labelled_at >= TEST_FROM]


def collect_by_key(table):
    return {row[0]: row for row in tuples(table)}


def compute_precision_recall(predicted, expected):
    predicted = Counter(predicted)
    expected = Counter(expected)
    return (predicted & expected).total() / predicted.total(), (
        predicted & expected
    ).total() / expected.total()


def add_generated_labels(folder, generated, *tables):
    """Copy generated label and gazetteer rows, which are independent of the test's own texts."""
    for table in tables:
        folder.tables[table] += map(vars, generated.rows(table))


WITH_AND_WITHOUT_LABELS = pytest.mark.parametrize(
    "extra",
    [(), ("posting_labels", "gazetteer")],
    ids=["without labels", "with labels"],
)


@WITH_AND_WITHOUT_LABELS
def test_canonicalizes_title_variants_without_merging_distinct_jobs(
    spark, folder, generated, tmp_path, extra
):
    long_title = "Head of Global Supply Chain Planning"
    expected = {
        "Software Engineer": ("Software Engineer", None),
        "Sr. Software Engineer II, Payments": ("Software Engineer", "senior"),
        "JUNIOR  SOFTWARE ENGINEER (m/f/d)🚀": ("Software Engineer", "junior"),
        "Berlin Software Engineer": ("Software Engineer", None),
        "Remote - Software Engineer Intern": ("Software Engineer", "trainee"),
        "Software EngineerLeedsFull-time": ("Software Engineer", None),
        "Principal Développeur logiciel / Maps": ("Software Engineer", "principal"),
        "Engenheiro de Software": ("Software Engineer", None),
        "Staff Software Engineer": ("Software Engineer", None),
        "Lead Software Engineer 2": ("Software Engineer", None),
        "Contract Software Engineer at Acme": ("Software Engineer", None),
        "Payments | Leeds | Software Engineer (Senior)": (
            "Software Engineer",
            "senior",
        ),
        long_title: (long_title, None),
        f"{long_title} Berlin": (long_title, None),
        "Engineer": ("Engineer", None),
        "Associate Engineer, Payments": ("Engineer", "associate"),
        "Engineer," + " and more" * 20_000: ("Engineer", None),
        "Civil Engineer": ("Civil Engineer", None),
        "Engineer, Civil": ("Civil Engineer", None),
        "Engineer, Sound": ("Sound Engineer", None),
        "Urgent: Nurse": ("Nurse", None),
        "New! Welder needed": ("Welder", None),
        "Engineering - QA Tester": ("QA Tester", None),
        "Logistics and Supply: Dispatcher": ("Dispatcher", None),
        "Contract Administrator": ("Contract Administrator", None),
        "Guinea Pig Keeper": ("Guinea Pig Keeper", None),
        "Pig Keeper": ("Pig Keeper", None),
        "Lead Generation Specialist": ("Lead Generation Specialist", None),
        "Junior LGS": ("Lead Generation Specialist", "junior"),
        "Sales Associate": ("Sales Associate", None),
        "Trainee Sales Associate III": ("Sales Associate", "trainee"),
        "Head of Senior Care": ("Head of Senior Care", None),
        "Mobile Developer - Leeds": ("Mobile Developer", None),
        "Senior iOS/.NET Developer": ("iOS/.NET Developer", "senior"),
        "Crane Driver - £14/hour": ("Crane Driver", None),
        "Crane Driver, $60k - $75k per year": ("Crane Driver", None),
        "Crane Driver (Maternity Cover)": ("Crane Driver", None),
        "Crane Driver - 12 month FTC": ("Crane Driver", None),
        "Fixed-term Crane Driver": ("Crane Driver", None),
        "2 x Crane Drivers": ("Crane Driver", None),
        "Join us as a Crane Driver": ("Crane Driver", None),
        "We're hiring a Senior Crane Driver!": ("Crane Driver", "senior"),
        "Night Shift Supervisor": ("Night Shift Supervisor", None),
        "Sr Acct Mgr": ("Account Manager", "senior"),
        "Asst. Store Manager": ("Assistant Store Manager", None),
        "Software Eng.": ("Software Engineer", None),
        "VP of Sales": ("Vice President of Sales", None),
        "Head of Tech": ("Head of Tech", None),
        "Full Stack Developer": ("Full Stack Developer", None),
        "Full-stack Developer": ("Full Stack Developer", None),
        "Junior Fullstack Developer": ("Full Stack Developer", "junior"),
        "C Developer": ("C Developer", None),
        "C# Developer": ("C# Developer", None),
        "Engineer II, Civil": ("Civil Engineer", None),
        "Berlin-based Welder": ("Welder", None),
        "Front Office Manager": ("Front Office Manager", None),
        "berlin area manager": ("Area Manager", None),
        "Area Manager": ("Area Manager", None),
        "Senior Living Nurse": ("Senior Living Nurse", None),
        "Junior High Teacher": ("Junior High Teacher", None),
        "Senior Executive PA": ("Executive PA", "senior"),
        "Benefits Analyst": ("Benefits Analyst", None),
        "Privacy - Counsel": ("Counsel", None),
        "Head of Culture": ("Head of Culture", None),
        "Crane Driver REQ-1234": ("Crane Driver", None),
        "Crane Driver 0.8 FTE": ("Crane Driver", None),
        "Crane Driver 20 hrs/week": ("Crane Driver", None),
        "Crane Driver Posted 3 days ago": ("Crane Driver", None),
        "German-speaking Crane Driver": ("Crane Driver", None),
        "Contact Center Agent": ("Contact Center Agent", None),
        "About us": (None, None),
        "Why work here": (None, None),
        "Life at Acme": (None, None),
        "Job alerts": (None, None),
        "Join our Talent Community": (None, None),
        "Our hiring process": (None, None),
        "???": (None, None),
        "View jobs": (None, None),
        "VIEW JOBS →": (None, None),
    }
    for row_id, title in enumerate([*expected, "View jobs", None, "Not specified"]):
        folder.report(row_id, at(), ("/job", title))
    for text, day in [("Engenheiro de Software, Leeds", 0), ("Civil Engineer", 60)] * 2:
        label = {"standard_title": "Software Engineer", "labelled_at": at(days=day)}
        folder.add("posting_labels", link_text=text, **label)
    add_generated_labels(folder, generated, *extra)
    glossary = {
        "phrase": ["Développeur logiciel"],
        "standard_title": ["Software Engineer"],
    }
    pq.write_table(pa.table(glossary), tmp_path / "title_glossary.parquet")
    result = tuples(enrichment.canonical_job_titles(spark, folder.write(tmp_path)))
    assert [
        (row[0][:60], *row[1:3]) for row in result if row[1:3] != expected[row[0]]
    ] == []
    assert len(result) == len(expected)
    train_labels = (
        row for row in folder.tables["posting_labels"] if row["labelled_at"] < TEST_FROM
    )
    standard_titles = {label["standard_title"] for label in train_labels} - {None}
    assert all(
        row[3:] == (row[1] in standard_titles, 1 + (row[0] == "View jobs"))
        for row in result
    )


def test_extracts_postings_without_descriptive_links(spark, folder, tmp_path):
    def make_card(title, *fields):
        return f"<div><h3>{title}</h3>{''.join(f'<p>{field}</p>' for field in fields)}</div>"

    def make_table(header, *rows):
        lines = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
        return (
            "<table>"
            + "".join(f"<tr>{line}</tr>" for line in (header, *lines))
            + "</table>"
        )

    long_title = "Keeper of " + "very " * 20 + "tall lighthouses"
    nested_spans = "<span>" * 9
    generic_links = [
        ("See more", href) for href in ("/jobs/7", "/jobs/pastry-chef-8", "/jobs/9")
    ]
    header = "<th>Team</th><th>Location</th><th>Title</th>"
    listings = [
        listing(
            ("Senior Night Baker", "/jobs/1"), ("Create a job alert", "/jobs/alerts")
        ),
        listing(("Night Baker, Pune", "/jobs/7"), *generic_links[:2]),
        listing(*generic_links, ("Pricing", "/pricing")),
        "<main>"
        + make_card(
            "Welder",
            "Full-time",
            "Leeds",
            f"<a href=/apply/1>{nested_spans}Write to us</a>",
        )
        + make_card(long_title, "Part-time", "Little Snoring")
        + make_card("Nurse", "Full-time")
        + f"</main><footer>{nested_spans}{make_card('Offices', 'Leeds')}{make_card('Press', 'Berlin')}</footer>",
        "<main>" + make_card("Plumber", "Remote"),
        "<h2>Why our jobs are great</h2>"
        + make_card("Free lunch", "Daily")
        + make_card("Gym pass", "Leeds"),
        "<h2>Vacancies</h2><ul><li>Roofer<li>Glazier</ul><a href='?page=2'>Next</a>",
        "",
        "<h2>Meet the team</h2>"
        + make_card("Ana Silva", "Berlin")
        + make_card("Tom Baker", "Leeds"),
        "<h2>Us</h2>"
        + make_card("Ana Silva", "Night Baker", "Leeds")
        + make_card("Jo Wu", "Cook", "Leeds"),
        "<h2>Unsere Angebote</h2>"
        + make_card("Electrician", "Wire it.")
        + make_card("Cook", "Feed us."),
        make_table(
            header, ("Yard", "Nether Wallop", "Deckhand"), ("", "Leeds", "Sommelier")
        ),
        make_table("<td>Position</td><td>City</td>", ("Barista", "Leeds")),
        "<h2>Kom bij ons</h2>"
        + make_card("Kok", "Leeds")
        + make_card("Arts", "Berlin"),
        "<h2>Current opportunities</h2><dl><dt>Joiner<dd>Berlin<dt>Nurse<dd>Leeds</dl>",
        "<h2>Open roles</h2><ul><li>Joiner - Berlin - Full-time<li>Nurse (Leeds, UK)<li>Cook</ul>",
        "<h2>Open roles</h2><h3>Workshop</h3><ul><li>Joiner<li>Fitter</ul>"
        "<h3>Care team</h3><ul><li>Nurse<li>Doctor</ul>"
        "<h3>Benefits</h3><ul><li>Free water<li>Own computer</ul>",
        "<h2>Our team</h2>"
        + make_card("Joiner", "Leeds", "Full-time")
        + make_card("Cook", "Part-time"),
        "<h2>Why wait? Open positions</h2>"
        + make_card("Joiner", "Leeds")
        + make_card("Cook", "Berlin"),
        "<h2>News</h2>"
        + make_card("Award winner", "Leeds")
        + make_card("Our new center", "Berlin"),
        "<h2>Board</h2>"
        + make_card("Chief Officer", "Ana Silva")
        + make_card("Director", "Tom Jones"),
        "<h2>Our products</h2>"
        + make_card("Water heater", "Leeds")
        + make_card("Air filter", "Berlin"),
        "<h2>Grow</h2>"
        + make_card("Head of Sales", "Leeds")
        + make_card("Director of Finance", "Berlin"),
        "<h2>Für dich</h2>"
        + make_card("Koch (m/w/d)", "Leeds")
        + make_card("Arzt (m/w/d)", "Berlin"),
    ]
    for index, html in enumerate(listings):
        folder.company(None, f"s{index}.example")
        folder.fetch(f"https://s{index}.example", CAREERS_LINK)
        folder.fetch(f"https://s{index}.example/careers", html)
    folder.fetch(
        "https://s6.example/careers?page=2", "<h2>Vacancies</h2><ul><li>Tiler</ul>"
    )
    folder.fetch(
        "https://s2.example/jobs/7",
        "<h1>Miller <small>#7</small></h1>Location: Kochi · Temp",
    )
    # Cards under this heading can only be classified as postings with training labels.
    for index in range(8):
        html = (
            "<h2>Kom bij ons</h2>"
            + make_card("Slagerij", "Leeds")
            + make_card("Bediening", "Berlin")
        )
        page = folder.fetch(f"https://other.example/{index}", html)
        postings = [{"title": "slagerij"}, {"title": "Bediening"}]
        folder.add(
            "listing_labels",
            fetch_id=page["fetch_id"],
            postings=postings,
            labelled_at=at(),
        )
    assert sorted(
        tuples(enrichment.listing_layout_postings(spark, folder.write(tmp_path)))
    ) == [
        (1, 1, None, None, "https://s1.example/jobs/pastry-chef-8", None),
        (2, 1, "Miller", "Kochi", "https://s2.example/jobs/7", "page"),
        (2, 2, None, None, "https://s2.example/jobs/pastry-chef-8", None),
        (2, 3, None, None, "https://s2.example/jobs/9", None),
        (3, 1, "Welder", "Leeds", "https://s3.example/apply/1", "listing"),
        (3, 2, long_title, "Little Snoring", None, "listing"),
        (3, 3, "Nurse", None, None, "listing"),
        (4, 1, "Plumber", "Remote", None, "listing"),
        (6, 1, "Roofer", None, None, "listing"),
        (6, 2, "Glazier", None, None, "listing"),
        (6, 3, "Tiler", None, None, "listing"),
        (10, 1, "Electrician", None, None, "listing"),
        (10, 2, "Cook", None, None, "listing"),
        (11, 1, "Deckhand", "Nether Wallop", None, "listing"),
        (11, 2, "Sommelier", "Leeds", None, "listing"),
        (12, 1, "Barista", "Leeds", None, "listing"),
        (13, 1, "Kok", "Leeds", None, "listing"),
        (13, 2, "Arts", "Berlin", None, "listing"),
        (14, 1, "Joiner", "Berlin", None, "listing"),
        (14, 2, "Nurse", "Leeds", None, "listing"),
        (15, 1, "Joiner", "Berlin", None, "listing"),
        (15, 2, "Nurse", "Leeds, UK", None, "listing"),
        (15, 3, "Cook", None, None, "listing"),
        (16, 1, "Joiner", None, None, "listing"),
        (16, 2, "Fitter", None, None, "listing"),
        (16, 3, "Nurse", None, None, "listing"),
        (16, 4, "Doctor", None, None, "listing"),
        (17, 1, "Joiner", "Leeds", None, "listing"),
        (17, 2, "Cook", None, None, "listing"),
        (18, 1, "Joiner", "Leeds", None, "listing"),
        (18, 2, "Cook", "Berlin", None, "listing"),
        (22, 1, "Head of Sales", "Leeds", None, "listing"),
        (22, 2, "Director of Finance", "Berlin", None, "listing"),
        (23, 1, "Koch (m/w/d)", "Leeds", None, "listing"),
        (23, 2, "Arzt (m/w/d)", "Berlin", None, "listing"),
    ]


@WITH_AND_WITHOUT_LABELS
def test_extracts_place_names_only_in_location_contexts(
    spark, folder, generated, tmp_path, extra
):
    no_location = (None, None, None)
    link_cases = {
        "Night Baker Little Snoring": ("Little Snoring", "GB", None),
        "Usability Lead (München, hybrid)": ("Munich", "DE", "hybrid"),
        "Baker Santa Cruz de la Sierra": ("Santa Cruz de la Sierra", "BO", None),
        "Baker, London, Canada": ("London", "CA", None),
        "Baker - London, ON": ("London", "CA", None),
        "Baker - Berlin, DE": ("Berlin", "DE", None),
        "Welder - Boise, ID": ("Boise", "US", None),
        "Manager, IT": no_location,
        "London Baker": ("London", "GB", None),
        "Baker - Ripon": ("Ripon", "GB", None),
        "Data Analyst 東京": ("Tokyo", "JP", None),
        "Onsite Cook, Pastry, Mexico": (None, "MX", "on-site"),
        "Accountant, Payroll, Germany": (None, "DE", None),
        "Nurse - Newark, New Jersey": ("Newark", "US", None),
        "Nurse - Atlanta, Georgia": ("Atlanta", "US", None),
        "Mobile Developer - Fleet - Leeds": ("Leeds", "GB", None),
        "Mobile Developer - Fleet": no_location,
        "Call Center Agent": no_location,
        "Turkey Farm Worker": no_location,
        "Remote Sensing Engineer for turkey farms": no_location,
        "Cook (no remote work)": no_location,
        "Cook, non-remote, Leeds": ("Leeds", "GB", None),
        "Cook - on-site, not hybrid or remote": (None, None, "on-site"),
        "Cook (US)": (None, "US", None),
        "Cook - Remote, UK only": (None, "GB", "remote"),
        "Cook - Berlin-based": ("Berlin", "DE", None),
        "Cook - Greater London Area": ("London", "GB", None),
        "Clerk - office-based, Leeds": ("Leeds", "GB", "on-site"),
        "Clerk - Home-based": (None, None, "remote"),
        "Clerk (3 days in office)": (None, None, "hybrid"),
        "Clerk - partly remote": (None, None, "hybrid"),
        "Home-based Care Nurse": no_location,
        "Hybrid Seed Agronomist": no_location,
        "Baker - London ON": ("London", "CA", None),
        "Baker - Atlanta GA 30301": ("Atlanta", "US", None),
        "Baker - Remote US": (None, "US", "remote"),
        "Nurse - Cardiac OR": no_location,
        "Nurse - New York, NY": ("New York", "US", None),
        "Nurse - Ontario, CA": (None, "CA", None),
    }
    page_cases = {
        "<p>Remote working isn't something we offer.": no_location,
        "<p>You can work from home two days a week if you like.": (
            None,
            None,
            "hybrid",
        ),
        "<p>The role is based at our Leeds office.": ("Leeds", "GB", None),
        "<p>We are unable to offer remote work.": no_location,
        "<p>Sadly we do not support remote working.": no_location,
        "<p>This role cannot be performed remotely.": no_location,
        "<p>This role is not based in Leeds.": no_location,
        "<p>No experience is needed for this remote role.": (None, None, "remote"),
        "<p>You will not travel but work on-site.": (None, None, "on-site"),
        "<p>Place of work: Leeds": ("Leeds", "GB", None),
        "<p>Our customers in Mexico love us.": no_location,
        "<p>Founded in Munich, we now hire in Leeds.": ("Leeds", "GB", None),
        "<p>This role is remote within Canada.": (None, "CA", "remote"),
        "<dl><dt>Location<dd>Leeds<dt>Work mode<dd>Remote</dl>": (
            "Leeds",
            "GB",
            "remote",
        ),
        "<p>City: Ripon": ("Ripon", "GB", None),
        "<p>Join our bakery in Leeds. Tokyo Cakes is a client.": ("Leeds", "GB", None),
        "<p>This role is on-site. Remote work is not possible.": (
            None,
            None,
            "on-site",
        ),
        "<p>We deliver to remote villages in hybrid vans.": no_location,
        "<h1>Cook</h1><p>Munich · Remote</p><p>Feed us.</p>": (
            "Munich",
            "DE",
            "remote",
        ),
        "<b>Location:</b> Little Snoring, UK<p>We sell in Tokyo.": (
            "Little Snoring",
            "GB",
            None,
        ),
        "Location: Multiple Locations": no_location,
    }
    site = "https://a.example"
    footer = "<footer>Made in Berlin</footer>"
    texts = [*link_cases, *["Confectioner"] * len(page_cases)]
    folder.fetch(
        site, listing(*((text, f"/jobs/{n}") for n, text in enumerate(texts))) + footer
    )
    for n, html in enumerate(page_cases, len(link_cases)):
        folder.fetch(f"{site}/jobs/{n}", html + footer)
    folder.fetch("https://b.example", listing(("Remote Cook", "/jobs/1")))
    folder.fetch(
        "https://b.example/jobs/1",
        "<h1>Berlin Desk</h1>Location: Little Snoring (Hybrid)",
    )
    address_footer = "<footer>Location: Munich</footer>"
    posting_cities = ("", "Leeds", "Munich")
    home_html = listing(
        *(("Confectioner", f"/jobs/{n}") for n in range(len(posting_cities)))
    )
    folder.fetch("https://c.example", home_html + address_footer)
    for n, city in enumerate(posting_cities):
        field = city and f"<p>Location: {city}</p>"
        folder.fetch(
            f"https://c.example/jobs/{n}",
            f"<p>Bake {n} cakes.</p>{field}{address_footer}",
        )
    folder.fetch("https://d.example", "<p>Our head office is in Berlin.</p>")
    for n in range(8):
        suffixed_links = (f"Cook {n} - Houston", "/jobs/1"), (
            f"Cook {n} - Pastry",
            "/jobs/2",
        )
        folder.fetch(f"https://s{n}.example", listing(*suffixed_links))
    add_generated_labels(folder, generated, *extra)
    places = [(*place, "link") for place in link_cases.values()] + [
        (*p, "page") for p in page_cases.values()
    ]
    expected = {
        *(
            (f"https://s{n}.example/jobs/1", "Houston", None, None, "link")
            for n in range(8)
        ),
        *((f"https://s{n}.example/jobs/2", *no_location, None) for n in range(8)),
        *(
            (f"{site}/jobs/{n}", *p[:3], p[3] if any(p[:3]) else None)
            for n, p in enumerate(places)
        ),
        ("https://b.example/jobs/1", "Little Snoring", "GB", "remote", "both"),
        ("https://c.example/jobs/0", *no_location, None),
        ("https://c.example/jobs/1", "Leeds", "GB", None, "page"),
        ("https://c.example/jobs/2", "Munich", "DE", None, "page"),
    }
    result = tuples(enrichment.free_text_locations(spark, folder.write(tmp_path)))
    assert [row for row in result if row not in expected] == []
    assert_same_rows(result, expected)


def test_unknown_city_requires_multiple_hosts_and_a_single_country(
    spark, folder, tmp_path
):
    link_cases = {
        "Cook - Toronto, Canada": ("Toronto", "CA"),
        "Welder (Toronto, Canada)": ("Toronto", "CA"),
        "Cook - Thunder Bay, Canada": ("Thunder Bay", "CA"),
        "Nurse | Thunder Bay, Ontario": ("Thunder Bay", "CA"),
        "Cook - Austin TX": ("Austin", "US"),
        "Nurse - Austin, TX": ("Austin", "US"),
        "Clerk - Billing, Germany": (None, "DE"),
        "Analyst - Billing, Canada": (None, "CA"),
        "Clerk, Payroll, Germany": (None, "DE"),
        "Analyst, Payroll, Germany": (None, "DE"),
        "Clerk - Treasury, Germany": (None, "DE"),
        "Urgent: Crane Driver, Canada": (None, "CA"),
        "Yard - Crane Driver, Canada": (None, "CA"),
    }
    for index, text in enumerate(link_cases):
        folder.fetch(f"https://s{index}.example", listing((text, "/jobs/1")))
    by_url = collect_by_key(
        enrichment.free_text_locations(spark, folder.write(tmp_path))
    )
    places = (
        by_url[f"https://s{index}.example/jobs/1"][1:3]
        for index in range(len(link_cases))
    )
    assert dict(zip(link_cases, places)) == link_cases


def test_words_are_tagged_in_any_order(spark, folder, tmp_path):
    parts = {
        "Pastry Chef": "job",
        "Junior": "level",
        "Events": "team",
        "Leeds": "place",
    }
    parts |= {"Hybrid": "mode", "Urgent": "noise"}
    texts = [" | ".join(order) for order in permutations(parts)][::7]
    folder.fetch("https://a.example", listing(*((text, "/jobs/1") for text in texts)))
    result = tuples(enrichment.job_link_words(spark, folder.write(tmp_path)))
    tags = {word: tag for part, tag in parts.items() for word in part.split()}
    word_rows = (
        (text, *pair)
        for text in texts
        for pair in enumerate(text.replace("|", "").split(), 1)
    )
    assert_same_rows(result, [(*row, tags[row[2]]) for row in word_rows])


def test_titles_match_held_out_labels(spark, generated, record_testsuite_property):
    predictions = collect_by_key(
        enrichment.canonical_job_titles(spark, generated.data_dir)
    )
    train_titles = {
        x.standard_title
        for x in generated.rows("posting_labels")
        if x.labelled_at < TEST_FROM
    }
    labels = (x for x in held_out(generated, "posting_labels") if x.link_text)
    pairs = [
        (x, row) for x in labels if (row := predictions.get(split(x.link_text)[0]))
    ]
    titles = [(x.standard_title, row[1] or "") for x, row in pairs if x.standard_title]
    metrics = (
        mean(expected.lower() == title.lower() for expected, title in titles),
        mean(
            (row[2] or "") == x.job_level for x, row in pairs if x.job_level is not None
        ),
        mean(
            expected.lower() == title.lower()
            for expected, title in titles
            if expected not in train_titles
        ),
    )
    record_testsuite_property(
        "title, level and unseen title accuracy", (*metrics, len(titles))
    )
    assert min(metrics[:2]) >= 0.92 and metrics[2] >= 0.8


def test_locations_match_held_out_labels(spark, generated, record_testsuite_property):
    predictions = collect_by_key(
        enrichment.free_text_locations(spark, generated.data_dir)
    )
    links = (
        link
        for key, _, page in generated.pages()
        for link in job_links(page.links, key)
    )
    assert predictions.keys() == {url_key(url) for url, _ in links}
    page_keys = {fetch.fetch_id: url_key(fetch.url) for fetch in generated.fetches}
    labels = (
        x for x in held_out(generated, "posting_labels") if x.fetch_id in page_keys
    )
    rows = [
        (predictions.get(url_key(resolve(page_keys[x.fetch_id], x.href))), x)
        for x in labels
    ]
    for column, name in enumerate(("city", "country", "work_mode"), 1):
        pairs = [(row[column] or "", getattr(x, name)) for row, x in rows if row]
        labelled = [pair for pair in pairs if pair[1] is not None]
        non_empty = (
            [(n, value) for n, value in enumerate(values) if value]
            for values in zip(*labelled)
        )
        true_negative_rate = mean(
            not value for value, expected in labelled if not expected
        )
        metrics = (*compute_precision_recall(*non_empty), true_negative_rate)
        record_testsuite_property(
            f"{name} precision, recall and empties", (*metrics, len(labelled))
        )
        assert min(metrics) >= 0.9


def test_layouts_match_held_out_labels(spark, test_data, record_testsuite_property):
    def normalize(*texts):
        return tuple("".join((text or "").lower().split()) for text in texts)

    generated = InMemoryTables(str(test_data / "sf0.1"))
    by_company = group_by(
        tuples(enrichment.listing_layout_postings(spark, generated.data_dir)),
        itemgetter(0),
    )
    listings = {}
    for company in generated.roster:
        page_key = url_key(discover_main_listing(generated, company).listing_url)
        is_paginated = any(
            a.spaced.lower() in ("next", "next page") for a in generated.links(page_key)
        )
        if page_key in generated.snapshot and not is_paginated:
            listings[generated.snapshot[page_key].fetch_id] = page_key, by_company.get(
                company.row_id, []
            )
    predicted, expected = [], []
    for label in held_out(generated, "listing_labels"):
        if label.postings is not None and label.fetch_id in listings:
            page_key, postings = listings[label.fetch_id]
            predicted += [
                (label.label_id, url_key(row[4]), *normalize(*row[2:4]))
                for row in postings
            ]
            for title, location, href in map(dict.values, label.postings):
                target_key = href and url_key(resolve(page_key, href))
                expected.append(
                    (label.label_id, target_key, *normalize(title, location))
                )
    metrics = compute_precision_recall(
        *([row[:3] for row in rows] for rows in (predicted, expected))
    )
    metrics += (compute_precision_recall(predicted, expected)[1] / metrics[1],)
    record_testsuite_property(
        "posting precision, recall and locations", (*metrics, len(expected))
    )
    assert min(metrics) >= 0.9
