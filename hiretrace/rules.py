"""Configuration for job discovery rules and report status labels.

Every report runs the same search with a different :class:`ReportProfile`. To customize how careers
links, jobs or locations are matched, derive a profile with :func:`dataclasses.replace`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Literal, NamedTuple

# Time-dependent jobs take a run time. This fixed default keeps library calls deterministic; the
# CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2025, 12, 15, tzinfo=UTC)

# Train/test cutoff. Only earlier labels are used for training, to avoid leaking test data.
TEST_FROM = datetime(2025, 12, 1, tzinfo=UTC)

# Default base URL (scheme and host) of the professional network.
NETWORK_ROOT = "https://www.worknet.example"

# Minimum delay between crawler requests to the same host.
CRAWL_DELAY = timedelta(seconds=1.5)

# Keyword lists. All use plain substring matching, so they also match inside longer words.
CAREER_WORDS = ("career", "jobs", "join", "hiring")
LONG_LIST_CAREER_WORDS = ("career", "jobs", "join-us", "work-with-us", "openings")
COMMON_CAREER_PATHS = ("/careers", "/jobs", "/join-us")
CALLS_TO_ACTION = ("open positions", "view jobs", "see openings")
JOB_HREF_WORDS = ("job", "opening", "position", "req")
NON_JOB_HREF_WORDS = ("privacy", "blog", "about", "terms", "login")
NON_JOB_PHRASES = (
    "our open positions",
    "job openings",
    "job opportunities",
    "frequently asked questions",
    "privacy",
    "terms",
    "about",
)
PAGE_LOCATIONS = ("Remote", "Hybrid", "On-site", "On site", "India", "USA", "UK")
TITLE_LOCATIONS = (
    "Remote",
    "Hybrid",
    "On-site",
    "On site",
    "India",
    "Bengaluru",
    "Bangalore",
    "Mumbai",
    "Delhi",
    "Pune",
    "Hyderabad",
    "Chennai",
    "Singapore",
    "USA",
    "UK",
    "Australia",
)

# Report placeholders for missing values.
NOT_SPECIFIED = "Not specified"
NOT_DEFINED = "Not Defined"
NOT_MENTIONED = "Not Mentioned"


@dataclass(frozen=True)
class JobLinkFilter:
    """Criteria for identifying job links by their anchor text and raw href."""

    min_length: int
    href_words: tuple[str, ...]
    denied_href_words: tuple[str, ...] = ()
    denied_phrases: tuple[str, ...] = ()
    text: Literal["text_tight", "text_spaced"] = "text_tight"
    match_href_case: bool = False


EARLY_LINK_FILTER = JobLinkFilter(6, JOB_HREF_WORDS[:1])
LOOSE_LINK_FILTER = JobLinkFilter(9, JOB_HREF_WORDS[:3])
STRICT_LINK_FILTER = JobLinkFilter(9, JOB_HREF_WORDS[:3], NON_JOB_HREF_WORDS[:3])
FALLBACK_LINK_FILTER = JobLinkFilter(7, JOB_HREF_WORDS)
PRESENCE_LINK_FILTER = JobLinkFilter(6, JOB_HREF_WORDS, NON_JOB_HREF_WORDS)
MAIN_LINK_FILTER = JobLinkFilter(
    6, JOB_HREF_WORDS, denied_phrases=NON_JOB_PHRASES, text="text_spaced"
)
LOOSE_NETWORK_LINK_FILTER = JobLinkFilter(1, ("/jobs/view/",), match_href_case=True)
NETWORK_LINK_FILTER = replace(
    LOOSE_NETWORK_LINK_FILTER, min_length=6, denied_phrases=NON_JOB_PHRASES
)


@dataclass(frozen=True)
class DiscoveryStrategy:
    """Rules for navigating from a company's website to its careers page and job listing page."""

    start: Literal["site_stripped", "site_tested"] = "site_stripped"
    career_words: tuple[str, ...] = CAREER_WORDS
    career_words_in: tuple[Literal["text_tight", "href"], ...] = ("text_tight", "href")
    probe_paths: tuple[str, ...] = COMMON_CAREER_PATHS
    calls_to_action: tuple[str, ...] = CALLS_TO_ACTION


BROAD_STRATEGY = DiscoveryStrategy()
MAIN_STRATEGY = DiscoveryStrategy(
    start="site_tested",
    career_words_in=("text_tight",),
    probe_paths=COMMON_CAREER_PATHS[:2],
    calls_to_action=(),
)


class Outcome(NamedTuple):
    """A company's status label and sort rank in a report."""

    status: str
    rank: int = 0


class StageOutcomes(NamedTuple):
    """The outcome to report for each stage at which a search can end."""

    no_site: Outcome
    no_careers_page: Outcome
    no_jobs: Outcome
    has_jobs: Outcome
    only_on_network: Outcome | None = None


@dataclass(frozen=True)
class ReportProfile:
    """Search and output configuration for one report.

    Attributes:
        route: strategy for finding the listing page.
        job_links: filter that selects job links on the listing page.
        slots: maximum number of jobs reported per company.
        job_pages: when to require a usable job detail page, if at all. With ``"before_limit"``
            dead links are dropped before the limit; with ``"after_limit"`` they count toward it.
        title_from: source of the job title: the anchor text or the detail page heading.
        location_from: text to search for ``location_words``, if any. A location found in the
            anchor text is removed from the title.
        no_location: placeholder used when no location is found.
        date_from: source of the job date; ``None`` if the report has no date columns.
        network_links: filter for network page links, used as a fallback when the site has no jobs.
        network_root: base URL (scheme and host) of the professional network.
        outcomes: scraping status and rank for each outcome. If ``None``, the report omits the
            scraping status and ranks companies by the completeness of their job data.
        job_status: whether to include a 'Found' / 'Not Found' column.
        pins: which pinned companies to promote: none, only those pinned regardless of whether
            they have jobs, or all.
    """

    route: DiscoveryStrategy
    job_links: JobLinkFilter
    slots: int = 3
    job_pages: Literal["before_limit", "after_limit"] | None = None
    title_from: Literal["link", "heading"] = "link"
    location_from: Literal["link", "page"] | None = None
    location_words: tuple[str, ...] = ()
    no_location: str = NOT_DEFINED
    date_from: Literal["run_month", "page", "undefined"] | None = "undefined"
    network_links: JobLinkFilter | None = None
    network_root: str = NETWORK_ROOT
    outcomes: StageOutcomes | None = None
    job_status: bool = False
    pins: Literal["unconditional", "all"] | None = None

    def __post_init__(self) -> None:
        reads_job_page = self.title_from == "heading" or "page" in (
            self.location_from,
            self.date_from,
        )
        if reads_job_page and not self.job_pages:
            raise ValueError("a profile that reads a job's own page must set job_pages")
        if self.slots < 1:
            raise ValueError("a report needs at least one job slot")

    def on_network(self, network_root: str) -> ReportProfile:
        """Return a copy that uses the given base URL for the professional network."""
        return replace(self, network_root=network_root)

    def by_links_alone(self) -> ReportProfile:
        """Return a copy that takes titles from anchor text and extracts no locations or dates."""
        return replace(self, title_from="link", location_from=None, date_from=None)

    @property
    def marks_network_presence(self) -> bool:
        """Whether a company without jobs counts as found if it has a network page."""
        return bool(self.outcomes and self.outcomes.only_on_network)


RANKED_HIRING = ReportProfile(
    route=MAIN_STRATEGY,
    job_links=MAIN_LINK_FILTER,
    location_from="link",
    location_words=TITLE_LOCATIONS,
    no_location=NOT_MENTIONED,
    date_from="run_month",
    network_links=NETWORK_LINK_FILTER,
    job_status=True,
    pins="unconditional",
)

THREE_SLOT = ReportProfile(
    route=BROAD_STRATEGY,
    job_links=STRICT_LINK_FILTER,
    job_pages="before_limit",
    location_from="page",
    location_words=(*PAGE_LOCATIONS, "Sydney", "Melbourne"),
    no_location="",
    date_from=None,
    outcomes=StageOutcomes(
        no_site=Outcome("Invalid website"),
        no_careers_page=Outcome("No careers page"),
        no_jobs=Outcome("No jobs found"),
        has_jobs=Outcome("Success"),
    ),
)

SEVEN_SLOT = replace(
    THREE_SLOT,
    slots=7,
    location_words=(*PAGE_LOCATIONS, "Sydney"),
    no_location=NOT_SPECIFIED,
)

DETAIL_TITLE = replace(
    THREE_SLOT,
    job_pages="after_limit",
    title_from="heading",
    location_words=PAGE_LOCATIONS,
    no_location=NOT_SPECIFIED,
)

DATED_REFRESH = replace(
    THREE_SLOT,
    date_from="page",
    outcomes=StageOutcomes(
        no_site=Outcome("Invalid Website", 5),
        no_careers_page=Outcome("No Career Page", 4),
        no_jobs=Outcome("Career page but no jobs", 3),
        has_jobs=Outcome("Jobs Found", 1),
    ),
)

STAGED_REFRESH = ReportProfile(
    route=DiscoveryStrategy(start="site_tested", calls_to_action=CALLS_TO_ACTION[:2]),
    job_links=LOOSE_LINK_FILTER,
    job_pages="before_limit",
    location_from="page",
    location_words=PAGE_LOCATIONS,
    outcomes=StageOutcomes(
        no_site=Outcome("Invalid"),
        no_careers_page=Outcome("No Career Page"),
        no_jobs=Outcome("Career page but no jobs"),
        has_jobs=Outcome("Job Found"),
    ),
)

PINNED_OUTCOME = replace(
    STAGED_REFRESH,
    location_words=(*PAGE_LOCATIONS, "Sydney"),
    outcomes=StageOutcomes(
        no_site=Outcome("Invalid", 6),
        no_careers_page=Outcome("No Career Page", 5),
        no_jobs=Outcome("Career page but no jobs", 4),
        has_jobs=Outcome("Job Found", 3),
    ),
    pins="all",
)

NETWORK_FALLBACK = ReportProfile(
    route=DiscoveryStrategy(start="site_tested"),
    job_links=FALLBACK_LINK_FILTER,
    network_links=LOOSE_NETWORK_LINK_FILTER,
    outcomes=StageOutcomes(
        no_site=Outcome("No Jobs Found", 5),
        no_careers_page=Outcome("No Jobs Found", 5),
        no_jobs=Outcome("No Jobs Found", 5),
        has_jobs=Outcome("Job Found", 3),
    ),
    job_status=True,
    pins="all",
)

NETWORK_PRESENCE = replace(
    NETWORK_FALLBACK,
    job_links=PRESENCE_LINK_FILTER,
    network_links=None,
    outcomes=NETWORK_FALLBACK.outcomes._replace(
        only_on_network=Outcome("Jobs on LinkedIn", 4)
    ),
)

# Profiles by report name. The long job list is excluded because it has its own search logic.
REPORT_PROFILES = {
    "ranked_hiring_report": RANKED_HIRING,
    "detail_title_report": DETAIL_TITLE,
    "seven_slot_run_report": SEVEN_SLOT,
    "three_slot_run_report": THREE_SLOT,
    "dated_roster_refresh": DATED_REFRESH,
    "staged_roster_refresh": STAGED_REFRESH,
    "pinned_outcome_report": PINNED_OUTCOME,
    "network_presence_report": NETWORK_PRESENCE,
    "network_fallback_report": NETWORK_FALLBACK,
}
