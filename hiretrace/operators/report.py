"""Merge search results into the roster: job columns, statuses, ranks, pins and totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.companies import name_key, start_url
from hiretrace.functions.dates import as_utc
from hiretrace.functions.links import size_or_zero
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.search import Search
from hiretrace.rules import DEFAULT_RUN_TIME, NOT_DEFINED, StageOutcomes, ReportProfile

# Search results are nested in one struct to avoid name collisions with roster columns.
FOUND = "_found"
# Run metadata columns that are excluded from the written report.
RUN_COLUMNS = ("report_rank", "jobs_found")

# More jobs rank higher, and higher still if all have a location. Ranks 0 and 1 are for pins.
_COMPLETENESS_RANK = f"""
    CASE
        WHEN coalesce(array_size({FOUND}.jobs), 0) = 0 THEN if({FOUND}.careers_url IS NULL, 8, 7)
        WHEN forall({FOUND}.jobs, job -> job.location IS NOT NULL)
            THEN 5 - least(array_size({FOUND}.jobs), 3)
        ELSE if(array_size({FOUND}.jobs) >= 3, 5, 6)
    END"""


def roster_limit_filter(roster: DataFrame, count: int) -> Column:
    """Build a predicate that selects the first ``count`` roster companies, for a trial run."""
    last_id = (
        roster.select("row_id")
        .orderBy("row_id")
        .limit(count)
        .agg(F.max("row_id"))
        .first()[0]
    )
    return F.lit(False) if last_id is None else F.col("row_id") <= last_id


def status_column(roster: DataFrame) -> str:
    """Return the name of the roster's first scraping status column, or the default name."""
    matches = (
        name
        for name in roster.columns
        if "scraping status" in name.lower().replace("_", " ")
    )
    return next(matches, "scraping_status")


def column_as_string(roster: DataFrame, name: str) -> Column:
    """Return a roster column cast to string, escaping its name, or null if it is missing."""
    exists = name.lower() in (column.lower() for column in roster.columns)
    value = F.col(f"`{name.replace('`', '``')}`") if exists else F.lit(None)
    return value.cast("string")


def job_fields(profile: ReportProfile) -> tuple[str, ...]:
    """Return the report's per-job fields in output order."""
    if profile.date_from:
        return ("url", "title", "location", "date")
    return ("title", "url", "location")


def report_columns(profile: ReportProfile) -> list[str]:
    """Return the report's fixed columns in order, excluding any other roster columns."""
    slots = range(1, profile.slots + 1)
    return [
        "row_id",
        "company",
        "website",
        "careers_url",
        "listing_url",
        *(f"job{slot}_{field}" for slot in slots for field in job_fields(profile)),
        *(["job_status"] if profile.job_status else []),
        *(["scraping_status"] if profile.outcomes else []),
    ]


def with_report_columns(roster: DataFrame, profile: ReportProfile) -> DataFrame:
    """Cast all report columns except ``row_id`` to string, adding missing ones as null."""
    aliases = {"scraping_status": status_column(roster)}
    names = [
        aliases.get(name, name) for name in report_columns(profile) if name != "row_id"
    ]
    string_cols = {name for name, data_type in roster.dtypes if data_type == "string"}
    updates = {
        name: column_as_string(roster, name)
        for name in names
        if name not in string_cols
    }
    return roster.withColumns(updates) if updates else roster


def select_report_columns(
    report: DataFrame, profile: ReportProfile, *extra: str
) -> DataFrame:
    """Project a report to :func:`report_columns`, normalizing the status column name."""
    status = column_as_string(report, status_column(report))
    return report.withColumn("scraping_status", status).select(
        *report_columns(profile), *extra
    )


def evaluate_companies(search: Search, pins: DataFrame | None = None) -> DataFrame:
    """Return the roster with a :data:`FOUND` struct of each row's search results and outcome.

    The outcome consists of ``job_status``, ``scraping_status`` and ``report_rank``. Values from
    previous runs are ignored.
    """
    profile = search.profile
    findings = search.findings().select(
        F.col("site").alias("_site"), F.struct("*").alias(FOUND)
    )
    df = skew_safe_join(
        search.roster.withColumn("_site", start_url(profile.route)), findings, "_site"
    )

    result = F.col(FOUND)
    has_jobs = size_or_zero(result["jobs"]) > 0
    is_found = (
        has_jobs | result["on_network"] if profile.marks_network_presence else has_jobs
    )
    if profile.outcomes:
        status, rank = (
            _resolve_outcome(result, profile.outcomes, attr)
            for attr in ("status", "rank")
        )
    else:
        status = F.lit(None).cast("string")
        rank = F.expr(_COMPLETENESS_RANK)

    if profile.pins and pins is not None:
        df = _with_pin(
            df, pins.filter("not needs_jobs") if profile.pins != "all" else pins
        )
        pin = F.when(~F.col("_pin.needs_jobs") | has_jobs, F.col("_pin"))
        status = F.coalesce(pin["forced_status"], status)
        rank = F.coalesce(pin["pin_rank"], rank)

    evaluation = F.struct(
        *(result[name].alias(name) for name in ("careers_url", "listing_url", "jobs")),
        F.when(is_found, "Found").otherwise("Not Found").alias("job_status"),
        status.alias("scraping_status"),
        rank.alias("report_rank"),
    )
    return df.withColumn(FOUND, evaluation).drop("_site", "_pin")


def compute_hiring_status(search: Search, pins: DataFrame | None = None) -> DataFrame:
    """Return each roster row's page URLs, ``jobs`` count, ``job_status`` and ``report_rank``."""
    results = evaluate_companies(search, pins).select("row_id", f"{FOUND}.*")
    return results.withColumn("jobs", size_or_zero("jobs")).drop("scraping_status")


def build_report(
    search: Search, pins: DataFrame | None = None, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge this run's results into the roster, and add ``report_rank`` and ``jobs_found``.

    Report columns missing from the roster are added as strings. Existing values are kept where this
    run produces none, so a stale job can appear alongside a status that says there are no jobs.
    """
    profile = search.profile
    roster = search.roster
    result = F.col(FOUND)
    default_location = F.lit(profile.no_location)
    default_date = _date_placeholder(profile, run_time)

    def fill_defaults(job: Column) -> Column:
        with_location = job.withField(
            "location", F.coalesce(job["location"], default_location)
        )
        return with_location.withField("date", F.coalesce(job["date"], default_date))

    source_exprs = {
        name: f"{FOUND}.{name}" for name in ("careers_url", "listing_url")
    } | {
        f"job{slot + 1}_{field}": f"get(_jobs, {slot}).{field}"
        for slot in range(profile.slots)
        for field in job_fields(profile)
    }
    updates = {
        name: F.expr(f"coalesce({expr}, {name})") for name, expr in source_exprs.items()
    }
    if profile.job_status:
        updates["job_status"] = result["job_status"]
    if profile.outcomes:
        updates[status_column(roster)] = result["scraping_status"]
    return (
        with_report_columns(evaluate_companies(search, pins), profile)
        .withColumn("_jobs", F.transform(result["jobs"], fill_defaults))
        .withColumns(
            updates
            | {
                "report_rank": result["report_rank"],
                "jobs_found": size_or_zero("_jobs"),
            }
        )
        .drop(FOUND, "_jobs")
    )


def sort_by_rank(report: DataFrame) -> DataFrame:
    """Sort the report for output by rank, then roster order, and drop the run metadata columns.

    A profile without ranking gives every row the same rank, which preserves the roster order.
    """
    return report.orderBy(F.asc_nulls_last("report_rank"), "row_id").drop(*RUN_COLUMNS)


def compute_run_totals(companies: DataFrame, job_count: Column) -> DataFrame:
    """Return one row counting all companies, those with and without jobs, and total jobs."""
    return companies.agg(
        F.count("*").alias("companies"),
        F.count_if(job_count > 0).alias("with_jobs"),
        F.count_if(job_count == 0).alias("without_jobs"),
        F.coalesce(F.sum(job_count), F.lit(0)).alias("jobs"),
    )


def _with_pin(df: DataFrame, pins: DataFrame) -> DataFrame:
    pins_by_name = pins.select(
        F.col("name_key").alias("_name"), F.struct("*").alias("_pin")
    )
    return skew_safe_join(
        df.withColumn("_name", name_key()), pins_by_name, "_name"
    ).drop("_name")


def _resolve_outcome(result: Column, outcomes: StageOutcomes, attr: str) -> Column:
    """Return the status or rank of the furthest stage that the search reached."""
    value = F.when(size_or_zero(result["jobs"]) > 0, getattr(outcomes.has_jobs, attr))
    if outcomes.only_on_network:
        value = value.when(
            result["on_network"], getattr(outcomes.only_on_network, attr)
        )
    return (
        value.when(result["careers_url"].isNotNull(), getattr(outcomes.no_jobs, attr))
        .when(result["site"].isNotNull(), getattr(outcomes.no_careers_page, attr))
        .otherwise(getattr(outcomes.no_site, attr))
    )


def _date_placeholder(profile: ReportProfile, run_time: datetime) -> Column:
    if profile.date_from == "run_month":
        return F.date_format(F.lit(as_utc(run_time).date()), "MMMM yyyy")
    return F.lit("" if profile.date_from == "page" else NOT_DEFINED)
