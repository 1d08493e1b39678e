"""Derive job sightings and a posting registry from the archived reports of earlier runs.

A company has at most one report per run, so a window partitioned by company is bounded by the
number of runs, regardless of archive size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hiretrace.functions.links import deduplicate_by_url
from hiretrace.functions.text import strip, text_key
from hiretrace.rules import NOT_DEFINED, NOT_MENTIONED, NOT_SPECIFIED

POSTING_KEY = ["row_id", "job_url"]
# The lower-cased status labels that the reports have used for each outcome.
OUTCOME_LABELS = {
    "hiring": ("success", "jobs found", "job found", "found"),
    "no_website": ("invalid", "invalid website"),
    "no_careers_page": ("no careers page", "no career page"),
    "no_jobs": ("no jobs found", "not found", "career page but no jobs"),
}
# Columns for which the registry keeps the latest non-null value.
_LATEST_NON_NULL_COLUMNS = ("title_key", "location")


def company_run_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by run time."""
    return Window.partitionBy("row_id").orderBy("run_at")


def deduplicate_reports(archive: DataFrame) -> DataFrame:
    """Return one row per company and run, with a cleaned, non-null ``jobs`` array.

    Jobs with a null or duplicate URL are dropped, and missing-value placeholders are replaced
    with null.
    """
    cleaned_jobs = F.transform(
        F.coalesce("jobs", F.array()),
        lambda job, idx: F.struct(
            job["url"].alias("job_url"),
            (idx + 1).alias("slot"),
            _nullify_placeholders(job["title"]).alias("title"),
            _nullify_placeholders(job["job_location"]).alias("location"),
            _nullify_placeholders(job["post_date"]).alias("post_date"),
        ),
    )
    jobs_with_url = F.filter(cleaned_jobs, lambda job: job["job_url"].isNotNull())
    return archive.distinct().withColumn(
        "jobs", deduplicate_by_url(jobs_with_url, "slot")
    )


def sightings(reports: DataFrame, *columns: str) -> DataFrame:
    """Explode :func:`deduplicate_reports` output to one row per job, keeping extra ``columns``."""
    jobs = reports.select("row_id", "run_at", *columns, F.inline_outer("jobs"))
    return jobs.filter(F.isnotnull("slot")).select(
        "row_id",
        "run_at",
        *columns,
        "slot",
        "job_url",
        "title",
        text_key("title").alias("title_key"),
        "location",
        "post_date",
    )


def build_registry_entries(reports: DataFrame) -> DataFrame:
    """Build one registry row per sighting, as input for :func:`merge_entries`."""
    return sightings(reports).selectExpr(
        *POSTING_KEY,
        "run_at AS first_seen",
        "run_at AS last_seen",
        "1L AS runs_seen",
        *_LATEST_NON_NULL_COLUMNS,
        *(
            f"if({name} IS NULL, null, run_at) AS {name}_seen"
            for name in _LATEST_NON_NULL_COLUMNS
        ),
    )


def merge_entries(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate registry entries to one row per posting, regardless of creation order.

    ``runs`` holds the ``row_id`` and ``run_at`` of every source report. A posting's ``closed_at``
    is its company's first run after ``last_seen``.
    """
    postings = entries.groupBy(*POSTING_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("runs_seen").alias("runs_seen"),
        *(
            F.max_by(name, f"{name}_seen").alias(name)
            for name in _LATEST_NON_NULL_COLUMNS
        ),
        *(
            F.max(f"{name}_seen").alias(f"{name}_seen")
            for name in _LATEST_NON_NULL_COLUMNS
        ),
    )
    next_runs = runs.select(
        "row_id",
        F.col("run_at").alias("last_seen"),
        F.lead("run_at").over(company_run_window()).alias("closed_at"),
    )
    with_closed_at = postings.join(next_runs, ["row_id", "last_seen"], "left")
    return with_closed_at.select(*postings.columns, "closed_at")


def get_company_runs(archive: DataFrame) -> DataFrame:
    """Return the archive's distinct (``row_id``, ``run_at``) pairs."""
    return archive.select("row_id", "run_at").distinct()


def build_posting_registry(archive: DataFrame) -> DataFrame:
    """Build the posting registry from the full archive."""
    return merge_entries(
        build_registry_entries(deduplicate_reports(archive)), get_company_runs(archive)
    )


def is_hiring() -> Column:
    """Return whether a raw archive row has a job with a non-null URL."""
    return F.expr("coalesce(exists(jobs.url, url -> url IS NOT NULL), false)")


def outcome() -> Column:
    """Map a report's ``run_status`` to its canonical outcome, or 'unknown'."""
    status = F.lower("run_status")
    cases = (
        F.when(status.isin(*labels), name) for name, labels in OUTCOME_LABELS.items()
    )
    return F.coalesce(*cases, F.lit("unknown"))


def _nullify_placeholders(value: Column) -> Column:
    stripped = strip(value)
    return F.when(
        ~stripped.isin("", NOT_SPECIFIED, NOT_DEFINED, NOT_MENTIONED), stripped
    )
