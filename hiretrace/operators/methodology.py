"""Build the line-numbered methodology tables that accompany each report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.operators.report import sort_by_rank, compute_run_totals

_RANKED_METHOD = (
    "1. Take each company's name and website from the roster",
    "2. Find its careers page by a link on the home page, or at a usual path",
    "3. Go on to a hosted job board if the careers page links to one",
    "4. Keep the first three links there that look like job postings",
    "5. Split each link's text into title and location, and stamp it with the run's month",
    "6. Use the company's page on the professional network if its site shows no jobs",
    "7. Sort the companies by how many jobs they have and how complete these are",
)
_DETAIL_METHOD = (
    "Every company on the roster was looked up in the latest crawl.",
    "A careers page is the first careers link on the home page, or else a usual path.",
    "The listing is reached by a call to action or a job board link, if there is one.",
    "Titles and locations of the first three postings come from their own pages.",
    "All other cells of the roster are as they were.",
)
# Display labels for the totals in the ranked report's summary.
_TOTAL_LABELS = {
    "companies": "Total Companies Processed",
    "with_jobs": "Companies With Jobs",
    "without_jobs": "Companies Without Jobs",
    "jobs": "Total Jobs Found",
}


def build_ranked_methodology(totals: DataFrame) -> DataFrame:
    """Build the ranked report's methodology, followed by a summary of the single-row ``totals``."""
    summary_lines = [
        F.concat(F.lit(f"{label}: "), name) for name, label in _TOTAL_LABELS.items()
    ]
    return _explode_numbered_lines(
        totals, [*_RANKED_METHOD, "", "Summary", *summary_lines]
    )


def build_ranked_tables(report: DataFrame) -> dict[str, DataFrame]:
    """Build the two output tables for a materialized ranked report, keyed by table name."""
    methodology = build_ranked_methodology(
        compute_run_totals(report, F.col("jobs_found"))
    )
    return {"Job_List": sort_by_rank(report), "Methodology": methodology}


def build_detail_methodology(spark: SparkSession) -> DataFrame:
    """Build the methodology for the report that extracts titles from job detail pages."""
    return _explode_numbered_lines(spark.range(1, numPartitions=1), _DETAIL_METHOD)


def _explode_numbered_lines(
    single_row: DataFrame, lines: Sequence[Column | str]
) -> DataFrame:
    numbered = single_row.select(F.posexplode(F.array(*map(F.lit, lines))))
    return numbered.select(
        (F.col("pos") + 1).alias("line_no"), F.col("col").alias("Methodology")
    )
