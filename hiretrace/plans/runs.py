"""Recurring jobs that update state from the previous run: a sheet, or a roster and an archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.dates import as_utc
from hiretrace.operators.methodology import build_ranked_tables
from hiretrace.operators.report import (
    build_report,
    select_report_columns,
    report_columns,
    status_column,
)
from hiretrace.operators.search import Search, index_pages
from hiretrace.operators.sequences import number_rows
from hiretrace.plans.inputs import open_search, open_stored_roster, read_page_fetches
from hiretrace.plans.sheets import roster_sheet_upsert
from hiretrace.rules import DATED_REFRESH, DEFAULT_RUN_TIME, NETWORK_ROOT, RANKED_HIRING
from hiretrace.sources.run_store import RunStore
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import (
    has_committed_version,
    resolve_output_path,
    write_tables,
)
from hiretrace.sources.spreadsheet import (
    DATED_HEADERS,
    resolve_headers,
    read_roster_with_headers,
    write_sheet,
)
from hiretrace.sources.tables import (
    PINNED_NAMES,
    ROSTER,
    RUN_ARCHIVE,
    read_board_markers,
)


def report_sheet_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_path: str | None = None,
    fetched_before: datetime | None = None,
) -> DataFrame:
    """Load a report's CSV sheet as the roster, refresh its job postings, and overwrite it.

    Accepts the headers of any report with one row per company. Existing headers and extra columns
    are preserved, missing dated refresh columns are added, and rows are sorted by outcome. Cells
    that this run does not populate keep their values. If the sheet does not exist, it is
    initialized from the roster in ``data_dir``. ``fetched_before`` excludes pages fetched at or
    after that time.

    Returns the updated sheet with each row's ``line_no`` and ``previous_line``. The latter is its
    line number in the old sheet, or its roster ``row_id`` on the first run.
    """
    path = resolve_output_path(spark, sheet_path)
    refresh_columns = report_columns(DATED_REFRESH)[1:]
    if has_committed_version(spark, path):
        roster, headers = read_roster_with_headers(spark, path)
    else:
        roster, headers = ROSTER.read(spark, data_dir), {}
        roster = roster.withColumnRenamed(status_column(roster), "scraping_status")
    headers |= resolve_headers(
        (column for column in refresh_columns if column not in headers), DATED_HEADERS
    )
    if fetched_before is None:
        search = open_search(spark, data_dir, DATED_REFRESH, roster=roster)
    else:
        markers = list(read_board_markers(spark, data_dir))
        fetches = read_page_fetches(spark, data_dir).filter(
            F.col("fetched_at") < as_utc(fetched_before)
        )
        pages = materialize(index_pages(fetches, markers, DATED_REFRESH), "pages")
        search = Search.run(roster, pages, markers, DATED_REFRESH)

    report = materialize(build_report(search), "report")
    sort_columns = ("report_rank", "row_id")
    write_sheet(report, sort_columns, headers, path)
    line_numbers = number_rows(report.select(*sort_columns), "line_no", *sort_columns)
    updated_sheet = select_report_columns(
        read_roster_with_headers(spark, path)[0], DATED_REFRESH
    )
    updated_sheet = updated_sheet.withColumnRenamed("row_id", "line_no")
    return line_numbers.selectExpr("line_no", "row_id AS previous_line").join(
        updated_sheet, "line_no"
    )


def archived_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    roster_path: str | None = None,
    archive_path: str | None = None,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    network_root: str = NETWORK_ROOT,
) -> DataFrame:
    """Upsert uploaded sheets into the roster, rank its companies, and archive the report.

    Returns each company's upsert outcome, its rank, and the number of job postings added and
    removed since its previous run. Writes ``report`` (``Job_List`` and ``Methodology``) and
    ``quarantine`` (rejected sheets and records) under ``output``. If the archive does not exist,
    it is initialized from the one in ``data_dir``.

    Each step overwrites its whole table and is idempotent. To recover an interrupted run, rerun
    it with the same ``run_time``.
    """
    output_root = resolve_output_path(spark, output)
    run_at = as_utc(run_time)
    roster_path, _ = open_stored_roster(spark, data_dir, roster_path)
    merged = roster_sheet_upsert(
        spark, data_dir, roster_path=roster_path, output=output_root
    )
    roster = ROSTER.read_at(spark, roster_path)
    search = open_search(spark, data_dir, roster=roster, network_root=network_root)
    report = materialize(
        build_report(search, PINNED_NAMES.read(spark, data_dir), run_at), "report"
    )
    write_tables(build_ranked_tables(report), f"{output_root}/report")

    current_run = report.select(
        "row_id", F.expr("job_status AS run_status"), _run_jobs(), "report_rank"
    )
    archive = RunStore(spark, archive_path or f"{output_root}/archive")
    archive.prepare(RUN_ARCHIVE.read_if_present(spark, data_dir))
    archive.replace_run(current_run, run_at)

    previous_run = (
        archive.read()
        .filter(F.col("run_at") < run_at)
        .groupBy("row_id")
        .agg(
            F.max("run_at").alias("previous_run_at"),
            F.max_by("jobs.url", "run_at").alias("before"),
        )
    )
    previous_urls = F.array_compact(F.coalesce("before", F.array()))
    roster_changes = merged.selectExpr("row_id", "outcome AS roster_change")
    return (
        roster_changes.join(current_run, "row_id")
        .join(previous_run, "row_id", "left")
        .select(
            *roster_changes.columns,
            "run_status",
            "report_rank",
            F.size("jobs").alias("jobs"),
            "previous_run_at",
            F.size(F.array_except("jobs.url", previous_urls)).alias("added_jobs"),
            F.size(F.array_except(previous_urls, "jobs.url")).alias("removed_jobs"),
        )
    )


def _run_jobs() -> Column:
    """Build this run's ``jobs`` array, excluding slots that hold stale values from earlier runs."""
    job_structs = ", ".join(
        f"(job{n}_url AS url, job{n}_title AS title,"
        f" job{n}_location AS job_location, job{n}_date AS post_date)"
        for n in range(1, RANKED_HIRING.slots + 1)
    )
    return F.expr(f"slice(array({job_structs}), 1, jobs_found) AS jobs")
