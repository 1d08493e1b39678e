"""Export reports as CSV files with the headers their consumers expect."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.operators import long_list
from hiretrace.operators.methodology import (
    build_detail_methodology,
    build_ranked_methodology,
)
from hiretrace.operators.report import (
    build_report,
    select_report_columns,
    report_columns,
    compute_run_totals,
)
from hiretrace.operators.sequences import BlockedWindow
from hiretrace.operators.suite import Suite
from hiretrace.plans.inputs import open_limited_search, read_page_fetches, read_roster
from hiretrace.rules import (
    DEFAULT_RUN_TIME,
    NETWORK_ROOT,
    RANKED_HIRING,
    REPORT_PROFILES,
)
from hiretrace.session import map_concurrently
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import resolve_output_path
from hiretrace.sources.spreadsheet import (
    DATED_HEADERS,
    REPORT_HEADERS,
    UNDATED_HEADERS,
    resolve_headers,
    read_sheet,
    write_sheet,
)
from hiretrace.sources.tables import PINNED_NAMES, read_board_markers

LONG_LIST = "long_job_list"
REPORTS = (*REPORT_PROFILES, LONG_LIST)

# The headers that differ from the main report's.
_LONG_LIST_HEADERS = {
    "company": "Company",
    "title": "Job Title",
    "location": "Location",
    "job_link": "Job Link",
    "source": "Source",
}
_OWN_HEADERS = {
    "detail_title_report": UNDATED_HEADERS,
    "seven_slot_run_report": UNDATED_HEADERS,
    "three_slot_run_report": UNDATED_HEADERS,
    "dated_roster_refresh": DATED_HEADERS,
}
_METHODOLOGIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "ranked_hiring_report": lambda df: build_ranked_methodology(
        compute_run_totals(df, F.col("jobs_found"))
    ),
    "detail_title_report": lambda df: build_detail_methodology(df.sparkSession),
}


def spreadsheet_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    network_root: str = NETWORK_ROOT,
    limit: int | None = None,
) -> DataFrame:
    """Export the ranked report as CSV files for a spreadsheet, and return the written records.

    ``line_no`` numbers the records across all files, ordered by file name.
    """
    path = resolve_output_path(spark, output)
    pinned_names = PINNED_NAMES.read(spark, data_dir)
    search = open_limited_search(
        spark, data_dir, RANKED_HIRING.on_network(network_root), limit
    )
    report = materialize(build_report(search, pinned_names, run_time), "report")
    write_sheet(report, ("report_rank", "row_id"), REPORT_HEADERS, path)
    return _read_numbered_records(spark, path, REPORT_HEADERS)


def report_suite_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    reports: Sequence[str] = REPORTS,
    network_root: str = NETWORK_ROOT,
    limit: int | None = None,
) -> DataFrame:
    """Run several reports together over one crawl, and export each as CSV files.

    Each report overwrites ``<output>/<name>``; its methodology, if any, is written alongside it to
    ``<name>_Methodology``. The roster is not modified. Returns one row per non-empty cell in the
    exported reports. Page reads are mostly limited to those reachable from the roster's companies,
    or from the first ``limit`` companies if set.
    """
    if not reports or not set(reports) <= set(REPORTS):
        raise ValueError(f"choose reports among {', '.join(REPORTS)}")
    root = resolve_output_path(spark, output)
    pinned_names = PINNED_NAMES.read(spark, data_dir)
    profiles = {
        name: profile.on_network(network_root)
        for name, profile in REPORT_PROFILES.items()
        if name in reports
    }
    suite = Suite.run(
        read_roster(spark, data_dir, limit),
        read_page_fetches(spark, data_dir, "http_status"),
        list(read_board_markers(spark, data_dir)),
        list(profiles.values()),
    )

    def export_report(name: str) -> DataFrame:
        if profile := profiles.get(name):
            report = build_report(suite.search(profile), pinned_names, run_time)
            df = select_report_columns(report, profile, "report_rank", "jobs_found")
            sort_keys = ("report_rank", "row_id")
        else:
            listed_jobs = suite.listed_jobs(
                list(read_board_markers(spark, data_dir, "early"))
            )
            df = long_list.build_job_rows(listed_jobs)
            sort_keys = ("row_id", "slot")
        df = materialize(df, "report")
        headers = _get_report_headers(name)
        path = f"{root}/{name}"
        write_sheet(df, sort_keys, headers, path)
        if build_methodology := _METHODOLOGIES.get(name):
            header = {"Methodology": "Methodology"}
            write_sheet(
                build_methodology(df), ("line_no",), header, f"{path}_Methodology"
            )
        return _unpivot_to_cells(
            name, _read_numbered_records(spark, path, headers), headers
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, export_report, dict.fromkeys(reports))
    )


def _get_report_headers(report: str) -> Mapping[str, str]:
    fixed_headers = {
        "ranked_hiring_report": REPORT_HEADERS,
        LONG_LIST: _LONG_LIST_HEADERS,
    }
    if report in fixed_headers:
        return fixed_headers[report]
    return resolve_headers(
        report_columns(REPORT_PROFILES[report])[1:], _OWN_HEADERS.get(report)
    )


def _read_numbered_records(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a CSV export and add a global ``line_no``. Only one row per file is shuffled."""
    records = materialize(read_sheet(spark, path, list(headers)), "records")
    file_stats = records.groupBy("file_name").agg(
        F.count("*").alias("records"), F.max("place_in_file").alias("last_place")
    )
    window = BlockedWindow((), ("file_name",), F.col("file_name"))
    file_stats = window.running_total(file_stats, "last_line", F.col("records"))
    line_no = F.expr("last_line - (last_place - place_in_file) AS line_no")
    return records.join(F.broadcast(file_stats), "file_name").select(line_no, *headers)


def _unpivot_to_cells(
    report: str, records: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    cells = records.select(
        "line_no", F.posexplode(F.array(*headers)).alias("at", "cell")
    )
    return cells.dropna().select(
        F.lit(report).alias("report"),
        "line_no",
        (F.col("at") + 1).alias("column_no"),
        F.get(F.lit(list(headers.values())), "at").alias("header"),
        "cell",
    )
