"""Hiring reports that run the same search with different rules, schemas and write strategies.

If set, ``limit`` restricts a report to the roster's first companies, and only their pages are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiretrace import rules
from hiretrace.functions.dates import as_utc
from hiretrace.operators import long_list
from hiretrace.operators.methodology import (
    build_detail_methodology,
    build_ranked_methodology,
    build_ranked_tables,
)
from hiretrace.operators.pages import apply_extract
from hiretrace.operators.report import (
    build_report,
    select_report_columns,
    compute_hiring_status,
    sort_by_rank,
    compute_run_totals,
)
from hiretrace.operators.search import Search, index_contents, index_pages
from hiretrace.plans.inputs import (
    open_limited_search,
    open_parsed_pages,
    read_page_fetches,
    read_roster,
)
from hiretrace.rules import DEFAULT_RUN_TIME, NETWORK_ROOT, RANKED_HIRING, ReportProfile
from hiretrace.session import map_concurrently
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import (
    resolve_output_path,
    overwrite_partitions,
    write_table,
    write_tables,
)
from hiretrace.sources.tables import PINNED_NAMES, ROSTER, read_board_markers

BACKFILL_CUT_OFFS = (date(2025, 10, 15), date(2025, 11, 15), date(2025, 12, 15))


def ranked_hiring_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    network_root: str = NETWORK_ROOT,
    limit: int | None = None,
) -> DataFrame:
    """Find each company's first three postings and rank companies by posting completeness.

    Jobs come from the company's site or hosted job board, falling back to the professional network
    only if there are none. Writes two tables to ``output``: ``Job_List`` (the full roster in rank
    order) and ``Methodology``. Both are overwritten together. If ``limit`` is set, both cover only
    the roster's first companies.
    """
    profile = RANKED_HIRING.on_network(network_root)
    report = _materialize_report(spark, data_dir, profile, run_time, limit)
    write_tables(build_ranked_tables(report), resolve_output_path(spark, output))
    return select_report_columns(report, RANKED_HIRING, "report_rank")


def run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network_root: str = NETWORK_ROOT,
    limit: int | None = None,
) -> DataFrame:
    """Compute the ranked report's company and job totals and write them below the methodology."""
    profile = RANKED_HIRING.on_network(network_root)
    companies = compute_hiring_status(
        open_limited_search(spark, data_dir, profile, limit)
    )
    totals = materialize(compute_run_totals(companies, F.col("jobs")), "totals")
    write_table(
        build_ranked_methodology(totals),
        f"{resolve_output_path(spark, output)}/Methodology",
    )
    return totals


def long_job_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """List up to three jobs per company, one row per job, with a search link if none is found."""
    roster = read_roster(spark, data_dir, limit)
    markers = list(read_board_markers(spark, data_dir, "early"))
    fetches = read_page_fetches(spark, data_dir, "http_status").filter(
        long_list.is_http_ok()
    )
    jobs = long_list.build_job_rows(
        long_list.read_listed_jobs(roster, fetches, markers)
    )
    sorted_jobs = materialize(jobs, "jobs").orderBy("row_id", "slot")
    return write_table(sorted_jobs, resolve_output_path(spark, output))


def detail_title_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Report up to three jobs per company, with title and location from each job's detail page.

    Writes the ``Data`` and ``Methodology`` tables to ``output``, overwriting both together.
    """
    path = resolve_output_path(spark, output)
    report = sort_by_rank(
        _materialize_report(spark, data_dir, rules.DETAIL_TITLE, limit=limit)
    )
    write_tables({"Data": report, "Methodology": build_detail_methodology(spark)}, path)
    return select_report_columns(
        spark.read.schema(report.schema).parquet(f"{path}/Data"), rules.DETAIL_TITLE
    )


def seven_slot_run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: int | None = None,
) -> DataFrame:
    """Write a report of up to seven live jobs per company, partitioned by run timestamp."""
    run_id = f"{as_utc(run_time):%Y-%m-%d_%H-%M-%S}"
    return _store_run(spark, data_dir, rules.SEVEN_SLOT, output, run_id, limit)


def three_slot_run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: int | None = None,
) -> DataFrame:
    """Write a report of up to three live jobs per company, partitioned by run timestamp."""
    run_id = f"{as_utc(run_time):%Y%m%d_%H%M%S}"
    return _store_run(spark, data_dir, rules.THREE_SLOT, output, run_id, limit)


def pinned_outcome_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rank companies by the stage their live job search reached, with pinned names first."""
    return _store_fixed_layout(spark, data_dir, rules.PINNED_OUTCOME, output, limit)


def network_presence_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network_root: str = NETWORK_ROOT,
    limit: int | None = None,
) -> DataFrame:
    """Rank companies by listed jobs, flagging those that have a network profile but no jobs."""
    profile = rules.NETWORK_PRESENCE.on_network(network_root)
    return _store_fixed_layout(spark, data_dir, profile, output, limit)


def network_fallback_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network_root: str = NETWORK_ROOT,
    limit: int | None = None,
) -> DataFrame:
    """Rank companies by listed jobs, falling back to network postings if the site has none."""
    profile = rules.NETWORK_FALLBACK.on_network(network_root)
    return _store_fixed_layout(spark, data_dir, profile, output, limit)


def indexed_hiring_status(
    spark: SparkSession,
    data_dir: str,
    *,
    index_path: str | None = None,
    network_root: str = NETWORK_ROOT,
) -> DataFrame:
    """Compute each company's pages, status and rank from a persisted crawl index.

    The index at ``index_path`` is the ``parsed_pages`` table, rebuilt if it is missing or the fetch
    log has changed. Search joins do not shuffle it, so later runs scale mainly with roster size.
    """
    profile = RANKED_HIRING.on_network(network_root)
    markers = list(read_board_markers(spark, data_dir))
    index = open_parsed_pages(
        spark, data_dir, resolve_output_path(spark, index_path), rebuild=True
    )
    pages = apply_extract(
        index.select("url_key", "links"), *index_contents(markers, profile)
    )
    search = Search.run(ROSTER.read(spark, data_dir), pages, markers, profile)
    return compute_hiring_status(search, PINNED_NAMES.read(spark, data_dir))


def hiring_rank_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cut_offs: Sequence[date] = BACKFILL_CUT_OFFS,
    network_root: str = NETWORK_ROOT,
) -> DataFrame:
    """Backfill each company's status and rank as of the start of each cut-off date.

    Each cut-off uses only the pages fetched before it, and the crawl is scanned once for all dates.
    Each date is written to an independent ``as_of`` partition, so it can be rerun on its own.
    ``rank_change`` depends on the cut-offs passed to this call and is therefore not persisted.
    """
    days = sorted(set(cut_offs))
    if not days:
        raise ValueError("give at least one cut-off")
    roster = ROSTER.read(spark, data_dir)
    pinned_names = PINNED_NAMES.read(spark, data_dir)
    markers = list(read_board_markers(spark, data_dir))
    versions = _index_pages_as_of_cutoffs(
        read_page_fetches(spark, data_dir), markers, days
    )
    profile = RANKED_HIRING.on_network(network_root)
    status_columns = ("job_status", "jobs", "report_rank")

    def compute_status_as_of(day: date) -> DataFrame:
        pages = versions.filter(
            (F.col("valid_from") <= day) & (F.col("valid_until") > day)
        )
        status = compute_hiring_status(
            Search.run(roster, pages, markers, profile), pinned_names
        )
        return status.select("row_id", F.lit(day).alias("as_of"), *status_columns)

    statuses = reduce(
        DataFrame.unionByName, map_concurrently(spark, compute_status_as_of, days)
    )
    backfill = overwrite_partitions(
        statuses, resolve_output_path(spark, output), "as_of", map(str, days)
    )
    previous_rank = F.lag("report_rank").over(
        Window.partitionBy("row_id").orderBy("as_of")
    )
    rank_change = F.col("report_rank") - previous_rank
    return backfill.select(
        "row_id", "as_of", *status_columns, rank_change.alias("rank_change")
    )


def _index_pages_as_of_cutoffs(
    fetches: DataFrame, markers: list[str], days: list[date]
) -> DataFrame:
    """Build a page index with one row per version that is current as of at least one cut-off."""
    cut_off_times = {day: datetime.combine(day, time.min, UTC) for day in days}
    next_cut_off = F.coalesce(
        *(
            F.when(F.col("fetched_at") < timestamp, day)
            for day, timestamp in cut_off_times.items()
        )
    )
    eligible_fetches = fetches.filter(F.col("fetched_at") < cut_off_times[days[-1]])
    dated_fetches = eligible_fetches.withColumn("valid_from", next_cut_off)
    versions = index_pages(
        dated_fetches, markers, RANKED_HIRING, keys=("url_key", "valid_from")
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("url_key").orderBy("valid_from")
    )
    valid_until = F.coalesce(next_valid_from, F.lit(date.max))
    return materialize(versions.withColumn("valid_until", valid_until), "pages")


def _materialize_report(
    spark: SparkSession,
    data_dir: str,
    profile: ReportProfile,
    run_time: datetime = DEFAULT_RUN_TIME,
    limit: int | None = None,
) -> DataFrame:
    """Materialize the report to scratch storage so sorting does not recompute its final joins."""
    pinned_names = PINNED_NAMES.read(spark, data_dir) if profile.pins else None
    search = open_limited_search(spark, data_dir, profile, limit)
    return materialize(build_report(search, pinned_names, run_time), "report")


def _store_fixed_layout(
    spark: SparkSession,
    data_dir: str,
    profile: ReportProfile,
    output: str | None,
    limit: int | None,
) -> DataFrame:
    report = _materialize_report(spark, data_dir, profile, limit=limit)
    report = select_report_columns(report, profile, "report_rank")
    write_table(sort_by_rank(report), resolve_output_path(spark, output))
    return report


def _store_run(
    spark: SparkSession,
    data_dir: str,
    profile: ReportProfile,
    output: str | None,
    run_id: str,
    limit: int | None,
) -> DataFrame:
    report = sort_by_rank(_materialize_report(spark, data_dir, profile, limit=limit))
    stored_report = write_table(
        report, f"{resolve_output_path(spark, output)}/run_id={run_id}"
    )
    return select_report_columns(stored_report, profile).select(
        F.lit(run_id).alias("run_id"), "*"
    )
