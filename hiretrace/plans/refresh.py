"""Jobs that write search results back to the stored roster for the next run to read.

Each job takes the location of a writable Parquet roster as ``roster_path``, defaulting to a scratch
copy of the roster in the data directory. The roster is replaced only after the new version is fully
written, so an interrupted job loses no rows and can be rerun to completion.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.text import is_blank
from hiretrace.operators.report import (
    RUN_COLUMNS,
    roster_limit_filter,
    build_report,
    select_report_columns,
    sort_by_rank,
    status_column,
    column_as_string,
    with_report_columns,
)
from hiretrace.operators.search import Search
from hiretrace.plans.inputs import (
    open_index,
    open_search,
    open_targeted_search,
    open_stored_roster,
)
from hiretrace.rules import DATED_REFRESH, STAGED_REFRESH, ReportProfile
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import write_table

# Each checkpoint rewrites the roster, so the checkpoint count is bounded regardless of backlog size.
ROWS_PER_SAVE = 10_000_000
FEWEST_SAVES = 2
MOST_SAVES = 10


def dated_roster_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    roster_path: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Update the stored roster with three live jobs and their date tokens, sorted by outcome.

    If set, only the first ``limit`` companies are updated and the rest are appended unchanged.
    """
    path, roster = open_stored_roster(spark, data_dir, roster_path)
    report = _build_refreshed_report(spark, data_dir, roster, DATED_REFRESH, limit)
    write_table(sort_by_rank(report), path)
    return select_report_columns(report, DATED_REFRESH, "report_rank")


def staged_roster_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    roster_path: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Overwrite the stored roster with up to three live jobs per company, preserving row order.

    If set, only the first ``limit`` companies are updated and the rest are appended unchanged.
    """
    path, roster = open_stored_roster(spark, data_dir, roster_path)
    report = _build_refreshed_report(spark, data_dir, roster, STAGED_REFRESH, limit)
    return select_report_columns(
        write_table(sort_by_rank(report), path), STAGED_REFRESH
    )


def trial_roster_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    roster_path: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Run the dated refresh on the first ``limit`` companies and pass the rest through unchanged.

    Only the pages needed to search those companies are read.
    """
    path, roster = open_stored_roster(spark, data_dir, roster_path)
    in_trial = roster_limit_filter(roster, limit)
    search = open_targeted_search(
        spark, data_dir, DATED_REFRESH, roster.filter(in_trial)
    )
    updated_roster = _checkpoint_roster(search, roster.filter(~in_trial), path)
    return select_report_columns(updated_roster, DATED_REFRESH).withColumn(
        "processed", in_trial
    )


def resumed_roster_refresh(
    spark: SparkSession, data_dir: str, *, roster_path: str | None = None
) -> DataFrame:
    """Resume the staged refresh for companies without a status, checkpointing progress.

    Pending rows are processed in batches, and the roster is written after each batch. Processed
    rows have a status, so the roster itself acts as the checkpoint and a restart skips them.
    """
    path, roster = open_stored_roster(spark, data_dir, roster_path)
    pending = materialize(
        roster.filter(_lacks_status(roster)).select("row_id"), "pending"
    )
    if batch_boundaries := _compute_batch_boundaries(pending):
        pages, markers = open_index(spark, data_dir, STAGED_REFRESH)
        for upper_bound in batch_boundaries:
            in_batch = _lacks_status(roster) & (F.col("row_id") <= upper_bound)
            search = Search.run(roster.filter(in_batch), pages, markers, STAGED_REFRESH)
            roster = _checkpoint_roster(search, roster.filter(~in_batch), path)
    pending_flags = pending.withColumn("was_pending", F.lit(True))
    return (
        select_report_columns(roster, STAGED_REFRESH)
        .join(pending_flags, "row_id", "left")
        .fillna(False)
    )


def _build_refreshed_report(
    spark: SparkSession,
    data_dir: str,
    roster: DataFrame,
    profile: ReportProfile,
    limit: int | None,
) -> DataFrame:
    """Build the report for a roster, leaving rows beyond ``limit`` unchanged and unranked."""
    if limit is None:
        report = build_report(open_search(spark, data_dir, profile, roster=roster))
    else:
        within_limit = roster_limit_filter(roster, limit)
        report = build_report(
            open_targeted_search(spark, data_dir, profile, roster.filter(within_limit))
        )
        unchanged_rows = with_report_columns(roster.filter(~within_limit), profile)
        report = report.unionByName(unchanged_rows, allowMissingColumns=True)
    return materialize(report, "report")


def _lacks_status(roster: DataFrame) -> Column:
    return is_blank(column_as_string(roster, status_column(roster)))


def _compute_batch_boundaries(pending: DataFrame) -> list[int]:
    """Return the inclusive upper ``row_id`` bounds of roughly equal-sized batches."""
    row_count, max_row_id = pending.agg(F.count("*"), F.max("row_id")).first()
    if not row_count:
        return []
    num_batches = min(max(ceil(row_count / ROWS_PER_SAVE), FEWEST_SAVES), MOST_SAVES)
    percentiles = [i / num_batches for i in range(1, num_batches)]
    return sorted(
        {
            *pending.agg(F.percentile_approx("row_id", percentiles)).first()[0],
            max_row_id,
        }
    )


def _checkpoint_roster(
    search: Search, unchanged_rows: DataFrame, path: str
) -> DataFrame:
    """Union the refreshed rows with the unchanged rows and write the roster to ``path``."""
    refreshed_rows = materialize(build_report(search).drop(*RUN_COLUMNS), "report")
    roster = refreshed_rows.unionByName(
        with_report_columns(unchanged_rows, search.profile)
    )
    return write_table(roster.orderBy("row_id"), path)
