"""Batch jobs over archived run reports: change detection, posting lifetimes and hiring trends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiretrace.functions.dates import (
    format_path_timestamp,
    to_micros,
    micros_between,
    time_bucket,
    utc_date,
)
from hiretrace.operators.archive import (
    POSTING_KEY,
    company_run_window,
    get_company_runs,
    deduplicate_reports,
    is_hiring,
    merge_entries,
    outcome,
    build_posting_registry,
    build_registry_entries,
    sightings,
)
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.sequences import BlockedWindow
from hiretrace.sources.sinks import (
    has_committed_version,
    resolve_output_path,
    overwrite_partitions,
    write_tables,
)
from hiretrace.sources.tables import ROSTER, RUN_ARCHIVE

REPOST_WINDOW = timedelta(days=90)


def archive_job_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the jobs in archived reports to a deduplicated sightings table, partitioned by run.

    Reloading a run overwrites only that run's partition.
    """
    archive = RUN_ARCHIVE.read(spark, data_dir)
    run_id = format_path_timestamp("run_at").alias("run_id")
    run_ids = [
        run.run_id
        for run in archive.select("run_at").distinct().select(run_id).collect()
    ]
    rows = (
        sightings(deduplicate_reports(archive))
        .select("*", run_id)
        .hint("rebalance", "run_id")
    )
    return overwrite_partitions(
        rows, resolve_output_path(spark, output), "run_id", run_ids
    ).drop("run_id")


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs added, removed or retitled between a company's consecutive reports."""
    reports = deduplicate_reports(RUN_ARCHIVE.read(spark, data_dir)).withColumns(
        {
            "run_before": F.lag("run_at").over(company_run_window()),
            "run_after": F.lead("run_at").over(company_run_window()),
        }
    )
    # Each sighting is the new side of one comparison and the old side of the next.
    comparison_sides = sightings(reports, "run_before", "run_after").selectExpr(
        *POSTING_KEY,
        "struct(title, title_key) AS job",
        "stack(2, run_before, run_at, true, run_at, run_after, false) AS (earlier, later, is_new)",
    )
    comparisons = (
        comparison_sides.dropna(subset=["earlier", "later"])
        .groupBy(*POSTING_KEY, "earlier", "later")
        .agg(
            F.expr("max(if(is_new, null, job)) AS old"),
            F.expr("max(if(is_new, job, null)) AS new"),
        )
    )
    changes = comparisons.selectExpr(
        "row_id",
        "later AS run_at",
        "job_url",
        "earlier AS previous_run_at",
        """CASE
            WHEN old IS NULL THEN 'added'
            WHEN new IS NULL THEN 'removed'
            WHEN old.title_key != new.title_key THEN 'retitled'
        END AS change_kind""",
        "old.title AS old_title",
        "new.title AS new_title",
    )
    return changes.filter(F.isnotnull("change_kind"))


def posting_registry_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert archived runs into a persistent registry with one row per posting ever reported.

    ``output`` holds the registry, ``postings``, and the reports already processed, ``merged``. Both
    tables are replaced together, so no run is counted twice, even if it arrives late, is replayed
    or is retried after an interruption.
    """
    path = resolve_output_path(spark, output)
    archive = RUN_ARCHIVE.read(spark, data_dir)
    if has_committed_version(spark, path):
        merged_runs = spark.read.parquet(f"{path}/merged")
        new_reports = deduplicate_reports(archive).join(
            merged_runs, merged_runs.columns, "anti"
        )
        existing_postings = spark.read.parquet(f"{path}/postings").drop("closed_at")
        runs = get_company_runs(merged_runs.unionByName(get_company_runs(archive)))
        postings = merge_entries(
            existing_postings.unionByName(build_registry_entries(new_reports)), runs
        )
    else:
        postings = build_posting_registry(archive)
        runs = get_company_runs(archive)
    write_tables({"postings": postings, "merged": runs}, path)
    registry = spark.read.schema(postings.schema).parquet(f"{path}/postings")
    return registry.drop("title_key_seen", "location_seen")


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcome transitions between each company's consecutive reports."""
    archive = RUN_ARCHIVE.read(spark, data_dir)
    reports = archive.select(
        "row_id", "run_at", outcome().alias("from_outcome")
    ).distinct()
    transitions = reports.withColumn(
        "to_outcome", F.lead("from_outcome").over(company_run_window())
    )
    counts = (
        transitions.dropna()
        .groupBy("from_outcome", "to_outcome")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("row_id").alias("companies"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_outcome"))
    return counts.withColumn("share", F.col("transitions") / total_outgoing)


def hiring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's streaks of runs with open jobs. A skipped run ends the streak."""
    archive = RUN_ARCHIVE.read(spark, data_dir)
    run_window = BlockedWindow(
        (), ("run_at",), time_bucket("run_at", timedelta(days=1))
    )
    run_calendar = run_window.neighbours(
        archive.select("run_at").distinct(),
        {"run_before": "run_at"},
        {"run_after": "run_at"},
    )
    hiring_reports = (
        archive.filter(is_hiring()).select("row_id", "run_at", "jobs.url").distinct()
    )
    is_new_streak = (
        ~F.lag("run_at").over(company_run_window()).eqNullSafe(F.col("run_before"))
    )
    return (
        skew_safe_join(hiring_reports, run_calendar, "run_at")
        .withColumn("streak", F.count_if(is_new_streak).over(company_run_window()))
        .withColumn("job_url", F.explode("url"))
        .groupBy("row_id", "streak")
        .agg(
            F.min("run_at").alias("started_at"),
            F.max("run_at").alias("ended_at"),
            F.count_distinct("run_at").cast("int").alias("runs"),
            F.count_distinct("job_url").alias("postings"),
            F.some(F.isnull("run_after")).alias("ongoing"),
        )
        .drop("streak")
    )


def hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of companies hiring and the number of new postings per sector and run."""
    archive = RUN_ARCHIVE.read(spark, data_dir)
    reports = archive.select(
        "row_id", "run_at", is_hiring().alias("is_hiring")
    ).distinct()
    new_postings = (
        archive.select(
            "row_id", "run_at", F.explode(F.array_compact("jobs.url")).alias("job_url")
        )
        .groupBy(*POSTING_KEY)
        .agg(F.min("run_at").alias("run_at"))
        .groupBy("row_id", "run_at")
        .count()
    )
    sector_stats = (
        _with_sector(
            reports.join(new_postings, ["row_id", "run_at"], "left"), spark, data_dir
        )
        .groupBy("sector", "run_at")
        .agg(
            F.count("*").alias("companies"),
            F.count_if("is_hiring").alias("hiring"),
            F.expr("coalesce(sum(count), 0) AS new_postings"),
        )
    )
    rolling_window = Window.partitionBy("sector").orderBy("run_at").rowsBetween(-2, 0)
    smoothed_share = F.sum("hiring").over(rolling_window) / F.sum("companies").over(
        rolling_window
    )
    shares = {
        "hiring_share": F.col("hiring") / F.col("companies"),
        "smoothed_share": smoothed_share,
    }
    return sector_stats.withColumns(shares)


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect postings that repost one of the same company's earlier jobs under a new URL.

    Posting start and end events are ordered by time within each company, title and location, and
    each start is matched to the latest preceding end. This avoids a pairwise self-join.
    """
    postings = build_posting_registry(RUN_ARCHIVE.read(spark, data_dir)).filter(
        F.isnotnull("title_key")
    )
    events = postings.selectExpr(
        *POSTING_KEY,
        "title_key",
        "lower(location) AS place",
        "stack(2, first_seen, false, last_seen, true) AS (at, is_end)",
    )
    event_window = (
        Window.partitionBy("row_id", "title_key", "place")
        .orderBy("at", "is_end", F.desc("job_url"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_end = F.last(
        F.when(F.col("is_end"), F.struct("at", "job_url")), ignorenulls=True
    )
    start_events = events.withColumn("earlier", latest_end.over(event_window)).filter(
        "NOT is_end"
    )
    return start_events.filter(
        micros_between("earlier.at", "at") <= to_micros(REPOST_WINDOW)
    ).select(
        *POSTING_KEY,
        "title_key",
        F.col("at").alias("first_seen"),
        F.col("earlier.job_url").alias("earlier_url"),
        F.datediff(utc_date("at"), utc_date("earlier.at")).alias("gap_days"),
    )


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival per sector, treating open postings as right-censored."""
    postings = _with_sector(
        build_posting_registry(RUN_ARCHIVE.read(spark, data_dir)), spark, data_dir
    )
    duration = F.datediff(
        utc_date(F.coalesce("closed_at", "last_seen")), utc_date("first_seen")
    )
    duration_counts = postings.groupBy("sector", duration.alias("duration_days")).agg(
        F.count("*").alias("postings"), F.count("closed_at").alias("closed")
    )
    sector_window = Window.partitionBy("sector")
    at_risk = F.sum("postings").over(sector_window.orderBy(F.desc("duration_days")))
    survival = F.product(F.expr("1 - closed / at_risk")).over(
        sector_window.orderBy("duration_days")
    )
    closures = duration_counts.withColumn("at_risk", at_risk).filter("closed > 0")
    return closures.select(
        "sector", "duration_days", "at_risk", "closed", survival.alias("survival")
    )


def _with_sector(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return skew_safe_join(
        rows, ROSTER.read(spark, data_dir).select("row_id", "sector"), "row_id"
    )
