"""Streaming jobs for host monitoring: error bursts, crawl visits and home page outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiretrace.functions.companies import site_tested
from hiretrace.functions.dates import to_micros, micros_between, time_bucket, utc_date
from hiretrace.functions.urls import url_key
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.pages import is_answered, is_usable
from hiretrace.operators.sequences import fetch_order_window
from hiretrace.rules import CRAWL_DELAY
from hiretrace.sources.tables import ROSTER
from hiretrace.streaming.runner import FetchStream, FetchJournal, collect_fetch_days
from hiretrace.streaming.state import RetractableTable

# Minimum sample size: windows with fewer requests are too unreliable to flag.
MIN_WINDOW_FETCHES = 3
# Session timeout: a longer gap between requests ends a visit.
VISIT_GAP = timedelta(minutes=30)


def stream_host_error_windows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag one-hour windows in which at least half of the requests to a host are blocked or fail.

    Companies on that host would otherwise appear to have no jobs. Windows slide every 15 minutes,
    and late data can add or retract a flag.
    """
    return HostErrorWindows(spark, data_dir, output).catch_up()


def stream_crawl_visits(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize the requests to each host into visits and count crawl delay violations.

    Late data can extend a visit or merge two visits.
    """
    return CrawlVisits(spark, data_dir, output).catch_up()


def stream_site_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Record an alert when a roster company's home page goes down or recovers.

    Late data is applied in event-time order and can add or retract alerts.
    """
    return SiteAlerts(spark, data_dir, output).catch_up()


class HostErrorWindows(FetchStream):
    """Recomputes the windows affected by new fetches and updates the ``flagged`` table."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        super().__init__(spark, data_dir, output)
        self.journal = FetchJournal(
            spark, f"{self.path}/journal", "hostname string, failed boolean"
        )
        schema = (
            "hostname string, window_start timestamp, fetches bigint, failures bigint"
        )
        keys = ("hostname", "window_start")
        self.flagged = RetractableTable(spark, f"{self.path}/flagged", schema, keys)

    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        failed_expr = "http_status IS NULL OR http_status IN (403, 429) OR http_status >= 500 AS failed"
        return fetch_log.selectExpr(
            "fetch_id", "fetched_at", "hostname", failed_expr
        ).dropna()

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_fetches = self.journal.record(batch.distinct(), batch_id)
        window_start = F.window("fetched_at", "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )
        affected_windows = new_fetches.select("hostname", window_start).distinct()
        fetches = self.journal.around(
            batch_id, new_fetches.select("hostname").distinct(), (-1, 0, 1)
        )
        error_windows = (
            fetches.select("hostname", window_start, "failed")
            .groupBy(*affected_windows.columns)
            .agg(F.count("*").alias("fetches"), F.count_if("failed").alias("failures"))
            .filter(f"fetches >= {MIN_WINDOW_FETCHES} AND 2 * failures >= fetches")
            .join(affected_windows, affected_windows.columns, "semi")
        )
        self.flagged.correct(
            error_windows, self.flagged.read(batch_id, affected_windows), batch_id
        )

    def result(self) -> DataFrame:
        return self.flagged.read().withColumn(
            "failure_share", F.expr("failures / fetches")
        )


class CrawlVisits(FetchStream):
    """Incrementally merges each batch's requests into the ``visits`` table.

    Visits only grow, so the only history a batch needs is the requests within one crawl delay of
    its own and the visits near its time range. A continuously active host stays a single visit row.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        super().__init__(spark, data_dir, output)
        journal_schema = "hostname string, tick bigint, is_answered boolean"
        self.journal = FetchJournal(spark, f"{self.path}/journal", journal_schema)
        visit_schema = (
            "hostname string, started_at timestamp, ended_at timestamp, fetches bigint,"
            " answered bigint, hasty bigint"
        )
        self.visits = RetractableTable(
            spark, f"{self.path}/visits", visit_schema, ("hostname", "started_at")
        )

    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        bucket = time_bucket("fetched_at", CRAWL_DELAY).alias("tick")
        columns = (
            "fetch_id",
            "fetched_at",
            "hostname",
            bucket,
            is_answered().alias("is_answered"),
        )
        return fetch_log.select(*columns).dropna()

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_fetches = self.journal.record(batch.distinct(), batch_id)
        buckets = new_fetches.selectExpr(
            "hostname", "explode(sequence(tick - 1, tick + 1)) AS tick"
        )
        fetches = self.journal.around(batch_id, buckets.distinct(), (-1, 0, 1))
        increments = _build_visit_increments(
            fetches.withColumn("is_new", F.col("batch") == batch_id)
        )
        time_ranges = new_fetches.groupBy("hostname").agg(
            (F.min("fetched_at") - VISIT_GAP).alias("since"),
            (F.max("fetched_at") + VISIT_GAP).alias("until"),
        )
        existing_visits = self.visits.read(batch_id, time_ranges.select("hostname"))
        affected_visits = existing_visits.join(time_ranges, "hostname").filter(
            "ended_at >= since AND started_at <= until"
        )
        affected_visits = affected_visits.select(*existing_visits.columns)
        self.visits.correct(
            _merge_visits(increments.unionByName(affected_visits)),
            affected_visits,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.visits.read()


class SiteAlerts(FetchStream):
    """Replays the affected sites' fetches from the batch's earliest day and updates ``alerts``."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        super().__init__(spark, data_dir, output)
        self.journal = FetchJournal(
            spark, f"{self.path}/journal", "url_key string, new_state string"
        )
        schema = (
            "fetch_id bigint, url_key string, new_state string, fetched_at timestamp,"
            " down_since timestamp"
        )
        self.alerts = RetractableTable(
            spark, f"{self.path}/alerts", schema, ("url_key", "fetch_id")
        )

    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        state = F.when(is_usable(), "up").otherwise("down").alias("new_state")
        return fetch_log.select(
            "fetch_id", "fetched_at", url_key("url").alias("url_key"), state
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        roster = ROSTER.read(self.spark, self.data_dir)
        home_page_keys = roster.select(
            url_key(site_tested()).alias("url_key")
        ).distinct()
        new_fetches = self.journal.record(
            skew_safe_join(batch, home_page_keys, "url_key", "semi").distinct(),
            batch_id,
        )
        if not (days := collect_fetch_days(new_fetches)):
            return
        affected_sites = new_fetches.select("url_key").distinct()
        existing_alerts = self.alerts.read(batch_id, affected_sites)
        in_replay_range = utc_date("fetched_at") >= days[0]
        # A site's last alert before the replay seeds its state, so earlier fetches are not needed.
        latest = F.max_by(
            F.struct(*batch.columns), F.struct("fetched_at", "fetch_id")
        ).alias("last")
        last_alerts = (
            existing_alerts.filter(~in_replay_range)
            .groupBy("url_key")
            .agg(latest)
            .select("last.*")
        )
        recent_fetches = self.journal.rows(batch_id + 1).filter(
            F.col("fetch_day") >= days[0]
        )
        fetches = skew_safe_join(
            recent_fetches, affected_sites, "url_key", "semi"
        ).select(*batch.columns)
        changes = _detect_state_changes(fetches.unionByName(last_alerts))
        self.alerts.correct(
            changes.filter(in_replay_range),
            existing_alerts.filter(in_replay_range),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().withColumnRenamed("fetched_at", "changed_at")


def _build_visit_increments(fetches: DataFrame) -> DataFrame:
    """Aggregate new fetches into visit increments per host and time bucket.

    A ``tick`` bucket spans one crawl delay, so every request after its first violates the delay
    (``hasty``). The first is compared with the last request of the previous bucket. Bursts of any
    size can therefore be aggregated without sorting.
    """
    exploded = fetches.select(
        "*", F.posexplode(F.expr("array(tick, tick + 1)")).alias("later", "at")
    )
    in_bucket = F.col("later") == 0
    is_new = F.col("is_new")
    fetched_at = F.col("fetched_at")

    def count_compliant_requests(condition: Column) -> Column:
        first_at = F.min(F.when(in_bucket & condition, fetched_at))
        previous_at = F.max(F.when(~in_bucket & condition, fetched_at))
        respects_delay = micros_between(previous_at, first_at) >= to_micros(CRAWL_DELAY)
        return F.coalesce(respects_delay, first_at.isNotNull()).cast("int")

    new_count = F.count_if(in_bucket & is_new)
    bucket_stats = exploded.groupBy("hostname", "at").agg(
        F.min(F.when(is_new, fetched_at)).alias("started_at"),
        F.max(F.when(is_new, fetched_at)).alias("ended_at"),
        new_count.alias("fetches"),
        F.count_if(in_bucket & is_new & F.col("is_answered")).alias("answered"),
        (
            new_count
            - count_compliant_requests(F.lit(True))
            + count_compliant_requests(~is_new)
        ).alias("hasty"),
    )
    return _aggregate_visits(
        bucket_stats.dropna(), time_bucket("started_at", VISIT_GAP)
    )


def _merge_visits(pieces: DataFrame) -> DataFrame:
    host_window = Window.partitionBy("hostname").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = pieces.withColumn("pause", micros_between(previous_end, "started_at"))
    visit_id = F.count_if(F.col("pause") > to_micros(VISIT_GAP)).over(host_window)
    return _aggregate_visits(with_gaps.withColumn("visit", visit_id), F.col("visit"))


def _aggregate_visits(pieces: DataFrame, group_key: Column) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("fetches", "answered", "hasty"))
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    return (
        pieces.groupBy("hostname", group_key.alias("group"))
        .agg(*bounds, *sums)
        .drop("group")
    )


def _detect_state_changes(fetches: DataFrame) -> DataFrame:
    """Return the fetches that change a site's state, assuming an initial state of ``up``."""
    site_window = fetch_order_window("url_key")
    with_old_state = site_window.neighbours(fetches, {"old_state": "new_state"})
    changes = with_old_state.filter("new_state != coalesce(old_state, 'up')").drop(
        "old_state"
    )
    with_down_since = site_window.neighbours(changes, {"down_since": "fetched_at"})
    return with_down_since.withColumn(
        "down_since", F.expr("if(new_state = 'up', down_since, null)")
    )
