"""Streaming jobs that store deduplicated crawler fetches and the latest version of each page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.text import SPACE
from hiretrace.operators.pages import recency_key, get_usable_fetches
from hiretrace.sources.batches import AppendTable
from hiretrace.sources.tables import FETCH_LOG
from hiretrace.streaming.runner import FetchStream, FetchJournal, fetch_day
from hiretrace.streaming.state import UpsertTable


def stream_fetch_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the fetch log: deduplicate, validate, and quarantine unusable fetches.

    Writes the tables ``usable``, partitioned by fetch day, and ``quarantine`` under ``output``.
    Returns fetch counts across both tables by day and verdict.
    """
    return FetchIngest(spark, data_dir, output).catch_up()


def stream_page_snapshot(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the page snapshot. A late-arriving fetch never overwrites a newer version."""
    return PageSnapshot(spark, data_dir, output).catch_up()


class FetchIngest(FetchStream):
    """Deduplicates fetches and routes each to ``usable`` or ``quarantine`` with its verdict."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        super().__init__(spark, data_dir, output)
        schema = f"{FETCH_LOG.schema}, verdict string, fetch_day date"
        self.journal = FetchJournal(spark, f"{self.path}/journal", "verdict string")
        self.usable = AppendTable(spark, f"{self.path}/usable", schema, ["fetch_day"])
        self.quarantine = AppendTable(spark, f"{self.path}/quarantine", schema)

    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        verdict = (
            F.when(~F.col("url").rlike(f"(?i)^{SPACE}*https?://"), "bad_url")
            .when(F.isnull("http_status"), "no_answer")
            .when(F.col("http_status") >= 400, "error_status")
            .when(F.isnull("html"), "no_body")
            .otherwise("usable")
        )
        return fetch_log.select("*", verdict.alias("verdict"), fetch_day())

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        journal_entries = batch.select("fetch_id", "fetched_at", "verdict").distinct()
        new_ids = self.journal.record(journal_entries, batch_id).select("fetch_id")
        is_usable = F.col("verdict") == "usable"
        for table, condition in (
            (self.usable, is_usable),
            (self.quarantine, ~is_usable),
        ):
            deduplicated = batch.filter(condition).dropDuplicates(["fetch_id"])
            new_fetches = deduplicated.join(new_ids, "fetch_id", "semi")
            table.append(new_fetches.hint("rebalance", "fetch_day"), batch_id)

    def result(self) -> DataFrame:
        stored = self.usable.read().unionByName(self.quarantine.read())
        return stored.groupBy("fetch_day", "verdict").agg(
            F.count("*").alias("fetches"),
            F.expr(
                "count_if(logged_at > fetched_at + INTERVAL 1 HOUR) AS late_fetches"
            ),
        )


class PageSnapshot(FetchStream):
    """Upserts the latest usable page for each URL, including its HTML, into the ``pages`` table."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        super().__init__(spark, data_dir, output)
        schema = (
            "url_key string, fetch_id bigint, fetched_at timestamp, first_fetched_at timestamp,"
            " html_chars int, html string"
        )
        self.pages = UpsertTable(
            spark, f"{self.path}/pages", schema, "url_key", _get_latest_pages
        )

    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        derived = F.expr("fetched_at AS first_fetched_at"), F.length("html").alias(
            "html_chars"
        )
        return get_usable_fetches(fetch_log, *derived, "html")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.pages.upsert(_get_latest_pages(batch), batch_id)

    def result(self) -> DataFrame:
        return self.pages.read().drop("html")


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest page per URL. Column pruning keeps unselected HTML out of the shuffle."""
    value_columns = ("fetch_id", "fetched_at", "html_chars", "html")
    return pages.groupBy("url_key").agg(
        *(F.max_by(name, recency_key()).alias(name) for name in value_columns),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
