"""Streaming jobs that track when job links first appear and whether the crawler follows them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.dates import to_micros, micros_between
from hiretrace.functions.links import job_keys, extract_page_postings
from hiretrace.functions.postings import split_title_and_location
from hiretrace.functions.urls import url_key
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.pages import (
    all_page_versions,
    is_usable,
    parse_markup,
    get_usable_fetches,
)
from hiretrace.operators.postings import explode_to_slots
from hiretrace.operators.sequences import BlockedWindow, fetch_order_window
from hiretrace.sources.batches import AppendTable
from hiretrace.sources.scratch import materialize
from hiretrace.streaming.runner import FetchStream, FetchJournal, build_fetch_day_filter
from hiretrace.streaming.state import RetractableTable, UpsertTable

FOLLOW_UP_WITHIN = timedelta(hours=1)


def stream_new_postings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit each job URL once, when it first appears on any crawled page.

    Writes the ``announcements`` feed and the ``first_sightings`` table under ``output``, and
    returns the latter. An earlier sighting that arrives late updates the table but not the feed.
    """
    return NewPostings(spark, data_dir, output).catch_up()


def stream_posting_followups(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Match each job link to the next request for its target URL within one hour, if any.

    The link and the request may arrive in either order, with no limit on lateness.
    """
    return PostingFollowUps(spark, data_dir, output).catch_up()


class NewPostings(FetchStream):
    """Maintains the earliest sighting of each job URL and an append-only feed of new URLs."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        super().__init__(spark, data_dir, output)
        schema = (
            "job_url string, first_seen timestamp, fetch_id bigint, link_pos int, title string,"
            " location string"
        )
        self.sightings = UpsertTable(
            spark,
            f"{self.path}/first_sightings",
            schema,
            "job_url",
            _get_earliest_sightings,
        )
        self.announcements = AppendTable(spark, f"{self.path}/announcements", schema)

    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        return get_usable_fetches(fetch_log, "html")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        pages = parse_markup(batch, "links", skip_replaced=["fetch_id"])
        links = explode_to_slots(
            pages, extract_page_postings("url_key"), "fetch_id", "fetched_at"
        )
        sightings = links.select(
            "*", F.expr("fetched_at AS first_seen"), *split_title_and_location()
        )
        earliest = materialize(_get_earliest_sightings(sightings), "sightings")
        existing = self.sightings.read(batch_id, earliest.select("job_url"))
        self.announcements.append(earliest.join(existing, "job_url", "anti"), batch_id)
        self.sightings.upsert(earliest, batch_id)

    def result(self) -> DataFrame:
        return self.sightings.read().drop("link_pos")


class PostingFollowUps(FetchStream):
    """Matches new links against all requests, and new requests against previously seen links."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None = None):
        super().__init__(spark, data_dir, output)
        columns = "url_key string, http_status int, job_keys array<string>"
        self.journal = FetchJournal(spark, f"{self.path}/journal", columns)
        schema = "fetch_id bigint, job_key string, followup_fetch_id bigint, followup_status int"
        self.links = RetractableTable(
            spark, f"{self.path}/links", schema, ("fetch_id", "job_key")
        )

    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        html = F.when(is_usable(), F.col("html")).otherwise("").alias("html")
        key = url_key("url").alias("url_key")
        return fetch_log.select("fetch_id", "fetched_at", key, "http_status", html)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        fetches = all_page_versions(batch, "links", extract={"job_keys": job_keys()})
        new_fetches = self.journal.record(materialize(fetches, "fetches"), batch_id)
        links = _explode_job_links(new_fetches)
        if self.journal.has_batches(batch_id):
            recent = self.journal.rows(batch_id).filter(
                build_fetch_day_filter(new_fetches, (-1, 0))
            )
            requested_keys = new_fetches.select("url_key").distinct()
            links = links.unionByName(
                skew_safe_join(
                    _explode_job_links(recent), requested_keys, "url_key", "semi"
                )
            )
        requests = self.journal.around(
            batch_id, links.select("url_key").distinct(), (-1, 0, 1)
        )
        matched = _with_follow_ups(links, requests).filter(
            f"{batch_id} IN (batch, next.batch)"
        )
        changes = matched.selectExpr(
            "fetch_id",
            "url_key AS job_key",
            "next.fetch_id AS followup_fetch_id",
            "next.http_status AS followup_status",
        )
        self.links.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self.links.read()


def _get_earliest_sightings(sightings: DataFrame) -> DataFrame:
    earliest = F.min(
        F.struct("first_seen", "fetch_id", "link_pos", "title", "location")
    )
    return (
        sightings.groupBy("job_url")
        .agg(earliest.alias("first"))
        .select("job_url", "first.*")
    )


def _explode_job_links(fetches: DataFrame) -> DataFrame:
    return fetches.select(
        "fetch_id", "fetched_at", "batch", F.explode("job_keys").alias("url_key")
    )


def _with_follow_ups(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the ``next`` request for each link's ``url_key``, excluding the link's own fetch.

    Links and requests are unioned into one range-partitioned timeline per URL. This spreads a hot
    key across many tasks and avoids the row explosion of a many-to-many join.
    """
    request = F.struct("fetched_at", "fetch_id", "http_status", "batch").alias(
        "request"
    )
    request_events = requests.select("url_key", "fetch_id", "fetched_at", request)
    request_events = fetch_order_window("url_key").neighbours(
        request_events, following={"second": "request"}
    )
    request_events = request_events.withColumn(
        "pair", F.struct("request", "second")
    ).drop("request", "second")
    events = links.unionByName(request_events, allowMissingColumns=True)
    events = events.withColumn("is_request", F.isnotnull("pair"))
    window = BlockedWindow(("url_key",), ("fetched_at", "is_request", "fetch_id"))

    follow_up = F.expr(
        "if(ahead.request.fetch_id = fetch_id, ahead.second, ahead.request)"
    )
    within_limit = micros_between("fetched_at", follow_up["fetched_at"]) <= to_micros(
        FOLLOW_UP_WITHIN
    )
    matched = window.next_known(events, "ahead", "pair").filter("NOT is_request")
    return matched.select(*links.columns, F.when(within_limit, follow_up).alias("next"))
