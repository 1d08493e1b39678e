"""Streaming version of the main search, updating statuses and ranks as fetches arrive."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from hiretrace.operators.pages import LINKS_TYPE, get_latest_fetches, get_usable_fetches
from hiretrace.operators.report import compute_hiring_status
from hiretrace.operators.search import Search, index_pages, page_keys, get_route_urls
from hiretrace.rules import NETWORK_ROOT, RANKED_HIRING
from hiretrace.sources.scratch import materialize
from hiretrace.sources.tables import PINNED_NAMES, ROSTER, read_board_markers
from hiretrace.streaming.runner import FetchStream
from hiretrace.streaming.state import RetractableTable, UpsertTable


def stream_hiring_status(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network_root: str = NETWORK_ROOT,
) -> DataFrame:
    """Incrementally update each company's job status and rank, handling out-of-order pages.

    The roster, markers, pins and network must not change between runs that share an ``output``.
    """
    return HiringStatus(spark, data_dir, output, network_root).catch_up()


class HiringStatus(FetchStream):
    """Maintains the page index and reruns the search for companies whose pages have changed.

    ``interests`` is a reverse index from each URL to the companies whose search has ever looked it
    up, so only the first batch reads the roster.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        network_root: str = NETWORK_ROOT,
    ):
        super().__init__(spark, data_dir, output)
        self.profile = RANKED_HIRING.on_network(network_root)
        self.roster = ROSTER.read(spark, data_dir).select(*ROSTER.columns)
        self.pins = PINNED_NAMES.read(spark, data_dir)
        self.markers = list(read_board_markers(spark, data_dir))
        page_schema = (
            f"url_key string, fetch_id bigint, fetched_at timestamp, links {LINKS_TYPE}"
        )
        self.pages = UpsertTable(
            spark, f"{self.path}/pages", page_schema, "url_key", _get_latest_pages
        )
        interest_schema = f"url_key string, {ROSTER.schema}"
        self.interests = UpsertTable(
            spark,
            f"{self.path}/interests",
            interest_schema,
            "url_key",
            _deduplicate_interests,
        )
        status_schema = (
            "row_id bigint, careers_url string, listing_url string, jobs int, job_status string,"
            " report_rank int"
        )
        self.statuses = RetractableTable(
            spark, f"{self.path}/statuses", status_schema, ["row_id"]
        )

    def prepare(self, fetch_log: DataFrame) -> DataFrame:
        return get_usable_fetches(fetch_log, "html")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        updated_pages = self.pages.upsert(
            index_pages(batch, self.markers, self.profile), batch_id
        )
        if self.statuses.has_batches(batch_id):
            affected = self.interests.read(
                batch_id, updated_pages.select("url_key")
            ).drop("url_key")
            companies = materialize(affected.distinct(), "companies")
            read_pages = partial(self.pages.read, batch_id + 1)
            search = Search.hop_by_hop(
                companies, read_pages, self.markers, self.profile
            )
        else:
            search = self._search_all(updated_pages)
        lookup_keys = page_keys(*chain(*get_route_urls(self.profile)))
        interests = search.companies(*ROSTER.columns).select(
            lookup_keys, *ROSTER.columns
        )
        self.interests.upsert(_deduplicate_interests(interests), batch_id)
        self.statuses.upsert(compute_hiring_status(search, self.pins), batch_id)

    def result(self) -> DataFrame:
        if self.statuses.has_batches():
            return self.statuses.read()
        return compute_hiring_status(self._search_all(self.pages.read()), self.pins)

    def _search_all(self, pages: DataFrame) -> Search:
        return Search.run(self.roster, pages, self.markers, self.profile)


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    return get_latest_fetches(pages, "url_key")


def _deduplicate_interests(interests: DataFrame) -> DataFrame:
    return interests.select("url_key", *ROSTER.columns).distinct()
