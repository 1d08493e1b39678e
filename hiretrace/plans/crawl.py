"""Batch jobs for crawler operations: health monitoring and fetch scheduling."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiretrace.functions.companies import network_slug, network_url, site_tested
from hiretrace.functions.dates import as_utc, to_micros, utc_date, week_start
from hiretrace.functions.links import job_keys, resolve_distinct_urls
from hiretrace.functions.urls import host_of, is_http_url, url_key
from hiretrace.operators.discovery import build_probe_urls
from hiretrace.operators.joins import skew_safe_join, lookup_page
from hiretrace.operators.link_rank import page_rank
from hiretrace.operators.pages import current_pages, is_answered
from hiretrace.operators.reach import compute_reachability
from hiretrace.operators.sequences import fetch_order_window, assign_range_buckets
from hiretrace.operators.sieve import apply_bloom_filter
from hiretrace.plans.inputs import open_search, read_page_fetches, read_pages
from hiretrace.plans.roster import company_clusters
from hiretrace.rules import DEFAULT_RUN_TIME, NETWORK_ROOT, CRAWL_DELAY
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import resolve_output_path, write_table
from hiretrace.sources.tables import FETCH_LOG, ROSTER

SHORT_TIMEOUT_MS = 12_000
TRAILING_DAYS = 28
# Sketches with 2**14 registers have a relative error of about 0.8 percent.
_SKETCH_BITS = 14
# The rank error of approximate percentiles is at most 1/accuracy of a host's requests.
_PERCENTILE_ACCURACY = 2000

_REQUEST_OUTCOMES = {
    "answered": "http_status < 400",
    "no_answer": "http_status IS NULL",
    "blocked": "http_status IN (403, 429, 999)",
    "missing": "http_status IN (404, 410)",
    "other_errors": "http_status >= 400 AND http_status NOT IN (403, 429, 999, 404, 410)",
}
_FRONTIER_STAGES = ("home", "probe", "careers", "listing", "network")


def fetch_health_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise request outcomes and the longest failure streak per host and week.

    Streaks are computed within evenly sized blocks and then merged across block boundaries, so no
    single task has to sort a busy host's entire week.
    """
    group_keys = ("hostname", "week_start")
    fetches = _read_distinct_fetches(spark, data_dir).withColumn(
        "week_start", week_start("fetched_at")
    )
    fetches = assign_range_buckets(
        fetches, "block", "hostname", "fetched_at", "fetch_id"
    )
    metrics = {
        "fetches": "count(*)",
        "timed": "count(elapsed_ms)",
        "total_ms": "sum(elapsed_ms)",
    }
    metrics |= {
        name: f"count_if({condition})" for name, condition in _REQUEST_OUTCOMES.items()
    }
    totals = [F.expr(f"sum({name}) AS {name}") for name in metrics]

    # A stretch is a successful request plus subsequent failures; stretch 0 has only failures.
    block_window = Window.partitionBy(*group_keys, "block")
    cumulative_successes = F.count_if(is_answered()).over(
        block_window.orderBy("fetched_at", "fetch_id")
    )
    stretch_stats = (
        fetches.withColumn("stretch", cumulative_successes)
        .groupBy(*group_keys, "block", "stretch")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in metrics.items()))
        .withColumn("failures", F.expr("fetches - answered"))
    )
    block_stats = stretch_stats.groupBy(*group_keys, "block").agg(
        *totals,
        F.expr("sum(if(stretch = 0, failures, 0)) AS opening"),
        F.expr("max_by(failures, stretch) AS closing"),
        F.expr("max(failures) AS longest"),
    )
    # There is one block per shuffle partition, which bounds the size of the collected list.
    longest_streak_sql = """
        aggregate(
            sort_array(collect_list(struct(block, answered, opening, closing, longest))),
            struct(0L AS ongoing, 0L AS longest),
            (run, next) -> struct(
                if(next.answered = 0, run.ongoing, 0) + next.closing AS ongoing,
                greatest(run.longest, run.ongoing + next.opening, next.longest) AS longest
            )
        ).longest AS longest_failure_run"""
    weekly_stats = block_stats.groupBy(*group_keys).agg(
        *totals, F.expr(longest_streak_sql)
    )
    return weekly_stats.selectExpr(
        *group_keys,
        "fetches",
        *_REQUEST_OUTCOMES,
        "try_divide(total_ms, timed) AS mean_ms",
        "longest_failure_run",
    )


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct pages and hosts crawled per day and over the trailing four weeks.

    The log is aggregated into two HyperLogLog sketches per day, which are unioned for each period.
    """
    metric_cols = {"pages": "url_key", "hosts": "hostname"}
    daily_sketches = (
        read_page_fetches(spark, data_dir, "hostname")
        .groupBy(utc_date("fetched_at").alias("day"))
        .agg(*(_hll_sketch(column).alias(name) for name, column in metric_cols.items()))
    )
    period_sketches = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1)))
    )

    def estimate_distinct(name: str, days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col(name)))
        )

    estimates = (
        estimate_distinct(name, days).alias(f"{period}_{name}")
        for period, days in (("day", 1), ("trailing", TRAILING_DAYS))
        for name in metric_cols
    )
    by_period_end = period_sketches.groupBy(
        F.date_add("day", F.col("age")).alias("fetch_day")
    )
    return (
        by_period_end.agg(*estimates, F.min("age").alias("age"))
        .filter("age = 0")
        .drop("age")
    )


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per host, for tuning the crawler's timeout."""
    responses = _read_distinct_fetches(spark, data_dir).dropna()
    percentiles = F.percentile_approx(
        "elapsed_ms", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    host_stats = responses.groupBy("hostname").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("elapsed_ms") > SHORT_TIMEOUT_MS).alias("over_12s"),
        percentiles.alias("ms"),
    )
    return host_stats.selectExpr(
        "*", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
    ).drop("ms")


def crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    network_root: str = NETWORK_ROOT,
) -> DataFrame:
    """Write the URLs that the main search needs but the crawler has never requested."""
    search = open_search(spark, data_dir, network_root=network_root)
    sites = search.roster.groupBy(site_tested().alias("site")).agg(
        F.count("*").alias("rows"), F.min("row_id").alias("first_row_id")
    )
    routes = search.routes_with(F.size("postings").alias("postings")).join(
        sites, "site"
    )
    probe_urls = F.array(*build_probe_urls("site", search.profile.route))
    network_page = F.array(network_url(network_slug("site"), network_root))
    urls_by_stage = F.array(
        F.array("site"),
        F.when(F.expr("has_home AND careers_url IS NULL"), probe_urls),
        F.array("careers_url"),
        F.array("listing_url"),
        F.when(F.expr("coalesce(postings, 0) = 0"), network_page),
    )
    site_urls = (
        routes.select(
            "rows",
            "first_row_id",
            F.posexplode(urls_by_stage).alias("stage", "addresses"),
        )
        .withColumn("address", F.explode("addresses"))
        .groupBy(url_key("address").alias("url_key"), "first_row_id", "rows")
        .agg(F.min("stage").alias("stage"))
    )
    required_urls = site_urls.groupBy("url_key").agg(
        F.get(F.lit(list(_FRONTIER_STAGES)), F.min("stage")).alias("stage"),
        F.sum("rows").alias("waiting_rows"),
        F.min("first_row_id").alias("first_row_id"),
    )
    requested_urls = (
        FETCH_LOG.read(spark, data_dir)
        .select(url_key("url").alias("url_key"))
        .distinct()
    )
    frontier = required_urls.filter(is_http_url(F.col("url_key"))).join(
        requested_urls, "url_key", "anti"
    )
    return write_table(frontier, resolve_output_path(spark, output))


def recrawl_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    max_age_days: int = 14,
    network_root: str = NETWORK_ROOT,
) -> DataFrame:
    """Schedule recrawls of the report's stale pages, oldest first and rate-limited per host."""
    search = open_search(spark, data_dir, network_root=network_root)
    start_time = as_utc(run_time)
    network_page = network_url(network_slug("site"), network_root)
    urls = F.array("site", "careers_url", "listing_url", network_page)
    report_urls = search.routes.select(
        F.explode(F.transform(urls, url_key)).alias("url_key")
    )
    stale_pages = search.pages.filter(
        F.col("fetched_at") < start_time - timedelta(days=max_age_days)
    )
    due_pages = stale_pages.join(report_urls.distinct(), "url_key", "semi").select(
        "url_key", host_of("url_key").alias("page_host"), "fetched_at"
    )
    queue = fetch_order_window("page_host", tie_break="url_key").row_number(
        due_pages, "queue_no"
    )
    delay_micros = (F.col("queue_no") - 1) * to_micros(CRAWL_DELAY)
    planned_at = F.timestamp_micros(F.unix_micros(F.lit(start_time)) + delay_micros)
    return write_table(
        queue.withColumn("planned_at", planned_at), resolve_output_path(spark, output)
    )


def placeholder_home_pages(
    spark: SparkSession, data_dir: str, *, min_sites: int = 3
) -> DataFrame:
    """List companies whose home page is a dead end duplicated on several other companies' sites.

    These are parked domains or bot checks served with a success status. Reports list such companies
    as having no careers page, although their real site was never crawled. Pages are compared by
    their text with the site's own hostname removed. A dead end is a page with no links to other
    crawled pages on its host. ``sites`` counts URLs only once if they belong to the same company or
    redirect to the same host.
    """
    roster = ROSTER.read(spark, data_dir).select("row_id", "website")
    home_keys = materialize(
        roster.select(url_key(site_tested()).alias("url_key")).distinct(), "keys"
    )
    final_host = F.regexp_replace(
        host_of(F.coalesce("final_url", "url")), r"^www\.", ""
    )
    fetches = read_page_fetches(spark, data_dir, final_host.alias("site"))
    page_host = F.regexp_replace(host_of("url_key"), r"^www\.", "")
    normalised_text = F.replace(
        F.replace(F.lower("page_text"), F.lit("www.")), page_host
    )
    targets = F.array_remove(
        F.transform(resolve_distinct_urls("url_key"), url_key), F.col("url_key")
    )
    extract_exprs = {
        "body": F.sha2(normalised_text, 256),
        "targets": F.filter(
            targets, lambda target: host_of(target) == host_of("url_key")
        ),
    }
    fetches = apply_bloom_filter(fetches, home_keys, "url_key")
    home_pages = materialize(
        current_pages(fetches, "links", "page_text", extract=extract_exprs), "homes"
    )

    crawled_urls = (
        read_page_fetches(spark, data_dir)
        .select(F.col("url_key").alias("target"))
        .distinct()
    )
    links = home_pages.select("url_key", F.explode("targets").alias("target"))
    dead_ends = home_pages.join(
        skew_safe_join(links, crawled_urls, "target", "semi"), "url_key", "anti"
    )
    companies = roster.join(company_clusters(spark, data_dir), "row_id")
    candidates = lookup_page(
        companies, site_tested(), dead_ends.drop("targets"), "inner"
    )
    candidates = materialize(candidates, "dead-ends")
    content_stats = candidates.groupBy("body").agg(
        F.least(F.count_distinct("site"), F.count_distinct("cluster_id")).alias(
            "sites"
        ),
        F.min("fetch_id").alias("example_fetch_id"),
    )
    placeholders = skew_safe_join(
        candidates, content_stats.filter(F.col("sites") >= min_sites), "body", "inner"
    )
    return placeholders.select("row_id", "fetch_id", "sites", "example_fetch_id")


def host_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hosts with PageRank over cross-host links to prioritise crawling."""
    # An href can only point to another host if it has two slashes, possibly split by a line break.
    candidate_hrefs = F.filter("links.href", lambda href: href.rlike(r"/[\t\r\n]*/"))
    hosts = F.array_distinct(
        F.transform(resolve_distinct_urls("url_key", candidate_hrefs), host_of)
    )
    pages = read_pages(spark, data_dir, "links", extract={"hosts": hosts})
    links = pages.select(host_of("url_key"), F.explode_outer("hosts")).toDF(
        "source", "target"
    )
    edges = materialize(links.filter("source != target").distinct(), "edges")
    return page_rank(edges).toDF("link_host", "in_hosts", "out_hosts", "score")


def careers_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest job listing page on each company's crawled site, with no depth limit.

    This finds listings that the main search misses with its fixed number of hops. A path may end on
    another host, but traversal does not continue from there.
    """
    extract_exprs = {
        "zone": host_of("url_key"),
        "goal": F.when(F.size(job_keys()) > 1, F.col("url_key")),
        "targets": F.array_distinct(
            F.transform(resolve_distinct_urls("url_key"), url_key)
        ),
    }
    pages = read_pages(spark, data_dir, "links", extract=extract_exprs)
    pages = materialize(pages, "pages")
    links = pages.selectExpr(
        "zone", "fetch_id AS source", "explode(targets) AS url_key"
    )
    targets = pages.selectExpr("url_key", "fetch_id AS target", "goal")
    edges = materialize(
        skew_safe_join(links, targets, "url_key", "inner").drop("url_key"), "edges"
    )

    roster = ROSTER.read(spark, data_dir).select("row_id", "website")
    page_lookup = pages.selectExpr("url_key", "zone", "fetch_id AS start", "goal")
    home_pages = lookup_page(roster, site_tested(), page_lookup, "inner")
    start_nodes = materialize(
        home_pages.select("zone", "start", "goal").distinct(), "starts"
    )
    return skew_safe_join(
        home_pages, compute_reachability(start_nodes, edges), "start"
    ).selectExpr(
        "row_id",
        "nearest.steps AS click_depth",
        "nearest.goal AS listing_key",
        "reached AS reachable_pages",
    )


def _read_distinct_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("fetch_id", "hostname", "fetched_at", "http_status", "elapsed_ms")
    return FETCH_LOG.read(spark, data_dir).select(*columns).distinct()


def _hll_sketch(column: str) -> Column:
    # Hash values first so the sketch also counts empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
    )
