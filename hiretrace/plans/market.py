"""Job market aggregates over open postings, by location, sector, title and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiretrace.functions.companies import (
    network_slug,
    network_url,
    site_key,
    site_tested,
)
from hiretrace.functions.postings import split_title_and_location
from hiretrace.functions.text import text_key
from hiretrace.operators.joins import skew_safe_join, lookup_page
from hiretrace.operators.postings import explode_to_slots
from hiretrace.operators.search import Search
from hiretrace.plans.inputs import open_search
from hiretrace.rules import NETWORK_ROOT
from hiretrace.sources.scratch import materialize
from hiretrace.sources.tables import read_board_markers

# Maps lowercase location aliases to their canonical spelling.
PLACE_SPELLINGS = {"on site": "on-site", "bangalore": "bengaluru"}
NO_BOARD = "(none)"


def hiring_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open postings and hiring companies by location and sector."""
    _, location = split_title_and_location()
    place = F.lower(location)
    alias_cases = (
        F.when(place == alias, canonical)
        for alias, canonical in PLACE_SPELLINGS.items()
    )
    counts = _count_postings_and_sites(
        open_search(spark, data_dir), "place", F.coalesce(*alias_cases, place)
    )
    # Window partitions stay small: a sector has at most one row per location keyword.
    share = F.col("postings") / F.sum("postings").over(Window.partitionBy("sector"))
    return counts.select(
        "place", "sector", "postings", "companies", share.alias("sector_share")
    )


def top_titles_by_sector(
    spark: SparkSession, data_dir: str, *, titles: int = 10
) -> DataFrame:
    """Rank the top job titles in each sector by number of hiring companies."""
    counts = _count_postings_and_sites(
        open_search(spark, data_dir), "title_key", _title_key()
    )
    rank_window = Window.partitionBy("sector").orderBy(
        F.desc("companies"), F.desc("postings"), "title_key"
    )
    return (
        counts.filter("title_key != ''")
        .withColumn("place_no", F.row_number().over(rank_window))
        .filter(F.col("place_no") <= titles)
        .select("sector", "place_no", "title_key", "companies", "postings")
    )


def job_board_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies and postings by hosted job board."""
    search = open_search(spark, data_dir)
    boards = read_board_markers(spark, data_dir)
    listing_url = F.lower("listing_url")
    longest_first = sorted(boards, key=lambda marker: (-len(marker), marker))
    matches = (
        F.when(listing_url.contains(marker), boards[marker]) for marker in longest_first
    )
    usage = (
        search.companies(
            by_site=search.routes_with(F.size("postings").alias("postings"))
        )
        .filter(F.isnotnull("listing_url"))
        .groupBy(F.coalesce(*matches, F.lit(NO_BOARD)).alias("board"))
        .agg(
            F.count("*").alias("companies"),
            F.expr("count_if(postings > 0) AS hiring"),
            F.expr("coalesce(sum(postings), 0) AS postings"),
        )
    )
    usage = materialize(usage, "boards")
    return usage.withColumn(
        "share", F.col("companies") / usage.agg(F.sum("companies")).scalar()
    )


def site_network_overlap(
    spark: SparkSession, data_dir: str, *, network_root: str = NETWORK_ROOT
) -> DataFrame:
    """Match each company's own postings with those on the network, by title.

    This shows the coverage gaps of each source.
    """
    search = open_search(spark, data_dir, network_root=network_root)

    def count_by_title(postings: DataFrame, page_col: str, count_col: str) -> DataFrame:
        counts = postings.groupBy(page_col, _title_key()).agg(
            F.count_distinct("job_url").alias(count_col)
        )
        return counts.filter("title_key != ''")

    site_counts = search.credit(
        count_by_title(search.postings(), "listing_url", "site_jobs"), "row_id"
    )
    network_postings = explode_to_slots(search.network_pages(), "postings", "url_key")
    network_counts = lookup_page(
        search.roster.select("row_id", "website"),
        network_url(network_slug(site_tested()), network_root),
        count_by_title(network_postings, "url_key", "network_jobs"),
        "inner",
    )
    seen_on = "if(site_jobs = 0, 'network', if(network_jobs = 0, 'site', 'both'))"
    return (
        site_counts.unionByName(network_counts, allowMissingColumns=True)
        .groupBy("row_id", "title_key")
        .agg(
            *(
                F.expr(f"coalesce(sum({n}), 0) AS {n}")
                for n in ("site_jobs", "network_jobs")
            )
        )
        .withColumn("seen_on", F.expr(seen_on))
    )


def _title_key() -> Column:
    title, _ = split_title_and_location()
    return text_key(title).alias("title_key")


def _count_postings_and_sites(
    search: Search, name: str, dimension: Column
) -> DataFrame:
    """Count distinct job URLs and distinct sites by sector and ``dimension``, aliased as ``name``.

    Sites that share a single listing are pre-aggregated into one group, so a widely shared listing
    does not fan out in the join.
    """
    companies = search.companies("sector", site_key().alias("site_key"))
    sites = companies.select("sector", "site_key", "listing_url").distinct()
    duplicate_keys = sites.groupBy("site_key").count().filter("count > 1")
    group_key = F.expr(
        "if(count IS NULL, 'listing ' || listing_url, 'site ' || site_key) AS group"
    )
    site_groups = (
        skew_safe_join(sites, duplicate_keys, "site_key")
        .groupBy("sector", "listing_url", group_key)
        .agg(F.count("site_key").alias("sites"))
    )
    postings = search.postings().select("listing_url", "job_url", dimension.alias(name))
    stack_expr = (
        "stack(2, job_url, 1L, 0L, group, 0L, sites) AS (identity, postings, companies)"
    )
    return (
        skew_safe_join(site_groups, postings, "listing_url", "inner")
        .selectExpr("sector", name, stack_expr)
        .distinct()
        .groupBy("sector", name)
        .agg(F.sum("postings").alias("postings"), F.sum("companies").alias("companies"))
    )
