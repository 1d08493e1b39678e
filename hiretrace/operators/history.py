"""Track changes to pages and their job postings across fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretrace.operators.sequences import fetch_order_window


def build_page_versions(fetches: DataFrame) -> DataFrame:
    """Collapse each page's consecutive fetches with equal ``digest`` into numbered versions.

    ``fetches`` has one row per distinct usable fetch.
    """
    window = fetch_order_window("url_key")
    with_lag_lead = window.neighbours(
        fetches, {"digest_before": "digest"}, {"next_at": "fetched_at"}
    )
    is_change = ~F.col("digest").eqNullSafe(F.col("digest_before"))
    flagged = with_lag_lead.withColumn("is_change", is_change)
    numbered = window.running_total(
        flagged, "version_no", F.col("is_change").cast("int")
    )
    return numbered.groupBy("url_key", F.col("version_no").cast("int")).agg(
        F.max_by("fetch_id", "is_change").alias("first_fetch_id"),
        F.min("fetched_at").alias("valid_from"),
        F.when(F.every(F.isnotnull("next_at")), F.max("next_at")).alias("valid_to"),
        F.count("*").alias("fetches"),
    )


def build_posting_intervals(fetches: DataFrame) -> DataFrame:
    """Return the intervals of consecutive fetches in which each page listed each job URL.

    ``fetches`` has one row per distinct usable fetch, with deduplicated ``job_urls``.
    """
    with_lag_lead = fetch_order_window("url_key").neighbours(
        fetches, {"shown_before": "job_urls"}, {"next_at": "fetched_at"}
    )
    previous_urls = F.coalesce("shown_before", F.array())
    existing_and_new = F.array(
        F.array_intersect("job_urls", previous_urls),
        F.array_except("job_urls", previous_urls),
    )
    url_groups = with_lag_lead.select(
        "url_key",
        "fetch_id",
        "fetched_at",
        "next_at",
        F.posexplode(existing_and_new).alias("new", "urls"),
    )
    sightings = url_groups.withColumn("job_url", F.explode("urls")).drop("urls")
    numbered = fetch_order_window("url_key", "job_url").running_total(
        sightings, "spell_no", F.col("new")
    )
    return numbered.groupBy("url_key", "job_url", F.col("spell_no").cast("int")).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("sightings"),
        F.when(F.every(F.isnotnull("next_at")), F.max("next_at")).alias("gone_at"),
    )
