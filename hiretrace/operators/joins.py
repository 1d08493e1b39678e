"""Join helpers that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.urls import url_key
from hiretrace.sources.buckets import is_bucketed
from hiretrace.sources.scratch import materialize


def skew_safe_join(
    df: DataFrame, table: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to ``table``.

    Adaptive query execution (AQE) splits a skewed partition across tasks only if both sides come
    directly from a shuffle and no downstream operator relies on the join's partitioning. Grouping
    by the join key just before or after the join silently disables this. Adding the key's hash to
    the join keys gives the join its own partitioning, so AQE can always split it. Spark still
    broadcasts a side that is small enough at runtime.
    """
    keys = [key] if isinstance(key, str) else key
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    joined = df.select("*", key_hash).join(
        table.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def lookup_page(
    df: DataFrame, url: Column | str, pages: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each row to the stored page for its URL instead of making a live request.

    Bucketed pages are first semi-joined to the distinct URL keys to avoid shuffling the full table.
    Only matching pages enter the skew-safe join, which handles frequently requested URLs.
    """
    requests = df.withColumn("_page_key", url_key(url))
    keyed_pages = pages.withColumnRenamed("url_key", "_page_key")
    if is_bucketed(pages, "url_key"):
        requests = materialize(requests, "asked")
        keyed_pages = keyed_pages.join(
            requests.select("_page_key").distinct(), "_page_key", "semi"
        )
    return skew_safe_join(requests, keyed_pages, "_page_key", how).drop("_page_key")
