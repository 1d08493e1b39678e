"""Learn which URL parameters do not affect page content on each host, and strip them from URLs.

A rule states that a parameter can be dropped on a host. It is validated by comparing the bodies of
URLs that differ only in that parameter (Bar-Yossef, Keidar and Schonfeld, "Do Not Crawl in the
DUST", 2007). A parameter is either a query component, named by the text before its '=', or the
fragment, named '#'. Parameters are not decoded, and comparisons are case- and order-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.urls import host_of, url_key
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.pages import get_latest_fetches
from hiretrace.sources.scratch import materialize

MIN_CONFIDENCE = 0.95

_RULE_KEY = ["page_host", "parameter"]


def learn_parameter_rules(
    fetches: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one rule per ``page_host`` and ``parameter``.

    ``fetches`` must contain usable fetches with ``url`` and ``html``. In the result, ``addresses``
    counts the URLs that have the parameter. ``support`` counts the groups of two or more URLs that
    are identical without it, and ``agreeing`` counts those whose latest bodies also all match.
    Their ratio, ``confidence``, determines whether the parameter is ``droppable``. Bodies are
    hashed before the shuffle.
    """
    versions = fetches.select(
        host_of("url_key").alias("page_host"),
        F.substring_index("url_key", "?", 1).alias("base"),
        _extract_url_parameters("url").alias("parameters"),
        "fetch_id",
        "fetched_at",
        F.unhex(F.sha2("html", 256)).alias("body"),
    )
    urls = get_latest_fetches(
        versions.dropna(subset="page_host"), "page_host", "base", "parameters"
    )
    urls = materialize(urls, "addresses")

    def hash_url(parameters: Column | str) -> Column:
        return F.unhex(
            F.sha2(F.concat_ws("?", "base", F.array_join(parameters, "&")), 256)
        )

    param_names = F.explode(F.array_distinct(F.transform("parameters", _name)))
    other_params = F.filter(
        "parameters", lambda param: _name(param) != F.col("parameter")
    )
    groups = (
        urls.withColumn("parameter", param_names)
        .groupBy(*_RULE_KEY, hash_url(other_params).alias("rest"))
        .agg(
            F.count("*").alias("size"),
            F.min("body").alias("one"),
            F.max("body").alias("other"),
        )
    )
    # The matching URL that never had the parameter also belongs to the group.
    baselines = urls.select(hash_url("parameters").alias("rest"), "body")
    is_comparable = F.expr("size > 1 OR body IS NOT NULL")
    bodies_match = F.expr("one = other AND one = coalesce(body, one)")
    rules = (
        groups.join(baselines, "rest", "left")
        .groupBy(*_RULE_KEY)
        .agg(
            F.sum("size").alias("addresses"),
            F.count_if(is_comparable).alias("support"),
            F.count_if(is_comparable & bodies_match).alias("agreeing"),
        )
    )
    rules = rules.withColumn("confidence", F.try_divide("agreeing", "support"))
    return rules.withColumn(
        "droppable", (F.col("confidence") >= min_confidence).eqNullSafe(True)
    )


def canonicalize_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each distinct ``address`` to its canonical URL, ``merged``, without droppable parameters.

    Parameters with no support on a host are kept, except fragments, which never reach the server.
    """
    params = urls.select(
        "address",
        host_of("address").alias("page_host"),
        F.posexplode_outer(_extract_url_parameters("address")).alias("at", "given"),
    )
    supported_rules = rules.filter("support > 0").select(*_RULE_KEY, "droppable")
    joined = skew_safe_join(
        params.withColumn("parameter", _name(F.col("given"))),
        supported_rules,
        _RULE_KEY,
    )
    should_keep = ~F.coalesce("droppable", F.col("parameter") == "#")
    retained = F.sort_array(
        F.collect_list(F.when(should_keep, F.struct("at", "given")))
    )["given"]
    query = F.concat(F.lit("?"), F.array_join(retained, "&"))
    suffix = F.regexp_replace(query, r"^\?(?=#|\z)|&(?=#)", "")
    base_url = F.substring_index(url_key("address"), "?", 1)
    return joined.groupBy("address").agg(F.concat(base_url, suffix).alias("merged"))


def _extract_url_parameters(url_col: str) -> Column:
    query = F.regexp_extract(url_col, r"^[^?#]*+\?([^#]*)", 1)
    fragment = F.regexp_extract(url_col, r"(?s)^[^#]*+(#.+)", 1)
    return F.array_remove(F.array_append(F.split(query, "&"), fragment), "")


def _name(parameter: Column) -> Column:
    return F.when(parameter.startswith("#"), "#").otherwise(
        F.substring_index(parameter, "=", 1)
    )
