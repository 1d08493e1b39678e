"""Deduplicate the fetch log to current pages and parse their HTML into links and text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from hiretrace.functions import markup, records
from hiretrace.functions.urls import url_key

# Pickle the parsers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(records)

# A card is one of a page's first ten boxes that has more than ten characters; three are kept.
CARD_BOXES = 10
CARD_MIN_LENGTH = 11
CARD_SLOTS = 3

# Target bytes of HTML per chunk, to limit Python worker memory. Pages are never split.
CHUNK_BYTES = 2**19

LINKS_TYPE = (
    "array<struct<link_pos:int, href:string, text_tight:string, text_spaced:string>>"
)

# Parts that can be parsed from a page: column name -> (DDL type, parser).
_PARTS = {
    "links": (LINKS_TYPE, markup.links),
    "page_text": ("string", markup.page_text),
    "page_lines": ("string", partial(markup.page_text, separator="\n")),
    "heading": ("string", markup.heading),
    "boxes": ("array<string>", partial(markup.leading_boxes, count=CARD_BOXES)),
    "pieces": ("array<string>", markup.page_pieces),
    "record_groups": (records.GROUPS_TYPE, records.record_groups),
    "json_records": ("array<string>", markup.json_records),
}

# Maps output column names to expressions over the parsed parts of a page.
Extract = Mapping[str, Column]

# Loads the current pages for a materialized ``url_key`` table. May return additional pages.
PageLoader = Callable[[DataFrame], DataFrame]


def is_answered() -> Column:
    """Check whether a fetch returned an HTTP status below 400."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def is_usable() -> Column:
    """Check whether a fetch has a status below 400 and a non-null (possibly empty) body."""
    return (
        (F.col("http_status") < 400) & F.isnotnull("http_status") & F.isnotnull("html")
    )


def recency_key() -> Column:
    """Return a sort key that is highest for the latest fetch, breaking ties by lowest id."""
    return F.struct("fetched_at", F.bitwise_not("fetch_id").alias("reversed_id"))


def get_usable_fetches(fetch_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``url_key``, ``fetch_id``, ``fetched_at`` and ``columns`` from each usable fetch."""
    return fetch_log.where(is_usable()).select(
        url_key("url").alias("url_key"), "fetch_id", "fetched_at", *columns
    )


def get_latest_fetches(fetches: DataFrame, *keys: str) -> DataFrame:
    """Return the latest fetch for each key.

    With partial aggregation, each task shuffles only one row per key, even for skewed keys.
    """
    value_columns = [name for name in fetches.columns if name not in keys]
    latest = fetches.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), recency_key()).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def current_pages(
    fetches: DataFrame,
    *parts: str,
    extract: Extract | None = None,
    keys: Sequence[str] = ("url_key",),
) -> DataFrame:
    """Return the latest of the usable ``fetches`` per key, with ``html`` parsed into ``parts``.

    If given, ``extract`` replaces the parts with derived columns. Parsing and projection run in
    the scan task, so only the extracted columns are shuffled, never the HTML.
    """
    versions = parse_markup(fetches, *parts, skip_replaced=keys)
    return get_latest_fetches(apply_extract(versions, parts, extract), *keys)


def apply_extract(
    pages: DataFrame, parts: Sequence[str], extract: Extract | None
) -> DataFrame:
    """Replace the ``parts`` columns with the ``extract`` columns, if any."""
    if not extract:
        return pages
    return pages.withColumns(dict(extract)).drop(
        *(part for part in parts if part not in extract)
    )


def all_page_versions(fetches: DataFrame, *parts: str, extract: Extract) -> DataFrame:
    """Like :func:`current_pages`, but return one row per distinct fetch."""
    return current_pages(fetches, *parts, extract=extract, keys=("fetch_id",))


def parse_markup(
    pages: DataFrame, *parts: str, skip_replaced: Sequence[str] = ()
) -> DataFrame:
    """Replace the non-null ``html`` column with parsed ``parts``, passing other columns through.

    ``skip_replaced`` lists key columns on which each batch is deduplicated to its latest fetches
    before parsing. This avoids nearly all parsing for frequently fetched pages. Batches are parsed
    and yielded in chunks, because the parsed Python objects are many times larger than the input.
    """
    fields = [StructField(part, DataType.fromDDL(_PARTS[part][0])) for part in parts]
    parsers = [(f.name, _PARTS[f.name][1], to_arrow_type(f.dataType)) for f in fields]
    keys = list(skip_replaced)

    def get_latest_indices(batch: pa.RecordBatch) -> np.ndarray:
        sorted_indices = pc.sort_indices(
            batch, [("fetched_at", "descending"), ("fetch_id", "ascending")]
        )
        row_keys = list(zip(*(batch[key].to_pylist() for key in keys), strict=True))
        latest = {
            row_keys[index]: index for index in reversed(sorted_indices.to_pylist())
        }
        return np.array(sorted(latest.values()), np.int64)

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        indices = get_latest_indices(batch) if keys else np.arange(len(batch))
        sizes = pc.binary_length(batch["html"]).to_numpy()[indices]
        chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
        return map(batch.take, np.split(indices, chunk_starts))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(map(split_batch, batches)):
            bodies = [
                body.decode(errors="replace") for body in chunk["html"].to_pylist()
            ]
            result = chunk.drop_columns("html")
            for name, parser, arrow_type in parsers:
                result = result.append_column(
                    name, pa.array(map(parser, bodies), arrow_type)
                )
            yield result

    schema = StructType(
        [field for field in pages.schema if field.name != "html"] + fields
    )
    return pages.withColumn("html", F.col("html").cast("binary")).mapInArrow(
        parse_batches, schema
    )


def cards() -> Column:
    """Extract cards from a page's ``boxes`` as structs of ``element_no`` and ``card_text``."""
    numbered = F.transform(
        "boxes",
        lambda text, index: F.struct(
            (index + 1).alias("element_no"), text.alias("card_text")
        ),
    )
    candidates = F.filter(
        numbered, lambda box: F.length(box["card_text"]) >= CARD_MIN_LENGTH
    )
    return F.slice(candidates, 1, CARD_SLOTS)
