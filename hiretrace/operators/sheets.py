"""Map the headers of uploaded company sheets, parse the records and upsert them into the roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiretrace.functions.companies import site_key
from hiretrace.functions.csv import is_parseable, split_fields, split_records
from hiretrace.functions.text import empty_to_null
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.sequences import number_rows
from hiretrace.sources.scratch import materialize
from hiretrace.sources.spreadsheet import NAME_HEADERS, STATUS_HEADER, WEBSITE_HEADERS

_UPLOAD_ORDER = ("uploaded_at", "sheet_id", "record_no")
_OTHER_CELLS = """
    filter(
        transform(header, (title, at) -> struct(title AS header, get(fields, at) AS value)),
        (cell, at) -> NOT array_contains(
            array_compact(array(name_column, website_column, status_column)), at + 1
        )
    ) AS other_cells"""


def bind_sheet_headers(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads by ``sheet_id``, validate them and resolve their column positions.

    Adds the validation result ``verdict``, the parsed ``header`` and the record ``lines``.
    ``name_column``, ``website_column`` and ``status_column`` are 1-based, or null if absent.
    """
    csv_text = F.col("csv_text")
    sheets = (
        uploads.dropDuplicates(["sheet_id"])
        .withColumn("lines", F.when(is_parseable(csv_text), split_records(csv_text)))
        .withColumn("header", split_fields(F.get("lines", 0)))
    )
    has_header = F.isnotnull("header")
    status_matches = F.transform(
        "header", lambda header: header.contains(STATUS_HEADER)
    )
    fallback_position = F.when(F.array_size("header") > 1, 2)
    mapped_sheets = sheets.withColumns(
        {
            "lines": F.when(has_header, F.slice("lines", 2, F.size("lines"))),
            "name_column": _find_header_position(NAME_HEADERS),
            "website_column": F.coalesce(
                _find_header_position(WEBSITE_HEADERS), fallback_position
            ),
            "status_column": F.nullifzero(F.array_position(status_matches, True)).cast(
                "int"
            ),
        }
    )
    validation_status = (
        F.when(~is_parseable(csv_text), "unreadable")
        .when(~has_header, "empty")
        .when(F.isnull("website_column"), "no_website_column")
        .otherwise("ok")
    )
    return mapped_sheets.withColumn("verdict", validation_status)


def parse_sheet_records(sheets: DataFrame) -> DataFrame:
    """Parse header-mapped sheets into one row per record, or a single row per rejected sheet.

    ``reason`` is null for a valid record. Otherwise it says why ``raw_text`` was rejected.
    """
    is_valid = F.col("verdict") == "ok"
    lines = F.posexplode_outer(F.when(is_valid, F.col("lines"))).alias("at", "line")
    df = sheets.withColumn(
        "rejected_text", F.when(~is_valid, F.col("csv_text"))
    ).select("*", lines)
    df = df.filter(~is_valid | F.isnotnull("at")).withColumn(
        "fields", split_fields("line")
    )
    has_extra_fields = F.array_size("fields") > F.array_size("header")

    def get_cell(position_col: str) -> Column:
        return empty_to_null(F.try_element_at("fields", F.col(position_col)))

    return df.select(
        "sheet_id",
        (F.col("at") + 1).cast("bigint").alias("record_no"),
        "file_name",
        "uploaded_at",
        get_cell("name_column").alias("company"),
        get_cell("website_column").alias("website"),
        get_cell("status_column").alias("scraping_status"),
        F.expr(_OTHER_CELLS),
        F.when(~is_valid, F.col("verdict"))
        .when(has_extra_fields, "too_many_fields")
        .alias("reason"),
        F.coalesce("line", "rejected_text").alias("raw_text"),
    )


def upsert_companies(roster: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest record for each site into the roster and add each row's ``_outcome``.

    Matched rows take the record's website and, if not null, its company name. New sites are
    inserted in upload order. ``records`` must have a non-null ``site_key``.
    """
    latest_record = F.max(F.struct(*_UPLOAD_ORDER, "company", "website")).alias("_new")
    updates = materialize(
        records.groupBy(F.col("site_key").alias("_key")).agg(latest_record), "winners"
    )
    target = roster.withColumn("_key", site_key())

    merged_cols = {
        name: F.coalesce(f"_new.{name}", name) for name in ("company", "website")
    }
    is_unchanged = F.struct(*merged_cols) == F.struct(
        *(value.alias(name) for name, value in merged_cols.items())
    )
    outcome = F.when(is_unchanged, "unchanged").otherwise("updated")
    existing = skew_safe_join(target, updates, "_key").withColumns(
        merged_cols | {"_outcome": outcome}
    )

    unmatched = updates.join(target.select("_key").distinct(), "_key", "anti").select(
        "_new.*"
    )
    max_row_id = roster.agg(F.coalesce(F.max("row_id"), F.lit(-1))).scalar()
    inserts = number_rows(unmatched, "place", *_UPLOAD_ORDER).select(
        (max_row_id + F.col("place")).alias("row_id"),
        *merged_cols,
        F.lit("inserted").alias("_outcome"),
    )
    return existing.drop("_key", "_new").unionByName(inserts, allowMissingColumns=True)


def _find_header_position(candidates: Sequence[str]) -> Column:
    """Return the 1-based position of the first of ``candidates`` found in the header, or null."""
    positions = (F.nullifzero(F.array_position("header", name)) for name in candidates)
    return F.coalesce(*positions).cast("int")
