"""Jobs that ingest user-uploaded company sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.companies import site_key
from hiretrace.operators.joins import skew_safe_join
from hiretrace.operators.sheets import (
    bind_sheet_headers,
    parse_sheet_records,
    upsert_companies,
)
from hiretrace.plans.inputs import open_stored_roster
from hiretrace.sources.batches import AppendTable
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import resolve_output_path, write_table
from hiretrace.sources.tables import ROSTER_SHEETS

_ORIGIN = "sheet_id bigint, record_no bigint, file_name string, uploaded_at timestamp"
_RECORDS = (
    f"{_ORIGIN}, company string, website string, scraping_status string,"
    " other_cells array<struct<header:string, value:string>>"
)
_QUARANTINE = f"{_ORIGIN}, reason string, raw_text string"


def sheet_header_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded sheet and identify its name, website and status columns by header."""
    return bind_sheet_headers(ROSTER_SHEETS.read(spark, data_dir)).select(
        "sheet_id",
        "verdict",
        "name_column",
        "website_column",
        "status_column",
        F.array_size("lines").cast("bigint").alias("records"),
    )


def roster_sheet_import(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load uploaded sheets with different layouts into one table with a fixed schema.

    Writes the ``records`` and ``quarantine`` tables under ``output``. Each table skips sheets it
    already contains, so reimporting a sheet or retrying an interrupted run adds no duplicates.
    """
    path = resolve_output_path(spark, output)
    records = materialize(_read_sheet_records(spark, data_dir), "records")
    records_table = AppendTable(spark, f"{path}/records", _RECORDS)
    _append_new_sheets(
        records_table, records.filter(F.isnull("reason")).drop("reason", "raw_text")
    )
    _append_new_sheets(
        AppendTable(spark, f"{path}/quarantine", _QUARANTINE),
        _select_rejected_records(records),
    )
    return records_table.read().select(
        "sheet_id", "record_no", "company", "website", "scraping_status"
    )


def roster_sheet_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    roster_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert companies from uploaded sheets into the stored roster.

    Records are matched on ``site_key``. Records without a valid key, along with other rejected
    records, are written to ``quarantine`` under ``output`` (by default next to the roster).
    """
    path, roster = open_stored_roster(spark, data_dir, roster_path)
    records = (
        _read_sheet_records(spark, data_dir)
        .drop("other_cells")
        .withColumn("site_key", site_key())
    )
    rejection_reason = F.coalesce("reason", F.when(F.isnull("site_key"), "no_site_key"))
    records = materialize(records.withColumn("reason", rejection_reason), "records")
    write_table(
        _select_rejected_records(records),
        f"{output or path.rstrip('/') + '.uploads'}/quarantine",
    )

    merged = materialize(
        upsert_companies(roster, records.filter(F.isnull("reason"))), "merged"
    )
    write_table(merged.drop("_outcome").orderBy("row_id"), path)
    return merged.select(
        "row_id", "company", "website", F.col("_outcome").alias("outcome")
    )


def _read_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sheet_records(bind_sheet_headers(ROSTER_SHEETS.read(spark, data_dir)))


def _select_rejected_records(records: DataFrame) -> DataFrame:
    columns = (
        "sheet_id",
        "record_no",
        "file_name",
        "uploaded_at",
        "reason",
        "raw_text",
    )
    return records.filter(F.isnotnull("reason")).select(*columns)


def _append_new_sheets(table: AppendTable, records: DataFrame) -> None:
    if batch_ids := table.batch_ids():
        records = skew_safe_join(
            records, table.read().select("sheet_id").distinct(), "sheet_id", "anti"
        )
        if not records.isEmpty():
            table.append(records, batch_ids[-1] + 1)
    else:
        table.append(records, 0)
