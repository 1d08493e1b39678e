"""Import rosters and export reports as CSV files with human-readable headers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.functions.text import empty_to_null
from hiretrace.sources.csv_scan import MalformedSheetError, scan_csv
from hiretrace.sources.files import Folder
from hiretrace.sources.scratch import materialize
from hiretrace.sources.sinks import replacing

# Accepted roster headers, in order of preference. If no website header matches, the second column
# is used as the website.
NAME_HEADERS = ("Company Name", "Company", "Startup")
WEBSITE_HEADERS = ("Website URL", "Website")
STATUS_HEADER = "Scraping Status"

# Default header template for each report column; N is the job number.
_DEFAULT_HEADERS = {
    "company": "Startup",
    "website": "Website URL",
    "job_status": "Job Status",
    "scraping_status": STATUS_HEADER,
    "careers_url": "Careers Page URL",
    "listing_url": "Job listings page URL",
    "job{N}_url": "job post{N} URL",
    "job{N}_title": "job post{N} title",
    "job{N}_location": "Job {N} Location",
    "job{N}_date": "Job {N} Post Date",
}

# Header overrides for the undated reports and the dated refresh.
UNDATED_HEADERS = {
    "careers_url": "Careers Page",
    "listing_url": "Job Listings Page",
    "job{N}_title": "Job {N} Title",
    "job{N}_url": "Job {N} URL",
}
DATED_HEADERS = {
    "listing_url": "Job Listings Page URL",
    "job{N}_url": "Job Post {N} URL",
    "job{N}_title": "Job Post {N} Title",
}

_EXTRA_COLUMN_PREFIX = "column_"

# Use RFC 4180 quoting and preserve leading and trailing whitespace in fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_headers(
    columns: Iterable[str], overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map report columns to headers, preferring the templates in ``overrides`` to the defaults."""
    templates = {**_DEFAULT_HEADERS, **(overrides or {})}
    return {
        column: templates[re.sub(r"\d+", "{N}", column)].format(
            N=re.sub(r"\D", "", column)
        )
        for column in columns
    }


# Column-to-header mapping for the main report, in export order.
REPORT_HEADERS = resolve_headers(
    ["company", "website", "job_status", "careers_url", "listing_url"]
    + [
        f"job{slot}_{field}"
        for slot in (1, 2, 3)
        for field in ("url", "title", "location", "date")
    ]
)


def read_roster_with_headers(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, str]]:
    """Read a roster CSV and return it with an ordered column-to-header mapping.

    ``row_id`` numbers the records from 1. The first column matching a known report header takes that
    report column's name; all others are named by position. Empty fields become null.
    """
    headers, records = scan_csv(spark, path)
    name_header = next((header for header in NAME_HEADERS if header in headers), None)
    website_header = next(
        (h for h in (*WEBSITE_HEADERS, *headers[1:2]) if h in headers), None
    )
    if website_header is None:
        raise MalformedSheetError(f"{path} has no website column")
    column_headers = {}
    for position, header in enumerate(headers, 1):
        name = {name_header: "company", website_header: "website"}.get(
            header
        ) or _get_column_for_header(header)
        column_headers[
            (
                name
                if name and name not in column_headers
                else f"{_EXTRA_COLUMN_PREFIX}{position}"
            )
        ] = header
    fields = (
        empty_to_null(F.get("fields", i)).alias(column)
        for i, column in enumerate(column_headers)
    )
    company_fallback = (
        []
        if "company" in column_headers
        else [F.lit(None).cast("string").alias("company")]
    )
    roster = records.select(
        *fields, *company_fallback, F.col("record_no").alias("row_id")
    )
    return materialize(roster, "roster"), column_headers


def read_roster_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster with :func:`read_roster_with_headers` and rename extra columns to their headers.

    A column keeps its positional name if its header is empty or collides with an existing column.
    """
    roster, headers = read_roster_with_headers(spark, path)
    for column, header in headers.items():
        reserved_names = ("", *map(str.lower, roster.columns))
        if (
            column.startswith(_EXTRA_COLUMN_PREFIX)
            and header.lower() not in reserved_names
        ):
            roster = roster.withColumnRenamed(column, header)
    return roster


def write_sheet(
    df: DataFrame, order: Sequence[str], headers: Mapping[str, str], path: str
) -> None:
    """Overwrite ``path`` with RFC 4180 files, globally sorted when read in file name order.

    ``headers`` maps output columns to their headers, which are written to every file. ``df`` is
    evaluated several times and should be materialized. Records are written as plain text because
    Spark's CSV writer cannot terminate them with CRLF without changing line breaks inside fields.
    """
    header = _format_csv_record(map(F.lit, headers.values()))
    record = _format_csv_record(map(F.col, headers))
    # The low 33 bits of this ID are the row index within a partition; each partition is one file.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    lines = df.orderBy(*order).select(
        F.concat_ws("\r\n", F.when(is_first_row, header), record)
    )
    if df.isEmpty():
        lines = df.sparkSession.range(1, numPartitions=1).select(header)
    with replacing(df.sparkSession, path) as staging_path:
        lines.toDF("line").write.option("maxRecordsPerFile", 0).text(
            staging_path, lineSep="\r\n"
        )
        staging_dir = Folder(df.sparkSession, staging_path)
        for name in (
            name for name in staging_dir.child_names() if name.endswith(".txt")
        ):
            (staging_dir / name).move_to(
                staging_dir / f"{name.removesuffix('.txt')}.csv"
            )


def read_sheet(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV export. Sort by ``file_name`` and ``place_in_file`` to restore the row order."""
    reader = spark.read.schema(", ".join(f"{column} string" for column in columns))
    # With LF as the separator, the reader skips the CR after a closing quote and keeps all others.
    records = reader.options(**_CSV_OPTIONS).csv(path, multiLine=True, lineSep="\n")
    # A multiline file is never split, so the generated IDs follow the record order within it.
    return records.select(
        "*",
        "_metadata.file_name",
        F.monotonically_increasing_id().alias("place_in_file"),
    )


def _get_column_for_header(header: str) -> str | None:
    """Return the report column matching ``header``, excluding ``company`` and ``website``."""
    if STATUS_HEADER.lower() in header.lower():
        return "scraping_status"
    header_template = re.sub("[1-9][0-9]*", "{N}", header)
    job_number = re.sub("[^0-9]", "", header)
    templates = (
        item
        for mapping in (_DEFAULT_HEADERS, UNDATED_HEADERS, DATED_HEADERS)
        for item in mapping.items()
    )
    matches = (
        column.format(N=job_number)
        for column, template in templates
        if template == header_template
    )
    return next(
        (column for column in matches if column not in ("company", "website")), None
    )


def _format_csv_record(fields: Iterable[Column]) -> Column:
    escaped = (
        F.replace(F.coalesce(field, F.lit("")), F.lit('"'), F.lit('""'))
        for field in fields
    )
    return F.concat(F.lit('"'), F.concat_ws('","', *escaped), F.lit('"'))
