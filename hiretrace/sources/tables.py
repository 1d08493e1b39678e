"""Schemas and readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretrace.sources.files import Folder
from hiretrace.sources.sinks import find_readable_version
from hiretrace.sources.spreadsheet import read_roster_sheet

# Board markers are manually maintained rules that are inlined as literals in the query plan.
MAX_BOARD_MARKERS = 10_000


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing required columns."""


@dataclass(frozen=True)
class Table:
    """The definition and schema of a Parquet table stored as ``<name>.parquet`` in a data directory.

    The ``optional`` columns may be missing, in which case only the jobs that use them fail.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The declared schema as DDL."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def checked(self, stored_columns: Iterable[str]) -> Table:
        """Validate the stored columns and return the definition without missing optional columns.

        Raises if a required column is missing, since Spark would otherwise read it as nulls.
        """
        present = {name.lower() for name in stored_columns}
        if missing := [
            name for name in self.columns if name not in (*present, *self.optional)
        ]:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing)}"
            )
        return replace(
            self,
            columns={
                name: data_type
                for name, data_type in self.columns.items()
                if name in present
            },
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        path = self.path(data_dir)
        table = self.checked(spark.read.parquet(path).columns)
        return spark.read.schema(table.schema).parquet(path)

    def read_if_present(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if Folder(spark, self.path(data_dir)).exists():
            return self.read(spark, data_dir)
        return spark.createDataFrame([], self.schema).limit(0)

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream with its declared schema."""
        try:
            table = self.checked(spark.read.parquet(self.path(data_dir)).columns)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            table = self  # No input files yet
        # A glob pattern lets the path match either a single file or a directory.
        path_glob = f"{str(data_dir).rstrip('/')}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path_glob)


class RosterTable(Table):
    """The company roster. User-defined columns outside the declared schema are preserved."""

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``roster.parquet``, or the sheet ``roster.csv`` if the folder has only that."""
        parquet_path = find_readable_version(spark, self.path(data_dir))
        csv_path = f"{data_dir}/{self.name}.csv"
        if not parquet_path and Folder(spark, csv_path).exists():
            return read_roster_sheet(spark, csv_path)
        return self.read_at(spark, parquet_path or self.path(data_dir))

    def read_at(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet roster at ``path`` and cast its columns to their declared types."""
        roster = spark.read.parquet(path)
        self.checked(roster.columns)
        return roster.withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in self.columns.items()
            }
        )


ROSTER = RosterTable(
    "roster", {"row_id": "bigint", "company": "string", "website": "string"}
)

FETCH_LOG = Table(
    "fetch_log",
    {
        "fetch_id": "bigint",
        "url": "string",
        "hostname": "string",
        "fetched_at": "timestamp",
        "logged_at": "timestamp",
        "http_status": "int",
        "error_kind": "string",
        "elapsed_ms": "int",
        "final_url": "string",
        "html": "string",
    },
    optional=("hostname", "logged_at", "error_kind", "elapsed_ms", "final_url"),
)

PAGE_DUMP = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})

ROSTER_SHEETS = Table(
    "roster_sheets",
    {
        "sheet_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp",
        "csv_text": "string",
    },
)

RUN_ARCHIVE = Table(
    "run_archive",
    {
        "row_id": "bigint",
        "run_at": "timestamp",
        "run_status": "string",
        "jobs": "array<struct<url:string, title:string, job_location:string, post_date:string>>",
    },
)

LINK_LABELS = Table(
    "link_labels",
    {
        "label_id": "bigint",
        "fetch_id": "bigint",
        "href": "string",
        "link_text": "string",
        "is_job": "boolean",
        "role_family": "string",
        "labelled_at": "timestamp",
    },
)

PAGE_LABELS = Table(
    "page_labels",
    {
        "label_id": "bigint",
        "fetch_id": "bigint",
        "page_kind": "string",
        "labelled_at": "timestamp",
    },
)

POSTING_LABELS = Table(
    "posting_labels",
    {
        "link_text": "string",
        "standard_title": "string",
        "job_level": "string",
        "city": "string",
        "country": "string",
        "work_mode": "string",
        "labelled_at": "timestamp",
    },
)

LISTING_LABELS = Table(
    "listing_labels",
    {
        "label_id": "bigint",
        "fetch_id": "bigint",
        "postings": "array<struct<title:string, job_location:string, href:string>>",
        "labelled_at": "timestamp",
    },
)

GAZETTEER = Table(
    "gazetteer",
    {
        "place_kind": "string",
        "place_name": "string",
        "country": "string",
        "other_names": "array<string>",
        "population": "bigint",
    },
)

TITLE_GLOSSARY = Table(
    "title_glossary", {"phrase": "string", "standard_title": "string"}
)

JOB_BOARDS = Table(
    "job_boards",
    {
        "marker": "string",
        "board": "string",
        "in_main_list": "boolean",
        "in_early_list": "boolean",
    },
)

PINNED_NAMES = Table(
    "pinned_names",
    {
        "name_key": "string",
        "pin_rank": "int",
        "forced_status": "string",
        "needs_jobs": "boolean",
    },
)


def read_board_markers(
    spark: SparkSession, data_dir: str, marker_list: Literal["main", "early"] = "main"
) -> dict[str, str]:
    """Return the marker-to-board-name mapping for the selected list in ``job_boards``."""
    boards = JOB_BOARDS.read(spark, data_dir).filter(f"in_{marker_list}_list")
    rows = boards.select("marker", "board").take(MAX_BOARD_MARKERS + 1)
    if len(rows) > MAX_BOARD_MARKERS:
        raise ValueError(f"job_boards lists more than {MAX_BOARD_MARKERS} markers")
    return dict(sorted(rows))
