"""Helpers for writing small input tables and reading tables and results as Python rows."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

TEXT = pa.string()
INT = pa.int32()
BIGINT = pa.int64()
FLAG = pa.bool_()
TIMESTAMP = pa.timestamp("us", "UTC")
JOB = pa.struct(dict.fromkeys(("url", "title", "job_location", "post_date"), TEXT))
POSTING_STRUCT = pa.struct(dict.fromkeys(("title", "job_location", "href"), TEXT))
JOB_COLUMNS = [
    f"job{n}_{field}"
    for n in (1, 2, 3)
    for field in ("url", "title", "location", "date")
]
SCHEMAS = {
    "roster": {"row_id": BIGINT}
    | dict.fromkeys(("company", "website", "sector", "country"), TEXT)
    | {"staff_count": INT}
    | dict.fromkeys(("notes", "careers_url", "listing_url", *JOB_COLUMNS), TEXT)
    | dict.fromkeys(("job_status", "scraping_status"), TEXT),
    "fetch_log": {"fetch_id": BIGINT, "url": TEXT, "hostname": TEXT}
    | {
        "fetched_at": TIMESTAMP,
        "logged_at": TIMESTAMP,
        "http_status": INT,
        "error_kind": TEXT,
    }
    | {"elapsed_ms": INT, "final_url": TEXT, "html": TEXT},
    "roster_sheets": {"sheet_id": BIGINT, "file_name": TEXT, "uploaded_at": TIMESTAMP}
    | {"csv_text": TEXT},
    "run_archive": {
        "row_id": BIGINT,
        "run_at": TIMESTAMP,
        "run_status": TEXT,
        "jobs": pa.list_(JOB),
    },
    "link_labels": {
        "label_id": BIGINT,
        "fetch_id": BIGINT,
        "href": TEXT,
        "link_text": TEXT,
    }
    | {"is_job": FLAG, "role_family": TEXT, "labelled_at": TIMESTAMP},
    "page_labels": {"label_id": BIGINT, "fetch_id": BIGINT, "page_kind": TEXT}
    | {"labelled_at": TIMESTAMP},
    "posting_labels": {"label_id": BIGINT, "link_text": TEXT, "standard_title": TEXT}
    | dict.fromkeys(("job_level", "city", "country", "work_mode"), TEXT)
    | {"labelled_at": TIMESTAMP},
    "listing_labels": {
        "label_id": BIGINT,
        "fetch_id": BIGINT,
        "postings": pa.list_(POSTING_STRUCT),
    }
    | {"labelled_at": TIMESTAMP},
    "gazetteer": {
        "place_id": BIGINT,
        "place_kind": TEXT,
        "place_name": TEXT,
        "country": TEXT,
    }
    | {"other_names": pa.list_(TEXT), "population": BIGINT},
    "job_boards": {
        "marker": TEXT,
        "board": TEXT,
        "in_main_list": FLAG,
        "in_early_list": FLAG,
    },
    "pinned_names": {
        "name_key": TEXT,
        "pin_rank": INT,
        "forced_status": TEXT,
        "needs_jobs": FLAG,
    },
    "pages": {"page_id": BIGINT, "url": TEXT, "html": TEXT},
}
START = datetime(2025, 11, 3, tzinfo=UTC)


def at(**offset):
    """Return a timestamp relative to ``START``, the Monday the synthetic crawl begins."""
    return START + timedelta(**offset)


def listing(*links):
    """Build an HTML page with one list item per ``(text, href)`` pair."""
    items = "".join(f'<li><a href="{href}">{text}</a></li>' for text, href in links)
    return f"<html><body><ul>{items}</ul></body></html>"


class DataFolder:
    """Row-by-row builder for test input tables. IDs auto-increment from ``first_id``."""

    def __init__(self, first_id=0):
        self.first_id = first_id
        self.tables = {name: [] for name in SCHEMAS}

    def add(self, table, **row):
        id_column = next(iter(SCHEMAS[table]))
        row.setdefault(id_column, self.first_id + len(self.tables[table]))
        self.tables[table].append(row)
        return row

    def company(self, name, website, **columns):
        return self.add("roster", company=name, website=website, **columns)

    def fetch(self, url, html="", status=200, when=START, **columns):
        defaults = {"logged_at": when, "elapsed_ms": 100, "hostname": None}
        if "[" not in url:
            defaults["hostname"] = urlsplit(url.strip()).hostname
        row = {"url": url, "html": html, "http_status": status, "fetched_at": when}
        return self.add("fetch_log", **row, **(defaults | columns))

    def report(self, row_id, when, *jobs, status=None):
        job_structs = [job and dict(zip(JOB.names, job, strict=False)) for job in jobs]
        return self.add(
            "run_archive",
            row_id=row_id,
            run_at=when,
            run_status=status,
            jobs=job_structs,
        )

    def include(self, data_dir):
        for name, rows in self.tables.items():
            rows += pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        return self

    def write(self, output_dir):
        for name, rows in self.tables.items():
            write_rows(Path(output_dir) / f"{name}.parquet", name, rows)
        return str(output_dir)


def write_rows(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def read_rows(path):
    """Read a Parquet file or directory as row objects, in file name order."""
    return [SimpleNamespace(**row) for row in pq.read_table(path).to_pylist()]


def tuples(table):
    """Collect a DataFrame or Arrow table as tuples, with timestamps cast to UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = (
        c.cast(TIMESTAMP) if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and rounding floats to nine decimal places."""
    actual_counts, expected_counts = (
        Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    message = f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    assert not (extra or missing), message


def evaluate_expression(spark, expression, *columns):
    """Evaluate a column expression over up to three string columns named ``a``, ``b`` and ``c``."""
    table = pa.table(
        [pa.array(column, TEXT) for column in columns], list("abc"[: len(columns)])
    )
    return [row[0] for row in spark.createDataFrame(table).select(expression).collect()]


def capture_parquet_writes(monkeypatch):
    """Patch ``DataFrameWriter.parquet`` and return a list that records each DataFrame written."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def get_plan_paths(df):
    """Yield the path from each node of a DataFrame's physical plan up to the root."""
    root = df._jdf.queryExecution().executedPlan()
    stack = [[root.initialPlan() if root.nodeName() == "AdaptiveSparkPlan" else root]]
    while stack:
        yield (path := stack.pop())
        children = path[0].children()
        stack += ([children.apply(index), *path] for index in range(children.size()))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_on_nth_call(monkeypatch, target, name, call_number):
    """Patch a function or method to raise :class:`Stopped` on call ``call_number`` (1-based)."""
    original = getattr(target, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, inject_failure)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
