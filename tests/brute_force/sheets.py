"""Reference implementations of the jobs that process uploaded roster sheets."""

from __future__ import annotations

import csv
import io
from copy import copy
from datetime import UTC, datetime
from types import SimpleNamespace

from tests.brute_force.search import (
    main_search,
    get_main_outcome,
    search_roster,
    site_key,
)
from tests.brute_force.web import group_by

END_MARK = "\n\N{END OF TEXT}"


def _parse_uploads(tables):
    """Yield each distinct upload with its parse status, column positions, header and records.

    The 1-based positions locate the company, website and scraping status columns.
    """
    for upload in {
        upload.sheet_id: upload for upload in tables.rows("roster_sheets")
    }.values():
        text = (upload.csv_text or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        # The sentinel parses as a separate record unless the text has an unclosed quote.
        *records, last_record = filter(
            None, csv.reader(io.StringIO(text + END_MARK, newline=""))
        )
        if last_record != [END_MARK[1:]]:
            yield upload, "unreadable", [None] * 3, None, None
        elif not records:
            yield upload, "empty", [None] * 3, None, None
        else:
            header = records[0]
            aliases = (
                ["Company Name", "Company", "Startup"],
                ["Website URL", "Website"],
                [name for name in header if "Scraping Status" in name],
            )
            positions = [
                next((header.index(c) + 1 for c in cols if c in header), None)
                for cols in aliases
            ]
            positions[1] = positions[1] or (2 if header[1:] else None)
            yield upload, (
                "ok" if positions[1] else "no_website_column"
            ), positions, header, records[1:]


def sheet_header_binding(tables):
    for upload, status, positions, header, records in _parse_uploads(tables):
        yield (upload.sheet_id, status, *positions, header and len(records))


def _iter_accepted_records(tables):
    for upload, status, positions, header, records in _parse_uploads(tables):
        for record_no, fields in enumerate(records if status == "ok" else [], 1):
            if len(fields) <= len(header):
                by_position = dict(enumerate(fields, 1))
                values = (by_position.get(position) or None for position in positions)
                yield (upload.uploaded_at, upload.sheet_id, record_no, *values)


def roster_sheet_import(tables):
    return [record[1:] for record in _iter_accepted_records(tables)]


def roster_sheet_upsert(tables):
    latest_by_key = {}
    for *_, company, website, _ in sorted(
        _iter_accepted_records(tables), key=lambda record: record[:3]
    ):
        if key := site_key(SimpleNamespace(website=website)):
            latest_by_key.pop(key, None)
            latest_by_key[key] = company, website
    for row in tables.roster:
        company, website = latest_by_key.get(site_key(row), (None, row.website))
        merged = (row.company if company is None else company), website
        yield (
            row.row_id,
            *merged,
            "unchanged" if merged == (row.company, row.website) else "updated",
        )
    existing_keys = {site_key(row) for row in tables.roster}
    next_id = tables.roster[-1].row_id + 1 if tables.roster else 0
    inserts = (
        values for key, values in latest_by_key.items() if key not in existing_keys
    )
    yield from (
        (row_id, *values, "inserted") for row_id, values in enumerate(inserts, next_id)
    )


def archived_report_run(tables, run_at=datetime(2025, 12, 15, tzinfo=UTC)):
    merged_tables = copy(tables)
    columns = ("row_id", "company", "website", "change")
    merged_tables.roster = [
        SimpleNamespace(**dict(zip(columns, row)))
        for row in roster_sheet_upsert(tables)
    ]
    history = (
        report for report in tables.rows("run_archive") if report.run_at < run_at
    )
    history = group_by(
        sorted(history, key=lambda report: report.run_at), lambda r: r.row_id
    )
    for row, discovery, jobs in search_roster(merged_tables, main_search):
        rank, status = get_main_outcome(merged_tables, row, discovery, jobs)
        last_run = history.get(row.row_id, [SimpleNamespace(run_at=None, jobs=None)])[
            -1
        ]
        new_urls = {job[0] for job in jobs}
        old_urls = {job["url"] for job in last_run.jobs or [] if job} - {None}
        changes = last_run.run_at, len(new_urls - old_urls), len(old_urls - new_urls)
        yield row.row_id, row.change, status, rank, len(jobs), *changes
