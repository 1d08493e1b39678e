"""Tests for parallel CSV scans, in-place sheet refreshes and run archiving, on synthetic data."""

from __future__ import annotations

import csv
import random
from datetime import UTC, datetime

import pytest

from hiretrace.plans import runs
from hiretrace.sources import csv_scan
from hiretrace.sources.csv_scan import MalformedSheetError, scan_csv
from hiretrace.sources.run_store import RunStore
from tests.brute_force import search, sheets
from tests.brute_force.web import InMemoryTables
from tests.support.tables import (
    Stopped,
    assert_same_rows,
    at,
    read_rows,
    settings,
    fail_on_nth_call,
    tuples,
    write_rows,
)


def read_csv_rows(directory):
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with open(path, newline="", encoding="utf-8-sig") as file:
            headers, *records = filter(None, csv.reader(file))
        rows += records
    return headers, rows


def test_scan_csv_reads_multiline_fields_across_splits(spark, tmp_path, monkeypatch):
    def make_field():
        quoted = "".join(
            rng.choices(('""', ",", "\n", "\r\n", "\n\n", "é", " "), k=rng.randrange(9))
        )
        return rng.choice(
            (f'"{quoted}"', f'"{quoted}"x"', '5" nail', "plain", "", f'"{quoted * 30}"')
        )

    def capture_range_starts(range_stats):
        starts = original_range_starts(range_stats)
        ranges.extend(starts.to_pylist())
        return starts

    rng = random.Random(0)
    ranges = []
    original_range_starts = csv_scan._range_starts
    for name, row_count in (("b", 150), ("a", 3), ("c", 0)):
        lines = (
            f"{make_field()},{make_field()}" + rng.choice(("\n", "\r\n", "\n\r\n"))
            for _ in range(row_count)
        )
        content = (
            '\N{ZERO WIDTH NO-BREAK SPACE}"First\nname",Site\r\n'
            + "".join(lines)
            + "last,"
        )
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    monkeypatch.setattr(csv_scan, "_range_starts", capture_range_starts)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        headers, records_df = scan_csv(spark, str(tmp_path))
    row_numbers, fields = zip(*sorted(tuples(records_df)))
    assert (headers, list(fields)) == read_csv_rows(tmp_path)
    assert row_numbers == tuple(range(1, 157))
    assert len(ranges) > 15 and {start["starts_quoted"] for start in ranges} == {
        False,
        True,
    }


@pytest.mark.parametrize("contents", [['a,b\n"open,1\n'], ["a,b\n1,2\n", "a,c\n1,2\n"]])
def test_scan_csv_rejects_malformed_input(spark, tmp_path, contents):
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(MalformedSheetError):
        scan_csv(spark, str(tmp_path))


def test_refresh_of_other_report_preserves_headers_custom_columns_and_existing_values(
    spark, shapes, tmp_path
):
    input_headers = [
        "Startup",
        "Website URL",
        "Job 1 URL",
        "Job 7 Title",
        "row_id",
        "Notes",
        "Notes",
        "",
    ]
    stale_value = ' a,"b"\r\né '
    sheet_path = tmp_path / "sheet.csv"
    with open(sheet_path, "w", newline="", encoding="utf-8") as file:
        companies = enumerate(shapes.tables["roster"])
        records = [
            [row["company"], row["website"], *[stale_value] * 5, n]
            for n, row in companies
        ]
        csv.writer(file).writerows([input_headers, *records])
    data_dir = shapes.write(tmp_path / "crawl")
    result = sorted(
        tuples(runs.report_sheet_refresh(spark, data_dir, sheet_path=str(sheet_path)))
    )

    for row in shapes.tables["roster"]:
        row["job1_url"] = stale_value
    expected = search.dated_roster_refresh(
        InMemoryTables(shapes.write(tmp_path / "expected"))
    )
    expected = sorted(expected, key=lambda row: (row[-1], row[0]))
    assert result == [
        (line_no, row[0] + 1, *(cell or None for cell in row[1:-1]))
        for line_no, row in enumerate(expected, 1)
    ]
    headers, written_rows = read_csv_rows(sheet_path)
    assert (
        headers[:8] == input_headers
        and len(headers) == 8 + 14
        and "Job Post 1 URL" not in headers
    )
    assert [row[3:8] for row in written_rows] == [
        [*[stale_value] * 4, str(row[0])] for row in expected
    ]


def test_interrupted_run_completes_on_retry_and_replaces_only_its_rows(
    spark, shapes, tmp_path, monkeypatch
):
    def read_archived_run():
        rows = read_rows(tmp_path / "archive")
        return [row for row in rows if row.run_at.replace(tzinfo=UTC) == run_at]

    run_at = datetime(2025, 12, 15, tzinfo=UTC)
    shapes.tables["roster"][0]["job1_url"] = "https://stale.example/jobs/1"
    shapes.add(
        "roster_sheets",
        uploaded_at=at(),
        csv_text="Company,Website\nNew,new.example\nX,N/A",
    )
    shapes.report(2, at(), ("/gone",))
    shapes.report(999, run_at, ("/from/a/broken/run",))
    for name, table in (("roster", "roster"), ("archive", "run_archive")):
        write_rows(tmp_path / name / "rows.parquet", table, shapes.tables[table])
    paths = {f"{name}_path": str(tmp_path / name) for name in ("roster", "archive")}
    data_dir, paths["output"] = shapes.write(tmp_path / "in"), str(tmp_path / "out")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_on_nth_call(patch, RunStore, "replace_run", 1)
        runs.archived_report_run(spark, data_dir, **paths)
    roster = read_rows(tmp_path / "roster")
    assert [row.row_id for row in read_archived_run()] == [999]

    result_df = runs.archived_report_run(spark, data_dir, **paths)
    expected = [
        (row[0], *row[2:])
        for row in sheets.archived_report_run(InMemoryTables(data_dir))
    ]
    assert_same_rows(tuples(result_df.drop("roster_change")), expected)
    assert_same_rows(
        [(row.row_id, row.run_status, len(row.jobs)) for row in read_archived_run()],
        [(row[0], row[1], row[3]) for row in expected],
    )
    assert read_rows(tmp_path / "roster") == roster
    assert len(read_rows(tmp_path / "archive")) == len(roster) + 1
    assert len(read_rows(tmp_path / "out/report/Job_List")) == len(roster)
    assert [row.reason for row in read_rows(tmp_path / "out/quarantine")] == [
        "no_site_key"
    ]
