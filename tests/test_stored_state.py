"""Tests for stateful jobs: idempotent reruns, failure recovery, and out-of-order input."""

from __future__ import annotations

import pytest

from hiretrace.plans import archive, inputs, pages, postings, refresh, sheets, sql
from hiretrace.sources.batches import AppendTable
from hiretrace.sources.files import Folder
from hiretrace.sources.tables import ROSTER
from hiretrace.streaming.pages import stream_page_snapshot
from tests.brute_force import search
from tests.brute_force.web import InMemoryTables
from tests.support.tables import (
    SCHEMAS,
    DataFolder,
    Stopped,
    assert_same_rows,
    at,
    read_rows,
    run_sql,
    fail_on_nth_call,
    tuples,
)


def test_refresh_recovers_from_interrupted_swap_and_is_idempotent(
    spark, shapes, tmp_path, monkeypatch
):
    shapes.tables["roster"][2]["notes"] = "the owner's note"
    data_dir = shapes.write(tmp_path)
    path = str(tmp_path / "roster.parquet")
    expected = sorted(
        search.dated_roster_refresh(InMemoryTables(data_dir)),
        key=lambda r: (r[-1], r[0]),
    )
    fail_on_nth_call(monkeypatch, Folder, "move_to", 3)
    with pytest.raises(Stopped):
        refresh.dated_roster_refresh(spark, data_dir, roster_path=path)
    staged_rows = read_rows(tmp_path / "_versions/roster.parquet/ready")
    assert ROSTER.read(spark, data_dir).count() == len(expected)

    assert_same_rows(
        tuples(refresh.dated_roster_refresh(spark, data_dir, roster_path=path)),
        expected,
    )
    stored_rows = read_rows(path)
    assert stored_rows == staged_rows
    assert [row.row_id for row in stored_rows] == [row[0] for row in expected]
    assert list(vars(stored_rows[0])) == list(SCHEMAS["roster"])
    assert stored_rows[0].notes == "the owner's note"


def test_resumed_refresh_skips_processed_companies(
    spark, shapes, tmp_path, monkeypatch
):
    data_dir = shapes.write(tmp_path)
    path = str(tmp_path / "roster.parquet")
    statuses = {
        row[0]: row[-1]
        for row in search.staged_roster_refresh(InMemoryTables(data_dir))
    }
    fail_on_nth_call(monkeypatch, refresh, "write_table", 2)
    with pytest.raises(Stopped):
        refresh.resumed_roster_refresh(spark, data_dir, roster_path=path)
    saved_ids = {row.row_id for row in read_rows(path) if row.scraping_status}
    assert 0 < len(saved_ids) < len(statuses)

    # Without crawl data, any company processed by the resumed run gets "No Career Page".
    empty_data_dir = DataFolder().write(tmp_path / "empty")
    result_df = refresh.resumed_roster_refresh(spark, empty_data_dir, roster_path=path)
    assert_same_rows(
        tuples(result_df.select("row_id", "scraping_status", "was_pending")),
        [
            (r, s, False) if r in saved_ids else (r, "No Career Page", True)
            for r, s in statuses.items()
        ],
    )


def test_sheet_import_rerun_appends_only_new_sheets(spark, tmp_path, monkeypatch):
    folder, output = DataFolder(), tmp_path / "out"
    folder.add(
        "roster_sheets",
        uploaded_at=at(),
        csv_text="Notes,Website,Company\nhi,a.example\n,,,",
    )
    fail_on_nth_call(monkeypatch, AppendTable, "append", 2)
    with pytest.raises(Stopped):
        sheets.roster_sheet_import(
            spark, folder.write(tmp_path / "a"), output=str(output)
        )
    folder.add("roster_sheets", uploaded_at=at(), csv_text="Website\nb.example")
    folder.add("roster_sheets", uploaded_at=at(), csv_text='"cut off')
    for _ in range(2):
        sheets.roster_sheet_import(
            spark, folder.write(tmp_path / "b"), output=str(output)
        )

    assert [
        (row.website, row.other_cells) for row in read_rows(output / "records")
    ] == [
        ("a.example", [{"header": "Notes", "value": "hi"}]),
        ("b.example", []),
    ]
    quarantined = [
        (row.record_no, row.reason, row.raw_text)
        for row in read_rows(output / "quarantine")
    ]
    assert_same_rows(
        quarantined, [(2, "too_many_fields", ",,,"), (None, "unreadable", '"cut off')]
    )


def test_sheet_upsert_is_idempotent(spark, tmp_path):
    folder = DataFolder(first_id=7)
    path = str(tmp_path / "roster.parquet")
    folder.company("Old name", "https://www.a.example/", notes="kept")
    csv_text = "Company,Website\nNew,b.example\nNew name,a.example\nNo site,N/A"
    folder.add("roster_sheets", uploaded_at=at(), csv_text=csv_text)
    data_dir = folder.write(tmp_path)
    for expected_outcomes in (["updated", "inserted"], ["unchanged", "unchanged"]):
        result_df = sheets.roster_sheet_upsert(spark, data_dir, roster_path=path)
        assert [row[-1] for row in sorted(tuples(result_df))] == expected_outcomes
        stored_rows = [
            (row.row_id, row.company, row.website, row.notes) for row in read_rows(path)
        ]
        assert stored_rows == [
            (7, "New name", "a.example", "kept"),
            (8, "New", "b.example", None),
        ]
        assert [row.reason for row in read_rows(f"{path}.uploads/quarantine")] == [
            "no_site_key"
        ]


def test_registry_merge_handles_late_and_duplicate_runs(spark, data_dir, tmp_path):
    folder = DataFolder().include(data_dir)
    output = str(tmp_path / "registry")
    reports = folder.tables["run_archive"]
    run_times = sorted({report["run_at"] for report in reports})
    for batch_index, batch_runs in enumerate(
        (run_times[1::2], run_times[-3:], run_times[::2])
    ):
        folder.tables = {
            "run_archive": [
                report for report in reports if report["run_at"] in batch_runs
            ]
        }
        batch_dir = folder.write(tmp_path / str(batch_index))
        registry_df = archive.posting_registry_merge(spark, batch_dir, output=output)
    assert_same_rows(
        tuples(registry_df), tuples(run_sql(data_dir, sql.POSTING_REGISTRY))
    )


def test_archive_reload_overwrites_only_reloaded_runs(spark, tmp_path):
    initial_data = DataFolder()
    updated_data = DataFolder()
    output = str(tmp_path / "out")
    for day in range(3):
        initial_data.report(1, at(days=day), (f"/old/{day}",))
    updated_data.report(1, at(days=1), ("/new",))
    updated_data.report(1, at(days=2))
    archive.archive_job_rows(spark, initial_data.write(tmp_path / "a"), output=output)
    archive.archive_job_rows(spark, updated_data.write(tmp_path / "b"), output=output)
    stored_rows = tuples(spark.read.parquet(output).select("run_id", "job_url"))
    assert sorted(stored_rows) == [
        ("2025-11-03_00-00-00", "/old/0"),
        ("2025-11-04_00-00-00", "/new"),
    ]


def test_parsed_pages_cache_is_opt_in_and_raises_when_stale(
    spark, shapes, tmp_path, monkeypatch
):
    page = shapes.fetch("https://late.example", "<h1>Old</h1>")
    data_dir = shapes.write(tmp_path)
    cache_path = str(tmp_path / "parsed_pages")
    pages.parsed_pages(spark, data_dir, output=cache_path)
    cache_session = spark.newSession()
    cache_session.conf.set(inputs.PARSED_PAGES, cache_path)
    with monkeypatch.context() as patch:
        fail_on_nth_call(patch, inputs, "current_pages", 1)
        expected = search.verified_postings(InMemoryTables(data_dir))
        assert_same_rows(
            tuples(postings.verified_postings(cache_session, data_dir)), expected
        )

    page["html"] = "<h1>New</h1>"
    assert (
        pages.page_texts(spark, shapes.write(tmp_path))
        .filter("heading = 'New'")
        .count()
        == 1
    )
    with pytest.raises(inputs.StaleParseError):
        pages.page_texts(cache_session, data_dir)


def test_snapshots_and_history_store_html(spark, tmp_path):
    folder = DataFolder()
    for day, html in enumerate(("first", "first", "second")):
        folder.fetch("https://a.example", html, when=at(days=day))
    data_dir = folder.write(tmp_path)
    for job, table, expected in (
        (pages.page_snapshot, "", ["second"]),
        (pages.page_version_history, "", ["first", "second"]),
        (stream_page_snapshot, "pages/changes", ["second"]),
    ):
        job(spark, data_dir, output=str(output := tmp_path / job.__name__))
        assert sorted(row.html for row in read_rows(output / table)) == expected


def test_upsert_into_empty_roster_starts_row_ids_at_zero(spark, tmp_path):
    folder = DataFolder()
    folder.add(
        "roster_sheets", uploaded_at=at(), csv_text="Website\na.example\nb.example"
    )
    merged_df = sheets.roster_sheet_upsert(spark, folder.write(tmp_path))
    assert sorted(row.row_id for row in merged_df.collect()) == [0, 1]
