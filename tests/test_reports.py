"""Tests for report results and written output, using sites with known structures."""

from __future__ import annotations

import csv
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from hiretrace import rules
from hiretrace.plans import exports, reports
from hiretrace.sources.tables import MissingColumnsError
from tests.brute_force import search
from tests.brute_force.web import InMemoryTables
from tests.support.tables import SCHEMAS, at, read_rows, settings, tuples

SEARCHES = (
    search.detail_search,
    search.seven_search,
    search.dated_search,
    search.staged_search,
    search.presence_search,
    search.fallback_search,
    search.main_search,
)
# Hand-computed: long-list job count, job count for each of SEARCHES, and rank in the main report.
EXPECTED = {
    "no-website": (0, 0, 0, 0, 0, 0, 0, 0, 8),
    "dead-home": (0, 0, 0, 0, 0, 0, 0, 0, 8),
    "no-scheme": (0, 3, 4, 3, 3, 3, 3, 3, 2),
    "board": (2, 2, 2, 2, 2, 2, 2, 2, 3),
    "second-probe": (0, 1, 1, 1, 1, 1, 1, 1, 4),
    "short-titles": (2, 0, 0, 0, 0, 3, 3, 3, 5),
    "no-location": (1, 1, 1, 1, 1, 1, 1, 1, 6),
    "denied-href": (1, 0, 0, 0, 1, 0, 1, 0, 7),
    "dead-careers": (0, 0, 0, 0, 0, 0, 0, 0, 7),
    "networked": (0, 0, 0, 0, 0, 0, 3, 3, 5),
    "href-only": (1, 1, 1, 1, 1, 1, 1, 0, 8),
    "call": (0, 1, 1, 1, 1, 1, 1, 1, 4),
    "third-probe": (0, 1, 1, 1, 1, 1, 1, 0, 8),
    "leading-space": (1, 1, 1, 1, 0, 0, 0, 0, 8),
    "dead-link": (0, 2, 7, 3, 3, 3, 3, 3, 5),
}


def keep_columns(path, columns, aliases=None):
    pq.write_table(
        pq.read_table(path, columns=columns).rename_columns(aliases or columns), path
    )


def test_brute_force_searches_match_hand_computed_results(shapes, tmp_path):
    tables = InMemoryTables(shapes.write(tmp_path))
    long_list_counts = Counter(
        job[2] for job in search.long_job_list(tables) if job[-1] == "Career Page"
    )
    ranks = {row[1]: row[-1] for row in search.ranked_hiring_report(tables)}
    for row in tables.roster:
        counts = (len(search_func(tables, row)[1]) for search_func in SEARCHES)
        assert (long_list_counts[row.company], *counts, ranks[row.company]) == EXPECTED[
            row.company
        ]


def test_ranked_report_writes_sorted_job_list_and_methodology(spark, shapes, tmp_path):
    data_dir = shapes.write(tmp_path / "in")
    output = tmp_path / "out"
    (output / "Job_List").mkdir(parents=True)
    (output / "Job_List/earlier.parquet").write_text("left by an earlier run")
    run_time = datetime(2026, 1, 31, 23, tzinfo=UTC)
    reports.ranked_hiring_report(spark, data_dir, output=str(output), run_time=run_time)

    job_list = read_rows(output / "Job_List")
    assert [row.company for row in job_list] == sorted(
        EXPECTED, key=lambda name: EXPECTED[name][-1]
    )
    assert list(vars(job_list[0])) == list(SCHEMAS["roster"])
    first_job = job_list[0].job1_title, job_list[0].job1_location, job_list[0].job1_date
    assert first_job == ("Data Engineer", "Remote", "January 2026")
    lines = read_rows(output / "Methodology")
    assert [line.line_no for line in lines] == list(range(1, 14))
    assert [line.Methodology for line in lines[7:]] == [
        "",
        "Summary",
        "Total Companies Processed: 15",
        "Companies With Jobs: 8",
        "Companies Without Jobs: 7",
        "Total Jobs Found: 17",
    ]


@pytest.mark.parametrize(
    ("table", "column"), [("roster", "website"), ("fetch_log", "html")]
)
def test_missing_column_raises_before_writing_output(
    spark, shapes, tmp_path, table, column
):
    data_dir = shapes.write(tmp_path)
    keep_columns(
        tmp_path / f"{table}.parquet",
        [name for name in SCHEMAS[table] if name != column],
    )
    with pytest.raises(
        MissingColumnsError, match=f"{table} lacks the columns {column}"
    ):
        reports.ranked_hiring_report(spark, data_dir, output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_run_preserves_custom_columns_and_other_run_partitions(spark, shapes, tmp_path):
    data_dir = shapes.write(tmp_path)
    output = tmp_path / "out"
    input_columns = [
        "row_id",
        "company",
        "website",
        "jobs",
        "No. of staff",
        "Scraping Status (v1.2)",
    ]
    keep_columns(
        tmp_path / "roster.parquet",
        [*input_columns[:3], "notes", "sector", "staff_count"],
        input_columns,
    )
    (output / "run_id=earlier").mkdir(parents=True)
    result_df = reports.three_slot_run_report(spark, data_dir, output=str(output))

    written_rows = read_rows(output / "run_id=20251215_000000")
    assert list(vars(written_rows[0]))[:7] == [*input_columns, "careers_url"]
    assert not hasattr(written_rows[0], "scraping_status")
    statuses = [getattr(row, input_columns[-1]) for row in written_rows]
    assert statuses[:3] == ["Invalid website", "No careers page", "Success"]
    assert [row[-1] for row in sorted(tuples(result_df))] == statuses
    assert (output / "run_id=earlier").exists()


def test_rerun_with_same_run_time_overwrites_only_its_partition(
    spark, shapes, tmp_path
):
    output = tmp_path / "out"
    for company_count, day in ((15, 0), (14, 1), (13, 1)):
        del shapes.tables["roster"][company_count:]
        data_dir = shapes.write(tmp_path / str(company_count))
        reports.seven_slot_run_report(
            spark, data_dir, output=str(output), run_time=at(days=day)
        )
    assert [len(read_rows(run_dir)) for run_dir in sorted(output.glob("run_id=*"))] == [
        15,
        13,
    ]


@pytest.mark.parametrize(
    ("job", "lines"), [("run_summary", 13), ("detail_title_report", 5)]
)
def test_methodology_is_written_with_line_numbers(spark, shapes, tmp_path, job, lines):
    getattr(reports, job)(spark, shapes.write(tmp_path), output=str(tmp_path / "out"))
    written_rows = read_rows(tmp_path / "out/Methodology")
    assert [row.line_no for row in written_rows] == list(range(1, lines + 1))
    assert written_rows[0].Methodology and written_rows[-1].Methodology


def test_fixed_schema_drops_extra_columns_and_sorts_pinned_rows_first(
    spark, shapes, tmp_path
):
    shapes.add(
        "pinned_names",
        name_key="dead-home",
        pin_rank=0,
        forced_status="Yes",
        needs_jobs=False,
    )
    for rank, name in enumerate(("dead-careers", "dead-link"), 1):
        shapes.add("pinned_names", name_key=name, pin_rank=rank, needs_jobs=True)
    output = str(tmp_path / "out")
    result_df = reports.network_presence_report(
        spark, shapes.write(tmp_path), output=output
    )
    written_rows = read_rows(output)
    assert [*vars(written_rows[0]), "report_rank"] == result_df.columns
    assert [
        (row.company, row.job_status, row.scraping_status) for row in written_rows[:3]
    ] == [
        ("dead-home", "Not Found", "Yes"),
        ("dead-link", "Found", "Job Found"),
        ("no-scheme", "Found", "Job Found"),
    ]


def test_spreadsheet_export_reads_csv_and_writes_sorted_csv_files(
    spark, shapes, tmp_path
):
    edge_case_name = ' a,"b"\r\nc\\é\n '
    companies = [
        (row["company"], row["website"]) for row in shapes.tables.pop("roster")
    ]
    with open(
        tmp_path / "roster.csv", "w", newline="", encoding="utf-8-sig"
    ) as csv_file:
        writer = csv.writer(csv_file, lineterminator="\n")
        writer.writerows(
            [
                ("Company", "Home page"),
                *companies,
                (edge_case_name, ""),
                (edge_case_name, ""),
            ]
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output = str(tmp_path / "out")
        result = tuples(
            exports.spreadsheet_report_export(
                spark, shapes.write(tmp_path), output=output
            )
        )

    files, records = sorted((tmp_path / "out").glob("*.csv")), []
    for path in files:
        with open(path, newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        assert header[:3] + header[-1:] == [
            "Startup",
            "Website URL",
            "Job Status",
            "Job 3 Post Date",
        ]
        assert path.read_bytes().endswith(b'"\r\n')
        records += [tuple(cell or None for cell in row) for row in rows]
    assert len(files) > 1
    assert sorted(result) == [
        (line_no, *record) for line_no, record in enumerate(records, 1)
    ]
    ranked_names = sorted(EXPECTED, key=lambda name: EXPECTED[name][-1])
    assert [record[0] for record in records] == [
        *ranked_names,
        edge_case_name,
        edge_case_name,
    ]


def test_backfill_rerun_overwrites_only_requested_partition(spark, shapes, tmp_path):
    output = tmp_path / "out"
    cut_offs = [date(2025, 11, 3), date(2025, 11, 4)]
    reports.hiring_rank_backfill(
        spark, shapes.write(tmp_path / "a"), output=str(output), cut_offs=cut_offs
    )
    original_files = sorted((output / "as_of=2025-11-03").iterdir())
    assert {row.report_rank for row in read_rows(output / "as_of=2025-11-03")} == {8}

    shapes.fetch(
        "https://www.no-scheme.example/careers", "nothing open", when=at(hours=5)
    )
    data_dir = shapes.write(tmp_path / "b")
    reports.hiring_rank_backfill(
        spark, data_dir, output=str(output), cut_offs=cut_offs[1:]
    )
    assert sorted((output / "as_of=2025-11-03").iterdir()) == original_files
    ranks_df = (
        spark.read.parquet(str(output))
        .filter("row_id = 2")
        .select("as_of", "report_rank")
    )
    assert sorted(tuples(ranks_df)) == [(cut_offs[0], 8), (cut_offs[1], 7)]


def test_profile_that_reads_job_pages_requires_job_page_lookup():
    with pytest.raises(ValueError, match="job_pages"):
        replace(rules.DATED_REFRESH, job_pages=None)
