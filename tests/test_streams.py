"""Test that streams match batch results despite late rows, duplicates and mid-batch failures."""

from __future__ import annotations

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from hiretrace.cli import get_hiring_jobs
from hiretrace.sources.batches import AppendTable
from hiretrace.streaming import sql, state
from hiretrace.streaming.hosts import (
    CrawlVisits,
    stream_host_error_windows,
    stream_site_alerts,
)
from hiretrace.streaming.postings import NewPostings
from hiretrace.streaming.state import BUCKETS, FOLD_EVERY
from tests.brute_force import pages, search
from tests.support.tables import (
    DataFolder,
    Stopped,
    assert_same_rows,
    at,
    listing,
    read_rows,
    run_sql,
    tuples,
    write_rows,
)

# Stream name -> (batch reference function or SQL, last table written by each micro-batch).
STREAMS = {
    "stream_hiring_status": (search.stream_hiring_status, "statuses"),
    "stream_fetch_ingest": (sql.FETCH_VERDICTS, "quarantine"),
    "stream_page_snapshot": (sql.CURRENT_PAGES, "pages"),
    "stream_host_error_windows": (sql.HOST_ERROR_WINDOWS, "flagged"),
    "stream_crawl_visits": (sql.CRAWL_VISITS, "visits"),
    "stream_site_alerts": (sql.SITE_ALERTS, "alerts"),
    "stream_new_postings": (pages.stream_new_postings, "first_sightings"),
    "stream_posting_followups": (pages.stream_posting_followups, "links"),
}


def write_fetch_batch(source_dir, batch_index, rows):
    write_rows(
        source_dir / f"fetch_log.parquet/{batch_index}.parquet", "fetch_log", rows
    )


def split_into_batches(rows):
    """Randomly split rows into three batches, with some duplicates; the last starts at day 1."""
    rng, batches = random.Random(3), ([], [], [])
    for row in [*rows, *rows[::7]]:
        batches[rng.randrange(3 if row["fetched_at"] >= at(days=1) else 2)].append(row)
    return batches


@pytest.fixture(scope="module")
def restarted(spark, data_dir, tmp_path_factory, run_ahead):
    """Fail each stream's second batch at its last write, restart, and yield its path and result."""
    failing_paths = set()
    original_append = AppendTable.append

    def append_or_fail(table, rows, batch_id):
        if table.path.removesuffix("/changes") in failing_paths:
            raise Stopped
        original_append(table, rows, batch_id)

    def run_with_restart(name):
        folder = DataFolder().include(data_dir)
        source_dir = tmp_path_factory.mktemp(name)
        batches = split_into_batches(folder.tables.pop("fetch_log"))
        output = f"{source_dir}/out"
        run_stream = partial(
            get_hiring_jobs()[name], spark, folder.write(source_dir), output=output
        )
        write_fetch_batch(source_dir, 0, batches[0])
        run_stream()
        write_fetch_batch(source_dir, 1, batches[1])
        failing_paths.add(last_table_path := f"{output}/{STREAMS[name][1]}")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
        failing_paths.remove(last_table_path)
        write_fetch_batch(source_dir, 2, batches[2])
        return output, tuples(run_stream())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", append_or_fail)
        patch.setattr(state, "FOLD_EVERY", 2)
        patch.setattr(state, "BUCKETS", 4)
        yield run_ahead(run_with_restart)


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_matches_batch_result(restarted, data_dir, tables, name):
    (reference, _), (output, result) = STREAMS[name], restarted[name].result()
    expected = (
        list(reference(tables))
        if callable(reference)
        else tuples(run_sql(data_dir, reference))
    )
    assert expected
    assert_same_rows(result, expected)
    if name == "stream_new_postings":
        announced_urls = [row.job_url for row in read_rows(f"{output}/announcements")]
        assert sorted(announced_urls) == sorted(row[0] for row in expected)


def test_late_successful_fetches_retract_flagged_windows(spark, tmp_path):
    log, output = DataFolder(), str(tmp_path / "out")
    for batch_index, (status, fetch_count, flagged_count) in enumerate(
        [(503, 3, 4), (200, 4, 0)]
    ):
        write_fetch_batch(
            tmp_path,
            batch_index,
            [log.fetch("https://a.example", "", status) for _ in range(fetch_count)],
        )
        assert (
            stream_host_error_windows(spark, str(tmp_path), output=output).count()
            == flagged_count
        )


def test_alerts_resume_from_highest_fetch_id_on_timestamp_tie(spark, tmp_path):
    log = DataFolder()
    output = str(tmp_path / "out")
    site = "https://a.example"
    write_rows(tmp_path / "roster.parquet", "roster", [log.company("A", site)])
    batches = [log.fetch(site, status=503), log.fetch(site)], [
        log.fetch(site, when=at(days=1))
    ]
    for batch_index, fetches in enumerate(batches):
        write_fetch_batch(tmp_path, batch_index, fetches)
        alerts_df = stream_site_alerts(spark, str(tmp_path), output=output)
    assert sorted(tuples(alerts_df.select("fetch_id", "new_state"))) == [
        (0, "down"),
        (1, "up"),
    ]


def test_rejects_existing_tables_without_checkpoint(spark, data_dir, tmp_path):
    (tmp_path / "journal").mkdir()
    with pytest.raises(ValueError, match="no checkpoint"):
        stream_host_error_windows(spark, data_dir, output=str(tmp_path))


def test_running_stream_merges_visits_when_late_row_arrives(spark, tmp_path):
    (tmp_path / "fetch_log.parquet").mkdir()
    log = DataFolder()
    stream = CrawlVisits(spark, str(tmp_path), str(tmp_path / "out"))
    query = stream.start(poll_interval="200 milliseconds")
    try:
        for batch_index, (minutes, expected) in enumerate(
            [((0, 60), [1, 1]), ((30,), [3])]
        ):
            fetches = [
                log.fetch("https://a.example", when=at(minutes=m)) for m in minutes
            ]
            write_rows(tmp_path / "incoming.parquet", "fetch_log", fetches)
            (tmp_path / "incoming.parquet").rename(
                tmp_path / f"fetch_log.parquet/{batch_index}.parquet"
            )
            query.processAllAvailable()
            assert [visit.fetches for visit in stream.result().collect()] == expected
    finally:
        query.stop()


@pytest.fixture
def default_state_layout(monkeypatch):
    """Restore the compaction interval and bucket count that `restarted` lowers module-wide."""
    monkeypatch.setattr(state, "FOLD_EVERY", FOLD_EVERY)
    monkeypatch.setattr(state, "BUCKETS", BUCKETS)


@pytest.mark.usefixtures("default_state_layout")
def test_small_batch_reads_only_matching_state_buckets_after_compaction(
    spark, tmp_path
):
    log, output = DataFolder(), tmp_path / "out"

    def write_listing_batch(day, *job_ids):
        page = listing(
            *(("Senior Data Engineer", f"/jobs/{job_id}") for job_id in job_ids)
        )
        write_fetch_batch(
            tmp_path,
            day,
            [log.fetch("https://a.example/careers", page, when=at(days=day))],
        )

    for day in range(32):
        write_listing_batch(day, day)
    stream = NewPostings(spark, str(tmp_path), str(output))
    stream.catch_up(files_per_batch=1)

    # Deliberately corrupt files outside the target bucket so the batch fails if it reads them.
    state_files = list((output / "first_sightings").rglob("*.parquet"))
    (target_bucket,) = (
        file.parent.name
        for file in state_files
        if "folded" in file.parts
        and any(row.job_url.endswith("/5") for row in read_rows(file))
    )
    backups = {
        file: file.read_bytes()
        for file in state_files
        if file.parent.name != target_bucket
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    write_listing_batch(32, 5, 32)
    stream.start().awaitTermination()
    for file, content in backups.items():
        file.write_bytes(content)

    expected = [(f"https://a.example/jobs/{day}", at(days=day)) for day in range(33)]
    assert stream.announcements.batch_ids() == list(range(33))
    assert_same_rows(tuples(stream.result().select("job_url", "first_seen")), expected)
    assert_same_rows(
        tuples(stream.announcements.read().select("job_url", "first_seen")), expected
    )
