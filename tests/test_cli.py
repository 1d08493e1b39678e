"""Test the command-line interface."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from hiretrace import cli
from tests.support.tables import read_rows


def parse_cli_args(*args):
    return cli.build_parser().parse_args(args)


def test_keyword_parameters_become_typed_options():
    assert parse_cli_args("trial_roster_refresh", "in", "--limit", "7").limit == 7
    assert parse_cli_args("ranked_hiring_report", "in", "--limit", "7").limit == 7
    assert parse_cli_args("ranked_hiring_report", "in").limit is None
    assert parse_cli_args(
        "hiring_rank_backfill", "in", "--cut-offs", "2025-01-02"
    ).cut_offs == [date(2025, 1, 2)]
    assert parse_cli_args("hiring_forecast", "in", "--no-train").train is False
    assert (
        parse_cli_args(
            "posting_dates", "in", "--run-time", "2025-01-02T03:00Z"
        ).run_time.hour
        == 3
    )


def test_run_time_defaults_to_now():
    assert datetime.now(UTC) - parse_cli_args(
        "ranked_hiring_report", "in"
    ).run_time < timedelta(minutes=1)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_hiring_jobs())


def test_runs_job_and_writes_result(spark, shapes, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    cli.main(
        ["company_sites", shapes.write(tmp_path), "--result", str(tmp_path / "sites")]
    )
    assert len(read_rows(tmp_path / "sites")) == len(shapes.tables["roster"])
