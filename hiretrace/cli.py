"""Command-line interface: ``python -m hiretrace JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from hiretrace.plans import (
    archive,
    audits,
    crawl,
    enrichment,
    exports,
    market,
    models,
    pages,
    postings,
    refresh,
    reports,
    roster,
    runs,
    sheets,
    sites,
)
from hiretrace.session import build_session
from hiretrace.sources.sinks import write_table
from hiretrace.streaming import hiring as hiring_streams
from hiretrace.streaming import hosts as host_streams
from hiretrace.streaming import pages as page_streams
from hiretrace.streaming import postings as posting_streams

Jobs = dict[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    reports,
    exports,
    refresh,
    runs,
    pages,
    sites,
    postings,
    sheets,
    roster,
    audits,
    market,
    crawl,
    archive,
    models,
    enrichment,
    page_streams,
    hiring_streams,
    posting_streams,
    host_streams,
)

_OPTION_HELP = {
    "output": "where the job stores its tables; without it the run is a dry one",
    "roster_path": "the Parquet roster to change; without it a scratch copy is changed",
    "sheet_path": "the CSV file or folder to refresh; without it a scratch sheet is made",
    "archive_path": "the Parquet archive to add the run to; by default it lies in the output",
    "index_path": "where the index of the crawl is kept; without it the index is not kept",
    "model_path": "where the model is stored",
    "run_time": "an ISO time, by default the present",
}

# Argument types for non-string options that default to None, keyed by annotation.
_OPTIONAL_KINDS = {"int | None": int, "datetime | None": datetime}


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_hiring_jobs() -> Jobs:
    """Return the hiring jobs, keyed by name."""
    return discover_jobs(*_JOB_MODULES)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="hiretrace", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_hiring_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result", help="store the returned table here instead of showing it"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                    **_infer_argument_options(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job named on the command line. ``jobs`` defaults to the hiring jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, result_path = (
        options.pop(key) for key in ("job", "data_dir", "result")
    )
    result_df = job(build_session(f"hiretrace {job.__name__}"), data_dir, **options)
    if result_path:
        write_table(result_df, result_path)
    else:
        result_df.show()


def _infer_argument_options(parameter: inspect.Parameter) -> dict:
    """Infer ``add_argument`` options from a parameter's default. ``run_time`` defaults to now."""
    default = datetime.now(UTC) if parameter.name == "run_time" else parameter.default
    if isinstance(default, bool):
        return {"default": default, "action": argparse.BooleanOptionalAction}
    sample = default[0] if isinstance(default, tuple) else default
    arg_type = (
        _OPTIONAL_KINDS.get(parameter.annotation, str)
        if sample is None
        else type(sample)
    )
    return {
        "default": default,
        "type": arg_type.fromisoformat if issubclass(arg_type, date) else arg_type,
        "nargs": "+" if isinstance(default, tuple) else None,
    }
