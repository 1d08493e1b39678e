"""Tests comparing every exact batch job with a SQL or brute-force reference implementation."""

from __future__ import annotations

import pytest

from hiretrace.cli import get_hiring_jobs
from hiretrace.plans import sql
from tests.brute_force import analysis, pages, search, sheets, sites
from tests.support.tables import assert_same_rows, run_sql, tuples

BATCH_JOBS = {
    name: job
    for name, job in get_hiring_jobs().items()
    if not name.startswith("stream_")
}
SQL_STATEMENTS = {
    name: getattr(sql, name.upper())
    for name in BATCH_JOBS
    if hasattr(sql, name.upper())
}
SQL_STATEMENTS["posting_registry_merge"] = sql.POSTING_REGISTRY
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (pages, search, analysis, sheets, sites)
    for name in BATCH_JOBS
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(spark, data_dir, run_ahead):
    return run_ahead(lambda name: BATCH_JOBS[name](spark, data_dir).toArrow())


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql(results, data_dir, name):
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    result = results[name].result()
    assert expected.num_rows
    assert result.column_names == expected.column_names
    assert_same_rows(tuples(result), tuples(expected))


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(results, tables, name):
    expected = list(BRUTE_FORCE[name](tables))
    assert expected
    assert_same_rows(tuples(results[name].result()), expected)
