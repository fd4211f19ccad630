"""Check that every job with a reference SQL query returns the same rows as that query."""

import importlib

import pytest

from shelfcast.session import run_concurrently
from tests.support.compare import assert_same_rows, run_sql

JOB_MODULES = [
    "preparation",
    "audits",
    "backtests",
    "what_if",
    "stocking",
    "demand",
    "accuracy",
    "upkeep",
    "streams",
]


def pair_jobs_with_sql():
    """Pair each job with the SQL statement of the same name in the matching ``_sql`` module."""
    for module_name in JOB_MODULES:
        jobs = vars(importlib.import_module(f"shelfcast.plans.{module_name}"))
        statements = vars(importlib.import_module(f"shelfcast.plans.{module_name}_sql"))
        for name, job in jobs.items():
            if callable(job) and name.upper() in statements:
                yield pytest.param(job, statements[name.upper()], id=name)


@pytest.mark.parametrize(("job", "statement"), list(pair_jobs_with_sql()))
def test_job_matches_reference_sql(spark, small, awkward, empty, job, statement):
    def assert_matches_sql(folder: str) -> None:
        try:
            assert_same_rows(job(spark, folder), run_sql(folder, statement))
        except AssertionError as exc:
            raise AssertionError(f"On the tables in {folder}: {exc}") from exc

    run_concurrently(spark, assert_matches_sql, [small, awkward, empty])
