"""Test that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tenderlens.cli import JOBS, discover_jobs
from tenderlens.jobs import first_release, silver_sql, streams_sql
from tests.support.compare import assert_same_rows, run_sql

QUERIES = JOBS | discover_jobs(first_release)
STATEMENTS = {
    "stream_silver_upsert": silver_sql.SILVER_CONTRACTS,
    "stream_authority_totals": streams_sql.YEARLY_AUTHORITY_TOTALS,
    "stream_winner_lot_match": streams_sql.WINNER_LOT_MATCH,
    "stream_mirror_staleness": streams_sql.MIRROR_STALENESS,
} | {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a small job leaves most cores idle."""

    def assert_matches_sql(name: str) -> None:
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
        )

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(assert_matches_sql, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


def test_discovers_reference_sql_statements():
    assert len(STATEMENTS) >= 81


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
