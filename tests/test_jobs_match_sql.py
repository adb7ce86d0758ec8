"""Tests that jobs with reference SQL match its columns and rows on clean and edge-case input."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import leadweave
from leadweave.cli import iter_jobs
from leadweave.plain_sql import plain_sql
from tests.support import assert_matches_sql, sample_dir

SQL_NAMES = {
    path.stem: path.stem for path in Path(leadweave.__file__).parent.glob("*/sql/*.sql")
}
SQL_NAMES |= {
    "assert_unique_conversion_ids": "repeated_conversion_ids",
    "profile_sources": "source_overview",
    "rebuild_models": "control_totals",
}
JOBS = {job.__name__: job for job in iter_jobs() if job.__name__ in SQL_NAMES}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dirs = {"sample": sample_dir("sf0.001"), "odd": odd_dir}
    # Disable auto-broadcast so the edge-case tables use the same salted joins as large tables.
    sessions = {"sample": spark, "odd": spark.newSession()}
    sessions["odd"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def compare(job, tables):
        result = JOBS[job](sessions[tables], data_dirs[tables])
        assert_matches_sql(result, plain_sql(SQL_NAMES[job]), data_dirs[tables])

    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
