"""Test that leads unrelated to any contract or other record are shuffled only when required."""

from datetime import datetime
from inspect import signature
from random import Random

import pyarrow.parquet as pq
import pytest

from leadweave.cli import iter_jobs
from tests.support import CLEAN_TABLES, make_arrow_table, write_tables

JOBS = {job.__name__: job for job in iter_jobs()}
BYSTANDERS, EMAIL_BYTES = 1_000, 800

# Number of times each job must shuffle every lead's email, for grouping or keyed storage.
REQUIRED_SHUFFLES = {
    "refresh_monthly_kpi": 4,
    "stream_monthly_kpi": 4,
    "merge_customer_mart": 5,
    "attribution_restatement": 4,
    "profile_sources": 2,
    "learned_lead_matching": 1,
    "stream_attribute_conversions": 3,
    "publication_drill": 6,
    "email_typo_candidates": 1,
    "kpi_subtotals": 2,
    "consolidate_subsidiaries": 4,
    "lead_conversion_scores": 3,
    "backfill_kpi_history": 1,
    "recovery_drill": 1,
    "daily_production_run": 2,
    "merge_leads_canonical": 1,
    "quality_report": 2,
    "rebuild_models": 1,
    "stream_lead_conflicts": 2,
    "check_unique_grains": 2,
}


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by tasks in the local session."""
    metrics = (
        spark._jvm.org.apache.spark.executor.Executor.executorSourceLocalModeOnly()
    )
    return metrics.METRIC_SHUFFLE_BYTES_WRITTEN().getCount()


def make_padding_leads():
    """Generate leads whose long random emails dominate shuffle volume, even when compressed."""
    rng = Random(0)
    emails = [
        f"{rng.randbytes(EMAIL_BYTES // 2).hex()}@example.com"
        for _ in range(BYSTANDERS)
    ]
    return [
        (n, email, "motor", "search", "2024-01-10", None)
        for n, email in enumerate(emails, 2)
    ]


def prepare_job_inputs(job, folder):
    """Write the job's input data and return its directory arguments.

    Padding leads go in the historical data, or in the feed if the job takes no `data_dir`.
    """
    job_params = signature(job).parameters
    leads = CLEAN_TABLES["leads"] + make_padding_leads()
    contracts = CLEAN_TABLES["conversions"]
    feed_leads = leads[:1] if "data_dir" in job_params else leads[:1] + leads
    feeds = {
        feed: [(n, *row, "web", datetime(2025, 1, 1)) for n, row in enumerate(rows)]
        for feed, rows in {
            "lead_feed": feed_leads,
            "conversion_feed": contracts,
        }.items()
    }
    data_dir = write_tables(
        folder / "data", leads=leads, conversions=contracts, **feeds
    )
    for feed, rows in feeds.items():
        (folder / feed).mkdir()
        pq.write_table(make_arrow_table(feed, rows), folder / feed / "0.parquet")
    input_dirs = {"data_dir": data_dir, "landing_dir": str(folder)}
    return {name: path for name, path in input_dirs.items() if name in job_params}


@pytest.mark.parametrize("job", REQUIRED_SHUFFLES)
def test_unrelated_leads_stay_within_shuffle_budget(spark, configure, tmp_path, job):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.files.maxPartitionBytes", "200k")
    configure("spark.sql.files.openCostInBytes", "1")
    bytes_before = get_shuffle_write_bytes(spark)
    JOBS[job](spark, **prepare_job_inputs(JOBS[job], tmp_path)).collect()
    shuffle_ratio = (get_shuffle_write_bytes(spark) - bytes_before) / (
        BYSTANDERS * EMAIL_BYTES
    )
    assert 0 < shuffle_ratio < REQUIRED_SHUFFLES[job] + 0.9


@pytest.fixture
def moves_in(spark, configure, tmp_path):
    """Return a function that measures a job's shuffle bytes as a multiple of the padding size."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measure_shuffle_ratio(job, **tables):
        data_dir = write_tables(tmp_path, **CLEAN_TABLES | tables)
        bytes_before = get_shuffle_write_bytes(spark)
        JOBS[job](spark, data_dir).collect()
        return (get_shuffle_write_bytes(spark) - bytes_before) / (
            BYSTANDERS * EMAIL_BYTES
        )

    return measure_shuffle_ratio


def test_head_office_partition_is_written_without_shuffle(moves_in):
    assert 0 < moves_in("consolidate_subsidiaries", leads=make_padding_leads()) < 2.9


def test_latest_version_lookup_does_not_shuffle_unchanged_contracts(moves_in):
    _, lead_id, email, premium, signed_date, _ = CLEAN_TABLES["conversions"][0]
    # Use the padding strings as unknown statuses, which only attribution needs to propagate.
    contracts = [
        (n, lead_id, email, premium, signed_date, text)
        for n, text, *_ in make_padding_leads()
    ]
    resent = [(1, *contracts[0], "web", datetime(2025, 1, 1))]
    # Writing the violations log shuffles the statuses once more.
    assert (
        0
        < moves_in(
            "daily_production_run", conversions=contracts, conversion_feed=resent
        )
        < 2.9
    )


def test_new_leads_are_shuffled_only_for_bucketing(moves_in):
    feed = [
        (n, *lead, "web", datetime(2025, 1, 1 + n % 2))
        for n, lead in enumerate(make_padding_leads())
    ]
    # Both batches are small, so merging their changes reshuffles the first batch (half the leads).
    assert 0 < moves_in("merge_leads_canonical", lead_feed=feed) < 2.9


def test_grain_checks_do_not_shuffle_raw_strings(moves_in):
    _, lead_id, email, _, signed_date, status = CLEAN_TABLES["conversions"][0]
    # Use the padding strings as unparseable premiums.
    contracts = [
        (n, lead_id, email, text, signed_date, status)
        for n, text, *_ in make_padding_leads()
    ]
    assert 0 < moves_in("check_unique_grains", conversions=contracts) < 0.9
