"""Test that streaming matches batch results across restarts, replays and very late records."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadweave.plain_sql import plain_sql
from leadweave.sources.tables import read_table
from leadweave.sources.warehouse import Transaction, Snapshot
from leadweave.streaming import jobs, transforms
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    write_tables,
)

NOON = datetime(2025, 3, 25, 12)
HOUR = timedelta(hours=1)
WEEKS = timedelta(weeks=5)


class LandingZone:
    """A landing directory that tests write feed files to."""

    def __init__(self, folder):
        self.folder = folder
        for feed in ("lead_feed", "conversion_feed"):
            (folder / feed).mkdir(parents=True)

    def drop(self, feed, rows):
        file_index = len(list((self.folder / feed).iterdir()))
        pq.write_table(
            make_arrow_table(feed, rows), self.folder / feed / f"{file_index}.parquet"
        )


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def run(spark, landing, warehouse):
    """Return a runner that resumes a streaming job from its last checkpoint in this test."""
    paths = {"landing_dir": str(landing.folder), "output_dir": warehouse.root}
    return lambda job, **options: job(spark, **paths, **options)


@pytest.fixture
def crash_after_commit(run, monkeypatch):
    """Return a runner that crashes a job after a batch commits but before Spark checkpoints it."""
    original_commit = Transaction.commit

    def commit_then_fail(txn, label=None):
        original_commit(txn, label)
        if label:
            raise OSError("connection lost")

    def run_with_crash(job, **options):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Transaction, "commit", commit_then_fail)
            run(job, **options)

    return run_with_crash


def split_feed_batches(odd_rows):
    """Yield two out-of-order batches: newer leads with older contracts, then the remaining rows."""
    leads, contracts = (
        sorted(odd_rows[feed], key=lambda row: row[-1])
        for feed in ("lead_feed", "conversion_feed")
    )
    yield {"lead_feed": leads[100:], "conversion_feed": contracts[:200]}
    yield {"lead_feed": leads[:100], "conversion_feed": contracts[200:]}


def make_lead_record(record_id, landed_at, source="search"):
    return (
        record_id,
        1,
        "ada@example.com",
        "motor",
        source,
        "2024-01-10",
        None,
        "web",
        landed_at,
    )


def make_contract_record(record_id, landed_at, conversion_id=10, lead_id=1):
    contract = conversion_id, lead_id, "ADA@example.com", "9", "2024-01-15", "Active"
    return record_id, *contract, "crm", landed_at


@pytest.mark.parametrize(
    ("job", "transform", "feed"),
    [
        (jobs.stream_stage_leads, transforms.stage_landed_leads, "lead_feed"),
        (jobs.stream_quality_windows, transforms.hourly_quality, "conversion_feed"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, landing, run, odd_rows, odd_dir, job, transform, feed
):
    for batch in split_feed_batches(odd_rows):
        landing.drop(feed, batch[feed])
        result_df = run(job)
    assert_same_rows(
        result_df.collect(), transform(read_table(spark, odd_dir, feed)).collect()
    )


def test_deduplication_state_survives_crash(landing, run, crash_after_commit, odd_rows):
    records = odd_rows["conversion_feed"]
    landing.drop("conversion_feed", records[:300])
    crash_after_commit(jobs.stream_dedup_conversions)
    landing.drop("conversion_feed", records[100:])
    landing.drop("conversion_feed", records)
    versions_df = run(jobs.stream_dedup_conversions, files_per_batch=1)
    assert_same_rows(versions_df.collect(), {record[1:7] for record in records})


def test_streaming_monthly_mart_matches_full_rebuild_after_crash(
    landing, run, crash_after_commit, odd_rows, odd_dir
):
    for batch, runner in zip(split_feed_batches(odd_rows), [crash_after_commit, run]):
        for feed, rows in batch.items():
            landing.drop(feed, rows)
        result_df = runner(jobs.stream_monthly_kpi, data_dir=odd_dir)
    assert_matches_sql(result_df, plain_sql("current_monthly_kpi"), odd_dir)


def test_attribution_is_idempotent_on_batch_replay(
    landing, run, crash_after_commit, clean_dir
):
    landing.drop(
        "conversion_feed",
        [make_contract_record(1, NOON), make_contract_record(2, NOON, lead_id=0)],
    )
    crash_after_commit(jobs.stream_attribute_conversions, data_dir=clean_dir)
    landing.drop("conversion_feed", [make_contract_record(3, NOON, conversion_id=None)])
    assert rows_of(run(jobs.stream_attribute_conversions, data_dir=clean_dir)) == [
        (1, 10, "active", 1, "lead_id", "high", 5),
        (2, 10, "active", 1, "email_temporal", "medium", 5),
        (3, None, "active", None, "unmatched", "none", None),
    ]


def test_hourly_counts_are_idempotent_on_batch_replay(landing, run, crash_after_commit):
    landing.drop(
        "conversion_feed",
        [make_contract_record(1, NOON), make_contract_record(2, NOON + WEEKS)],
    )
    crash_after_commit(jobs.stream_quality_windows)
    landing.drop(
        "conversion_feed",
        [make_contract_record(3, NOON + HOUR / 2, conversion_id=None)],
    )
    counts = rows_of(
        run(jobs.stream_quality_windows), "window_start", "row_count", "missing_ids"
    )
    assert counts == [(NOON, 2, 1), (NOON + WEEKS, 1, 0)]


def test_late_record_updates_conflict_start_time(landing, run):
    landing.drop(
        "lead_feed", [make_lead_record(1, NOON), make_lead_record(2, NOON, " Search")]
    )
    assert run(jobs.stream_lead_conflicts).isEmpty()
    landing.drop("lead_feed", [make_lead_record(3, NOON + HOUR, "mail")])
    assert rows_of(run(jobs.stream_lead_conflicts)) == [(1, "source", 2, NOON + HOUR)]
    landing.drop("lead_feed", [make_lead_record(4, NOON - WEEKS, "")])
    assert rows_of(run(jobs.stream_lead_conflicts)) == [(1, "source", 3, NOON)]


def test_direct_match_window_includes_exactly_one_week_before_and_after(landing, run):
    week = 168 * HOUR
    epsilon = timedelta(microseconds=1)
    offsets = [-week - epsilon, -week, week, week + epsilon]
    landing.drop(
        "conversion_feed",
        [make_contract_record(n, NOON + offset) for n, offset in enumerate(offsets)],
    )
    assert run(jobs.stream_direct_matches).isEmpty()
    landing.drop("lead_feed", [make_lead_record(1, NOON)])
    assert rows_of(run(jobs.stream_direct_matches)) == [
        (1, 1, 10, 1, 5),
        (2, 1, 10, 1, 5),
    ]


def test_matches_are_emitted_once_regardless_of_arrival_order(
    landing, run, crash_after_commit
):
    for record_id, runner in [(1, crash_after_commit), (2, run)]:
        landing.drop("lead_feed", [make_lead_record(record_id, NOON)])
        landing.drop("conversion_feed", [make_contract_record(record_id, NOON)])
        matches_df = runner(jobs.stream_direct_matches)
    pairs = rows_of(matches_df, "conversion_record_id", "lead_record_id")
    assert pairs == [(1, 1), (1, 2), (2, 1), (2, 2)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_monthly_kpi,
        jobs.stream_attribute_conversions,
        jobs.stream_lead_conflicts,
    ],
)
def test_small_batch_with_placeholder_email_reads_and_writes_few_partitions(
    landing, run, warehouse, tmp_path, monkeypatch, job
):
    def make_email(index):
        return f"user{index}@example.com" if index % 3 else "desk@example.com"

    def make_date(index):
        return str((NOON - 12 * HOUR * index).date())

    def get_stored_folders():
        snapshot = warehouse.snapshot()
        return {folder for name in snapshot for folder in snapshot.folders(name)}

    leads = [
        (n, make_email(n), "motor", "search", make_date(n), None) for n in range(900)
    ]
    contracts = [
        (n, n % 600, make_email(n), "9", make_date(n - 8), "active") for n in range(900)
    ]
    small_batch = {
        "lead_feed": [(1_000, *leads[300][:4], make_date(400), None, "web", NOON)],
        "conversion_feed": [
            (1, 1_000, None, make_email(0), "9", make_date(500), "active", "crm", NOON)
        ],
    }
    history = {"leads": leads, "conversions": contracts}
    options = {"data_dir": write_tables(tmp_path / "history", **history)}
    if job is jobs.stream_lead_conflicts:
        options = {}
        landing.drop("lead_feed", [(lead[0], *lead, "web", NOON) for lead in leads])
    run(job, **options)

    folders_before = get_stored_folders()
    folders_read = set()
    original_read = Snapshot._read
    monkeypatch.setattr(
        Snapshot,
        "_read",
        lambda *args: folders_read.update(args[-1]) or original_read(*args),
    )
    for feed, rows in small_batch.items():
        landing.drop(feed, rows)
    result_df = run(job, **options)
    assert len(folders_read & folders_before) <= len(folders_before) / 15
    assert len(get_stored_folders() - folders_before) <= len(folders_before) / 10
    if job is jobs.stream_monthly_kpi:
        combined_dir = write_tables(tmp_path / "everything", **history, **small_batch)
        assert_matches_sql(result_df, plain_sql("current_monthly_kpi"), combined_dir)
    else:
        assert result_df.count() == 1
