"""Tests that incremental loads match a full rebuild, however batches are split or replayed."""

from datetime import date, datetime, timedelta

import pytest

from leadweave.incremental import history, jobs, marts, records, restatement
from leadweave.incremental.keyed import KeyedTable
from leadweave.plain_sql import plain_sql
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction
from tests.support import (
    CLEAN_TABLES,
    assert_matches_sql,
    make_df,
    rows_of,
    write_tables,
)

INGESTION_METADATA = "web", datetime(2025, 1, 1)


@pytest.mark.parametrize(("bucket_rows", "rewritten"), [(10_000, False), (2, True)])
def test_keyed_table_inserts_updates_and_deletes(
    spark, warehouse, bucket_rows, rewritten
):
    def to_df(*pairs):
        return make_df(spark, "key long, value string", pairs)

    table = KeyedTable("things", ["key"], bucket_rows=bucket_rows)
    txn, scratch = warehouse.draft(), Scratch(spark)
    table.create(
        txn, to_df((1, "kept"), (2, "old"), (3, "gone"), (None, "old"), (None, "older"))
    )
    base_folders = txn.folders("things_settled")

    first_batch = to_df((2, "new"), (None, "new"), (4, "brief"))
    table.replace_keys(txn, scratch, first_batch, first_batch)
    second_batch = to_df((2, "newer"), (5, "added"))
    table.replace_keys(txn, scratch, spark.range(2, 6).toDF("key"), second_batch)
    assert rows_of(table.read(txn)) == [
        (1, "kept"),
        (2, "newer"),
        (5, "added"),
        (None, "new"),
    ]
    assert (txn.folders("things_settled") != base_folders) == rewritten


def test_records_without_an_id_are_quarantined_once(
    spark, warehouse, odd_rows, odd_dir
):
    for _ in range(2):
        jobs.upsert_conversions(spark, odd_dir, warehouse.root, batches=1)
    without_id = sorted(
        (row[0],) for row in odd_rows["conversion_feed"] if row[1] is None
    )
    assert (
        rows_of(warehouse.snapshot()[records.QUARANTINE], "record_id")
        == without_id
        != []
    )
    assert warehouse.snapshot()[records.APPLIED_RECORDS].count() == len(
        odd_rows["conversion_feed"]
    )


def test_failed_batch_leaves_table_unchanged(
    spark, warehouse, clean_dir, tmp_path, monkeypatch
):
    before = rows_of(
        jobs.contract_status_history(spark, clean_dir, warehouse.root, batches=1)
    )
    cancellation = (
        1,
        10,
        1,
        "ada@example.com",
        "100.50",
        "2024-02-10",
        "cancelled",
        *INGESTION_METADATA,
    )
    updated_dir = write_tables(
        tmp_path / "later", **CLEAN_TABLES, conversion_feed=[cancellation]
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "replace_parts", lambda *_, **__: 1 / 0)
        jobs.contract_status_history(spark, updated_dir, warehouse.root, batches=1)
    assert rows_of(history.STATUS_HISTORY.read(warehouse.snapshot())) == before

    assert rows_of(
        jobs.contract_status_history(spark, updated_dir, warehouse.root, batches=1)
    ) == [
        (10, 1, "active", None, INGESTION_METADATA[1], False),
        (10, 2, "cancelled", INGESTION_METADATA[1], None, True),
    ]


def test_restatement_updates_stored_attribution_and_logs_each_change_once(
    spark, warehouse, odd_dir
):
    jobs.attribution_restatement(spark, odd_dir, warehouse.root)
    assert jobs.attribution_restatement(spark, odd_dir, warehouse.root).isEmpty()

    snapshot = warehouse.snapshot()
    assert_attribution_matches_full_rebuild(snapshot, odd_dir)
    change_log = snapshot[restatement.RESTATEMENTS]
    assert_matches_sql(change_log, plain_sql("attribution_restatement"), odd_dir)


def test_out_of_order_late_leads_match_full_rebuild(
    spark, warehouse, odd_rows, odd_dir, tmp_path
):
    partial_tables = odd_rows | {"lead_feed": odd_rows["lead_feed"][::2]}
    for data_dir in (write_tables(tmp_path / "part", **partial_tables), odd_dir):
        jobs.attribution_restatement(spark, data_dir, warehouse.root)
    assert_attribution_matches_full_rebuild(warehouse.snapshot(), odd_dir)


def assert_attribution_matches_full_rebuild(snapshot, data_dir):
    leads_sql = plain_sql("all_lead_records")
    attribution_sql = plain_sql("conversion_attribution")
    rebuild_sql = f"WITH leads AS ({leads_sql}) FROM ({attribution_sql})"
    assert_matches_sql(restatement.ATTRIBUTION.read(snapshot), rebuild_sql, data_dir)


def test_cancelling_a_huge_premium_causes_no_precision_loss(spark, tmp_path):
    def make_conversion(conversion_id, premium, status):
        return conversion_id, None, "ada@example.com", premium, None, status

    initial = [
        make_conversion(1, "1e300", "active"),
        make_conversion(2, "7", "active"),
        make_conversion(3, "7", "active"),
    ]
    feed = [(1, *make_conversion(1, "1e300", "cancelled"), *INGESTION_METADATA)]
    data_dir = write_tables(tmp_path, conversions=initial, conversion_feed=feed)
    customers = jobs.merge_customer_mart(spark, data_dir)
    assert rows_of(customers, "conversion_count", "total_active_premium") == [(3, 14)]


def test_refresh_rewrites_only_changed_month_partitions(spark, warehouse, tmp_path):
    def make_lead(lead_id, created_at):
        return (
            lead_id,
            f"user{lead_id}@example.com",
            "motor",
            "search",
            created_at,
            None,
        )

    def get_partitions():
        folders = warehouse.snapshot().folders(marts.MONTHLY_MART)
        return {folder.rpartition("=")[2]: folder for folder in folders}

    leads = [make_lead(1, "2024-01-10"), make_lead(2, "2024-02-10")]
    jobs.refresh_monthly_kpi(
        spark, write_tables(tmp_path / "one", leads=leads), warehouse.root
    )
    before = get_partitions()

    conflicting_date_feed = [(1, *make_lead(2, "2024-02-11"), *INGESTION_METADATA)]
    updated_dir = write_tables(
        tmp_path / "two", leads=leads, lead_feed=conflicting_date_feed
    )
    changes = jobs.refresh_monthly_kpi(spark, updated_dir, warehouse.root)
    after = get_partitions()
    assert [change for *_, change in rows_of(changes)] == ["same", "removed", "added"]
    assert (
        set(after) == {"2024-01-01", "undated"}
        and after["2024-01-01"] == before["2024-01-01"]
    )

    changes = jobs.refresh_monthly_kpi(spark, updated_dir, warehouse.root)
    assert rows_of(changes, "change") == [("same",)] * 2 and get_partitions() == after
    mart = warehouse.snapshot()[marts.MONTHLY_MART]
    assert_matches_sql(mart, plain_sql("current_monthly_kpi"), updated_dir)


def make_ingestion_metadata(day, hour=0):
    return "web", datetime(2025, 1, day) + timedelta(hours=hour)


def test_backfill_reconstructs_point_in_time_kpis(spark, warehouse, tmp_path):
    lead = CLEAN_TABLES["leads"][0]
    contract = (10, None, "ada@example.com", "9", "2024-02-10")
    competing_lead = (2, "ada@example.com", "life", "search")
    data_dir = write_tables(
        tmp_path,
        leads=[lead],
        conversions=[(*contract, "active")],
        lead_feed=[
            (1, *competing_lead, "2024-02-01", None, *make_ingestion_metadata(2)),
            (2, *competing_lead, "2024-02-02", None, *make_ingestion_metadata(5)),
        ],
        conversion_feed=[
            (1, *contract, "pending", *make_ingestion_metadata(1)),
            (2, *contract, "active", *make_ingestion_metadata(1, hour=23)),
        ],
    )
    jan_2, jan_5 = date(2025, 1, 2), date(2025, 1, 5)
    kpi_history = jobs.backfill_kpi_history(spark, data_dir, warehouse.root)
    assert rows_of(
        kpi_history, "lead_month", "valid_from", "valid_to", "conversion_count"
    ) == [
        (date(2024, 1, 1), jan_2, jan_5, 0),
        (date(2024, 1, 1), jan_5, None, 1),
        (date(2024, 1, 1), None, jan_2, 1),
        (date(2024, 2, 1), jan_2, jan_5, 1),
        (None, jan_5, None, 0),
    ]
    kpi_as_of = jobs.monthly_kpi_as_of(spark, warehouse.root, jan_2)
    assert rows_of(kpi_as_of, "vertical", "conversion_rate") == [
        ("life", 1),
        ("motor", 0),
    ]


def test_premium_movements_track_gains_losses_and_repricing(spark, tmp_path):
    def make_conversion(conversion_id, premium, status):
        return conversion_id, None, None, premium, None, status

    feed = [
        (1, *make_conversion(1, "130", "active"), *make_ingestion_metadata(1)),
        (2, *make_conversion(2, None, "Active"), *make_ingestion_metadata(1)),
        (3, *make_conversion(3, "1e300", "cancelled"), *make_ingestion_metadata(3)),
        (4, *make_conversion(None, "5", "active"), *make_ingestion_metadata(4)),
    ]
    initial = [
        make_conversion(1, "100", "active"),
        make_conversion(3, "1e300", "active"),
    ]
    data_dir = write_tables(tmp_path, conversions=initial, conversion_feed=feed)
    assert [
        row[1:] for row in rows_of(jobs.active_premium_movements(spark, data_dir))
    ] == [
        (2, 1e300, 1, 0, 0, 0, 1, 30, 3, 1e300),
        (3, 1e300, 0, 0, 0, 0, 0, 0, 3, 1e300),
        (3, 1e300, 0, 0, 1, 1e300, 0, 0, 2, 130),
        (2, 130, 0, 0, 0, 0, 0, 0, 2, 130),
    ]


def test_empty_feed_yields_no_movements_and_only_initial_kpis(spark, clean_dir):
    assert jobs.active_premium_movements(spark, clean_dir).isEmpty()
    kpi_history = jobs.backfill_kpi_history(spark, clean_dir)
    assert rows_of(kpi_history, "valid_from", "valid_to", "conversion_rate") == [
        (None, None, 1)
    ]
