"""Test business rules against a small, hand-calculated example. All personal data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from leadweave.models import jobs
from leadweave.models.catalog import Models
from leadweave.models.staging import LEAD_RULES, restore_raw_columns
from leadweave.operators import joins
from leadweave.plain_sql import plain_sql
from leadweave.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_input_df,
    rows_of,
)
from tests.worked_example import CONVERSIONS, LEADS

MATCH_COLUMNS = (
    "conversion_id",
    "matched_lead_id",
    "match_method",
    "days_to_conversion",
)


def build(spark, leads, conversions):
    return Models(
        leads=make_input_df(spark, "leads", leads),
        conversions=make_input_df(spark, "conversions", conversions),
    )


@pytest.fixture(scope="module")
def models(spark):
    return build(spark, LEADS, CONVERSIONS)


@pytest.fixture
def large_models(spark, odd_dir, configure):
    """Return models planned as if the inputs were large: many splits and no broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.files.maxPartitionBytes", "1000")
    return Models.read(spark, odd_dir)


def test_staging_preserves_raw_values(models):
    assert_same_rows(
        restore_raw_columns(models["stg_leads"], LEAD_RULES).collect(), LEADS
    )


def test_deduplication_keeps_first_conversion_record(models):
    duplicated_df = models["conversions_deduplicated"].filter("was_duplicated")
    actual = rows_of(duplicated_df, "conversion_id", "premium", "source_record_count")
    assert actual == [(10, 100.5, 2), (14, 7.0, 2)]


def test_conflicting_lead_attributes_are_nulled_and_flagged(models):
    leads = {row.lead_id: row.asDict() for row in models["leads_canonical"].collect()}
    flags = {
        lead_id: {
            name for name, value in lead.items() if name.startswith("has_") and value
        }
        for lead_id, lead in leads.items()
        if lead.pop("has_attribute_conflict")
    }
    assert flags == {
        4: {"has_source_conflict"},
        5: {"has_created_date_conflict", "has_region_conflict"},
        6: {"has_email_conflict"},
    }
    assert (leads[4]["vertical"], leads[4]["source"]) == ("life", None)


def test_attribution_prefers_valid_id_and_falls_back_to_email(models):
    assert rows_of(models["conversion_attribution"], *MATCH_COLUMNS) == [
        (10, 1, "lead_id", 31),
        (11, 3, "email_temporal", 0),
        (12, 1, "email_temporal", 5),
        (13, 4, "email_temporal", 1),
        (14, 1, "email_temporal", 1),
        (15, None, "unmatched", None),
        (16, None, "unmatched", None),
        (17, None, "unmatched", None),
    ]


def test_records_with_null_ids_are_never_matched(spark):
    leads = [
        (None, "a", None, None, "2023-01-05", None),
        (1, "a", None, None, "2023-01-01", None),
        (2, "a", None, None, "2023-02-01", None),
    ]
    conversions = [
        (None, 1, "a", None, "2023-01-09", "active"),
        (7, None, "a", None, "2023-01-09", "active"),
        (8, None, "a", None, "2023-02-02", "active"),
    ]
    assert rows_of(
        build(spark, leads, conversions)["conversion_attribution"], *MATCH_COLUMNS
    ) == [
        (7, None, "unmatched", 4),
        (8, 2, "email_temporal", 1),
        (None, None, "unmatched", None),
    ]


def test_lead_mart(models):
    count_columns = (
        "conversion_count",
        "active_contract_count",
        "pending_contract_count",
    )
    columns = (
        "lead_id",
        *count_columns,
        "total_active_premium",
        "first_conversion_date",
    )
    assert rows_of(models["mart_lead_conversion"], *columns) == [
        (1, 2, 2, 1, 95.5, date(2023, 1, 15)),
        (2, 0, 0, 0, 0, None),
        (3, 1, 0, 0, 0, date(2023, 2, 1)),
        (4, 1, 1, 0, 0, date(2023, 3, 6)),
        (5, 0, 0, 0, 0, None),
        (6, 0, 0, 0, 0, None),
    ]


def test_monthly_mart_is_sorted_with_null_months_last(models):
    assert models["mart_monthly_conversion_kpi"].collect() == [
        (date(2023, 1, 1), "auto", "search", 2, 1, 2, 0.5),
        (date(2023, 2, 1), "life", "direct", 2, 1, 1, 0.5),
        (date(2023, 3, 1), "life", "unknown", 1, 1, 1, 1.0),
        (None, "auto", "search", 1, 0, 0, 0.0),
    ]


def test_customer_mart_counts_unmatched_contracts_and_keeps_unknown_premium_null(
    models,
):
    assert rows_of(models["mart_customer"]) == [
        (
            "ada@example.com",
            3,
            3,
            2,
            1,
            95.5,
            True,
            date(2023, 1, 10),
            date(2023, 2, 1),
        ),
        ("bo@example.com", 1, 1, 1, 0, None, True, date(2023, 3, 5), date(2023, 3, 5)),
        ("cy@example.com", 1, 1, 0, 0, 0, False, None, None),
        ("zed@example.com", 0, 0, 0, 0, 0, False, None, None),
        (None, 0, 1, 1, 0, 3.0, True, None, None),
        (None, 1, 0, 0, 0, 0, False, date(2023, 1, 20), date(2023, 1, 20)),
    ]


@pytest.mark.parametrize("name", ["leads_canonical", "conversions_deduplicated"])
def test_deduplication_uses_one_shuffle_with_partial_aggregation(large_models, name):
    plan = get_executed_plan(large_models[name])
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan and "Window" not in plan and "Expand" not in plan


def test_attribution_scans_each_table_once_with_column_pruning(large_models):
    plan = get_executed_plan(large_models["conversion_attribution"])
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<lead_id:bigint,email:string,created_at:string>" in plan
    assert not any(
        slow_operator in plan for slow_operator in ("Python", "Cartesian", "NestedLoop")
    )
    assert plan.count("- Exchange") == 6


def test_lead_mart_does_not_rescan_raw_tables(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(Warehouse, "store", lambda _, **tables: tables)
    input_files = jobs.mart_lead_conversion(spark, odd_dir).inputFiles()
    assert input_files and not any(odd_dir in file for file in input_files)


def test_splitting_skewed_customers_preserves_matches(
    large_models, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_PIECE", 2)
    attribution_df = large_models["conversion_attribution"]
    assert_matches_sql(attribution_df, plain_sql("conversion_attribution"), odd_dir)


def test_contracts_with_same_email_lead_and_date_span_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_PIECE", 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conversions = [
        (n, 0, "ada@example.com", "9", "2024-01-01", "active") for n in range(500)
    ]
    attribution_df = build(spark, LEADS, conversions)["conversion_attribution"]
    counts = (
        attribution_df.groupBy(F.spark_partition_id(), "matched_lead_id")
        .count()
        .collect()
    )
    assert all(lead_id == 3 and row_count < 200 for _, lead_id, row_count in counts)
