"""Test that each data quality check passes on clean models and detects an injected fault."""

import pytest
from pyspark.sql import functions as F

from leadweave.models.catalog import CATALOG, Models
from leadweave.quality import jobs
from leadweave.quality.report import (
    CHECKS,
    CRITICAL,
    WARNING,
    CheckFailed,
    Report,
    find_violations,
)
from tests.support import inject_model_fault, rows_of


def twice(rows):
    return rows.union(rows)


def override_columns(**values):
    return lambda rows: rows.withColumns(
        {
            name: F.lit(value).cast(rows.schema[name].dataType)
            for name, value in values.items()
        }
    )


@pytest.fixture(scope="module")
def clean_models(spark, clean_dir):
    return Models.read(spark, clean_dir).keep(*CATALOG)


def test_clean_models_pass_every_check(clean_models):
    report = Report(find_violations(clean_models))
    report.raise_if_critical()
    assert rows_of(report.rows(), "passed") == [(True,)] * 12


@pytest.mark.parametrize(
    ("name", "model", "fault", "severity"),
    [
        (
            "status_accepted",
            "stg_conversions",
            override_columns(status="canceled"),
            WARNING,
        ),
        ("dates_parsed", "stg_leads", override_columns(created_date=None), WARNING),
        (
            "dates_parsed",
            "stg_conversions",
            override_columns(signed_date=None),
            WARNING,
        ),
        ("premiums_parsed", "stg_conversions", override_columns(premium=None), WARNING),
        ("ids_present", "stg_leads", override_columns(lead_id=None), WARNING),
        ("conversions_unique", "conversions_deduplicated", twice, CRITICAL),
        ("leads_unique", "leads_canonical", twice, CRITICAL),
        ("attribution_unique", "conversion_attribution", twice, CRITICAL),
        (
            "match_consistent",
            "conversion_attribution",
            override_columns(match_quality="none"),
            CRITICAL,
        ),
        (
            "match_consistent",
            "conversion_attribution",
            override_columns(match_method=None),
            CRITICAL,
        ),
        ("grain_unique", "mart_lead_conversion", twice, CRITICAL),
        ("grain_unique", "mart_monthly_conversion_kpi", twice, CRITICAL),
        (
            "counts_non_negative",
            "mart_customer",
            override_columns(pending_contract_count=-1),
            CRITICAL,
        ),
        (
            "rate_in_range",
            "mart_monthly_conversion_kpi",
            override_columns(conversion_rate=1.01),
            CRITICAL,
        ),
        ("customers_unique", "mart_customer", twice, CRITICAL),
    ],
)
def test_check_detects_injected_fault(clean_models, name, model, fault, severity):
    checks = [check for check in CHECKS if check.name == name]
    faulty_models = Models(clean_models, **{model: fault(clean_models[model])})
    (failure,) = Report(find_violations(faulty_models, checks), checks=checks).failed(
        severity
    )
    assert failure.violations == 1


@pytest.mark.parametrize(
    ("job", "model", "fault"),
    [
        (jobs.assert_unique_conversion_ids, "conversions_deduplicated", twice),
        (
            jobs.check_match_consistency,
            "conversion_attribution",
            override_columns(match_quality="none"),
        ),
        (jobs.check_mart_ranges, "mart_customer", override_columns(lead_count=-1)),
    ],
)
def test_standalone_check_raises_on_violation(
    spark, clean_dir, monkeypatch, job, model, fault
):
    inject_model_fault(monkeypatch, model, fault)
    with pytest.raises(CheckFailed):
        job(spark, clean_dir)


def test_negative_premium_total_only_warns(spark, clean_dir, monkeypatch, caplog):
    inject_model_fault(
        monkeypatch, "mart_customer", override_columns(total_active_premium=-1)
    )
    jobs.check_mart_ranges(spark, clean_dir)
    assert "mart_customer has 1 negative premium totals" in caplog.text


def test_quality_report_stores_violating_rows(spark, odd_dir, warehouse):
    failed_df = jobs.quality_report(spark, odd_dir, warehouse.root).filter("NOT passed")
    stored_counts_df = (
        warehouse.snapshot()["quality_violations"].groupBy("check_name").count()
    )
    assert (
        rows_of(stored_counts_df)
        == rows_of(failed_df, "check_name", "violations")
        != []
    )


def test_each_missing_delivery_alerts_its_owner(spark, odd_dir, warehouse):
    readiness_df = jobs.check_feed_readiness(spark, odd_dir, warehouse.root)
    alerts_df = warehouse.snapshot()["delivery_alerts"]
    assert rows_of(alerts_df) == rows_of(
        readiness_df.filter("row_count = 0"), *alerts_df.columns
    )
    assert (
        rows_of(alerts_df.filter("source_system = 'silent'"), "owner_team")
        == [("nobody",)] * 10
    )
