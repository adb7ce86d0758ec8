"""Data-quality jobs for the models.

Jobs that can fail a run write their result to ``output_dir`` before raising with sample violations.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadweave.models.catalog import CATALOG, MART, RESOLVED, Models, models_in_layers
from leadweave.models.jobs import conversions_deduplicated, stg_conversions, stg_leads
from leadweave.operators.duplicates import repeated_keys
from leadweave.operators.rows import union_by_name, union_with_label
from leadweave.quality import audits, deliveries, lookalikes, rules
from leadweave.quality.report import Report, find_violations, assert_no_violations
from leadweave.sources.tables import read_table, read_tables
from leadweave.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all twelve checks, storing the report and the violating rows of each failed check."""
    txn = Warehouse(spark, output_dir).draft()
    models = _built_models(spark, data_dir).keep("mart_customer")
    txn.replace(quality_violations=find_violations(models))
    txn.replace(quality_report=Report(txn["quality_violations"]).rows())
    txn.commit()
    return txn["quality_report"]


def assert_unique_conversion_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List duplicate conversion ids before and after deduplication, and fail if any remain."""
    models = Models(conversions=read_table(spark, data_dir, "conversions"))
    return _assert_unique_ids(models, output_dir)


def assert_stored_ids_unique(spark: SparkSession, output_dir: str) -> DataFrame:
    """Check the models stored by a rebuild, and fail if duplicate conversion ids remain."""
    return _assert_unique_ids(Warehouse(spark, output_dir).snapshot(), output_dir)


def check_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conversions whose status is not an accepted value."""
    return rules.unknown_statuses(stg_conversions(spark, data_dir))


def check_values_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every non-null date and premium that failed to parse."""
    leads = stg_leads(spark, data_dir)
    conversions = stg_conversions(spark, data_dir)
    conversion_errors = [
        rules.unparsed_signing_dates(conversions),
        rules.unparsed_premiums(conversions),
    ]
    unparsed = {
        "leads": rules.unparsed_lead_dates(leads),
        "conversions": union_by_name(conversion_errors),
    }
    return union_with_label("table_name", unparsed)


def check_required_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records with a null id, which would collapse into one row downstream."""
    missing_ids = {
        "leads": rules.leads_without_id(stg_leads(spark, data_dir)),
        "conversions": rules.conversions_without_id(stg_conversions(spark, data_dir)),
    }
    return union_with_label("table_name", missing_ids)


def check_unique_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every model against its declared grain, before and after deduplication."""
    contract_cols = ("premium", "signed_date", "status")
    lead_cols = (
        "created_date",
        "vertical",
        "source",
        "has_conversion",
        "conversion_count",
    )
    models = (
        Models.read(spark, data_dir)
        .sifting()
        .keep("leads_canonical")
        .keep_columns(
            "conversions_deduplicated", "lead_id", "email_normalized", *contract_cols
        )
        .keep_columns("conversion_attribution", "matched_lead_id", *contract_cols)
        .keep_columns("mart_lead_conversion", *lead_cols)
    )
    summaries = {
        name: audits.grain_summary(models[name], m.grain) for name, m in CATALOG.items()
    }
    return union_with_label("model", summaries)


def check_match_consistency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the combinations of match method and quality, and fail if any is not allowed."""
    summary = audits.match_label_summary(
        Models.read(spark, data_dir)["conversion_attribution"]
    )
    stored = Warehouse(spark, output_dir).store(match_labels=summary)["match_labels"]
    assert_no_violations(stored.filter(~F.col("allowed")), "match consistency")
    return stored


def check_mart_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fail on a mart count or rate out of range, and warn of negative premium totals."""
    models = Models.read(spark, data_dir).keep(*RESOLVED).keep("mart_lead_conversion")
    ranges = {
        name: audits.range_summary(models[name]) for name in models_in_layers(MART)
    }
    stored = Warehouse(spark, output_dir).store(
        mart_ranges=union_with_label("mart", ranges)
    )
    failures = stored["mart_ranges"].filter(F.col("violations") > 0)
    is_premium = F.col("column_name") == audits.PREMIUM_TOTAL
    for row in failures.filter(is_premium).collect():
        log.warning("%s has %d negative premium totals", row.mart, row.violations)
    assert_no_violations(failures.filter(~is_premium), "mart ranges")
    return stored["mart_ranges"]


def reconcile_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain per customer why the customer mart counts more conversions than the lead mart."""
    models = Models.read(spark, data_dir).keep_intermediate()
    return audits.reconcile_marts(
        models["mart_customer"],
        models["mart_lead_conversion"],
        models["conversion_attribution"],
    )


def check_feed_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each day's expected deliveries arrived, storing an alert per missing one."""
    tables = read_tables(
        spark, data_dir, "lead_feed", "conversion_feed", "source_systems"
    )
    readiness = deliveries.feed_readiness(*tables)
    stored = Warehouse(spark, output_dir).store(
        feed_readiness=readiness,
        delivery_alerts=deliveries.missing_deliveries(readiness),
    )
    return stored["feed_readiness"]


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per source system, and count late records for earlier months."""
    return deliveries.summarize_ingestion_lag(
        *read_tables(spark, data_dir, "lead_feed", "conversion_feed")
    )


def suspected_double_contracts(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30, max_per_person: int = 20
) -> DataFrame:
    """Find conversions with the same email and premium, to the cent, signed close together."""
    conversions = conversions_deduplicated(spark, data_dir)
    return lookalikes.find_duplicate_contracts(
        conversions, max_gap_days, max_per_person
    )


def repeat_enquiry_rates(
    spark: SparkSession, data_dir: str, max_gap_days: int = 14, max_per_person: int = 20
) -> DataFrame:
    """Report how much repeat leads within one enquiry lower the conversion rate."""
    models = Models.read(spark, data_dir).keep("mart_lead_conversion")
    return lookalikes.enquiry_rates(
        models["mart_lead_conversion"], max_gap_days, max_per_person
    )


def _assert_unique_ids(models: Models | Snapshot, output_dir: str | None) -> DataFrame:
    duplicates_by_layer = {
        "staged": repeated_keys(models["stg_conversions"], ["conversion_id"]),
        "deduplicated": repeated_keys(
            models["conversions_deduplicated"], ["conversion_id"]
        ),
    }
    duplicates = union_with_label("layer", duplicates_by_layer)
    if output_dir:
        stored = Warehouse(duplicates.sparkSession, output_dir).store(
            repeated_conversion_ids=duplicates
        )
        duplicates = stored["repeated_conversion_ids"]
    assert_no_violations(
        duplicates.filter(F.col("layer") == "deduplicated"), "unique conversion ids"
    )
    return duplicates


def _built_models(spark: SparkSession, data_dir: str) -> Models:
    return Models.read(spark, data_dir).keep_intermediate().keep("mart_lead_conversion")
