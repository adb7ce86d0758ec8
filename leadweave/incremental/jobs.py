"""Jobs that incrementally update stored tables and backfill daily history from the feeds.

An incremental job initializes its table from the raw history if it is missing from ``output_dir``,
and commits after every batch. Reruns apply only new records. Each job needs its own directory.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadweave.incremental import (
    backfill,
    customers,
    history,
    marts,
    records,
    restatement,
)
from leadweave.models.resolution import deduplicate_conversions
from leadweave.sources.feeds import ingestion_period_filters
from leadweave.sources.scratch import Scratch
from leadweave.sources.tables import read_tables
from leadweave.sources.warehouse import Transaction, Warehouse

_HISTORY_AND_FEEDS = ("leads", "conversions", "lead_feed", "conversion_feed")


def merge_leads_canonical(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge lead feed records into the stored canonical leads."""
    leads, feed = read_tables(spark, data_dir, "leads", "lead_feed")
    draft = Warehouse(spark, output_dir).draft()
    records.initialize_leads(draft, leads)
    draft.commit()
    _apply_in_batches(draft, feed, batches, records.merge_leads)
    return records.LEADS.read(draft)


def upsert_conversions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert feed records into the stored conversions, keeping each contract's latest version."""
    conversions, feed = read_tables(spark, data_dir, "conversions", "conversion_feed")
    draft = Warehouse(spark, output_dir).draft()
    records.initialize_conversions(draft, conversions)
    draft.commit()
    _apply_in_batches(draft, feed, batches, records.upsert_conversions)
    return records.CONVERSIONS.read(draft).drop("ingested_at")


def contract_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain SCD Type 2 contract history, closing the current period when the status changes."""
    conversions, feed = read_tables(spark, data_dir, "conversions", "conversion_feed")
    draft = Warehouse(spark, output_dir).draft()
    history.initialize_status_history(draft, conversions)
    draft.commit()
    _apply_in_batches(draft, feed, batches, history.record_statuses)
    return history.STATUS_HISTORY.read(draft)


def attribution_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate stored attribution for late-arriving leads and return reattributed conversions."""
    leads, conversions, feed = read_tables(
        spark, data_dir, "leads", "conversions", "lead_feed"
    )
    draft = Warehouse(spark, output_dir).draft()
    records.initialize_leads(draft, leads)
    if not restatement.is_initialized(draft):
        restatement.initialize_attribution(
            draft, deduplicate_conversions(conversions, sifted=True)
        )
    draft.commit()
    restated = restatement.restate_attribution(draft, feed)
    draft.commit()
    return restated


def refresh_monthly_kpi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the changed partitions of the monthly mart and return the KPI changes."""
    leads, conversions, *feeds = read_tables(spark, data_dir, *_HISTORY_AND_FEEDS)
    draft = Warehouse(spark, output_dir).draft()
    if marts.MONTHLY_MART not in draft:
        with Scratch(spark) as scratch:
            mart = scratch.keep(
                marts.initialize_cohorts(draft, scratch, leads, conversions)
            )
            marts.write_month_partitions(draft, mart, months_of=mart)
        draft.commit()
    kpi_changes = marts.refresh_months(draft, *feeds)
    draft.commit()
    return kpi_changes


def merge_customer_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored customer mart."""
    leads, conversions, *feeds = read_tables(spark, data_dir, *_HISTORY_AND_FEEDS)
    draft = Warehouse(spark, output_dir).draft()
    records.initialize_records(draft, leads, conversions)
    customers.initialize_customers(draft)
    draft.commit()
    for period_filter in ingestion_period_filters(feeds, batches):
        customers.merge_customers(
            draft, *[feed.filter(period_filter) for feed in feeds]
        )
        draft.commit()
    return customers.CUSTOMERS.read(draft)


def backfill_kpi_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the monthly mart for every load day, stored as periods of unchanged KPIs."""
    leads, conversions, lead_feed, contract_feed = read_tables(
        spark, data_dir, *_HISTORY_AND_FEEDS
    )
    leads = backfill.build_lead_intervals(leads, lead_feed)
    contracts = backfill.build_contract_intervals(conversions, contract_feed)
    with Scratch(spark) as scratch:
        periods = backfill.kpi_history(leads, contracts, scratch)
        return Warehouse(spark, output_dir).store(kpi_history=periods)["kpi_history"]


def monthly_kpi_as_of(
    spark: SparkSession, output_dir: str, load_date: date
) -> DataFrame:
    """Return the monthly mart as of ``load_date`` from the backfilled history."""
    return backfill.kpi_as_of(
        Warehouse(spark, output_dir).snapshot()["kpi_history"], load_date
    )


def active_premium_movements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store active contract balances per load day, with gains, losses and repricing."""
    conversions, feed = read_tables(spark, data_dir, "conversions", "conversion_feed")
    movements = backfill.premium_movements(
        backfill.build_contract_intervals(conversions, feed), feed
    )
    return Warehouse(spark, output_dir).store(premium_movements=movements)[
        "premium_movements"
    ]


def _apply_in_batches(
    draft: Transaction,
    feed: DataFrame,
    batches: int,
    apply_batch: Callable[[Transaction, Scratch, DataFrame], object],
) -> None:
    for period_filter in ingestion_period_filters([feed], batches):
        with Scratch(draft.spark) as scratch:
            apply_batch(draft, scratch, feed.filter(period_filter))
        draft.commit()
