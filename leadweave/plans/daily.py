"""Daily pipeline: ingest the feeds, rebuild from history and the raw layer, validate, publish."""

from datetime import date

from pyspark.sql import DataFrame

from leadweave.incremental.records import (
    stage_feed_versions,
    stage_historical_versions,
    get_latest_versions,
)
from leadweave.models.catalog import Models
from leadweave.operators.rows import union_by_name
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.plans.publishing import publish_if_valid
from leadweave.session import run_concurrently
from leadweave.sources.raw_layer import ingest_records
from leadweave.sources.warehouse import Warehouse


def run_day(
    warehouse: Warehouse,
    leads: DataFrame,
    conversions: DataFrame,
    lead_feed: DataFrame,
    conversion_feed: DataFrame,
    *,
    run_id: str,
    load_date: date,
    policy: str = "standard",
) -> None:
    """Publish marts built from history and all ingested records, or raise ``CheckFailed``.

    Attribution is fully recomputed because a late-arriving lead can replace or invalidate an
    existing match. Ingestion is idempotent, so the marts don't depend on the number of prior runs.
    """
    draft = warehouse.draft()
    ingest_tasks = [
        lambda: ingest_records(draft, "raw_lead_feed", lead_feed, run_id, load_date),
        lambda: ingest_records(
            draft, "raw_conversion_feed", conversion_feed, run_id, load_date
        ),
    ]
    raw_leads, raw_conversions = run_concurrently(warehouse.spark, ingest_tasks)
    draft.commit(run_id)

    feed_versions = stage_feed_versions(raw_conversions)
    update_candidates, unchanged = split_by_bloom_filter(
        stage_historical_versions(conversions), feed_versions, ["conversion_id"]
    )
    models = Models(
        leads=union_by_name([leads, raw_leads]),
        conversions=union_by_name([conversions, raw_conversions]),
        conversions_deduplicated=union_by_name(
            [
                get_latest_versions(union_by_name([update_candidates, feed_versions])),
                unchanged,
            ]
        ),
    )
    publish_if_valid(
        warehouse, models.keep_intermediate(), run_id, policy
    ).raise_if_critical()
