"""Warehouse tables maintained by streaming queries.

Each function initializes its table and returns an unstarted writer, so the caller can choose the
trigger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadweave.incremental.keyed import KeyedTable, AggregateTable
from leadweave.incremental.marts import MONTHLY_MART, update_cohorts, initialize_cohorts
from leadweave.incremental.records import LEADS, merge_leads, initialize_leads
from leadweave.models.attribution import MATCH_COLUMNS, attribute_conversions
from leadweave.models.resolution import lead_attribute_values
from leadweave.models.staging import stage_conversions, stage_leads
from leadweave.operators.duplicates import repeated_keys
from leadweave.operators.rows import literal_rows, union_by_name, top_per_key
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.session import run_concurrently
from leadweave.sources.feeds import combine_feeds, separate_feeds
from leadweave.sources.scratch import Scratch
from leadweave.sources.tables import declared_schema
from leadweave.sources.warehouse import Transaction, Warehouse
from leadweave.streaming.sinks import append_table_sink, transactional_sink
from leadweave.streaming.transforms import (
    first_sightings,
    hourly_quality,
    deduplicate_versions,
)

CONFLICTS = KeyedTable("lead_conflicts", ["lead_id"])
HOURLY_QUALITY = KeyedTable("hourly_quality", ["window_start", "source_system"])
ATTRIBUTED = "attributed_records"
VERSIONS = "contract_versions"
LAST_LEADS = KeyedTable("last_leads_by_email", ["email_normalized"])
VALUE_OBSERVATIONS = AggregateTable(
    "lead_value_sightings",
    ["lead_id"],
    "lead_id bigint, attribute string, value string, ingested_at timestamp_ntz",
    first_sightings,
)

_CONFLICT_SCHEMA = (
    "lead_id bigint, attribute string, value_count bigint, conflict_since timestamp_ntz"
)
_ATTRIBUTED_SCHEMA = (
    "record_id bigint, conversion_id bigint, status string, matched_lead_id bigint, "
    "match_method string, match_quality string, days_to_conversion bigint"
)


def append_new_versions(
    warehouse: Warehouse, conversion_records: DataFrame
) -> DataStreamWriter:
    """Append each distinct contract version to a table when it is first seen."""
    versions = deduplicate_versions(conversion_records)
    schema = declared_schema("conversions")
    writer = append_table_sink(
        versions, warehouse, VERSIONS, schema, lambda _, __, batch_df: batch_df
    )
    return writer.outputMode("update")


def track_quality(
    warehouse: Warehouse, conversion_records: DataFrame
) -> DataStreamWriter:
    """Upsert hourly defect counts. Late records update their window; state is one row per group."""
    counts = hourly_quality(conversion_records)
    _create_if_missing(
        warehouse, HOURLY_QUALITY, ", ".join(map(" ".join, counts.dtypes))
    )

    def upsert_counts(
        txn: Transaction, scratch: Scratch, updated_counts: DataFrame
    ) -> None:
        HOURLY_QUALITY.replace_keys(txn, scratch, updated_counts, updated_counts)

    return transactional_sink(
        counts, warehouse, HOURLY_QUALITY.name, upsert_counts
    ).outputMode("update")


def track_conflicts(warehouse: Warehouse, lead_records: DataFrame) -> DataStreamWriter:
    """Track lead attributes with conflicting values and when each conflict began.

    Observed values are stored in a table rather than in streaming state because they grow without
    bound. Each batch looks up only its own lead ids.
    """
    _create_if_missing(warehouse, CONFLICTS, _CONFLICT_SCHEMA)

    def upsert_conflicts(
        txn: Transaction, scratch: Scratch, batch_df: DataFrame
    ) -> None:
        values = lead_attribute_values(stage_leads(batch_df), carry=["ingested_at"])
        batch_values = scratch.keep(first_sightings(values))
        stored_values, duplicate_ids = scratch.keep_all(
            VALUE_OBSERVATIONS.read_keys(txn, batch_df),
            repeated_keys(batch_df, ["lead_id"]),
        )
        # A new lead with a single record cannot have a conflict.
        candidates = split_by_bloom_filter(
            batch_values, union_by_name([stored_values, duplicate_ids]), ["lead_id"]
        ).possible
        observations = first_sightings(union_by_name([stored_values, candidates]))
        # Conflicts are permanent, so there is nothing to delete.
        conflicts = scratch.keep(_find_conflicts(observations))
        writes = [
            lambda: VALUE_OBSERVATIONS.add(txn, batch_values),
            lambda: CONFLICTS.replace_keys(txn, scratch, conflicts, conflicts),
        ]
        run_concurrently(txn.spark, writes)

    return transactional_sink(lead_records, warehouse, CONFLICTS.name, upsert_conflicts)


def index_leads(
    warehouse: Warehouse, leads: DataFrame, lead_records: DataFrame
) -> None:
    """Index merged leads by id, and the highest lead id per email and day, unless up to date."""
    txn = warehouse.draft()
    initialize_leads(txn, leads)
    with Scratch(txn.spark) as scratch:
        is_unchanged = merge_leads(txn, scratch, lead_records).new.isEmpty()
    if not (is_unchanged and LAST_LEADS.exists(txn)):
        group_keys = ["email_normalized", "created_date"]
        grouped_leads = LEADS.read(txn).dropna(subset=group_keys).groupBy(*group_keys)
        estimated_rows = leads.count() + lead_records.count()
        LAST_LEADS.create(
            txn, grouped_leads.agg(F.max("lead_id").alias("lead_id")), estimated_rows
        )
        txn.commit()


def attribute_conversion_stream(
    warehouse: Warehouse, conversion_records: DataFrame
) -> DataStreamWriter:
    """Append each contract record, attributed independently using the :func:`index_leads` tables.

    A batch reads only the leads it references by id, plus one lead per day for each of its emails.
    """

    def attribute_batch(
        txn: Transaction, scratch: Scratch, batch_df: DataFrame
    ) -> DataFrame:
        leads_by_email = LAST_LEADS.read_keys(txn, batch_df)
        leads_by_id = LEADS.read_keys(txn, batch_df).select(*leads_by_email.columns)
        candidates = scratch.keep(leads_by_email.union(leads_by_id).distinct())
        attributed_df = attribute_conversions(batch_df, candidates)
        return attributed_df.select(
            "record_id", "conversion_id", "status", *MATCH_COLUMNS
        )

    staged_df = stage_conversions(conversion_records)
    return append_table_sink(
        staged_df, warehouse, ATTRIBUTED, _ATTRIBUTED_SCHEMA, attribute_batch
    )


def track_monthly_kpi(
    warehouse: Warehouse,
    leads: DataFrame,
    conversions: DataFrame,
    lead_records: DataFrame,
    conversion_records: DataFrame,
) -> DataStreamWriter:
    """Maintain the monthly mart from the raw history and both feeds.

    The feeds form one stream, so a batch updates leads, conversions and the mart in one commit.
    """
    txn = warehouse.draft()
    if MONTHLY_MART not in txn:
        with Scratch(txn.spark) as scratch:
            txn.replace(
                **{MONTHLY_MART: initialize_cohorts(txn, scratch, leads, conversions)}
            )
        txn.commit()

    def update_mart(txn: Transaction, scratch: Scratch, batch_df: DataFrame) -> None:
        txn.replace(
            **{MONTHLY_MART: update_cohorts(txn, scratch, *separate_feeds(batch_df))}
        )

    return transactional_sink(
        combine_feeds(lead_records, conversion_records),
        warehouse,
        MONTHLY_MART,
        update_mart,
    )


def _create_if_missing(warehouse: Warehouse, table: KeyedTable, schema: str) -> None:
    txn = warehouse.draft()
    if not table.exists(txn):
        table.create(txn, literal_rows(txn.spark, [], schema))
        txn.commit()


def _find_conflicts(observations: DataFrame) -> DataFrame:
    """Find attributes with multiple values. A conflict begins when the second value arrives."""
    conflict_keys = ["lead_id", "attribute"]
    counts = observations.groupBy(*conflict_keys).agg(F.count("*").alias("value_count"))
    second_values = top_per_key(
        observations, conflict_keys, [F.col("ingested_at")], 2
    ).filter("position = 2")
    return second_values.join(counts, conflict_keys).select(
        *conflict_keys, "value_count", F.col("ingested_at").alias("conflict_since")
    )
