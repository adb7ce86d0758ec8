"""Current leads and conversions, built by applying feed records to the historical data.

Batches may arrive out of order, overlap, or be redelivered. The ``change`` column indicates whether
an id appears only in the history ('kept'), only in the feed ('inserted') or in both ('updated').
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.incremental.keyed import KeyedTable
from leadweave.models.resolution import (
    to_canonical_leads,
    canonicalize_leads,
    combine_canonical_leads,
    deduplicate_conversions,
)
from leadweave.models.staging import stage_conversions, stage_leads
from leadweave.operators.rows import union_by_name
from leadweave.operators.sieve import split_duplicate_candidates
from leadweave.session import run_concurrently
from leadweave.sources.raw_layer import append_new_records
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction, Snapshot

LEADS = KeyedTable("leads_canonical", ["lead_id"])
CONVERSIONS = KeyedTable("conversions_current", ["conversion_id"])
MERGED_RECORDS = "merged_lead_records"
APPLIED_RECORDS = "applied_conversion_records"
QUARANTINE = "conversion_records_without_id"

_CONTRACT_COLUMNS = ("lead_id", "email_normalized", "premium", "signed_date", "status")
_RECENCY_COLUMNS = ("ingested_at", "record_id")


class Revision(NamedTuple):
    """The stored rows for a batch's ids, before and after applying the batch."""

    old: DataFrame
    new: DataFrame

    @classmethod
    def from_nothing(cls, rows: DataFrame) -> "Revision":
        """Create a revision that inserts all of ``rows``."""
        return cls(rows.limit(0), rows)

    def signed(self) -> DataFrame:
        """Return the old rows with a ``count`` of -1 and the new rows with a ``count`` of 1."""
        return union_by_name(
            df.withColumn("count", F.lit(sign)) for df, sign in zip(self, (-1, 1))
        )


def initialize_leads(draft: Transaction, leads: DataFrame) -> None:
    """Create the canonical leads table from the raw leads if it does not exist."""
    if not LEADS.exists(draft):
        canonical = canonicalize_leads(stage_leads(leads), sifted=True)
        LEADS.create(
            draft, canonical.withColumn("change", F.lit("kept")), leads.count()
        )


def initialize_conversions(draft: Transaction, conversions: DataFrame) -> None:
    """Create the current conversions table from the raw conversions if it does not exist."""
    if not CONVERSIONS.exists(draft):
        CONVERSIONS.create(
            draft, stage_historical_versions(conversions), conversions.count()
        )


def initialize_records(
    draft: Transaction, leads: DataFrame, conversions: DataFrame
) -> None:
    """Initialize the leads and conversions tables concurrently."""
    tasks = [
        lambda: initialize_leads(draft, leads),
        lambda: initialize_conversions(draft, conversions),
    ]
    run_concurrently(draft.spark, tasks)


def read_current_records(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return the stored leads and conversions."""
    return LEADS.read(snapshot), CONVERSIONS.read(snapshot)


def merge_leads(draft: Transaction, scratch: Scratch, records: DataFrame) -> Revision:
    """Merge raw feed records into the leads by consensus, applying each ``record_id`` only once."""
    new_records = append_new_records(draft, MERGED_RECORDS, records)
    incoming = to_canonical_leads(stage_leads(new_records)).withColumn(
        "change", F.lit("inserted")
    )
    existing = scratch.keep(LEADS.read_keys(draft, new_records))
    # A lead with a single record is already canonical.
    duplicate_candidates, unique_leads = split_duplicate_candidates(
        existing.unionByName(incoming), ["lead_id"]
    )
    merged = combine_canonical_leads(
        duplicate_candidates, change=_combined_change()
    ).unionByName(unique_leads)
    return Revision(existing, LEADS.replace_keys(draft, scratch, new_records, merged))


def upsert_conversions(
    draft: Transaction, scratch: Scratch, records: DataFrame
) -> Revision:
    """Upsert raw feed records, keeping the latest version and applying each ``record_id`` only once.

    Records without a conversion id cannot be deduplicated and are written to a quarantine table.
    """
    new_records = append_new_records(draft, APPLIED_RECORDS, records)
    draft.append(QUARANTINE, new_records.filter(F.isnull("conversion_id")))
    incoming = stage_feed_versions(new_records)
    existing = scratch.keep(CONVERSIONS.read_keys(draft, incoming))
    latest = get_latest_versions(existing.unionByName(incoming))
    return Revision(
        existing, CONVERSIONS.replace_keys(draft, scratch, incoming, latest)
    )


def apply_feed_batch(
    draft: Transaction,
    scratch: Scratch,
    lead_records: DataFrame,
    conversion_records: DataFrame,
) -> list[Revision]:
    """Apply a batch from both feeds, and return the lead and conversion revisions."""
    tasks = [
        lambda: merge_leads(draft, scratch, lead_records),
        lambda: upsert_conversions(draft, scratch, conversion_records),
    ]
    return run_concurrently(draft.spark, tasks)


def stage_historical_versions(conversions: DataFrame) -> DataFrame:
    """Deduplicate raw conversions and stage them as versions older than any feed record."""
    return deduplicate_conversions(conversions, sifted=True).select(
        "conversion_id",
        *_CONTRACT_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
        F.lit(None).cast("bigint").alias("record_id"),
        F.lit("kept").alias("change"),
    )


def stage_feed_versions(records: DataFrame) -> DataFrame:
    """Clean the raw feed records, dropping those without a conversion id."""
    staged = stage_conversions(records.filter(F.col("conversion_id").isNotNull()))
    versions = staged.select("conversion_id", *_CONTRACT_COLUMNS, *_RECENCY_COLUMNS)
    return versions.withColumn("change", F.lit("inserted"))


def get_latest_versions(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the most recently ingested row for each conversion id and any ``per`` columns."""
    latest = F.max(F.struct(*_RECENCY_COLUMNS, *_CONTRACT_COLUMNS))
    return (
        versions.groupBy("conversion_id", *per)
        .agg(latest.alias("latest"), _combined_change().alias("change"))
        .select("conversion_id", *per, "latest.*", "change")
        .select(*versions.columns)
    )


def _combined_change() -> Column:
    return F.when(F.min("change") == F.max("change"), F.min("change")).otherwise(
        "updated"
    )
