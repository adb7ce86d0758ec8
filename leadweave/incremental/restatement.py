"""Incremental restatement of attribution for conversions affected by late-arriving leads.

A conversion is affected if it references a changed lead, or if the latest lead as of its signing
date has changed. Both cases are looked up by key, so a late lead with the placeholder email only
reprocesses contracts signed between its creation date and that email's next lead.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.incremental.keyed import (
    KeyedTable,
    AggregateTable,
    append_to_aggregate_tables,
    create_aggregate_tables,
    negate_counts,
    net,
)
from leadweave.incremental.records import LEADS, Revision, merge_leads
from leadweave.incremental.timelines import (
    EMAIL,
    EMAIL_DAY,
    RESERVE_LEADS,
    TIMELINES,
    build_initial_timelines,
    compute_timeline_updates,
    match_signing_days_to_leads,
)
from leadweave.models.attribution import MATCH_COLUMNS, attribute_conversions
from leadweave.operators.rows import union_by_name
from leadweave.session import run_concurrently
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction

ATTRIBUTION = KeyedTable("conversion_attribution", ["conversion_id"])
RESTATEMENTS = "attribution_restatements"

_CONTRACT_SCHEMA = (
    f"conversion_id bigint, lead_id bigint, {EMAIL} string, day date, count bigint"
)
_CONTRACTS_BY_LEAD = AggregateTable(
    "contracts_by_named_lead", ["lead_id", EMAIL], _CONTRACT_SCHEMA
)
_CONTRACTS_BY_DAY = AggregateTable("contracts_by_day", EMAIL_DAY, _CONTRACT_SCHEMA)


def is_initialized(txn: Transaction) -> bool:
    """Return whether the attribution table and its indexes exist."""
    return _CONTRACTS_BY_DAY.exists(txn) and RESERVE_LEADS.exists(txn)


def initialize_attribution(txn: Transaction, contracts: DataFrame) -> None:
    """Attribute deduplicated contracts to the stored leads and index both, unless already initialized."""
    if is_initialized(txn):
        return
    leads = LEADS.read(txn)
    with Scratch(txn.spark) as scratch:
        contracts = scratch.keep(contracts)
        lead_count = leads.count()
        contract_count = contracts.count()
        ATTRIBUTION.create(
            txn, attribute_conversions(contracts, leads, sifted=True), contract_count
        )

    lead_entries = _to_timeline_entries(leads.withColumn("count", F.lit(1)))
    contract_entries = (
        ATTRIBUTION.read(txn)
        .selectExpr(
            "conversion_id", "lead_id", EMAIL, "signed_date AS day", "1L AS count"
        )
        .dropna(subset=["conversion_id", *EMAIL_DAY])
    )
    signing_days = net(
        contract_entries.select(*EMAIL_DAY, "count", F.lit(False).alias("is_lead"))
    )
    with Scratch(txn.spark) as scratch:
        timeline_leads, reserve_leads = build_initial_timelines(scratch, lead_entries)
        create_aggregate_tables(
            txn,
            (RESERVE_LEADS, reserve_leads, lead_count),
            (
                TIMELINES,
                union_by_name([timeline_leads, signing_days]),
                lead_count + contract_count,
            ),
            (
                _CONTRACTS_BY_LEAD,
                contract_entries.dropna(subset=["lead_id"]),
                contract_count,
            ),
            (_CONTRACTS_BY_DAY, contract_entries, contract_count),
        )


def restate_attribution(txn: Transaction, lead_records: DataFrame) -> DataFrame:
    """Merge late-arriving leads and recompute attribution for the affected conversions.

    Conversions whose matched lead changed are appended to an audit log and returned.
    """
    old_names = {name: f"old_{name}" for name in MATCH_COLUMNS}
    with Scratch(txn.spark) as scratch:
        existing, leads = _reindex_and_find_affected(
            txn, scratch, merge_leads(txn, scratch, lead_records)
        )
        reattributed = attribute_conversions(
            existing.withColumnsRenamed(old_names), leads
        )
        changed = scratch.keep(
            reattributed.filter(F.struct(*old_names) != F.struct(*old_names.values()))
        )
        ATTRIBUTION.replace_keys(
            txn, scratch, changed, changed.select(*existing.columns)
        )

        old_lead = F.col("old_matched_lead_id")
        new_lead = F.col("matched_lead_id")
        change_type = F.when(old_lead.isNull(), "gained").when(
            new_lead.isNull(), "lost"
        )
        restatements = changed.filter(~old_lead.eqNullSafe(new_lead)).select(
            "conversion_id",
            old_lead.alias("old_lead_id"),
            F.col("old_match_method").alias("old_method"),
            new_lead.alias("new_lead_id"),
            F.col("match_method").alias("new_method"),
            change_type.otherwise("moved").alias("change"),
        )
        return txn.append(RESTATEMENTS, restatements)


def _reindex_and_find_affected(
    txn: Transaction, scratch: Scratch, revision: Revision
) -> tuple[DataFrame, DataFrame]:
    """Reindex the changed leads, and return the affected attribution rows and their candidate leads."""
    lead_deltas = scratch.keep(_build_timeline_deltas(revision))

    def read_affected_rows(table: AggregateTable) -> DataFrame:
        return scratch.keep(table.read_keys(txn, lead_deltas))

    read_tasks = [
        partial(read_affected_rows, table)
        for table in (RESERVE_LEADS, TIMELINES, _CONTRACTS_BY_LEAD)
    ]
    reserve_leads, old_timelines, referencing_contracts = run_concurrently(
        txn.spark, read_tasks
    )
    updates = compute_timeline_updates(
        scratch, lead_deltas, old_timelines.filter("is_lead"), reserve_leads
    )
    timeline_deltas, reserve_deltas = scratch.keep_all(*updates)
    append_to_aggregate_tables(
        txn, (RESERVE_LEADS, reserve_deltas), (TIMELINES, timeline_deltas)
    )

    new_timelines = net(old_timelines, timeline_deltas)
    changed_days = scratch.keep(
        net(
            match_signing_days_to_leads(new_timelines),
            negate_counts(match_signing_days_to_leads(old_timelines)),
        )
    )
    affected_contracts = scratch.keep(
        union_by_name(
            [referencing_contracts, _CONTRACTS_BY_DAY.read_keys(txn, changed_days)]
        )
    )
    attribution = scratch.keep(ATTRIBUTION.read_keys(txn, affected_contracts))
    fallback_leads = new_timelines.filter("is_lead").withColumnRenamed(
        "day", "created_date"
    )
    candidate_leads = union_by_name([LEADS.read_keys(txn, attribution), fallback_leads])
    return attribution, scratch.keep(
        candidate_leads.select("lead_id", EMAIL, "created_date").distinct()
    )


def _build_timeline_deltas(revision: Revision) -> DataFrame:
    """Return signed count deltas for leads added to or removed from an email's timeline."""
    return net(_to_timeline_entries(revision.signed()))


def _to_timeline_entries(leads_with_counts: DataFrame) -> DataFrame:
    entries = leads_with_counts.selectExpr(
        "lead_id", EMAIL, "created_date AS day", "count"
    )
    return entries.dropna(subset=EMAIL_DAY)
