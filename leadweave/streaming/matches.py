"""Direct matches between the two feeds, regardless of arrival order.

A stream-stream join must either drop records behind a watermark or keep both feeds in state
indefinitely, and it can't salt a hot lead id. Instead, the join keys of past records are stored in
two append-only tables. Each batch reads only the ingestion times within its horizon, using Parquet
statistics to skip the rest, so a record is matched no matter how late it arrives.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadweave.functions.dates import days_between
from leadweave.models.staging import stage_conversions, stage_leads
from leadweave.operators.joins import join_many_to_many
from leadweave.operators.rows import union_by_name
from leadweave.session import run_concurrently
from leadweave.sources.feeds import combine_feeds, separate_feeds
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction, Warehouse
from leadweave.streaming.sinks import append_table_sink

MATCHES = "direct_matches"
PAST_LEADS = "past_lead_records"
PAST_CONTRACTS = "past_conversion_records"

_JOIN_KEYS = ["lead_id", "email_normalized"]
_SCHEMA = (
    "conversion_record_id bigint, lead_record_id bigint, conversion_id bigint, lead_id bigint, "
    "days_to_conversion bigint"
)


def match_streams(
    warehouse: Warehouse,
    lead_records: DataFrame,
    conversion_records: DataFrame,
    horizon: timedelta = timedelta(days=7),
) -> DataStreamWriter:
    """Append record pairs that match on lead id and email, ingested at most ``horizon`` apart.

    The lead must be created on or before the signed date. Resent records produce their own pairs.
    """

    def match_batch(
        txn: Transaction, _scratch: Scratch, batch_df: DataFrame
    ) -> DataFrame:
        lead_batch, conversion_batch = separate_feeds(batch_df)
        past_contracts = txn[PAST_CONTRACTS] if PAST_CONTRACTS in txn else None
        appends = [
            lambda: txn.append(PAST_LEADS, _prepare_leads(lead_batch)),
            lambda: txn.append(PAST_CONTRACTS, _prepare_contracts(conversion_batch)),
        ]
        leads, contracts = run_concurrently(txn.spark, appends)
        pairs = [
            _join_contracts_to_leads(
                contracts,
                _filter_within_horizon(txn[PAST_LEADS], contracts, horizon),
                horizon,
            )
        ]
        if past_contracts is not None:
            pairs.append(
                _join_contracts_to_leads(
                    _filter_within_horizon(past_contracts, leads, horizon),
                    leads,
                    horizon,
                )
            )
        return union_by_name(pairs)

    records = combine_feeds(lead_records, conversion_records)
    return append_table_sink(records, warehouse, MATCHES, _SCHEMA, match_batch)


def _prepare_leads(records: DataFrame) -> DataFrame:
    return (
        stage_leads(records)
        .select(*_JOIN_KEYS, "record_id", "ingested_at", "created_date")
        .dropna()
    )


def _prepare_contracts(records: DataFrame) -> DataFrame:
    required_columns = [*_JOIN_KEYS, "record_id", "ingested_at", "signed_date"]
    return (
        stage_conversions(records)
        .select(*required_columns, "conversion_id")
        .dropna(subset=required_columns)
    )


def _filter_within_horizon(
    history_df: DataFrame, batch_df: DataFrame, horizon: timedelta
) -> DataFrame:
    ingested_at = F.col("ingested_at")
    bound_exprs = [F.min(ingested_at) - horizon, F.max(ingested_at) + horizon]
    # Collect the bounds as strings so they are not interpreted as local time in Python.
    bounds = batch_df.agg(*[bound.cast("string") for bound in bound_exprs]).first()
    return history_df.filter(
        ingested_at.between(*[F.lit(bound).cast("timestamp_ntz") for bound in bounds])
    )


def _join_contracts_to_leads(
    contracts: DataFrame, leads: DataFrame, horizon: timedelta
) -> DataFrame:
    leads = leads.withColumnsRenamed(
        {"record_id": "lead_record_id", "ingested_at": "lead_landed"}
    )
    ingested_at = F.col("ingested_at")
    return (
        join_many_to_many(contracts, leads, _JOIN_KEYS)
        .filter(F.col("created_date") <= F.col("signed_date"))
        .filter(
            F.col("lead_landed").between(ingested_at - horizon, ingested_at + horizon)
        )
        .select(
            F.col("record_id").alias("conversion_record_id"),
            "lead_record_id",
            "conversion_id",
            "lead_id",
            days_between("created_date", "signed_date").alias("days_to_conversion"),
        )
    )
