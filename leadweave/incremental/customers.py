"""Incrementally update the customer mart for only the customers affected by a batch.

An aggregate table counts each customer's leads per day, and contracts per status and active
premium. Mart rows are recomputed from those counts, which avoids the floating-point error of
subtracting a premium from a rounded total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.statuses import active_premium
from leadweave.incremental.keyed import KeyedTable, AggregateTable, net
from leadweave.incremental.records import (
    Revision,
    apply_feed_batch,
    read_current_records,
)
from leadweave.models.marts import customer_mart
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction

CUSTOMERS = KeyedTable("mart_customer", ["customer_id"])

_ACTIVITY = AggregateTable(
    "activity_by_customer",
    ["email_normalized"],
    "email_normalized string, is_lead boolean, created_date date, status string, premium double,"
    " count bigint",
)


def initialize_customers(draft: Transaction) -> None:
    """Build the mart from the stored leads and conversions, unless already initialized."""
    if _ACTIVITY.exists(draft):
        return
    records = read_current_records(draft)
    row_count = sum(df.count() for df in records)
    _ACTIVITY.create(draft, _entries(*map(Revision.from_nothing, records)), row_count)
    CUSTOMERS.create(draft, _build_mart_rows(_ACTIVITY.read(draft)), row_count)


def merge_customers(
    draft: Transaction, lead_records: DataFrame, conversion_records: DataFrame
) -> None:
    """Apply a batch from both feeds, then insert, update or delete the affected customers."""
    with Scratch(draft.spark) as scratch:
        revisions = apply_feed_batch(draft, scratch, lead_records, conversion_records)
        deltas = scratch.keep(_entries(*revisions))
        activity = scratch.keep(net(_ACTIVITY.read_keys(draft, deltas), deltas))
        _ACTIVITY.add(draft, deltas)
        affected_keys = deltas.selectExpr("email_normalized AS customer_id")
        CUSTOMERS.replace_keys(
            draft, scratch, affected_keys, _build_mart_rows(activity)
        )


def _entries(leads: Revision, conversions: Revision) -> DataFrame:
    contract_columns = [
        "status",
        active_premium().alias("premium"),
        F.lit(False).alias("is_lead"),
    ]
    return net(
        leads.signed().selectExpr(
            "email_normalized", "created_date", "true AS is_lead", "count"
        ),
        conversions.signed().select("email_normalized", *contract_columns, "count"),
    )


def _build_mart_rows(activity: DataFrame) -> DataFrame:
    return customer_mart(
        activity.filter("is_lead"), activity.filter("NOT is_lead"), copies="count"
    )
