"""Contract status history (SCD Type 2) for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.incremental.keyed import KeyedTable, AggregateTable
from leadweave.incremental.records import stage_feed_versions, stage_historical_versions
from leadweave.operators.ordered import SplitWindow
from leadweave.sources.raw_layer import append_new_records
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction

STATUS_HISTORY = KeyedTable("contract_status_history", ["conversion_id"])
STATUS_EVENTS = "contract_status_events"

_EVENT_COLUMNS = ("conversion_id", "status", "ingested_at", "record_id")
_EVENTS_BY_CONTRACT = AggregateTable(
    "status_events_by_contract",
    ["conversion_id"],
    "conversion_id bigint, status string, ingested_at timestamp_ntz, record_id bigint",
    combine=lambda events: events,
)


def initialize_status_history(draft: Transaction, conversions: DataFrame) -> None:
    """Create one open period per historical contract, unless already initialized."""
    if not STATUS_HISTORY.exists(draft):
        conversions_with_id = conversions.filter(F.col("conversion_id").isNotNull())
        events = draft.append(
            STATUS_EVENTS,
            stage_historical_versions(conversions_with_id).select(*_EVENT_COLUMNS),
        )
        initial_columns = {
            "version": F.lit(1),
            "until": F.lit(None).cast("timestamp_ntz"),
        }
        STATUS_HISTORY.create(draft, _to_periods(events.withColumns(initial_columns)))
    if not _EVENTS_BY_CONTRACT.exists(draft):
        _EVENTS_BY_CONTRACT.add(draft, draft[STATUS_EVENTS])


def record_statuses(draft: Transaction, scratch: Scratch, records: DataFrame) -> None:
    """Merge raw feed records into the status history.

    The periods of affected contracts are rebuilt from all their events, so an out-of-order record
    can still split an earlier period.
    """
    new_events = append_new_records(
        draft, STATUS_EVENTS, stage_feed_versions(records).select(*_EVENT_COLUMNS)
    )
    events = scratch.keep(
        _EVENTS_BY_CONTRACT.read_keys(draft, new_events).unionByName(new_events)
    )
    _EVENTS_BY_CONTRACT.add(draft, new_events)
    STATUS_HISTORY.replace_keys(
        draft, scratch, new_events, build_status_periods(events, scratch)
    )


def build_status_periods(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Collapse each contract's consecutive events with the same status into one period.

    The historical event sorts first.
    """
    window = SplitWindow(keys=["conversion_id"], order=["ingested_at", "record_id"])
    # Wrap the status in a struct to distinguish a null status from a missing previous row.
    status = F.struct("status")
    period_starts = window.with_previous(window.cut(events), "before", status).filter(
        ~status.eqNullSafe(F.col("before"))
    )
    period_starts = scratch.keep(period_starts.drop("before"))
    versioned = window.with_running_sum(period_starts, "version", F.lit(1))
    return _to_periods(window.with_next(versioned, "until", F.col("ingested_at")))


def _to_periods(period_starts: DataFrame) -> DataFrame:
    return period_starts.select(
        "conversion_id",
        F.col("version").cast("int"),
        "status",
        F.col("ingested_at").alias("valid_from"),
        F.col("until").alias("valid_to"),
        F.isnull("until").alias("is_current"),
    )
