"""The raw layer: deliveries stored as received, exactly once, with ingestion run metadata.

The layer is append-only. Rows are committed atomically with the record of what has been loaded,
so an interrupted run is safe to retry.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.operators.joins import is_within_broadcast_limit, lookup_join
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.sources.exports import list_files, read_lines
from leadweave.sources.warehouse import Transaction, Snapshot, Warehouse

RAW_LINES = "raw_lines"
LOADED_FILES = "loaded_files"


def read_new_files(snapshot: Snapshot, folder: str) -> DataFrame:
    """Read numbered lines from new files under ``folder``, without opening already loaded files."""
    files = list_files(snapshot.spark, folder).withColumnRenamed(
        "file_name", "source_file"
    )
    new_files = unseen(snapshot, LOADED_FILES, files, "source_file")
    return read_lines(snapshot.spark, [row.path for row in new_files.collect()])


def append_new_files(
    warehouse: Warehouse, lines: DataFrame, run_id: str, ingested_at: datetime
) -> DataFrame:
    """Append the non-header lines of files not yet loaded, and return the full raw lines table.

    Files are identified by exact name. ``ingested_at`` is the run time as a naive UTC datetime.
    """
    txn = warehouse.draft()
    audit_cols = {
        "run_id": F.lit(run_id),
        "ingested_at": F.lit(ingested_at.isoformat()).cast("timestamp_ntz"),
        "load_date": F.lit(ingested_at.date()),
    }
    incoming = lines.withColumnRenamed("file_name", "source_file")
    new_names = unseen(
        txn, LOADED_FILES, incoming.select("source_file").distinct(), "source_file"
    )
    new_files = txn.append(LOADED_FILES, new_names.withColumns(audit_cols))
    if RAW_LINES not in txn or not new_files.isEmpty():
        data_lines = incoming.filter(F.col("line_no") > 1)
        txn.append(
            RAW_LINES, lookup_join(data_lines, new_files, ["source_file"], "inner")
        )
        txn.commit(run_id)
    return txn[RAW_LINES]


def ingest_records(
    txn: Transaction, table: str, records: DataFrame, run_id: str, load_date: date
) -> DataFrame:
    """Append the feed records not already in ``table``, and return the full table."""
    audit_cols = {"run_id": F.lit(run_id), "load_date": F.lit(load_date)}
    append_new_records(txn, table, records.withColumns(audit_cols))
    return txn[table]


def append_new_records(txn: Transaction, table: str, records: DataFrame) -> DataFrame:
    """Append the rows whose ``record_id`` is not in ``table``, and return the appended rows."""
    return txn.append(table, unseen(txn, table, records, "record_id"))


def unseen(snapshot: Snapshot, table: str, df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique ``key`` is not in ``table``, or all rows if it doesn't exist.

    Only stored keys within the key range of ``df`` are read. Ids are assigned roughly in ingestion
    order, so Parquet statistics skip nearly all historical data. If those keys are too large to
    broadcast, a Bloom filter limits the shuffle to the rows that might match.
    """
    if table not in snapshot:
        return df
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    existing_df = snapshot[table].filter(F.col(key).between(min_key, max_key))
    candidates_df, new_df = df, df.limit(0)
    if not is_within_broadcast_limit(existing_df.select(key)):
        candidates_df, new_df = split_by_bloom_filter(df, existing_df, [key])
    return (
        candidates_df.join(existing_df, key, "anti").select(*df.columns).union(new_df)
    )
