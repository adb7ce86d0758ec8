"""Jobs for CSV ingestion and warehouse maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadweave.operators.rows import literal_rows, union_by_name, union_with_label
from leadweave.sources.exports import (
    EXPORTED_TABLES,
    FILE_NAMES,
    filter_table_lines,
    load_exports,
    parse_lines,
)
from leadweave.sources.raw_layer import append_new_files, read_new_files
from leadweave.sources.tables import read_table
from leadweave.sources.warehouse import Warehouse


def load_leads_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    file_names: str = FILE_NAMES,
) -> DataFrame:
    """Overwrite the raw leads table from lead CSV files, quarantining malformed lines."""
    return _load_raw_table(Warehouse(spark, output_dir), csv_dir, "leads", file_names)


def load_conversions_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    file_names: str = FILE_NAMES,
) -> DataFrame:
    """Overwrite the raw conversions table from contract CSV files, keeping premiums as strings."""
    return _load_raw_table(
        Warehouse(spark, output_dir), csv_dir, "conversions", file_names
    )


def load_seeds(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Load leads.csv and conversions.csv, both required, and return raw and rejected row counts."""
    txn = Warehouse(spark, output_dir).draft()
    load_exports(txn, csv_dir, file_names="{table}.csv", required=True)
    txn.commit()
    table_names = [
        f"{prefix}_{table}"
        for table in EXPORTED_TABLES
        for prefix in ("raw", "rejected")
    ]
    row_counts = {
        name: txn[name].agg(F.count("*").alias("row_count")) for name in table_names
    }
    return union_with_label("table_name", row_counts)


def append_raw_layer(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    run_id: str,
    ingested_at: datetime,
) -> DataFrame:
    """Append new files to the immutable raw layer, skipping files that are already loaded."""
    warehouse = Warehouse(spark, output_dir)
    lines = read_new_files(warehouse.snapshot(), csv_dir)
    return append_new_files(warehouse, lines, run_id, ingested_at)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store rejected CSV lines with file name, line number and reason for the sender to correct."""
    lines = read_table(spark, data_dir, "export_lines")
    rejected = union_by_name(
        parse_lines(filter_table_lines(lines, name), name).rejected
        for name in EXPORTED_TABLES
    )
    return Warehouse(spark, output_dir).store(rejected_lines=rejected)["rejected_lines"]


def stored_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the named table or model stored by an earlier run."""
    return Warehouse(spark, output_dir).snapshot()[table]


def list_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """List each table's folders in the current snapshot. Its other folders are superseded."""
    snapshot = Warehouse(spark, output_dir).snapshot()
    folders = [
        {"table_name": name, "folder": folder}
        for name in snapshot
        for folder in snapshot.folders(name)
    ]
    return literal_rows(spark, folders, "table_name string, folder string")


def compact_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Compact a table fragmented by many small appends, without changing its rows."""
    txn = Warehouse(spark, output_dir).draft()
    txn.compact(table)
    txn.commit()
    return txn[table]


def _load_raw_table(
    warehouse: Warehouse, csv_dir: str, table: str, file_names: str
) -> DataFrame:
    txn = warehouse.draft()
    load_exports(txn, csv_dir, [table], file_names)
    txn.commit()
    return txn[f"raw_{table}"]
