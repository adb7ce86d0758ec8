"""The input tables and their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadweave.session import run_concurrently
from leadweave.sources.warehouse import Snapshot

_LEAD_COLUMN_TYPES = {
    "lead_id": "bigint",
    "email": "string",
    "vertical": "string",
    "source": "string",
    "created_at": "string",
    "region": "string",
}
_CONVERSION_COLUMN_TYPES = {
    "conversion_id": "bigint",
    "lead_id": "bigint",
    "email": "string",
    "premium": "string",
    "signed_date": "string",
    "status": "string",
}
_INGESTION_COLUMN_TYPES = {"source_system": "string", "ingested_at": "timestamp_ntz"}

COLUMN_TYPES = {
    "leads": _LEAD_COLUMN_TYPES,
    "conversions": _CONVERSION_COLUMN_TYPES,
    "lead_feed": {
        "record_id": "bigint",
        **_LEAD_COLUMN_TYPES,
        **_INGESTION_COLUMN_TYPES,
    },
    "conversion_feed": {
        "record_id": "bigint",
        **_CONVERSION_COLUMN_TYPES,
        **_INGESTION_COLUMN_TYPES,
    },
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "crm_emails": {
        "crm_id": "bigint",
        "email": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    "source_systems": {
        "source_system": "string",
        "trust_rank": "int",
        "owner_team": "string",
        "expects_leads": "boolean",
        "expects_conversions": "boolean",
    },
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def declared_schema(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES[table].items())


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<table>.parquet`` after validating their types.

    If ``data_dir`` is the output folder of a CSV load, read the raw table from that load instead.
    """
    snapshot = Snapshot(spark, data_dir)
    raw_table = f"raw_{table}"
    df = (
        snapshot[raw_table]
        if raw_table in snapshot
        else spark.read.parquet(f"{data_dir}/{table}.parquet")
    )
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in COLUMN_TYPES[table].items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
    return df.select(*COLUMN_TYPES[table])


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read tables concurrently with :func:`read_table` and return them in the given order."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in tables]
    )
