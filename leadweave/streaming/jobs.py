"""Streaming jobs that process all files landed so far and return the output table.

Feeds land as Parquet files in ``<landing_dir>/lead_feed`` and ``<landing_dir>/conversion_feed``.
Rerunning a job with the same ``output_dir`` resumes it with exactly-once output. Each job needs its
own output folder. ``files_per_batch`` limits batch size; by default a batch reads all new files.
"""

from pyspark.sql import DataFrame, SparkSession

from leadweave.incremental.marts import MONTHLY_MART
from leadweave.sources.feeds import FEEDS, stream_feed
from leadweave.sources.tables import read_tables
from leadweave.sources.warehouse import Warehouse
from leadweave.streaming import live_tables, matches
from leadweave.streaming.sinks import run_available_now, file_sink
from leadweave.streaming.transforms import stage_landed_leads


def stream_stage_leads(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming lead records and append each to a staging table exactly once."""
    warehouse = Warehouse(spark, output_dir)
    staged_df = stage_landed_leads(
        stream_feed(spark, landing_dir, "lead_feed", files_per_batch)
    )
    run_available_now(file_sink(staged_df, warehouse, "staged_leads"))
    return spark.read.schema(staged_df.schema).parquet(f"{warehouse.root}/staged_leads")


def stream_dedup_conversions(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming contract records, emitting each distinct version once."""
    warehouse = Warehouse(spark, output_dir)
    records = stream_feed(spark, landing_dir, "conversion_feed", files_per_batch)
    run_available_now(live_tables.append_new_versions(warehouse, records))
    return warehouse.snapshot()[live_tables.VERSIONS]


def stream_direct_matches(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match contract and lead records by validated lead id, regardless of arrival order."""
    warehouse = Warehouse(spark, output_dir)
    feeds = [stream_feed(spark, landing_dir, feed, files_per_batch) for feed in FEEDS]
    run_available_now(matches.match_streams(warehouse, *feeds))
    return warehouse.snapshot()[matches.MATCHES]


def stream_lead_conflicts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a live table of lead ids whose records have conflicting attribute values."""
    warehouse = Warehouse(spark, output_dir)
    records = stream_feed(spark, landing_dir, "lead_feed", files_per_batch)
    run_available_now(live_tables.track_conflicts(warehouse, records))
    return live_tables.CONFLICTS.read(warehouse.snapshot())


def stream_quality_windows(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the data quality of incoming contract records per hour and source system."""
    warehouse = Warehouse(spark, output_dir)
    records = stream_feed(spark, landing_dir, "conversion_feed", files_per_batch)
    run_available_now(live_tables.track_quality(warehouse, records))
    return live_tables.HOURLY_QUALITY.read(warehouse.snapshot())


def stream_attribute_conversions(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Attribute incoming contract records to the merged leads from ``data_dir``."""
    warehouse = Warehouse(spark, output_dir)
    live_tables.index_leads(
        warehouse, *read_tables(spark, data_dir, "leads", "lead_feed")
    )
    records = stream_feed(spark, landing_dir, "conversion_feed", files_per_batch)
    run_available_now(live_tables.attribute_conversion_stream(warehouse, records))
    return warehouse.snapshot()[live_tables.ATTRIBUTED]


def stream_monthly_kpi(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the monthly mart from both feeds, starting from the history in ``data_dir``."""
    warehouse = Warehouse(spark, output_dir)
    history = read_tables(spark, data_dir, "leads", "conversions")
    feeds = [stream_feed(spark, landing_dir, feed, files_per_batch) for feed in FEEDS]
    run_available_now(live_tables.track_monthly_kpi(warehouse, *history, *feeds))
    return warehouse.snapshot()[MONTHLY_MART]
