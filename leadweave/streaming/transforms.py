"""Transformations of raw feed records, for both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.dates import days_between
from leadweave.functions.statuses import has_accepted_status
from leadweave.models.staging import stage_conversions, stage_leads
from leadweave.sources.tables import COLUMN_TYPES


def stage_landed_leads(records: DataFrame) -> DataFrame:
    """Clean lead records, keeping raw values and adding the load date and ingestion lag in days."""
    staged_df = stage_leads(records).withColumn("load_date", F.to_date("ingested_at"))
    return staged_df.withColumn("days_late", days_between("created_date", "load_date"))


def deduplicate_versions(records: DataFrame) -> DataFrame:
    """Deduplicate raw contract versions. In update mode, a stream emits each when first seen.

    ``dropDuplicates`` would shuffle a burst of identical records to one task, whereas an aggregate
    combines them map-side first. A version is new if all its copies have the same batch timestamp.
    Duplicates can arrive at any time, so state is never evicted.
    """
    version_columns = list(COLUMN_TYPES["conversions"])
    return (
        records.withColumn("batch_time", F.current_timestamp())
        .groupBy(*version_columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*version_columns)
    )


def first_sightings(values: DataFrame) -> DataFrame:
    """Return the earliest ingestion time for each lead, ``attribute`` and ``value``."""
    first_ingested_at = F.min("ingested_at").alias("ingested_at")
    return values.groupBy("lead_id", "attribute", "value").agg(first_ingested_at)


def hourly_quality(records: DataFrame) -> DataFrame:
    """Count contract records and each type of defect per hourly window and source system."""
    defects = {
        "missing_ids": F.isnull("conversion_id"),
        "missing_lead_ids": F.isnull("lead_id"),
        "unparsed_dates": F.isnotnull("signed_date_raw") & F.isnull("signed_date"),
        "unparsed_premiums": F.isnotnull("premium_raw") & F.isnull("premium"),
        "negative_premiums": F.col("premium") < 0,
        "unknown_statuses": ~has_accepted_status(),
    }
    return (
        stage_conversions(records)
        .groupBy(F.window("ingested_at", "1 hour"), "source_system")
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(condition).alias(name) for name, condition in defects.items()],
        )
        .select(
            F.col("window.start").alias("window_start"),
            "source_system",
            "row_count",
            *defects,
        )
    )
