"""Helpers for processing the lead and conversion feeds as streams or as a batch backlog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadweave.operators.rows import union_by_name, union_with_label
from leadweave.sources.tables import COLUMN_TYPES, declared_schema

FEEDS = ("lead_feed", "conversion_feed")


def stream_feed(
    spark: SparkSession, landing_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in the folder ``<landing_dir>/<feed>`` as a stream."""
    reader = spark.readStream.schema(declared_schema(feed))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir}/{feed}")


def combine_feeds(lead_records: DataFrame, conversion_records: DataFrame) -> DataFrame:
    """Union both feeds into one table or stream, with a ``feed`` discriminator column."""
    return union_with_label(
        "feed", dict(zip(FEEDS, (lead_records, conversion_records)))
    )


def separate_feeds(combined: DataFrame) -> list[DataFrame]:
    """Split the output of :func:`combine_feeds` into one DataFrame per feed."""
    return [
        combined.filter(F.col("feed") == feed).select(*COLUMN_TYPES[feed])
        for feed in FEEDS
    ]


def ingestion_period_filters(
    feeds: Sequence[DataFrame], num_periods: int
) -> list[Column]:
    """Return filters that split a backlog into ``num_periods`` ingestion date ranges, oldest first.

    Every record matches exactly one filter, so a backlog can be processed in restartable steps.
    """
    day = F.unix_date(F.to_date("ingested_at"))
    ingestion_times = union_by_name(feed.select("ingested_at") for feed in feeds)
    first_day, last_day = ingestion_times.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return []
    period = F.floor((day - first_day) * num_periods / (last_day - first_day + 1))
    return [period == index for index in range(num_periods)]
