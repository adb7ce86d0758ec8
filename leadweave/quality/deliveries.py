"""Feed monitoring: daily delivery completeness and ingestion lag per source system."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadweave.functions.dates import days_between, month_start, parse_date
from leadweave.functions.numbers import coalesce_zero
from leadweave.sources.feeds import combine_feeds
from leadweave.sources.scratch import materialize

_DELIVERY_KEY = ["load_date", "feed", "source_system"]


def feed_readiness(
    lead_feed: DataFrame, conversion_feed: DataFrame, source_systems: DataFrame
) -> DataFrame:
    """Return one row per expected delivery for each day from the first to the last load date."""
    records = _combine_dated_feeds(lead_feed, conversion_feed)
    received = materialize(
        records.groupBy(*_DELIVERY_KEY).agg(F.count("*").alias("row_count"))
    )
    expected = combine_feeds(
        source_systems.filter("expects_leads"),
        source_systems.filter("expects_conversions"),
    )
    date_range = received.agg(
        F.sequence(F.min("load_date"), F.max("load_date"))
    ).scalar()
    has_arrived = F.col("row_count").isNotNull()
    return (
        expected.withColumn("days", date_range)
        .withColumn("load_date", F.explode("days"))
        .join(received, _DELIVERY_KEY, "left")
        .select(
            *_DELIVERY_KEY,
            "owner_team",
            coalesce_zero("row_count").alias("row_count"),
            has_arrived.alias("arrived"),
            F.bool_and(has_arrived)
            .over(Window.partitionBy("load_date"))
            .alias("day_ready"),
        )
    )


def missing_deliveries(readiness: DataFrame) -> DataFrame:
    """Return an alert record, including the owning team, for each missing delivery."""
    return readiness.filter(~F.col("arrived")).select(*_DELIVERY_KEY, "owner_team")


def summarize_ingestion_lag(
    lead_feed: DataFrame, conversion_feed: DataFrame
) -> DataFrame:
    """Summarize the lag in days from event date to load date, per feed and source system.

    ``earlier_month_count`` counts late-arriving records that belong to an already reported month.
    """
    lag_days = days_between("day", "load_date")
    by_source = _combine_dated_feeds(lead_feed, conversion_feed).groupBy(
        "feed", "source_system"
    )
    return by_source.agg(
        F.count("*").alias("row_count"),
        F.count("day").alias("dated_count"),
        F.count_if(F.col("day") < month_start("load_date")).alias(
            "earlier_month_count"
        ),
        F.percentile(lag_days, 0.5).alias("median_days"),
        F.percentile(lag_days, 0.95).alias("p95_days"),
        F.max(lag_days).alias("max_days"),
    )


def _combine_dated_feeds(lead_feed: DataFrame, conversion_feed: DataFrame) -> DataFrame:
    def select_dates(feed: DataFrame, date_col: str) -> DataFrame:
        event_date = parse_date(F.col(date_col)).alias("day")
        return feed.select(
            "source_system", F.to_date("ingested_at").alias("load_date"), event_date
        )

    return combine_feeds(
        select_dates(lead_feed, "created_at"),
        select_dates(conversion_feed, "signed_date"),
    )
