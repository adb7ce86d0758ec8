"""Stored per-email timelines for looking up a conversion's fallback lead by signing date.

Most emails keep all their leads in the timeline table. A hot key keeps only each day's last lead
there and the rest in the reserve table, so even an email with a third of all rows has a short
timeline. Every lead is in exactly one of the two tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.incremental.keyed import AggregateTable, negate_counts, net
from leadweave.operators.asof import running_daily_window
from leadweave.operators.rows import union_by_name, union_with_label
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.sources.scratch import Scratch

EMAIL = "email_normalized"
EMAIL_DAY = [EMAIL, "day"]
ENTRY_SCHEMA = f"lead_id bigint, {EMAIL} string, day date, count bigint"

# A timeline with more leads than this is pruned to the last lead of each day.
CROWDED = 1_000

# Holds at least the last lead of each day, plus the conversions that may need a fallback lead.
TIMELINES = AggregateTable(
    "timelines_by_email", [EMAIL], f"{ENTRY_SCHEMA}, is_lead boolean"
)
# Holds the pruned leads. One is promoted to the timeline when its day's last lead is removed.
RESERVE_LEADS = AggregateTable("reserve_leads_by_day", EMAIL_DAY, ENTRY_SCHEMA)


def compute_timeline_updates(
    scratch: Scratch,
    lead_deltas: DataFrame,
    timeline_leads: DataFrame,
    reserve_leads: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute the updates to ``TIMELINES`` and ``RESERVE_LEADS`` from signed ``lead_deltas``.

    ``timeline_leads`` holds the stored leads for the affected emails, and ``reserve_leads`` those
    for the affected days.
    """
    sources = {"new": lead_deltas, "timeline": timeline_leads, "reserve": reserve_leads}
    leads = union_with_label("origin", sources).withColumn("_email", F.hash(EMAIL))
    needs_pruning = (F.count("*") > CROWDED) | F.bool_or(F.col("origin") == "reserve")
    hot_keys = (
        leads.groupBy("_email")
        .agg(needs_pruning.alias("must_thin"))
        .filter("must_thin")
    )
    hot_key_leads, other_leads = split_by_bloom_filter(
        leads, scratch.keep(hot_keys), ["_email"]
    )

    def filter_by_origin(df: DataFrame, *origins: str) -> DataFrame:
        return df.filter(F.col("origin").isin(*origins)).select(*lead_deltas.columns)

    last_leads = get_last_lead_per_day(net(filter_by_origin(hot_key_leads, *sources)))
    timeline_deltas = union_by_name(
        [
            filter_by_origin(other_leads, "new"),
            net(last_leads, negate_counts(filter_by_origin(hot_key_leads, "timeline"))),
        ]
    )
    reserve_deltas = net(
        filter_by_origin(hot_key_leads, "new", "timeline"), negate_counts(last_leads)
    )
    return timeline_deltas.withColumn("is_lead", F.lit(True)), reserve_deltas


def build_initial_timelines(
    scratch: Scratch, leads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`compute_timeline_updates` for the initial load, when both tables are empty."""
    return compute_timeline_updates(scratch, leads, leads.limit(0), leads.limit(0))


def get_last_lead_per_day(leads: DataFrame) -> DataFrame:
    """Return one entry per email and day, for the lead with the highest id."""
    last_leads = leads.groupBy(*EMAIL_DAY).agg(F.max("lead_id").alias("lead_id"))
    return last_leads.withColumn("count", F.lit(1))


def match_signing_days_to_leads(timelines: DataFrame) -> DataFrame:
    """Return each day with conversions, with the ``lead_id`` and ``day`` of its ``latest`` lead."""
    asof_window = running_daily_window([EMAIL]).orderBy(
        "day", F.desc("is_lead"), F.asc_nulls_first("lead_id")
    )
    latest_lead = F.last(
        F.when(F.col("is_lead"), F.struct("lead_id", "day")), ignorenulls=True
    )
    return timelines.withColumn("latest", latest_lead.over(asof_window)).filter(
        ~F.col("is_lead")
    )
