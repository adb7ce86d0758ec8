"""Point-in-time ownership of email addresses by CRM accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.text import normalize_text
from leadweave.operators.asof import asof_join, running_daily_window
from leadweave.operators.rows import union_by_name

_MIN_VALID_FROM = "0001-01-01"


def stage_addresses(crm_emails: DataFrame) -> DataFrame:
    """Replace ``email`` with ``email_normalized`` and drop CRM rows where it is null or empty."""
    staged = crm_emails.withColumn("email_normalized", normalize_text(F.col("email")))
    return staged.filter(F.col("email_normalized") != "").drop("email")


def build_ownership_timeline(addresses: DataFrame) -> DataFrame:
    """Return the owner count for each address and ``day`` on which its ownership changes.

    ``crm_id`` is set only when there is exactly one owner. Validity intervals are half-open:
    ``[valid_from, valid_to)``. Instead of comparing intervals pairwise, start and end events are
    netted per day and summed cumulatively, first within each account so that its overlapping
    intervals count once, then across accounts.
    """
    start = F.coalesce("valid_from", F.lit(_MIN_VALID_FROM).cast("date"))
    end = F.col("valid_to")
    keys = ["email_normalized", "crm_id"]
    daily_deltas = (
        addresses.filter(end.isNull() | (start < end))
        .select(
            *keys,
            F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("day", "step")
        )
        .filter(F.col("day").isNotNull())
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
    )
    active_intervals = F.sum("step").over(running_daily_window(keys))
    owner_delta = F.signum(active_intervals) - F.signum(
        active_intervals - F.col("step")
    )
    changes = (
        daily_deltas.withColumn("change", owner_delta.cast("bigint"))
        .filter(F.col("change") != 0)
        .groupBy("email_normalized", "day")
        .agg(F.sum("change").alias("change"), F.bit_xor("crm_id").alias("toggled"))
    )
    # An id's start and end events cancel out in the running XOR, leaving a sole owner's id.
    running_window = running_daily_window(["email_normalized"])
    owner_count = F.sum("change").over(running_window)
    return changes.select(
        "email_normalized",
        "day",
        owner_count.alias("holder_count"),
        F.when(owner_count == 1, F.bit_xor("toggled").over(running_window)).alias(
            "crm_id"
        ),
    )


def get_owners_at_lead_date(leads: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each canonical lead's email owner count and sole owner, if any, as of its creation."""
    timeline = build_ownership_timeline(addresses)
    joined = asof_join(leads, timeline, ["email_normalized"], "created_date", "lead_id")
    return joined.select(
        "lead_id", coalesce_zero("holder_count").alias("holder_count"), "crm_id"
    )


def find_ambiguous_addresses(leads: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find addresses with multiple accounts: 'shared' if ownership overlapped, else 'reused'."""
    parts = [
        addresses.select("email_normalized", "crm_id").distinct(),
        build_ownership_timeline(addresses).select("email_normalized", "holder_count"),
        leads.select("email_normalized", F.lit(1).alias("lead")),
    ]
    peak_owners = coalesce_zero(F.max("holder_count"))
    return (
        union_by_name(parts)
        .groupBy("email_normalized")
        .agg(
            F.count("crm_id").alias("account_count"),
            peak_owners.alias("peak_accounts"),
            F.when(peak_owners > 1, "shared").otherwise("reused").alias("kind"),
            F.count("lead").alias("lead_count"),
        )
        .filter(F.col("account_count") > 1)
    )
