"""Detect likely duplicates that deduplication by id misses because each copy has its own id.

A matching email only suggests a duplicate if it belongs to one person, so each record gets an
``address_kind``: 'missing' if the email is null or has no ``@``, 'shared' if it is on more records
than is plausible for one person (e.g. a placeholder or broker address), and otherwise 'personal'.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadweave.functions.dates import days_between, month_start
from leadweave.functions.statuses import is_active, is_conversion
from leadweave.functions.text import label_or_unknown
from leadweave.operators.asof import running_daily_window
from leadweave.operators.duplicates import RECORD_COUNT, key_counts
from leadweave.operators.joins import lookup_join


def find_duplicate_contracts(
    conversions: DataFrame, max_gap_days: int, max_per_person: int
) -> DataFrame:
    """Find groups of deduplicated conversions with the same email and positive premium in cents.

    In a group, consecutive signing dates are at most ``max_gap_days`` apart, or all are null.
    ``surplus_active_premium`` is the amount the marts overstate if a group is really one contract.
    It is null unless the email is personal, because different people's premiums can match by chance.
    """
    match_keys = ["email_normalized", "address_kind", "premium"]
    daily_counts = (
        _with_address_kind(conversions, "email_normalized", max_per_person)
        .withColumn("premium", F.round(F.col("premium") * 100) / 100)
        .filter(
            is_conversion() & (F.col("premium") > 0) & F.isnotnull("email_normalized")
        )
        .groupBy(*match_keys, F.col("signed_date").alias("day"))
        .agg(
            F.count("*").alias("conversions"),
            F.count_if(is_active()).alias("active"),
            F.min("conversion_id").alias("first_id"),
            F.max("conversion_id").alias("last_id"),
        )
    )
    surplus_premium = F.greatest(F.sum("active") - 1, F.lit(0)) * F.col("premium")
    return (
        _with_session_start(daily_counts, match_keys, max_gap_days)
        .groupBy(*match_keys, F.col("opened").alias("first_signed_date"))
        .agg(
            F.sum("conversions").alias("conversion_count"),
            F.min("first_id").alias("first_conversion_id"),
            F.max("last_id").alias("last_conversion_id"),
            days_between(F.min("day"), F.max("day")).alias("days_apart"),
            F.when(_is_personal(), surplus_premium).alias("surplus_active_premium"),
        )
        .filter(F.col("conversion_count") > 1)
    )


def enquiry_rates(
    lead_mart: DataFrame, max_gap_days: int, max_per_person: int
) -> DataFrame:
    """Compute conversion rates per lead and per enquiry by start month, vertical and address kind.

    A customer comparing offers creates several leads but signs once, which lowers the rate per lead.
    An enquiry is a session of one person's leads in one vertical, with gaps of at most
    ``max_gap_days``. Leads without a personal email or a date form no enquiries and are counted in
    their own month.
    """
    session_keys = ["customer_id", "address_kind", "vertical"]
    daily_counts = (
        _with_address_kind(lead_mart, "customer_id", max_per_person)
        .withColumn("vertical", label_or_unknown("vertical"))
        .groupBy(*session_keys, F.col("created_date").alias("day"))
        .agg(
            F.count("*").alias("leads"), F.count_if("has_conversion").alias("converted")
        )
    )
    sessions = (
        _with_session_start(daily_counts, session_keys, max_gap_days)
        .withColumn(
            "opened", F.when(_is_personal(), F.col("opened")).otherwise(F.col("day"))
        )
        .groupBy(*session_keys, "opened")
        .agg(F.sum("leads").alias("leads"), F.sum("converted").alias("converted"))
    )
    is_enquiry = _is_personal() & F.isnotnull("opened")
    month = month_start("opened").alias("enquiry_month")
    return sessions.groupBy(month, "vertical", "address_kind").agg(
        F.sum("leads").alias("lead_count"),
        F.sum(F.when(is_enquiry, 1)).alias("enquiry_count"),
        (F.sum("converted") / F.sum("leads")).alias("rate_per_lead"),
        F.avg(F.when(is_enquiry, F.signum("converted"))).alias("rate_per_enquiry"),
    )


def _is_personal() -> Column:
    return F.col("address_kind") == "personal"


def _with_address_kind(df: DataFrame, email_col: str, max_per_person: int) -> DataFrame:
    shared_emails = key_counts(df, [email_col]).filter(
        F.col(RECORD_COUNT) > max_per_person
    )
    valid_email_kind = F.when(F.isnull(RECORD_COUNT), "personal").otherwise("shared")
    kind = F.when(F.col(email_col).contains("@"), valid_email_kind).otherwise("missing")
    return lookup_join(df, shared_emails, [email_col]).withColumn("address_kind", kind)


def _with_session_start(
    daily_df: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Sessionize rows aggregated by key and day, adding the session start date as ``opened``."""
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy(*keys).orderBy("day")))
    with_starts = daily_df.withColumn(
        "opened", F.when(gap.isNull() | (gap > max_gap_days), F.col("day"))
    )
    return with_starts.withColumn(
        "opened", F.max("opened").over(running_daily_window(keys))
    )
