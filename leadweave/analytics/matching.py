"""Match quality diagnostics and sensitivity analysis for the attribution rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadweave.functions.dates import month_start
from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.statuses import is_conversion
from leadweave.models.attribution import DIRECT, FALLBACK, UNMATCHED, matchable_leads
from leadweave.operators.asof import running_daily_window
from leadweave.operators.joins import flag_existing, lookup_join
from leadweave.operators.rows import union_by_name, top_per_key
from leadweave.sources.scratch import materialize


def compute_match_method_shares(attribution: DataFrame) -> DataFrame:
    """Compute conversion count, share and mean lag per signing month and match method."""
    month_total = F.sum("row_count").over(Window.partitionBy("signed_month"))
    return (
        attribution.groupBy(
            month_start("signed_date").alias("signed_month"), "match_method"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg("days_to_conversion").alias("mean_days"),
        )
        .withColumn("month_share", F.col("row_count") / month_total)
        .select("signed_month", "match_method", "row_count", "month_share", "mean_days")
    )


def diagnose_match_failures(attribution: DataFrame, leads: DataFrame) -> DataFrame:
    """Return each method's first failure reason for conversions without a direct match."""
    method, email, signed_date = map(
        F.col, ("match_method", "email_normalized", "signed_date")
    )
    failures = materialize(
        attribution.filter(
            F.col("conversion_id").isNotNull() & (method != DIRECT)
        ).select("conversion_id", "lead_id", method, email, signed_date)
    )
    lead_lookup = leads.select(
        "lead_id", F.struct(email, "created_date").alias("named")
    )
    lead_email = F.col("named.email_normalized")
    lead_date = F.col("named.created_date")
    direct_failure = (
        F.when(F.isnull("lead_id"), "no_lead_id")
        .when(F.isnull("named"), "unknown_lead")
        .when(email.isNull() | lead_email.isNull(), "email_missing")
        .when(email != lead_email, "email_differs")
        .when(signed_date.isNull() | lead_date.isNull(), "date_missing")
        .otherwise("lead_later")
    )
    fallback_failure = (
        F.when(email.isNull(), "no_email")
        .when(signed_date.isNull(), "no_date")
        .when(~F.col("email_known"), "unknown_email")
        .otherwise("no_prior_lead")
    )
    joined = lookup_join(failures, lead_lookup, ["lead_id"])
    return flag_existing(joined, leads, "email_normalized", "email_known").select(
        "conversion_id",
        method,
        direct_failure.alias("direct_failure"),
        F.when(method == UNMATCHED, fallback_failure).alias("fallback_failure"),
    )


def summarize_fallback_candidates(
    attribution: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return candidate, same-day tie and source counts and the runner-up per email fallback match.

    The matched lead is the latest as of the signing date, so the candidates are all leads with
    that email up to the matched lead's date. The statistics are therefore computed once per email
    and day rather than per conversion.
    """
    matches = materialize(
        attribution.filter(F.col("match_method") == FALLBACK).select(
            "conversion_id", "matched_lead_id", "email_normalized"
        )
    )
    emails = matches.select("email_normalized").distinct()
    candidates = matchable_leads(leads).select(
        "email_normalized", "day", "lead_id", "source"
    )
    stats = _summarize_candidates_by_day(
        materialize(lookup_join(candidates, emails, ["email_normalized"], "semi"))
    )
    return lookup_join(
        matches.drop("email_normalized"), stats, ["matched_lead_id"], "inner"
    )


def compute_window_sensitivity(
    attribution: DataFrame, leads: DataFrame, windows: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Compute match counts and conversion rate with no fallback, each lookback, and no limit."""
    is_direct = F.col("match_method") == DIRECT
    is_fallback = F.col("match_method") == FALLBACK
    fallback_conditions = {
        "direct_only": F.lit(False),
        **{
            f"days_{days}": is_fallback & (F.col("days_to_conversion") <= days)
            for days in windows
        },
        "unlimited": is_fallback,
    }
    per_lead = attribution.groupBy("matched_lead_id").agg(
        F.count("*").alias("contracts"),
        F.count_if(is_direct).alias("direct"),
        *[
            F.count_if(condition).alias(policy)
            for policy, condition in fallback_conditions.items()
        ],
        *[
            F.bool_or(is_conversion() & (is_direct | condition)).alias(
                f"{policy}_converted"
            )
            for policy, condition in fallback_conditions.items()
        ],
    )
    policies = [
        F.struct(
            F.lit(policy).alias("policy"),
            coalesce_zero(F.sum("direct")).alias("direct_count"),
            coalesce_zero(F.sum(policy)).alias("fallback_count"),
            coalesce_zero(F.sum("contracts") - F.sum("direct") - F.sum(policy)).alias(
                "unmatched_count"
            ),
            F.count_if(f"{policy}_converted").alias("converted_lead_count"),
        )
        for policy in fallback_conditions
    ]
    lead_count = leads.agg(F.count("*")).scalar()
    return (
        per_lead.agg(F.array(*policies).alias("policies"))
        .select(F.inline("policies"))
        .withColumn("conversion_rate", F.try_divide("converted_lead_count", lead_count))
    )


def _summarize_candidates_by_day(leads: DataFrame) -> DataFrame:
    """Compute cumulative candidate statistics for the top-ranked lead of each email and day."""
    keys = ["email_normalized", "day"]
    top_two = top_per_key(leads, keys, [F.desc("lead_id")], 2)
    first_seen = leads.groupBy("email_normalized", "source").agg(
        F.min("day").alias("day")
    )
    daily_stats = (
        union_by_name(
            [
                leads.select(*keys, F.lit(1).alias("lead")),
                top_two.drop("source"),
                first_seen,
            ]
        )
        .groupBy(*keys)
        .agg(
            F.count("lead").alias("tied_count"),
            F.count("source").alias("new_sources"),
            F.max("lead_id").alias("matched_lead_id"),
            F.max(F.when(F.col("position") == 2, F.col("lead_id"))).alias(
                "second_of_day"
            ),
        )
    )
    running_window = running_daily_window(["email_normalized"])
    lag_window = Window.partitionBy("email_normalized").orderBy("day")
    runner_up = F.coalesce("second_of_day", F.lag("matched_lead_id").over(lag_window))
    return daily_stats.select(
        "matched_lead_id",
        F.sum("tied_count").over(running_window).alias("candidate_count"),
        "tied_count",
        F.sum("new_sources").over(running_window).alias("source_count"),
        runner_up.alias("runner_up_lead_id"),
    )
