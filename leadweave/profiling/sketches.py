"""Approximate statistics from fixed-size sketches, which avoid shuffling entire columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.dates import month_start
from leadweave.functions.text import label_or_unknown

# 2^14 registers give a standard error of about 0.8% in at most 16 KB.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 1_000


def customer_sketches(staged_leads: DataFrame) -> DataFrame:
    """Return the exact row count and a mergeable HyperLogLog email sketch per month and source."""
    # Hash emails first: the sketch ignores empty strings, which count as a customer here.
    sketch = F.hll_sketch_agg(F.xxhash64("email_normalized"), _HLL_PRECISION)
    return (
        staged_leads.filter(F.col("email_raw").isNotNull())
        .groupBy(
            month_start("created_date").alias("lead_month"), label_or_unknown("source")
        )
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Merge :func:`customer_sketches` across loads into distinct count estimates with totals."""
    levels = F.lit(["month_source", "month", "source", "total"])
    return (
        sketches.cube("lead_month", "source")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
        .select("level", "lead_month", "source", "row_count", "customer_estimate")
    )


def estimate_premium_quantiles(
    staged_conversions: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate premium percentiles per status and signing month, with at most 0.1% rank error."""
    estimates = F.percentile_approx(
        "premium", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    group_keys = ["status", "signed_month"]
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        staged_conversions.withColumn("signed_month", month_start("signed_date"))
        .groupBy(*group_keys)
        .agg(F.count("premium").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("percent", "premium_estimate"))
        .select(*group_keys, "percent", "value_count", "premium_estimate")
    )


def frequent_emails(staged: DataFrame, share: float = 0.002) -> DataFrame:
    """Return emails making up at least ``share`` of non-null emails, with counts and the total.

    The first pass builds a Misra-Gries summary of at most ``2 / share`` candidates, with no false
    negatives. The second pass counts those candidates exactly. Other emails are never shuffled.
    """
    email = F.col("email_normalized")
    emails = staged.filter(F.col("email_raw").isNotNull()).select(email)
    candidates = (
        emails.freqItems(["email_normalized"], share / 2)
        .toDF("suspects")
        .select(F.explode("suspects").alias("suspect"))
    )
    return (
        emails.join(F.broadcast(candidates), email == F.col("suspect"), "semi")
        .groupBy(email)
        .agg(F.count("*").alias("count_estimate"))
        .withColumn("email_rows", emails.agg(F.count("*")).scalar())
        .filter(F.col("count_estimate") / F.col("email_rows") >= share)
    )
