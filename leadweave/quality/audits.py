"""Audit metrics that show how close a model is to violating a rule, beyond pass or fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.statuses import active_premium, is_conversion
from leadweave.models.attribution import UNMATCHED
from leadweave.operators.duplicates import RECORD_COUNT, key_counts
from leadweave.operators.rows import union_by_name
from leadweave.quality.rules import (
    RATE,
    count_columns,
    has_consistent_match_labels,
    out_of_range,
)

PREMIUM_TOTAL = "total_active_premium"


def grain_summary(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics for the ``grain`` columns, treating nulls as equal."""
    return (
        key_counts(df, grain)
        .agg(
            coalesce_zero(F.sum(RECORD_COUNT)).alias("row_count"),
            F.count("*").alias("key_count"),
            F.count_if(F.col(RECORD_COUNT) > 1).alias("repeated_keys"),
            coalesce_zero(F.max(RECORD_COUNT)).alias("largest_group"),
        )
        .withColumn("is_unique", F.col("repeated_keys") == 0)
    )


def match_label_summary(attribution: DataFrame) -> DataFrame:
    """Return attribution counts per match method and quality, and whether the pair is allowed."""
    return attribution.groupBy("match_method", "match_quality").agg(
        has_consistent_match_labels().alias("allowed"),
        F.count("*").alias("row_count"),
        F.count("matched_lead_id").alias("with_lead"),
        F.count_if(F.col("matched_lead_id") == F.col("lead_id")).alias(
            "with_claimed_lead"
        ),
        F.count("days_to_conversion").alias("with_days"),
    )


def range_summary(mart: DataFrame) -> DataFrame:
    """Return min, max, violation and null counts for each count, rate and premium total column."""
    measures = [
        *count_columns(mart),
        *[c for c in (PREMIUM_TOTAL, RATE) if c in mart.columns],
    ]
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.min(name).cast("double").alias("minimum"),
            F.max(name).cast("double").alias("maximum"),
            F.count_if(out_of_range(name)).alias("violations"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name in measures
    ]
    return mart.agg(F.array(*summaries).alias("measures")).select(F.inline("measures"))


def reconcile_marts(
    customer_mart: DataFrame, lead_mart: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Return customers whose conversion counts differ between the marts, with unmatched totals.

    The lead mart excludes conversions with no matched lead, so those should explain any difference.
    """
    unmatched = attribution.filter(
        (F.col("match_method") == UNMATCHED) & is_conversion()
    )
    metrics = union_by_name(
        [
            customer_mart.selectExpr(
                "customer_id", "conversion_count AS customer_conversions"
            ),
            lead_mart.selectExpr("customer_id", "conversion_count AS lead_conversions"),
            unmatched.select(
                F.col("email_normalized").alias("customer_id"),
                F.lit(1).alias("unmatched_conversions"),
                active_premium().alias("unmatched_active_premium"),
            ),
        ]
    )
    return (
        metrics.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in metrics.columns[1:]])
        .filter(F.col("customer_conversions") != F.col("lead_conversions"))
    )
