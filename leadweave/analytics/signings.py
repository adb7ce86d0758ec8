"""Conversion metrics based on contract signings rather than lead cohorts.

Contracts are pre-aggregated per lead before joining lead attributes, so a lead with many contracts
does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.dates import month_start
from leadweave.functions.numbers import sum_where
from leadweave.functions.statuses import is_active, is_conversion
from leadweave.functions.text import label_or_unknown
from leadweave.models.attribution import select_matched_lead_attributes
from leadweave.operators.asof import running_daily_window


def summarize_signings_by_month(attribution: DataFrame, leads: DataFrame) -> DataFrame:
    """Sum conversions and active premium by signing month. The running total skips null months."""
    measures = {
        "conversion_count": F.count("*"),
        "active_premium": sum_where(is_active(), "premium"),
        "negative_premium": sum_where(is_active() & (F.col("premium") < 0), "premium"),
    }
    per_lead = (
        attribution.filter(is_conversion())
        .groupBy("matched_lead_id", month_start("signed_date").alias("signed_month"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    per_month = (
        per_lead.join(
            select_matched_lead_attributes(leads, "vertical", "source"),
            "matched_lead_id",
            "left",
        )
        .groupBy(
            "signed_month",
            F.col("matched_lead_id").isNotNull().alias("is_attributed"),
            label_or_unknown("vertical"),
            label_or_unknown("source"),
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    # The null month sorts first and is excluded from the sum, so its running total is null.
    dated_premium = F.when(F.col("signed_month").isNotNull(), F.col("active_premium"))
    running_window = running_daily_window(
        ["is_attributed", "vertical", "source"], "signed_month"
    )
    return per_month.withColumn(
        "running_active_premium", F.sum(dated_premium).over(running_window)
    )


def compute_lag_distribution(attribution: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute exact statistics for days from lead to signing, per vertical and match method.

    ``percentile`` stores one counter per distinct value, so the date range bounds its memory use.
    """
    days = F.col("days_to_conversion")
    weight = F.col("count")
    return (
        attribution.filter(is_conversion())
        .groupBy("matched_lead_id", "match_method", days)
        .count()
        .join(select_matched_lead_attributes(leads, "vertical"), "matched_lead_id")
        .groupBy(label_or_unknown("vertical"), "match_method")
        .agg(
            F.sum(weight).alias("conversion_count"),
            (F.sum(days * weight) / F.sum(weight)).alias("mean_days"),
            F.percentile(days, 0.5, weight).alias("median_days"),
            F.percentile(days, 0.9, weight).alias("p90_days"),
            F.max(days).alias("max_days"),
        )
    )
