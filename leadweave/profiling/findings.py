"""Counts of known data quality issues in the source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.functions.dates import ISO_LAYOUT, date_layout
from leadweave.functions.numbers import coalesce_zero, sum_where
from leadweave.operators.duplicates import RECORD_COUNT, key_counts, repeated_keys
from leadweave.operators.rows import union_by_name
from leadweave.profiling.orphans import lead_id_coverage, find_orphans

# Severity reflects how much an issue distorts the marts if left unhandled.
SEVERITIES = {
    "high": (
        "missing_lead_id",
        "unknown_lead_id",
        "repeated_lead_id",
        "copied_conversion",
        "negative_premium",
        "only_future_leads",
    ),
    "medium": (
        "missing_vertical",
        "missing_premium",
        "decimal_comma",
        "untidy_email",
        "mixed_date_format",
    ),
    "low": ("missing_region", "untidy_status"),
}


def count_findings(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each ``finding`` with its ``severity`` and count of affected staged rows or ids."""
    raw_columns = [c for c in conversions.columns if c.endswith(("_id", "_raw"))]
    has_unnormalized_email = F.col("email_raw") != F.col("email_normalized")
    counts = [
        _count_by_condition(
            leads,
            missing_vertical=F.col("vertical_raw").isNull(),
            missing_region=F.col("region_raw").isNull(),
            untidy_email=has_unnormalized_email,
            mixed_date_format=_is_not_iso("created_at_raw"),
        ),
        _count_by_condition(
            conversions,
            negative_premium=F.col("premium") < 0,
            missing_premium=F.col("premium_raw").isNull(),
            decimal_comma=F.col("premium_raw").contains(","),
            untidy_email=has_unnormalized_email,
            untidy_status=F.col("status_raw") != F.col("status"),
            mixed_date_format=_is_not_iso("signed_date_raw"),
        ),
        lead_id_coverage(leads, conversions).selectExpr(
            "missing_count AS missing_lead_id", "dangling_count AS unknown_lead_id"
        ),
        repeated_keys(leads, ["lead_id"]).agg(
            F.count("lead_id").alias("repeated_lead_id")
        ),
        repeated_keys(conversions, raw_columns).agg(
            F.sum(F.col(RECORD_COUNT) - 1).alias("copied_conversion")
        ),
        _count_orphans_before_first_lead(leads, conversions),
    ]
    rows = [
        F.struct(
            F.lit(finding).alias("finding"),
            F.lit(severity).alias("severity"),
            coalesce_zero(F.sum(finding)).alias("affected"),
        )
        for severity, findings in SEVERITIES.items()
        for finding in findings
    ]
    return (
        union_by_name(counts)
        .agg(F.array(*rows).alias("findings"))
        .select(F.inline("findings"))
    )


def _count_by_condition(df: DataFrame, **conditions: Column) -> DataFrame:
    return df.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def _is_not_iso(column: str) -> Column:
    return F.col(column).isNotNull() & (date_layout(F.col(column)) != ISO_LAYOUT)


def _count_orphans_before_first_lead(
    leads: DataFrame, conversions: DataFrame
) -> DataFrame:
    first_leads = leads.groupBy("email_normalized").agg(
        F.min("created_date").alias("first_lead")
    )
    is_before_first_lead = F.col("signed_date") < F.col("first_lead")
    return (
        key_counts(
            find_orphans(leads, conversions), ["email_normalized", "signed_date"]
        )
        .join(first_leads, "email_normalized")
        .agg(sum_where(is_before_first_lead, RECORD_COUNT).alias("only_future_leads"))
    )
