"""The three business-facing marts, at lead, monthly cohort and customer grain.

Contracts are always aggregated before joining to avoid fan-out and skew from hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.functions.dates import month_start
from leadweave.functions.numbers import coalesce_zero, rounded_rate
from leadweave.functions.statuses import (
    active_premium,
    is_active,
    is_conversion,
    is_pending,
)
from leadweave.functions.text import label_or_unknown
from leadweave.models.scope import scoped_columns
from leadweave.operators.rows import union_by_name
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.sources.scratch import materialize

COHORT = ("lead_month", "vertical", "source")
COHORT_COUNTS = ("lead_count", "converted_lead_count", "conversion_count")
CONTRACT_COUNTS = (
    "conversion_count",
    "active_contract_count",
    "pending_contract_count",
)


def lead_mart(
    leads: DataFrame, attribution: DataFrame, *, sifted: bool = False
) -> DataFrame:
    """Compute contract counts, active premium and first conversion date per canonical lead.

    If ``sifted``, leads are scanned twice and only those that may have contracts are shuffled.
    """
    lead_key = scoped_columns(leads, "lead_id")
    contracts = attribution.groupBy(
        *scoped_columns(leads), F.col("matched_lead_id").alias("lead_id")
    ).agg(
        *_contract_aggregates(),
        F.min(F.when(is_conversion(), F.col("signed_date"))).alias(
            "first_conversion_date"
        ),
    )
    if sifted:
        contracts = materialize(contracts)
        candidates, unmatched = split_by_bloom_filter(leads, contracts, lead_key)
        joined = union_by_name(
            [candidates.join(contracts, lead_key, "left"), unmatched]
        )
    else:
        joined = leads.join(contracts, lead_key, "left")
    return joined.select(
        *lead_key,
        F.col("email_normalized").alias("customer_id"),
        "vertical",
        "source",
        "region",
        "created_date",
        *_zero_filled("conversion_count"),
        (coalesce_zero("conversion_count") > 0).alias("has_conversion"),
        *_zero_filled(
            "active_contract_count", "pending_contract_count", "total_active_premium"
        ),
        "first_conversion_date",
        F.col("was_duplicated").alias("lead_was_duplicated"),
        F.col("has_attribute_conflict").alias("lead_has_attribute_conflict"),
    )


def monthly_mart(lead_rows: DataFrame) -> DataFrame:
    """Compute conversion rates by lead month, vertical and source from the lead mart.

    Cohorts use the lead's creation month, not the signing month, and the rate counts leads, not
    contracts, so the numerator and denominator describe the same population.
    """
    return sort_cohorts(with_conversion_rate(count_cohorts(lead_rows)))


def customer_mart(
    leads: DataFrame, conversions: DataFrame, copies: str | None = None
) -> DataFrame:
    """Aggregate lead activity and contract totals per normalized email, without using attribution.

    Null emails do not identify a customer, so those leads and contracts form two separate rows.
    The premium total is null, not 0, when there are active contracts but none has a known premium.
    ``copies`` optionally names a weight column in both inputs: the number of records per row.
    """
    weight = F.col(copies) if copies else F.lit(1)
    customer_key = [
        *scoped_columns(leads),
        F.col("email_normalized").alias("customer_id"),
    ]
    activity = leads.groupBy(*customer_key).agg(
        F.sum(weight).alias("lead_count"),
        F.min("created_date").alias("first_lead_date"),
        F.max("created_date").alias("latest_lead_date"),
    )
    contracts = conversions.groupBy(*customer_key).agg(*_contract_aggregates(weight))
    has_active = coalesce_zero("active_contract_count") > 0
    premium = F.when(has_active, F.col("total_active_premium")).otherwise(0.0)
    return activity.join(
        contracts, scoped_columns(leads, "customer_id"), "full"
    ).select(
        *scoped_columns(leads, "customer_id"),
        *_zero_filled("lead_count", *CONTRACT_COUNTS),
        premium.alias("total_active_premium"),
        has_active.alias("has_active_contract"),
        "first_lead_date",
        "latest_lead_date",
    )


def with_cohort(leads: DataFrame) -> DataFrame:
    """Add ``lead_month`` and replace a missing vertical or source with 'unknown'."""
    return leads.withColumns(
        {
            "lead_month": month_start("created_date"),
            "vertical": label_or_unknown("vertical"),
            "source": label_or_unknown("source"),
        }
    )


def cohort_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``COHORT_COUNTS`` from lead mart rows."""
    return [
        F.count("*").alias("lead_count"),
        F.count_if("has_conversion").alias("converted_lead_count"),
        F.sum("conversion_count").alias("conversion_count"),
    ]


def count_cohorts(lead_rows: DataFrame) -> DataFrame:
    """Compute ``COHORT_COUNTS`` from lead mart rows. Counts are additive over disjoint leads."""
    return (
        with_cohort(lead_rows)
        .groupBy(*scoped_columns(lead_rows, *COHORT))
        .agg(*cohort_aggregates())
    )


def sum_cohorts(*counts: DataFrame) -> DataFrame:
    """Sum counts or deltas per cohort, dropping cohorts with no remaining leads."""
    totals = [F.sum(name).alias(name) for name in COHORT_COUNTS]
    return (
        union_by_name(counts)
        .groupBy(*COHORT)
        .agg(*totals)
        .filter(F.col("lead_count") > 0)
    )


def with_conversion_rate(counts: DataFrame) -> DataFrame:
    """Add ``conversion_rate`` to cohort counts."""
    rate = rounded_rate(F.col("converted_lead_count"), F.col("lead_count"))
    return counts.withColumn("conversion_rate", rate)


def sort_cohorts(cohorts: DataFrame) -> DataFrame:
    """Sort by month, vertical and source, with nulls last."""
    return cohorts.orderBy(*[F.asc_nulls_last(name) for name in COHORT])


def _contract_aggregates(weight: Column | int = 1) -> list[Column]:
    conditions = zip(CONTRACT_COUNTS, [is_conversion(), is_active(), is_pending()])
    return [
        *[
            F.sum(F.when(cond, weight).otherwise(0)).alias(name)
            for name, cond in conditions
        ],
        F.sum(active_premium() * weight).alias("total_active_premium"),
    ]


def _zero_filled(*columns: str) -> list[Column]:
    return [coalesce_zero(name).alias(name) for name in columns]
