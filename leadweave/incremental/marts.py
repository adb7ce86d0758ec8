"""Incremental updates to the stored monthly mart, using each batch's cohort count deltas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.incremental.cohorts import (
    update_cohort_counts,
    has_aggregate_tables,
    initialize_cohort_counts,
)
from leadweave.incremental.records import (
    apply_feed_batch,
    read_current_records,
    initialize_records,
)
from leadweave.models.marts import (
    COHORT,
    COHORT_COUNTS,
    with_conversion_rate,
    sum_cohorts,
)
from leadweave.operators.rows import union_by_name
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction

MONTHLY_MART = "mart_monthly_conversion_kpi"
MONTHLY_KPI_CHANGES = "monthly_kpi_moves"


def initialize_cohorts(
    txn: Transaction, scratch: Scratch, leads: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Store the raw history for :func:`update_cohorts`, and return its monthly mart."""
    initialize_records(txn, leads, conversions)
    return with_conversion_rate(
        sum_cohorts(initialize_cohort_counts(txn, scratch, *read_current_records(txn)))
    )


def update_cohorts(
    txn: Transaction,
    scratch: Scratch,
    lead_records: DataFrame,
    conversion_records: DataFrame,
) -> DataFrame:
    """Apply a batch from both feeds, and return the updated monthly mart without writing it."""
    if not has_aggregate_tables(txn):
        initialize_cohort_counts(txn, scratch, *read_current_records(txn))
    revisions = apply_feed_batch(txn, scratch, lead_records, conversion_records)
    return with_conversion_rate(
        sum_cohorts(txn[MONTHLY_MART], update_cohort_counts(txn, scratch, *revisions))
    )


def refresh_months(
    txn: Transaction, lead_records: DataFrame, conversion_records: DataFrame
) -> DataFrame:
    """Apply both feeds, overwrite only the changed month partitions, and return a per-cohort diff."""
    with Scratch(txn.spark) as scratch:
        old_mart = txn[MONTHLY_MART]
        new_mart = update_cohorts(txn, scratch, lead_records, conversion_records)
        txn.replace(**{MONTHLY_KPI_CHANGES: compare_cohorts(old_mart, new_mart)})
    cohort_diff = txn[MONTHLY_KPI_CHANGES]
    current_cohorts = cohort_diff.filter(F.col("change") != "removed").select(
        *old_mart.columns
    )
    write_month_partitions(
        txn, current_cohorts, months_of=cohort_diff.filter(F.col("change") != "same")
    )
    return cohort_diff


def write_month_partitions(
    txn: Transaction, mart: DataFrame, months_of: DataFrame
) -> None:
    """Overwrite the monthly mart's partition for each month in ``months_of``."""
    month = F.coalesce(F.col("lead_month").cast("string"), F.lit("undated"))
    months = [name for (name,) in months_of.select(month).distinct().collect()]
    txn.replace_parts(MONTHLY_MART, mart.filter(month.isin(months)), month, months)


def compare_cohorts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the new metrics, old count and rate, and ``change`` type of each cohort in either mart."""
    sides = [
        mart.select(*COHORT, F.struct(*COHORT_COUNTS, "conversion_rate").alias(side))
        for side, mart in (("old", old_mart), ("new", new_mart))
    ]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("same")
    )
    return (
        union_by_name(sides)
        .groupBy(*COHORT)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .select(
            *COHORT,
            *[coalesce_zero(f"new.{name}").alias(name) for name in COHORT_COUNTS],
            "new.conversion_rate",
            F.col("old.lead_count").alias("old_lead_count"),
            F.col("old.conversion_rate").alias("old_conversion_rate"),
            change_type.alias("change"),
        )
    )
