"""Data-quality rules. Each returns the violating rows, so an empty result is a pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.functions.statuses import has_accepted_status
from leadweave.models.attribution import match_quality_for
from leadweave.models.scope import scoped_columns
from leadweave.operators.duplicates import repeated_keys

RATE = "conversion_rate"


def unknown_statuses(staged_conversions: DataFrame) -> DataFrame:
    """Return conversions whose status is non-null but not an accepted value."""
    invalid_df = staged_conversions.filter(~has_accepted_status())
    return invalid_df.select(
        *scoped_columns(invalid_df, "conversion_id", "status_raw", "status")
    )


def unparsed_lead_dates(staged_leads: DataFrame) -> DataFrame:
    """Return non-null lead creation dates that failed to parse."""
    return _find_unparsed_values(staged_leads, "lead_id", "created_at", "created_date")


def unparsed_signing_dates(staged_conversions: DataFrame) -> DataFrame:
    """Return non-null signing dates that failed to parse."""
    return _find_unparsed_values(
        staged_conversions, "conversion_id", "signed_date", "signed_date"
    )


def unparsed_premiums(staged_conversions: DataFrame) -> DataFrame:
    """Return non-null premiums that failed to parse."""
    return _find_unparsed_values(
        staged_conversions, "conversion_id", "premium", "premium"
    )


def leads_without_id(staged_leads: DataFrame) -> DataFrame:
    """Return the email and date of leads with a null id, which deduplication would merge."""
    missing_id_df = staged_leads.filter(F.isnull("lead_id"))
    return _select_email_and_date(missing_id_df, "created_at_raw")


def conversions_without_id(staged_conversions: DataFrame) -> DataFrame:
    """Return the email and date of conversions with a null id, which deduplication would merge."""
    missing_id_df = staged_conversions.filter(F.isnull("conversion_id"))
    return _select_email_and_date(missing_id_df, "signed_date_raw")


def repeated_grain(rows: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the grain keys that appear on more than one row."""
    return repeated_keys(rows, scoped_columns(rows, *grain))


def repeated_customers(customer_mart: DataFrame) -> DataFrame:
    """Return duplicate customer ids, ignoring the two rows that have a null id by design."""
    return repeated_grain(
        customer_mart.filter(F.isnotnull("customer_id")), ["customer_id"]
    )


def mislabelled_matches(attribution: DataFrame) -> DataFrame:
    """Return attribution rows whose match method and quality are inconsistent."""
    return attribution.filter(~has_consistent_match_labels())


def negative_counts(mart: DataFrame) -> DataFrame:
    """Return mart rows in which any count is negative."""
    return mart.filter(F.least(F.lit(0), *count_columns(mart)) < 0)


def impossible_rates(monthly_mart: DataFrame) -> DataFrame:
    """Return cohorts whose conversion rate is outside [0, 1]."""
    return monthly_mart.filter(out_of_range(RATE))


def has_consistent_match_labels() -> Column:
    """Return whether ``match_quality`` is the expected value for ``match_method``. Never null."""
    return (
        match_quality_for(F.col("match_method")) == F.col("match_quality")
    ).eqNullSafe(True)


def out_of_range(measure: str) -> Column:
    """Return whether a mart measure is negative or, for the rate, above 1. Nulls pass."""
    return ~F.col(measure).between(0, 1) if measure == RATE else F.col(measure) < 0


def count_columns(mart: DataFrame) -> list[str]:
    """Return the names of a mart's count columns."""
    return [name for name in mart.columns if name.endswith("_count")]


def _select_email_and_date(df: DataFrame, raw_date_col: str) -> DataFrame:
    return df.selectExpr(
        *scoped_columns(df), "email_raw AS email", f"{raw_date_col} AS date_raw"
    )


def _find_unparsed_values(
    df: DataFrame, id_col: str, source_col: str, parsed_col: str
) -> DataFrame:
    raw_value = F.col(f"{source_col}_raw")
    return df.filter(raw_value.isNotNull() & F.col(parsed_col).isNull()).select(
        *scoped_columns(df),
        F.lit(source_col).alias("column_name"),
        F.col(id_col).alias("row_id"),
        raw_value.alias("raw_value"),
    )
