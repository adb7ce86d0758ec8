"""Business analytics jobs that run on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from leadweave.analytics import channels, cohorts, matching, signings
from leadweave.analytics.lineage import trace_attribution
from leadweave.models.catalog import RESOLVED, Models
from leadweave.sources.tables import read_table


def match_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directly matched, email-matched and unmatched conversions by signing month."""
    return matching.compute_match_method_shares(
        Models.read(spark, data_dir)["conversion_attribution"]
    )


def match_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why direct matching failed and, if unmatched, why the email fallback also failed."""
    models = Models.read(spark, data_dir).keep(*RESOLVED)
    return matching.diagnose_match_failures(
        models["conversion_attribution"], models["leads_canonical"]
    )


def fallback_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how ambiguous each email fallback match was."""
    models = Models.read(spark, data_dir).keep(*RESOLVED)
    return matching.summarize_fallback_candidates(
        models["conversion_attribution"], models["leads_canonical"]
    )


def attribution_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attribution with no email fallback and 30-, 60-, 90-day and unlimited lookbacks."""
    models = Models.read(spark, data_dir)
    return matching.compute_window_sensitivity(
        models["conversion_attribution"], models["leads_canonical"]
    )


def trace_attribution_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every conversion and its lead back to their source files and line numbers."""
    return trace_attribution(read_table(spark, data_dir, "export_lines"))


def kpi_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's rate under alternative conversion definitions."""
    return cohorts.compare_rate_definitions(_read_lead_mart(spark, data_dir))


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion metrics and distinct customers for every subtotal of the monthly mart."""
    models = Models.read(spark, data_dir).keep_intermediate()
    return cohorts.compute_subtotals(models["mart_lead_conversion"])


def cohort_conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's cumulative conversion rate by age in months."""
    return cohorts.compute_conversion_curve(_read_lead_mart(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers by active premium in each vertical and region."""
    return cohorts.get_top_customers(_read_lead_mart(spark, data_dir))


def signed_month_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and active premium by signing month, with a running total."""
    models = Models.read(spark, data_dir)
    return signings.summarize_signings_by_month(
        models["conversion_attribution"], models["leads_canonical"]
    )


def days_to_conversion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of days from lead to signing, by vertical and match method."""
    models = Models.read(spark, data_dir)
    return signings.compute_lag_distribution(
        models["conversion_attribution"], models["leads_canonical"]
    )


def multi_touch_source_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear conversion attribution by marketing source."""
    models = Models.read(spark, data_dir)
    return channels.attribute_conversions_to_sources(
        models["leads_canonical"], models["conversions_deduplicated"]
    )


def source_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from customer journeys the share of conversions lost by removing each source."""
    return channels.compute_removal_effects(_read_lead_mart(spark, data_dir))


def _read_lead_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.read(spark, data_dir)["mart_lead_conversion"]
