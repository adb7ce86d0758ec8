"""Profiling jobs for the raw tables, run individually or as a batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadweave.models.jobs import stg_conversions, stg_leads
from leadweave.models.staging import stage_conversions, stage_leads
from leadweave.operators.rows import union_by_name, union_with_label
from leadweave.profiling import columns, orphans, pairs, premiums, sketches
from leadweave.profiling.column_types import infer_column_types
from leadweave.profiling.conflicts import conflicting_values
from leadweave.profiling.findings import count_findings
from leadweave.session import run_concurrently
from leadweave.sources.exports import read_lines
from leadweave.sources.tables import read_table, read_tables
from leadweave.sources.warehouse import Warehouse


def profile_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profiling reports for both raw tables in one commit and return the overview."""
    reports = (
        source_overview,
        profile_null_counts,
        category_value_counts,
        date_format_counts,
        duplicate_lead_rows,
        duplicate_conversion_rows,
        foreign_key_coverage,
        orphan_conversions,
        orphan_prior_lead_counts,
        unresolved_orphan_leads,
        email_agreement_counts,
        email_mismatch_pairs,
        join_fanout,
        fanout_details,
        premium_text_shapes,
        premium_summary,
    )
    report_dfs = run_concurrently(
        spark, [partial(report, spark, data_dir) for report in reports]
    )
    flagged = premiums.flag_negative_premiums(stg_conversions(spark, data_dir))
    stored = Warehouse(spark, output_dir).store(
        **{report.__name__: df for report, df in zip(reports, report_dfs)},
        negative_premiums=premiums.negative_premium_rows(flagged),
    )
    return stored["source_overview"]


def source_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw table's shape, duplicate rows and ids, distinct emails and date range."""
    leads, conversions = _raw(spark, data_dir)
    return _per_table(
        columns.profile_table(leads, "lead_id", "created_at"),
        columns.profile_table(conversions, "conversion_id", "signed_date"),
    )


def profile_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and severity of each of the thirteen known data quality issues."""
    return count_findings(*_staged(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of both raw tables."""
    return _per_table(*map(columns.null_counts, _raw(spark, data_dir)))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value of vertical, source, region and status, most frequent first."""
    leads, conversions = _raw(spark, data_dir)
    counts = [
        columns.value_counts(leads, ["vertical", "source", "region"]),
        columns.value_counts(conversions, ["status"]),
    ]
    return union_by_name(counts).orderBy(
        "column_name", F.desc("row_count"), F.asc_nulls_last("value")
    )


def date_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by date format in both raw tables."""
    leads, conversions = _raw(spark, data_dir)
    return _per_table(
        columns.count_date_formats(leads, "created_at"),
        columns.count_date_formats(conversions, "signed_date"),
    )


def duplicate_lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw records with a duplicate lead id."""
    return columns.find_duplicate_id_rows(
        read_table(spark, data_dir, "leads"), "lead_id"
    )


def duplicate_conversion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw records with a duplicate conversion id and each id's distinct version count."""
    return columns.find_duplicate_id_versions(
        read_table(spark, data_dir, "conversions"), "conversion_id"
    )


def lead_conflict_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting lead attribute values for source owners to resolve."""
    return conflicting_values(read_table(spark, data_dir, "leads"))


def premium_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw premiums by format pattern and show which formats can be parsed."""
    return premiums.profile_premium_formats(stg_conversions(spark, data_dir))


def premium_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, quartiles and range of parsed premiums."""
    return premiums.numeric_summary(stg_conversions(spark, data_dir), "premium")


def negative_premiums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all staged conversions with a negative-premium flag and return the flagged rows."""
    flagged = premiums.flag_negative_premiums(stg_conversions(spark, data_dir))
    stored = Warehouse(spark, output_dir).store(flagged_conversions=flagged)
    return premiums.negative_premium_rows(stored["flagged_conversions"])


def foreign_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conversions whose lead id is missing, dangling or valid."""
    return orphans.lead_id_coverage(*_raw(spark, data_dir))


def orphan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conversions without a valid lead id and flag whether their email matches any lead."""
    return orphans.orphan_emails(*_staged(spark, data_dir))


def orphan_prior_lead_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads with the same email created on or before each orphan's signing date."""
    return orphans.prior_lead_counts(orphans.orphan_cases(*_staged(spark, data_dir)))


def unresolved_orphan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List leads with a matching email for orphan conversions that have no prior lead."""
    leads, conversions = _staged(spark, data_dir)
    return orphans.later_leads(leads, orphans.orphan_cases(leads, conversions))


def email_agreement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a conversion and its referenced lead have the same email."""
    return pairs.email_agreement(*_staged(spark, data_dir))


def email_mismatch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conversions whose email does not match that of the referenced lead."""
    return pairs.email_mismatches(*_staged(spark, data_dir))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the conversions that a naive join on lead id would count more than once."""
    return pairs.fanout(*_raw(spark, data_dir))


def fanout_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw conversion and lead records that cause join fan-out."""
    return pairs.fanout_records(*_raw(spark, data_dir))


def infer_csv_column_types(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all its values to detect schema drift."""
    return infer_column_types(read_lines(spark, [csv_dir]))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable HyperLogLog sketches and estimate distinct customers by month and source."""
    sketch_df = sketches.customer_sketches(stg_leads(spark, data_dir))
    stored = Warehouse(spark, output_dir).store(customer_sketches=sketch_df)
    return sketches.estimate_customers(stored["customer_sketches"])


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate premium quartiles and tail percentiles per status and signing month."""
    return sketches.estimate_premium_quantiles(stg_conversions(spark, data_dir))


def approx_frequent_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent emails in the raw tables, such as placeholder and broker addresses."""
    return _per_table(*map(sketches.frequent_emails, _staged(spark, data_dir)))


def _raw(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "leads", "conversions")


def _staged(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    leads, conversions = _raw(spark, data_dir)
    return [stage_leads(leads), stage_conversions(conversions)]


def _per_table(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    return union_with_label("table_name", {"leads": leads, "conversions": conversions})
