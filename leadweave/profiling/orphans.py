"""Reports on orphan conversions, whose lead id is null or matches no lead. Inputs are staged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero, sum_where
from leadweave.operators.asof import asof_total
from leadweave.operators.duplicates import RECORD_COUNT, key_counts
from leadweave.operators.joins import flag_existing, join_many_to_many, lookup_join
from leadweave.operators.rows import repeat_rows, union_by_name
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.sources.scratch import materialize

_ORPHAN_CASE_KEY = ("conversion_id", "email_normalized", "signed_date")


def lead_id_coverage(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row counting the conversions whose lead id is missing, dangling or valid."""
    lead_ids = leads.select("lead_id").distinct().withColumn("known", F.lit(True))
    is_missing = F.col("lead_id").isNull()
    is_valid = F.col("known").isNotNull()
    return (
        key_counts(conversions, ["lead_id"])
        .join(lead_ids, "lead_id", "left")
        .agg(
            sum_where(is_missing, RECORD_COUNT).alias("missing_count"),
            sum_where(~is_missing & ~is_valid, RECORD_COUNT).alias("dangling_count"),
            sum_where(is_valid, RECORD_COUNT).alias("valid_count"),
        )
    )


def find_orphans(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the conversions whose lead id is null or matches no lead."""
    return lookup_join(
        conversions, leads.select("lead_id").distinct(), ["lead_id"], "anti"
    )


def orphan_emails(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each orphan's raw values and whether any lead has its email for fallback matching."""
    orphans = find_orphans(leads, conversions).select(
        "conversion_id",
        "lead_id",
        F.col("email_raw").alias("email"),
        "email_normalized",
        F.col("signed_date_raw").alias("signed_date"),
    )
    orphans = materialize(orphans)
    return flag_existing(
        orphans,
        _prefilter_leads_by_email(leads, orphans),
        "email_normalized",
        "email_exists_in_leads",
    )


def orphan_cases(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Group orphans by id, email and date, and count lead rows with that email as of that date."""
    cases = materialize(key_counts(find_orphans(leads, conversions), _ORPHAN_CASE_KEY))
    daily_counts = (
        _prefilter_leads_by_email(leads, cases)
        .groupBy("email_normalized", F.col("created_date").alias("day"))
        .agg(F.count("*").alias("prior_lead_count"))
    )
    with_prior_counts = asof_total(
        cases,
        daily_counts,
        ["email_normalized"],
        "signed_date",
        "conversion_id",
        "prior_lead_count",
    )
    return with_prior_counts.withColumn(
        "prior_lead_count", coalesce_zero("prior_lead_count")
    )


def prior_lead_counts(cases: DataFrame) -> DataFrame:
    """Expand the output of :func:`orphan_cases` back to one row per orphan."""
    return repeat_rows(cases, RECORD_COUNT)


def later_leads(leads: DataFrame, cases: DataFrame) -> DataFrame:
    """Left join :func:`orphan_cases` with a signing date but no prior lead to leads on email."""
    unresolved = materialize(
        cases.filter(
            (F.col("prior_lead_count") == 0) & F.col("signed_date").isNotNull()
        )
    ).select(*_ORPHAN_CASE_KEY)
    emails = unresolved.select("email_normalized").distinct()
    candidates = _prefilter_leads_by_email(leads, unresolved).select(
        "email_normalized", "lead_id", "created_date"
    )
    matching_leads = materialize(
        lookup_join(candidates, emails, ["email_normalized"], "semi")
    )
    matched_emails = matching_leads.select("email_normalized").distinct()
    matched = join_many_to_many(unresolved, matching_leads, ["email_normalized"])
    unmatched = lookup_join(unresolved, matched_emails, ["email_normalized"], "anti")
    combined = union_by_name([matched.withColumn("lead_found", F.lit(True)), unmatched])
    return combined.fillna(False).select(
        *_ORPHAN_CASE_KEY, "lead_found", "lead_id", "created_date"
    )


def _prefilter_leads_by_email(leads: DataFrame, orphans: DataFrame) -> DataFrame:
    """Prefilter leads with a Bloom filter on orphan emails. May include false positives."""
    return split_by_bloom_filter(leads, orphans, ["email_normalized"]).possible
