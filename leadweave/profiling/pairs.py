"""Profile the pairs that a naive join of staged conversions and leads on lead id would produce.

Duplicate keys on either side cause fan-out. When only the number of pairs is needed, per-key counts
are multiplied instead of materializing the pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import sum_where
from leadweave.operators.duplicates import RECORD_COUNT, key_counts
from leadweave.operators.joins import join_many_to_many, lookup_join
from leadweave.operators.rows import repeat_rows, union_with_label
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.sources.scratch import materialize


def email_agreement(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count the pairs with matching and mismatched emails. Nulls count as mismatches."""
    group_keys = ["lead_id", "email_normalized"]
    leads = _prefilter_referenced_leads(leads, conversions)
    sides = {
        "lead": leads.select(*group_keys),
        "conversion": conversions.select(*group_keys),
    }
    counts_by_email = (
        union_with_label("side", sides)
        .filter(F.col("lead_id").isNotNull())
        .groupBy(*group_keys)
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
        .withColumn("pairs", F.col("lead") * F.col("conversion"))
    )
    counts_by_id = counts_by_email.groupBy("lead_id").agg(
        (F.sum("lead") * F.sum("conversion")).alias("pairs"),
        sum_where(F.col("email_normalized").isNotNull(), "pairs").alias("agreeing"),
    )
    return (
        counts_by_id.agg(
            F.sum("pairs").alias("pairs"), F.sum("agreeing").alias("agreeing")
        )
        .selectExpr("stack(2, true, agreeing, false, pairs - agreeing)")
        .toDF("email_agrees", "pair_count")
        .filter(F.col("pair_count") > 0)
    )


def email_mismatches(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return one row per pair whose emails differ or are null.

    Leads are pre-aggregated by id and email, so a conversion is compared once per distinct email.
    """
    email = F.col("email_normalized")
    lead_refs = conversions.select(
        "conversion_id", "lead_id", email.alias("conversion_email")
    )
    lead_emails = _prefilter_referenced_leads(leads, conversions).select(
        "lead_id", email.alias("lead_email")
    )
    emails_match = (F.col("conversion_email") == F.col("lead_email")).eqNullSafe(True)
    email_counts = materialize(key_counts(lead_emails, lead_emails.columns))
    mismatches = join_many_to_many(lead_refs, email_counts, ["lead_id"]).filter(
        ~emails_match
    )
    return repeat_rows(mismatches, RECORD_COUNT).select(
        *lead_refs.columns, "lead_email"
    )


def fanout(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the conversion ids that the join would count more than once, with pair counts."""
    lead_refs = conversions.select("conversion_id", "lead_id").dropna()
    return (
        lookup_join(lead_refs, key_counts(leads, ["lead_id"]), ["lead_id"], "inner")
        .groupBy("conversion_id")
        .agg(
            F.sum(RECORD_COUNT).alias("pair_count"),
            F.count("*").alias("conversion_rows"),
        )
        .filter(F.col("pair_count") > 1)
    )


def fanout_records(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the raw conversion rows and referenced lead rows for each id from :func:`fanout`."""
    fanout_ids = materialize(fanout(leads, conversions).select("conversion_id"))
    candidates = split_by_bloom_filter(
        conversions, fanout_ids, ["conversion_id"]
    ).possible
    fanout_conversions = materialize(
        lookup_join(candidates, fanout_ids, ["conversion_id"], "semi")
    )
    lead_refs = fanout_conversions.select("conversion_id", "lead_id").distinct()
    fanout_leads = join_many_to_many(
        lead_refs, _prefilter_referenced_leads(leads, fanout_conversions), ["lead_id"]
    )
    records = union_with_label(
        "side", {"conversion": fanout_conversions, "lead": fanout_leads}
    )
    return records.select("conversion_id", *records.drop("conversion_id").columns)


def _prefilter_referenced_leads(leads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Prefilter leads with a Bloom filter on referenced lead ids. May include false positives."""
    return split_by_bloom_filter(leads, conversions, ["lead_id"]).possible
