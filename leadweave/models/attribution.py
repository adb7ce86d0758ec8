"""Attribute each signed contract to its originating lead."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.functions.dates import days_between
from leadweave.models.scope import scoped_columns
from leadweave.operators.asof import running_daily_window
from leadweave.operators.joins import (
    find_hot_keys,
    lookup_join,
    replicate_across_salts,
    assign_salt,
)
from leadweave.operators.rows import union_by_name
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.sources.scratch import materialize

# Match methods and their corresponding match quality.
DIRECT = "lead_id"
FALLBACK = "email_temporal"
UNMATCHED = "unmatched"
MATCH_QUALITY = {DIRECT: "high", FALLBACK: "medium", UNMATCHED: "none"}

MATCH_COLUMNS = (
    "matched_lead_id",
    "match_method",
    "match_quality",
    "days_to_conversion",
)


def attribute_conversions(
    conversions: DataFrame, leads: DataFrame, *, sifted: bool = False
) -> DataFrame:
    """Match each cleaned conversion to at most one canonical lead with the same email.

    Adds the ``MATCH_COLUMNS``. See :func:`match_leads` for ``sifted``.
    """
    matched = match_leads(conversions, leads, "email_normalized", sifted=sifted)
    with_quality = matched.withColumn(
        "match_quality", match_quality_for(F.col("match_method"))
    )
    return with_quality.select(*conversions.columns, *MATCH_COLUMNS)


def match_leads(
    conversions: DataFrame,
    leads: DataFrame,
    identity_col: str,
    methods: tuple[str, str] = (DIRECT, FALLBACK),
    *,
    sifted: bool = False,
) -> DataFrame:
    """Match conversions to leads that share ``identity_col`` and were created by the signing date.

    The lead referenced by the conversion is used if it meets both conditions. Otherwise the match
    falls back to the latest eligible lead, with no lookback limit and ties broken by highest id.
    ``methods`` labels the direct and fallback matches. A conversion with a null id never matches.
    If the selected lead has a null id, ``days_to_conversion`` is set but the row stays unmatched.

    If ``sifted``, Bloom filters limit the lead shuffle to referenced leads and fallback candidates,
    at the cost of scanning both inputs several times.
    """
    lead_key = scoped_columns(leads, "lead_id")
    customer_key = scoped_columns(leads, identity_col)
    lookup = leads.selectExpr(
        *lead_key, f"{identity_col} AS _identity", "created_date AS _created"
    )
    if sifted:
        lookup = split_by_bloom_filter(lookup, conversions, lead_key).possible
    # A plain join or filter would push not-null predicates into one of the two reads of a table,
    # preventing Spark from reusing the scan and shuffle.
    joined = lookup_join(conversions, lookup, lead_key, nulls_match=True)
    is_direct_match = (
        F.isnotnull("conversion_id")
        & F.isnotnull("lead_id")
        & (F.col("_identity") == F.col(identity_col))
        & (F.col("_created") <= F.col("signed_date"))
    ).eqNullSafe(True)
    fallback_candidates = conversions
    if sifted:
        matched_created_date = F.when(is_direct_match, F.col("_created")).alias(
            "_created"
        )
        joined = materialize(joined.select(*conversions.columns, matched_created_date))
        is_direct_match = F.isnotnull("_created")
        fallback_candidates = joined.filter(~is_direct_match)
        leads = split_by_bloom_filter(leads, fallback_candidates, customer_key).possible
    unmatched = joined.filter(~is_direct_match).select(*conversions.columns)
    match_tiers = [
        joined.filter(is_direct_match).withColumn(
            "_lead", F.struct("lead_id", "_created")
        ),
        _with_latest_lead(
            unmatched,
            leads,
            customer_key,
            find_hot_keys(fallback_candidates, customer_key),
        ),
    ]
    matched_lead_id = F.col("_lead.lead_id")
    return union_by_name(
        df.select(
            *conversions.columns,
            matched_lead_id.alias("matched_lead_id"),
            F.when(matched_lead_id.isNotNull(), method)
            .otherwise(UNMATCHED)
            .alias("match_method"),
            days_between("_lead._created", "signed_date").alias("days_to_conversion"),
        )
        for df, method in zip(match_tiers, methods)
    )


def match_quality_for(method: Column) -> Column:
    """Map a match method to its match quality, or null if the method is unknown."""
    return F.coalesce(
        *[F.when(method == name, quality) for name, quality in MATCH_QUALITY.items()]
    )


def select_matched_lead_attributes(leads: DataFrame, *attributes: str) -> DataFrame:
    """Select lead attributes keyed by ``matched_lead_id`` for joining to the attribution."""
    return leads.select(F.col("lead_id").alias("matched_lead_id"), *attributes)


def matchable_leads(leads: DataFrame) -> DataFrame:
    """Keep canonical leads with a non-null id, email and date, and copy the date to ``day``."""
    complete_leads = leads.dropna(
        subset=["lead_id", "email_normalized", "created_date"]
    )
    return complete_leads.withColumn("day", F.col("created_date"))


def _with_latest_lead(
    conversions: DataFrame,
    leads: DataFrame,
    customer_key: list[str],
    hot_keys: DataFrame,
) -> DataFrame:
    """Add ``_lead``, the customer's latest lead as of each conversion's signing date.

    Runs a window over the union of the conversions and each customer's last lead per day.
    Conversions for ``hot_keys`` are salted and their leads are replicated to every salt bucket.
    The number of leads per bucket is bounded by the number of days.
    """
    last_lead_per_day = (
        leads.groupBy(*customer_key, F.col("created_date").alias("_created"))
        .agg(F.max("lead_id").alias("lead_id"))
        .withColumns(
            {
                "signed_date": F.col("_created"),
                "_entry": F.struct("lead_id", "_created"),
            }
        )
    )
    combined = union_by_name(
        [
            assign_salt(conversions, customer_key, hot_keys, "_piece"),
            replicate_across_salts(last_lead_per_day, customer_key, hot_keys, "_piece"),
        ]
    )
    # Put a hash first because sorting is fastest when keys differ in their leading bytes.
    partition_cols = [F.xxhash64(*customer_key), *customer_key, "_piece"]
    window = running_daily_window(partition_cols).orderBy(
        F.asc_nulls_last("signed_date"), F.isnull("_entry")
    )
    not_null_checks = [
        F.isnotnull(name) for name in ("conversion_id", *customer_key, "signed_date")
    ]
    latest = F.when(
        reduce(operator.and_, not_null_checks),
        F.last("_entry", ignorenulls=True).over(window),
    )
    return combined.withColumn("_lead", latest).filter(F.isnull("_entry"))
