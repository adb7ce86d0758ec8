"""Update monthly cohort counts from changed leads and contracts without rerunning attribution.

The counts depend only on the number of conversions per lead. A lead is credited with conversions
that validly reference it, plus those with its email and no valid reference, signed from its
creation date until that email's next lead. Four aggregate tables store the inputs to that sum, and
each batch looks up only its own keys. Even a skewed email with a third of all rows requires reading
only one day's leads and a short timeline.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.statuses import is_conversion
from leadweave.incremental.keyed import (
    AggregateTable,
    append_to_aggregate_tables,
    create_aggregate_tables,
    negate_counts,
    net,
)
from leadweave.incremental.records import LEADS, Revision
from leadweave.incremental.timelines import (
    EMAIL,
    EMAIL_DAY,
    ENTRY_SCHEMA,
    RESERVE_LEADS,
    TIMELINES,
    build_initial_timelines,
    compute_timeline_updates,
    match_signing_days_to_leads,
)
from leadweave.models.marts import COHORT, with_cohort
from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import union_by_name, union_with_label
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.session import run_concurrently
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction

# Conversions keyed by the lead they reference. Entries are only summed, so duplicates are allowed.
LEAD_REFERENCES = AggregateTable("claims_by_lead", ["lead_id"], ENTRY_SCHEMA)
# Conversion count for each lead with at least one conversion.
CREDITS = AggregateTable("credits_by_lead", ["lead_id"], "lead_id bigint, count bigint")


def has_aggregate_tables(draft: Transaction) -> bool:
    """Return whether the tables required by :func:`update_cohort_counts` exist."""
    return all(
        table.exists(draft)
        for table in (LEAD_REFERENCES, RESERVE_LEADS, TIMELINES, CREDITS)
    )


def initialize_cohort_counts(
    draft: Transaction, scratch: Scratch, leads: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Initialize the aggregate tables from the stored records and return each cohort's counts.

    Leads are unique by id and there is nothing to retract, so they are inserted without netting.
    """
    lead_count = leads.count()
    leads = _to_lead_entries(_with_unit_count(leads))
    references = _to_lead_references(_with_unit_count(conversions))
    conversion_count = conversions.count()
    routed = scratch.keep(
        _route_by_match_method(
            references,
            split_by_bloom_filter(
                leads, references, ["lead_id"], conversion_count
            ).possible,
        )
    )
    fallback_entries = scratch.keep(_get_fallback_entries(routed))
    timeline_leads, reserve_leads = build_initial_timelines(
        scratch, _to_timeline_entries(leads)
    )
    create_aggregate_tables(
        draft,
        (LEAD_REFERENCES, references.dropna(subset=["lead_id"]), conversion_count),
        (RESERVE_LEADS, reserve_leads, lead_count),
        (
            TIMELINES,
            union_by_name([timeline_leads, fallback_entries]),
            lead_count + fallback_entries.count(),
        ),
    )

    timelines = split_by_bloom_filter(
        TIMELINES.read(draft), fallback_entries, [EMAIL]
    ).possible
    credits = scratch.keep(
        net(_get_direct_credits(routed), _compute_fallback_credits(timelines))
    )
    CREDITS.create(draft, credits, conversion_count)
    possibly_credited, uncredited = split_by_bloom_filter(leads, credits, ["lead_id"])
    return union_by_name(
        [_count(possibly_credited, credits), _count(uncredited, credits.limit(0))]
    )


def update_cohort_counts(
    draft: Transaction,
    scratch: Scratch,
    lead_revision: Revision,
    conversion_revision: Revision,
) -> DataFrame:
    """Apply stored revisions to the aggregate tables and return each cohort's count deltas."""

    def read_concurrently(
        *requests: tuple[Callable[..., DataFrame], DataFrame]
    ) -> list[DataFrame]:
        def read_and_materialize(
            reader: Callable[..., DataFrame], wanted: DataFrame
        ) -> DataFrame:
            return scratch.keep(reader(draft, wanted))

        return run_concurrently(
            draft.spark,
            [partial(read_and_materialize, *request) for request in requests],
        )

    references = net(_to_lead_references(conversion_revision.signed()))
    lead_deltas, references = scratch.keep_all(
        _build_lead_deltas(lead_revision), references
    )
    matchable_leads = _to_timeline_entries(lead_deltas)
    references_with_id = references.dropna(subset=["lead_id"])
    referenced_leads, old_references, reserve_leads, timelines = read_concurrently(
        (_read_current_leads, references_with_id),
        (LEAD_REFERENCES.read_around, matchable_leads),
        (RESERVE_LEADS.read_keys, matchable_leads),
        (TIMELINES.read_around, union_by_name([matchable_leads, references])),
    )

    # A lead change can validate or invalidate existing references, moving them off or back onto
    # the email fallback timeline.
    validity_deltas = _filter_valid_references(
        old_references,
        split_by_bloom_filter(matchable_leads, old_references, ["lead_id"]).possible,
    )
    rerouted = [
        validity_deltas.drop(*EMAIL_DAY),
        negate_counts(validity_deltas).drop("lead_id"),
    ]
    routed = scratch.keep(
        union_by_name([_route_by_match_method(references, referenced_leads), *rerouted])
    )
    timeline_lead_deltas, reserve_deltas = compute_timeline_updates(
        scratch, matchable_leads, timelines.filter("is_lead"), reserve_leads
    )
    timeline_deltas, reserve_deltas = scratch.keep_all(
        union_by_name([timeline_lead_deltas, _get_fallback_entries(routed)]),
        reserve_deltas,
    )
    credit_deltas = scratch.keep(
        net(
            _get_direct_credits(routed),
            _compute_fallback_deltas(timelines, timeline_deltas),
        )
    )

    credited_leads, old_credits = read_concurrently(
        (_read_current_leads, credit_deltas),
        (CREDITS.read_around, union_by_name([lead_deltas, credit_deltas])),
    )
    append_to_aggregate_tables(
        draft,
        (LEAD_REFERENCES, references_with_id),
        (RESERVE_LEADS, reserve_deltas),
        (TIMELINES, timeline_deltas),
        (CREDITS, credit_deltas),
    )
    # Apply lead deltas using the old conversion counts. Then, for leads whose credits changed,
    # retract the old counts and add the new ones.
    cohort_deltas = _count(
        union_by_name([lead_deltas, negate_counts(credited_leads)]), old_credits
    )
    return union_by_name(
        [cohort_deltas, _count(credited_leads, net(old_credits, credit_deltas))]
    )


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("count", F.lit(1))


def _read_current_leads(draft: Transaction, wanted: DataFrame) -> DataFrame:
    return _to_lead_entries(_with_unit_count(LEADS.read_around(draft, wanted)))


def _build_lead_deltas(revision: Revision) -> DataFrame:
    updated, inserted = split_by_bloom_filter(revision.new, revision.old, ["lead_id"])
    changes = net(_to_lead_entries(Revision(revision.old, updated).signed()))
    return union_by_name([changes, _to_lead_entries(_with_unit_count(inserted))])


def _to_lead_entries(counted_leads: DataFrame) -> DataFrame:
    leads = counted_leads.withColumnRenamed("created_date", "day")
    return leads.select("lead_id", *EMAIL_DAY, "vertical", "source", "count")


def _to_timeline_entries(lead_entries: DataFrame) -> DataFrame:
    return lead_entries.select("lead_id", *EMAIL_DAY, "count").dropna(subset=EMAIL_DAY)


def _to_lead_references(counted_conversions: DataFrame) -> DataFrame:
    conversions = counted_conversions.filter(is_conversion()).withColumnRenamed(
        "signed_date", "day"
    )
    matchable = conversions.dropna(subset=["conversion_id", *EMAIL_DAY])
    return matchable.select("lead_id", *EMAIL_DAY, "count")


def _route_by_match_method(
    references: DataFrame, current_leads: DataFrame
) -> DataFrame:
    """Key valid references by ``lead_id`` and the rest by email and day, nulling unused keys."""
    leads = current_leads.selectExpr("lead_id", EMAIL, "day AS created_date")
    is_valid = (F.col("created_date") <= F.col("day")).eqNullSafe(True)
    return lookup_join(references, leads, ["lead_id", EMAIL]).select(
        F.when(is_valid, F.col("lead_id")).alias("lead_id"),
        *[F.when(~is_valid, F.col(name)).alias(name) for name in EMAIL_DAY],
        "count",
    )


def _get_direct_credits(routed: DataFrame) -> DataFrame:
    return routed.filter(F.isnotnull("lead_id")).select("lead_id", "count")


def _get_fallback_entries(routed: DataFrame) -> DataFrame:
    return net(routed.filter(F.isnull("lead_id"))).withColumn("is_lead", F.lit(False))


def _filter_valid_references(references: DataFrame, leads: DataFrame) -> DataFrame:
    """Return references whose lead has the same email and was created by the signing date.

    Each reference's signed count is multiplied by its lead's sign.
    """
    leads = leads.selectExpr("lead_id", EMAIL, "day AS created_date", "count AS sign")
    return (
        lookup_join(references, leads, ["lead_id", EMAIL], "inner")
        .filter(F.col("created_date") <= F.col("day"))
        .select("lead_id", *EMAIL_DAY, (F.col("count") * F.col("sign")).alias("count"))
    )


def _compute_fallback_credits(timelines: DataFrame) -> DataFrame:
    """Credit conversions to the latest lead as of signing, dropping them if its id is null."""
    return (
        match_signing_days_to_leads(timelines)
        .select("latest.lead_id", "count")
        .dropna()
    )


def _compute_fallback_deltas(
    timelines: DataFrame, timeline_deltas: DataFrame
) -> DataFrame:
    """Compute credit deltas from new timeline entries. Emails without conversions produce none."""
    combined = union_with_label("origin", {"stored": timelines, "new": timeline_deltas})
    combined = split_by_bloom_filter(
        combined, combined.filter(~F.col("is_lead")), [EMAIL]
    ).possible
    before = combined.filter(F.col("origin") == "stored")
    after = net(combined.drop("origin"))
    return union_by_name(
        [
            _compute_fallback_credits(after),
            negate_counts(_compute_fallback_credits(before)),
        ]
    )


def _count(lead_entries: DataFrame, credits: DataFrame) -> DataFrame:
    """Aggregate signed lead entries by cohort, using the conversion counts in ``credits``."""
    leads = lead_entries.withColumnsRenamed({"day": "created_date", "count": "sign"})
    sign = F.col("sign")
    conversion_count = coalesce_zero("count")
    cohorts = with_cohort(leads.join(credits, "lead_id", "left")).groupBy(*COHORT)
    return cohorts.agg(
        F.sum(sign).alias("lead_count"),
        F.sum(F.when(conversion_count > 0, sign).otherwise(0)).alias(
            "converted_lead_count"
        ),
        F.sum(sign * conversion_count).alias("conversion_count"),
    )
