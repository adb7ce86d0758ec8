"""Backfill the end-of-day state for every load day in a single pass.

Load days are stored as days since the Unix epoch. An *interval* is a version of a lead or contract
with its validity range, from ``since`` (inclusive) to ``until`` (exclusive). Windows run over one
row per key and day, so partition size is bounded by the number of days, even for skewed keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.functions.statuses import is_active, is_conversion
from leadweave.incremental.records import (
    stage_feed_versions,
    stage_historical_versions,
    get_latest_versions,
)
from leadweave.models.marts import (
    COHORT,
    COHORT_COUNTS,
    with_conversion_rate,
    with_cohort,
)
from leadweave.models.staging import stage_leads
from leadweave.operators.asof import running_daily_window
from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import union_by_name
from leadweave.operators.sieve import split_by_bloom_filter, split_duplicate_candidates
from leadweave.sources.scratch import Scratch

_OPENING, _NEVER = -(2**30), 2**30
_EMAIL = "email_normalized"
_INTERVAL_COLUMNS = ("since", "until")
_LEAD_STATE_COLUMNS = (_EMAIL, "created_date", "vertical", "source")
_MOVEMENTS = ("opening", "gained", "lost", "repriced", "closing")


def build_lead_intervals(leads: DataFrame, feed: DataFrame) -> DataFrame:
    """Build canonical lead intervals from all records loaded so far, nulling conflicting fields."""
    running_window = running_daily_window(["lead_id"], "since")

    def resolve_field(name: str) -> Column:
        min_value = F.min(f"min({name})").over(running_window)
        max_value = F.max(f"max({name})").over(running_window)
        return F.when(min_value == max_value, min_value).alias(name)

    records = stage_leads(union_by_name([leads, feed])).withColumn("since", _load_day())
    duplicate_candidates, unique_records = split_duplicate_candidates(
        records, ["lead_id"]
    )
    return (
        duplicate_candidates.groupBy("lead_id", "since")
        .agg(
            *[
                agg_func(name)
                for name in _LEAD_STATE_COLUMNS
                for agg_func in (F.min, F.max)
            ]
        )
        .select(
            "lead_id",
            *map(resolve_field, _LEAD_STATE_COLUMNS),
            "since",
            _interval_end(["lead_id"]),
        )
        .unionByName(
            unique_records.select(
                "lead_id", *_LEAD_STATE_COLUMNS, "since", F.lit(_NEVER).alias("until")
            )
        )
    )


def build_contract_intervals(conversions: DataFrame, feed: DataFrame) -> DataFrame:
    """Build intervals for contracts that have an id, using the latest version per load day."""
    historical = stage_historical_versions(
        conversions.filter(F.isnotnull("conversion_id"))
    )
    versions = union_by_name([historical, stage_feed_versions(feed)]).withColumn(
        "since", _load_day()
    )
    return get_latest_versions(versions, per=["since"]).select(
        "*", _interval_end(["conversion_id"])
    )


def premium_movements(contracts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return active contracts' opening and closing balances and movements per feed ``load_date``.

    Balances are summed from the intervals rather than rolled forward, so an outlier premium leaves
    no floating-point error after its interval ends.
    """
    premium = F.when(is_active(), coalesce_zero("premium"))
    intervals = contracts.select(
        *_INTERVAL_COLUMNS,
        premium.alias("new"),
        F.lag(premium).over(_history_window(["conversion_id"])).alias("old"),
    )
    old, new = F.col("old"), F.col("new")
    amounts = {
        "held": new,
        "gained": F.when(old.isNull(), new),
        "lost": F.when(new.isNull(), old),
        "repriced": F.when(old != new, new - old),
    }
    totals = intervals.groupBy(*_INTERVAL_COLUMNS).agg(
        *[F.count(amount).alias(f"{kind}_count") for kind, amount in amounts.items()],
        *[F.sum(amount).alias(f"{kind}_premium") for kind, amount in amounts.items()],
    )

    first_day, last_day = feed.agg(F.min(_load_day()), F.max(_load_day())).first()
    date_spine = feed.sparkSession.range(
        first_day or 0, 0 if last_day is None else last_day + 1
    ).toDF("day")
    covered_days = F.sequence(
        F.greatest("since", F.lit(first_day or 0)),
        F.least("until", F.lit(last_day or 0)),
    )
    day = F.col("day")
    balance_conditions = {
        "opening": day > F.col("since"),
        "closing": day < F.col("until"),
    }

    def sum_measure(kind: str, measure: str) -> Column:
        value = F.col(f"{'held' if kind in balance_conditions else kind}_{measure}")
        total = F.sum(
            F.when(balance_conditions.get(kind, day == F.col("since")), value)
        )
        return coalesce_zero(total).alias(f"{kind}_{measure}")

    return (
        date_spine.join(
            totals.withColumn("day", F.explode(covered_days)), "day", "left"
        )
        .groupBy(F.date_from_unix_date(day.cast("int")).alias("load_date"))
        .agg(
            *[
                sum_measure(kind, measure)
                for kind in _MOVEMENTS
                for measure in ("count", "premium")
            ]
        )
    )


def kpi_history(leads: DataFrame, contracts: DataFrame, scratch: Scratch) -> DataFrame:
    """Build monthly mart history from intervals: one row per cohort and run of unchanged counts."""
    conversions = contracts.filter(is_conversion()).dropna(
        subset=[_EMAIL, "signed_date"]
    )
    leads, references = scratch.keep_all(
        leads,
        conversions.groupBy(
            "lead_id", _EMAIL, "signed_date", *_INTERVAL_COLUMNS
        ).count(),
    )
    # New records can fill a null or introduce a conflict but never resolve one, so each lead is
    # matchable for a single contiguous interval.
    matchable_leads = scratch.keep(
        leads.dropna(subset=[_EMAIL, "created_date"])
        .groupBy("lead_id", _EMAIL, "created_date")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    referenced_leads = split_by_bloom_filter(
        matchable_leads, references, ["lead_id", _EMAIL]
    ).possible
    references = scratch.keep(_split_by_validity(references, referenced_leads))
    fallback = _build_fallback_credit_intervals(
        references.filter("NOT is_valid"), matchable_leads, scratch
    )
    credits = union_by_name([references.filter("is_valid"), fallback]).select(
        "lead_id", *_INTERVAL_COLUMNS, "count"
    )

    running_totals = {
        name: F.sum(name).over(running_daily_window(COHORT, "since"))
        for name in COHORT_COUNTS
    }
    cohort_intervals = (
        _intervals_to_deltas(
            _build_lead_count_intervals(leads, credits), COHORT, COHORT_COUNTS
        )
        .select("*", _interval_end(COHORT))
        .withColumns(running_totals)
        .filter(F.col("lead_count") > 0)
    )
    valid_from = F.date_from_unix_date(F.nullif("since", F.lit(_OPENING))).alias(
        "valid_from"
    )
    valid_to = F.date_from_unix_date(F.nullif("until", F.lit(_NEVER))).alias("valid_to")
    return with_conversion_rate(
        cohort_intervals.select(*COHORT, valid_from, valid_to, *COHORT_COUNTS)
    )


def kpi_as_of(history: DataFrame, load_date: date) -> DataFrame:
    """Return the monthly mart as of the end of ``load_date``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= load_date)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > load_date)
    return history.filter(has_started & not_expired).drop("valid_from", "valid_to")


def _load_day() -> Column:
    return F.coalesce(F.unix_date(F.to_date("ingested_at")), F.lit(_OPENING))


def _history_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("since")


def _interval_end(keys: Sequence[str]) -> Column:
    return F.lead("since", default=_NEVER).over(_history_window(keys)).alias("until")


def _split_by_validity(references: DataFrame, leads: DataFrame) -> DataFrame:
    """Split each reference's interval into segments before, while and after its lead is valid."""
    referenced_leads = leads.withColumnsRenamed(
        {"since": "lead_since", "until": "lead_until"}
    )

    def clamp_bound(bound: str) -> Column:
        day = F.when(
            F.col("created_date") <= F.col("signed_date"), F.col(bound)
        ).otherwise(_NEVER)
        return F.least(F.greatest(day, "since"), "until")

    bounds = [
        F.col("since"),
        clamp_bound("lead_since"),
        clamp_bound("lead_until"),
        F.col("until"),
    ]
    segments = [
        F.struct(
            bounds[i].alias("since"),
            bounds[i + 1].alias("until"),
            F.lit(i == 1).alias("is_valid"),
        )
        for i in range(3)
    ]
    return (
        lookup_join(references, referenced_leads, ["lead_id", _EMAIL])
        .select("lead_id", _EMAIL, "signed_date", "count", F.inline(F.array(*segments)))
        .filter(F.col("since") < F.col("until"))
    )


def _build_fallback_credit_intervals(
    references: DataFrame, leads: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build credit intervals by email match, expanding each timeline only on days it changed."""
    conversion_counts = references.groupBy(
        _EMAIL, F.col("signed_date").alias("day"), *_INTERVAL_COLUMNS
    ).sum("count")
    leads = split_by_bloom_filter(leads, references, [_EMAIL]).possible
    candidate_leads = (
        lookup_join(leads, references.select(_EMAIL).distinct(), [_EMAIL], "semi")
        .groupBy(_EMAIL, F.col("created_date").alias("day"), *_INTERVAL_COLUMNS)
        .agg(F.struct(F.max("lead_id").alias("id")).alias("lead"))
    )
    entries = scratch.keep(
        union_by_name(
            [
                conversion_counts.withColumnRenamed("sum(count)", "count"),
                candidate_leads,
            ]
        )
    )
    bounds = F.array_sort(F.array_union(F.collect_set("since"), F.collect_set("until")))
    change_days = entries.groupBy(_EMAIL).agg(bounds.alias("cuts"))

    bounds_in_interval = F.filter(
        "cuts", lambda bound: bound.between(F.col("since"), F.col("until"))
    )
    latest_lead = F.last("lead", ignorenulls=True).over(
        running_daily_window([_EMAIL, "since"])
    )
    return (
        lookup_join(entries, change_days, [_EMAIL])
        .select(_EMAIL, "day", "count", "lead", bounds_in_interval.alias("cuts"))
        .select("*", F.posexplode("cuts").alias("number", "since"))
        .withColumn("until", F.get("cuts", F.col("number") + 1))
        .dropna(subset=["until"])
        .groupBy(_EMAIL, *_INTERVAL_COLUMNS, "day")
        .agg(F.sum("count").alias("count"), F.max("lead").alias("lead"))
        .select(latest_lead["id"].alias("lead_id"), *_INTERVAL_COLUMNS, "count")
        .dropna()
    )


def _build_lead_count_intervals(leads: DataFrame, credits: DataFrame) -> DataFrame:
    """Build intervals of each lead's contribution to its cohort's counts."""
    versions = with_cohort(leads).select(
        "lead_id", "since", F.struct(*COHORT).alias("cohort")
    )
    running_window = running_daily_window(["lead_id"], "since")
    conversion_count = coalesce_zero(F.sum("count").over(running_window))
    return (
        union_by_name([versions, _intervals_to_deltas(credits, ["lead_id"], ["count"])])
        .groupBy("lead_id", "since")
        .agg(F.max("cohort").alias("cohort"), F.sum("count").alias("count"))
        .select(
            F.last("cohort", ignorenulls=True).over(running_window).alias("cohort"),
            "since",
            _interval_end(["lead_id"]),
            F.lit(1).alias("lead_count"),
            (conversion_count > 0).cast("int").alias("converted_lead_count"),
            conversion_count.alias("conversion_count"),
        )
        .select("cohort.*", *_INTERVAL_COLUMNS, *COHORT_COUNTS)
    )


def _intervals_to_deltas(
    intervals: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return ``count_columns`` deltas per key and load day (``since``), omitting all-zero rows."""
    endpoints = F.explode(F.create_map(F.lit(1), "since", F.lit(-1), "until")).alias(
        "sign", "since"
    )
    return (
        intervals.select(*keys, *count_columns, endpoints)
        .filter(F.col("since") != _NEVER)
        .groupBy(*keys, "since")
        .agg(
            *[F.sum(F.col("sign") * F.col(name)).alias(name) for name in count_columns]
        )
        .filter(F.exists(F.array(*count_columns), lambda delta: delta != 0))
    )
