"""Resolve lead conflicts by source system precedence, as an alternative to consensus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.models.resolution import LEAD_ATTRIBUTES
from leadweave.models.staging import stage_leads
from leadweave.operators.duplicates import has_conflict, min_max_aggregates
from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import union_by_name

# Sorts after every 32-bit rank. Used for historical records and unlisted or unranked sources.
_WORST_RANK = 2**31


def resolve_by_precedence(
    history: DataFrame, feed: DataFrame, systems: DataFrame
) -> DataFrame:
    """Return one row per lead id, using the best-ranked non-null value of each attribute.

    An attribute is null if its best-ranked values conflict. ``conflict_count`` counts attributes
    with conflicting values across all records, and ``settled_count`` counts the conflicts that
    precedence resolved.
    """
    ranked_feed = lookup_join(
        feed, systems.select("source_system", "trust_rank"), ["source_system"]
    )
    records = stage_leads(
        union_by_name([history, ranked_feed]).filter(F.col("lead_id").isNotNull())
    )
    rank = F.coalesce("trust_rank", F.lit(_WORST_RANK))
    merged = records.groupBy("lead_id").agg(
        *[_best_ranked_value(name, rank).alias(name) for name in LEAD_ATTRIBUTES],
        *min_max_aggregates(LEAD_ATTRIBUTES),
    )
    conflict_flags = [has_conflict(name) for name in LEAD_ATTRIBUTES]
    resolved_flags = [
        has_conflict(name) & F.col(name).isNotNull() for name in LEAD_ATTRIBUTES
    ]
    return merged.select(
        "lead_id",
        *LEAD_ATTRIBUTES,
        sum(flag.cast("int") for flag in conflict_flags).alias("conflict_count"),
        sum(flag.cast("int") for flag in resolved_flags).alias("settled_count"),
    )


def _best_ranked_value(attribute: str, rank: Column) -> Column:
    """Aggregate to the best-ranked non-null value, or null if values at that rank conflict."""
    value = F.col(attribute)
    min_value = F.min(F.when(value.isNotNull(), F.struct(rank, value)))[attribute]
    max_value = F.max(F.when(value.isNotNull(), F.struct(-rank, value)))[attribute]
    return F.when(min_value == max_value, min_value)
