"""Deduplicate by id: keep one record per conversion and merge lead records by consensus."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.models.scope import scoped_columns
from leadweave.models.staging import stage_conversions
from leadweave.operators.duplicates import (
    RECORD_COUNT,
    agreed_value,
    has_conflict,
    keep_first,
    min_max_aggregates,
)
from leadweave.operators.sieve import split_duplicate_candidates

# Deduplication keeps the first record per conversion id when ordered by these raw columns.
SURVIVOR_ORDER = ("lead_id", "email", "premium", "signed_date", "status")

CONFLICT_FLAGS = {
    "email_normalized": "has_email_conflict",
    "vertical": "has_vertical_conflict",
    "source": "has_source_conflict",
    "created_date": "has_created_date_conflict",
    "region": "has_region_conflict",
}
LEAD_ATTRIBUTES = tuple(CONFLICT_FLAGS)


def deduplicate_conversions(
    conversions: DataFrame, tie_break: Sequence[str] = (), *, sifted: bool = False
) -> DataFrame:
    """Keep one whole raw record per conversion id, stage it and add the source record count.

    The survivor depends only on raw values, so cleaning runs after the shuffle, halving the number
    of shuffled columns. ``tie_break`` lists extra columns to keep and use as tie-breakers.
    If ``sifted``, the input is scanned several times and only duplicate candidates are shuffled.
    """
    key = scoped_columns(conversions, "conversion_id")
    order_by = [*SURVIVOR_ORDER, *tie_break]
    if sifted:
        candidates, unique_rows = split_duplicate_candidates(conversions, key)
        unique_with_count = unique_rows.select(
            *key, *order_by, F.lit(1).alias(RECORD_COUNT)
        )
        deduplicated = keep_first(candidates, key, order_by).unionByName(
            unique_with_count
        )
    else:
        deduplicated = keep_first(conversions, key, order_by)
    return (
        stage_conversions(deduplicated)
        .withColumn("was_duplicated", F.col(RECORD_COUNT) > 1)
        .withColumnRenamed(RECORD_COUNT, "source_record_count")
    )


def canonicalize_leads(staged_leads: DataFrame, *, sifted: bool = False) -> DataFrame:
    """Merge the records for each lead id, nulling and flagging conflicting attributes.

    Conflicting values are discarded because there is no way to tell which is correct. Nulls do not
    count as conflicts. If ``sifted``, the input is scanned several times and only duplicate
    candidates are shuffled.
    """
    if sifted:
        candidates, unique_rows = split_duplicate_candidates(
            staged_leads, scoped_columns(staged_leads, "lead_id")
        )
        return canonicalize_leads(candidates).unionByName(
            to_canonical_leads(unique_rows)
        )
    aggregated = staged_leads.groupBy(*scoped_columns(staged_leads, "lead_id")).agg(
        *min_max_aggregates(LEAD_ATTRIBUTES), F.count("*").alias("source_record_count")
    )
    return _settle(aggregated, {name: has_conflict(name) for name in LEAD_ATTRIBUTES})


def to_canonical_leads(staged_leads: DataFrame) -> DataFrame:
    """Convert each staged record to the canonical lead schema without merging."""
    flags = ("was_duplicated", *CONFLICT_FLAGS.values(), "has_attribute_conflict")
    return staged_leads.select(
        *scoped_columns(staged_leads, "lead_id", *LEAD_ATTRIBUTES),
        F.lit(1).cast("bigint").alias("source_record_count"),
        *[F.lit(False).alias(flag) for flag in flags],
    )


def combine_canonical_leads(
    partial_leads: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Merge canonical leads built from disjoint record sets, as if canonicalized in one pass.

    Existing conflicts are preserved. ``extra_aggregates`` are added to the output by name.
    """
    aggregated = partial_leads.groupBy("lead_id").agg(
        *min_max_aggregates(LEAD_ATTRIBUTES),
        F.sum("source_record_count").alias("source_record_count"),
        *[F.bool_or(flag).alias(flag) for flag in CONFLICT_FLAGS.values()],
        *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
    )
    conflicts = {
        name: has_conflict(name) | F.col(flag) for name, flag in CONFLICT_FLAGS.items()
    }
    return _settle(aggregated, conflicts, *extra_aggregates)


def lead_attribute_values(
    staged_leads: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot leads to ``attribute`` and string ``value`` rows, dropping null ids and values."""
    string_cols = [F.col(name).cast("string") for name in LEAD_ATTRIBUTES]
    return (
        staged_leads.filter(F.col("lead_id").isNotNull())
        .select("lead_id", *carry, *string_cols)
        .unpivot(["lead_id", *carry], list(LEAD_ATTRIBUTES), "attribute", "value")
        .filter(F.col("value").isNotNull())
    )


def _settle(
    aggregated: DataFrame, conflicts: Mapping[str, Column], *carry: str
) -> DataFrame:
    return aggregated.select(
        *scoped_columns(aggregated, "lead_id"),
        *[
            F.when(~conflicts[name], agreed_value(name)).alias(name)
            for name in LEAD_ATTRIBUTES
        ],
        "source_record_count",
        (F.col("source_record_count") > 1).alias("was_duplicated"),
        *[conflicts[name].alias(flag) for name, flag in CONFLICT_FLAGS.items()],
        reduce(operator.or_, conflicts.values()).alias("has_attribute_conflict"),
        *carry,
    )
