"""Backward as-of joins at day grain.

A *timeline* has key columns, a date column ``day``, value columns, and at most one row per key and
day. Facts are never joined to all candidate rows or passed through a window. Only the distinct
lookup keys (key, day, salt) are unioned and sorted with the timeline, so the date range bounds the
window partition size even for hot keys. Salting then distributes facts with the same key and day
when the results are joined back.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_SALT_BUCKETS = 128


def running_daily_window(
    keys: Sequence[Column | str], date_col: str = "day"
) -> WindowSpec:
    """Return a running window for rows that are already aggregated per key and day."""
    return (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def asof_join(
    facts: DataFrame, timeline: DataFrame, keys: Sequence[str], on: str, salt_by: str
) -> DataFrame:
    """Join each fact to the latest timeline row for its key on or before the date in ``on``.

    Facts with no such row, or with a null key or date, get nulls. ``salt_by`` names the column
    hashed to compute the salt and should have high cardinality, such as the fact id.
    """
    value_cols = [name for name in timeline.columns if name not in (*keys, "day")]
    entries = timeline.select(*keys, "day", F.struct(*value_cols).alias("_entry"))
    latest = F.last("_entry", ignorenulls=True)
    return _answer(facts, entries, keys, on, salt_by, latest).select(
        *facts.columns, "_answer.*"
    )


def asof_total(
    facts: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    on: str,
    salt_by: str,
    value_col: str,
) -> DataFrame:
    """Like :func:`asof_join`, but add the running total of ``value_col`` as of each fact's date."""
    joined = _answer(facts, timeline, keys, on, salt_by, F.sum(value_col))
    return joined.select(*facts.columns, F.col("_answer").alias(value_col))


def _answer(
    facts: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    on: str,
    salt_by: str,
    aggregate: Column,
) -> DataFrame:
    lookup_cols = [*keys, on, "_salt"]
    salted = facts.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_SALT_BUCKETS)))

    # Put a hash first here and in the join: sorting is fastest when keys differ in leading bytes.
    # Timeline rows have a null salt, so they sort before lookup rows for the same day.
    order_by = [F.asc_nulls_last(on), F.asc_nulls_first("_salt")]
    window = running_daily_window([F.xxhash64(*keys), *keys]).orderBy(*order_by)
    has_key_and_date = reduce(
        operator.and_, [F.isnotnull(name) for name in (*keys, on)]
    )

    # Joining on a struct keeps Spark from inferring null filters that would repeat the cleaning.
    join_keys = {"_hash": F.xxhash64(*lookup_cols), "_question": F.struct(*lookup_cols)}
    results = (
        timeline.withColumnRenamed("day", on)
        .unionByName(salted.select(*lookup_cols).distinct(), allowMissingColumns=True)
        .withColumns(
            {**join_keys, "_answer": F.when(has_key_and_date, aggregate.over(window))}
        )
        .filter(F.isnotnull("_salt"))
    )
    return salted.withColumns(join_keys).join(
        results.select(*join_keys, "_answer"), list(join_keys), "left"
    )
