"""Duplicate key detection and deduplication.

These functions use aggregations rather than windows. Partial aggregation runs before the shuffle,
so a key with millions of records, such as the null id, shuffles only one row per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_COUNT = "record_count"


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its ``record_count``. Nulls are treated as equal."""
    return df.groupBy(*keys).agg(F.count("*").alias(RECORD_COUNT))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``record_count``."""
    return key_counts(df, keys).filter(F.col(RECORD_COUNT) > 1)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first ``order_by`` values (ascending, nulls last) and its row count."""
    sort_fields = []
    for name in order_by:
        sort_fields += [F.col(name).isNull().alias(f"_no_{name}"), F.col(name)]
    return (
        df.groupBy(*keys)
        .agg(
            F.min(F.struct(*sort_fields)).alias("_first"),
            F.count("*").alias(RECORD_COUNT),
        )
        .select(*keys, *[f"_first.{name}" for name in order_by], RECORD_COUNT)
    )


def min_max_aggregates(attributes: Sequence[str]) -> list[Column]:
    """Return min and max aggregate expressions for each attribute.

    Min and max are enough to tell whether a group has zero, one or several distinct values. Unlike
    distinct counts, they need a single shuffle for any number of attributes.
    """
    return [
        *[F.min(name).alias(_min_column_name(name)) for name in attributes],
        *[F.max(name).alias(_max_column_name(name)) for name in attributes],
    ]


def agreed_value(attribute: str) -> Column:
    """Return the only distinct non-null value, else null. Requires :func:`min_max_aggregates`."""
    return F.when(
        F.col(_min_column_name(attribute)) == F.col(_max_column_name(attribute)),
        F.col(_min_column_name(attribute)),
    )


def has_conflict(attribute: str) -> Column:
    """Check for multiple distinct non-null values. Requires :func:`min_max_aggregates`."""
    return ~F.col(_min_column_name(attribute)).eqNullSafe(
        F.col(_max_column_name(attribute))
    )


def _min_column_name(attribute: str) -> str:
    return f"least_{attribute}"


def _max_column_name(attribute: str) -> str:
    return f"greatest_{attribute}"
