"""Deduplicate rows by key, group exact duplicates, and sample rows for model training."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.operators.joins import lookup_join


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the highest ``order_col`` per key.

    Uniqueness is checked on the key column first, so full rows are only shuffled if there are
    duplicates.
    """
    df = df.filter(F.isnotnull(key_col))
    if df.groupBy(key_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    # Input columns can have arbitrary names, so alias them all by position.
    aliases = [f"_{i}" for i in range(len(df.columns))]
    key_alias, order_alias = (
        aliases[df.columns.index(name)] for name in (key_col, order_col)
    )
    row_struct = F.struct(*aliases)
    top_row = F.max_by(
        row_struct, F.struct(order_alias, F.xxhash64(F.to_json(row_struct)))
    ).alias("kept")
    return (
        df.toDF(*aliases)
        .groupBy(key_alias)
        .agg(top_row)
        .select("kept.*")
        .toDF(*df.columns)
    )


def with_representative(df: DataFrame, key_col: str, digest_col: str) -> DataFrame:
    """Replace ``digest_col`` with ``representative`` and ``copies`` columns.

    These hold the minimum ``key_col`` and the row count for each digest. A row with a null digest
    is its own representative, with a count of 1.
    """
    duplicates_df = (
        df.dropna(subset=[digest_col])
        .groupBy(digest_col)
        .agg(F.min(key_col).alias("representative"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    singleton_defaults = {
        "representative": F.coalesce("representative", key_col),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return (
        lookup_join(df, duplicates_df, [digest_col])
        .withColumns(singleton_defaults)
        .drop(digest_col)
    )


def bounded_sample(
    df: DataFrame, key_col: str, total_rows: int, size: int
) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hashes of the unique ``key_col``, in hash order.

    The sample doesn't depend on partitioning or row order. Rows are prefiltered by a hash cutoff
    derived from ``total_rows``, so that the tasks together emit little more than the sample.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key_col), 11)
    max_hash = math.ceil(2**53 * min(1, 2 * size / max(total_rows, 1)))
    return df.filter(key_hash <= max_hash).orderBy(key_hash, key_col).limit(size)
