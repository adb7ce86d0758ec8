"""Helpers to union, replicate, rank and sort rows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a ``label_col`` that names each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(totals)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a one-partition DataFrame from a few JSON-compatible rows without a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Expand pre-aggregated rows, repeating each by the positive count in ``count_col``.

    Large counts are split into chunks and shuffled first, so no task explodes an entire group.
    """
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    chunks = df.withColumn(
        "_left", F.explode(F.sequence(F.col(count_col), F.lit(1), -chunk_size))
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.least("_left", chunk_size)))
        )
        .drop(count_col, "_left", "_copy")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], size: int
) -> DataFrame:
    """Return the top ``size`` rows per key, with a 1-based row number in ``position``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only ``size`` rows
    per input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= size)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by ``key``, nulls last, allowing rows with the same key to span partitions."""
    tiebreaker = F.xxhash64(F.spark_partition_id(), *df.columns)
    return (
        df.withColumn("_tie", tiebreaker)
        .orderBy(F.asc_nulls_last(key), "_tie")
        .drop("_tie")
    )
