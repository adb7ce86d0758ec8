"""Equi-joins that handle data skew by salting hot keys.

Placeholder ids, nulls and placeholder emails can account for a third of all rows, which a plain
join would send to one task. These joins count the keys first and split hot keys into salt buckets.
All other keys use a single bucket. Salting affects only the partitioning, never the join result.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast list of hot keys. Any key beyond the cap has less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 1_024
LOOKUP_ROWS_PER_PIECE = 10_000
PAIRED_ROWS_PER_PIECE = 1_000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``dimension`` with few rows per key.

    A broadcast join doesn't shuffle the facts, so salting applies only above the broadcast limit.
    """
    left = facts
    right = dimension
    join_keys = list(keys)
    if not is_within_broadcast_limit(dimension):
        hot_keys = find_hot_keys(facts, keys)
        left = assign_salt(facts, keys, hot_keys, "_piece")
        right = replicate_across_salts(dimension, keys, hot_keys, "_piece")
        join_keys.append("_piece")
    joined = (
        join_null_safe(left, right, join_keys, how)
        if nulls_match
        else left.join(right, join_keys, how)
    )
    lookup_columns = [
        name
        for name in dimension.columns
        if name not in keys and how in ("left", "inner")
    ]
    return joined.select(*facts.columns, *lookup_columns)


def flag_existing(
    facts: DataFrame, other: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true where ``other`` has the same non-null ``key``."""
    existing_keys = other.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(facts, existing_keys, [key]).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Hot keys are salted in two dimensions: each side gets its own salt and is replicated across the
    other side's salts. Every match is produced exactly once, and work is spread over salt pairs.
    """
    hot_left = find_hot_keys(left, keys, PAIRED_ROWS_PER_PIECE)
    hot_right = find_hot_keys(right, keys, PAIRED_ROWS_PER_PIECE)
    left = assign_salt(left, keys, hot_left, "_row")
    right = assign_salt(right, keys, hot_right, "_column")
    return (
        replicate_across_salts(left.dropna(subset=keys), keys, hot_right, "_column")
        .join(
            replicate_across_salts(right.dropna(subset=keys), keys, hot_left, "_row"),
            [*keys, "_row", "_column"],
        )
        .drop("_row", "_column")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality and no salting. Key columns are taken from ``left``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int | None = None
) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salt buckets each needs."""
    rows_per_bucket = rows_per_bucket or LOOKUP_ROWS_PER_PIECE
    num_buckets = F.least(
        F.ceil(F.col("count") / rows_per_bucket), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
    return F.broadcast(
        rows.groupBy(F.xxhash64(*keys).alias("_hot_key"))
        .count()
        .filter(F.col("count") > rows_per_bucket)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", num_buckets.alias("_pieces"))
    )


def assign_salt(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    """Add a salt by hashing the input partition id and the first non-key column, usually an id.

    The partition id spreads out exact duplicates. Unlike a random salt, both are stable on retry.
    """
    non_key_columns = [column for column in rows.columns if column not in keys]
    row_hash = F.hash(F.spark_partition_id(), *non_key_columns[:1])
    salt = F.pmod(row_hash, F.coalesce("_pieces", F.lit(1))).cast("int")
    return _join_hot_keys(rows, keys, hot).select(*rows.columns, salt.alias(salt_col))


def replicate_across_salts(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row across all salt buckets of its key."""
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))
    return _join_hot_keys(rows, keys, hot).select(*rows.columns, salt.alias(salt_col))


def _join_hot_keys(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    return rows.join(hot, F.xxhash64(*keys) == F.col("_hot_key"), "left")


def is_within_broadcast_limit(rows: DataFrame) -> bool:
    """Spark's own test: the planned size against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
