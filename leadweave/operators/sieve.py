"""Bloom filter pruning that separates candidate matches from non-matches without shuffling them.

A Bloom filter of the build side's keys is broadcast. It has no false negatives and a false positive
rate of about 1%, which rises once the filter reaches its maximum size. It is therefore only a
prefilter for an exact join or aggregation. Inputs are read repeatedly and should be table scans.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.operators.duplicates import repeated_keys
from leadweave.operators.joins import is_within_broadcast_limit
from leadweave.sources.scratch import materialize

# Caps the filter's bit array at 32 MiB. The filter has one row per block of 64-bit words.
MAX_BLOCKS = 1 << 19

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


class BloomSplit(NamedTuple):
    """Candidate matches (``possible``) and definite non-matches (``alone``).

    Every row is in exactly one of the two, and rows with the same key are never separated.
    """

    possible: DataFrame
    alone: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str], size: int | None = None
) -> BloomSplit:
    """Split ``rows`` by whether their key may exist in ``build_df``. Nulls are treated as equal.

    Pass the approximate row count of ``build_df`` as ``size`` to skip counting it. If ``rows`` is
    small enough to broadcast, filtering costs more than it saves, so all rows are ``possible``.
    """
    if is_within_broadcast_limit(rows):
        return BloomSplit(rows, rows.limit(0))
    size = build_df.count() if size is None else size
    num_blocks = min(size // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)

    def extract_index(offset: int, modulus: int) -> Column:
        return (F.shiftrightunsigned("_digest", offset) % modulus).cast("int")

    one = F.lit(1).cast("bigint")
    dtypes = dict(rows.dtypes)
    masks = [
        F.call_function("shiftleft", one, extract_index(offset, 64))
        for offset in (0, 6, 12)
    ]
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    word_idx = extract_index(18, _WORDS_PER_BLOCK)
    block_idx = extract_index(21, num_blocks)
    digest = F.xxhash64(*[F.col(key).try_cast(dtypes[key]) for key in keys]).alias(
        "_digest"
    )

    words = [
        F.bit_or(F.when(word_idx == n, bits).otherwise(0))
        for n in range(_WORDS_PER_BLOCK)
    ]
    bloom = (
        build_df.select(digest)
        .groupBy(block_idx.alias("_at"))
        .agg(F.array(*words).alias("_words"))
    )
    probed = rows.select("*", digest).join(
        F.broadcast(bloom), block_idx == F.col("_at"), "left"
    )
    is_set = F.get("_words", word_idx).bitwiseAND(bits).eqNullSafe(bits)
    return BloomSplit(
        *[
            probed.filter(condition).select(*rows.columns)
            for condition in (is_set, ~is_set)
        ]
    )


def split_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split ``rows`` by whether their key may be duplicated. Only the keys are shuffled."""
    if is_within_broadcast_limit(rows):
        return BloomSplit(rows, rows.limit(0))
    return split_by_bloom_filter(
        rows, materialize(repeated_keys(rows, keys).select(*keys)), keys
    )
