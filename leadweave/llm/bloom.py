"""A Spark SQL Bloom filter that avoids shuffling most texts in a selective join."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the size of the broadcast filter, which has one row per 64-bit word.
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


class BloomSplit(NamedTuple):
    """A disjoint split of all rows into ``possible`` matches and definitely ``absent`` keys."""

    possible: DataFrame
    absent: DataFrame


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> BloomSplit:
    """Split ``probe_df``, without shuffling it, by whether its integer ``key`` may be in ``build_df``.

    There are no false negatives, and the false positive rate is about 1%. The rate rises beyond
    ``4 * max_words`` keys, so an exact join must follow. Null keys may end up in either output.
    All columns are preserved, regardless of their names.
    """
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, max_words)

    def word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(num_words))

    def bit_mask(value: Column) -> Column:
        positions = [
            F.pmod(F.hash(F.lit(n), value), F.lit(64)) for n in range(_BITS_PER_KEY)
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        ]
        return reduce(lambda a, b: a.bitwiseOR(b), masks)

    build_key, probe_key = (df[key].cast("bigint") for df in (build_df, probe_df))
    bloom = build_df.groupBy(word_index(build_key).alias("word")).agg(
        F.bit_or(bit_mask(build_key)).alias("bits")
    )
    is_set = (word_index(probe_key) == bloom["word"]) & (
        bloom["bits"].bitwiseAND(bit_mask(probe_key)) == bit_mask(probe_key)
    )
    return BloomSplit(
        *[probe_df.join(F.broadcast(bloom), is_set, how) for how in ("semi", "anti")]
    )
