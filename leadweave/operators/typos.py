"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.operators.joins import lookup_join
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.sources.scratch import materialize

_COARSE_WIDTH = 8


def one_edit_pairs(
    queries: DataFrame, query_col: str, candidates: DataFrame, candidate_col: str
) -> DataFrame:
    """Return row pairs whose strings differ by one inserted, deleted or substituted code point.

    ``query_col`` and ``candidate_col`` must each hold distinct strings, and the DataFrames must not
    share column names. Matching strings are equal outside any window that covers the edit, if the
    query's window may be one character longer or shorter. The join key is therefore a hash of the
    text outside the window. Coarse windows run first: they need few keys per string and prune most
    candidates. The rest are refined to one character, where the alphabet size bounds how many
    strings share a key. A Bloom filter of the query keys drops most coarse windows before they
    are shuffled.
    """
    probes = _explode_coarse_windows(queries, query_col).withColumn(
        "_growth", F.explode(F.lit([-1, 0, 1]))
    )
    probes = probes.withColumn(
        "_key", _hash_outside_window(query_col, _COARSE_WIDTH + F.col("_growth"))
    )
    windows = _explode_coarse_windows(candidates, candidate_col)
    windows = windows.withColumn(
        "_key", _hash_outside_window(candidate_col, F.lit(_COARSE_WIDTH))
    )
    windows = materialize(split_by_bloom_filter(windows, probes, ["_key"]).possible)
    windows = materialize(
        lookup_join(windows, probes.select("_key").distinct(), ["_key"], "semi")
    )
    probes = lookup_join(probes, windows.select("_key").distinct(), ["_key"], "semi")

    # Force a sort-merge join: Spark's size estimates ignore explode, so a broadcast is unsafe.
    return (
        _refine_windows(windows, candidate_col, F.lit(1))
        .join(
            _refine_windows(probes, query_col, 1 + F.col("_growth")).hint("merge"),
            "_key",
        )
        .filter(F.levenshtein(query_col, candidate_col, 1) == 1)
        .select(*queries.columns, *candidates.columns)
        .distinct()
    )


def _explode_coarse_windows(df: DataFrame, text_col: str) -> DataFrame:
    starts = F.sequence(F.lit(0), F.length(text_col), F.lit(_COARSE_WIDTH))
    return df.withColumn("_start", F.explode(starts))


def _refine_windows(windows: DataFrame, text_col: str, width: Column) -> DataFrame:
    last_start = F.least(F.col("_start") + _COARSE_WIDTH - 1, F.length(text_col))
    refined = windows.withColumn("_start", F.explode(F.sequence("_start", last_start)))
    return refined.withColumn("_key", _hash_outside_window(text_col, width))


def _hash_outside_window(text_col: str, width: Column) -> Column:
    return F.xxhash64(
        F.left(text_col, "_start"), F.substr(text_col, F.col("_start") + width + 1)
    )
