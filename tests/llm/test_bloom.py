"""Test that the Bloom filter split loses no rows and has no false negatives, even if saturated."""

import pytest

from leadweave.llm.bloom import split_by_bloom_filter
from tests.llm.support import with_clashing_columns
from tests.support import make_df


def ids(rows) -> list:
    return [row.id for row in rows.collect()]


@pytest.mark.parametrize(
    ("max_words", "most_possible"), [(1 << 20, 2_400), (1, 20_000)]
)
def test_split_preserves_rows_without_false_negatives(spark, max_words, most_possible):
    df = spark.range(-10_000, 10_000).selectExpr(
        "int(id) AS id", "'x' AS word", "'y' AS bits"
    )
    splits = split_by_bloom_filter(
        df, spark.range(-10_000, 10_000, 10), "id", max_words
    )
    candidate_ids, absent_ids = map(ids, splits)
    assert sorted(candidate_ids + absent_ids) == list(range(-10_000, 10_000))
    assert all(key % 10 for key in absent_ids) and len(candidate_ids) <= most_possible


@pytest.mark.parametrize("listed", [[], [(None,)], [(1,), (1,)]])
def test_handles_empty_null_and_duplicate_keys(spark, listed):
    df = with_clashing_columns(make_df(spark, "id long", [(None,), (1,), (1,), (2,)]))
    candidate_df, absent_df = split_by_bloom_filter(
        df, make_df(spark, "id long", listed), "id"
    )
    assert candidate_df.columns == absent_df.columns == df.columns
    assert sorted(ids(candidate_df) + ids(absent_df), key=str) == [1, 1, 2, None]
