"""Test that Bloom filter splits preserve all rows and matches, even with a saturated filter."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadweave.incremental.keyed import KeyedTable, AggregateTable
from leadweave.operators import sieve
from leadweave.sources.scratch import Scratch
from tests.support import assert_same_rows, make_df, rows_of


@pytest.fixture(autouse=True)
def large_routes(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize(
    ("max_blocks", "most_possible"), [(sieve.MAX_BLOCKS, 700), (1, 5_001)]
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_blocks, most_possible
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    keys = [None, *range(5_000)]
    lookup_keys = [None, *range(0, 5_000, 10)]
    df = make_df(spark, "key long", zip(keys))
    split_dfs = sieve.split_by_bloom_filter(
        df, make_df(spark, "key int", zip(lookup_keys)), ["key"]
    )
    candidates, unmatched = map(rows_of, split_dfs)
    assert set(zip(lookup_keys)) <= set(candidates) and len(candidates) <= most_possible
    assert_same_rows(candidates + unmatched, zip(keys))


def test_duplicate_keys_are_never_classified_as_unique(spark):
    keys = [None, None, 7, *range(500)]
    df = make_df(spark, "key long", zip(keys))
    candidates, unique_rows = map(
        rows_of, sieve.split_duplicate_candidates(df, ["key"])
    )
    assert not {(None,), (7,)} & set(unique_rows) and len(unique_rows) > 480
    assert_same_rows(candidates + unique_rows, zip(keys))


def test_compacting_changes_preserves_bucket_assignment(spark, warehouse):
    def make_counts(start, end, count):
        return spark.range(start, end).select(
            "id", F.lit(count).cast("bigint").alias("count")
        )

    keyed_table = KeyedTable("things", ["id"], bucket_rows=10)
    agg_table = AggregateTable(
        "counts", ["id"], "id bigint, count bigint", bucket_rows=10
    )
    txn = warehouse.draft()
    keyed_table.create(txn, make_counts(0, 300, 1), 300)
    agg_table.create_beside(
        txn, keyed_table, keyed_table.read(txn), make_counts(300, 310, 2)
    )
    for value, retractions_df in [
        (4, make_counts(5, 50, -1)),
        (5, make_counts(50, 60, -1)),
    ]:
        keyed_table.replace_keys(
            txn, Scratch(spark), make_counts(250, 310, 1), make_counts(300, 310, value)
        )
        agg_table.add(txn, retractions_df)

    expected = {
        keyed_table.name: [(n, 1) for n in range(250)]
        + [(n, 5) for n in range(300, 310)],
        agg_table.name: [(n, 1 + (n >= 300)) for n in [*range(5), *range(60, 310)]],
    }
    for table in (keyed_table, agg_table):
        assert f"{table.name}_changes" not in txn
        assert rows_of(table.read(txn)) == expected[table.name]
        assert rows_of(table.read_keys(txn, make_counts(100, 101, 1))) == [(100, 1)]
        for folder in txn.folders(f"{table.name}_settled"):
            assert len(list(Path(folder).glob("*.parquet"))) <= 3
