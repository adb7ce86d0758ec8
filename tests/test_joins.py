"""Tests that salted and as-of joins match reference results and spread skewed keys."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from leadweave.operators import joins
from leadweave.operators.asof import asof_join, asof_total
from leadweave.operators.rows import repeat_rows, sort_by_key
from tests.support import assert_same_rows, make_df, rows_of


@pytest.fixture
def shuffled(configure):
    """Disable auto-broadcast and partition coalescing so small tables shuffle like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_PIECE", 5)
    monkeypatch.setattr(joins, "PAIRED_ROWS_PER_PIECE", 5)


def make_keyed_df(spark, value_col, keys):
    rows = [(key, i % 3) for i, key in enumerate(keys)]
    return make_df(spark, f"key long, {value_col} long", rows).repartition(8)


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("shuffled", "tiny_pieces")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_unsalted_join(spark, how, nulls_match):
    facts = make_keyed_df(spark, "fact", [1] * 40 + [None] * 30 + [7] * 20 + [2, 3, 4])
    dimension = make_keyed_df(spark, "value", [1, 2, 2, 5, None])
    condition = (
        facts.key.eqNullSafe(dimension.key)
        if nulls_match
        else facts.key == dimension.key
    )
    unsalted = facts.join(dimension, condition, how).drop(dimension.key)
    salted = joins.lookup_join(facts, dimension, ["key"], how, nulls_match=nulls_match)
    assert rows_of(salted) == rows_of(unsalted)


@pytest.mark.usefixtures("shuffled", "tiny_pieces")
def test_lookup_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(4000, numPartitions=32).select(
        F.floor(F.col("id") / 4000).alias("key")
    )
    assert (
        get_max_partition_share(
            joins.lookup_join(duplicates, make_keyed_df(spark, "value", [0]), ["key"])
        )
        < 0.4
    )


@pytest.mark.usefixtures("shuffled", "tiny_pieces")
def test_many_to_many_join_matches_unsalted_join_and_limits_skew(spark):
    left = make_keyed_df(spark, "one", [1] * 90 + [2] * 30 + [3, 4, None])
    right = make_keyed_df(spark, "other", [1] * 80 + [3] * 30 + [2, 5, None])
    joined = joins.join_many_to_many(left, right, ["key"])
    assert rows_of(joined) == rows_of(left.join(right, "key"))
    assert get_max_partition_share(joined) < 0.4


def test_asof_joins_match_brute_force(spark):
    rng = Random(5)
    keys = ["a", "b", "c", None]
    days = [None, *[date(2024, 1, 1) + timedelta(days=n) for n in range(12)]]
    values = [None, 1, 2, 3]
    timeline = [(k, d, rng.choice(values)) for k in keys for d in rng.sample(days, 4)]
    facts = [
        (fact_id, rng.choice([*keys, "d"]), rng.choice(days)) for fact_id in range(200)
    ]

    expected_latest, expected_totals = [], []
    for fact in facts:
        _, key, as_of = fact
        history = [(d, v) for k, d, v in timeline if key and k == key and d]
        matches = sorted((d, v) for d, v in history if as_of and d <= as_of)
        expected_latest.append((*fact, matches[-1][1] if matches else None))
        expected_totals.append((*fact, sum(value or 0 for _, value in matches) or None))

    join_args = (
        make_df(spark, "id long, key string, asked date", facts),
        make_df(spark, "key string, day date, value long", timeline),
        ["key"],
        "asked",
        "id",
    )
    assert_same_rows(asof_join(*join_args).collect(), expected_latest)
    assert_same_rows(asof_total(*join_args, "value").collect(), expected_totals)


@pytest.mark.usefixtures("shuffled")
def test_asof_join_spreads_single_key_and_day_across_partitions(spark):
    day = date(2024, 1, 1)
    facts = spark.range(999).withColumns({"key": F.lit("a"), "asked": F.lit(day)})
    timeline = make_df(spark, "key string, day date, value long", [("a", day, 1)])
    assert (
        get_max_partition_share(asof_join(facts, timeline, ["key"], "asked", "id"))
        < 0.4
    )


@pytest.mark.usefixtures("shuffled")
def test_repeat_rows_expands_counts_across_partitions(spark):
    counts = [("one", 1), ("chunk", 10_000), ("over", 10_001), ("many", 500_000)]
    repeated = repeat_rows(make_df(spark, "name string, copies long", counts), "copies")
    assert_same_rows(repeated.groupBy("name").count().collect(), counts)
    assert get_max_partition_share(repeated) < 0.4


def test_sort_by_key_puts_nulls_last(spark):
    rows = sort_by_key(
        make_keyed_df(spark, "value", [3, None, 1, 3, 2]), "key"
    ).collect()
    assert [row.key for row in rows] == [1, 2, 3, 3, None]
