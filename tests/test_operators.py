"""Test the ordered, graph and similarity operators against brute-force implementations."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadweave.operators.components import connected_components
from leadweave.operators.markov import reach_without
from leadweave.operators.ordered import SplitWindow, exact_medians, exact_quantiles
from leadweave.operators.typos import one_edit_pairs
from tests.brute_force import reach_probability, one_edit_apart
from tests.odd_tables import SMILE
from tests.support import assert_same_rows, make_df, rows_of


@pytest.fixture
def many_blocks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("many_blocks")
def test_split_window_matches_native_window(spark):
    rng = Random(1)
    rows = [(rng.choice("aaaaaabc"), n, rng.choice([None, 1, 2])) for n in range(400)]
    window = SplitWindow(keys=["key"], order=["place"])
    blocks_df = window.cut(make_df(spark, "key string, place long, value long", rows))
    assert blocks_df.filter("key = 'a'").select("_block").distinct().count() > 4

    blocks_df = blocks_df.filter("place NOT BETWEEN 100 AND 250")
    value, one = F.col("value"), F.lit(1)
    native_window = Window.partitionBy("key").orderBy("place")
    for actual_df, native_expr in [
        (window.with_previous(blocks_df, "result", value), F.lag(value)),
        (window.with_next(blocks_df, "result", value), F.lead(value)),
        (window.with_running_sum(blocks_df, "result", one), F.sum(one)),
    ]:
        expected_df = blocks_df.withColumn("result", native_expr.over(native_window))
        assert rows_of(actual_df, "place", "result") == rows_of(
            expected_df, "place", "result"
        )


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize(
    "values",
    [
        [],
        [5],
        [1, 2, 4, 10],
        [0] * 300 + list(np.random.default_rng(0).normal(size=403)),
    ],
    ids=["none", "one", "few", "mostly equal"],
)
def test_exact_quantiles_interpolate(spark, values):
    df = make_df(spark, "x double", [(x,) for x in [*values, None]])
    fractions = {"low": 0.0, "quarter": 0.25, "half": 0.5, "most": 0.9, "high": 1.0}
    expected = np.quantile(values, list(fractions.values())) if values else [None] * 5
    assert_same_rows(exact_quantiles(df, "x", **fractions).collect(), [expected])


@pytest.mark.usefixtures("many_blocks")
def test_medians_are_exact_for_keys_that_span_blocks(spark):
    rng = Random(2)
    values = {
        key: [rng.randint(0, 99) / 2 for _ in range(key)] for key in (1, 2, 3, 4, 300)
    }
    rows = [(key, value) for key, group in values.items() for value in [*group, None]]
    medians_df = exact_medians(
        make_df(spark, "key int, value double", rows), "key", "value", "mid"
    )
    assert rows_of(medians_df) == [
        (key, np.median(group)) for key, group in values.items()
    ]


@pytest.mark.parametrize("coalesce", ["false", "true"], ids=["many tasks", "few tasks"])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, coalesce
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    rng = Random(3)
    chain = list(pairwise(range(-100, 100)))
    star = [(1100, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*chain, *star, *random_edges, *random_edges[:9], (5000, 5000)]

    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]

    actual_df = connected_components(make_df(spark, "a long, b long", edges))
    assert_same_rows(actual_df.collect(), expected)


def test_one_edit_pairs_match_brute_force(spark):
    variants = [
        "".join(chars)
        for size in range(4)
        for chars in product(f"ab{SMILE}", repeat=size)
    ]
    affixes = [("", ""), ("x" * 6, ""), ("x" * 7, "y" * 9), ("x" * 15, "y" * 270)]
    texts = [
        head + infix + tail
        for head, tail in affixes
        for infix in variants
        if head + infix
    ]
    queries = Random(1).sample(texts, 70)
    candidates = Random(2).sample(texts, 110)
    pairs_df = one_edit_pairs(
        make_df(spark, "asked string", zip(queries)),
        "asked",
        make_df(spark, "known string", zip(candidates)),
        "known",
    )
    assert_same_rows(
        pairs_df.collect(),
        [p for p in product(queries, candidates) if one_edit_apart(*p)],
    )


@pytest.mark.parametrize("states_per_task", [3, 100])
def test_reach_without_matches_brute_force(spark, states_per_task):
    rng = Random(4)
    states = list("abcdefgh")
    transitions = {("start", state): rng.randint(1, 9) for state in states[:6]}
    for state in states:
        transitions[state, rng.choice(["goal", None])] = 30
        transitions |= {
            (state, target): rng.randint(1, 9) for target in rng.sample(states, 3)
        }

    counts = [(*edge, count) for edge, count in transitions.items()]
    transitions_df = make_df(spark, "origin string, target string, count long", counts)
    actual_df = reach_without(transitions_df, "start", "goal", states_per_task)
    baseline = reach_probability(transitions)
    expected = [
        (state, baseline, reach_probability(transitions, avoiding=state))
        for state in states
    ]
    assert_same_rows(rows_of(actual_df, "state", "reach", "reach_without"), expected)


def test_reach_without_handles_hundreds_of_states(spark):
    states = [f"state {number}" for number in range(300)]
    counts = [
        (*edge, 1) for s in states for edge in [("start", s), (s, "goal"), (s, None)]
    ]
    transitions_df = make_df(spark, "origin string, target string, count long", counts)
    actual = rows_of(
        reach_without(transitions_df, "start", "goal"), "state", "reach_without"
    )
    assert_same_rows(actual, [(state, 0.5 * 299 / 300) for state in states])
