"""Tests that source mixes meet their targets exactly and sharding matches a uniform shuffle."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadweave.llm.jobs import mix_sources
from leadweave.llm.mixing import Corpus, allocate_by_weight
from leadweave.llm.recipe import compute_mix_targets
from leadweave.llm.splitting_tree import SplittingTree, sample_hypergeometric
from tests.llm.support import sample_rows, with_clashing_columns, split_words
from tests.support import make_df, rows_of, sample_dir


def make_docs_frame(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id long, source string, text string", rows)
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([5, 3, 0, 2])
    trials = 6_000
    observed = Counter(
        tuple(sample_hypergeometric(rng, counts, 4)) for _ in range(trials)
    )
    for sample, frequency in observed.items():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        assert abs(frequency - trials * probability) < 4 * math.sqrt(
            trials * probability
        )
    assert (
        sample_hypergeometric(rng, np.array([10**13, 7 * 10**12]), 10**12).sum()
        == 10**12
    )


def test_assigns_each_block_to_one_shard_regardless_of_task_split():
    tree = SplittingTree(np.array([700, 1, 0, 299]), shards=13, seed=3)

    def assign_blocks(*shard_ranges):
        leaves = (leaf for shards in shard_ranges for leaf in tree.deal(shards))
        return [
            (shard, *block) for shard, *columns in leaves for block in zip(*columns)
        ]

    assignments = assign_blocks(range(13))
    assert assignments == assign_blocks(range(4), range(4, 5), range(5, 13))
    blocks = [
        (source, n) for source, quota in enumerate(tree.quotas) for n in range(quota)
    ]
    assert sorted(assignment[1:] for assignment in assignments) == blocks
    assert set(Counter(shard for shard, *_ in assignments).values()) == {76, 77}


def test_redistributes_allocation_above_cap():
    sizes = {"a": 10, "b": 40, "c": 100, "d": 0, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert allocate_by_weight(sizes, weights, 225, 2) == {
        "a": 20,
        "b": 80,
        "c": 125,
        "d": 0,
        "e": 0,
    }


def test_job_meets_word_count_targets_exactly(spark):
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in sample_rows("documents")
    }
    rows = mix_sources(spark, sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    targets = {row.source: row.target for row in rows}
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        assert epochs <= 2
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_shards_are_balanced_and_independent_of_input_partitioning(spark, configure):
    docs = make_docs_frame(
        spark, [(n, "hot" if n % 4 else "cold", "w " * (n % 9)) for n in range(3_000)]
    )
    targets = {"hot": 6_000, "cold": 6_000}
    layout = {"block_words": 16, "shard_words": 2_400}
    samples = rows_of(Corpus(docs).draw(targets, **layout))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert rows_of(Corpus(docs.repartition(5)).draw(targets, **layout)) == samples
    word_counts = Counter()
    for shard, _, doc_id, _, sampled_words in samples:
        word_counts[shard, doc_id % 4 > 0] += sampled_words
    assert len(word_counts) == 10 and all(
        850 < total < 1_550 for total in word_counts.values()
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "b", None), (2, "b", " "), (3, None, "x y"), (4, "B", "w " * 200_000)]
    docs = make_docs_frame(
        spark, [*rows, rows[2], (5, "é", "z"), (5, "b", None), (None, "b", "no id")]
    )
    corpus = Corpus(docs)
    targets = compute_mix_targets(corpus)
    assert list(targets.items()) == [("B", 299_998.5), ("b", 0), ("é", 2), (None, 4)]
    report = corpus.account(corpus.draw(targets), targets)
    assert rows_of(report, "doc_id", "taken") == [
        (1, 0),
        (2, 0),
        (3, 4),
        (4, 299_998),
        (5, 2),
    ]

    mixed = corpus.fetch(corpus.draw(targets, whole_documents=True))
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    assert Counter(row.doc_id for row in mixed.collect()) == {3: 2, 4: 1, 5: 2}


def test_empty_input_returns_empty_mix(spark):
    corpus = Corpus(make_docs_frame(spark, []).withColumn("target", F.lit(1)))
    samples = corpus.draw(compute_mix_targets(corpus))
    assert (
        corpus.fetch(samples).collect() == corpus.account(samples, {}).collect() == []
    )
