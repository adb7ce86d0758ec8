"""Tests that the Jaccard join exactly matches a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadweave.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from leadweave.llm.jobs import similar_documents
from leadweave.llm.pigeonhole import Partitioning
from leadweave.llm.words import hash_whitespace_words
from leadweave.plain_sql import plain_sql
from tests.llm.support import (
    documents,
    apply_random_edits,
    brute_force_groups,
    prose,
    split_words,
)
from tests.support import assert_matches_sql, rows_of, sample_dir


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate near-duplicates around similarity thresholds and band boundaries.

    Also includes dense clusters, a transitive chain and texts with shared boilerplate.
    """
    texts = []
    for base_seed, length in enumerate([*range(4, 60), *range(60, 400, 17)]):
        base = prose(base_seed, length)
        texts += [
            base,
            base.rsplit(maxsplit=length // 11)[0],
            base.rsplit(maxsplit=length // 5)[0],
        ]
        texts += [
            apply_random_edits(base, seed, 1 + length * seed // 150)
            for seed in range(3)
        ]
    texts += [
        apply_random_edits(prose(1_000, 140), seed, 1 + seed % 9) for seed in range(150)
    ]
    texts += [prose(1_001, 30)] * 60
    texts += [
        f"{prose(1_002, 40)} {prose(seed, seed % 12)}" for seed in range(2_000, 2_060)
    ]
    chain_words = prose(1_003, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)]
    Random(1).shuffle(texts)
    return dict(enumerate(texts, -50))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_groups_match_brute_force(spark, size, percent):
    texts = make_near_duplicate_texts()
    docs = documents(spark, texts.items())
    groups = group_near_duplicates(docs, size, percent / 100, block_shingles=9_000)
    assert rows_of(groups) == brute_force_groups(texts, size, percent)


def test_handles_edge_case_rows(spark):
    words = [f"w{n}" for n in range(12)]
    long_text = prose(1, 300_000)
    texts = {
        **dict(
            enumerate(
                [None, None, "", " \t\n", "One", "one ", "one two", "É", "é", "a b"]
            )
        ),
        20: " ".join(words),
        21: " ".join(words[:-1]),
        22: " ".join(words[2:]),
        23: "again " * 50,
        24: "again " * 3,
        25: long_text,
        26: apply_random_edits(long_text, 1, 500),
        27: "z" * 2_000_000,
    }
    duplicates = [(20, texts[20]), (21, "a lesser text"), (22, None), (None, "one")]
    groups = rows_of(
        group_near_duplicates(documents(spark, [*texts.items(), *duplicates]), 3, 0.9)
    )
    assert groups == brute_force_groups(texts, 3, 90)
    assert {
        (1, 0, 1),
        (5, 1, 4),
        (8, 1, 8),
        (21, 9, 20),
        (22, 8, 22),
        (24, 1, 23),
    } <= set(groups)


def test_empty_input_returns_no_groups(spark):
    groups = group_near_duplicates(documents(spark, []))
    assert (groups.columns, groups.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = prose(1, 200)
    docs = documents(
        spark, [(3, text), (2, f"{text} more"), (2, f"{text} more"), (5, None)]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(deduped.collect()) == sorted(
        {row for row in docs.collect() if row.doc_id != 3}
    )


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        similar_documents(spark, data_dir), plain_sql("similar_documents"), data_dir
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAé\0 \n\x1f", max_size=40), min_size=1, max_size=6)
)
def test_word_hashes_match_iff_words_match(texts):
    hashes = hash_whitespace_words(pa.array(["skipped", *texts])[1:])
    words = [[word.encode().lower() for word in split_words(text)] for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(hashes.values, sum(words, [])))
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_deletion_keys_match_subset_with_one_fewer_shingle():
    partitioning = Partitioning(1, Fraction(4, 5))
    subset, superset = (
        partitioning.postings(
            pa.record_batch({"doc_id": [1], "text": [text]}), with_deletions=True
        )
        for text in ("a b c d e f", "a b c d e f g")
    )
    changed_keys = set(subset.keys[subset.is_anchor]) - set(
        superset.keys[superset.is_anchor]
    )
    assert len(changed_keys) == 1 and changed_keys <= set(
        superset.keys[~superset.is_anchor]
    )
