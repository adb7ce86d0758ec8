"""Tests for block-max WAND against brute-force scoring, and for benchmark leak detection."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadweave.llm.arrays import lengths_to_segment_ids
from leadweave.llm.bm25 import BlockMaxIndex
from leadweave.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    split_question_and_answer,
    with_leaks,
)
from leadweave.llm.jobs import find_benchmark_leaks
from leadweave.llm.words import hash_alphanumeric_words
from tests.llm.support import documents, apply_random_edits, prose, sample_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows_of,
    sample_dir,
)

# Synthetic benchmark items.
QUESTION = prose(1, 30)
ANSWER = prose(2, 45)
ESSAY = prose(3, 700)
ITEMS = [
    (1, QUESTION, ANSWER),
    (2, ESSAY, "42"),
    (3, "Which is true?", "All of them are"),
]


def make_items_frame(spark, rows):
    return make_df(spark, "item_id long, question string, answer string", rows)


def brute_force_scores(entries: list[str], queries: list[str]) -> dict[tuple, float]:
    term_counts = [Counter(entry.split()) for entry in entries]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    mean_length = np.mean([counts.total() for counts in term_counts])
    scores = {}
    for entry_id, counts in enumerate(term_counts):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        weights = {
            term: math.log((len(entries) + 1) / (doc_freqs[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in counts.items()
        }
        for query_id, text in enumerate(queries):
            matched_weight = sum(weights.get(term, 0) for term in set(text.split()))
            scores[query_id, entry_id] = matched_weight and matched_weight / sum(
                weights.values()
            )
    return scores


@pytest.mark.parametrize("block_postings", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.11, 0.47, 0.93])
def test_wand_retrieves_all_entries_above_threshold(block_postings, threshold):
    entries = [prose(n, n % 17, vocabulary=300) for n in range(200)]
    queries = [prose(1_000 + n, 3 * n, vocabulary=400) for n in range(50)]
    index = BlockMaxIndex(hash_alphanumeric_words(pa.array(entries)), block_postings)
    words = hash_alphanumeric_words(pa.array(queries))
    positions, terms = index.look_up(words.values)
    hits = index.search(
        lengths_to_segment_ids(words.lengths)[positions], terms, threshold
    )
    expected = {
        k: v for k, v in brute_force_scores(entries, queries).items() if v >= threshold
    }
    assert len(hits.scores) == len(expected) > 50
    assert dict(zip(zip(hits.queries, hits.entries), hits.scores)) == pytest.approx(
        expected, 1e-4
    )


@pytest.mark.parametrize("term_words", [1, 2])
def test_detects_leaks_at_any_offset_without_false_positives(spark, term_words):
    item = f"{QUESTION} {ANSWER}"
    cases = [
        *[(f"{prose(n, n)} {item} {prose(-n, n % 70)}", [1]) for n in range(10, 140)],
        (f"“{item.upper().replace(' ', '—')}”", [1]),
        (apply_random_edits(item, 1, 4), [1]),
        (
            f"{prose(9, 300_000)} {ESSAY} Answer: 42. Which is true? All of them are.",
            [2, 3],
        ),
        (" ".join(Random(1).sample(item.split(), 75)), []),
        (f"{' '.join(item.split()[:8])} 42. Which is true?", []),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    result = with_leaks(
        docs, make_items_frame(spark, ITEMS), LeakCriteria(term_words=term_words)
    )
    assert rows_of(result, "doc_id", "leaks.item_id") == list(
        enumerate(ids for _, ids in cases)
    )


def test_question_and_answer_are_verified_separately(spark):
    docs = documents(spark, enumerate([f"Q: {QUESTION} A: {ANSWER}", QUESTION, ANSWER]))
    leaks = with_leaks(docs, make_items_frame(spark, ITEMS)).select(
        "doc_id", F.inline("leaks")
    )
    overlaps = rows_of(leaks, "doc_id", "question_overlap", "answer_overlap")
    assert overlaps == [(0, 1, 1), (1, 1, 0), (2, 0, 1)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_detects_all_leaks_when_items_exceed_index_size_limit(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    items = make_items_frame(spark, [*ITEMS, (4, ESSAY, None), (4, None, ESSAY)])
    texts = [
        f"{QUESTION} {ESSAY} Which is true? All of them are",
        ANSWER,
        ANSWER,
        "clean",
        None,
    ]
    docs = documents(spark, enumerate(texts)).withColumns(
        {
            name: F.create_map(F.lit(name), "doc_id")
            for name in ("digest", "row", "further")
        }
    )
    result = with_leaks(docs, items, index_bytes=100)
    assert result.dtypes == with_leaks(docs, items).dtypes
    expected = [[1, 2, 3, 4, 4], [1], [1], [], []]
    assert rows_of(result, "row.row", "leaks.item_id") == list(enumerate(expected))


def test_splits_item_text_into_question_and_answer(spark):
    cases = [
        ("Look. Why?", " So. Yes."),
        ("One. Two.", "\nThree."),
        ("Just one.", ""),
        ("", ""),
    ]
    items = make_df(
        spark, "text string", [*[("".join(case),) for case in cases], (None,)]
    )
    result = items.withColumns(split_question_and_answer(F.col("text")))
    assert_same_rows(rows_of(result, "question", "answer"), [*cases, (None, None)])


def test_job_flags_contaminated_documents_without_shuffle(spark):
    items = [item["text"].upper() for item in sample_rows("benchmark")]
    texts = {doc["doc_id"]: doc["text"].upper() for doc in sample_rows("documents")}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flags = find_benchmark_leaks(spark, sample_dir("sf0.01"))
    assert "Exchange" not in get_executed_plan(flags)
    assert_same_rows(rows_of(flags, "doc_id", "contaminated"), expected)


def test_handles_edge_case_rows(spark):
    items = make_items_frame(
        spark, [(None, QUESTION, None), (4, None, None), (5, "", "?"), *ITEMS[1:] * 2]
    )
    docs = documents(
        spark, [(1, None), (2, ""), *[(3, "clean")] * 2, (3, ESSAY), (None, QUESTION)]
    )
    leaks = with_leaks(docs, items).select("doc_id", F.inline("leaks"))
    assert rows_of(leaks, "doc_id", "item_id", "answer_overlap") == [
        (3, 2, 0),
        (None, None, None),
    ]

    docs = docs.withColumn("leaks", F.lit("mine"))
    clean_rows = [row for row in docs.collect() if row.text not in (ESSAY, QUESTION)]
    assert_same_rows(drop_contaminated(docs, items).collect(), clean_rows)
    assert_same_rows(
        drop_contaminated(docs, make_items_frame(spark, [])).collect(), docs.collect()
    )
    assert drop_contaminated(documents(spark, []), items).collect() == []
