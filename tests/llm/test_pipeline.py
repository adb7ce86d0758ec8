"""Tests for the output of each corpus pipeline stage on sample data and edge-case rows."""

import shutil
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from leadweave.llm.recipe import read_corpus_table
from leadweave.llm.tokenizing import read_tokenizer
from leadweave.sources.scratch import materialize
from tests.llm.support import (
    brute_force_groups,
    sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, rows_of, sample_dir


@pytest.fixture(scope="module")
def results(spark):
    data_dir = sample_dir("sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_stages_return_subset_of_input_rows(results):
    *tables, _ = results.values()
    for before, after in zip(tables, tables[1:]):
        assert set(after) < set(before)


def test_quality_filter_keeps_high_quality_and_drops_low_quality(results):
    retained_ids = {row.doc_id for row in results["filter_quality"]}
    retention_rates = [
        np.mean(
            [
                row["doc_id"] in retained_ids
                for row in sample_rows("labels")
                if row["quality"] == label
            ]
        )
        for label in (0, 1)
    ]
    assert retention_rates[0] < 0.2 and retention_rates[1] > 0.98


def test_deduplicate_keeps_one_document_per_group(results):
    groups = brute_force_groups(
        {row.doc_id: row.text for row in results["filter_quality"]}, 5, 80
    )
    assert sorted(row.doc_id for row in results["deduplicate"]) == sorted(
        {n for *_, n in groups}
    )


def test_decontaminate_drops_only_documents_containing_benchmark_items(results):
    items = [item["text"] for item in sample_rows("benchmark")]
    clean_rows = [
        row
        for row in results["deduplicate"]
        if not any(item in row.text for item in items)
    ]
    assert_same_rows(results["decontaminate"], clean_rows)


def test_mix_upsamples_by_50_percent_and_is_fully_tokenized(results):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in results[name])
        for name in ("decontaminate", "mix")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert max(Counter(results["mix"]).values()) == 2

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = []
    offset = 0
    for row in results["mix"]:
        ids = np.array([*tokenizer.encode(row.text).ids, 2], "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(results["tokenize"], expected)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("filter_quality", [3, 3, 4, 5, None]),
        ("deduplicate", [1, 2, 3, 5]),
        ("decontaminate", [1, 2, 3, 3, 4, 5, None]),
        ("mix", [3, 3, 4, 4, 5]),
        ("tokenize", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_handles_edge_case_rows(spark, results, name, expected):
    *_, text, longer_text = sorted(
        (row.text for row in results["decontaminate"]), key=len
    )[:-20]
    rows = [(1, None, None), (2, "", "a"), *[(3, text, None)] * 2, (4, text, None)]
    rows += [(5, "\n".join([longer_text] * 150), "a"), (None, text, "a")]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    result = dict(STAGES)[name](spark, docs, sample_dir("sf0.01"))
    assert rows_of(result, "doc_id") == list(zip(expected))
    assert name == "tokenize" or result.columns == docs.columns


def test_pipeline_handles_empty_input(spark, tmp_path):
    for table in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir('sf0.01')}/{table}.parquet", tmp_path)
    empty_docs = read_corpus_table(spark, sample_dir("sf0.01"), "documents").limit(0)
    empty_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
