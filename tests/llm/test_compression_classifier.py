"""Test the compression classifier for held-out accuracy and absence of data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadweave.llm.compression_classifier import fit_classifier
from leadweave.llm.jobs import score_quality
from leadweave.llm.recipe import is_held_out, read_corpus_table
from tests.llm.support import documents, prose, sample_rows
from tests.support import assert_same_rows, make_df, rows_of, sample_dir


def junk(seed: int, words: int) -> str:
    """Generate synthetic spam text."""
    return prose(seed, words).upper().replace(" ", "!!! ")


def make_labels_frame(spark, rows):
    return make_df(spark, "doc_id long, label int", rows)


def test_held_out_scores_are_accurate_and_calibrated(spark):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels", "sf0.1")}
    rows = score_quality(spark, sample_dir("sf0.1")).filter("held_out").collect()
    labeled_rows = [
        (labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.doc_id in labels
    ]
    y_true, y_pred, scores = np.array(labeled_rows).T
    assert y_pred[y_true == 1].mean() >= 0.99 and y_pred[y_true == 0].mean() <= 0.12
    assert (
        abs(scores.mean() - y_true.mean()) < 0.015
        and ((scores - y_true) ** 2).mean() < 0.015
    )


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = score_quality(spark, data_dir).collect()
    assert_same_rows(score_quality(spark, str(tmp_path)).collect(), scores)


def test_handles_edge_case_documents_and_labels(spark):
    training_rows = [(n, (prose if n % 2 else junk)(n, 20 + 3 * n)) for n in range(60)]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, prose(0, 400_000)),
        (103, junk(0, 400_000)),
    ]
    edge_cases += [*[(104, prose(104, 80))] * 2, (None, prose(105, 80))]
    labels = [
        *[(n, n % 2) for n in range(60)],
        (1, 1),
        (2, 1),
        (100, 1),
        (102, None),
        (None, 0),
    ]
    model = fit_classifier(
        documents(spark, training_rows + edge_cases),
        make_labels_frame(spark, labels),
        sample_rows=50,
    )

    docs = documents(spark, edge_cases)
    scores = rows_of(docs.select("doc_id", F.round(model.score(F.col("text")))))
    assert scores == [
        (100, 0),
        (101, 0),
        (102, 1),
        (103, 0),
        (104, 1),
        (104, 1),
        (None, 1),
    ]
    expected_rows = [row for row in docs.collect() if row.doc_id in (102, 104, None)]
    assert_same_rows(model.keep_good(docs).collect(), expected_rows)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(n, prose(n, 30)) for n in range(3)])
    model = fit_classifier(docs, make_labels_frame(spark, labels))
    assert_same_rows(docs.select(model.score(F.col("text"))).collect(), [(score,)] * 3)


def test_fits_with_two_short_texts_per_class(spark):
    docs = documents(
        spark, enumerate(["fine words here", "$$$ !!!", "fine words", "$$$ !!! $$$"])
    )
    model = fit_classifier(
        docs, make_labels_frame(spark, [(0, 1), (1, 0), (2, 1), (3, 0)])
    )
    assert rows_of(model.keep_good(docs.filter("doc_id > 1")), "doc_id") == [(2,)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        fit_classifier(docs, make_labels_frame(spark, [(1, 1)]))
        .keep_good(docs)
        .collect()
        == []
    )
