"""Tests for binary-code similarity estimates, and for embedding dedup against brute force."""

import math

import numpy as np
import pytest

from leadweave.llm.binary_codes import Codec
from leadweave.llm.embedding_dedup import group_similar_embeddings
from tests.llm.support import component_labels, with_clashing_columns
from tests.support import make_df, rows_of


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return with_clashing_columns(df.repartition(3))


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    labels = component_labels(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, labels[n], n == labels[n])
        for n in range(len(vectors))
    ]


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_estimates_are_unbiased_and_mostly_within_error_bound(dimension):
    vector = np.eye(1, dimension)
    neighbor = make_vectors_at_cosine(np.random.default_rng(0), vector, 0.9)
    errors, bounds = [], []
    for seed in range(400):
        codec = Codec(dimension, seed)
        codes = codec.encode(vector), codec.encode(neighbor)
        errors.append(codec.estimate(*codes).item() - 0.9)
        bounds.append(codec.error_bound(*codes, 1.9).item())
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))
    assert np.mean(np.abs(errors) <= bounds) >= 0.995 and max(bounds) < 0.25


def test_matches_brute_force_on_dense_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((300, 32)))
    chain = [base_vectors[2:3]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    cluster_specs = [(0, 200, 0.995), (0, 40, 0.92), (1, 120, 0.95)]
    clusters = [
        make_vectors_at_cosine(rng, base_vectors[[row] * size], cosine)
        for row, size, cosine in cluster_specs
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            *clusters,
            clusters[0][:9],
            clusters[2][:9],
            3 * base_vectors[5:9],
        ]
    )
    vectors = rng.permutation(vectors)
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert rows_of(
        group_similar_embeddings(df, recall=1 - 1e-7, block_rows=40)
    ) == brute_force_dedup(vectors)


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.standard_normal((1_000, 64)))
    above = make_vectors_at_cosine(rng, base_vectors[:600], 0.9001)
    below = make_vectors_at_cosine(rng, base_vectors[600:], 0.8999)
    vectors = np.vstack([base_vectors, above, below])
    actual = rows_of(
        group_similar_embeddings(embeddings(spark, enumerate(vectors.tolist())))
    )
    link_counts, expected_counts = (
        np.array(rows)[:, 1] for rows in (actual, brute_force_dedup(vectors))
    )
    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() / expected_counts.sum() >= 0.98


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = {20: [3.0, 4.0], 21: [3e200, 4e200], 22: [0.0, 1.0], 23: [3.0, 4.0, 0.0]}
    valid |= {24: [-1.0, 0.0], 25: [5.0, 0.0]}
    duplicates = [(20, [3.0, 4.0]), (22, [-1.0, 0.0]), (23, None), (None, [3.0, 4.0])]
    df = embeddings(spark, [*enumerate(invalid), *valid.items(), *duplicates])
    assert rows_of(
        group_similar_embeddings(df.filter("vec_id IS DISTINCT FROM 21"), threshold=0.8)
    ) == [
        *[(n, 0, n, True) for n in range(len(invalid))],
        *[(20, 1, 20, True), (22, 1, 20, False)],
        *[(n, 0, n, True) for n in (23, 24, 25)],
    ]
    large_norm_groups = group_similar_embeddings(df.filter("vec_id IN (20, 21)"))
    assert rows_of(large_norm_groups) == [(20, 1, 20, True), (21, 1, 20, False)]


def test_empty_input_returns_no_groups(spark):
    groups = group_similar_embeddings(embeddings(spark, []))
    assert (groups.columns, groups.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
