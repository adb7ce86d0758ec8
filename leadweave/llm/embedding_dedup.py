"""Find near-duplicate embeddings using binary codes, then verify them in double precision.

1. Identical vectors are deduplicated into one weighted representative.
2. Random-hyperplane LSH tables assign the vectors to buckets (*cells*). Only their
   :mod:`binary_codes` are shuffled, and the error bounds are used to select candidates.
3. Candidates are regrouped with their full vectors. Pairs that the bounds can't rule out are
   recomputed and counted in the first table where they collide. Pairs are never emitted as rows.

A very large cluster of near-duplicates is handled as a *ball* around a sampled vector, with a
radius small enough that the triangle inequality links all its members. These links are counted
without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.llm.arrays import Ragged, as_matrix, mix64, slices_by_weight
from leadweave.llm.binary_codes import Codec, Codes
from leadweave.llm.records import (
    bounded_sample,
    deduplicate_by_key,
    with_representative,
)
from leadweave.llm.tiles import NO_PARTY, group_by_block_pairs
from leadweave.operators.components import (
    connected_components,
    local_connected_components,
)
from leadweave.operators.joins import lookup_join
from leadweave.sources.scratch import Scratch, materialize

_MAX_BATCH_ELEMENTS = 1 << 20
_PLANES_PER_TABLE = range(4, 41)
# Minimum number of sampled neighbours for a vector to become the centre of a ball.
_MIN_BALL_SUPPORT = 4
_ENCODED_SCHEMA = (
    "vec_id bigint, dimension int, party int, cells array<bigint>,"
    " bits binary, factors array<float>"
)


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    confidence: float = 1.9,
    sample_rows: int = 2_000,
    block_rows: int = 1_500,
    seed: int = 0,
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows into connected components by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Pairs below ``threshold`` are never linked. A pair at the threshold shares an LSH bucket with
    probability ``recall``, and closer pairs with higher probability. ``confidence`` widens the
    codes' error bounds. Each component is identified by its smallest ID, which is the vector kept.
    Only the index layout is fitted on a sample, of ``sample_rows`` vectors. Each task compares two
    blocks of ``block_rows`` rows.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different dimensions are never linked to each other. Rows with a null ID are dropped, and
    duplicate IDs resolve to the maximum vector. Extra columns are ignored. Empty input produces
    no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold and the recall must lie strictly between 0 and 1."
        )
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    with Scratch(vectors.sparkSession) as scratch:
        digests = scratch.keep(_hash_valid_vectors(vectors))
        members = scratch.keep(with_representative(digests, "vec_id", "digest"))
        representatives = members.filter(
            F.col("is_usable") & (F.col("vec_id") == F.col("representative"))
        )
        distinct_vectors = vectors.join(
            representatives.select("vec_id", "copies"), "vec_id"
        )

        num_distinct = representatives.count()
        sampled_ids = bounded_sample(
            representatives.select("vec_id"), "vec_id", num_distinct, sample_rows
        )
        sample = (
            vectors.join(F.broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")
        )
        index = _fit_index(
            sample, num_distinct / block_rows, threshold, recall, confidence, seed
        )

        encoded = scratch.keep(
            distinct_vectors.mapInArrow(index.encode, _ENCODED_SCHEMA)
        )
        bucket_links = _compare_in_cells(
            encoded, distinct_vectors, index, block_rows, scratch
        )
        links = scratch.keep(
            bucket_links.unionByName(_link_balls(encoded, representatives))
        )
        return materialize(_build_group_assignments(members, links))


@dataclass(frozen=True)
class _Index:
    """LSH parameters that tasks use to bucket and compare vectors, including ball ``centres``."""

    threshold: float
    confidence: float
    seed: int
    tables: int
    planes: int
    centres: list[np.ndarray]

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_vector_size(batches):
            for rows in _split_by_dimension(batch):
                unit_vectors = _to_unit_vectors(rows)
                codes = Codec(unit_vectors.shape[1], self.seed).encode(unit_vectors)
                yield pa.record_batch(
                    {
                        "vec_id": rows["vec_id"],
                        "dimension": pc.list_value_length(rows["embedding"]),
                        "party": self._balls(unit_vectors),
                        "cells": _to_ragged(self._cells(unit_vectors)).to_lists(),
                        "bits": _to_ragged(codes.bits).to_binaries(),
                        "factors": _to_ragged(codes.factors).to_lists(),
                    }
                )

    def find_suspects(self, tile: pa.Table) -> pa.Table:
        left, right, is_candidate = self._possible_pairs(tile)
        candidates = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return tile.select(["cell", "vec_id"]).take(candidates)

    def count_links(self, tile: pa.Table) -> pa.Table:
        left, right, is_candidate = self._possible_pairs(tile)
        buckets = as_matrix(tile["cells"])
        for prev_table in range(buckets[0].tolist().index(tile["cell"][0].as_py())):
            is_candidate &= (
                buckets[left, prev_table, None] != buckets[right, prev_table]
            )

        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        is_candidate = is_candidate[left_mask][:, right_mask]
        vectors = _to_scaled_vectors(tile)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        cosines = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        )
        src, dst = np.nonzero(is_candidate & (cosines >= self.threshold))
        src = left[src]
        dst = right[dst]
        copies = tile["copies"].to_numpy()

        link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = tile["vec_id"].take(local_connected_components(len(tile), src, dst))
        columns = {
            "vec_id": tile["vec_id"],
            "links": link_counts.astype(np.int64),
            "root": roots,
        }
        return pa.table(columns).filter(link_counts > 0)

    def _possible_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return left and right row indices, and a mask of pairs that may reach the threshold."""
        sides = tile["side"].to_numpy()
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        bits = Ragged.of_bytes(tile["bits"].combine_chunks()).values.reshape(
            len(tile), 2, -1
        )
        codes = Codes(bits, as_matrix(tile["factors"]))
        codec = Codec(tile["dimension"][0].as_py(), self.seed)
        pair = codes.take(left), codes.take(right)
        upper_bound = codec.estimate(*pair) + codec.error_bound(*pair, self.confidence)
        is_candidate = upper_bound >= self.threshold
        return left, right, is_candidate if sides.any() else np.triu(is_candidate, 1)

    def _cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        dimension = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimension, self.planes])
        buckets = np.empty((len(unit_vectors), self.tables), np.int64)
        for table in range(self.tables):
            sign_bits = (
                unit_vectors @ rng.standard_normal((dimension, self.planes)) >= 0
            )
            buckets[:, table] = sign_bits @ (
                1 << np.arange(self.planes)
            ) + rng.integers(1 << 62)
        return mix64(buckets).view(np.int64)

    def _balls(self, unit_vectors: np.ndarray) -> np.ndarray:
        ball_ids = np.full(len(unit_vectors), NO_PARTY, np.int32)
        for ball_id, centre in enumerate(self.centres, NO_PARTY + 1):
            if len(centre) == unit_vectors.shape[1]:
                is_inside = unit_vectors @ centre >= _ball_cosine(self.threshold)
                ball_ids[is_inside & (ball_ids == NO_PARTY)] = ball_id
        return ball_ids


def _fit_index(
    sample: pa.Table,
    num_blocks: float,
    threshold: float,
    recall: float,
    confidence: float,
    seed: int,
) -> _Index:
    """Find ball centres and the hyperplane count that minimises replication and comparison cost."""
    centres, bin_edges = [], np.linspace(-1, 1, 201)
    pair_fractions = np.zeros(len(bin_edges) - 1)
    for rows in _split_by_dimension(sample):
        unit_vectors = _to_unit_vectors(rows)
        similarity = unit_vectors @ unit_vectors.T
        is_neighbour = similarity >= _ball_cosine(threshold)
        for row in np.argsort(
            -np.where(is_neighbour, similarity, 0).sum(axis=1), kind="stable"
        ):
            if is_neighbour[row, row] and is_neighbour[row].sum() > _MIN_BALL_SUPPORT:
                centres.append(unit_vectors[row])
                is_neighbour[:, is_neighbour[row].copy()] = False
        below_threshold = similarity[similarity < threshold]
        pair_fractions += (
            np.histogram(below_threshold, len(pair_fractions), (-1, 1))[0]
            / len(sample) ** 2
        )

    def collision_probability(
        cosine: np.ndarray | float, num_planes: int
    ) -> np.ndarray:
        return (1 - np.arccos(cosine) / np.pi) ** num_planes

    def get_num_tables(num_planes: int) -> int:
        return math.ceil(
            math.log1p(-recall)
            / math.log1p(-collision_probability(threshold, num_planes))
        )

    def estimate_cost(num_planes: int) -> float:
        return get_num_tables(num_planes) * (
            1
            + num_blocks
            * pair_fractions
            @ collision_probability(bin_edges[1:], num_planes)
        )

    num_planes = min(_PLANES_PER_TABLE, key=estimate_cost)
    return _Index(
        threshold, confidence, seed, get_num_tables(num_planes), num_planes, centres
    )


def _hash_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.isnotnull(x) & (F.abs(x) < math.inf))
    is_usable = F.coalesce(
        is_finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    digest = F.struct(
        *[F.xxhash64(F.lit(salt), "embedding").alias(salt) for salt in "ab"]
    )
    return vectors.select("*", is_usable.alias("is_usable")).select(
        "vec_id", "is_usable", F.when(F.col("is_usable"), digest).alias("digest")
    )


def _compare_in_cells(
    encoded: DataFrame,
    distinct_vectors: DataFrame,
    index: _Index,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``links`` count and local component ``root`` of each linked vector per tile."""
    row_weight = F.lit(1 / block_rows)
    bucketed = encoded.withColumn("cell", F.explode("cells")).drop("cells")
    candidates = (
        group_by_block_pairs(bucketed, "cell", "vec_id", row_weight, scratch)
        .applyInArrow(
            lambda tile: index.find_suspects(tile), "cell bigint, vec_id bigint"
        )
        .groupBy("vec_id")
        .agg(F.collect_set("cell").alias("cell"))
    )
    candidate_vectors = scratch.keep(
        candidates.join(encoded, "vec_id").join(distinct_vectors, "vec_id")
    )
    bucketed = candidate_vectors.withColumn("cell", F.explode("cell"))
    return group_by_block_pairs(
        bucketed, "cell", "vec_id", row_weight, scratch
    ).applyInArrow(
        lambda tile: index.count_links(tile), "vec_id bigint, links bigint, root bigint"
    )


def _link_balls(encoded: DataFrame, representatives: DataFrame) -> DataFrame:
    members = encoded.filter(F.col("party") != NO_PARTY).join(representatives, "vec_id")
    members = members.select("party", "vec_id", "copies")
    balls = members.groupBy("party").agg(
        F.sum("copies").alias("all"), F.min("vec_id").alias("root")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    # Safe to broadcast: there are fewer balls than sampled vectors.
    return members.join(F.broadcast(balls), "party").select(
        "vec_id", link_count, "root"
    )


def _build_group_assignments(members: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("vec_id", "root").toDF("a", "b"))
    link_counts = links.groupBy(F.col("vec_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    assignments = link_counts.join(components, "node", "left").withColumnRenamed(
        "node", "representative"
    )
    component = F.coalesce("component", "representative")
    return lookup_join(members, assignments, ["representative"]).select(
        "vec_id",
        (coalesce_zero("links") + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _ball_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _rebatch_by_vector_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in slices_by_weight(dimensions, _MAX_BATCH_ELEMENTS)
        )


def _split_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    lengths = pc.list_value_length(rows["embedding"])
    return (rows.filter(pc.equal(lengths, length)) for length in lengths.unique())


def _to_scaled_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return float64 vectors, each scaled by a power of two so that squaring cannot overflow."""
    vectors = as_matrix(rows["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = _to_scaled_vectors(rows)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_ragged(array: np.ndarray) -> Ragged:
    return Ragged(array.ravel(), np.arange(len(array) + 1) * array[0].size)
