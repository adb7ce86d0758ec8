"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.operators.joins import lookup_join
from leadweave.sources.scratch import Scratch, materialize

_EDGES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (``a``, ``b``) to another node.

    Node ids are bigints, and each component is labelled with its minimum id. Every iteration
    partitions the edges by node. Each task contracts its local components into the node with the
    lowest seeded hash, and nodes shared between tasks produce the next iteration's edges. This
    shrinks the graph by a constant factor regardless of its shape, so a chain of n edges takes
    O(log n) iterations. The edges of a high-degree node may be split across any number of tasks.
    """
    with Scratch(edges.sparkSession) as scratch:
        mappings = []
        edges = edges.filter(F.col("a") != F.col("b"))
        while not mappings or not edges.isEmpty():
            contracted = scratch.keep(_contract(edges, seed=len(mappings)))
            mappings.append(contracted.select("node", "component"))
            edges = contracted.select(
                F.col("component").alias("a"), F.explode("others").alias("b")
            )

        labels = mappings.pop()
        for contracted in reversed(mappings):
            labels = scratch.keep(_relabel(contracted, labels))
        min_nodes = (
            labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        return materialize(_relabel(labels, min_nodes))


def local_connected_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``size - 1`` with the minimum node of their component, in memory."""
    root = np.arange(size)
    while (is_unmerged := root[a] != root[b]).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Contract once, returning each ``node``'s minimum root (``component``) and the ``others``."""
    symmetric = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    # Sorting keeps a node's edges contiguous and makes task retries deterministic.
    partitioned = (
        edges.select(F.inline(symmetric))
        .hint("rebalance", "a")
        .sortWithinPartitions("a", "b")
    )
    # Hashing a single bigint is a bijection, so the hash uniquely identifies its node.
    hashed = partitioned.withColumns(
        {f"draw_{end}": F.xxhash64(F.lit(seed), end) for end in "ab"}
    )
    merge = partial(_merge_in_chunks, size=_EDGES_IN_MEMORY)
    min_root = F.array_min("roots")
    return (
        hashed.mapInArrow(merge, "node bigint, root bigint")
        .groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
        .select(
            "node",
            min_root.alias("component"),
            F.array_remove("roots", min_root).alias("others"),
        )
    )


def _merge_in_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield _merge(buffer)
            buffer = []
    if buffer:
        yield _merge(buffer)


def _merge(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    a, b, hash_a, hash_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches)
    )
    _, first_idx, inverse = np.unique(
        np.r_[hash_a, hash_b], return_index=True, return_inverse=True
    )
    nodes = np.r_[a, b][first_idx]
    roots = local_connected_components(len(nodes), *inverse.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(df, labels.toDF("component", "label"), ["component"])
    return labelled.select("node", F.coalesce("label", "component").alias("component"))
