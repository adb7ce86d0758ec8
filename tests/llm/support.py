"""Synthetic text for the corpus tests, and reference implementations of shared operator logic."""

import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_dir

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    *[
        "size",
        "count",
        "key",
        "row",
        "score",
        "words",
        "start",
        "shard",
        "place",
        "epoch",
        "party",
    ],
    *[
        "side",
        "root",
        "path",
        "label",
        "digest",
        "representative",
        "component_id",
        "_0",
        "a.b",
    ],
]


def prose(seed: int, words: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text with word frequencies skewed towards low word ids."""
    rng = Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(words))
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeioutnsrl")
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        inserted = [f"x{rng.randrange(99)}"] * rng.randint(0, 1)
        words[position : position + rng.randint(0, 1)] = inserted
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names and must pass through operators unchanged."""
    return df.select(
        "*", *[F.lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS]
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) pairs, with clashing columns added."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def component_labels(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(
    texts: dict[int, str | None], size: int, threshold_percent: int
) -> list[tuple]:
    """Return (id, shingle count, component) for each text, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - size + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + size]) for start in starts}

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingles[a] & shingles[b])
        return (
            0
            < threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
            <= 100 * overlap
        )

    edges = [pair for pair in combinations(shingles, 2) if is_similar(*pair)]
    components = component_labels(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )
