"""Detect license text in documents using only Spark SQL functions.

Documents are split into overlapping windows of shingles. Each window's MinHash LSH bands are joined
to a broadcast index of templates, and each candidate is verified by exact shingle containment.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.llm.bloom import split_by_bloom_filter
from leadweave.llm.license_templates import TEMPLATES, Template
from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import literal_rows
from leadweave.sources.scratch import materialize

SHINGLE_WORDS = 3
WINDOW, STRIDE = 8, 4
# Limits the size of the broadcast index, which has a few dozen rows per template word.
MAX_TEMPLATE_CHARACTERS = 5_000_000

# MinHashes are computed in groups of four. A group forms one 4-row, two 2-row or four 1-row bands.
_MINHASHES_PER_GROUP = 4
_BAND_ROWS = (4, 2, 1)


class BandPlan(NamedTuple):
    """LSH parameters: MinHash ``groups`` per window, and ``rows`` per band for each template."""

    groups: int
    rows: list[int]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = 0.8,
    miss_chance: float = 0.001,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``template`` (its list index) and ``containment`` per match.

    A template matches if the document contains at least the ``containment`` fraction of its
    three-word shingles, ignoring case and punctuation. The false negative probability for a
    contiguous occurrence is at most ``miss_chance``. When templates are variants of each other,
    such as versions of a license, only the best match is reported, including ties.

    Texts are never truncated; null and empty texts match nothing. Rows with the same id and text
    are deduplicated, and all others are scanned independently, even with a null id. Other columns
    are ignored, and empty input produces no rows.
    """
    if not templates or sum(len(t.text) for t in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Expected templates of 1 to {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    template_rows = [
        {"template": template_id, **t._asdict()}
        for template_id, t in enumerate(templates)
    ]
    schema = "template int, license string, text string"
    templates_df = literal_rows(docs.sparkSession, template_rows, schema)
    shingle_counts = sorted(
        templates_df.select("template", F.size(_words()) - SHINGLE_WORDS + 1).collect()
    )
    plan = plan_bands([count for _, count in shingle_counts], containment, miss_chance)

    index = (
        _band_keys(templates_df, "template", stride=1, groups=plan.groups)
        .filter(F.col("rows") == F.lit(plan.rows)[F.col("template")])
        .select("key", "template")
        .distinct()
    )
    # Hash the id and text into a surrogate key, since doc_id may be null or duplicated.
    docs = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    lsh_matches = materialize(
        _band_keys(docs, "row", STRIDE, plan.groups)
        .join(F.broadcast(index), "key")
        .select("row", "template")
        .distinct()
        .groupBy("row")
        .agg(F.collect_list("template").alias("templates"))
    )
    candidates = lookup_join(
        split_by_bloom_filter(docs, lsh_matches, "row").possible,
        lsh_matches,
        ["row"],
        "inner",
    )
    return _verify(candidates, templates_df, containment)


def plan_bands(
    shingle_counts: Sequence[int], containment: float, miss_chance: float
) -> BandPlan:
    """Choose the fewest MinHashes and most selective bands per template within ``miss_chance``."""
    if min(shingle_counts) < 1:
        raise ValueError(f"A template needs at least {SHINGLE_WORDS} words.")
    if not (0.5 <= containment <= 1 and 0 < miss_chance < 1):
        raise ValueError(
            "The containment must lie in [0.5, 1], and the miss chance in (0, 1)."
        )
    similarities = [jaccard_lower_bound(count, containment) for count in shingle_counts]

    def meets_recall_target(similarity: float, groups: int, rows: int) -> bool:
        return (1 - similarity**rows) ** (
            groups * _MINHASHES_PER_GROUP // rows
        ) <= miss_chance

    groups = 1
    while not meets_recall_target(min(similarities), groups, rows=1):
        groups += 1
    rows = [
        next(r for r in _BAND_ROWS if meets_recall_target(similarity, groups, r))
        for similarity in similarities
    ]
    return BandPlan(groups, rows)


def jaccard_lower_bound(num_shingles: int, containment: float) -> float:
    """Return a Jaccard lower bound for the closest windows of an occurrence and its template."""
    max_changed = num_shingles - math.ceil(containment * num_shingles - 1e-9)
    full_windows = (num_shingles - STRIDE + 1) // WINDOW
    if full_windows > 0:
        overlap = WINDOW - max_changed // full_windows
    else:
        overlap = (
            min(num_shingles, math.ceil((num_shingles + WINDOW - STRIDE) / 2))
            - max_changed
        )
    return overlap / (WINDOW + min(num_shingles, WINDOW) - overlap)


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _band_keys(texts: DataFrame, id_col: str, stride: int, groups: int) -> DataFrame:
    """Return ``id_col`` with the ``rows`` and ``key`` of every band in every window.

    Windows and bands are exploded into rows with scalar columns rather than nested arrays. This
    keeps them in the same codegen stage as the downstream join, so they are never materialized.
    """
    last_shingle = F.size("words") - SHINGLE_WORDS
    last_start = F.greatest(last_shingle - WINDOW + stride, F.lit(0))
    starts = F.when(last_shingle >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))
    windows = texts.select(id_col, _words().alias("words")).withColumn(
        "start", F.explode(starts)
    )

    word_offsets = range(WINDOW + SHINGLE_WORDS - 1)
    word_hashes = [
        F.hash(F.get("words", F.col("start") + n)).alias(f"word_{n}")
        for n in word_offsets
    ]
    windows = windows.select(
        id_col, (last_shingle - F.col("start")).alias("room"), *word_hashes
    )

    def hash_shingle(offset: int) -> Column:
        return F.hash(*[f"word_{offset + n}" for n in range(SHINGLE_WORDS)])

    # Pad past the end of the text with the first shingle, which leaves the MinHashes unchanged.
    shingles = {
        f"shingle_{n}": F.when(F.col("room") >= n, hash_shingle(n)).otherwise(
            hash_shingle(0)
        )
        for n in range(WINDOW)
    }
    seed_groups = [
        F.struct(
            *[
                F.hash(F.lit(group), F.lit(n)).alias(f"seed_{n}")
                for n in range(_MINHASHES_PER_GROUP)
            ]
        )
        for group in range(groups)
    ]
    minhashes = {
        f"min_{n}": F.least(
            *[F.hash(F.col(s).bitwiseXOR(F.col(f"seed_{n}"))) for s in shingles]
        )
        for n in range(_MINHASHES_PER_GROUP)
    }
    bands = [
        list(minhashes)[n : n + rows]
        for rows in _BAND_ROWS
        for n in range(0, _MINHASHES_PER_GROUP, rows)
    ]
    keys = F.posexplode(F.array(*[F.xxhash64(*band) for band in bands])).alias(
        "band", "key"
    )
    return (
        windows.select(id_col, *[value.alias(name) for name, value in shingles.items()])
        .select("*", F.inline(F.array(*seed_groups)))
        .select(id_col, *[value.alias(name) for name, value in minhashes.items()])
        .select(id_col, keys)
        .withColumn("rows", F.lit([len(band) for band in bands])[F.col("band")])
    )


def _with_shingles(texts: DataFrame, output_col: str) -> DataFrame:
    starts = F.sequence(F.lit(1), F.size("words") - SHINGLE_WORDS + 1)
    shingles = F.transform(
        starts, lambda n: F.array_join(F.slice("words", n, SHINGLE_WORDS), " ")
    )
    tokenized = texts.withColumn("words", _words())
    return tokenized.withColumn(output_col, F.array_distinct(shingles)).drop(
        "text", "words"
    )


def _verify(
    candidates: DataFrame, templates_df: DataFrame, containment: float
) -> DataFrame:
    """Filter by exact containment and drop matches whose shingles a better match fully covers."""
    matched_shingles = F.array_intersect("wanted", "shingles")
    containment_score = F.size("found") / F.size("wanted")
    matches = (
        _with_shingles(candidates, "shingles")
        .withColumn("template", F.explode("templates"))
        .join(F.broadcast(_with_shingles(templates_df, "wanted")), "template")
        .withColumn("found", matched_shingles)
        .withColumn("containment", containment_score)
        .filter(F.col("containment") >= containment)
        .groupBy("row", "doc_id")
        .agg(
            F.collect_set(
                F.struct("license", "template", "containment", "found")
            ).alias("all")
        )
    )

    def is_best_match(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            uncovered = F.array_except(match["found"], other["found"])
            return (other["containment"] > match["containment"]) & (
                F.size(uncovered) == 0
            )

        return ~F.exists("all", subsumes_match)

    return matches.select("doc_id", F.inline(F.filter("all", is_best_match))).drop(
        "found"
    )
