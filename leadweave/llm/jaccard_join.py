"""Exact Jaccard self-join on word shingles, returned as connected components of documents.

1. Collapse documents with identical shingle sets into one representative.
2. Prefilter on the segment subsets from :mod:`pigeonhole`, dropping documents that share too few to
   have a match. Only the remaining *candidates* also index their one-deletion neighbourhoods.
3. Allocate each candidate's probe units to the segments with the shortest posting lists.
4. Verify the probed lists against the full sets inside tasks. Candidate pairs are never
   materialized as rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.llm.arrays import Ragged, lengths_to_offsets, rebatch_by_text_size
from leadweave.llm.bloom import split_by_bloom_filter
from leadweave.llm.pigeonhole import INDEX_FIELDS, SUBSET_FIELDS, Partitioning
from leadweave.llm.postings import find_shared_postings
from leadweave.llm.records import deduplicate_by_key, with_representative
from leadweave.llm.tiles import NO_PARTY, group_by_block_pairs
from leadweave.operators.components import connected_components
from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import union_by_name
from leadweave.session import changed_settings
from leadweave.sources.scratch import Scratch, materialize

BLOCK_SHINGLES = 1 << 18

# Fixed per-document verification cost in a block, added to the document's shingle count.
_DOCUMENT_WEIGHT = 256
_SETTLED, _NOT_PROBING = 1, 2
# Each step is materialized before the next, so shuffle cleanup need not wait for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_VERIFICATION_FIELDS = {
    "leader": "bigint",
    "doc_id": "bigint",
    "size": "int",
    "pieces": "bigint",
    "probed": "array<bigint>",
    "entered": "array<bigint>",
    "root": "bigint",
}


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per document (``doc_id``, ``text``).

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds 64-bit
    hashes of its distinct n-grams of ``shingle_words`` words; a shorter document forms a single
    shingle. Documents are linked when their similarity is at least ``threshold``, and a component
    is identified by its smallest id. ``block_shingles`` sizes the verification tasks and does not
    affect the result.

    Texts are never truncated. A text that is null or has no words has no shingles and matches
    nothing. Rows with a null id are dropped, and duplicate ids keep the row with the greatest text.
    Other columns are ignored, and empty input produces no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word."
        )
    spark = docs.sparkSession
    scheme = Partitioning(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    docs = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF), Scratch(spark) as scratch:
        digests = docs.mapInArrow(
            partial(_hash_shingle_sets, scheme=scheme),
            "doc_id bigint, size bigint, digest binary",
        )
        sets = materialize(
            with_representative(scratch.keep(digests), "doc_id", "digest")
        )
        prefiltered = scratch.keep(_prefilter_candidates(docs, sets, scheme))
        candidates = scratch.keep(
            split_by_bloom_filter(docs, prefiltered, "doc_id").possible.join(
                prefiltered, "doc_id"
            )
        )
        index = scratch.keep(_index(candidates, scheme))
        probes = scratch.keep(_allocate_probes(index, scheme))
        leaders = scratch.keep(_choose_leaders(probes))
        members = scratch.keep(
            _collect_members(index.filter(scheme.is_home()), probes, leaders)
        )
        load = (F.col("size") + _DOCUMENT_WEIGHT) / block_shingles
        edges = _verify(
            members, candidates.select("doc_id", "text"), scheme, load, scratch
        )
        components = connected_components(edges).toDF("representative", "component_id")
    return lookup_join(sets, components, ["representative"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "representative").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each group from :func:`group_near_duplicates`."""
    groups = group_near_duplicates(docs, shingle_words, threshold)
    duplicate_ids = materialize(
        groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    possible_duplicates, retained_docs = split_by_bloom_filter(
        deduplicate_by_key(docs, "doc_id", "text"), duplicate_ids, "doc_id"
    )
    duplicate_ids = duplicate_ids.toDF("surplus_id")
    return retained_docs.union(
        possible_duplicates.join(
            duplicate_ids, F.col("doc_id") == duplicate_ids["surplus_id"], "anti"
        )
    )


def _hash_shingle_sets(
    batches: Iterator[pa.RecordBatch], scheme: Partitioning
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        sets = scheme.sets(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        columns = [batch["doc_id"], sets.lengths, pa.array(digests, pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "size", "digest"])


def _estimate_posting_count(sets: DataFrame, postings_per_shingle: float) -> float:
    return sets.agg(F.sum(F.col("size") * postings_per_shingle + 4)).first()[0] or 0


def _prefilter_candidates(
    docs: DataFrame, sets: DataFrame, scheme: Partitioning
) -> DataFrame:
    """Return the representatives that share enough subsets in some band to possibly match."""
    build_postings = partial(scheme.postings, with_deletions=False)
    estimated_count = _estimate_posting_count(sets, scheme.subsets_per_shingle())
    return (
        find_shared_postings(docs, build_postings, SUBSET_FIELDS, estimated_count)
        .groupBy("doc_id", "band")
        .count()
        .join(sets.filter(F.col("doc_id") == F.col("representative")), "doc_id")
        .filter(scheme.segments() - F.col("count") <= scheme.distance_to_any())
        .select("doc_id", "size")
        .distinct()
    )


def _index(candidates: DataFrame, scheme: Partitioning) -> DataFrame:
    build_postings = partial(scheme.postings, with_deletions=True)
    estimated_count = _estimate_posting_count(
        candidates, scheme.subsets_per_shingle() + 1 / scheme.threshold
    )
    return find_shared_postings(
        candidates, build_postings, INDEX_FIELDS, estimated_count
    )


def _list_id(is_deletion_list: Column) -> Column:
    """Return the posting list id. Each key has two lists: full subsets and one-deletion variants."""
    return (2 * F.col("key") + is_deletion_list.cast("int")).alias("list")


def _allocate_probes(index: DataFrame, scheme: Partitioning) -> DataFrame:
    """Select the non-empty posting lists each document must probe, preferring the shortest."""
    is_deletion = F.col("is_deletion")
    cost = F.col("cost")
    unit = F.col("unit")
    list_lengths = (
        index.filter(scheme.is_home())
        .groupBy("key")
        .agg(
            F.count_if(~is_deletion).alias("whole"),
            F.count_if(is_deletion).alias("deleted"),
        )
    )

    def build_option(unit: int, is_deletion_list: bool, cost: Column) -> Column:
        list_id = _list_id(F.lit(is_deletion_list))
        return F.struct(F.lit(unit).alias("unit"), list_id, cost.alias("cost"))

    self_count = scheme.is_home().cast("int")
    probe_options = F.when(
        is_deletion, F.array(build_option(2, False, F.col("whole")))
    ).otherwise(
        F.array(
            build_option(1, False, F.col("whole") - self_count),
            build_option(2, True, F.col("deleted")),
        )
    )
    segments = (
        lookup_join(index, list_lengths, ["key"], "inner")
        .select("doc_id", "size", "band", "segment", F.inline(probe_options))
        .filter(cost > 0)
        .repartition("doc_id", "band")
        .groupBy("doc_id", "band", "segment", "size")
        .agg(
            *[
                coalesce_zero(F.sum(F.when(unit == n, cost))).alias(f"cost_{n}")
                for n in (1, 2)
            ],
            *[
                F.collect_list(F.when(unit == n, F.col("list"))).alias(f"lists_{n}")
                for n in (1, 2)
            ],
        )
    )

    # The second probe unit requires the first, so if it is cheaper, assign both their mean cost.
    mean_cost = (F.col("cost_1") + F.col("cost_2")) / 2
    unit_costs = {1: F.least("cost_1", mean_cost), 2: F.greatest("cost_2", mean_cost)}
    units = [
        F.struct(
            F.lit(n).alias("unit"),
            unit_cost.alias("price"),
            F.col(f"lists_{n}").alias("lists"),
        )
        for n, unit_cost in unit_costs.items()
    ]
    # Segments with no row here cost nothing and are always selected, so drop the most expensive
    # units instead of picking the cheapest.
    cost_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("price"), "segment", unit.desc()
    )
    spare_units = 2 * scheme.segments() - scheme.distance_to_smaller() - 1
    unbounded_window = cost_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centrality = F.sum(F.log1p("cost_1")).over(unbounded_window) / scheme.segments()
    return (
        segments.select("*", F.inline(F.array(*units)))
        .withColumns(
            {"dearness": F.row_number().over(cost_window), "centrality": centrality}
        )
        .filter(F.col("dearness") > spare_units)
        .select("doc_id", "size", "centrality", F.explode("lists").alias("list"))
    )


def _choose_leaders(probes: DataFrame) -> DataFrame:
    """Return the ``leader`` and ``leader_size`` of each probed ``list``.

    Each document nominates the highest-centrality document that probes any of the same lists. A
    list's leader is the highest-centrality nominee of the documents that probe it. The many lists
    of a near-duplicate group therefore share a leader, and the group's texts are shuffled for
    verification once rather than once per list.
    """
    rank_key = F.struct("centrality", "doc_id", "size")
    return (
        lookup_join(
            probes, probes.groupBy("list").agg(F.max(rank_key).alias("best")), ["list"]
        )
        .withColumn("best", F.max("best").over(Window.partitionBy("doc_id")))
        .groupBy("list")
        .agg(F.max("best").alias("best"))
        .selectExpr("list", "best.doc_id AS leader", "best.size AS leader_size")
    )


def _collect_members(
    postings: DataFrame, probes: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Collect the lists each member probes (``probed``) and is indexed in (``entered``).

    Returns one row per ``leader`` and member. Each leader is also a member of its own group.
    """
    list_id = _list_id(F.col("is_deletion"))
    roles = [
        postings.select("doc_id", "size", list_id, list_id.alias("entered")),
        probes.select("doc_id", "size", "list", F.col("list").alias("probed")),
    ]
    leader_rows = leaders.selectExpr(
        "leader", "leader AS doc_id", "leader_size AS size"
    )
    return (
        union_by_name(
            [lookup_join(union_by_name(roles), leaders, ["list"], "inner"), leader_rows]
        )
        .groupBy("leader", "doc_id", "size")
        .agg(*[F.collect_list(role).alias(role) for role in ("probed", "entered")])
    )


def _verify(
    members: DataFrame,
    texts: DataFrame,
    scheme: Partitioning,
    load: Column,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all similar pairs.

    Each leader's members are first verified in blocks, with the leader replicated to every block.
    Only oversized groups, which span several blocks, need a second pass. Their members that link to
    the leader are already connected, so only the rest must be compared against the other blocks.
    """

    def link_groups(groups: GroupedData) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _VERIFICATION_FIELDS.items()
        )
        return scratch.keep(
            groups.applyInArrow(lambda tile: _link_tile(tile, scheme), schema)
        )

    is_leader = F.col("doc_id") == F.col("leader")
    num_blocks = F.col("pieces")
    oversized_groups = (
        members.groupBy("leader")
        .agg(F.ceil(F.sum(load)).alias("pieces"))
        .filter(num_blocks > 1)
    )
    hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), num_blocks))
    block_ids = F.when(is_leader, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        hashed_block
    )
    linked = link_groups(
        lookup_join(members, scratch.keep(oversized_groups), ["leader"])
        .fillna({"pieces": 1})
        .join(texts, "doc_id")
        .withColumns(
            {"root": F.col("doc_id"), "side": F.lit(0), "piece": F.explode(block_ids)}
        )
        .groupBy("leader", "piece")
    )

    second_pass_members = linked.filter((num_blocks > 1) & ~is_leader)
    if not second_pass_members.isEmpty():
        exclusion_group = (
            F.when(F.col("root") == F.col("leader"), _SETTLED)
            .when(F.size("probed") == 0, _NOT_PROBING)
            .otherwise(NO_PARTY)
        )
        second_pass_members = scratch.keep(
            second_pass_members.withColumn("party", exclusion_group).join(
                texts, "doc_id"
            )
        )
        linked = linked.union(
            link_groups(
                group_by_block_pairs(
                    second_pass_members, "leader", "doc_id", load, scratch
                )
            )
        )
    return linked.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))


def _link_tile(tile: pa.Table, scheme: Partitioning) -> pa.Table:
    """Merge the ``root`` of similar rows, skipping candidates that are already connected."""
    tile = tile.combine_chunks()
    sets = scheme.sets(tile["text"].chunk(0))
    encoded = pc.dictionary_encode(sets.values)
    sets, sizes = Ragged(encoded.indices.to_numpy(), sets.offsets), sets.lengths
    is_in_probe = np.zeros(len(encoded.dictionary), bool)
    leader = tile["leader"][0].as_py()
    sides = tile["side"].to_numpy()
    roots = tile["root"].to_numpy().copy()

    for row, is_candidate in _iter_candidates(tile):
        passes_size_filter = scheme.is_similar(
            np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
        )
        should_verify = (
            is_candidate
            & passes_size_filter
            & (sides == -sides[row])
            & (roots != roots[row])
        )
        if not should_verify.any():
            continue
        candidate_sets = sets.take(np.flatnonzero(should_verify))
        is_in_probe[sets[row]] = True
        overlaps = np.add.reduceat(
            is_in_probe[candidate_sets.values],
            candidate_sets.offsets[:-1],
            dtype=np.int64,
        )
        is_in_probe[sets[row]] = False
        is_match = scheme.is_similar(
            overlaps, sizes[row] + candidate_sets.lengths - overlaps
        )
        if is_match.any():
            merged_roots = np.append(roots[should_verify][is_match], roots[row])
            roots[np.isin(roots, merged_roots)] = (
                leader if leader in merged_roots else merged_roots.min()
            )
    return tile.select(list(_VERIFICATION_FIELDS)[:-1]).append_column(
        "root", pa.array(roots)
    )


def _iter_candidates(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, candidate mask) pairs.

    The leader is compared with every row. Other rows are compared with the rows of equal or smaller
    size in the posting lists they probe.
    """
    for row in np.flatnonzero(tile["doc_id"].to_numpy() == tile["leader"].to_numpy()):
        yield row, np.ones(len(tile), bool)

    probed, indexed = (
        pc.list_flatten(tile[name]).to_numpy() for name in ("probed", "entered")
    )
    list_ids, list_indices = np.unique(np.r_[probed, indexed], return_inverse=True)
    probed, indexed = np.split(list_indices, [len(probed)])
    posting_rows = pc.list_parent_indices(tile["entered"]).to_numpy()[
        np.argsort(indexed)
    ]
    inverted_index = Ragged(
        posting_rows, lengths_to_offsets(np.bincount(indexed, minlength=len(list_ids)))
    )
    probes = Ragged(
        probed, lengths_to_offsets(pc.list_value_length(tile["probed"]).to_numpy())
    )
    sizes = tile["size"].to_numpy()
    for row in np.flatnonzero(probes.lengths):
        is_in_probed_list = np.zeros(len(tile), bool)
        is_in_probed_list[inverted_index.take(probes[row]).values] = True
        yield row, is_in_probed_list & (sizes <= sizes[row])
