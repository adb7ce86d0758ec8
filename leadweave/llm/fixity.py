"""Fixity audit of replicated WARC archives using Merkle trees.

Each replica is hashed independently, so its tree can be built close to the data and persisted. The
audit needs only the trees, and below the roots it compares only the children of mismatched nodes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import union_by_name, union_with_label
from leadweave.sources.scratch import Scratch, materialize

# A node at level n is keyed by the first n columns. Level 0 is the root; the leaves are records.
TREE_LEVELS = ("shelf", "file", "span", "range", "offset")
_FILE_BUCKETS = 4_096
_RANGE_BITS, _RANGES_PER_SPAN_BITS = 16, 8


def audit_archives(replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Build and :func:`audit` Merkle trees, given :func:`warc.read_warc` output by replica name."""
    records = union_with_label("replica", replicas).drop("content")
    with Scratch(records.sparkSession) as scratch:
        return audit(
            scratch.keep(build_merkle_trees(scratch.keep(records))), list(replicas)
        )


def build_merkle_trees(records: DataFrame) -> DataFrame:
    """Return the nodes of one Merkle tree per ``replica``, built from :func:`warc.read_warc` rows.

    Records are hashed in offset order into the 64 KiB ranges they overlap, then rolled up into
    16 MiB spans, files, file buckets (``shelf``) and the root. Nodes are keyed by byte offset
    rather than record number, so local corruption leaves all other branches unchanged.
    """
    last_byte = F.col("offset") + F.col("length") - 1
    overlapping_ranges = F.sequence(_range_of(F.col("offset")), _range_of(last_byte))
    nodes = records.withColumn("range", F.explode(overlapping_ranges)).select(
        "replica",
        F.pmod(F.xxhash64("file"), F.lit(_FILE_BUCKETS)).alias("shelf"),
        "file",
        F.shiftright("range", _RANGES_PER_SPAN_BITS).alias("span"),
        *[
            "range",
            "offset",
            "digest",
            "length",
            "is_intact",
            "record_id",
            "target_uri",
        ],
    )
    levels = [nodes.withColumn("level", F.lit(len(TREE_LEVELS)))]
    for level in reversed(range(len(TREE_LEVELS))):
        children = F.sort_array(F.collect_list(F.struct(TREE_LEVELS[level], "digest")))
        digest = F.unhex(F.sha2(F.to_json(children), 256))
        nodes = nodes.groupBy("replica", *TREE_LEVELS[:level]).agg(
            digest.alias("digest")
        )
        levels.append(nodes.withColumn("level", F.lit(level)))
    return union_by_name(levels)


def audit(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Report deviations among the named replicas from stored :func:`build_merkle_trees` output.

    Returns one row per ``replica``, ``file`` and ``offset``, with the affected record's ``length``,
    ``record_id`` and ``target_uri``, a replica to ``repair_from``, and the ``finding``. The
    consensus at an offset is the intact record held by the most replicas, unless more replicas have
    that offset inside another intact record. Relative to the consensus, a record is ``altered``,
    ``missing``, ``moved`` within its file, or ``unexpected``. Tied intact records are ``disputed``.

    Matching roots and empty archives produce no rows. A replica with no files is reported as
    missing every record.
    """
    trees = trees.filter(F.col("replica").isin(list(replicas)))
    is_mismatch = (F.count("*") < len(replicas)) | (F.min("digest") != F.max("digest"))
    with Scratch(trees.sparkSession) as scratch:
        nodes = trees.filter(F.col("level") == 0)
        for level in range(len(TREE_LEVELS)):
            key_cols = list(TREE_LEVELS[:level])
            compared = nodes.groupBy("level", *key_cols).agg(
                is_mismatch.alias("differs")
            )
            parents = scratch.keep(compared.filter("differs"))
            if parents.isEmpty():
                return _classify_deviations(trees.limit(0), replicas)
            children = trees.filter(F.col("level") == level + 1)
            nodes = (
                lookup_join(children, parents.select(*key_cols), key_cols, "semi")
                if key_cols
                else children
            )
        return materialize(_classify_deviations(nodes, replicas))


def _range_of(offset: Column) -> Column:
    return F.shiftright(offset, _RANGE_BITS)


def _find_consensus(records: DataFrame, num_replicas: int) -> DataFrame:
    """Return the records (``here``) and consensus (``right``, if any) at each mismatched offset."""
    record_struct = F.struct(
        "digest", "replica", "offset", "length", "is_intact", "record_id", "target_uri"
    )
    offset = F.col("offset")
    records_at_offset = F.col("here")

    def count_votes(record: Column) -> Column:
        return F.size(
            F.filter(
                records_at_offset, lambda other: other["digest"] == record["digest"]
            )
        )

    def spans_offset(record: Column) -> Column:
        contains_offset = offset.between(
            record["offset"] + 1, record["offset"] + record["length"] - 1
        )
        return record["is_intact"] & contains_offset

    intact_records = F.filter(records_at_offset, lambda record: record["is_intact"])
    max_votes = F.array_max(F.transform(intact_records, count_votes))
    winners = F.sort_array(
        F.filter(intact_records, lambda record: count_votes(record) == max_votes)
    )
    vote_margin = max_votes - F.size(F.filter("records", spans_offset))
    return (
        records.groupBy("file", "range")
        .agg(F.collect_list(record_struct).alias("records"))
        .withColumn("offset", F.explode(F.array_distinct("records.offset")))
        .withColumn(
            "here", F.filter("records", lambda record: record["offset"] == offset)
        )
        .filter(
            (_range_of(offset) == F.col("range"))
            & (count_votes(records_at_offset[0]) < num_replicas)
        )
        .select(
            *["file", "offset", "here"],
            F.when(vote_margin >= 0, F.get(winners, 0)).alias("right"),
            F.when(
                vote_margin >= 0, (vote_margin == 0) | (F.size(winners) > max_votes)
            ).alias("is_tied"),
        )
    )


def _classify_deviations(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    actual, expected = F.col("own"), F.col("right")
    replica_record = F.get(
        F.filter("here", lambda record: record["replica"] == F.col("replica")), 0
    )
    deviations = (
        _find_consensus(records, len(replicas))
        .withColumn("replica", F.explode(F.lit(list(replicas))))
        .withColumn("own", replica_record)
        .filter(~actual["digest"].eqNullSafe(expected["digest"]) | F.col("is_tied"))
    )
    affected_record = F.coalesce(expected, actual)
    digest_window = Window.partitionBy("replica", "file", affected_record["digest"])
    has_missing, has_unexpected = (
        F.bool_or(F.isnull(side)).over(digest_window) for side in (actual, expected)
    )
    finding = (
        F.when(F.col("is_tied"), "disputed")
        .when(has_missing & has_unexpected, F.when(F.isnull(actual), "moved"))
        .when(F.isnull(actual), "missing")
        .when(F.isnull(expected), "unexpected")
        .otherwise("altered")
    )
    return deviations.select(
        *["replica", "file", "offset"],
        *[
            affected_record[name].alias(name)
            for name in ("length", "record_id", "target_uri")
        ],
        finding.alias("finding"),
        F.when(~F.col("is_tied"), expected["replica"]).alias("repair_from"),
    ).dropna(subset=["finding"])
