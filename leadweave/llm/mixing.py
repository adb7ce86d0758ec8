"""Mix the sources of a corpus to target weights, producing shuffled shards.

Each source's documents are concatenated in random order and repeated until its target is reached.
That stream is split into fixed-size blocks, and a document belongs to the block in which it starts.
The :mod:`splitting_tree` assigns blocks to shards, and each shard is shuffled independently. These
steps move only ids and sizes; the texts are joined in last.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.llm.records import deduplicate_by_key
from leadweave.llm.splitting_tree import SplittingTree
from leadweave.operators.joins import join_null_safe
from leadweave.operators.ordered import SplitWindow
from leadweave.operators.rows import literal_rows
from leadweave.sources.scratch import materialize

# Weights are set per source, so sources are collected to the driver. Exceeding this is an error.
MAX_SOURCES = 100_000

Source = str | None
_WORD = r"[^\x20\x09-\x0D]+"


class Corpus:
    """Documents (``doc_id``, ``source``, ``text``), sized in words split on ASCII whitespace.

    Null is treated as a regular source. A text that is null or has no words has size 0 and is never
    sampled. A text may be longer than a block or a shard. Rows with a null id are dropped, and
    duplicate ids keep the row with the greatest text. Other columns pass through :meth:`fetch`
    regardless of their names. Empty input has no sources and produces an empty mix.
    """

    def __init__(self, docs: DataFrame):
        self._docs = deduplicate_by_key(docs, "doc_id", "text")
        word_count = coalesce_zero(F.regexp_count("text", F.lit(_WORD))).cast("bigint")
        self.sizes = materialize(
            self._docs.select("doc_id", "source", word_count.alias("size"))
        )
        totals = (
            self.sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"Group the sources first; there are more than {MAX_SOURCES}."
            )
        #: Word count per source, sorted by source name in code point order with null last.
        self.source_sizes = dict(
            sorted(totals, key=lambda row: (row.source is None, row.source))
        )

    def draw(
        self,
        targets: Mapping[Source, float],
        *,
        whole_documents: bool = False,
        block_words: int = 1 << 11,
        shard_words: int = 1 << 22,
        seed: int = 0,
    ) -> DataFrame:
        """Sample documents to meet each source's target word count.

        Returns ``shard``, ``place`` (the sort key within the shard), ``doc_id``, ``epoch`` and
        ``words`` for each sample.

        No document is repeated until all documents in its source have been sampled. Each source's
        last sample is truncated to meet the target exactly. With ``whole_documents`` it is instead
        kept or dropped, whichever is closer to the target. The result depends on ``seed`` but not
        on input order or partitioning.
        """
        spark = self.sizes.sparkSession
        sources = [
            {"source": source, "source_size": size, "goal": round(targets[source])}
            for source, size in self.source_sizes.items()
            if size > 0 and round(targets.get(source, 0)) > 0
        ]
        block_counts = np.array(
            [-(-source["goal"] // block_words) for source in sources], np.int64
        )
        num_shards = max(
            math.ceil(sum(source["goal"] for source in sources) / shard_words), 1
        )
        block_assignments = spark.range(num_shards).mapInArrow(
            partial(
                _assign_blocks_to_shards,
                tree=SplittingTree(block_counts, num_shards, seed),
            ),
            "shard bigint, source_no bigint, block bigint",
        )

        indexed_sources = [
            source | {"source_no": index} for index, source in enumerate(sources)
        ]
        schema = "source string, source_no bigint, source_size bigint, goal bigint"
        targets_df = F.broadcast(literal_rows(spark, indexed_sources, schema))
        size = F.col("size")
        target = F.col("goal")
        start = F.col("start")
        eligible_docs = join_null_safe(
            self.sizes.filter(size > 0), targets_df, ["source"], "inner"
        )
        window = SplitWindow(keys=["source_no"], order=["luck", "doc_id"])
        shuffled_docs = window.cut(
            eligible_docs.withColumn("luck", F.xxhash64(F.lit(seed), "doc_id"))
        )
        epochs = F.sequence(F.lit(0), F.floor((target - 1) / F.col("source_size")))
        return (
            window.with_running_sum(shuffled_docs, "end", size)
            .withColumn("epoch", F.explode(epochs))
            .withColumn(
                "start", F.col("epoch") * F.col("source_size") + F.col("end") - size
            )
            .filter(start + size / 2 <= target if whole_documents else start < target)
            .withColumn("block", F.call_function("div", start, F.lit(block_words)))
            # Without the hint, Spark would estimate one row per shard and broadcast all the blocks.
            .join(block_assignments.hint("shuffle_hash"), ["source_no", "block"])
            .select(
                "shard",
                F.xxhash64(F.lit(seed), "epoch", "doc_id").alias("place"),
                "doc_id",
                "epoch",
                (size if whole_documents else F.least(size, target - start)).alias(
                    "words"
                ),
            )
        )

    def fetch(self, samples: DataFrame) -> DataFrame:
        """Return the full row of each sampled document, partitioned by shard and in mix order."""
        columns = self._docs.columns
        renamed_docs = self._docs.toDF(*[f"_{n}" for n in range(len(columns))])
        sampled_docs = renamed_docs.join(
            samples, F.col(f"_{columns.index('doc_id')}") == F.col("doc_id")
        )
        shuffled_docs = sampled_docs.repartition("shard").sortWithinPartitions(
            "shard", "place"
        )
        return shuffled_docs.select(*renamed_docs.columns).toDF(*columns)

    def account(self, samples: DataFrame, targets: Mapping[Source, float]) -> DataFrame:
        """Report each document's ``size``, its source's size and target, and the words sampled."""
        sources = [
            {"source": source, "source_size": size, "target": targets.get(source, 0)}
            for source, size in self.source_sizes.items()
        ]
        schema = "source string, source_size bigint, target double"
        sources = F.broadcast(literal_rows(samples.sparkSession, sources, schema))
        shards = F.sort_array(F.collect_list("shard")).alias("shards")
        sample_totals = samples.groupBy("doc_id").agg(
            F.sum("words").alias("taken"), shards
        )
        sizes_with_targets = join_null_safe(self.sizes, sources, ["source"], "inner")
        return sizes_with_targets.join(sample_totals, "doc_id", "left").select(
            *["doc_id", "size", "source_size", "target"],
            coalesce_zero("taken").alias("taken"),
            "source",
            F.coalesce("shards", F.array()).alias("shards"),
        )


def allocate_by_weight(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``total`` words by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources by weight until none exceeds its cap. A source
    with no weight is allocated zero.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = remaining_words * positive_weights[source] / remaining_weight
        target = min(share, Fraction(max_epochs) * sizes[source])
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def _assign_blocks_to_shards(
    batches: Iterator[pa.RecordBatch], tree: SplittingTree
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = batch["id"].to_numpy()
        for shard, sources, blocks in tree.deal(range(shards[0], shards[-1] + 1)):
            columns = [np.full(len(blocks), shard), sources, blocks]
            yield pa.record_batch(columns, ["shard", "source_no", "block"])
