"""Detect benchmark contamination in training documents.

Benchmark items are indexed with :mod:`bm25` and sent to every task. Each document is split into
overlapping passages that serve as queries, and retrieved items are verified by question and answer
overlap. The index is split into shards of bounded size. The corpus is scanned once per shard, and
is never shuffled when there is only one shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from leadweave.llm.arrays import Ragged, lengths_to_offsets, rebatch_by_text_size
from leadweave.llm.bm25 import BlockMaxIndex
from leadweave.llm.words import hash_alphanumeric_words, ngrams
from leadweave.operators.joins import lookup_join
from leadweave.operators.rows import union_by_name
from leadweave.sources.scratch import Scratch, materialize

# Limits the size of the index held by each task. Larger suites are checked in multiple passes.
INDEX_BYTES = 32 << 20

# Passage stride in words; passages are twice this long. Items are indexed in chunks of at most
# this length, so every chunk of a leaked item falls within a single passage.
_STRIDE = 64
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging an item as leaked. Matching ignores case and punctuation.

    A passage retrieves an item if it reaches ``min_score`` of the item's BM25 score over n-grams of
    ``term_words`` words. *Overlap* is the fraction of words covered by n-grams of ``run_words``
    words that also occur near the passage. ``min_overlap`` must be met by the full item, or by its
    question or answer alone if that field has at least ``telling_words`` words.
    """

    min_score: float = 0.5
    term_words: int = 2
    run_words: int = 4
    min_overlap: float = 0.7
    telling_words: int = 13


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``leaks``, listing the items (``item_id``, ``question``, ``answer``) found in ``text``.

    Each leak has an ``item_id``, best passage ``score``, ``question_overlap`` and
    ``answer_overlap``. Overlap is null for a null or empty question or answer. An item shorter than
    one term only matches a text that contains nothing else. Items are deduplicated. If their total
    size exceeds ``index_bytes``, they are sharded across indexes, each with its own BM25 weights.

    Each document is checked in full and independently, regardless of length, ID or duplicates.
    Null or empty text gets an empty list. Other columns are preserved, but an existing ``leaks``
    column is replaced. Empty ``docs`` produces no rows, and empty ``items`` produces empty lists.
    """
    items = items.select(
        F.col("item_id").cast("bigint"), "question", "answer"
    ).distinct()
    first_shard, *remaining_shards = _shard_items(items, index_bytes)
    annotated = docs.withColumn("leaks", _find_shard_leaks(first_shard, criteria))
    return (
        _with_remaining_shard_leaks(annotated, remaining_shards, criteria)
        if remaining_shards
        else annotated
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows in which :func:`with_leaks` finds a benchmark item, preserving all columns."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return (
        with_leaks(packed, items, criteria).where(F.size("leaks") == 0).select("row.*")
    )


def split_question_and_answer(text: Column) -> dict[str, Column]:
    """Split a single-text item. The answer follows the last ``?``, or is the last sentence."""
    question_prefix, sentence_prefix = (
        F.regexp_extract(text, rf"(?s)\A(.*{end})\s+\S", 1) for end in (r"\?", "[.!]")
    )
    question = F.coalesce(
        F.nullif(question_prefix, F.lit("")), F.nullif(sentence_prefix, F.lit("")), text
    )
    return {"question": question, "answer": F.substr(text, F.length(question) + 1)}


def _shard_items(items: DataFrame, index_bytes: int, depth: int = 0) -> list[DataFrame]:
    """Recursively split items by hash until each shard fits in ``index_bytes`` or has one item."""
    item_bytes = F.octet_length(F.concat_ws(" ", "question", "answer")) + 16
    num_items, total_bytes = items.agg(F.count("*"), F.sum(item_bytes)).first()
    if num_items <= 1 or total_bytes <= index_bytes:
        return [items]
    is_lower_half = F.xxhash64(F.lit(depth), F.to_json(F.struct(*items.columns))) < 0
    halves = items.where(is_lower_half), items.where(~is_lower_half)
    return [
        shard for half in halves for shard in _shard_items(half, index_bytes, depth + 1)
    ]


def _find_shard_leaks(shard: DataFrame, criteria: LeakCriteria) -> Column:
    """Return a column listing the items from one shard that are found in ``text``."""
    sorted_items = shard.toArrow().sort_by(
        [(name, "ascending") for name in shard.columns]
    )
    finder = _LeakFinder(sorted_items, criteria)

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            [leaks for batch in batches for leaks in finder.find(batch["text"])],
            _LEAKS_TYPE,
        )

    return find_leaks("text")


def _with_remaining_shard_leaks(
    docs: DataFrame, shards: list[DataFrame], criteria: LeakCriteria
) -> DataFrame:
    """Extend ``leaks`` with one pass per shard, storing only the matches, keyed by text digest."""
    digest = F.sha2("text", 256).alias("digest")
    with Scratch(docs.sparkSession) as scratch:
        matches = union_by_name(
            scratch.keep(
                docs.select(
                    digest, F.explode(_find_shard_leaks(shard, criteria)).alias("leak")
                )
            )
            for shard in shards
        )
        extra_leaks = materialize(
            matches.groupBy("digest").agg(F.collect_set("leak").alias("further"))
        )
    packed = docs.select(digest, "leaks", F.struct("*").alias("row"))
    leaks = F.sort_array(F.concat("leaks", F.coalesce("further", F.array())))
    updated_row = F.col("row").withField("leaks", leaks).alias("row")
    return (
        lookup_join(packed, extra_leaks, ["digest"]).select(updated_row).select("row.*")
    )


class _LeakFinder:
    """Retrieves candidate items from a BM25 index and verifies them by n-gram overlap."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        self._criteria = criteria
        self._item_ids = items["item_id"].to_pylist()
        self._questions = hash_alphanumeric_words(items["question"].combine_chunks())
        self._answers = hash_alphanumeric_words(items["answer"].combine_chunks())
        chunks = [
            (item_idx, chunk)
            for item_idx in range(len(items))
            for chunk in self._parts(item_idx)
        ]
        self._item_of_entry = np.array([item_idx for item_idx, _ in chunks], np.int64)
        entries = _to_ragged(*[chunk for _, chunk in chunks])
        self._index = BlockMaxIndex(ngrams(entries, criteria.term_words))

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Return the leaks found in each text."""
        words = hash_alphanumeric_words(texts)
        leaks = [[] for _ in range(len(texts))]
        for (row, item_idx), (starts, scores) in sorted(self._retrieve(words).items()):
            margin = len(self._questions[item_idx]) + len(self._answers[item_idx])
            context_mask = np.zeros(len(words[row]), bool)
            for start in starts:
                context_mask[max(start - margin, 0) : start + 2 * _STRIDE + margin] = (
                    True
                )
            if overlaps := self._verify(item_idx, words[row][context_mask]):
                leak = {"item_id": self._item_ids[item_idx], "score": max(scores)}
                leaks[row].append(leak | overlaps)
        return leaks

    def _parts(self, item_idx: int) -> Iterator[np.ndarray]:
        fields = [self._questions[item_idx], self._answers[item_idx]]
        item_words = np.concatenate(fields)
        long_fields = [
            field
            for field in fields
            if self._criteria.telling_words <= len(field) < len(item_words)
        ]
        for words in [item_words, *long_fields] if len(item_words) else []:
            yield from np.array_split(words, -(-len(words) // _STRIDE))

    def _retrieve(
        self, words: Ragged
    ) -> dict[tuple[int, int], tuple[list[int], list[float]]]:
        """Map each (text, candidate item) pair to its matching passages' offsets and scores."""
        terms = ngrams(words, self._criteria.term_words)
        positions, term_ids = self._index.look_up(terms.values)
        passage_counts = np.maximum((terms.lengths - 1) // _STRIDE, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        rows = np.searchsorted(terms.offsets, positions, side="right") - 1
        stride_indices = (positions - terms.offsets[rows]) // _STRIDE
        # A term belongs to both the passage starting at its stride and the previous passage.
        passages = np.r_[stride_indices, stride_indices - 1]
        rows = np.tile(rows, 2)
        term_ids = np.tile(term_ids, 2)
        in_bounds = (passages >= 0) & (passages < passage_counts[rows])
        queries = (passage_offsets[rows] + passages)[in_bounds]
        hits = self._index.search(
            queries, term_ids[in_bounds], self._criteria.min_score
        )

        rows = np.searchsorted(passage_offsets, hits.queries, side="right") - 1
        starts = (hits.queries - passage_offsets[rows]) * _STRIDE
        item_indices = self._item_of_entry[hits.entries]
        candidates = {}
        for *pair, start, score in zip(rows, item_indices, starts, hits.scores):
            pair_starts, pair_scores = candidates.setdefault(tuple(pair), ([], []))
            pair_starts.append(start)
            pair_scores.append(score)
        return candidates

    def _verify(self, item_idx: int, context: np.ndarray) -> dict[str, float] | None:
        fields = {
            "question_overlap": self._questions[item_idx],
            "answer_overlap": self._answers[item_idx],
        }
        item_words = np.concatenate(list(fields.values()))
        # Match the question and answer both together and separately, in case other text separates them.
        is_matched = self._find_runs(item_words, context)
        is_matched |= np.concatenate(
            [self._find_runs(field, context) for field in fields.values()]
        )
        field_masks = dict(
            zip(fields, np.split(is_matched, [len(self._questions[item_idx])]))
        )
        long_field_masks = [
            mask
            for mask in field_masks.values()
            if len(mask) >= self._criteria.telling_words
        ]
        if (
            max(mask.mean() for mask in [is_matched, *long_field_masks])
            < self._criteria.min_overlap
        ):
            return None
        return {name: mask.mean() for name, mask in field_masks.items() if len(mask)}

    def _find_runs(self, words: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Return a mask of the ``words`` covered by an n-gram that also occurs in ``context``."""
        ngram_size = min(self._criteria.run_words, len(words))
        if ngram_size == 0:
            return np.zeros(0, bool)
        is_shared = np.isin(*ngrams(_to_ragged(words, context), ngram_size))
        return np.convolve(is_shared, np.ones(ngram_size)) > 0


def _to_ragged(*rows: np.ndarray) -> Ragged:
    lengths = np.array([len(row) for row in rows], np.int64)
    return Ragged(
        np.concatenate([np.empty(0, np.uint64), *rows]), lengths_to_offsets(lengths)
    )
