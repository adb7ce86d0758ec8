"""Partition-based signatures for exact set similarity joins, using the pigeonhole principle.

Two sets at or above a Jaccard threshold have a Hamming distance of at most some H. Partition the
shingle universe into segments and allocate H + 1 units across them, at most two per segment. In at
least one segment the sets then differ in fewer elements than it has units: with one unit their
subsets are equal, and with two they are equal after deleting at most one element. Similar sets are
therefore guaranteed to share a signature.

See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins",
VLDB 2015.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadweave.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)
from leadweave.llm.postings import Postings
from leadweave.llm.words import ngrams, sorted_unique_per_row, hash_whitespace_words

SUBSET_FIELDS = {"doc_id": "bigint", "band": "tinyint"}
INDEX_FIELDS = {
    **SUBSET_FIELDS,
    "size": "int",
    "segment": "int",
    "is_deletion": "boolean",
}

# Maximum set size of each size band. This growth ratio minimizes signatures per shingle.
_BAND_UPPER_BOUNDS = np.ceil(8 * 1.6 ** np.arange(42)).astype(np.int64)


@dataclass(frozen=True)
class Partitioning:
    """Partitioning scheme for sets of ``shingle_words``-word shingles at a Jaccard ``threshold``.

    All sets in a size band use the same segments. A pair is matched in the band of its smaller set,
    so each set is indexed in its own *home* band and in every lower band that could hold a match.
    """

    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        return sorted_unique_per_row(
            ngrams(hash_whitespace_words(texts), self.shingle_words)
        )

    def is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def subsets_per_shingle(self) -> float:
        """Estimate the number of subset signatures per shingle in a corpus."""
        return float(2 * (1 - self.threshold) / self.threshold)

    def postings(self, batch: pa.RecordBatch, with_deletions: bool) -> Postings:
        """Build postings for each document's segment subsets and, optionally, their 1-deletions."""
        sets = self.sets(batch["text"])
        sizes = sets.lengths
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band, home_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, [min_match_size, sizes]
        )
        band_counts = np.where(sizes > 0, home_band - min_band + 1, 0)
        doc_idx = lengths_to_segment_ids(band_counts)
        band = concat_ranges(min_band, band_counts)

        shingles = sets.take(doc_idx)
        segment_counts = self._segment_counts()[band]
        high_bits = (shingles.values >> 33).astype(np.int64)
        subset_idx = high_bits * np.repeat(segment_counts, shingles.lengths) >> 31
        subset_idx += np.repeat(
            lengths_to_offsets(segment_counts)[:-1], shingles.lengths
        )
        doc_band_idx = lengths_to_segment_ids(segment_counts)
        segment = concat_ranges(0, segment_counts)
        # Subset hashes are additive, so deleting a shingle just subtracts its hash.
        hashes = mix64(band[doc_band_idx] << 32 | segment)
        np.add.at(hashes, subset_idx, shingles.values)
        is_full_subset = np.ones(len(hashes), bool)
        index_fields = {}
        if with_deletions:
            hashes = np.r_[hashes, hashes[subset_idx] - shingles.values]
            doc_band_idx = np.r_[doc_band_idx, doc_band_idx[subset_idx]]
            is_full_subset = np.arange(len(hashes)) < len(segment)
            index_fields = {
                "size": sizes[doc_idx].astype(np.int32)[doc_band_idx],
                "segment": np.r_[segment, segment[subset_idx]].astype(np.int32),
                "is_deletion": ~is_full_subset,
            }
        doc_ids = batch["doc_id"].to_numpy()[doc_idx]
        subset_fields = {
            "doc_id": doc_ids[doc_band_idx],
            "band": band.astype(np.int8)[doc_band_idx],
        }
        return Postings(mix64(hashes), is_full_subset, subset_fields | index_fields)

    def segments(self) -> Column:
        """Return the number of segments in the row's ``band``."""
        return _lookup_by_band(self._segment_counts())

    def is_home(self) -> Column:
        """Check whether the row's ``band`` is the home band for its ``size``, not a lower one."""
        return F.col("size") <= _lookup_by_band(_BAND_UPPER_BOUNDS)

    def distance_to_smaller(self) -> Column:
        """Return the bound H for matches in the row's ``band`` no larger than its ``size``."""
        combined_size = F.col("size") + F.least(
            "size", _lookup_by_band(_BAND_UPPER_BOUNDS)
        )
        return _floor_of_product(
            combined_size, (1 - self.threshold) / (1 + self.threshold)
        )

    def distance_to_any(self) -> Column:
        """Return the bound H for all matches in the row's ``band``, given its ``size``."""
        distance_to_larger = _floor_of_product(
            F.col("size"), (1 - self.threshold) / self.threshold
        )
        return F.when(self.is_home(), distance_to_larger).otherwise(
            self.distance_to_smaller()
        )

    def _segment_counts(self) -> np.ndarray:
        """Return the number of segments per band.

        The count is an eighth above the maximum H, so that matching sets share more subsets than
        boilerplate alone would explain.
        """
        distance_ratio = (1 - self.threshold) / self.threshold
        max_distance = (
            _BAND_UPPER_BOUNDS * distance_ratio.numerator // distance_ratio.denominator
        )
        return max_distance + max_distance // 8 + 3


def _lookup_by_band(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[int(band)]")


def _floor_of_product(value: Column, factor: Fraction) -> Column:
    scaled = value.cast("bigint") * factor.numerator
    return F.call_function("div", scaled, F.lit(factor.denominator))
