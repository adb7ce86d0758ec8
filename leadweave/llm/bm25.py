"""A BM25 inverted index that uses block-max WAND to retrieve all entries above a score threshold.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011.
"""

from typing import NamedTuple

import numpy as np

from leadweave.llm.arrays import (
    Ragged,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)

_K1, _B = 1.2, 0.75
# Fixed-point scale for scores, so that bounds and sums are exact.
_FULL_SCORE = 1 << 24


class Hits(NamedTuple):
    """Search results as parallel arrays, with one element per matching (query, entry) pair."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class BlockMaxIndex:
    """An inverted index over ``entries``, each a row of 64-bit terms.

    An entry's score is its BM25 score for the query's distinct terms, normalised by its score for
    all of its own terms, so the same threshold works for short and long entries.
    """

    def __init__(self, entries: Ragged, block_size: int = 16):
        self._past_end = len(entries)
        self._terms, term_ids = np.unique(entries.values, return_inverse=True)
        # Terminate each posting list with a zero-score sentinel one past the last entry.
        sentinels = self._key(np.arange(len(self._terms)), self._past_end)
        occurrences = np.r_[
            self._key(term_ids, lengths_to_segment_ids(entries.lengths)), sentinels
        ]
        self._postings, term_freqs = np.unique(occurrences, return_counts=True)
        term_ids, self._entries = np.divmod(self._postings, self._past_end + 1)
        list_offsets = run_offsets(term_ids)
        self._impacts = self._weigh(
            term_freqs, np.diff(list_offsets)[term_ids] - 1, entries.lengths
        )
        self._list_starts = list_offsets[:-1]
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)

        is_block_start = (concat_ranges(0, np.diff(list_offsets)) % block_size == 0) | (
            self._impacts == 0
        )
        block_starts = np.flatnonzero(is_block_start)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_ends = np.maximum.reduceat(self._postings, block_starts)

        self._may_be_known = np.zeros(32 << len(self._terms).bit_length(), bool)
        self._may_be_known[self._terms % len(self._may_be_known)] = True

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the 64-bit ``terms`` that are in the index."""
        slots = terms.view(np.int64) & (len(self._may_be_known) - 1)
        positions = np.flatnonzero(self._may_be_known[slots])
        term_ids = np.minimum(
            np.searchsorted(self._terms, terms[positions]), len(self._terms) - 1
        )
        is_known = self._terms[term_ids] == terms[positions]
        return positions[is_known], term_ids[is_known]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Hits:
        """Return all entries scoring at least ``threshold``, given (query id, term id) pairs.

        Each pair is a cursor on a posting list. WAND steps are vectorised across all queries.
        """
        min_score = max(int(threshold * _FULL_SCORE), 1)
        pairs = np.sort(query_ids * len(self._terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pairs[run_offsets(pairs)[:-1]], max(len(self._terms), 1)
        )
        cursors = self._entries[self._list_starts[term_ids]]
        hits = [Hits(*np.empty((3, 0), np.int64))]
        while len(query_ids):
            order = np.argsort(self._key(query_ids, cursors), kind="stable")
            query_ids, term_ids, cursors = (
                query_ids[order],
                term_ids[order],
                cursors[order],
            )
            pivots = self._pivots(query_ids, term_ids, cursors, min_score)
            is_active = (cursors < self._past_end) & (pivots < self._past_end)
            query_ids, term_ids, cursors, pivots = (
                x[is_active] for x in (query_ids, term_ids, cursors, pivots)
            )
            hits.append(self._step(query_ids, term_ids, cursors, pivots, min_score))
        query_ids, entries, scores = map(np.concatenate, zip(*hits))
        return Hits(query_ids, entries, np.minimum(scores / _FULL_SCORE, 1))

    def _pivots(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        cursors: np.ndarray,
        min_score: int,
    ) -> np.ndarray:
        """Return, per cursor, its query's first entry whose summed list maxima reach ``min_score``."""
        query_offsets = run_offsets(query_ids)
        cumulative_bounds = np.r_[0, np.cumsum(self._list_max[term_ids])]
        pivot_indices = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[query_offsets[:-1]] + min_score
            )
            - 1
        )
        pivots = np.where(
            pivot_indices < query_offsets[1:],
            cursors.take(pivot_indices, mode="clip"),
            self._past_end,
        )
        return np.repeat(pivots, np.diff(query_offsets))

    def _step(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        min_score: int,
    ) -> Hits:
        """Score pivots that pass the block-max check, skip other blocks, and advance ``cursors`` in place."""
        query_starts = run_offsets(query_ids)[:-1]
        next_after_pivot = np.minimum.reduceat(
            np.where(cursors > pivots, cursors, self._past_end), query_starts
        )
        leading = np.flatnonzero(cursors <= pivots)
        offsets = run_offsets(query_ids[leading])
        query_index = lengths_to_segment_ids(np.diff(offsets))
        term_ids = term_ids[leading]
        pivots = pivots[query_starts]
        pivot_keys = self._key(term_ids, pivots[query_index])

        blocks = np.searchsorted(self._block_ends, pivot_keys)
        is_candidate = (
            np.add.reduceat(self._block_max[blocks], offsets[:-1]) >= min_score
        )
        to_score = np.flatnonzero(is_candidate[query_index])
        postings = np.searchsorted(self._postings, pivot_keys[to_score])
        impacts = np.where(
            self._postings[postings] == pivot_keys[to_score], self._impacts[postings], 0
        )
        scores = np.bincount(query_index[to_score], impacts, len(query_starts)).astype(
            np.int64
        )

        last_entries = self._block_ends[blocks] - self._key(term_ids, 0)
        min_block_end = np.minimum.reduceat(last_entries, offsets[:-1])
        targets = np.where(
            is_candidate, pivots + 1, np.minimum(min_block_end + 1, next_after_pivot)
        )
        next_postings = np.searchsorted(
            self._postings, self._key(term_ids, targets[query_index])
        )
        cursors[leading] = self._entries[next_postings]
        is_hit = scores >= min_score
        return Hits(query_ids[query_starts][is_hit], pivots[is_hit], scores[is_hit])

    def _weigh(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's BM25 weight as a fixed-point fraction of its entry's total, rounded up."""
        idf = np.log1p((self._past_end - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = np.r_[lengths * len(lengths) / max(lengths.sum(), 1), 1][
            self._entries
        ]
        length_norm = _K1 * (1 - _B + _B * relative_length)
        weights = idf * term_freqs * (_K1 + 1) / (term_freqs + length_norm)
        normalized_weights = (
            weights / np.bincount(self._entries, weights)[self._entries]
        )
        is_not_sentinel = self._entries < self._past_end
        return np.ceil(normalized_weights * is_not_sentinel * _FULL_SCORE).astype(
            np.int64
        )

    def _key(self, prefix: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return prefix * (self._past_end + 1) + entry
