"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadweave.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, mix64

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0xD1342543DE82EF95


def hash_whitespace_words(texts: pa.Array) -> Ragged:
    """Lowercase A-Z, split on ASCII whitespace and hash each word. Null texts yield no words."""
    lowered = pc.ascii_lower(texts)
    return _hash_words(
        lowered, lambda byte: (byte != ord(" ")) & ~in_ascii_range(byte, "\t", "\r")
    )


def hash_alphanumeric_words(texts: pa.Array) -> Ragged:
    """Hash each lowercased run of Unicode letters and digits. Null texts yield no words."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _hash_words(
        lowered,
        lambda byte: (byte > 0x7F)
        | in_ascii_range(byte, "a", "z")
        | in_ascii_range(byte, "0", "9"),
    )


def ngrams(words: Ragged, size: int) -> Ragged:
    """Hash each text's n-grams of ``size`` words, in order.

    A non-empty text with fewer than ``size`` words is padded to a single n-gram.
    """
    lengths = words.lengths
    padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    values = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    hashes = np.zeros(max(len(values) - size + 1, 0), np.uint64)
    for position in range(size):
        hashes *= _HASH_MULTIPLIER
        hashes += values[position : position + len(hashes)]
    counts = np.maximum(lengths + padding - size + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    return Ragged(mix64(hashes[starts]), lengths_to_offsets(counts))


def sorted_unique_per_row(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    rows = Ragged(rows.values.copy(), rows.offsets)
    for row in rows:
        row.sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets] = True
    duplicates_before = np.searchsorted(np.flatnonzero(~is_first), rows.offsets)
    return Ragged(rows.values[is_first[:-1]], rows.offsets - duplicates_before)


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a boolean mask of the bytes within an inclusive ASCII range."""
    return (data >= ord(first)) & (data <= ord(last))


def _hash_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> Ragged:
    space_terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    data = Ragged.of_bytes(space_terminated)
    boundaries = np.flatnonzero(np.diff(is_word_byte(data.values), prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    return Ragged(
        _hash_spans(data.values, starts, lengths), np.searchsorted(starts, data.offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks: the first chunk of every span, then all remaining chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def load_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")

    hashes = mix64(
        load_chunks(starts, lengths) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    tail_hashes = mix64(
        load_chunks(starts[spans] + offsets, lengths[spans] - offsets) + mix64(offsets)
    )
    np.add.at(hashes, spans, tail_hashes)
    return hashes
