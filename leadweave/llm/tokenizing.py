"""Encode and decode batches of text with the ``tokenizers`` library inside a Spark task."""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, decoders, pre_tokenizers

from leadweave.llm.arrays import Ragged, lengths_to_offsets
from leadweave.llm.words import in_ascii_range

_MAX_CACHED_PIECES = 700_000
_TEXTS_PER_CALL = 4_096
_PUNCTUATION = ".,;:!?"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON to send to tasks. Defaults to the byte-level BPE in TOKENIZER_DIR."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return file.read_text(encoding="utf-8")


class TextEncoder:
    """Encodes whole texts to the same ids as the tokenizer, without adding special tokens.

    Plain byte-level BPE never merges across word boundaries. For such tokenizers, texts are split
    at those boundaries and each distinct piece is encoded once and cached, which is several times
    faster. With ``specials_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        self._known: dict[bytes, bytes] | None = (
            {} if _splits_on_word_boundaries(definition) else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token ids of each text. Null text produces no tokens."""
        texts = texts.fill_null("")
        if self._known is None:
            return self._encode_each(texts.to_pylist())
        data = Ragged.of_bytes(texts)
        boundaries = _piece_offsets(data)
        pieces = Ragged(data.values, boundaries).to_binaries().dictionary_encode()
        ids = self._recall(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = ids.take(pieces.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _recall(self, pieces: list[bytes]) -> Ragged:
        results = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        encoded = self._encode_each(
            [pieces[i].decode(errors="replace") for i in cache_misses]
        )
        has_capacity = len(self._known) < _MAX_CACHED_PIECES
        for i, ids in zip(
            cache_misses, encoded.to_binaries().to_numpy(zero_copy_only=False)
        ):
            results[i] = ids
            if has_capacity and len(ids) <= 64:
                self._known[pieces[i]] = ids
        packed = Ragged.of_bytes(pa.array(results, pa.binary()))
        return Ragged(packed.values.view(np.uint32), packed.offsets // 4)

    def _encode_each(self, texts: list[str]) -> Ragged:
        rows = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            rows += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return Ragged(
            np.fromiter(chain.from_iterable(rows), np.uint32),
            lengths_to_offsets(lengths),
        )


class TextDecoder:
    """Decodes rows of token ids to the same text as the tokenizer, including special tokens.

    A byte-level token always maps to the same bytes, so such ids are decoded with a lookup table.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        is_byte_level = isinstance(self._tokenizer.decoder, decoders.ByteLevel)
        self._bytes = _token_bytes(self._tokenizer) if is_byte_level else None

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row to text. Invalid UTF-8 bytes become the replacement character."""
        if self._bytes is None:
            return [
                self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in ids
            ]
        tokens = Ragged.of_bytes(self._bytes.take(ids.values))
        data = tokens.values.tobytes()
        offsets = tokens.offsets[ids.offsets].tolist()
        return [
            data[start:end].decode(errors="replace") for start, end in pairwise(offsets)
        ]


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes.

    The vocabulary represents printable bytes as themselves, and the rest as consecutive code points
    starting at U+0100.
    """
    alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    unprintable = dict(enumerate(sorted(set(range(256)) - alphabet), 0x100))
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    base_tokens = {
        token_id: token.translate(unprintable) for token, token_id in vocabulary.items()
    }
    added_tokens = tokenizer.get_added_tokens_decoder()

    def id_to_bytes(token_id: int) -> bytes:
        if token_id in added_tokens:
            return tokenizer.decode([token_id], skip_special_tokens=False).encode()
        return base_tokens.get(token_id, "").encode("latin-1")

    return pa.array(
        map(id_to_bytes, range(max(chain(base_tokens, added_tokens)) + 1)),
        pa.large_binary(),
    )


def _splits_on_word_boundaries(definition: str) -> bool:
    """Check whether the tokenizer is guaranteed to split wherever :func:`_piece_offsets` does."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}

    def may_span_boundary(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return is_context_sensitive or not set(token["content"]).isdisjoint(
            f" \n{_PUNCTUATION}"
        )

    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(map(may_span_boundary, config.get("added_tokens", [])))
        and all(
            token["content"].startswith("<") for token in config.get("added_tokens", [])
        )
    )


def _piece_offsets(texts: Ragged) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits before a space or on both sides of a newline when a word follows, and before punctuation
    that follows an ASCII letter or digit.
    """
    data = texts.values
    is_alnum = in_ascii_range(data | 0x20, "a", "z") | in_ascii_range(data, "0", "9")
    # Exclude UTF-8 lead bytes C2 and E1 to E3, because they can also start whitespace characters.
    can_start_word = is_alnum | (data >= 0xC3) & ((data < 0xE1) | (data > 0xE3))
    # A text's first word must not cause a split in the previous text's trailing whitespace.
    can_start_word[texts.offsets[texts.offsets < len(data)]] = False
    is_punctuation = np.logical_or.reduce([data == ord(char) for char in _PUNCTUATION])
    ends_line = (data[:-1] == ord("\n")) & can_start_word[1:]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(ends_line)] = (
        ends_line | (data[:-1] == ord(" ")) & can_start_word[1:]
    )
    is_boundary[1:-1] |= ends_line | is_alnum[:-1] & is_punctuation[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
